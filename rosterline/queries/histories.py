"""History variants: as of an ingestion time, bitemporal, compacted, and for a different entity type."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampNTZType

from rosterline.operators.bitemporal import build_bitemporal_history
from rosterline.operators.history import history_of_log
from rosterline.operators.periods import merge_unchanged_periods
from rosterline.queries import inputs
from rosterline.queries.model_sql import (
    CAREER_WINDOW_SQL,
    MODEL_CTES,
    VALID_EVENTS_SQL,
    models_sql,
)
from rosterline.schemas import STAGED_INGESTION_TIME, ChangeLog, schema_of

# Treat orders as a customer change log: keep the latest order per customer and day; a finished order is a delete.
ORDERS = ChangeLog(
    schema=schema_of(
        o_orderkey=LongType(),
        o_custkey=LongType(),
        o_orderstatus=StringType(),
        o_totalprice=DoubleType(),
        o_orderdate=TimestampNTZType(),
        o_orderpriority=StringType(),
    ),
    attributes=("o_orderpriority", "o_totalprice"),
    key="o_custkey",
    time="o_orderdate",
    arrival="o_orderkey",
    operation="o_orderstatus",
    operations=("o", "p", "f"),
    delete_operation="f",
)


def history_as_known_at(
    spark: SparkSession, data_dir: str, known_at: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Build the history as of ingestion time ``known_at``, excluding events and corrections ingested later."""
    return history_of_log(inputs.open_raw_log(spark, data_dir).read(until=known_at))


_RAW_AS_OF_CUTOFF_SQL = "(FROM raw_employee_events WHERE ingestion_ts <= '2025-01-01')"

AS_OF_HISTORY_SQL = f"WITH {models_sql(_RAW_AS_OF_CUTOFF_SQL)} SELECT * FROM history"


def bitemporal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each validity period with its system-time (ingestion time) range."""
    return build_bitemporal_history(inputs.open_raw_log(spark, data_dir).read())


BITEMPORAL_HISTORY_SQL = f"""
WITH loads AS (
    SELECT *, row_number() OVER w AS load_no, lead(known_at) OVER w AS next_load
    FROM (SELECT DISTINCT employee_id, ingestion_ts AS known_at FROM {VALID_EVENTS_SQL})
    WINDOW w AS (PARTITION BY employee_id ORDER BY known_at)),
staged AS (
    SELECT * FROM loads JOIN {VALID_EVENTS_SQL} USING (employee_id) WHERE ingestion_ts <= known_at
    QUALIFY row_number() OVER (
        PARTITION BY employee_id, known_at, _de_source_datetime
        ORDER BY ingestion_ts DESC, full_name DESC, department DESC, salary DESC,
                 lower(_de_source_operation) DESC) = 1),
histories AS (
    SELECT employee_id, last_value(full_name IGNORE NULLS) OVER w AS full_name,
           last_value(department IGNORE NULLS) OVER w AS department, last_value(salary IGNORE NULLS) OVER w AS salary,
           lower(_de_source_operation) <> 'delete' AS is_active, _de_source_datetime AS valid_from,
           lead(_de_source_datetime) OVER w AS valid_to, known_at, load_no, next_load
    FROM staged WINDOW w AS (PARTITION BY employee_id, known_at ORDER BY _de_source_datetime)),
runs AS (
    SELECT *, load_no - row_number() OVER (
        PARTITION BY employee_id, full_name, department, salary, is_active, valid_from, valid_to
        ORDER BY load_no) AS run
    FROM histories)
SELECT employee_id, full_name, department, salary, is_active, valid_from, valid_to,
       min(known_at) AS known_from, arg_max_null(next_load, load_no) AS known_to
FROM runs GROUP BY employee_id, full_name, department, salary, is_active, valid_from, valid_to, run
"""


def history_without_no_op_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history with consecutive unchanged periods merged."""
    return merge_unchanged_periods(inputs.build_history_timeline(spark, data_dir))


COLLAPSED_HISTORY_SQL = f"""
WITH {MODEL_CTES},
runs AS (
    SELECT *, row_number() OVER career - row_number() OVER (
        PARTITION BY employee_id, full_name, department, salary, is_active ORDER BY valid_from) AS run
    FROM history {CAREER_WINDOW_SQL})
SELECT employee_id, full_name, department, salary, is_active, min(valid_from) AS valid_from,
       arg_max_null(valid_to, valid_from) AS valid_to, count(*) AS periods
FROM runs GROUP BY employee_id, full_name, department, salary, is_active, run
"""


def other_entity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a customer status history from orders, using the same logic as the employee history."""
    return history_of_log(
        inputs.read_table(spark, data_dir, "orders", ORDERS.schema), ORDERS
    ).drop(STAGED_INGESTION_TIME)


CUSTOMER_HISTORY_SQL = """
SELECT o_custkey, last_value(o_orderpriority IGNORE NULLS) OVER w AS o_orderpriority,
       last_value(o_totalprice IGNORE NULLS) OVER w AS o_totalprice, o_orderstatus NOT IN ('F', 'f') AS is_active,
       o_orderdate AS valid_from, lead(o_orderdate) OVER w AS valid_to
FROM (SELECT * FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
      QUALIFY o_orderkey = max(o_orderkey) OVER (PARTITION BY o_custkey, o_orderdate))
WINDOW w AS (PARTITION BY o_custkey ORDER BY o_orderdate)
"""
