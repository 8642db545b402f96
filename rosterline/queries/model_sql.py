"""DuckDB CTEs for the four models, shared by the queries' reference SQL."""

from __future__ import annotations

from collections.abc import Sequence

from rosterline.schemas import EMPLOYEES


def staged_sql(
    source: str,
    attributes: Sequence[str] = EMPLOYEES.attributes,
    quarantine: bool = True,
) -> str:
    """Return a SELECT that deduplicates a raw relation into staged events."""
    valid_filter = (
        "employee_id IS NOT NULL AND _de_source_datetime IS NOT NULL"
        if quarantine
        else "TRUE"
    )
    sort_keys = ("ingestion_ts", *attributes, "lower(_de_source_operation)")
    order_by = ", ".join(f"{key} DESC NULLS LAST" for key in sort_keys)
    return f"""
    SELECT employee_id, {", ".join(attributes)}, lower(_de_source_operation) AS _de_source_operation,
           _de_source_datetime, ingestion_ts
    FROM {source} WHERE {valid_filter}
    QUALIFY row_number() OVER (PARTITION BY employee_id, _de_source_datetime ORDER BY {order_by}) = 1"""


def models_sql(
    source: str = "raw_employee_events",
    attributes: Sequence[str] = EMPLOYEES.attributes,
    prefix: str = "",
    quarantine: bool = True,
) -> str:
    """Return the ``staging``, ``filled``, ``history`` and ``current_state`` CTEs, with ``prefix`` on each name."""
    attribute_cols = ", ".join(attributes)
    forward_fill_exprs = ", ".join(
        f"last_value({name} IGNORE NULLS) OVER career AS {name}" for name in attributes
    )
    window_clause = "WINDOW career AS (PARTITION BY employee_id ORDER BY _de_source_datetime NULLS LAST)"
    return f"""
{prefix}staging AS ({staged_sql(source, attributes, quarantine)}),
{prefix}filled AS (
    SELECT employee_id, _de_source_datetime, _de_source_operation, ingestion_ts, {forward_fill_exprs}
    FROM {prefix}staging {window_clause}),
{prefix}history AS (
    SELECT employee_id, {attribute_cols}, _de_source_operation <> 'delete' AS is_active,
           _de_source_datetime AS valid_from, lead(_de_source_datetime) OVER career AS valid_to,
           max(ingestion_ts) OVER (PARTITION BY employee_id) AS _stg_ingestion_ts
    FROM {prefix}filled {window_clause}),
{prefix}current_state AS (
    SELECT employee_id, {attribute_cols}, valid_from AS effective_as_of, is_active, _stg_ingestion_ts
    FROM {prefix}history
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY valid_from DESC NULLS FIRST) = 1)"""


def valid_at_sql(timestamp_expr: str) -> str:
    """Return a predicate that checks whether a period is valid at the given SQL timestamp expression."""
    return f"valid_from <= {timestamp_expr} AND {timestamp_expr} < coalesce(valid_to, TIMESTAMP 'infinity')"


MODEL_CTES = models_sql()

VALID_EVENTS_SQL = "(SELECT * FROM raw_employee_events WHERE employee_id IS NOT NULL AND _de_source_datetime IS NOT NULL)"

MONTHS_CTE = """
months AS (
    SELECT opens, opens + INTERVAL 1 MONTH AS closes, opens + INTERVAL 1 MONTH - INTERVAL 1 SECOND AS moment
    FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2025-06-01', INTERVAL 1 MONTH) AS t(opens))"""

CAREER_WINDOW_SQL = "WINDOW career AS (PARTITION BY employee_id ORDER BY valid_from)"
