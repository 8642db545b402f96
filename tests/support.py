"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import contextlib
import io
from collections import Counter, namedtuple
from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterline.schemas import EMPLOYEES
from rosterline.session import build_session

Event = namedtuple("Event", "key name department salary operation time arrival")


class Stopped(Exception):
    """Raised to simulate a killed job."""


def stop(*_arguments, **_options) -> None:
    raise Stopped


def local_session() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "4g",
        "spark.sql.artifact.isolation.enabled": "false",
        # The suite runs thousands of jobs that are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    return build_session("local[*]", settings)


@contextlib.contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def parse_ts(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text)


def make_event(
    key,
    time,
    name=None,
    department=None,
    salary=None,
    operation="update",
    arrival="2025-01-01",
) -> Event:
    return Event(
        key,
        name,
        department,
        None if salary is None else Decimal(salary),
        operation,
        parse_ts(time),
        parse_ts(arrival),
    )


def make_arrow_table(records: Iterable[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], to_arrow_schema(schema)
    )


def make_df(
    spark: SparkSession,
    records: Iterable[tuple],
    schema: StructType | str = EMPLOYEES.schema,
) -> DataFrame:
    """Create a DataFrame from tuples, ignoring trailing fields that are not in the schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def write_parquet(
    path: Path, records: Iterable[tuple], schema: StructType = EMPLOYEES.schema
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(records, schema), path)


def rows(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, optionally selecting only the given columns."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def list_parquet_files(location: str) -> set[Path]:
    return set(Path(location).rglob("*.parquet"))


def plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame and the DuckDB result have identical columns, types and rows, ignoring row order."""

    def to_multiset(table: pa.Table) -> Counter:
        return Counter(zip(*(column.to_pylist() for column in table.columns)))

    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)
