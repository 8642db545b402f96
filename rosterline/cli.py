"""Load employee change events, maintain the history and current-state tables, and query them.

The exit status is 1 if a command fails, 2 for invalid arguments, and 3 if the tables were written but a
data test failed.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime
from pkgutil import resolve_name
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rosterline.analytics import lookups
from rosterline.plans import maintenance
from rosterline.plans.capture import capture_extracts
from rosterline.plans.refresh import MODES, run_data_tests, connect, run
from rosterline.plans.views import open_views
from rosterline.plans.warehouse import Partitioning, Warehouse
from rosterline.quality.data_tests import DataTestSuite, Verdict
from rosterline.schemas import EMPLOYEE_ID, EMPLOYEES, ChangeLog, employee_log
from rosterline.session import build_session
from rosterline.sources.csv_files import load_seed
from rosterline.sources.layout import TIME_GRAINS
from rosterline.sources.raw_log import RawLog
from rosterline.sources.synthetic import generate_events, generate_late_events
from rosterline.sources.table import ParquetTable
from rosterline.streaming.batches import (
    find_table_by_path,
    read_parquet_stream,
    read_text_stream,
)
from rosterline.streaming.ingest import ingest_csv
from rosterline.streaming.marts import stream_from_raw_log, maintain_warehouse

DATA_TESTS_FAILED = 3


def _named_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        return resolve_name(f"rosterline.queries.{name}")
    except (AttributeError, ImportError) as error:
        raise ArgumentTypeError(f"rosterline.queries has no {name}") from error


_TIME = {"type": datetime.fromisoformat}

# Shared argument definitions. _COMMANDS lists the arguments each command accepts.
_ARGUMENTS: dict[str, dict[str, Any]] = {
    "raw": {"help": "location of the raw log"},
    "target": {"help": "folder that holds staging and the marts"},
    "source": {"help": "folder of the files to read"},
    "query": {
        "type": _named_query,
        "help": "module and function, such as workforce.daily_headcount",
    },
    "statement": {
        "help": "SQL over the tables and views, such as 'SELECT * FROM forward_fill_events'"
    },
    "employee_id": {"type": int},
    "employee_ids": {"type": int, "nargs": "+"},
    "full_name": {"help": "the name as it is now, exactly"},
    "moment": {**_TIME, "help": "business time, such as 2024-12-31T23:59:59"},
    "start": {**_TIME, "help": "first arrival time to withdraw"},
    "end": {**_TIME, "help": "first later arrival time to keep"},
    "--mode": {"choices": MODES, "default": "incremental"},
    "--until": {**_TIME, "help": "leave out the rows that arrived later"},
    "--staging-grain": {
        "choices": list(TIME_GRAINS),
        "help": "business time per partition (default: by size)",
    },
    "--staging-by-key": {
        "action": "store_true",
        "help": "divide staging by employee, for small and frequent batches",
    },
    "--buckets": {
        "type": int,
        "help": "partitions of each table that is divided by employee (default: by size)",
    },
    "--suite": {
        "type": resolve_name,
        "help": "module:function that takes the session and returns more data tests",
    },
    "--loaded-at": {**_TIME, "help": "arrival time of the load (default: now)"},
    "--name": {
        "required": True,
        "help": "identifies the load, so that a retry adds nothing",
    },
    "--rejects": {
        "required": True,
        "help": "table for the lines or rows that are set aside",
    },
    "--employees": {"type": int, "default": 1000},
    "--checkpoint": {
        "required": True,
        "help": "shared folder for the stream's progress",
    },
    "--interval": {
        "help": "keep running and look for files this often, such as '10 minutes'"
    },
    "--require-salary": {
        "action": "store_true",
        "help": "pass over employees whose salary is unknown",
    },
    "--output": {
        "help": "write all rows as Parquet to this new folder instead of showing the first"
    },
}


class Commands:
    """CLI command handlers. Each handler's docstring is used as its help text."""

    def __init__(self, spark: SparkSession, args: Namespace) -> None:
        self.spark = spark
        self.args = args
        self.log = _change_log_from_ddl(args.attributes)

    @property
    def raw(self) -> RawLog:
        return RawLog(self.spark, self.args.raw, self.log or EMPLOYEES)

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(
            self.spark, self.args.target, self.log, partitioning=self.partitioning
        )

    @property
    def installation(self) -> tuple[Warehouse, RawLog]:
        return connect(self.spark, self.args.raw, self.args.target, self.log)

    @property
    def partitioning(self) -> Partitioning | None:
        overrides = {
            field.name: value
            for field in fields(Partitioning)
            if (value := getattr(self.args, field.name, None))
        }
        return Partitioning(**overrides) if overrides else None

    @property
    def suite(self) -> DataTestSuite | None:
        return self.args.suite and self.args.suite(self.spark)

    def create_raw(self) -> None:
        """Create an empty raw log, overwriting any existing one."""
        self.raw.create()

    def seed(self) -> None:
        """Overwrite the raw log with data from a directory of CSV files."""
        load_seed(
            self.args.source,
            self.raw,
            ParquetTable(self.spark, self.args.rejects),
            self.args.loaded_at,
        )

    def append(self) -> None:
        """Append a directory of Parquet files to the raw log as one load."""
        self.raw.append(
            self.spark.read.parquet(self.args.source),
            self.args.loaded_at,
            self.args.name,
        )

    def capture(self) -> None:
        """Capture changes between full Parquet extracts and append them to the raw log."""
        extracts = self.spark.read.parquet(self.args.source)
        rejects = ParquetTable(self.spark, self.args.rejects)
        capture_extracts(extracts, self.raw, rejects, self.args.loaded_at)

    def generate(self) -> None:
        """Append synthetic employee events to the raw log."""
        self.raw.append(generate_events(self.spark, self.args.employees))

    def generate_late(self) -> None:
        """Append late-arriving events for the given synthetic employees to exercise history repair on the next run."""
        ids = self.spark.createDataFrame(
            [(employee_id,) for employee_id in self.args.employee_ids],
            f"{EMPLOYEE_ID} long",
        )
        self.raw.append(generate_late_events(ids))

    def run(self) -> int:
        """Refresh staging and the marts, then run the data tests."""
        args = self.args
        options = {
            "log": self.log,
            "until": args.until,
            "partitioning": self.partitioning,
            "suite": self.suite,
        }
        report = run(self.spark, args.raw, args.target, args.mode, **options)
        for mart, count in report.recomputed.items():
            print(
                f"{mart}: built in full"
                if count is None
                else f"{mart}: {count} employees recomputed"
            )
        return _print_verdict(report.tests)

    def test(self) -> int:
        """Run the data tests on the stored tables."""
        return _print_verdict(run_data_tests(self.warehouse, suite=self.suite))

    def verify(self) -> int:
        """Compare the stored tables with a rebuild from the raw log."""
        return _print_verdict(maintenance.verify(*self.installation))

    def stream_csv(self) -> None:
        """Append CSV files to the raw log as they arrive."""
        text_stream = read_text_stream(self.spark, self.args.source)
        rejects = ParquetTable(self.spark, self.args.rejects)
        ingest_csv(
            text_stream, self.raw, rejects, self.args.checkpoint, self.args.interval
        ).awaitTermination()

    def stream(self) -> None:
        """Stream updates to staging and the marts from a raw log or incoming Parquet files of raw rows."""
        args = self.args
        table = find_table_by_path(self.spark, self.args.source)
        if table:
            warehouse, raw_log = connect(
                self.spark, table.path, args.target, self.log, self.partitioning
            )
            query = stream_from_raw_log(
                raw_log, warehouse, args.checkpoint, args.interval
            )
        else:
            warehouse = self.warehouse
            stream_df = read_parquet_stream(
                self.spark, args.source, warehouse.log.schema
            )
            query = maintain_warehouse(
                stream_df, warehouse, args.checkpoint, args.interval
            )
        query.awaitTermination()

    def backfill(self) -> None:
        """Backfill the history from another system's validity periods, supplied as Parquet."""
        periods = self.spark.read.parquet(self.args.source)
        maintenance.backfill_periods(
            *self.installation, periods, self.args.name, self.args.loaded_at
        )

    def rollback(self) -> None:
        """Roll back a range of loads in all tables."""
        count = maintenance.roll_back_loads(
            *self.installation, self.args.start, self.args.end
        )
        print(f"{count} employees repaired")

    def purge(self) -> None:
        """Purge employees who left before the given timestamp from all tables."""
        print(
            f"{maintenance.purge_deleted_entities(*self.installation, self.args.moment)} employees erased"
        )

    def relayout(self) -> None:
        """Repartition the stored tables and compact small files."""
        maintenance.relayout(self.warehouse, self.partitioning or Partitioning())

    def sql(self) -> None:
        """Run a SQL statement against the tables and their views."""
        open_views(self.spark, self.args.target)
        self._deliver(self.spark.sql(self.args.statement))

    def employee(self) -> None:
        """Show an active employee's current attributes."""
        employee_id = self.args.employee_id
        self._answer(
            lookups.active_employee,
            self.warehouse.current_state.read_key(employee_id),
            employee_id,
        )

    def staff(self) -> None:
        """List all currently active employees."""
        self._answer(lookups.active_staff, self.warehouse.current_state.read())

    def highest_paid(self) -> None:
        """Show the highest-paid active employee."""
        self._answer(
            lookups.highest_paid,
            self.warehouse.current_state.read(),
            require_salary=self.args.require_salary,
        )

    def salary_history(self) -> None:
        """Show all validity periods, each with the previous salary, for employees with the given name."""
        self._answer(lookups.salary_history, self._periods_of_name())

    def staff_at(self) -> None:
        """List the employees active as of the given timestamp."""
        self._answer(
            lookups.active_staff_at, self.warehouse.history.read(), self.args.moment
        )

    def first_state(self) -> None:
        """Show the initial attributes of employees with the given name."""
        self._answer(lookups.first_state, self._periods_of_name())

    def state_at(self) -> None:
        """Show an employee's attributes as of the given timestamp."""
        employee_id = self.args.employee_id
        self._answer(
            lookups.state_at,
            self.warehouse.history.read_key(employee_id),
            employee_id,
            self.args.moment,
        )

    def query(self) -> None:
        """Run a query from rosterline.queries against a directory of input tables."""
        self._deliver(self.args.query(self.spark, self.args.source))

    def _periods_of_name(self) -> DataFrame:
        warehouse = self.warehouse
        return lookups.get_history_by_name(
            warehouse.history.read(),
            warehouse.current_state.read(),
            self.args.full_name,
        )

    def _answer(
        self, lookup_fn: Callable[..., DataFrame], *args: Any, **kwargs: Any
    ) -> None:
        self._deliver(
            lookup_fn(*args, attributes=self.warehouse.log.attributes, **kwargs)
        )

    def _deliver(self, df: DataFrame) -> None:
        if self.args.output:
            df.write.parquet(self.args.output)
        else:
            df.show(truncate=False)


_PARTITIONING = ["--staging-grain", "--staging-by-key", "--buckets"]

_COMMANDS = {
    Commands.create_raw: ["raw"],
    Commands.seed: ["raw", "source", "--rejects", "--loaded-at"],
    Commands.append: ["raw", "source", "--name", "--loaded-at"],
    Commands.capture: ["raw", "source", "--rejects", "--loaded-at"],
    Commands.generate: ["raw", "--employees"],
    Commands.generate_late: ["raw", "employee_ids"],
    Commands.run: ["raw", "target", "--mode", "--until", "--suite", *_PARTITIONING],
    Commands.test: ["target", "--suite"],
    Commands.verify: ["raw", "target"],
    Commands.stream_csv: ["raw", "source", "--rejects", "--checkpoint", "--interval"],
    Commands.stream: ["source", "target", "--checkpoint", "--interval", *_PARTITIONING],
    Commands.backfill: ["raw", "target", "source", "--name", "--loaded-at"],
    Commands.rollback: ["raw", "target", "start", "end"],
    Commands.purge: ["raw", "target", "moment"],
    Commands.relayout: ["target", *_PARTITIONING],
    Commands.sql: ["target", "statement", "--output"],
    Commands.employee: ["target", "employee_id", "--output"],
    Commands.staff: ["target", "--output"],
    Commands.highest_paid: ["target", "--require-salary", "--output"],
    Commands.salary_history: ["target", "full_name", "--output"],
    Commands.staff_at: ["target", "moment", "--output"],
    Commands.first_state: ["target", "full_name", "--output"],
    Commands.state_at: ["target", "employee_id", "moment", "--output"],
    Commands.query: ["query", "source", "--output"],
}


def _change_log_from_ddl(attributes_ddl: str | None) -> ChangeLog | None:
    if attributes_ddl is None:
        return None
    return employee_log(
        **{field.name: field.dataType for field in StructType.fromDDL(attributes_ddl)}
    )


def _print_verdict(result: Verdict) -> int:
    for row in result.outcomes:
        status = "passed" if row.passed else f"FAILED for {row.failures}"
        print(f"{row.model}: {row.test}({row.column_name}) {status}")
    return 0 if result.passed else DATA_TESTS_FAILED


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="rosterline", description=__doc__)
    parser.add_argument("--master", help="Spark master (default: that of spark-submit)")
    parser.add_argument(
        "--attributes",
        help="new tracked columns of the feed, such as 'full_name string, grade int'",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for method, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            method.__name__.replace("_", "-"), help=method.__doc__
        )
        subparser.set_defaults(method=method)
        for name in arguments:
            subparser.add_argument(name, **_ARGUMENTS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rosterline").setLevel(logging.INFO)
    return args.method(Commands(build_session(args.master), args)) or 0
