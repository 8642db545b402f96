"""The scheduled pipeline: raw log to staging to marts, followed by the data tests."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rosterline.operators.staging import is_usable
from rosterline.plans.views import Questions, register_views
from rosterline.plans.warehouse import Partitioning, Warehouse
from rosterline.quality.data_tests import (
    DataTestSuite,
    Verdict,
    merge_suites,
    count_failures,
    count_failures_by_entity,
    standard_suite,
)
from rosterline.schemas import FILE_NAME, ChangeLog
from rosterline.session import side_by_side
from rosterline.sources.raw_log import RawLog
from rosterline.sources.scratch import Scratch

logger = logging.getLogger(__name__)

MODES = ("incremental", "full")

# If the raw log exceeds this multiple of the staging size, most of its rows are still unstaged.
_BACKLOG_RATIO = 4


@dataclass(frozen=True)
class RunReport:
    """Summary of a pipeline run.

    Attributes:
        recomputed: the number of entities merged into each mart; None if the mart was fully rebuilt.
        tests: the data test results for the refreshed tables.
    """

    recomputed: dict[str, int | None]
    tests: Verdict


def update_staging(
    warehouse: Warehouse, raw_log: RawLog, until: datetime | None = None
) -> datetime | None:
    """Stage the rows ingested after the staging watermark, regardless of their business time.

    Returns that starting watermark, or None if the log was staged from the beginning.
    """
    if not (warehouse.staging.exists() and warehouse.quarantine.exists()):
        warehouse.rebuild_staging(raw_log.read(until=until), raw_log.size())
        return None
    watermark = warehouse.watermark()
    logger.info("staging the rows that arrived after %s", watermark)
    new_df = raw_log.read(after=watermark, until=until)
    with Scratch(warehouse.spark) as scratch:
        if _should_materialize_load(warehouse, raw_log):
            new_df = scratch.keep(new_df)
        watermark_df = new_df.where(is_usable(warehouse.log)).agg(
            F.max(warehouse.log.arrival)
        )
        (new_watermark,), _ = side_by_side(
            warehouse.spark,
            watermark_df.first,
            lambda: warehouse.quarantine_new_loads(new_df),
        )
        # Merge last because it advances the watermark: if the run fails earlier, a retry reads the same rows.
        warehouse.merge_into_staging(new_df, new_watermark)
    return watermark


def _should_materialize_load(warehouse: Warehouse, raw_log: RawLog) -> bool:
    """Return whether materializing the new rows for reuse is much cheaper than rereading the raw log.

    A raw table prunes partitions by ingestion month, but files written by another tool need a full scan for each use.
    """
    return (
        not raw_log.table.exists()
        and raw_log.size() <= _BACKLOG_RATIO * warehouse.staging.size()
    )


def refresh(
    warehouse: Warehouse,
    raw_log: RawLog,
    mode: str = "incremental",
    until: datetime | None = None,
) -> dict[str, int | None]:
    """Refresh staging and then the marts, and return :attr:`RunReport.recomputed`.

    An incremental run builds missing tables and merges into existing ones. All of its state is stored in the
    tables, so it is safe to retry after a failure at any point. A full run overwrites everything.

    Args:
        until: exclude rows ingested after this time, for example to process a backlog in batches.
    """
    if mode not in MODES:
        raise ValueError(f"the mode must be one of {', '.join(MODES)}, not {mode!r}")
    warehouse.require_same_feed(raw_log.log)
    if mode == "full":
        warehouse.rebuild_staging(raw_log.read(until=until), raw_log.size())
        return warehouse.for_each_mart(warehouse.rebuild_mart)
    all_marts_current = warehouse.current_marts() == set(warehouse.marts)
    watermark = update_staging(warehouse, raw_log, until)
    return warehouse.catch_up_marts(watermark if all_marts_current else None)


def run_data_tests(
    warehouse: Warehouse,
    models: Sequence[str] | None = None,
    suite: DataTestSuite | None = None,
) -> Verdict:
    """Run the data tests on the named tables (all by default). Failures are logged and returned, not raised.

    Args:
        suite: custom tests to run alongside the standard ones. If given, entities that fail either suite are
            written to the ``test_failures`` table, which later test runs keep up to date.
    """
    tables = warehouse.read_models(models)
    tests = merge_suites(standard_suite(warehouse.log), suite or {})
    unknown_tables = set(suite or ()) - {
        "staging",
        *(mart.name for mart in warehouse.marts),
    }
    if unknown_tables:
        raise ValueError(
            f"the suite has tests for tables that do not exist: {', '.join(sorted(unknown_tables))}"
        )
    result = Verdict.of(count_failures(tables, tests))
    result.log()
    if suite is not None or warehouse.test_failures.exists():
        with Scratch(warehouse.spark) as scratch:
            warehouse.test_failures.replace(
                count_failures_by_entity(
                    tables, tests, result, warehouse.log.key, scratch
                )
            )
    return result


def connect(
    spark: SparkSession,
    raw_location: str,
    target_location: str,
    log: ChangeLog | None = None,
    partitioning: Partitioning | None = None,
) -> tuple[Warehouse, RawLog]:
    """Open a warehouse and its raw log with the same schema, taken from ``log`` or inferred from the stored tables.

    Raw log columns omitted from an explicit ``log`` are ignored from then on. Any other new columns raise an
    error, because a run would permanently skip their values.
    """
    warehouse = Warehouse(spark, target_location, log, partitioning=partitioning)
    raw_log = RawLog(spark, raw_location, warehouse.log)
    untracked_cols = set(raw_log.stored_columns()) - {
        *raw_log.log.schema.names,
        FILE_NAME,
    }
    if log is not None:
        warehouse.remember(ignored_columns=sorted(untracked_cols))
    elif new_cols := untracked_cols - set(
        warehouse.settings().get("ignored_columns", ())
    ):
        raise ValueError(
            f"the raw log has new columns ({', '.join(sorted(new_cols))}); say which attributes to track"
        )
    return warehouse, raw_log


def run(
    spark: SparkSession,
    raw_location: str,
    target_location: str,
    mode: str = "incremental",
    *,
    log: ChangeLog | None = None,
    until: datetime | None = None,
    partitioning: Partitioning | None = None,
    questions: Questions | None = None,
    suite: DataTestSuite | None = None,
) -> RunReport:
    """Refresh all tables under ``target_location`` from the raw log, register the views and run the data tests.

    The raw log is never modified. The log schema, partitioning and view parameters are persisted with the
    target, and need to be passed again only to change them.

    Args:
        partitioning: applies to the tables that this run builds in full.
        questions: the parameters of the business views.
        suite: custom data tests; see :func:`run_data_tests`.
    """
    warehouse, raw_log = connect(
        spark, raw_location, target_location, log, partitioning
    )
    recomputed = refresh(warehouse, raw_log, mode, until)
    if questions is not None:
        questions.store(warehouse)
    test_result, _ = side_by_side(
        spark,
        lambda: run_data_tests(warehouse, suite=suite),
        lambda: register_views(warehouse),
    )
    return RunReport(recomputed, test_result)
