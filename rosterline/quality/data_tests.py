"""Data tests declared per table and column, run after every build."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rosterline.schemas import EMPLOYEES, ChangeLog
from rosterline.sources.scratch import Scratch

logger = logging.getLogger(__name__)


class DataTestError(Exception):
    """Raised when a table fails a data test that downstream consumers depend on."""


@dataclass(frozen=True)
class DataTest:
    """A validation rule for one or more columns of a table.

    Attributes:
        failures: a function that takes the table and returns one row per violation.
        offends: for row-level tests, the predicate that is true for failing rows.
        by_value: whether violations are reported per column value, in which case all rows with that value fail.
    """

    name: str
    columns: tuple[str, ...]
    failures: Callable[[DataFrame], DataFrame]
    offends: Column | None = None
    by_value: bool = False

    def named(self, name: str) -> DataTest:
        """Return a copy of this test with the given name."""
        return replace(self, name=name)


def _row_test(name: str, column: str, failure_condition: Column) -> DataTest:
    return DataTest(
        name, (column,), lambda table: table.where(failure_condition), failure_condition
    )


def not_null(column: str) -> DataTest:
    return _row_test("not_null", column, F.isnull(column))


def accepted_values(column: str, values: Sequence[object]) -> DataTest:
    """Test that every value is one of ``values``. Nulls pass."""
    return _row_test("accepted_values", column, ~F.col(column).isin(*values))


def satisfies(column: str, condition: Column) -> DataTest:
    """Test that every row satisfies ``condition``. Rows where it evaluates to null pass."""
    return _row_test("satisfies", column, ~condition)


def listed_in(column: str, reference: DataFrame) -> DataTest:
    """Test referential integrity against the column of the same name in ``reference``. Nulls pass."""

    def find_unmatched_rows(table: DataFrame) -> DataFrame:
        return table.dropna(subset=column).join(
            reference.select(column), column, "left_anti"
        )

    return DataTest("listed_in", (column,), find_unmatched_rows)


def unique(*columns: str) -> DataTest:
    """Test that ``columns`` form a unique key. Each duplicated key is one failure; keys containing a null pass."""

    def find_duplicates(table: DataFrame) -> DataFrame:
        grouped = table.dropna(subset=list(columns)).groupBy(*columns)
        return grouped.agg(F.count("*").alias("copies")).where(F.col("copies") > 1)

    return DataTest("unique", columns, find_duplicates, by_value=True)


def same_rows(expected: DataFrame) -> DataTest:
    """Test that the table has exactly the expected rows. Each distinct row whose count differs is one failure."""

    def find_differences(table: DataFrame) -> DataFrame:
        signed = table.withColumn("surplus", F.lit(1)).unionByName(
            expected.withColumn("surplus", F.lit(-1))
        )
        return (
            signed.groupBy(*table.columns)
            .agg(F.sum("surplus").alias("surplus"))
            .where(F.col("surplus") != 0)
        )

    return DataTest("same_rows", ("*",), find_differences)


DataTestSuite = Mapping[str, Sequence[DataTest]]


def standard_suite(log: ChangeLog = EMPLOYEES) -> DataTestSuite:
    """Return the tests applied on every run, keyed by table name."""
    return {
        "staging": [
            not_null(log.key),
            not_null(log.operation),
            accepted_values(log.operation, log.operations),
            not_null(log.time),
        ],
        "history": [not_null(log.key), not_null("valid_from")],
        "current_state": [
            not_null(log.key),
            unique(log.key),
            not_null("is_active"),
            not_null("effective_as_of"),
        ],
    }


def merge_suites(left: DataTestSuite, right: DataTestSuite) -> DataTestSuite:
    return {
        model: [*left.get(model, ()), *right.get(model, ())]
        for model in {**left, **right}
    }


def _build_result_struct(model: str, test: DataTest, failure_count: Column) -> Column:
    return F.struct(
        F.lit(model).alias("model"),
        F.lit(", ".join(test.columns)).alias("column_name"),
        F.lit(test.name).alias("test"),
        failure_count.alias("failures"),
        (failure_count == 0).alias("passed"),
    )


def count_failures(tables: Mapping[str, DataFrame], suite: DataTestSuite) -> DataFrame:
    """Return one row per test with its failure count. All row-level tests on a table share a single scan."""
    results = []
    for model, table in tables.items():
        tests = suite.get(model, ())
        row_test_aggs = [
            _build_result_struct(model, test, F.count_if(test.offends))
            for test in tests
            if test.offends is not None
        ]
        if row_test_aggs:
            results.append(table.agg(F.array(*row_test_aggs)))
        for test in tests:
            if test.offends is None:
                results.append(
                    test.failures(table).agg(
                        F.array(_build_result_struct(model, test, F.count("*")))
                    )
                )
    if not results:
        raise ValueError(
            f"the suite has no test for any of the tables {sorted(tables)}"
        )
    return (
        reduce(DataFrame.union, results).toDF("outcomes").select(F.inline("outcomes"))
    )


@dataclass(frozen=True)
class Verdict:
    """The results of a test suite. The caller decides how to handle failures."""

    outcomes: tuple[Row, ...]

    @classmethod
    def of(cls, failure_counts: DataFrame) -> Verdict:
        """Collect the output of :func:`count_failures`, which has one row per test, to the driver."""
        return cls(tuple(sorted(failure_counts.collect())))

    @property
    def failed(self) -> list[Row]:
        return [outcome for outcome in self.outcomes if not outcome.passed]

    @property
    def passed(self) -> bool:
        return not self.failed

    def require(self, *columns: str) -> None:
        """Raise :class:`DataTestError` if a test on any of the given columns failed."""
        failed_tests = [
            f"{row.test}({row.column_name}) on {row.model}"
            for row in self.failed
            if row.column_name in columns
        ]
        if failed_tests:
            raise DataTestError(f"failed: {', '.join(failed_tests)}")

    def log(self) -> None:
        for row in self.failed:
            logger.warning(
                "%s(%s) on %s: %d failures",
                row.test,
                row.column_name,
                row.model,
                row.failures,
            )
        if self.passed:
            logger.info("all %d data tests passed", len(self.outcomes))
        else:
            logger.warning(
                "%d of %d data tests failed", len(self.failed), len(self.outcomes)
            )


def count_failures_by_entity(
    tables: Mapping[str, DataFrame],
    suite: DataTestSuite,
    validation: Verdict,
    key: str,
    scratch: Scratch,
) -> DataFrame:
    """Count ``failing_rows`` per affected entity for each failed test in ``validation``."""

    def count_by_entity(
        model: str, test_name: str, column_name: str, failing_rows: DataFrame
    ) -> DataFrame:
        labels = {
            "model": F.lit(model),
            "test_name": F.lit(test_name),
            "column_name": F.lit(column_name),
        }
        counts = failing_rows.groupBy(key).agg(F.count("*").alias("failing_rows"))
        return counts.withColumns(labels).select(*labels, key, "failing_rows")

    failed_tests = {(row.model, row.test, row.column_name) for row in validation.failed}
    results = [count_by_entity("", "", "", next(iter(tables.values())).limit(0))]
    for model, table in tables.items():
        for test in suite.get(model, ()):
            if (test_id := (model, test.name, ", ".join(test.columns))) in failed_tests:
                failing_rows = test.failures(table)
                if test.by_value:
                    failing_rows = table.join(
                        scratch.keep(failing_rows), list(test.columns), "left_semi"
                    )
                results.append(count_by_entity(*test_id, failing_rows))
    return reduce(DataFrame.union, results)
