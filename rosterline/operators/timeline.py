"""Skew-aware window functions that stay parallel when one key accounts for much of the table.

A plain window sends all rows of a key to one task. Here the rows of hot keys are split into slices
(see :mod:`rosterline.operators.skew`) and the window runs within each slice. State needed across slice
boundaries, such as the last known salary or the next event time, is aggregated to one row per slice,
propagated by a second, small window, and joined back. Without hot keys this reduces to a plain window.

The slice summaries need a second pass over the upstream lineage, which would double the plan at each chained
step. To avoid that, :meth:`Timeline.for_chain` materializes the hot-key rows once, separately from the other rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rosterline.functions.time import as_column
from rosterline.operators.skew import TASK_GROUP, SLICE, Slices, sort_key
from rosterline.sources.scratch import Scratch


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed so that it can be evaluated per slice.

    Attributes:
        within: computes the value within one slice, given the ordered window over its rows.
        summary: computes the slice's partial aggregate, given the row sort key.
        across: computes the value carried into a slice, given the summary column and the ordered window over slices.
        combine: merges the results of ``within`` and ``across`` into the value over all slices.
        finish: converts the combined value into the final result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    finish: Callable[[Column], Column] = lambda value: value


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _null_safe_add(own: Column, carried: Column) -> Column:
    return F.coalesce(own + carried, own, carried)


def last_known(value: Column | str) -> SlicedWindowFunction:
    """Return the last non-null value up to and including the current row (forward fill)."""
    value = as_column(value)
    return SlicedWindowFunction(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _running_frame(window)
        ),
        summary=lambda order_key: F.max_by(value, F.when(value.isNotNull(), order_key)),
        across=lambda summary, slice_window: F.last(summary, ignorenulls=True).over(
            _preceding_frame(slice_window)
        ),
        combine=F.coalesce,
    )


def _offset_function(
    value: Column | str,
    offset_fn: Callable[..., Column],
    boundary_agg: Callable[..., Column],
) -> SlicedWindowFunction:
    # Wrap in a struct to distinguish an adjacent row with a null value from one in another slice.
    wrapped = F.struct(as_column(value).alias("value"))
    return SlicedWindowFunction(
        within=lambda window: offset_fn(wrapped).over(window),
        summary=lambda order_key: boundary_agg(wrapped, order_key),
        across=lambda summary, slice_window: offset_fn(summary).over(slice_window),
        combine=F.coalesce,
        finish=lambda struct_col: struct_col["value"],
    )


def previous(value: Column | str) -> SlicedWindowFunction:
    """Return the value from the key's previous row, like ``lag``."""
    return _offset_function(value, F.lag, F.max_by)


def following(value: Column | str) -> SlicedWindowFunction:
    """Return the value from the key's next row, like ``lead``."""
    return _offset_function(value, F.lead, F.min_by)


def _running_aggregate(
    value: Column | str,
    aggregate: Callable[..., Column],
    combine: Callable[..., Column],
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        within=lambda window: aggregate(value).over(_running_frame(window)),
        summary=lambda _: aggregate(value),
        across=lambda summary, slice_window: aggregate(summary).over(
            _preceding_frame(slice_window)
        ),
        combine=combine,
    )


def running_sum(value: Column | str) -> SlicedWindowFunction:
    """Return the cumulative sum per key, including the current row."""
    return _running_aggregate(value, F.sum, _null_safe_add)


def running_max(value: Column | str) -> SlicedWindowFunction:
    """Return the cumulative maximum per key, including the current row."""
    return _running_aggregate(value, F.max, F.greatest)


def _partition_aggregate(
    value: Column | str, aggregate: Callable[..., Column]
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        within=lambda window: aggregate(value).over(_unbounded_frame(window)),
        summary=lambda _: aggregate(value),
        across=lambda summary, slice_window: aggregate(summary).over(
            _unbounded_frame(slice_window)
        ),
        combine=lambda own, carried: F.coalesce(carried, own),
    )


def overall_sum(value: Column | str) -> SlicedWindowFunction:
    """Return the sum over all rows of the key."""
    return _partition_aggregate(value, F.sum)


def overall_max(value: Column | str) -> SlicedWindowFunction:
    """Return the maximum over all rows of the key."""
    return _partition_aggregate(value, F.max)


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by key and sorted ascending, nulls last. Chained steps share one shuffle and one sort.

    Example:
        >>> timeline = Timeline.of(history, "employee_id", ["valid_from"])
        >>> timeline.scan(old=previous("salary")).where(F.col("old") < F.col("salary")).rows
    """

    _sliced: DataFrame
    _key: str
    _order: tuple[str, ...]
    _slices: Slices
    _ordinary: Timeline | None = None

    @classmethod
    def of(
        cls, df: DataFrame, key: str, order: Sequence[str], slices: Slices | None = None
    ) -> Timeline:
        """Create a timeline. Unless ``slices`` is given, eagerly sample the input to detect hot keys."""
        slices = slices or Slices.plan(df, key, order)
        if slices.hot_keys or slices.share is not None:
            df = slices.assign(df, key, order)
        return cls(df, key, tuple(order), slices)

    @classmethod
    def for_chain(
        cls, df: DataFrame, key: str, order: Sequence[str], slices: Slices | None = None
    ) -> Timeline:
        """Like :meth:`of`, but the input is evaluated only twice, however many scans follow."""
        slices = slices or Slices.plan(df, key, order)
        if not slices.hot_keys:
            return cls.of(df, key, order, slices)
        hot_df = Scratch(df.sparkSession).keep(
            slices.assign(df.where(slices.is_hot(key)), key, order)
        )
        return cls(
            hot_df,
            key,
            tuple(order),
            slices,
            cls.of(df.where(~slices.is_hot(key)), key, order, Slices()),
        )

    @property
    def rows(self) -> DataFrame:
        df = self._sliced.drop(SLICE, TASK_GROUP)
        return self._ordinary.rows.unionByName(df) if self._ordinary else df

    def where(self, condition: Column) -> Timeline:
        """Filter the rows; later scans see only those that match."""
        return self._step(
            self._sliced.where(condition), lambda timeline: timeline.where(condition)
        )

    def select(self, order: Sequence[str], *columns: Column | str) -> Timeline:
        """Select columns. They must include the key and the sort columns, named as in ``order``."""
        df = self._sliced.select(*columns, *[SLICE] * (SLICE in self._sliced.columns))
        return replace(
            self._step(df, lambda timeline: timeline.select(order, *columns)),
            _order=tuple(order),
        )

    def keep_greatest(self, precedence: Sequence[str]) -> Timeline:
        """Deduplicate on the key and sort columns, keeping the whole row with the highest ``precedence``, nulls lowest."""
        window = self._window(*map(F.desc_nulls_last, precedence))
        order_key = F.struct(*self._order)
        flagged_df = self._shared_out().withColumn(
            "_beaten", F.lag(order_key).over(window).eqNullSafe(order_key)
        )
        return self._step(
            flagged_df.where("NOT _beaten").drop("_beaten"),
            lambda timeline: timeline.keep_greatest(precedence),
        )

    def scan(self, /, **window_fns: SlicedWindowFunction) -> Timeline:
        """Add or replace columns, other than the key and sort columns, with window function results."""
        window, df = self._window(), self._shared_out()
        values = {name: fn.within(window) for name, fn in window_fns.items()}
        if self._slices.hot_keys:
            carried = (
                Scratch(df.sparkSession).keep(self._carried(window_fns))
                if self._ordinary
                else self._carried(window_fns)
            )
            join_condition = F.col(self._key).eqNullSafe(F.col("_to_key")) & (
                F.col(SLICE) == F.col("_to_slice")
            )
            df = df.withColumns(values).join(
                F.broadcast(carried), join_condition, "left"
            )
            values = {
                name: fn.combine(F.col(name), F.col("_carried")[name])
                for name, fn in window_fns.items()
            }
        df = df.withColumns(
            {name: fn.finish(values[name]) for name, fn in window_fns.items()}
        )
        return self._step(
            df.drop("_to_key", "_to_slice", "_carried"),
            lambda timeline: timeline.scan(**window_fns),
        )

    def _step(
        self, sliced_df: DataFrame, transform: Callable[[Timeline], Timeline]
    ) -> Timeline:
        """Return a copy over ``sliced_df``, applying ``transform`` to the non-hot keys if they are held separately."""
        return replace(
            self,
            _sliced=sliced_df,
            _ordinary=self._ordinary and transform(self._ordinary),
        )

    def _shared_out(self) -> DataFrame:
        if self._slices.share is None or TASK_GROUP in self._sliced.columns:
            return self._sliced
        return self._slices.share.deal(self._sliced)

    def _window(self, *tie_breakers: Column) -> WindowSpec:
        partition_cols = [self._key, SLICE] if self._slices.hot_keys else [self._key]
        partition_cols += [TASK_GROUP] * (self._slices.share is not None)
        return Window.partitionBy(*partition_cols).orderBy(
            *map(F.asc_nulls_last, self._order), *tie_breakers
        )

    def _carried(self, window_fns: dict[str, SlicedWindowFunction]) -> DataFrame:
        """Compute the cross-slice state: one row per hot-key slice, so at most twice the number of split points."""
        order_key = sort_key(self._order)
        summaries = (
            self._sliced.where(self._slices.is_hot(self._key))
            .groupBy(F.col(self._key).alias("_to_key"), F.col(SLICE).alias("_to_slice"))
            .agg(
                *(fn.summary(order_key).alias(name) for name, fn in window_fns.items())
            )
        )
        slice_window = Window.partitionBy("_to_key").orderBy("_to_slice")
        carried_cols = [
            fn.across(F.col(name), slice_window).alias(name)
            for name, fn in window_fns.items()
        ]
        return summaries.select(
            "_to_key", "_to_slice", F.struct(*carried_cols).alias("_carried")
        )
