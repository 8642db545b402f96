"""Tests that skew-aware windows and joins split hot keys and return the same results as standard ones."""

from collections import Counter
from dataclasses import replace
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rosterline.operators import timeline
from rosterline.operators.asof import asof_join
from rosterline.operators.skew import SLICE, Slices, skew_join, rows_per_slice
from rosterline.operators.timeline import Timeline
from tests.support import make_df, rows


@pytest.fixture
def skewed(spark):
    """Return rows unique on (key, time), with hot keys 1 and null. Values are sparse, so some slices have only nulls."""
    rng = Random(5)
    keys = [1] * 150 + [None] * 80 + [rng.randrange(2, 30) for _ in range(100)]
    records = [
        (key, time, rng.choice([None] * 20 + [-3, 0, time]))
        for time, key in enumerate(keys)
    ]
    return make_df(
        spark,
        [*records, (1, None, 7), (2, None, None)],
        "key long, time long, value long",
    )


def test_scans_match_window_functions_regardless_of_slice_boundaries(
    skewed, as_if_large
):
    ordered_window = Window.partitionBy("key").orderBy(F.asc_nulls_last("time"))
    window_exprs = {
        timeline.last_known: F.last("value", ignorenulls=True).over(ordered_window),
        timeline.previous: F.lag("value").over(ordered_window),
        timeline.following: F.lead("value").over(ordered_window),
        timeline.running_sum: F.sum("value").over(ordered_window),
        timeline.running_max: F.max("value").over(ordered_window),
        timeline.overall_sum: F.sum("value").over(Window.partitionBy("key")),
        timeline.overall_max: F.max("value").over(Window.partitionBy("key")),
    }
    expected = rows(skewed.select("*", *window_exprs.values()))
    planned_slices = Slices.plan(skewed, "key", ["time"])
    assert set(planned_slices.hot_keys) == {1, None}
    for slices in (
        planned_slices,
        Slices(),
        replace(planned_slices, cuts=planned_slices.cuts[::-2]),
    ):
        scans = {scan.__name__: scan("value") for scan in window_exprs}
        assert (
            rows(Timeline.of(skewed, "key", ["time"], slices).scan(**scans).rows)
            == expected
        )


def test_scan_after_filter_carries_values_across_empty_slices(skewed, as_if_large):
    has_value = F.col("value").isNotNull()
    result = (
        Timeline.of(skewed, "key", ["time"])
        .where(has_value)
        .scan(before=timeline.previous("time"))
    )
    ordered_window = Window.partitionBy("key").orderBy(F.asc_nulls_last("time"))
    assert rows(result.rows) == rows(
        skewed.where(has_value).select("*", F.lag("time").over(ordered_window))
    )


def test_hot_key_is_split_evenly_with_default_settings(spark):
    row_count = 1_500_000
    events_df = spark.range(row_count).selectExpr(
        "if(id % 3 = 0, -1, id div 10) AS key", "xxhash64(id) AS time"
    )
    slices = Slices.plan(events_df, "key", ["time"])
    (max_slice_rows,) = (
        slices.assign(events_df, "key", ["time"])
        .groupBy("key", SLICE)
        .count()
        .agg(F.max("count"))
        .first()
    )
    assert slices.hot_keys == (-1,)
    assert max_slice_rows < 1.5 * rows_per_slice(spark, row_count) < row_count / 10


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join_above_broadcast_limit(
    spark, skewed, as_if_large, how
):
    lookup_df = make_df(
        spark,
        [(key, str(key)) for key in (None, 1, 2, 3, 99)],
        "key long, label string",
    )
    assert rows(skew_join(skewed, lookup_df, "key", how)) == rows(
        skewed.join(lookup_df, "key", how)
    )


def test_asof_join_returns_latest_state_at_or_before_probe_time(spark, as_if_large):
    rng = Random(9)
    keys = [1, 1, 1, 2, 3, None]
    states = list(
        {(rng.choice(keys), rng.choice([None, *range(10, 60)])) for _ in range(80)}
    )
    probes = [
        (probe_id, rng.choice([*keys, 4]), rng.choice([None, 30, *range(70)]))
        for probe_id in range(200)
    ]

    def get_latest_start(key, time):
        starts = [
            start
            for state_key, start in states
            if key is not None and state_key == key and start is not None
        ]
        return max(
            (start for start in starts if time is None or start <= time), default=None
        )

    probes_df = make_df(spark, probes, "number int, key int, time int")
    states_df = make_df(spark, states, "key int, start int")
    joined_df = asof_join(probes_df, states_df, ["key"], "time", "start", into="state")
    assert rows(joined_df, "number", "state.start") == Counter(
        (probe_id, get_latest_start(key, time)) for probe_id, key, time in probes
    )
