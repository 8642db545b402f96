"""Bitemporal history: when a state applied (valid time) and during which loads it was on record (system time).

Rebuilding the history once per load would cost events times loads, and no window function can express "the
latest earlier value among those loaded so far". Instead, Spark partitions and sorts the events, and a short
sweep (:mod:`rosterline.operators.belief_sweep`) replays the loads of each group.

Hot keys are split into valid-time slices, with a fixed size because the sweep holds one in memory. A slice
depends on the others in two ways, both of which change between loads: the values it inherits, and the time
of the first event after it. These are computed from per-slice summaries, in a tree of small groups, and passed
to the slice as silent boundary events, whose own periods are not emitted.

Within this module times are microseconds and values pass through the sweep as strings, which is fastest in Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, LongType, StringType

from rosterline.functions.time import MICROSECOND, moment, since_epoch
from rosterline.operators import belief_sweep
from rosterline.operators.history import is_active, plan_log_slices
from rosterline.operators.skew import SLICE, Slices
from rosterline.operators.staging import keep_greatest, get_valid_events
from rosterline.schemas import EMPLOYEES, ChangeLog, schema_of
from rosterline.sources.scratch import Scratch

cloudpickle.register_pickle_by_value(belief_sweep)

_BEFORE_ALL_EVENTS = -(2**63)

# Maximum number of slices whose summaries are combined in one sweep.
_GROUP_SLICES = 64


def build_bitemporal_history(raw: DataFrame, log: ChangeLog = EMPLOYEES) -> DataFrame:
    """Return one row per period version and run of consecutive loads in which it was current.

    ``known_from`` is the run's first load and ``known_to`` is the first later load without the version.
    Rows with a null ``known_to`` form the current history.
    """
    slices = plan_log_slices(raw, log, small=True)
    events = _encode(
        _usable_events(raw, log, slices), is_active(log).cast("string"), log, slices
    )
    return _replay_sliced(events, log.attributes, log.precedence[1:], slices).select(
        F.col("_key").alias(log.key),
        *log.attributes,
        F.col("_tag").cast("boolean").alias("is_active"),
        _timestamp(F.col("_time")).alias("valid_from"),
        _timestamp(F.col("_next_time")).alias("valid_to"),
        *_known_interval(),
    )


def _usable_events(raw: DataFrame, log: ChangeLog, slices: Slices) -> DataFrame:
    """Return valid events. Duplicates within a load are left to the sweep unless they would overload a task."""
    events = get_valid_events(raw, log)
    return (
        keep_greatest(events, [log.time, log.key, log.arrival], log.precedence[1:])
        if slices.flooded
        else events
    )


def _encode(
    events: DataFrame, tag: Column, log: ChangeLog, slices: Slices
) -> DataFrame:
    encoded = {
        "_key": F.col(log.key),
        "_arrival": since_epoch(log.arrival, MICROSECOND),
        "_time": since_epoch(log.time, MICROSECOND),
        "_tag": tag,
    }
    return slices.assign(events, log.key, [log.time]).withColumns(encoded)


def _timestamp(micros: Column) -> Column:
    return moment(datetime(1970, 1, 1)) + micros * F.lit(MICROSECOND)


def _known_interval() -> list[Column]:
    return [
        _timestamp(F.col("_arrival")).alias("known_from"),
        _timestamp(F.col("_until")).alias("known_to"),
    ]


def _replay(
    events: DataFrame, value_cols: Sequence[str], precedence: Sequence[str] = ()
) -> DataFrame:
    """Compute all period versions, replaying each slice of each key independently."""
    schema = schema_of(
        _key=events.schema["_key"].dataType,
        **{SLICE: IntegerType()},
        **dict.fromkeys(["_arrival", "_until", "_time", "_next_time"], LongType()),
        **dict.fromkeys(["_tag", *value_cols], StringType()),
    )
    sort_cols = ["_key", SLICE, "_arrival", "_time"]
    return (
        events.repartition("_key", SLICE)
        .sortWithinPartitions(*sort_cols, *precedence)
        .select(
            *sort_cols, "_tag", *(F.col(name).cast("string") for name in value_cols)
        )
        .mapInArrow(
            partial(belief_sweep.sweep_partition, schema=to_arrow_schema(schema)),
            schema,
        )
        .withColumns(
            {
                name: F.col(name).cast(events.schema[name].dataType)
                for name in value_cols
            }
        )
    )


def _replay_sliced(
    events: DataFrame,
    attributes: Sequence[str],
    precedence: Sequence[str],
    slices: Slices,
) -> DataFrame:
    """Compute all period versions, adding boundary events to each slice of a hot key."""
    if not slices.hot_keys:
        return _replay(events, attributes, precedence)
    scratch = Scratch(events.sparkSession)
    num_slices = len(slices.cuts) + 1
    hot_events = scratch.keep(events.where(slices.is_hot("_key")))
    arrival_window = Window.partitionBy("_key", SLICE).orderBy("_arrival")
    first_times = scratch.keep(
        hot_events.groupBy("_key", SLICE, "_arrival")
        .agg(F.min("_time").alias("_time"))
        .withColumn("_first_time", F.min("_time").over(arrival_window))
        .where(F.col("_time") == F.col("_first_time"))
        .withColumn("_first_time", F.col("_first_time").cast("string"))
    )
    targets = first_times.groupBy("_key", SLICE).agg(
        F.min("_arrival").alias("_arrival")
    )
    inherited = _forward_fill_across_slices(
        _last_values(hot_events, attributes, precedence),
        attributes,
        targets,
        num_slices,
        scratch,
    )

    def reverse_slices(df: DataFrame) -> DataFrame:
        return df.withColumn(SLICE, num_slices - 1 - F.col(SLICE))

    successors = reverse_slices(
        _forward_fill_across_slices(
            reverse_slices(first_times),
            ["_first_time"],
            reverse_slices(targets),
            num_slices,
            scratch,
        )
    )
    successors = successors.withColumn("_time", F.col("_first_time").cast("long")).drop(
        "_first_time"
    )
    boundaries = scratch.keep(
        inherited.unionByName(
            successors.dropna(subset="_time"), allowMissingColumns=True
        )
    )
    scratch.release_all_but(boundaries)
    return _replay(
        events.unionByName(boundaries, allowMissingColumns=True), attributes, precedence
    )


def _last_values(
    events: DataFrame, value_cols: Sequence[str], precedence: Sequence[str] = ()
) -> DataFrame:
    """Return the values of each slice's last period as of each load."""
    return _replay(
        events.withColumn("_tag", F.lit("summary")), value_cols, precedence
    ).where("_next_time IS NULL")


def _forward_fill_across_slices(
    summaries: DataFrame,
    value_cols: Sequence[str],
    targets: DataFrame,
    num_slices: int,
    scratch: Scratch,
) -> DataFrame:
    """Build silent events that give each slice the latest values from preceding slices as of each load.

    This applies the same forward fill one level up, treating slices as events: each slice inserts an empty
    probe event just before its own summary to receive the filled values. Groups of slices are then treated
    as slices, recursively, until one group remains.
    """
    position = {
        SLICE: F.floor(F.col(SLICE) / _GROUP_SLICES).cast("int"),
        "_time": F.col(SLICE).cast("long") * 2,
    }
    probes = targets.withColumns({**position, "_tag": F.lit("question")})
    states = summaries.select("_key", SLICE, "_arrival", *value_cols)
    states = states.withColumns(
        {**position, "_time": position["_time"] + 1, "_tag": F.lit(belief_sweep.SILENT)}
    )
    if num_slices > _GROUP_SLICES:
        states = scratch.keep(states)
        groups = probes.groupBy("_key", SLICE).agg(F.min("_arrival").alias("_arrival"))
        inherited = _forward_fill_across_slices(
            _last_values(states, value_cols),
            value_cols,
            groups,
            -(-num_slices // _GROUP_SLICES),
            scratch,
        )
        states = states.unionByName(inherited)
    return _replay(
        states.unionByName(probes, allowMissingColumns=True), value_cols
    ).select(
        "_key",
        F.shiftright("_time", 1).cast("int").alias(SLICE),
        "_arrival",
        *value_cols,
        F.lit(_BEFORE_ALL_EVENTS).alias("_time"),
        F.lit(belief_sweep.SILENT).alias("_tag"),
    )
