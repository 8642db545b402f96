"""As-of join: match each row to the state of its key in effect at its timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.operators.timeline import Timeline, last_known


def asof_join(
    probes: DataFrame,
    states: DataFrame,
    on: Sequence[str],
    probe_time: str,
    state_time: str,
    into: str,
) -> DataFrame:
    """Join each probe row to the latest row of ``states`` that starts at or before its timestamp.

    Probes and states are sorted into one timeline and states are forward-filled onto the probes,
    which avoids a per-key cross product, however many probes and states a key has.

    Args:
        on: the equi-join keys, with the entity key first. Nulls never match.
        probe_time: the lookup time column. A null value selects the latest state.
        state_time: the state's start time column, unique within ``on``.
        into: the output struct column, with the columns of ``states``; null where nothing matches.
    """
    state_rows = states.dropna(subset=[*on, state_time]).select(
        *on,
        F.col(state_time).alias("_at"),
        F.lit(-1).cast("long").alias("_turn"),
        F.struct(*states.columns).alias("_state"),
    )
    # States sort first on equal timestamps. The hash lets many probes with one timestamp be split across slices.
    probe_rows = probes.select(
        *on,
        F.col(probe_time).alias("_at"),
        F.shiftrightunsigned(F.xxhash64(*probes.columns), 1).alias("_turn"),
        F.struct(*probes.columns).alias("_probe"),
    )
    key, *other_keys = on
    combined = state_rows.unionByName(probe_rows, allowMissingColumns=True)
    filled = (
        Timeline.of(combined, key, [*other_keys, "_at", "_turn"])
        .scan(_state=last_known("_state"))
        .rows
    )
    state = F.col("_state")
    for name in other_keys:
        state = F.when(F.col("_state")[name] == F.col(name), state)
    return filled.where(F.col("_turn") >= 0).select("_probe.*", state.alias(into))
