"""Replay the loads for one slice of an entity's timeline within a task.

Each load revisits only the periods it changes, so the cost is proportional to the events read
and the versions written, not to events times loads. This module is pickled by value for the executors and
must not import anything from the package.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa

# Tag for events that affect adjacent periods but whose own periods are not emitted.
SILENT = "silent"

_OUTPUT_BATCH_ROWS = 10_000


def sweep_timeline(entity: tuple, events: Iterable[tuple]) -> Iterator[tuple]:
    """Yield every version of each period in one timeline.

    Args:
        entity: the key fields prepended to each version.
        events: ``(entity, arrival, time, tag, values)`` sorted by arrival and time; the last event wins ties.

    Yields:
        ``(*entity, known_from, known_to, time, next_time, tag, *filled_values)``
    """
    times: list[int] = []
    latest_events: dict[int, tuple] = {}
    open_versions: dict[int, tuple] = {}
    for arrival, load in groupby(events, itemgetter(1)):
        updated_times = []
        for _, _, time, tag, values in load:
            if time not in latest_events:
                insort(times, time)
            latest_events[time] = tag, values
            updated_times.append(time)
        num_periods = len(times)
        for time in updated_times:
            # Start at the previous period, whose end may have moved, and continue until nothing changes.
            first_index = max(bisect_left(times, time) - 1, 0)
            filled = open_versions[times[first_index - 1]][3] if first_index else None
            for index in range(first_index, num_periods):
                start = times[index]
                end = times[index + 1] if index + 1 < num_periods else None
                tag, values = latest_events[start]
                if filled is not None and None in values:
                    values = tuple(
                        [
                            old if new is None else new
                            for new, old in zip(values, filled)
                        ]
                    )
                filled = values
                if start in open_versions:
                    known_from, old_end, old_tag, old_values = open_versions[start]
                    if old_end == end and old_tag == tag and old_values == values:
                        if start >= time:
                            break
                        continue
                    if old_tag != SILENT:
                        yield *entity, known_from, arrival, start, old_end, old_tag, *old_values
                open_versions[start] = arrival, end, tag, values
    for start, (known_from, end, tag, values) in open_versions.items():
        if tag != SILENT:
            yield *entity, known_from, None, start, end, tag, *values


def _events(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        key, slice_id, arrival, time, tag, *values = (
            column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns
        )
        yield from zip(zip(key, slice_id), arrival, time, tag, zip(*values))


def sweep_partition(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Sweep each timeline in a partition sorted by key, slice, arrival and time."""
    timelines = groupby(_events(batches), itemgetter(0))
    versions = (
        version
        for entity, events in timelines
        for version in sweep_timeline(entity, events)
    )
    while rows := list(islice(versions, _OUTPUT_BATCH_ROWS)):
        yield pa.record_batch(
            [pa.array(column, field.type) for column, field in zip(zip(*rows), schema)],
            schema,
        )
