"""Pure-Python reference implementations of the models, written for clarity and used to verify the Spark jobs."""

from __future__ import annotations

from collections import Counter, namedtuple
from collections.abc import Iterable, Sequence
from itertools import groupby

from rosterline import Warehouse
from tests.support import Event, rows

Period = namedtuple("Period", "key name department salary active start end progress")


def is_valid_event(row: Event) -> bool:
    return row.key is not None and row.time is not None


def staging(log: Iterable[Event]) -> list[Event]:
    def precedence_key(row: Event) -> list[tuple]:
        values = (row.arrival, row.name, row.department, row.salary, row.operation)
        return [(value is not None, value) for value in values]

    cleaned_events = [
        row._replace(operation=row.operation and row.operation.lower())
        for row in log
        if is_valid_event(row)
    ]
    latest_by_key = {
        (row.key, row.time): row for row in sorted(cleaned_events, key=precedence_key)
    }
    return [latest_by_key[event_key] for event_key in sorted(latest_by_key)]


def history(log: Iterable[Event]) -> list[Period]:
    periods = []
    for key, events in groupby(staging(log), lambda row: row.key):
        events = list(events)
        latest_arrival = max(row.arrival for row in events)
        filled_values = (None, None, None)
        for row, end in zip(events, [*(row.time for row in events[1:]), None]):
            filled_values = tuple(
                old if new is None else new for new, old in zip(row[1:4], filled_values)
            )
            is_active = None if row.operation is None else row.operation != "delete"
            periods.append(
                Period(key, *filled_values, is_active, row.time, end, latest_arrival)
            )
    return periods


def current_state(log: Iterable[Event]) -> list[tuple]:
    return [
        (*period[:4], period.start, period.active, period.progress)
        for period in history(log)
        if not period.end
    ]


def bitemporal_history(log: Sequence[Event]) -> list[tuple]:
    """Rebuild the history after each load and record the system-time interval of each version."""
    closed_versions, open_versions = [], {}
    for load_time in sorted({row.arrival for row in log}):
        versions = {
            period[:-1]
            for period in history(row for row in log if row.arrival <= load_time)
        }
        closed_versions += [
            (*version, start, load_time)
            for version, start in open_versions.items()
            if version not in versions
        ]
        open_versions = {
            version: open_versions.get(version, load_time) for version in versions
        }
    return closed_versions + [
        (*version, start, None) for version, start in open_versions.items()
    ]


def assert_warehouse_matches_log(warehouse: Warehouse, log: Sequence[Event]) -> None:
    """Assert that all four warehouse tables match a full rebuild from the log."""
    assert rows(warehouse.staging.read()) == Counter(staging(log))
    assert rows(warehouse.history.read()) == Counter(history(log))
    assert rows(warehouse.current_state.read()) == Counter(current_state(log))
    assert rows(warehouse.quarantine.read().drop("reasons")) == Counter(
        row for row in log if not is_valid_event(row)
    )
