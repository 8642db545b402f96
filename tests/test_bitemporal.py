"""Tests comparing bitemporal history with a full rebuild after every load."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from rosterline.operators.belief_sweep import sweep_timeline
from rosterline.operators.bitemporal import build_bitemporal_history
from tests import brute_force, odd_data
from tests.support import Event, parse_ts, make_event, make_df, rows

_VALUE = st.sampled_from([None, "a", "b"])
_ARRIVAL_AND_TIME = st.tuples(st.integers(1, 5), st.integers(1, 7))


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        _ARRIVAL_AND_TIME, st.tuples(st.booleans(), st.tuples(_VALUE, _VALUE, _VALUE))
    )
)
def test_sweep_matches_full_rebuild_per_load(payloads):
    events = [
        ((1,), *timestamps, active, values)
        for timestamps, (active, values) in sorted(payloads.items())
    ]
    raw_events = [
        Event(1, *values, "" if active else "delete", time, arrival)
        for _, arrival, time, active, values in events
    ]
    versions = [
        (key, *values, active, valid_from, valid_to, known_from, known_to)
        for key, known_from, known_to, valid_from, valid_to, active, *values in sweep_timeline(
            (1,), events
        )
    ]
    assert Counter(versions) == Counter(brute_force.bitemporal_history(raw_events))


def test_state_propagates_across_hot_key_slices_for_each_load(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("rosterline.operators.bitemporal._GROUP_SLICES", 8)
    # Null out most names so they must be forward-filled across several slices.
    events = [
        event if i % 25 == 0 else event._replace(name=None)
        for i, event in enumerate(odd_data.generate_raw_events(4))
    ]
    assert rows(build_bitemporal_history(make_df(spark, events))) == Counter(
        brute_force.bitemporal_history(events)
    )


def test_reverted_value_creates_new_version_but_duplicate_does_not(spark):
    salary_by_load = {
        "2024-02-01": "10",
        "2024-02-02": "10",
        "2024-02-03": "20",
        "2024-02-04": "10",
    }
    events = [
        make_event(1, "2024-01-01", salary=salary, arrival=load_ts)
        for load_ts, salary in salary_by_load.items()
    ]
    assert rows(
        build_bitemporal_history(make_df(spark, events)),
        "salary",
        "known_from",
        "known_to",
    ) == Counter(
        [
            (10, parse_ts("2024-02-01"), parse_ts("2024-02-03")),
            (20, parse_ts("2024-02-03"), parse_ts("2024-02-04")),
            (10, parse_ts("2024-02-04"), None),
        ]
    )
