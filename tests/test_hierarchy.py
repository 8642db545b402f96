"""Tests comparing reporting hierarchy resolution with a naive traversal of manager links."""

from collections import Counter

import pytest

from rosterline.analytics.organisation import resolve_reporting_chains, team_totals
from tests.support import make_df, rows

# A 37-edge chain, a 5-node cycle with a chain leading into it, a self-loop with a direct report, and a dangling manager ID.
MANAGERS = {
    **{employee: employee - 1 for employee in range(1, 38)},
    0: None,
    **{100 + offset: 100 + (offset + 1) % 5 for offset in range(5)},
    **{employee: employee - 1 for employee in range(105, 115)},
    200: 200,
    201: 200,
    300: 999,
    301: 999,
}


def is_active(employee):
    return {0: False, 1: None}.get(employee % 7, True)


def get_ancestors(employee):
    """Return the distinct manager IDs in an employee's reporting chain, nearest first."""
    ancestors, manager = [], MANAGERS[employee]
    while manager is not None and manager not in ancestors:
        ancestors.append(manager)
        manager = MANAGERS.get(manager)
    return ancestors


@pytest.fixture
def current(spark):
    records = [
        (employee, manager, employee or None, is_active(employee))
        for employee, manager in MANAGERS.items()
    ]
    return make_df(
        spark,
        records,
        "employee_id long, manager_id long, salary decimal(12,2), is_active boolean",
    )


def test_reporting_chains_resolve_to_root_or_cycle(current):
    expected = []
    for employee, manager in MANAGERS.items():
        chain = [employee, *get_ancestors(employee)]
        has_cycle = MANAGERS.get(chain[-1]) is not None
        expected.append(
            (
                employee,
                manager,
                *((None, None) if has_cycle else (chain[-1], len(chain) - 1)),
                has_cycle,
            )
        )
    assert rows(resolve_reporting_chains(current)) == Counter(expected)


def test_team_totals_count_active_members_once_and_exclude_manager(current):
    teams = {}
    for employee in filter(is_active, MANAGERS):
        for manager in set(get_ancestors(employee)) - {employee}:
            teams.setdefault(manager, []).append(employee)
    expected = [
        (
            manager,
            sum(MANAGERS[member] == manager for member in team),
            len(team),
            sum(team),
        )
        for manager, team in teams.items()
    ]
    assert (200, 1, 1, 201) in expected
    assert rows(team_totals(current)) == Counter(expected)
