"""Seeded generators for small synthetic input tables with many data quality issues.

Values are sampled from short lists, so ties, duplicates and timestamps exactly on a reporting boundary are common.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from rosterline import schemas
from rosterline.queries.histories import ORDERS
from tests.support import Event, write_parquet

HOT_EMPLOYEE = 100

_IDS = [None, -7, 0, 2**40, *range(101, 131)]
_NAMES = [None] * 3 + [
    "",
    "Ada Oak",
    "ada oak",
    "Ada Oak ",
    "René",
    "René",
    'O"Dd, X',
    "\U0001f600",
]
_DEPARTMENTS = [None, None, None, "", "Sales", "sales", " Sales", "Legal", "Platform"]
_SALARIES = [None] * 5 + [
    Decimal(text) for text in ("0", "-5.25", "0.01", "50000", "61000.50", "99999999.99")
]
_OPERATIONS = ["update"] * 5 + [
    "create",
    "CREATE",
    "Update",
    "delete",
    "DELETE",
    "delete ",
    "",
    "upsert",
    None,
]

_BOUNDARIES = [
    datetime(2023, 1, 1),
    datetime(2024, 1, 1),
    datetime(2024, 3, 1),
    datetime(2025, 1, 1),
]
_BOUNDARY_OFFSETS = [
    timedelta(microseconds=micros)
    for micros in (-1_000_001, -1_000_000, -999_999, -1, 0, 1, 1_800_000_000)
]
_LOAD_TIMES = [
    *_BOUNDARIES,
    *(
        datetime(2023, 2, 3) + timedelta(days=61 * step, microseconds=step)
        for step in range(15)
    ),
    *(
        datetime(2025, 3, 10),
        datetime(2025, 3, 17),
        datetime(2025, 6, 1),
        datetime(2025, 6, 24),
        datetime(2025, 7, 1),
    ),
]


def _random_employee_id(rng: Random) -> int | None:
    return HOT_EMPLOYEE if rng.random() < 1 / 3 else rng.choice(_IDS)


def _random_time(rng: Random) -> datetime | None:
    draw = rng.random()
    if draw < 0.06:
        # The last timestamp falls in a daylight saving time gap in America/New_York.
        return rng.choice(
            [
                None,
                datetime(1970, 1, 1),
                datetime(2099, 12, 31),
                datetime(2024, 3, 10, 2, 30),
            ]
        )
    if draw < 0.5:
        return rng.choice(_BOUNDARIES) + rng.choice(_BOUNDARY_OFFSETS)
    return datetime(2022, 12, 1) + timedelta(hours=331 * rng.randrange(72))


def _random_attributes(rng: Random) -> tuple:
    return rng.choice(_NAMES), rng.choice(_DEPARTMENTS), rng.choice(_SALARIES)


def generate_raw_events(seed: float, count: int = 300) -> list[Event]:
    """Generate raw events with exact duplicates and conflicting versions, both within and across loads."""
    rng = Random(seed)
    events = []
    while len(events) < count:
        payload = (*_random_attributes(rng), rng.choice(_OPERATIONS))
        new_event = Event(
            _random_employee_id(rng),
            *payload,
            _random_time(rng),
            rng.choice(_LOAD_TIMES),
        )
        duplicate = rng.choice(events or [new_event])
        correction = new_event._replace(key=duplicate.key, time=duplicate.time)
        events.append(
            rng.choice(
                [new_event] * 7
                + [
                    duplicate,
                    correction,
                    correction._replace(arrival=duplicate.arrival),
                ]
            )
        )
    return events


def _generate_v2_events(rng: Random) -> list[tuple]:
    load_times = [max(_LOAD_TIMES) + timedelta(days=days) for days in (-1, 0, 1, 2, 3)]
    v2_events = []
    for event in generate_raw_events(rng.random(), 150):
        salary = rng.choice([event.salary, Decimal("9999999999.99")])
        manager_id = _random_employee_id(rng)
        v2_events.append(
            (
                *event[:3],
                salary,
                manager_id,
                event.operation,
                event.time,
                rng.choice(load_times),
            )
        )
    return v2_events


def _generate_periods(rng: Random) -> list[tuple]:
    periods = [
        (
            event.key,
            *event[1:4],
            rng.choice([True, True, False, None]),
            event.time,
            rng.choice([None, _random_time(rng)]),
        )
        for event in generate_raw_events(rng.random(), 200)
    ]
    return periods + periods[:30] + periods[:5]


def _generate_payslips(rng: Random) -> list[tuple]:
    payslips = []
    for payslip_id in range(200):
        start = date(rng.choice([2023, 2024]), rng.choice([2, 6, 12]), 1)
        end = start + timedelta(days=rng.choice([-3, -1, 0, 14, 28, 30, 30, 400]))
        pay_period = rng.choice([(start, end)] * 10 + [(None, end), (start, None)])
        paid_at = rng.choice([_random_time(rng), rng.choice(_LOAD_TIMES)])
        payslips.append(
            (
                payslip_id,
                _random_employee_id(rng),
                *pay_period,
                rng.choice(_SALARIES),
                paid_at,
            )
        )
    return payslips + payslips[:20]


def _generate_requests(rng: Random) -> list[tuple]:
    id_lookups = [
        (_random_employee_id(rng), None, _random_time(rng)) for _ in range(150)
    ]
    name_lookups = [
        (None, name, None) for name in (*_NAMES[3:-1], *_NAMES[3:5], "Nobody")
    ]
    return [
        (request_id, *request)
        for request_id, request in enumerate(id_lookups + name_lookups)
    ]


def _generate_orders(rng: Random) -> list[tuple]:
    statuses = ["O", "F", "f", "F ", None]
    prices = [None, None, 0.0, -1.5, 1e300]
    return [
        (
            order_id,
            event.key,
            rng.choice(statuses),
            rng.choice(prices),
            event.time,
            event.department,
        )
        for order_id, event in enumerate(generate_raw_events(rng.random(), 150))
    ]


def generate_extracts(seed: float) -> list[tuple]:
    """Generate four extracts with missing employees and conflicting rows, plus a fifth with only a null-key row."""
    rng = Random(seed)
    random_rows = [
        (rng.choice(_BOUNDARIES), _random_employee_id(rng), *_random_attributes(rng))
        for _ in range(200)
    ]
    recurring_rows = [
        (extract_ts, 500, "Ada Oak", rng.choice([None, "Sales"]), None)
        for extract_ts in _BOUNDARIES
    ]
    return [
        *random_rows,
        *random_rows[:10],
        *recurring_rows,
        (datetime(2024, 2, 1), None, "nobody's", None, None),
    ]


def write_tables(data_dir: Path, seed: int = 1) -> str:
    """Write all query input tables as Parquet and return the directory path."""
    rng = Random(seed)
    tables = {
        "raw_employee_events": (
            generate_raw_events(rng.random(), 600),
            schemas.EMPLOYEES.schema,
        ),
        "late_employee_events": (
            generate_raw_events(rng.random(), 60),
            schemas.EMPLOYEES.batch_schema,
        ),
        "employee_events_v2": (_generate_v2_events(rng), schemas.EMPLOYEES_V2.schema),
        "imported_history": (_generate_periods(rng), schemas.IMPORTED_PERIODS),
        "payslips": (_generate_payslips(rng), schemas.PAYSLIPS),
        "lookup_requests": (_generate_requests(rng), schemas.LOOKUP_REQUESTS),
        "departments": (
            [("Sales", "Market"), ("Legal", "Office"), ("Platform", "Office")],
            schemas.DEPARTMENTS,
        ),
        "orders": (_generate_orders(rng), ORDERS.schema),
        "workforce_extracts": (generate_extracts(rng.random()), schemas.EXTRACTS),
    }
    for name, (records, schema) in tables.items():
        write_parquet(data_dir / f"{name}.parquet", records, schema)
    return str(data_dir)
