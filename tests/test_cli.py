"""CLI tests for the README walkthrough: seed, run, query, generate data and process late-arriving events."""

from collections import Counter

import pytest

from rosterline import Questions, Warehouse, open_views
from rosterline.cli import DATA_TESTS_FAILED, main
from rosterline.quality.data_tests import accepted_values
from rosterline.schemas import EMPLOYEES, EMPLOYEES_V2
from tests.support import parse_ts, make_event, make_df, rows, write_parquet

# Two fictional employees: one with a raise, a delete and a rehire, the other with a department transfer.
SEED_CSV = """\
employee_id,full_name,department,salary,_de_source_operation,_de_source_datetime
101,Alice Johnson,Engineering,75000,create,2024-01-10 09:00:00
102,Bob Smith,Sales,65000,create,2024-01-12 10:00:00
101,Alice Johnson,Engineering,85000,update,2024-02-15 14:00:00
101,Alice Johnson,Engineering,85000,delete,2024-03-01 08:00:00
101,Alice Johnson,Platform,95000,update,2024-03-20 11:00:00
102,Bob Smith,Marketing,72000,update,2024-04-05 16:00:00
"""

ALICE = (101, "Alice Johnson")
BOB = (102, "Bob Smith")
STAFF = [(*ALICE, "Platform", 95000), (*BOB, "Marketing", 72000)]
ALICES_PERIODS = [
    (
        *ALICE,
        "Engineering",
        75000,
        parse_ts("2024-01-10 09:00"),
        parse_ts("2024-02-15 14:00"),
        None,
    ),
    (
        *ALICE,
        "Engineering",
        85000,
        parse_ts("2024-02-15 14:00"),
        parse_ts("2024-03-01 08:00"),
        75000,
    ),
    (
        *ALICE,
        "Engineering",
        85000,
        parse_ts("2024-03-01 08:00"),
        parse_ts("2024-03-20 11:00"),
        85000,
    ),
    (*ALICE, "Platform", 95000, parse_ts("2024-03-20 11:00"), None, 85000),
]

# Each case is (view name, CLI command and the arguments that follow the target path, expected rows).
QUERY_CASES = [
    ("active_employee_lookup", ["employee", "102"], STAFF[1:]),
    ("active_employees", ["staff"], STAFF),
    ("highest_paid_employee", ["highest-paid"], STAFF[:1]),
    ("salary_history_by_name", ["salary-history", "Alice Johnson"], ALICES_PERIODS),
    ("active_employees_as_of", ["staff-at", "2024-12-31T23:59:59"], STAFF),
    (
        "first_state_by_name",
        ["first-state", "Alice Johnson"],
        [(*ALICE, "Engineering", 75000)],
    ),
    (
        "employee_state_at_time",
        ["state-at", "102", "2024-01-12T15:00"],
        [(*BOB, "Sales", 65000)],
    ),
]


@pytest.fixture(scope="module")
def seeded(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("seeded")
    (base_dir / "seed.csv").write_text(SEED_CSV)
    assert (
        main(
            [
                "seed",
                f"{base_dir}/raw",
                f"{base_dir}/seed.csv",
                "--rejects",
                f"{base_dir}/rejects",
            ]
        )
        == 0
    )
    assert main(["run", f"{base_dir}/raw", f"{base_dir}/target"]) == 0
    warehouse = Warehouse(spark, f"{base_dir}/target")
    Questions(
        102,
        "Alice Johnson",
        parse_ts("2024-01-12 15:00"),
        parse_ts("2024-12-31 23:59:59"),
    ).store(warehouse)
    open_views(spark, warehouse.location)
    return warehouse.location


@pytest.mark.parametrize(
    "view, command, answer", QUERY_CASES, ids=[view for view, *_ in QUERY_CASES]
)
def test_query_commands_and_views_return_expected_rows(
    spark, seeded, tmp_path, view, command, answer
):
    assert (
        main([command[0], seeded, *command[1:], "--output", str(tmp_path / "answer")])
        == 0
    )
    assert (
        rows(spark.read.parquet(str(tmp_path / "answer")))
        == rows(spark.table(view))
        == Counter(answer)
    )


def test_salary_history_prints_in_chronological_order(seeded, capsys):
    main(["salary-history", seeded, "Alice Johnson"])
    start_times = [
        line.split("|")[5]
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("|101")
    ]
    assert start_times == [str(period[4]) for period in ALICES_PERIODS]


def test_sql_command_can_query_views(seeded, capsys):
    assert (
        main(
            [
                "sql",
                seeded,
                "SELECT concat(count(*), ' events') FROM forward_fill_events",
            ]
        )
        == 0
    )
    assert "6 events" in capsys.readouterr().out


def only_sales(_spark):
    return {
        "current_state": [accepted_values("department", ["Sales"]).named("only_sales")]
    }


def test_custom_suite_determines_exit_code(seeded, capsys):
    assert (
        main(["test", seeded, "--suite", f"{__name__}:only_sales"]) == DATA_TESTS_FAILED
    )
    assert "only_sales(department) FAILED for 2" in capsys.readouterr().out


def test_generated_late_events_split_only_first_period(raw, warehouse, capsys):
    run_command = ["run", raw.table.path, warehouse.location]
    for command in (
        ["create-raw", raw.table.path],
        ["generate", raw.table.path],
        run_command,
    ):
        assert main(command) == 0
    columns = ["employee_id", "salary", "valid_from", "valid_to"]
    before = rows(warehouse.history.read(), *columns)
    assert (
        main(["generate-late", raw.table.path, "1128", "1178"])
        == main(run_command)
        == 0
    )
    after = rows(warehouse.history.read(), *columns)
    assert "history: 2 employees recomputed" in capsys.readouterr().out
    assert after.total() == before.total() + 2
    assert after - before == Counter(
        [
            (
                1128,
                57896,
                parse_ts("2024-01-01 11:35:36"),
                parse_ts("2024-01-16 11:35:36"),
            ),
            (
                1128,
                99128,
                parse_ts("2024-01-16 11:35:36"),
                parse_ts("2024-01-31 11:35:36"),
            ),
            (
                1178,
                58246,
                parse_ts("2024-01-01 12:06:26"),
                parse_ts("2024-01-16 12:06:26"),
            ),
            (
                1178,
                99178,
                parse_ts("2024-01-16 12:06:26"),
                parse_ts("2024-01-31 12:06:26"),
            ),
        ]
    )


def test_data_test_failure_sets_exit_code_until_load_is_rolled_back(
    raw, warehouse, tmp_path
):
    write_parquet(
        tmp_path / "batch.parquet",
        [make_event(1, "2024-01-01", operation="upsert")],
        EMPLOYEES.batch_schema,
    )
    main(["create-raw", raw.table.path])
    main(
        [
            "append",
            raw.table.path,
            str(tmp_path / "batch.parquet"),
            "--name",
            "bad",
            "--loaded-at",
            "2025-01-01",
        ]
    )
    assert main(["run", raw.table.path, warehouse.location]) == DATA_TESTS_FAILED
    assert (
        main(
            ["rollback", raw.table.path, warehouse.location, "2025-01-01", "2025-01-02"]
        )
        == 0
    )
    assert main(["test", warehouse.location]) == 0


def test_evolved_schema_is_declared_once_and_preserved_by_later_commands(
    spark, raw, warehouse, tmp_path
):
    delete_event = make_event(2, "2023-01-01", operation="delete", arrival="2024-01-01")
    erroneous_event = make_event(1, "2020-01-01", arrival="2024-06-01")
    raw.create(
        make_df(
            spark,
            [
                make_event(1, "2024-01-01", "Ada", "Sales", "10"),
                erroneous_event,
                delete_event,
            ],
        )
    )
    path_args = [raw.table.path, warehouse.location]
    assert main(["run", *path_args]) == 0
    v2_event = (1, None, "C7", 5_000_000_000, 2, "update", parse_ts("2024-02-01"))
    write_parquet(tmp_path / "batch.parquet", [v2_event], EMPLOYEES_V2.batch_schema)
    schema_args = [
        "--attributes",
        "full_name string, cost_center string, salary decimal(12,2), manager_id bigint",
    ]
    assert (
        main(
            [
                *schema_args,
                "append",
                raw.table.path,
                str(tmp_path / "batch.parquet"),
                "--name",
                "first",
            ]
        )
        == 0
    )
    with pytest.raises(ValueError, match=r"new columns \(cost_center, manager_id\)"):
        main(["run", *path_args])
    assert main([*schema_args, "run", *path_args]) == 0

    for command, *args in (
        ["run"],
        ["purge", "2024-01-01"],
        ["rollback", "2024-06-01", "2024-06-02"],
    ):
        assert main([command, *path_args, *args]) == 0
    assert rows(warehouse.history.read(), *EMPLOYEES_V2.attributes) == Counter(
        [("Ada", None, 10, None), ("Ada", "C7", 5_000_000_000, 2)]
    )


def test_csv_streams_through_raw_log_to_marts_without_duplicates_after_purge(
    raw, warehouse, tmp_path
):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/seed.csv").write_text(
        f"{SEED_CSV}7,Cy Marrow,,,delete,2020-01-01 00:00:00\n,No Id,,,,\n"
    )
    path_args = [
        raw.table.path,
        f"{tmp_path}/inbox",
        "--rejects",
        f"{tmp_path}/rejects",
    ]
    stream_command = [
        "stream",
        f"{raw.table.path}/data",
        warehouse.location,
        "--checkpoint",
        f"{tmp_path}/marts",
    ]
    assert main(["stream-csv", *path_args, "--checkpoint", f"{tmp_path}/ingest"]) == 0
    assert (
        main(stream_command)
        == main(["purge", raw.table.path, warehouse.location, "2021-01-01"])
        == main(stream_command)
        == 0
    )
    assert rows(
        warehouse.current_state.read(), "employee_id", *EMPLOYEES.attributes
    ) == Counter(STAFF)
    assert rows(warehouse.quarantine.read(), "full_name") == {("No Id",): 1}


def test_runs_query_by_name(spark, odd_dir, capsys):
    assert main(["query", "audits.arrival_lag_profile", odd_dir]) == 0
    assert "beyond_week" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="2"):
        main(["query", "audits.nothing", odd_dir])
