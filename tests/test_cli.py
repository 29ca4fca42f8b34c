"""End-to-end tests for the command-line interface."""

import json

import pytest

from hailstat import tables
from hailstat.cli import main
from hailstat.cli.live import STREAM_JOBS
from tests.compare import assert_rows
from tests.rows import add_file, cost, drop_file, event, loaded_cost, message, report


@pytest.fixture
def run(warehouse, capsys):
    """Run a CLI command against the test warehouse and return the rows it printed."""

    def run_command(*arguments: object, status: int = 0) -> list[dict]:
        assert main([*map(str, arguments), "--warehouse", warehouse.root]) == status
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


@pytest.fixture
def serving(database, setting):
    setting("spark.hailstat.jdbc.url", database.url)
    setting("spark.hailstat.jdbc.connections", 2)
    return database


@pytest.fixture
def fleet(dataset) -> str:
    trip_fields = {"trip_id": "ride", "fare": 30.0, "zone": "downtown", "sim_day": 1}
    return dataset(
        raw_telemetry=[
            report(-9, "on_trip", fare=8.0),
            report(-9, "on_trip", fare=8.0),
        ],
        daily_costs=[loaded_cost(0, 1.0)],
        telemetry_messages=[
            message(0, event(0, sim_day=1)),
            message(12, event(12, sim_day=1)),
            message(20, event(20, "on_trip", **trip_fields)),
        ],
        cost_messages=[message(0, cost(20.0)), message(1, cost(12.5, sim_day=1))],
    )


def test_streaming_jobs_populate_dashboard_and_database(run, fleet, serving):
    jobs = ["speed-layer", "alert-watcher", "vehicle-state"]
    threshold_args = ["--idle-seconds", 10, "--silence-seconds", 10]
    run("stream", *jobs, "--dataset", fleet, *threshold_args, "--publish")

    latest_rows = run("show", "utilization", "--limit", 2)
    assert [row["zone"] for row in latest_rows] == ["downtown", "airport"]
    assert [
        row["total_fare"] for row in run("show", "utilization", "--zone", "downtown")
    ] == [30]
    assert [row["rule"] for row in run("show", "alerts")] == [
        "vehicle_idle_threshold",
        "no_data",
    ]
    assert [row["status"] for row in run("show", "overview")] == ["on_trip"]
    assert serving.query("SELECT * FROM fleet_live_metrics").count() == 3
    assert serving.query("SELECT * FROM pipeline_alerts").count() == 2


def test_remaining_streaming_jobs_run_concurrently(run, fleet, warehouse):
    tested_elsewhere = {
        "speed-layer",
        "alert-watcher",
        "vehicle-state",
        "reconciler",
        "watchdog",
    }
    jobs = sorted(STREAM_JOBS.keys() - tested_elsewhere - {"catch-up"})
    run("stream", *jobs, "--dataset", fleet)
    assert tables.STREAM_HEALTH.read(warehouse).filter("input_rows > 0").count() == len(
        jobs
    )


def test_catch_up_publishes_report_and_blocks_archiver(run, fleet, serving):
    run("import", "--dataset", fleet)
    run("stream", "catch-up", "--dataset", fleet, "--publish")
    published_df = serving.query("SELECT * FROM vehicle_profitability")
    assert_rows(published_df.select("sim_day", "net_profit"), [(0, -4.0), (1, 17.5)])
    with pytest.raises(SystemExit, match="2"):
        run("stream", "archiver", "--dataset", fleet)


def test_overwriting_file_in_drop_folder_retracts_its_records(run, tmp_path):
    drop_dir = tmp_path / "drops"
    for arrival, vehicles in enumerate(["ab", "b"]):
        records = [cost(1.0, vehicle_id=vehicle) for vehicle in vehicles]
        drop_file(drop_dir / "north" / "costs_day_0.json", records, arrival)
        run("stream", "reconciler", "--drop-folder", drop_dir, "--files-overwrite")
        assert [row["vehicle_id"] for row in run("show", "report")] == list(vehicles)


def test_backlog_is_processed_in_micro_batches(run, dataset, warehouse):
    data_dir = dataset(telemetry_messages=[message(0, event(0))])
    add_file(
        data_dir, "telemetry_messages", [message(1, event(1)), message(2, event(2))]
    )
    run("stream", "archiver", "--dataset", data_dir, "--files-per-batch", 1)
    batches_df = tables.STREAM_HEALTH.read(warehouse).select("batch_id", "input_rows")
    assert_rows(batches_df, [(0, 1), (1, 2)])


def test_daily_workflow_from_import_to_restatement(
    run, fleet, warehouse, serving, tmp_path
):
    run("import", "--dataset", fleet)
    run("show", "report", status=1)

    cost_file = drop_file(
        tmp_path / "depot" / "costs_day_0000.json", [cost(6.0, tip=1)]
    )
    run("validate-costs", "--cost-files", cost_file)
    assert_rows(
        tables.COST_VIOLATIONS.read(warehouse).select("rule"), [("unknown_key",)]
    )
    run("reconcile", "--cost-files", cost_file, "--publish")
    assert [row["net_profit"] for row in run("show", "report")] == [10.0]

    run("stream", "cost-feed", "--dataset", fleet)
    run("restate", "--publish")
    assert_rows(
        serving.query('SELECT "net_profit" FROM vehicle_profitability'), [(-4.0,)]
    )

    run("close-day", "--day", 0)
    assert_rows(tables.COMPACTED_ARCHIVE.read(warehouse).select("copies"), [(2,)])


def test_reconciler_ingests_new_files_from_drop_folder(run, serving, tmp_path):
    drop_dir = tmp_path / "drops"
    for arrival, fuel in enumerate([6.0, 9.0]):
        drop_file(
            drop_dir / str(arrival) / "depot" / "costs_day_0002.json",
            [cost(fuel)],
            arrival,
        )
        run("stream", "reconciler", "--drop-folder", drop_dir, "--publish")
        assert_rows(
            serving.query('SELECT "net_profit" FROM vehicle_profitability'), [(-fuel,)]
        )


def test_reconciler_detects_files_modified_in_place(run, warehouse, tmp_path):
    def reconcile_and_get_costs() -> list[tuple]:
        run("stream", "reconciler", "--drop-folder", tmp_path / "drops")
        result_df = tables.PROFITABILITY.read(warehouse)
        return sorted(result_df.select("sim_day", "total_cost").collect())

    depot_dir = tmp_path / "drops" / "a depot"
    valid, truncated, backfill = (
        depot_dir / f"costs_day_{day}.json" for day in (1, 2, 3)
    )
    drop_file(valid, [cost(6.0)])
    truncated.write_text('[{"vehicle_id": "made up and cut o')
    backfill.touch()
    assert reconcile_and_get_costs() == [(1, 6.0)]

    drop_file(valid, [cost(9.0)], arrival=1)
    drop_file(truncated, [cost(2.0)], arrival=1)
    assert reconcile_and_get_costs() == [(1, 9.0), (2, 2.0)]
    drop_file(backfill, [cost(3.0)], arrival=-30 * 86_400)
    assert reconcile_and_get_costs() == [(1, 9.0), (2, 2.0), (3, 3.0)]

    unusable_df = tables.UNUSABLE_DELIVERIES.read(warehouse).select(
        "folder", "file_day", "state"
    )
    assert_rows(
        unusable_df, [("a depot", 2, "unreadable"), ("a depot", 3, "unreadable")]
    )
    assert tables.FILE_COST_RECORDS.read(warehouse).count() == 4


def test_all_rows_are_printed_unless_limit_is_set(run, dataset):
    data_dir = dataset(
        raw_telemetry=[report(0, vehicle_id=f"veh_{n}") for n in range(200)]
    )
    assert len(run("query", "daily_profitability", "--dataset", data_dir)) == 200
    assert [row["row_no"] for row in run("show", "report")] == list(range(1, 201))
    assert len(run("sql", "SELECT * FROM vehicle_profitability", "--limit", 7)) == 7


def test_day_cycle_builds_report_from_messages(run, fleet, serving):
    run("day-cycle", "--dataset", fleet)
    run("publish")
    published_df = serving.query(
        'SELECT "sim_day", "net_profit" FROM vehicle_profitability'
    )
    assert_rows(published_df, [(1, 17.5)])


def test_logs_are_loaded(run, warehouse, tmp_path):
    (tmp_path / "made-up.log").write_text('api | {"message": "up"}\n')
    run("load-logs", "--logs", tmp_path / "made-up.log")
    assert_rows(
        tables.SERVICE_LOG.read(warehouse).select("service", "message"), [("api", "up")]
    )


def test_query_accepts_parameters_and_writes_output(spark, run, fleet, tmp_path):
    arguments = ["query", "daily_profitability", "--dataset", fleet]
    assert run(*arguments, "--set", "day=5") == []
    run(*arguments, "--output", tmp_path / "answer")
    assert_rows(
        spark.read.parquet(str(tmp_path / "answer")).select("net_profit"), [(15.0,)]
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["stream", "speed-layer"], "Kafka servers"),
        (["stream", "speed-layer", "archiver"], "only one"),
        (["publish"], "spark.hailstat.jdbc.url"),
        (
            ["query", "speed_layer", "--dataset", "nowhere", "--set", "colour=red"],
            "colour",
        ),
    ],
)
def test_invalid_usage_exits_with_error_message(run, capsys, arguments, complaint):
    with pytest.raises(SystemExit, match="2"):
        run(*arguments)
    assert complaint in capsys.readouterr().err
