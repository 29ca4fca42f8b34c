"""Test dashboard reads and database exports. An in-process database replaces the server."""

from datetime import UTC

import pytest

from hailstat.jobs.archive import compact_small_files, read_day
from hailstat.operators.reports import NoReportError
from hailstat.plans import alerts, utilization
from hailstat.serving import reads
from hailstat.session import create_literal_df
from hailstat.sources.jdbc import Database
from hailstat.tables import ALERTS, WATCHDOG_ALERTS
from tests.compare import assert_rows, assert_tables_equal
from tests.rows import T0, add_file, at, event, message, report


def make_silence_alerts(spark, *times: float):
    rows = [
        ("no_data", "system", at(time).replace(tzinfo=UTC), 35.0, "{}")
        for time in times
    ]
    return create_literal_df(spark, ALERTS.columns, rows)


def test_latest_rows_are_read_from_latest_hour_partitions_only(
    spark, dataset, warehouse
):
    arrivals = [3600 * hour + second for hour in range(6) for second in (100, 200)]
    data_dir = dataset(
        telemetry_messages=[message(time, event(time)) for time in arrivals]
    )
    utilization.speed_layer(spark, data_dir, warehouse)
    ALERTS.write_batch(warehouse, make_silence_alerts(spark, *arrivals), 0)

    for page_df in (
        reads.utilization(warehouse, limit=3),
        reads.alerts(warehouse, limit=3),
    ):
        partitions = {file.split("/")[-3] for file in page_df.inputFiles()}
        assert page_df.count() == 3 and partitions == {
            f"hour={T0 // 3600 + hour}" for hour in (4, 5)
        }
    assert reads.utilization(warehouse, limit=50).count() == 12


def test_small_file_compaction_preserves_results(spark, dataset, warehouse):
    data_dir = dataset()
    for second in (101, 102, 103):
        add_file(
            data_dir, "telemetry_messages", [message(second, event(second, fare=1.0))]
        )
        utilization.speed_layer(spark, data_dir, warehouse)
    compact_small_files(warehouse, day=0, min_batches=2)
    page_df = reads.utilization(warehouse)
    archived_df = read_day(warehouse, 0)
    assert len(page_df.inputFiles()) == len(archived_df.inputFiles()) == 1
    assert_rows(page_df.select("window_end", "total_fare"), [(at(110), 3.0)])
    assert archived_df.count() == 3


def test_jdbc_settings_come_from_session_and_repr_hides_password(spark, setting):
    assert Database.from_settings(spark) is None
    # Dummy URL and password; no connection is opened.
    setting("spark.hailstat.jdbc.url", "jdbc:postgresql://db.invalid/ops")
    setting("spark.hailstat.jdbc.password", "not-a-password")
    setting("spark.hailstat.jdbc.connections", 3)
    database = Database.from_settings(spark)
    assert (database.properties, database.connections) == (
        {"password": "not-a-password"},
        3,
    )
    assert "not-a-password" not in repr(database)


def test_watchdog_alerts_are_served_until_alert_job_catches_up(spark, warehouse):
    WATCHDOG_ALERTS.write_batch(warehouse, make_silence_alerts(spark, 36, 500))
    assert reads.alerts(warehouse).count() == 2
    ALERTS.write_batch(warehouse, make_silence_alerts(spark, 35, 41))
    assert_tables_equal(
        reads.alerts(warehouse).drop("row_no"), make_silence_alerts(spark, 35, 41, 500)
    )


def test_report_raises_for_empty_warehouse(warehouse):
    with pytest.raises(NoReportError):
        reads.report(warehouse)
