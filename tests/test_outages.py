"""Tests that the alert job, given a clock, reports ongoing outages without duplicate alerts."""

import time

from hailstat.functions.clock import MICROS
from hailstat.operators.alerts import AlertRules
from hailstat.plans.alerts import ongoing_outage_alerts
from hailstat.sources.dataset import stream_table
from hailstat.sources.files import read_log_files
from hailstat.streaming.alerting import ALERT_LOG, start_alert_watcher
from hailstat.streaming.clocks import ReplayClock, wall_clock
from hailstat.streaming.runner import stopping
from hailstat.tables import ALERTS
from tests.compare import assert_rows
from tests.rows import T0, add_file, at, message


def test_no_duplicate_alerts_after_restart_or_when_messages_resume(
    spark, dataset, warehouse
):
    data_dir = dataset(telemetry_messages=[message(0, None)])

    def run_alert_job():
        alerts_df = ongoing_outage_alerts(
            spark, data_dir, watch_seconds=41, warehouse=warehouse
        )
        return alerts_df.select("created_at", "seconds", "ongoing")

    for _ in range(2):
        assert_rows(run_alert_job(), [(at(35), 35.0, True), (at(41), 41.0, True)])

    add_file(data_dir, "telemetry_messages", [message(47, None)])
    assert_rows(
        run_alert_job(),
        [
            (at(35), 35.0, False),
            (at(41), 41.0, False),
            (at(82), 35.0, True),
            (at(88), 41.0, True),
        ],
    )
    assert read_log_files(spark, warehouse.path(ALERT_LOG)).count() == 4


def test_backlog_does_not_trigger_outage_alert(spark, dataset, warehouse):
    data_dir = dataset(telemetry_messages=[message(0, None)])
    add_file(data_dir, "telemetry_messages", [message(30, None)])
    clock = ReplayClock(warehouse)
    clock.set((T0 + 1000) * MICROS)
    stream_df = stream_table(spark, data_dir, "telemetry_messages", files_per_batch=1)
    start_alert_watcher(stream_df, warehouse, clock=clock.readings()).awaitTermination()
    assert ALERTS.batches(warehouse).isEmpty()


def test_wall_clock_triggers_alerts_without_new_messages(spark, dataset, warehouse):
    start_time = time.time()
    data_dir = dataset(telemetry_messages=[message(int(start_time) - T0 - 33, None)])
    stream_df = stream_table(spark, data_dir, "telemetry_messages")
    watcher = start_alert_watcher(
        stream_df, warehouse, "1 second", AlertRules(), wall_clock(spark)
    )
    with stopping([watcher]):
        while ALERTS.read(warehouse).isEmpty():
            assert not watcher.awaitTermination(1) and time.time() < start_time + 120
    outage_durations = sorted(
        alert.seconds for alert in ALERTS.read(warehouse).collect()
    )
    assert outage_durations == [35.0 + 6 * i for i in range(len(outage_durations))]
    assert outage_durations[-1] <= time.time() - start_time + 34
