"""Test idle and no-data alert rules and their boundary conditions in batch and streaming."""

import pytest

from hailstat.operators.alerts import AlertRules
from hailstat.operators.logs import decode_lines
from hailstat.plans import alerts as plans
from hailstat.sources.files import read_log_files
from hailstat.streaming.alerting import ALERT_LOG, start_watchdog, watch_until_alert
from hailstat.streaming.runner import create_tick_stream
from hailstat.tables import TOO_LATE_FOR_ALERTS, WATCHDOG_ALERTS
from tests.compare import assert_rows
from tests.rows import add_file, at, event, message, report

IDLE_ONLY_RULES = AlertRules(idle_seconds=10, silence_seconds=10_000)


def punctual(*events: tuple[float, str | None]) -> list[dict]:
    return [message(seconds, event(seconds, status)) for seconds, status in events]


def test_idle_alert_fires_only_above_threshold(spark, dataset):
    idle_reports = [
        report(seconds, vehicle_id=f"{duration} s")
        for duration in (5, 10, 15)
        for seconds in (0, duration)
    ]
    alerts_df = plans.idle_alerts(
        spark, dataset(raw_telemetry=idle_reports), threshold=10
    )
    assert_rows(alerts_df.select("vehicle_id", "idle_seconds"), [("15 s", 15.0)])


@pytest.mark.parametrize("form", [plans.alert_feed, plans.alert_watcher])
def test_idle_episode_alerts_once_and_ends_on_status_change(spark, dataset, form):
    messages = punctual(
        *((seconds, "idle") for seconds in (0, 3, 6, 9, 12, 15)),
        (18, None),
        (21, "idle"),
        (30, "IDLE"),
        (33, "idle"),
        (45.25, "idle"),
    )
    assert_rows(
        form(spark, dataset(telemetry_messages=messages), IDLE_ONLY_RULES),
        [
            (
                "vehicle_idle_threshold",
                "veh_0001",
                at(12),
                12.0,
                '{"idle_seconds":12.0}',
            ),
            (
                "vehicle_idle_threshold",
                "veh_0001",
                at(45.25),
                12.2,
                '{"idle_seconds":12.2}',
            ),
        ],
    )


@pytest.mark.parametrize(
    ("limit", "raised_at"),
    [(30, [70, 76]), (10, [11, 17, 23, 29, 46, 52, 58, 64, 70, 76])],
)
def test_no_data_alerts_repeat_until_any_message_arrives(
    spark, dataset, limit, raised_at
):
    messages = [message(0, event(0)), message(35, None), message(82, "made-up noise")]
    rules = AlertRules(silence_seconds=limit)
    alerts_df = plans.alert_feed(spark, dataset(telemetry_messages=messages), rules)
    expected = [("no_data", "system", at(seconds)) for seconds in raised_at]
    assert_rows(alerts_df.select("rule", "vehicle_id", "created_at"), expected)


def test_counts_all_alerts_in_multi_week_outage(spark, dataset):
    data_dir = dataset(
        telemetry_messages=[message(0, None), message(35 + 6 * 250_000, None)]
    )
    assert_rows(plans.alert_counts(spark, data_dir).select("alerts"), [(250_000,)])
    assert_rows(plans.no_data_alerts(spark, data_dir).select("alerts"), [(250_000,)])


def test_idle_episode_persists_across_restarts_and_is_logged_once(
    spark, dataset, warehouse
):
    data_dir = dataset()
    for seconds in (0, 11, 30):
        add_file(data_dir, "telemetry_messages", punctual((seconds, "idle")))
        alerts_df = plans.alert_watcher(spark, data_dir, IDLE_ONLY_RULES, warehouse)
    assert_rows(alerts_df.select("created_at", "seconds"), [(at(11), 11.0)])

    logs_df = decode_lines(read_log_files(spark, warehouse.path(ALERT_LOG)))
    expected = [("WARNING", "vehicle_idle_threshold", at(11))]
    assert_rows(logs_df.select("level", "alert_rule", "logged_at"), expected)


def test_late_event_ending_idle_episode_retracts_alert(spark, dataset, warehouse):
    data_dir = dataset(telemetry_messages=punctual((0, "idle"), (610, "idle")))
    alerts_df = plans.idle_alerts_stream(spark, data_dir, warehouse)
    assert_rows(alerts_df.select("idle_since", "alerted_at"), [(at(0), at(610))])

    late_message = message(640, event(590, "enroute"))
    too_late_message = message(900, event(700, "on_trip"))
    on_time_messages = punctual((1211, "idle"), (1300, "idle"))
    add_file(
        data_dir,
        "telemetry_messages",
        [late_message, too_late_message, *on_time_messages],
    )
    alerts_df = plans.idle_alerts_stream(spark, data_dir, warehouse)

    assert_rows(alerts_df.select("idle_since", "alerted_at"), [(at(610), at(1211))])
    assert_rows(TOO_LATE_FOR_ALERTS.read(warehouse).select("status"), [("on_trip",)])


def test_restarts_do_not_duplicate_event_time_alerts(spark, dataset, warehouse, logged):
    data_dir = dataset(telemetry_messages=punctual((0, "idle")))
    for seconds in (610, 620, 900):
        add_file(data_dir, "telemetry_messages", punctual((seconds, "idle")))
        alerts_df = plans.idle_alerts_stream(spark, data_dir, warehouse)
        assert_rows(alerts_df.select("alerted_at", "idle_seconds"), [(at(610), 610.0)])
    assert not logged("vehicles rewound")


@pytest.mark.parametrize(
    ("lag", "delivering", "rewound"),
    [(100, False, 0), (1000, True, 0), (1000, False, 1)],
)
def test_rewinds_vehicles_only_after_long_partition_inactivity(
    spark, dataset, warehouse, logged, lag, delivering, rewound
):
    rules = AlertRules(idle_seconds=10, silence_seconds=5000)
    other_messages = [
        message(seconds, event(seconds, vehicle_id="other")) for seconds in (1, 20)
    ]
    data_dir = dataset(
        telemetry_messages=[message(0, event(0), partition_id=1), *other_messages]
    )
    plans.alert_watcher(spark, data_dir, rules, warehouse)
    lagging_messages = [message(2, None, partition_id=1)] * delivering
    add_file(
        data_dir, "telemetry_messages", [message(lag, event(lag)), *lagging_messages]
    )
    assert plans.alert_watcher(spark, data_dir, rules, warehouse).count() == 2

    add_file(
        data_dir,
        "telemetry_messages",
        [message(5, event(5, "enroute"), partition_id=1)],
    )
    alerts_df = plans.alert_watcher(spark, data_dir, rules, warehouse)
    assert_rows(alerts_df.select("vehicle_id", "created_at"), [("other", at(20))])
    assert [record["count"] for record in logged("vehicles rewound")] == [1] * rewound


def test_watchdog_does_not_alert_on_active_stream_and_logs_timeout(
    spark, warehouse, logged
):
    rules = AlertRules(silence_seconds=1, check_every_seconds=1)
    watchdog = start_watchdog(create_tick_stream(spark), warehouse, rules)
    while len(watchdog.recentProgress) < 4:
        assert not watchdog.awaitTermination(0.5)
    watch_until_alert(watchdog, warehouse, seconds=0)
    assert WATCHDOG_ALERTS.read(warehouse).isEmpty() and not watchdog.isActive
    assert len(logged("watch ended without an alert")) == 1


def test_watchdog_alerts_during_ongoing_outage(spark, dataset):
    rules = AlertRules(silence_seconds=2, check_every_seconds=1)
    data_dir = dataset(telemetry_messages=punctual((0, "idle")))
    alerts = plans.no_data_watchdog_live(spark, data_dir, rules).collect()
    assert {(alert.rule, alert.vehicle_id) for alert in alerts} == {
        ("no_data", "system")
    }
    assert all(alert.seconds >= 2 for alert in alerts)
