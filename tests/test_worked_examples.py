"""Test each query's boundary conditions against hand-computed results."""

import math

import pytest

from hailstat.plans import alerts, health, profitability, trips, utilization
from tests.compare import assert_rows
from tests.rows import at, event, loaded_cost, message, report

MINUTES = [
    report(0, "idle", fare=None),
    report(30, "on_trip", trip_id="a", fare=2.5),
    report(30, "on_trip", trip_id="a", fare=2.5),
    report(59.999, None, trip_id="lingers", vehicle_id="second"),
    report(60, "on_trip", fare=None),
    report(61, "IDLE", zone=None),
    report(62, zone="Airport"),
    report(None),
    report(math.inf),
]


def test_zone_utilization(spark, dataset):
    assert_rows(
        utilization.zone_utilization(spark, dataset(raw_telemetry=MINUTES)),
        [
            (at(0), at(60), "airport", 2, 0.25, 1, 5.0),
            (at(60), at(120), "airport", 1, 0.0, 0, None),
            (at(60), at(120), None, 1, 0.0, 0, 0.0),
            (at(60), at(120), "Airport", 1, 1.0, 0, 0.0),
        ],
    )


@pytest.mark.parametrize(
    ("zone", "expected"),
    [
        ("airport", [(1, at(60), "airport"), (2, at(0), "airport")]),
        ("", [(1, at(60), "Airport"), (2, at(60), "airport"), (3, at(60), None)]),
        (None, [(1, at(60), "Airport"), (2, at(60), "airport"), (3, at(60), None)]),
        ("nowhere", []),
    ],
)
def test_live_utilization(spark, dataset, zone, expected):
    latest_df = utilization.live_utilization(
        spark, dataset(raw_telemetry=MINUTES), zone, limit=3
    )
    assert_rows(latest_df.select("row_no", "window_start", "zone"), expected)


def test_recent_alerts(spark, dataset):
    initial_messages = [
        message(0, event(0, vehicle_id=name)) for name in ("b", "a", "at the limit")
    ]
    idle_seconds = {"b": 600.25, "a": 700, "at the limit": 600}
    later_messages = [
        message(47, event(time, vehicle_id=name)) for name, time in idle_seconds.items()
    ]
    assert_rows(
        alerts.recent_alerts(
            spark,
            dataset(telemetry_messages=initial_messages + later_messages),
            limit=3,
        ),
        [
            (1, "vehicle_idle_threshold", "a", at(47), 700.0),
            (2, "vehicle_idle_threshold", "b", at(47), 600.2),
            (3, "no_data", "system", at(41), 41.0),
        ],
    )


def test_fleet_overview(spark, dataset):
    data_dir = dataset(
        telemetry_messages=[
            message(5, event(5, "idle")),
            message(6, event(5, None, zone="wins the tie", fare=99.0)),
            message(7, event(4, "on_trip")),
            message(8, event(8, vehicle_id="only live")),
        ],
        raw_telemetry=[report(0, fare=50.0, sim_day=1), report(0, fare=3.0, sim_day=2)],
        daily_costs=[
            loaded_cost(0, 1.0, 2.0, sim_day=2),
            loaded_cost(0, 4.0, vehicle_id="parked"),
        ],
    )
    assert_rows(
        profitability.fleet_overview(spark, data_dir),
        [
            ("veh_0001", None, "wins the tie", at(5), 2, 0.0, False),
            ("only live", "idle", "airport", at(8), None, None, None),
            ("parked", None, None, None, 0, -4.0, True),
        ],
    )


def test_idle_episodes(spark, dataset):
    reports = [
        report(0, id=1, zone=None),
        report(90_000.5, id=2, sim_day=1),
        report(90_000.5, None, id=3),
        report(90_000.5, id=4),
        report(None, "on_trip", id=5),
    ]
    assert_rows(
        alerts.idle_episodes(spark, dataset(raw_telemetry=reports[::-1])),
        [
            ("veh_0001", 1, None, at(0), at(90_000.5), at(90_000.5), 90_000.5, 2),
            ("veh_0001", 4, "airport", at(90_000.5), at(90_000.5), None, 0.0, 1),
        ],
    )


def test_no_data_gaps(spark, dataset):
    times = [0, 30, 30, 60.125, None, 200_000]
    reports = [report(time, vehicle_id=f"at {time}") for time in times]
    assert_rows(
        alerts.no_data_gaps(spark, dataset(raw_telemetry=reports)),
        [(at(30), at(60.125), 30.125), (at(60.125), at(200_000), 199_939.875)],
    )


def test_trip_segments(spark, dataset):
    reports = [
        report(0, "on_trip", trip_id="a", fare=1.0),
        report(9000, "on_trip", trip_id="b", fare=None),
        report(9000, None),
        report(9000, "on_trip", fare=None),
        report(5, "on_trip", vehicle_id="second", trip_id="a", fare=2.0),
    ]
    assert_rows(
        trips.trip_segments(spark, dataset(raw_telemetry=reports)),
        [
            ("veh_0001", 1, at(0), at(9000), 2, 1.0, 2),
            ("veh_0001", 2, at(9000), at(9000), 1, None, 0),
            ("second", 1, at(5), at(5), 1, 2.0, 1),
        ],
    )


def test_completed_trips(spark, dataset):
    def make_trip_report(
        seconds: float, lat: float, trip_id: str = "done", **fields: object
    ) -> dict:
        return report(
            seconds, "on_trip", trip_id=trip_id, lat=lat, lon=0.0, fare=1.0, **fields
        )

    reports = [
        make_trip_report(0, 1.0, zone=None, sim_day=4),
        make_trip_report(30, 0.0),
        make_trip_report(60, 1.01),
        make_trip_report(61, 2.0, zone="after a jump", driver_id="relief"),
        make_trip_report(62, 2.0, "still open"),
        report(62, "idle"),
    ]
    distance_km = 6371 * math.radians(0.01)
    assert_rows(
        trips.completed_trips(spark, dataset(raw_telemetry=reports)),
        [
            (
                "veh_0001",
                "done",
                "drv_0001",
                4,
                at(0),
                at(61),
                None,
                "after a jump",
                4.0,
                distance_km,
            )
        ],
    )


def test_consumer_lag(spark, dataset):
    arrivals = {10: 1, 11: 2, 12: 2, 14: 5}
    commits = [(0, 10), (2, 10), (3, 13), (5.5, 11), (6, 13)]
    consumer_key = {"consumer_group": "reader", "partition_id": 0}
    data_dir = dataset(
        telemetry_messages=[
            message(time, None, msg_offset=offset) for offset, time in arrivals.items()
        ],
        consumer_commits=[
            consumer_key
            | {"commit_id": commit_id, "committed_at": at(time), "next_offset": offset}
            for commit_id, (time, offset) in enumerate(commits)
        ],
    )
    assert_rows(
        health.consumer_lag(spark, data_dir).drop(*consumer_key, "committed_at"),
        [
            (0, None, 0, 0, False),
            (1, 13, 3, 1000, False),
            (2, 13, 0, 0, False),
            (3, 15, 4, 3500, True),
            (4, 15, 2, None, False),
        ],
    )


def test_heartbeat_stream(spark, dataset):
    messages = [
        message(9.5, event(0)),
        message(9.5, None),
        message(10, None),
        message(50, {}),
    ]
    assert_rows(
        health.heartbeat_stream(spark, dataset(telemetry_messages=messages)),
        [
            (at(0), 2, 1, 500, False),
            (at(10), 1, 0, 10_000, False),
            (at(20), 0, 0, 20_000, False),
            (at(30), 0, 0, 30_000, False),
            (at(40), 0, 0, 40_000, True),
            (at(50), 1, 0, 10_000, False),
        ],
    )
