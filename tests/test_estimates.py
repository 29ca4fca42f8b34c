"""Tests that approximate queries match the exact results within their stated error bounds."""

import pytest

from hailstat.plans import health, health_sql, utilization, utilization_sql
from tests.compare import assert_tables_equal, index_by_key, plain, run_sql
from tests.rows import event, message, report, write_dataset


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write a dataset with a few high-cardinality groups, forcing the sketches to approximate."""

    def make_fields(n: int) -> dict:
        vehicle = f"loud_{n % 97 % 9 * (n % 11)}" if n % 3 == 0 else f"veh_{n % 14_000}"
        return {"vehicle_id": vehicle, "trip_id": f"trip_{n // 3}", "sim_day": n % 2}

    return write_dataset(
        tmp_path_factory.mktemp("crowded"),
        raw_telemetry=[
            report(n / 8, "on_trip", **make_fields(n)) for n in range(40_000)
        ],
        telemetry_messages=[
            message(n / 1000, event(-(n * n % 9973) / 8, "on_trip", **make_fields(n)))
            for n in range(20_000)
        ],
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowded_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_estimates(
    result, exact, key_cols: list[str], approx_cols: list[str]
) -> None:
    result = plain(result)
    assert_tables_equal(
        result.drop_columns(approx_cols), exact.drop_columns(approx_cols)
    )
    exact_by_key = index_by_key(exact, *key_cols)
    for key, row in index_by_key(result, *key_cols).items():
        for column in approx_cols:
            expected = exact_by_key[key][column]
            assert abs(row[column] - expected) <= (
                max(2, 0.15 * expected) if expected else 0
            )


def test_live_metrics(spark, data_dir):
    assert_estimates(
        utilization.speed_layer(spark, data_dir),
        run_sql(utilization_sql.ZONE_METRICS_SNAPSHOT, data_dir),
        ["window_end", "zone"],
        ["active_vehicles", "trips_in_window"],
    )


def test_hourly_metrics(spark, data_dir):
    assert_estimates(
        utilization.zone_utilization_approx(spark, data_dir),
        run_sql(utilization_sql.EXACT_HOURLY_METRICS, data_dir),
        ["hour_start", "zone"],
        ["active_vehicles", "trips_in_window"],
    )


def test_trailing_week(spark, data_dir):
    assert_estimates(
        utilization.rolling_active_vehicles_approx(spark, data_dir),
        run_sql(utilization_sql.EXACT_TRAILING_WEEK, data_dir),
        ["zone", "sim_day"],
        ["active_vehicles", "trips"],
    )


def test_trailing_week_updates_incrementally_without_earlier_events(
    spark, dataset, warehouse
):
    for day, vehicles in {0: "ab", 6: "bc", 7: "d"}.items():
        day_dir = dataset(
            raw_telemetry=[report(0, vehicle_id=v, sim_day=day) for v in vehicles]
        )
        rolling_df = utilization.rolling_active_vehicles_approx(
            spark, day_dir, warehouse
        )
    assert dict(rolling_df.select("sim_day", "active_vehicles").collect()) == {
        0: 2,
        6: 3,
        7: 3,
    }


def test_delay_quantiles(spark, data_dir):
    approx = index_by_key(
        health.ingest_delay_quantiles(spark, data_dir), "hour_start", "zone"
    )
    exact = index_by_key(
        run_sql(health_sql.EXACT_DELAYS, data_dir), "hour_start", "zone"
    )
    assert approx.keys() == exact.keys()
    for key, row in approx.items():
        delays = exact[key]["delays"]
        assert (row["events"], row["max_ms"]) == (len(delays), max(delays))
        assert row["over_budget"] == sum(delay > 60_000 for delay in delays)
        for column, quantile in {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}.items():
            assert row[column] in delays
            assert (
                sum(delay <= row[column] for delay in delays) / len(delays)
                >= quantile - 0.005
            )
            assert (
                sum(delay < row[column] for delay in delays) / len(delays)
                <= quantile + 0.005
            )


def test_heavy_hitter_vehicles(spark, data_dir):
    approx = index_by_key(
        health.chatty_vehicles_approx(spark, data_dir), "sim_day", "vehicle_id"
    )
    exact = index_by_key(
        run_sql(health_sql.EXACT_REPORT_COUNTS, data_dir), "sim_day", "vehicle_id"
    )
    heavy_hitters = {
        key for key, row in exact.items() if row["events"] >= 0.01 * row["day_events"]
    }
    assert heavy_hitters and heavy_hitters <= approx.keys()
    for key, row in approx.items():
        events = exact[key]["events"]
        day_events = exact[key]["day_events"]
        assert row["day_events"] == day_events
        assert events >= 0.005 * day_events
        assert abs(row["estimated_events"] - events) <= 0.005 * day_events
