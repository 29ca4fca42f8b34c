"""Tests for model quality on held-out days and for data leakage from those days."""

import numpy as np
import pytest

from hailstat.models.loss_risk import LossRiskModel
from hailstat.plans import (
    costs,
    profitability,
    profitability_sql,
    utilization,
    utilization_sql,
)
from hailstat.schemas import VEHICLE_DAY_KEY
from tests.compare import assert_rows, assert_tables_equal, index_by_key, run_sql
from tests.rows import loaded_cost, report, read_rows, zone


def compute_auc(rows: list[dict]) -> float:
    scores = np.array([row["loss_probability"] for row in rows])
    labels = np.array([row["unprofitable"] for row in rows])
    return float(
        (np.sign(np.subtract.outer(scores[labels], scores[~labels])).mean() + 1) / 2
    )


def test_loss_risk_meets_auc_threshold_on_held_out_days_and_logs_it(
    spark, samples, logged
):
    scored_df = profitability.loss_risk_model(spark, str(samples / "sf0.1"))
    auc = compute_auc(list(index_by_key(scored_df, *VEHICLE_DAY_KEY).values()))
    assert auc >= 0.65
    assert logged("model tested")[0]["area_under_roc"] == pytest.approx(auc)


def test_loss_risk_scores_every_held_out_day_with_history(spark, awkward_dir):
    results = index_by_key(
        run_sql(profitability_sql.DAILY_PROFITABILITY, awkward_dir), *VEHICLE_DAY_KEY
    )
    held_out = sorted({day for _, day in results})[-3:]
    expected = [
        (vehicle, day, row["unprofitable"])
        for (vehicle, day), row in results.items()
        if day in held_out and any(v == vehicle and d < day for v, d in results)
    ]
    scored_df = profitability.loss_risk_model(spark, awkward_dir)
    assert_rows(
        scored_df.filter("loss_probability BETWEEN 0 AND 1").drop("loss_probability"),
        expected,
    )


def test_loss_risk_has_no_leakage_from_scored_day(spark, samples, dataset):
    original_dir = str(samples / "sf0.001")
    cost_rows = read_rows(original_dir, "daily_costs")
    last_day = max(row["sim_day"] or 0 for row in cost_rows)
    inflated = [
        r | {"fuel_cost": 9999.0} if r["sim_day"] == last_day else r for r in cost_rows
    ]
    altered_dir = dataset(
        raw_telemetry=read_rows(original_dir, "raw_telemetry"), daily_costs=inflated
    )
    original_df, altered_df = (
        profitability.loss_risk_model(spark, d) for d in (original_dir, altered_dir)
    )
    assert_tables_equal(
        original_df.drop("unprofitable"), altered_df.drop("unprofitable")
    )


def test_loss_risk_training_handles_extreme_costs(spark, dataset):
    amounts = {"a": 1e9, "b": 1.7e308, "c": -1e300, "d": 0.0}
    cost_rows = [
        loaded_cost(0, fuel, vehicle_id=vehicle, sim_day=day)
        for vehicle, fuel in amounts.items()
        for day in range(6)
    ]
    scored_df = profitability.loss_risk_model(spark, dataset(daily_costs=cost_rows))
    assert scored_df.filter("loss_probability BETWEEN 0 AND 1").count() == 3 * len(
        amounts
    )


def test_next_day_loss_risk_uses_saved_model(spark, dataset, warehouse):
    LossRiskModel(intercept=0.0, weights=(1.0, 0.0, 0.0)).save(warehouse)
    data_dir = dataset(
        raw_telemetry=[report(0, fare=5.0, vehicle_id="earner", sim_day=7)],
        daily_costs=[
            loaded_cost(0, 9.0, vehicle_id="loser", sim_day=day) for day in (1, 2)
        ],
    )
    scored_df = profitability.next_day_loss_risk(spark, data_dir, warehouse)
    assert_rows(scored_df, [("earner", 8, 1 / 3), ("loser", 3, 3 / 4)])


def test_next_day_loss_risk_trains_on_all_days_if_no_model_is_saved(
    spark, dataset, warehouse
):
    fares = {
        "earner": [5.0, 4.0, None, 6.0],
        "loser": [-5.0, -3.0, -4.0, -1.0],
        "": [0.0],
    }
    rows = [
        report(0, fare=fare, vehicle_id=vehicle, sim_day=day)
        for vehicle, daily_fares in fares.items()
        for day, fare in enumerate(daily_fares)
    ]
    scored_df = profitability.next_day_loss_risk(
        spark, dataset(raw_telemetry=rows), warehouse
    )
    risk = dict(scored_df.select("vehicle_id", "loss_probability").collect())
    assert risk.keys() == fares.keys()
    assert risk["earner"] < 0.5 < risk["loser"]
    assert LossRiskModel.load(warehouse) is not None


@pytest.mark.parametrize(("scale", "allowed_share"), [("sf0.01", 1.0), ("sf0.1", 0.7)])
def test_demand_forecast_beats_zone_mean_baseline(
    spark, samples, logged, scale, allowed_share
):
    data_dir = str(samples / scale)
    key_cols = ("sim_day", "zone", "hour_of_day")
    actuals = index_by_key(
        run_sql(utilization_sql.EXACT_HOURLY_DEMAND, data_dir), *key_cols
    )
    days = sorted({day for day, _, _ in actuals})
    zones = [row["zone"] for row in read_rows(data_dir, "service_zones")]

    def get_trips(*key) -> int:
        return actuals[key]["trips"] if key in actuals else 0

    means = {
        z: np.mean([get_trips(d, z, h) for d in days[:-3] for h in range(24)])
        for z in zones
    }
    forecasts = index_by_key(
        utilization.zone_demand_forecast(spark, data_dir), *key_cols
    )
    assert forecasts.keys() == {
        (d, z, h) for d in days[-3:] for z in zones for h in range(24)
    }
    assert all(row["actual_trips"] == get_trips(*key) for key, row in forecasts.items())

    error = sum(
        abs(row["predicted_trips"] - row["actual_trips"]) for row in forecasts.values()
    )
    assert error < allowed_share * sum(
        abs(means[key[1]] - get_trips(*key)) for key in forecasts
    )
    assert logged("forecast tested")[0]["forecast_error"] == pytest.approx(error)


def test_demand_forecast_ignores_held_out_days_and_invalid_rows(spark, dataset):
    def make_trip(
        day: int | None, trip_id: str | None, hour: int | None = 8, **fields: object
    ) -> dict:
        return report(
            hour and hour * 3600, "on_trip", trip_id=trip_id, sim_day=day, **fields
        )

    training = [make_trip(0, "a"), make_trip(0, "a"), make_trip(0, "b")]
    invalid = [
        make_trip(0, None),
        make_trip(None, "c"),
        make_trip(0, "d", None),
        make_trip(9, "e", zone="unlisted"),
    ]
    held_out = [make_trip(day, f"rush {n}", 20) for day in (1, 2, 3) for n in range(30)]
    zones = [zone("airport"), zone("quiet")]
    data_dir = dataset(raw_telemetry=training + invalid + held_out, service_zones=zones)
    forecast_df = utilization.zone_demand_forecast(spark, data_dir).filter(
        "predicted_trips != 0"
    )
    assert_rows(forecast_df, [(day, "airport", 8, 0, 2.0) for day in (1, 2, 3)])


def test_fuel_model_fits_regression_line_and_flags_outlier(spark, dataset, logged):
    rows = [
        loaded_cost(0, 5 + km / 10, distance_covered=km, sim_day=km)
        for km in range(1, 200)
    ]
    rows.append(loaded_cost(0, 35.0, distance_covered=100, vehicle_id="padded"))
    scored_df = costs.fuel_cost_model(spark, dataset(daily_costs=rows))
    assert_rows(scored_df.filter("suspicious").select("vehicle_id"), [("padded",)])
    [fit_log] = logged("model fitted")
    assert (fit_log["intercept"], fit_log["cost_per_km"]) == pytest.approx((5.1, 0.1))


def test_fuel_model_predicts_mean_if_all_distances_are_equal(spark, dataset):
    rows = [
        loaded_cost(0, fuel, distance_covered=0.1, sim_day=fuel) for fuel in (1, 2, 6)
    ]
    scored_df = costs.fuel_cost_model(spark, dataset(daily_costs=rows))
    assert_rows(scored_df.select("expected_cost"), [(3.0,)] * 3)
