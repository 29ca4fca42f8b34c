"""Test fare and cost reconciliation against hand-computed results."""

import math

import pytest

from hailstat.operators.reports import NoReportError
from hailstat.plans import profitability as plans
from hailstat.tables import PROFITABILITY, UNBOOKED_COSTS, UNUSABLE_DELIVERIES
from tests.compare import assert_rows
from tests.rows import (
    add_file,
    cost,
    delivery,
    get_parquet_mtimes,
    loaded_cost,
    message,
    report,
)


def make_fare_report(fare: float | None, **fields: object) -> dict:
    return report(0, "on_trip", fare=fare, **fields)


def select_net_profit(df):
    return df.select("vehicle_id", "sim_day", "net_profit")


def test_profit_loss_and_break_even(spark, dataset):
    fares = {
        "gain": [100.0],
        "loss": [50.0],
        "even": [0.3],
        "no costs": [5.0, None, -1.0],
    }
    costs = {
        "gain": (20, 10),
        "loss": (40, 20),
        "even": (0.1, 0.2),
        "parked": (math.nan, 4),
    }
    data_dir = dataset(
        raw_telemetry=[
            make_fare_report(fare, vehicle_id=name)
            for name in fares
            for fare in fares[name]
        ],
        daily_costs=[
            loaded_cost(0, *amounts, vehicle_id=name) for name, amounts in costs.items()
        ],
    )
    assert_rows(
        plans.daily_profitability(spark, data_dir),
        [
            ("gain", 100.0, 20.0, 10.0, 30.0, 70.0, False, 0),
            ("loss", 50.0, 40.0, 20.0, 60.0, -10.0, True, 0),
            ("even", 0.3, 0.1, 0.2, 0.3, 0.0, False, 0),
            ("no costs", 4.0, 0.0, 0.0, 0.0, 4.0, False, 0),
            ("parked", 0.0, 0.0, 4.0, 4.0, -4.0, True, 0),
        ],
    )


def test_correction_replaces_whole_record_without_duplicating_fares(spark, dataset):
    records = [
        loaded_cost(9, 3.0, None),
        loaded_cost(1, 50.0, 50.0),
        loaded_cost(1, 50.0, 50.0),
    ]
    data_dir = dataset(raw_telemetry=[make_fare_report(10.0)], daily_costs=records)
    assert_rows(
        select_net_profit(plans.daily_profitability(spark, data_dir)),
        [("veh_0001", 0, 7.0)],
    )


def test_records_without_vehicle_or_day_are_quarantined(spark, dataset, warehouse):
    records = [loaded_cost(0, 1.0, vehicle_id=None), loaded_cost(0, 2.0, sim_day=None)]
    actual_df = plans.daily_profitability(
        spark, dataset(daily_costs=records), warehouse=warehouse
    )
    assert actual_df.isEmpty()
    assert_rows(UNBOOKED_COSTS.read(warehouse).select("fuel_cost"), [(1.0,), (2.0,)])


def test_rerun_overwrites_only_target_day(spark, dataset, warehouse):
    data_dir = dataset(
        raw_telemetry=[make_fare_report(10.0, sim_day=day) for day in (1, 2)]
    )
    plans.daily_profitability(spark, data_dir, warehouse=warehouse)
    add_file(
        data_dir, "daily_costs", [loaded_cost(0, 4.0, sim_day=day) for day in (1, 2)]
    )
    for _ in range(2):
        actual_df = plans.daily_profitability(
            spark, data_dir, day=2, warehouse=warehouse
        )
        assert_rows(
            select_net_profit(actual_df), [("veh_0001", 1, 10.0), ("veh_0001", 2, 6.0)]
        )


def test_batch_reconciliation_uses_valid_file_with_highest_day_number(
    spark, dataset, logged
):
    data_dir = dataset(
        raw_telemetry=[make_fare_report(1.0, sim_day=10_000)],
        cost_drops=[
            delivery(5, 9_999, [cost(1.0)]),
            delivery(1, 10_000, [cost(2.5, sim_day=3)]),
            # Simulate a truncated file and one that is still being written.
            delivery(6, 10_001, '[{"vehicle_id": "veh'),
            delivery(7, "costs_day_10002.json.tmp", [cost(3.0)]),
        ],
    )
    assert_rows(
        select_net_profit(plans.batch_reconciliation(spark, data_dir)),
        [("veh_0001", 10_000, -1.5)],
    )
    [summary] = logged("day reconciled")
    assert (summary["vehicles"], summary["unprofitable_vehicles"]) == (1, 1)


def test_new_files_rewrite_only_their_day_partitions(spark, dataset, warehouse, logged):
    data_dir = dataset(cost_drops=[delivery(0, day, [cost(1.0)]) for day in (1, 2)])
    plans.reconcile_on_arrival(spark, data_dir, warehouse)
    day_one_mtimes = get_parquet_mtimes(f"{PROFITABILITY.path(warehouse)}/sim_day=1")

    new_deliveries = [
        delivery(1, 2, [cost(5.0)]),
        delivery(1, 3, []),
        delivery(1, "notes.txt", "hello"),
    ]
    add_file(data_dir, "cost_drops", new_deliveries)
    actual_df = plans.reconcile_on_arrival(spark, data_dir, warehouse)

    assert_rows(
        select_net_profit(actual_df), [("veh_0001", 1, -1.0), ("veh_0001", 2, -5.0)]
    )
    assert (
        get_parquet_mtimes(f"{PROFITABILITY.path(warehouse)}/sim_day=1")
        == day_one_mtimes
    )
    assert_rows(UNUSABLE_DELIVERIES.read(warehouse).select("state"), [("misnamed",)])
    assert [record["first_day"] for record in logged("no rows landed")] == [3]


def test_restatement_rewrites_only_corrected_days_and_is_idempotent(
    spark, dataset, warehouse
):
    data_dir = dataset(
        raw_telemetry=[
            make_fare_report(10.0, sim_day=1),
            make_fare_report(10.0),
            make_fare_report(3.0, vehicle_id="other"),
        ],
        cost_messages=[message(0, cost(12.0)), message(1, cost(1.0, sim_day=7))],
    )
    plans.daily_profitability(spark, data_dir, warehouse=warehouse)
    day_one_mtimes = get_parquet_mtimes(f"{PROFITABILITY.path(warehouse)}/sim_day=1")

    changes_df = plans.profitability_restatement(spark, data_dir, warehouse)
    assert_rows(changes_df, [("veh_0001", 0, 10.0, -2.0, True)])
    assert_rows(
        select_net_profit(PROFITABILITY.read(warehouse)),
        [("veh_0001", 0, -2.0), ("other", 0, 3.0), ("veh_0001", 1, 10.0)],
    )
    assert (
        get_parquet_mtimes(f"{PROFITABILITY.path(warehouse)}/sim_day=1")
        == day_one_mtimes
    )

    restated_mtimes = get_parquet_mtimes(PROFITABILITY.path(warehouse))
    assert plans.profitability_restatement(spark, data_dir, warehouse).isEmpty()
    assert get_parquet_mtimes(PROFITABILITY.path(warehouse)) == restated_mtimes


def test_report_lists_least_profitable_vehicle_first(spark, dataset):
    fares = {"b": 1.0, "a": 1.0, "Z": 1.0, "best": 2.0, "worst": -1.0}
    data_dir = dataset(
        raw_telemetry=[make_fare_report(fares[name], vehicle_id=name) for name in fares]
    )
    ranked_df = plans.profitability_report(spark, data_dir, day=0).select(
        "row_no", "vehicle_id"
    )
    assert_rows(ranked_df, list(enumerate(["worst", "Z", "a", "b", "best"], start=1)))


def test_missing_report_is_logged_and_raises_when_required(spark, dataset, logged):
    data_dir = dataset(raw_telemetry=[make_fare_report(1.0)])
    assert plans.profitability_report(spark, data_dir, day=999).isEmpty()
    assert [record["sim_day"] for record in logged("no report for the day")] == [999]
    with pytest.raises(NoReportError, match="999"):
        plans.profitability_report(spark, data_dir, day=999, required=True)
