"""Tests for cost records and cost files, using hand-computed expected results."""

import math

from hailstat.plans import costs as plans
from hailstat.tables import UNUSABLE_DELIVERIES
from tests.compare import assert_rows
from tests.rows import at, cost, delivery, loaded_cost, message


def test_cost_history_ignores_resends_but_versions_reverted_values(spark, dataset):
    fuel_costs = [5.0, 5.0, math.nan, math.nan, 5.0]
    records = [
        loaded_cost(received_at, amount)
        for received_at, amount in enumerate(fuel_costs)
    ]
    versions_df = plans.cost_history(spark, dataset(daily_costs=records))
    assert_rows(
        versions_df.select("version_no", "valid_from", "valid_to"),
        [(1, at(0), at(2)), (2, at(2), at(4)), (3, at(4), None)],
    )


def test_first_record_with_all_null_values_creates_version(spark, dataset):
    null_record = loaded_cost(0, None, None, distance_covered=None, service_flag=None)
    versions_df = plans.cost_history(
        spark, dataset(daily_costs=[null_record, loaded_cost(1, 5.0)])
    )
    assert_rows(versions_df.select("version_no", "fuel_cost"), [(1, None), (2, 5.0)])


def test_message_overrides_newer_imported_record(spark, dataset):
    data_dir = dataset(
        daily_costs=[
            loaded_cost(100, 1.0, vehicle_id=vehicle) for vehicle in ("a", "b")
        ],
        cost_messages=[
            message(5, cost(2.0, vehicle_id=vehicle)) for vehicle in ("b", "c")
        ],
    )
    assert_rows(
        plans.cost_feed_stream(spark, data_dir).select(
            "vehicle_id", "fuel_cost", "origin"
        ),
        [("a", 1.0, "kept"), ("b", 2.0, "updated"), ("c", 2.0, "inserted")],
    )


def test_unusable_deliveries_are_quarantined_with_full_content(
    spark, dataset, warehouse
):
    # Synthetic files: one valid, one truncated, and one with an invalid name.
    files = [
        delivery(0, 1, [cost(2)]),
        delivery(0, 1, '[{"veh'),
        delivery(0, "costs.json", "[]"),
    ]
    records_df = plans.cost_feed_read(spark, dataset(cost_drops=files), warehouse)
    assert_rows(records_df.select("record_no", "file_day", "fuel_cost"), [(1, 1, 2.0)])
    assert_rows(
        UNUSABLE_DELIVERIES.read(warehouse).select("state", "content"),
        [("unreadable", '[{"veh'), ("misnamed", "[]")],
    )


def test_all_violations_are_reported_per_record(spark, dataset):
    records = [cost(1.0), cost("1.0", -2.0, sim_day=7, tip=3), {}]
    violations_df = plans.cost_feed_violations(
        spark, dataset(cost_drops=[delivery(0, 0, records)])
    )
    shared_rules = ["bad_fuel_cost", "bad_maintenance_cost", "wrong_day"]
    assert_rows(
        violations_df.select("record_no", "rule"),
        [(2, rule) for rule in [*shared_rules, "unknown_key", "repeated_vehicle"]]
        + [(3, rule) for rule in [*shared_rules, "no_vehicle", "bad_distance_covered"]]
        + [(3, "bad_service_flag")],
    )
