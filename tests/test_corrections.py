"""Tests for report corrections (late fares, updated costs, rewritten files) and the audit."""

import pytest

from hailstat.functions.clock import DAY
from hailstat.plans import costs, profitability
from hailstat.streaming.runner import StreamConflictError
from hailstat.tables import (
    ARCHIVE,
    COST_QUARANTINE,
    OUTPUT_CHECKS,
    PROFITABILITY,
    TELEMETRY_QUARANTINE,
    UNUSABLE_DELIVERIES,
)
from tests.compare import assert_rows
from tests.rows import (
    T0,
    add_file,
    cost,
    delivery,
    event,
    get_parquet_mtimes,
    loaded_cost,
    message,
    report,
)


def test_catch_up_deduplicates_new_events_and_skips_unaffected_days(
    spark, dataset, warehouse
):
    data_dir = dataset(
        raw_telemetry=[
            report(0, fare=4.0),
            report(0, fare=4.0),
            report(9, fare=1.0, sim_day=1),
        ],
        daily_costs=[loaded_cost(99, 20.0, 2.0)],
    )

    def run_catch_up():
        result_df = profitability.profitability_catch_up(spark, data_dir, warehouse)
        return result_df.select("sim_day", "net_profit")

    assert_rows(run_catch_up(), [(0, -14.0), (1, 1.0)])
    unaffected_partition = f"{PROFITABILITY.path(warehouse)}/sim_day=1"
    original_mtimes = get_parquet_mtimes(unaffected_partition)

    late_event = event(5, fare=3.0, zone=None)
    payloads = [
        event(0, fare=4.0),
        late_event,
        late_event,
        event(6, fare=9.0, sim_day="1"),
    ]
    add_file(
        data_dir, "telemetry_messages", [message(10, payload) for payload in payloads]
    )
    assert_rows(run_catch_up(), [(0, -11.0), (1, 1.0)])

    add_file(data_dir, "telemetry_messages", [message(20, late_event)])
    add_file(
        data_dir,
        "cost_messages",
        [message(0, cost(11.0, "2")), message(1, "made-up noise")],
    )
    assert_rows(run_catch_up(), [(0, 0.0), (1, 1.0)])

    assert get_parquet_mtimes(unaffected_partition) == original_mtimes
    assert ARCHIVE.read(warehouse).count() == 4
    assert_rows(TELEMETRY_QUARANTINE.read(warehouse).select("reason"), [("no_day",)])
    assert_rows(
        COST_QUARANTINE.read(warehouse).select("reason", "rejected"),
        [("wrong_type", False), ("malformed", True)],
    )


@pytest.mark.parametrize(
    ("first", "second"),
    [
        (profitability.profitability_catch_up, costs.cost_feed_stream),
    ],
)
def test_stream_cannot_overwrite_another_streams_batches(
    spark, dataset, warehouse, first, second
):
    first(spark, dataset(), warehouse)
    with pytest.raises(StreamConflictError):
        second(spark, dataset(), warehouse)


def test_rewritten_file_retracts_old_records_only_when_complete(
    spark, dataset, warehouse
):
    data_dir = dataset()

    def ingest(*deliveries: dict):
        add_file(data_dir, "cost_drops", deliveries)
        result_df = profitability.reconcile_rewritten_files(spark, data_dir, warehouse)
        return result_df.select("vehicle_id", "fuel_cost", "drop_id")

    south = delivery(0, 0, [cost(1.0, vehicle_id="a")], "south")
    north = delivery(
        1, 0, [cost(2.0, vehicle_id="a"), cost(3.0, vehicle_id="b")], "north"
    )
    truncated = delivery(2, 0, '[{"vehicle_id": "c"', "north")
    assert_rows(
        ingest(south, north, truncated),
        [("a", 2.0, north["drop_id"]), ("b", 3.0, north["drop_id"])],
    )

    complete = delivery(3, 0, [cost(4.0, vehicle_id="c")], "north")
    assert_rows(
        ingest(complete),
        [("a", 1.0, south["drop_id"]), ("c", 4.0, complete["drop_id"])],
    )

    assert ingest(delivery(4, 0, [], "north"), delivery(4, 0, [], "south")).isEmpty()
    assert_rows(OUTPUT_CHECKS.read(warehouse), [(0, 0, 0, 0, False, False)])
    assert_rows(
        UNUSABLE_DELIVERIES.read(warehouse).select("drop_id"), [(truncated["drop_id"],)]
    )


def test_audit_removes_duplicates_and_reassigns_events_only_to_later_days(
    spark, dataset
):
    data_dir = dataset(
        raw_telemetry=[
            *(report(2 * DAY, fare=6.0) for _ in range(3)),
            report(DAY - 1, fare=1.005),
            report(DAY, fare=2.0, sim_day=None),
            report(0, fare=3.0, sim_day=5),
            report(None, fare=50.0, sim_day=None),
        ],
        daily_costs=[
            loaded_cost(0, 99.0),
            loaded_cost(1, 10.0),
            loaded_cost(0, 6.0, sim_day=2),
        ],
    )
    assert_rows(
        profitability.profitability_audit(spark, data_dir).drop("vehicle_id"),
        [
            (0, 9.01, 12.0, -6.0, -8.99, True),
            (1, 0.0, 0.0, 2.0, 2.0, False),
            (2, -6.0, 0.0, 6.0, 0.0, True),
            (5, 3.0, 0.0, 0.0, 3.0, False),
        ],
    )


def test_audit_uses_custom_origin_and_day_length(spark, dataset):
    data_dir = dataset(raw_telemetry=[report(700, fare=5.0)])
    audit_df = profitability.profitability_audit(
        spark, data_dir, T0 + 100, day_seconds=300
    )
    assert_rows(audit_df.select("sim_day", "moved_fare"), [(0, -5.0), (2, 5.0)])
