"""Test that rerunning a job in the same warehouse overwrites only the affected data."""

import pytest
from hailstat.plans import costs, profitability
from hailstat.sources.dataset import read_table
from hailstat.streaming.costs import start_drop_collector
from hailstat.streaming.runner import stopping
from hailstat.tables import COST_VIOLATIONS, OUTPUT_CHECKS
from tests.compare import assert_rows
from tests.rows import (
    add_file,
    cost,
    delivery,
    drop_file,
    loaded_cost,
    message,
    report,
)


@pytest.mark.parametrize(
    "job", [profitability.daily_profitability, profitability.batch_reconciliation]
)
def test_rerun_clears_day_when_its_only_record_is_removed(
    spark, dataset, warehouse, job
):
    data_dir = dataset(
        daily_costs=[loaded_cost(0, 9.0)], cost_drops=[delivery(0, 0, [cost(9.0)])]
    )
    assert_rows(job(spark, data_dir, 0, warehouse).select("net_profit"), [(-9.0,)])
    assert job(spark, dataset(cost_drops=[delivery(1, 0, [])]), 0, warehouse).isEmpty()


def test_output_check_includes_all_files_for_day(spark, dataset, warehouse):
    data_dir = dataset()
    for depot, vehicles in [("north", "abc"), ("south", "d")]:
        records = [cost(1.0, vehicle_id=name) for name in vehicles]
        add_file(data_dir, "cost_drops", [delivery(0, 2, records, depot)])
        profitability.reconcile_on_arrival(spark, data_dir, warehouse)
    assert_rows(OUTPUT_CHECKS.read(warehouse), [(2, 4, 4, 0, True, True)])


def test_violations_are_overwritten_per_delivery(spark, dataset, warehouse):
    def run_validation(*deliveries: dict) -> list[int]:
        violations_df = costs.cost_feed_violations(
            spark, dataset(cost_drops=deliveries), warehouse
        )
        return [row.drop_id for row in violations_df.collect()]

    first = delivery(0, 1, [cost(-1.0, sim_day=1)])
    second = delivery(0, 2, [cost(-2.0, sim_day=2)])
    assert run_validation(first) == run_validation(first) == [first["drop_id"]]
    assert run_validation(delivery(0, 0, [cost(1.0)])) == []
    assert run_validation(second) == [second["drop_id"]]
    assert COST_VIOLATIONS.read(warehouse).count() == 2
    assert run_validation(first | {"content": "[]"}, second | {"content": "[]"}) == []
    assert COST_VIOLATIONS.read(warehouse).isEmpty()


def test_running_collector_ingests_each_file_version_once(spark, warehouse, tmp_path):
    cost_file = drop_file(tmp_path / "drops" / "costs_day_0001.json", [cost(6.0)])
    with stopping(
        [start_drop_collector(str(cost_file.parent), warehouse, "1 second")]
    ) as (collector,):
        for fuel_cost in (6.0, 9.0):
            drop_file(
                tmp_path / "unfinished", [cost(fuel_cost)], arrival=int(fuel_cost) - 6
            ).rename(cost_file)
            target_trigger_count = len(collector.recentProgress) + 2
            while len(collector.recentProgress) < target_trigger_count:
                assert not collector.awaitTermination(0.2)
    assert read_table(spark, warehouse.root, "cost_drops").count() == 2
