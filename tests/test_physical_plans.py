"""Tests for the physical plan properties that queries need to run at scale."""

import re

import pytest

from hailstat.jobs.archive import import_archive
from hailstat.operators.skew import SPLIT_ROWS_SETTING
from hailstat.plans import catalog
from hailstat.sources.dataset import read_table

QUERIES = catalog()


@pytest.fixture
def plan_of(spark, samples, setting, capsys):
    """Return a query's physical plan, with auto-broadcast disabled to simulate large tables."""
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.maxMetadataStringLength", 2000)

    def explain(name: str) -> str:
        QUERIES[name](spark, str(samples / "sf0.001")).explain()
        return capsys.readouterr().out

    return explain


def columns_read(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("vehicle_day_earnings", 1),
        ("zone_utilization_approx", 1),
        ("cost_coverage", 1),
        ("gps_jumps", 1),
        ("zone_utilization", 2),
        ("unprofitable_vehicles", 2),
        ("vehicle_day_distance", 2),
        ("idle_episodes", 2),
        ("trip_flows", 2),
    ],
)
def test_plan_limits_shuffles_and_avoids_unscalable_operators(plan_of, name, shuffles):
    plan = plan_of(name)
    assert plan.count("Exchange hashpartitioning") <= shuffles
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan)


def test_unused_columns_are_pruned(plan_of):
    assert columns_read(plan_of("vehicle_day_earnings")) == {
        "vehicle_id",
        "sim_day",
        "fare",
    }
    assert columns_read(plan_of("idle_alerts")) == {
        "id",
        "vehicle_id",
        "status",
        "timestamp",
    }
    assert "payload" not in columns_read(plan_of("consumer_lag"))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("gps_jumps", 1),
        ("vehicle_day_distance", 2),
        ("idle_episodes", 4),
        ("trip_segments", 5),
    ],
)
def test_hot_key_window_is_partitioned_by_slice(plan_of, setting, name, shuffles):
    setting("spark.sql.shuffle.partitions", 32)
    setting(SPLIT_ROWS_SETTING, 10)
    plan = plan_of(name)
    assert "Subquery" in plan and re.search(
        r"hashpartitioning\(vehicle_id[^)]*_slice", plan
    )
    assert plan.count("Exchange hashpartitioning") <= shuffles
    assert plan.count("FileScan") <= 2
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan)


def test_zone_filter_is_pushed_down_to_file_scan(plan_of):
    assert re.search(
        r"PushedFilters: \[[^]]*EqualTo\(zone,airport\)", plan_of("live_utilization")
    )


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("worst_vehicles"))
    assert "TakeOrderedAndProject" in plan_of("recent_alerts")
