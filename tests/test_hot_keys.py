"""Tests that splitting hot keys reduces partition skew without changing results."""

import math
import random

import pytest
from pyspark.sql.functions import col, lit, repeat, spark_partition_id

from hailstat.operators import days
from hailstat.operators.ordered import (
    get_first_per_key,
    with_ordered_window,
    get_last_per_key,
    running_count,
    running_max,
    running_sum,
)
from hailstat.operators.skew import (
    BROADCAST_BYTES_SETTING,
    SPLIT_ROWS_SETTING,
    find_hot_keys,
    fits_broadcast,
    lookup_join,
    salted_join,
)
from hailstat.session import create_literal_df
from tests.compare import assert_rows

STEP_COLUMNS = {"key": "string", "time": "double", "id": "bigint", "value": "bigint"}


def random_steps(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    keys = ["hot"] * 6 + [None, None, "", 'é "😀" \\', "rare"]
    times = [None, -math.inf, -1.5, 0.0, 0.1 + 0.2, 1e300]
    return [
        (
            rng.choice(keys),
            rng.choice(times),
            row_id,
            rng.choice([None, -3, 1, 2, 50 + row_id]),
        )
        for row_id in range(300)
    ]


def reference_ordered_scan(steps: list[tuple]) -> list[tuple]:
    """Compute the expected result of the ordered window test below in plain Python."""
    last_values, changes, results = {}, {}, []
    for key, _, row_id, value in sorted(
        steps, key=lambda s: (s[1] is not None, s[1] or 0, s[2])
    ):
        previous, last_values[key] = last_values.get(key), value
        if value != previous:
            changes.setdefault(key, []).append(value)
            non_null = [x for x in changes[key] if x is not None]
            results.append(
                (
                    row_id,
                    previous,
                    len(changes[key]),
                    sum(non_null),
                    max(non_null, default=None),
                )
            )
    return results


def max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def lopsided(spark, setting):
    """Return skewed rows, half sharing one key and time, with AQE and auto-broadcast disabled."""
    setting(SPLIT_ROWS_SETTING, 100)
    setting("spark.sql.adaptive.enabled", False)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    return spark.range(200_000).selectExpr(
        "if(id % 2 = 0, 0, id % 1000) AS key", "0 AS time", "id"
    )


@pytest.mark.parametrize("split_rows", [1, 7, 1_000_000])
def test_ordered_window_matches_reference_for_any_split_size(
    spark, setting, split_rows
):
    setting(SPLIT_ROWS_SETTING, split_rows)
    steps = random_steps(split_rows)
    windowed_df = with_ordered_window(
        create_literal_df(spark, STEP_COLUMNS, steps),
        ["key"],
        ["time", "id"],
        previous=["value"],
        keep=~col("value").eqNullSafe(col("previous.value")),
        changes=running_count(),
        total=running_sum("value"),
        record=running_max("value"),
    )
    assert_rows(
        windowed_df.select("id", "previous.value", "changes", "total", "record"),
        reference_ordered_scan(steps),
    )


def test_hot_key_sampling_is_deterministic(lopsided):
    first, second = (
        find_hot_keys(lopsided, ["key"], ["id"]).sample.sort_by("id") for _ in range(2)
    )
    assert first.num_rows > 0
    assert first == second


def test_ordered_window_distributes_hot_key_across_partitions(lopsided):
    windowed_df = with_ordered_window(
        lopsided, ["key"], ["time", "id"], number=running_count()
    )
    assert max_partition_share(windowed_df.filter("number > 0")) < 0.3
    assert windowed_df.filter("key = 0 AND number != id / 2 + 1").isEmpty()


def test_plan_stays_small_with_many_shuffle_partitions(lopsided, setting, capsys):
    setting(SPLIT_ROWS_SETTING, 4)
    setting("spark.sql.adaptive.enabled", True)
    setting("spark.sql.shuffle.partitions", 1000)
    windowed_df = with_ordered_window(
        lopsided, ["key"], ["time", "id"], previous=["id"]
    )
    windowed_df.explain()
    assert len(capsys.readouterr().out) < 50_000
    assert windowed_df.filter("key = 0 AND previous.id = id - 2").count() == 99_999


def test_salted_join_distributes_hot_key_across_partitions(spark, lopsided):
    lookup_df = spark.range(1000).selectExpr("id AS key", "id * 3 AS triple")
    joined_df = salted_join(lopsided, lookup_df, ["key"], spread_by="id")
    assert max_partition_share(joined_df) < 0.3
    assert joined_df.filter("triple = key * 3").count() == 200_000


@pytest.mark.parametrize("broadcast_bytes", [-1, 1 << 20])
def test_lookup_join_is_null_safe_and_keeps_unmatched_rows(
    spark, setting, broadcast_bytes
):
    setting(SPLIT_ROWS_SETTING, 1)
    setting(BROADCAST_BYTES_SETTING, broadcast_bytes)
    steps = random_steps(1)
    labels = {"hot": "h", None: "n", "unused": "u"}
    lookup_df = create_literal_df(
        spark, {"key": "string", "label": "string"}, list(labels.items())
    )
    joined_df = lookup_join(
        create_literal_df(spark, STEP_COLUMNS, steps), lookup_df, ["key"], "id", "left"
    )
    assert_rows(
        joined_df.select("id", "label"),
        [(step[2], labels.get(step[0])) for step in steps],
    )


def test_few_long_strings_exceed_broadcast_threshold(spark, setting):
    setting(BROADCAST_BYTES_SETTING, 10_000)
    assert fits_broadcast(spark.range(100))
    assert not fits_broadcast(
        spark.range(2).select(repeat(lit("x"), 6000).alias("text"))
    )


def test_first_and_last_per_key_return_entire_rows_including_nulls(spark):
    steps_df = create_literal_df(
        spark,
        STEP_COLUMNS,
        [("a", 1.0, 1, None), ("a", 2.0, 2, 5), ("a", 2.0, 3, None)],
    )
    assert_rows(
        get_first_per_key(steps_df, ["key"], ["time", "id"]), [("a", 1.0, 1, None)]
    )
    assert_rows(
        get_last_per_key(steps_df, ["key"], ["time", "id"]), [("a", 2.0, 3, None)]
    )


@pytest.mark.parametrize("most_listed", [1, 100])
def test_day_filter_returns_same_rows_with_in_list_or_join(
    spark, monkeypatch, most_listed
):
    monkeypatch.setattr(days, "MAX_LISTED_DAYS", most_listed)
    input_df = create_literal_df(
        spark, {"sim_day": "int"}, [(1,), (1,), (2,), (3,), (None,)]
    )
    target_days_df = create_literal_df(
        spark, {"sim_day": "int"}, [(1,), (3,), (3,), (9,), (None,)]
    )
    assert_rows(
        days.filter_by_matching_days(input_df, target_days_df),
        [(1,), (1,), (3,), (None,)],
    )
