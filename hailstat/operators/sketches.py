"""Approximate aggregations using fixed-size sketches, so shuffle size is independent of fleet size."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    call_function,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    sequence,
    when,
    xxhash64,
)

from hailstat.functions.clock import hour_start
from hailstat.functions.events import current_trip_id, has_valid_timestamp, is_idle

# 2**12 HyperLogLog (HLL) registers: about 2 kB per sketch and a standard error of 1.6%.
SKETCH_BITS = 12
DISTINCT_COUNT_ERROR = 0.04


def estimate_hourly_by_zone(
    telemetry: DataFrame, rsd: float = DISTINCT_COUNT_ERROR
) -> DataFrame:
    """Estimate hourly zone utilization; `rsd` is the relative standard error of distinct counts."""
    return (
        telemetry.filter(has_valid_timestamp())
        .groupBy(hour_start("timestamp").alias("hour_start"), "zone")
        .agg(
            approx_count_distinct("vehicle_id", rsd).alias("active_vehicles"),
            avg(is_idle().cast("int")).alias("idle_ratio"),
            approx_count_distinct(current_trip_id(), rsd).alias("trips_in_window"),
            F.sum("fare").alias("total_fare"),
        )
    )


def summarize(events: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate events by `keys` into totals and HLL sketches that can be stored and merged."""

    def build_sketch(value: Column) -> Column:
        # HLL sketches ignore empty strings, so hash the values to make sure they are counted.
        return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_BITS)

    return events.groupBy(*keys).agg(
        count("*").alias("events"),
        count_if(is_idle()).alias("idle_events"),
        F.sum("fare").alias("total_fare"),
        build_sketch(col("vehicle_id")).alias("vehicle_sketch"),
        build_sketch(current_trip_id()).alias("trip_sketch"),
    )


def merge_summaries(summaries: DataFrame, *keys: Column | str) -> DataFrame:
    """Merge summaries by `keys` without double-counting vehicles or trips."""
    return summaries.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("events", "idle_events", "total_fare")),
        *(
            hll_union_agg(name).alias(name)
            for name in ("vehicle_sketch", "trip_sketch")
        ),
    )


def with_estimates(summaries: DataFrame) -> DataFrame:
    """Add utilization metrics derived from each summary's sketches and totals."""
    return summaries.withColumns(
        {
            "active_vehicles": hll_sketch_estimate("vehicle_sketch"),
            "idle_ratio": col("idle_events") / col("events"),
            "trips_in_window": hll_sketch_estimate("trip_sketch"),
        }
    )


def estimate_trailing_activity(
    daily_summaries: DataFrame, window_days: int = 7
) -> DataFrame:
    """Estimate vehicles and trips per zone over a trailing window ending on each summarized day."""
    day = col("sim_day").cast("bigint")
    exploded = daily_summaries.withColumn(
        "last_day", explode(sequence(day, day + (window_days - 1)))
    )
    windows = with_estimates(merge_summaries(exploded, "zone", "last_day"))
    summary_keys = daily_summaries.select(col("zone").alias("own_zone"), "sim_day")
    join_condition = col("zone").eqNullSafe(col("own_zone")) & (col("last_day") == day)
    return windows.join(summary_keys, join_condition).select(
        "zone",
        "sim_day",
        "events",
        "active_vehicles",
        col("trips_in_window").alias("trips"),
    )


def find_heavy_hitter_vehicles(telemetry: DataFrame, share: float = 0.01) -> DataFrame:
    """Return all vehicles with at least `share` of a day's events, and none below `share / 2`.

    Uses one frequent-items sketch per day instead of an exact count per vehicle. The sketch is
    sized to bound the error at `share / 8`, and the threshold is midway between the two limits.
    """
    threshold = 0.75 * share
    max_items_tracked = math.ceil(32 / share)
    k = math.ceil(2 / share)
    top_vehicles = call_function(
        "approx_top_k", "vehicle_id", lit(k), lit(max_items_tracked)
    )
    return (
        telemetry.filter(isnotnull("sim_day"))
        .groupBy("sim_day")
        .agg(count("*").alias("day_events"), top_vehicles.alias("busiest"))
        .select("*", inline("busiest").alias("vehicle_id", "estimated_events"))
        .filter(col("estimated_events") >= col("day_events") * threshold)
        .select("sim_day", "vehicle_id", "day_events", "estimated_events")
    )
