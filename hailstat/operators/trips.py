"""Trip reconstruction from on-trip telemetry events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    min_by,
    posexplode,
    struct,
)

from hailstat.functions.clock import hour_start, seconds_to_timestamp
from hailstat.functions.events import (
    current_trip_id,
    has_valid_timestamp,
    is_on_known_trip,
    is_on_trip,
)
from hailstat.functions.geo import has_valid_position
from hailstat.functions.numbers import sum_where
from hailstat.operators.movement import with_position_deltas
from hailstat.operators.ordered import with_ordered_window, running_count, running_sum
from hailstat.schemas import EVENT_ORDER
from hailstat.session import checkpointed


def build_trip_segments(telemetry: DataFrame) -> DataFrame:
    """Group each vehicle's consecutive on-trip events into segments, regardless of trip id."""
    events = telemetry.filter(has_valid_timestamp()).select(
        "vehicle_id",
        *EVENT_ORDER,
        "fare",
        current_trip_id().alias("trip"),
        is_on_trip().alias("paid")
    )
    on_trip = col("paid")
    segment_no = running_count(~col("previous.paid").eqNullSafe(True))
    return (
        with_ordered_window(
            events,
            ["vehicle_id"],
            EVENT_ORDER,
            ["paid"],
            keep=on_trip,
            segment_no=segment_no,
        )
        .groupBy("vehicle_id", "segment_no")
        .agg(
            seconds_to_timestamp(F.min("timestamp")).alias("started_at"),
            seconds_to_timestamp(F.max("timestamp")).alias("ended_at"),
            count("*").alias("events"),
            F.sum("fare").alias("total_fare"),
            count_distinct("trip").alias("trip_ids"),
        )
    )


def build_completed_trips(telemetry: DataFrame) -> DataFrame:
    """Return the times, zones, fare and distance of each trip whose vehicle has a later event."""
    valid_events = telemetry.filter(has_valid_timestamp())
    trip_events = valid_events.filter(is_on_known_trip()).withColumn(
        "fixed", has_valid_position().eqNullSafe(True)
    )
    # Partition events without a valid position separately, so position deltas skip over them.
    trips = (
        with_position_deltas(trip_events, ["trip_id", "vehicle_id", "fixed"])
        .groupBy("vehicle_id", "trip_id")
        .agg(
            F.min(struct(*EVENT_ORDER, "driver_id", "sim_day", "zone")).alias("first"),
            F.max(struct(*EVENT_ORDER, "zone")).alias("last"),
            F.sum("fare").alias("total_fare"),
            sum_where(col("fixed") & ~col("jump"), "hop_km").alias("distance_km"),
        )
        .withColumn("end", col("last.timestamp"))
    )
    # Including the timestamp in the join key avoids skew from vehicles with many trips.
    last_seen = valid_events.groupBy("vehicle_id").agg(F.max("timestamp").alias("end"))
    return trips.join(last_seen, ["vehicle_id", "end"], "left_anti").select(
        "vehicle_id",
        "trip_id",
        "first.driver_id",
        "first.sim_day",
        seconds_to_timestamp("first.timestamp").alias("started_at"),
        seconds_to_timestamp("end").alias("ended_at"),
        col("first.zone").alias("start_zone"),
        col("last.zone").alias("end_zone"),
        "total_fare",
        "distance_km",
    )


def count_hourly_trips(telemetry: DataFrame) -> DataFrame:
    """Count active and started trips per hour and zone."""
    visits = (
        telemetry.filter(has_valid_timestamp() & is_on_known_trip())
        .groupBy("trip_id", hour_start("timestamp").alias("hour_start"), "zone")
        .agg(F.min(struct(*EVENT_ORDER)).alias("entered"))
    )
    # Window partitions stay small: each trip is already aggregated to one row per hour and zone.
    is_trip_start = col("entered") == F.min("entered").over(
        Window.partitionBy("trip_id")
    )
    return (
        visits.withColumn("began", is_trip_start)
        .groupBy("hour_start", "zone")
        .agg(count("*").alias("active_trips"), count_if("began").alias("started_trips"))
    )


def compute_hourly_peak_concurrency(telemetry: DataFrame) -> DataFrame:
    """Compute peak concurrent trips per hour using a sweep line over trip starts and ends.

    End times are inclusive. Concurrency can only increase when a trip starts, so it is evaluated
    only at start times.
    """
    trip_intervals = (
        telemetry.filter(has_valid_timestamp() & is_on_known_trip())
        .groupBy("trip_id")
        .agg(array(F.min("timestamp"), F.max("timestamp")).alias("span"))
    )
    boundary_counts = checkpointed(
        trip_intervals.select(posexplode("span").alias("is_end", "time"))
        .groupBy("time")
        .agg(F.sum(1 - col("is_end")).alias("starts"), F.sum("is_end").alias("ends"))
    )
    running_totals = with_ordered_window(
        boundary_counts, [], ["time"], after=running_sum(col("starts") - col("ends"))
    )
    concurrency = col("after") + col("ends")
    return (
        running_totals.filter(col("starts") > 0)
        .groupBy(hour_start("time").alias("hour_start"))
        .agg(
            F.sum("starts").alias("started_trips"),
            F.max(concurrency).alias("peak_trips"),
            seconds_to_timestamp(min_by("time", struct(-concurrency, "time"))).alias(
                "peak_at"
            ),
        )
    )
