"""Vehicle and driver activity: earnings, shifts, time per status and last known state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    struct,
    try_divide,
    when,
)

from hailstat.functions.clock import HOUR, seconds_to_timestamp
from hailstat.functions.events import (
    current_trip_id,
    has_valid_timestamp,
    has_vehicle_day,
    is_idle,
)
from hailstat.functions.numbers import sum_where
from hailstat.operators.ordered import (
    with_ordered_window,
    get_last_per_key,
    running_count,
)
from hailstat.operators.skew import lookup_join
from hailstat.schemas import EVENT_ORDER, STATUSES, VEHICLE_DAY_KEY
from hailstat.session import checkpointed

SHIFT_BREAK_SECONDS = 1800
TRACKER_OFF_SECONDS = 300

STATE_COLUMNS = ("driver_id", "trip_id", "status", "zone", "lat", "lon")


def aggregate_earnings_by_vehicle(telemetry: DataFrame) -> DataFrame:
    """Sum fares and count events per vehicle and day."""
    return (
        telemetry.filter(has_vehicle_day())
        .groupBy(*VEHICLE_DAY_KEY)
        .agg(F.sum("fare").alias("total_fare"), count("*").alias("num_events"))
    )


def aggregate_earnings_by_driver(telemetry: DataFrame) -> DataFrame:
    """Aggregate fares, trips and idle ratio per driver and day, across all vehicles they used."""
    return (
        telemetry.filter(isnotnull("driver_id") & isnotnull("sim_day"))
        .groupBy("driver_id", "sim_day")
        .agg(
            count_distinct("vehicle_id").alias("vehicles"),
            count_distinct(current_trip_id()).alias("trips"),
            avg(is_idle().cast("int")).alias("idle_ratio"),
            F.sum("fare").alias("total_fare"),
        )
        .withColumn("fare_per_trip", try_divide("total_fare", "trips"))
    )


def sessionize_shifts(
    telemetry: DataFrame, max_gap_seconds: float = SHIFT_BREAK_SECONDS
) -> DataFrame:
    """Sessionize each vehicle's events into shifts, splitting on gaps over `max_gap_seconds`."""
    events = telemetry.filter(has_valid_timestamp()).select(
        "vehicle_id", *EVENT_ORDER, "fare", current_trip_id().alias("trip")
    )
    gap_seconds = col("timestamp") - col("previous.timestamp")
    shift_no = running_count(gap_seconds.isNull() | (gap_seconds > max_gap_seconds))
    start = F.min("timestamp")
    end = F.max("timestamp")
    return (
        with_ordered_window(
            events,
            ["vehicle_id"],
            EVENT_ORDER,
            previous=["timestamp"],
            shift_no=shift_no,
        )
        .groupBy("vehicle_id", "shift_no")
        .agg(
            seconds_to_timestamp(start).alias("started_at"),
            seconds_to_timestamp(end).alias("ended_at"),
            count("*").alias("events"),
            count_distinct("trip").alias("trips"),
            F.sum("fare").alias("total_fare"),
            try_divide(F.sum("fare"), (end - start) / HOUR).alias("fare_per_hour"),
        )
    )


def compute_time_by_status(
    telemetry: DataFrame, max_gap_seconds: float = TRACKER_OFF_SECONDS
) -> DataFrame:
    """Sum seconds per status and vehicle-day, which unlike event counts ignore the reporting rate.

    A status lasts until the next event. Gaps over `max_gap_seconds` are excluded as tracker downtime.
    """
    events = telemetry.filter(has_valid_timestamp() & has_vehicle_day()).select(
        *VEHICLE_DAY_KEY,
        *EVENT_ORDER,
        when(col("status").isin(*STATUSES), col("status"))
        .otherwise("other")
        .alias("kind"),
    )
    lagged_events = with_ordered_window(
        events, VEHICLE_DAY_KEY, EVENT_ORDER, previous=["timestamp", "kind"]
    )
    gap_seconds = col("timestamp") - col("previous.timestamp")
    is_tracker_on = gap_seconds <= max_gap_seconds
    totals = {
        f"{status}_seconds": sum_where(
            is_tracker_on & (col("previous.kind") == status), gap_seconds
        )
        for status in (*STATUSES, "other")
    }
    return (
        lagged_events.groupBy(*VEHICLE_DAY_KEY)
        .agg(*(total.alias(name) for name, total in totals.items()))
        .withColumn("utilization", try_divide("on_trip_seconds", sum(map(col, totals))))
    )


def get_last_known_state(telemetry: DataFrame) -> DataFrame:
    """Return each vehicle's latest event, its idle duration at that point, and the event's age.

    Age is relative to the fleet's latest event. Uses two aggregations to avoid sorting events.
    """
    events = telemetry.filter(has_valid_timestamp())
    order_key = struct(*EVENT_ORDER)
    last_busy = F.max(when(~is_idle(), order_key)).alias("last_busy")
    states = events.select("vehicle_id", *EVENT_ORDER, *STATE_COLUMNS)
    latest_states = checkpointed(
        get_last_per_key(states, ["vehicle_id"], EVENT_ORDER, last_busy)
    )
    idle_vehicles = latest_states.filter(is_idle()).select("vehicle_id", "last_busy")
    idle_starts = (
        lookup_join(
            events.filter(is_idle()), idle_vehicles, ["vehicle_id"], spread_by="id"
        )
        .filter(isnull("last_busy") | (order_key > col("last_busy")))
        .groupBy("vehicle_id")
        .agg(F.min("timestamp").alias("idle_since"))
    )
    max_event_time = latest_states.agg(F.max("timestamp")).scalar()
    return latest_states.join(idle_starts, "vehicle_id", "left").select(
        "vehicle_id",
        seconds_to_timestamp("timestamp").alias("last_seen"),
        *STATE_COLUMNS,
        (col("timestamp") - col("idle_since")).alias("idle_seconds"),
        (max_event_time - col("timestamp")).alias("silent_seconds"),
    )
