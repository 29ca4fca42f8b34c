"""Incremental streaming aggregates: compute per-batch deltas and roll them up into totals.

The totals are independent of batch boundaries and batch order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from hailstat.functions.clock import MINUTE, floor_to_interval, seconds_to_timestamp
from hailstat.functions.events import current_trip_id, is_idle
from hailstat.operators.utilization import with_window_bounds
from hailstat.schemas import ARRIVAL_ORDER, EVENT_SCHEMA, MESSAGE_KEY_SCHEMA

_MEMBER_KEY = ("start", "zone", "kind", "name")
_TOTAL_COLUMNS = ("events", "idle_events", "total_fare")


def deduplicate_events(events: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep each distinct event's first arrival, unless `stored` has the same or an earlier one.

    If a lagging partition delivers an earlier arrival after a later one was stored, `replaces`
    holds the message key of the superseded arrival.
    """
    arrival = struct(*ARRIVAL_ORDER)
    incoming = events.select(*EVENT_SCHEMA, arrival.alias("first"))
    existing = stored.select(*EVENT_SCHEMA, arrival.alias("known"))
    combined = incoming.unionByName(existing, allowMissingColumns=True)
    earliest_arrivals = combined.groupBy(*EVENT_SCHEMA).agg(
        *(F.min(name).alias(name) for name in ("first", "known"))
    )
    superseded_key = col("known").dropFields("arrived_at").alias("replaces")
    return earliest_arrivals.filter(
        "first IS NOT NULL AND (known IS NULL OR first < known)"
    ).select("first.*", *EVENT_SCHEMA, superseded_key)


def standing_arrivals(arrivals: DataFrame) -> DataFrame:
    """Drop superseded arrivals from the `deduplicate_events` output of all batches."""
    superseded_keys = arrivals.filter(isnotnull("replaces.msg_offset")).select(
        "replaces.*"
    )
    return arrivals.join(superseded_keys, list(MESSAGE_KEY_SCHEMA), "left_anti").select(
        *MESSAGE_KEY_SCHEMA, *EVENT_SCHEMA
    )


def minute_members(events: DataFrame) -> DataFrame:
    """Aggregate each minute and zone into one row per vehicle, one per trip and a totals row."""

    def build_member(kind: str, name: Column) -> Column:
        return when(
            name.isNotNull(), struct(lit(kind).alias("kind"), name.alias("name"))
        )

    members = array(
        build_member("total", lit("")),
        build_member("vehicle", col("vehicle_id")),
        build_member("trip", current_trip_id()),
    )
    window_start = floor_to_interval("timestamp", MINUTE).alias("start")
    return (
        events.select("*", window_start, inline(array_compact(members)))
        .groupBy(*_MEMBER_KEY)
        .agg(
            count("*").alias("events"),
            count_if(is_idle()).alias("idle_events"),
            F.sum("fare").alias("total_fare"),
        )
    )


def find_new_members(members: DataFrame, seen_members: DataFrame) -> DataFrame:
    """Return the `minute_members` rows not in `seen_members`, treating null zones as equal."""
    seen_keys = seen_members.select(struct(*_MEMBER_KEY).alias("known"))
    return members.join(seen_keys, struct(*_MEMBER_KEY) == col("known"), "left_anti")


def compute_minute_deltas(new_members: DataFrame) -> DataFrame:
    """Compute a batch's totals and counts of new vehicles and trips per minute and zone."""
    kind = col("kind")
    return new_members.groupBy("start", "zone").agg(
        count_if(kind == "vehicle").alias("new_vehicles"),
        count_if(kind == "trip").alias("new_trips"),
        *(
            F.max(when(kind == "total", col(name))).alias(name)
            for name in _TOTAL_COLUMNS
        ),
    )


def minute_metrics(gains: DataFrame) -> DataFrame:
    """Roll up all batches' `compute_minute_deltas` output into exact per-minute zone metrics."""
    metrics = gains.groupBy("start", "zone").agg(
        F.sum("new_vehicles").alias("active_vehicles"),
        (F.sum("idle_events") / F.sum("events")).alias("idle_ratio"),
        F.sum("new_trips").alias("trips_in_window"),
        F.sum("total_fare").alias("total_fare"),
    )
    return with_window_bounds(metrics, MINUTE)


def compute_trip_deltas(events: DataFrame) -> DataFrame:
    """Aggregate a batch per vehicle and trip; events outside any trip get a null `trip_id`."""
    return events.groupBy("vehicle_id", current_trip_id().alias("trip_id")).agg(
        F.min("timestamp").alias("start"),
        F.max("timestamp").alias("end"),
        count("*").alias("events"),
        F.sum("fare").alias("total_fare"),
        F.max("arrived_at").alias("heard_at"),
    )


def trip_totals(legs: DataFrame) -> DataFrame:
    """Roll up `compute_trip_deltas` output into totals per trip.

    A trip is completed once its vehicle has reported after the trip's last event.
    """
    trips = (
        legs.filter(isnotnull("trip_id"))
        .groupBy("vehicle_id", "trip_id")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            *(F.sum(name).alias(name) for name in ("events", "total_fare")),
        )
    )
    # Including the end time in the join key avoids skew from vehicles with very many trips.
    last_seen = legs.groupBy("vehicle_id").agg(
        F.max("end").alias("end"), lit(True).alias("newest")
    )
    return trips.join(last_seen, ["vehicle_id", "end"], "left").select(
        "vehicle_id",
        "trip_id",
        seconds_to_timestamp("start").alias("started_at"),
        seconds_to_timestamp("end").alias("ended_at"),
        "events",
        "total_fare",
        isnull("newest").alias("completed"),
    )
