"""Detect gaps in which an entire feed delivered no data.

To avoid a global sort, each task aggregates its rows into short time buckets, and gaps are then
detected between those buckets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from hailstat.functions.clock import MICROS, seconds_to_timestamp
from hailstat.functions.events import has_valid_timestamp
from hailstat.functions.numbers import ColumnOrName, column
from hailstat.operators.ordered import with_ordered_window
from hailstat.session import checkpointed

SILENCE_LIMIT_SECONDS = 30
HEARTBEAT_INTERVAL_SECONDS = 10

_STEPS_PER_ARRAY = 10_000


def compute_activity_spans(
    df: DataFrame, time_col: ColumnOrName, limit: float
) -> DataFrame:
    """Return the `first` and `last` time per bucket of width `limit`, too narrow to contain a gap."""
    if limit <= 0:
        raise ValueError("the silence limit must be positive")
    buckets = df.groupBy(floor(column(time_col) / limit))
    return buckets.agg(
        F.min(time_col).alias("first"), F.max(time_col).alias("last")
    ).select("first", "last")


def find_gaps(spans: DataFrame, limit: float) -> DataFrame:
    """Return gaps (`since`, `until`) longer than `limit` in the output of `compute_activity_spans`."""
    gaps = with_ordered_window(spans, [], ["first"], previous=["last"]).select(
        col("previous.last").alias("since"), col("first").alias("until")
    )
    return gaps.filter(col("until") - col("since") > limit)


def find_archive_gaps(
    telemetry: DataFrame, limit: float = SILENCE_LIMIT_SECONDS
) -> DataFrame:
    """Find periods longer than `limit` seconds for which the archive has no reports."""
    spans = checkpointed(
        compute_activity_spans(
            telemetry.filter(has_valid_timestamp()), "timestamp", limit
        )
    )
    return find_gaps(spans, limit).select(
        seconds_to_timestamp("since").alias("gap_start"),
        seconds_to_timestamp("until").alias("gap_end"),
        (col("until") - col("since")).alias("gap_seconds"),
    )


def aggregate_heartbeats(
    messages: DataFrame, interval_seconds: int = HEARTBEAT_INTERVAL_SECONDS
) -> DataFrame:
    """Count decoded messages, and the events among them, per arrival-time interval."""
    arrival = unix_micros("arrived_at")
    interval_start = timestamp_micros(
        arrival - pmod(arrival, lit(interval_seconds * MICROS))
    )
    return messages.groupBy(interval_start.alias("interval_start")).agg(
        count("*").alias("messages"),
        count("vehicle_id").alias("events"),
        F.max("arrived_at").alias("last_arrival"),
    )


def merge_heartbeats(partial_counts: DataFrame) -> DataFrame:
    """Merge partial `aggregate_heartbeats` results for the same interval."""
    return partial_counts.groupBy("interval_start").agg(
        F.sum("messages").alias("messages"),
        F.sum("events").alias("events"),
        F.max("last_arrival").alias("last_arrival"),
    )


def heartbeat(
    counts: DataFrame,
    interval_seconds: int = HEARTBEAT_INTERVAL_SECONDS,
    limit: float = SILENCE_LIMIT_SECONDS,
) -> DataFrame:
    """Gap-fill `aggregate_heartbeats` output and add the time since last arrival at each interval end."""
    interval_micros = interval_seconds * MICROS
    current_start = unix_micros("interval_start")
    fill_start = coalesce(
        unix_micros("previous.interval_start") + interval_micros, current_start
    )
    windowed = with_ordered_window(
        counts, [], ["interval_start"], previous=["interval_start", "last_arrival"]
    )

    has_messages = col("step") == current_start
    last_arrival = when(has_messages, col("last_arrival")).otherwise(
        col("previous.last_arrival")
    )
    silent_ms = floor(
        (col("step") + interval_micros - unix_micros(last_arrival)) / 1000
    )
    return explode_range(windowed, fill_start, current_start, interval_micros).select(
        timestamp_micros("step").alias("interval_start"),
        *(
            when(has_messages, col(name)).otherwise(0).alias(name)
            for name in ("messages", "events")
        ),
        silent_ms.alias("silent_ms"),
        (silent_ms > limit * 1000).alias("stalled"),
        last_arrival.alias("last_arrival"),
    )


def explode_range(df: DataFrame, first: Column, last: Column, size: int) -> DataFrame:
    """Explode each row into one per `step` from `first` to `last`, in chunks to bound array size."""
    stride = size * _STEPS_PER_ARRAY
    chunk_start = col("leg")
    steps = sequence(chunk_start, least(chunk_start + (stride - size), last), lit(size))
    return (
        df.filter(first <= last)
        .withColumn("leg", explode(sequence(first, last, lit(stride))))
        .withColumn("step", explode(steps))
        .drop("leg")
    )
