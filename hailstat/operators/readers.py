"""Detect periods in which a topic's consumers exceeded the lag threshold.

A consumer's committed offset is constant between commits, and so is its oldest unread message. That
message alone determines when the consumer starts lagging, so commits are never joined to messages.
All intermediate times are in epoch microseconds.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    nullif,
    timestamp_micros,
    unix_micros,
)

from hailstat.functions.clock import MICROS, STALENESS_BUDGET_SECONDS
from hailstat.operators.ordered import with_ordered_window, running_count, running_min
from hailstat.session import checkpointed

CONSUMER_KEY = ("consumer_group", "partition_id")


def find_lag_incidents(
    commits: DataFrame,
    messages: DataFrame,
    allowed_wait: float = STALENESS_BUDGET_SECONDS,
) -> DataFrame:
    """Find continuous periods in which a consumer had a message unread for `allowed_wait` seconds.

    Each consumer is monitored from its first commit through the latest commit or arrival overall,
    so consumers that stopped committing are also detected, with a null `ended_at`. An offset rewind
    makes messages unread again. If several commits share a timestamp, only the last is used.
    """
    if allowed_wait < 0:
        raise ValueError("allowed_wait must not be negative")
    allowed_micros = round(allowed_wait * MICROS)
    oldest_unread = checkpointed(_find_oldest_unread(commits, messages))
    timestamps = commits.select("committed_at").union(messages.select("arrived_at"))
    end_time = lit(timestamps.agg(F.max(unix_micros("committed_at"))).first()[0]).cast(
        "bigint"
    )
    sentinel_rows = (
        oldest_unread.select(*CONSUMER_KEY).distinct().withColumn("time", end_time + 1)
    )

    # Each row ends the interval that started at the previous commit.
    time = col("time")
    deadline = col("previous.oldest") + allowed_micros
    is_caught_up = ~(col("oldest") + allowed_micros <= time).eqNullSafe(True)
    lag_intervals = with_ordered_window(
        oldest_unread.unionByName(sentinel_rows, allowMissingColumns=True),
        CONSUMER_KEY,
        ["time"],
        previous=["time", "oldest"],
        keep=deadline < time,
        recoveries=running_count(is_caught_up),
    )
    incident_id = (col("recoveries") - is_caught_up.cast("int")).alias("incident")
    wait_micros = least(time, end_time) - col("previous.oldest")
    return (
        lag_intervals.groupBy(*CONSUMER_KEY, incident_id)
        .agg(
            timestamp_micros(F.min(greatest("previous.time", deadline))).alias(
                "started_at"
            ),
            timestamp_micros(nullif(F.max(time), end_time + 1)).alias("ended_at"),
            floor(F.max(wait_micros) / 1000).alias("worst_wait_ms"),
        )
        .drop("incident")
    )


def _find_oldest_unread(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the `oldest` arrival at or above the committed offset, if any, per consumer and `time`.

    Uses a running minimum in descending offset order, so arrival times need not increase with
    offsets, and a committed offset need not match an existing message.
    """
    by_commit_time = commits.groupBy(
        *CONSUMER_KEY, unix_micros("committed_at").alias("time")
    )
    committed_offsets = by_commit_time.agg(
        max_by("next_offset", "commit_id").alias("msg_offset")
    )
    arrival = unix_micros("arrived_at").alias("arrival")
    combined = messages.select("partition_id", "msg_offset", arrival).unionByName(
        checkpointed(committed_offsets), allowMissingColumns=True
    )
    # Messages have a null commit time, so they sort before a commit at the same offset.
    windowed = with_ordered_window(
        combined.withColumn("from_top", bitwise_not("msg_offset")).drop("msg_offset"),
        ["partition_id"],
        ["from_top", "time", "consumer_group"],
        oldest=running_min("arrival"),
    )
    return windowed.filter(isnotnull("time")).select(*CONSUMER_KEY, "time", "oldest")
