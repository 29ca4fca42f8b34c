"""Ingestion health metrics: arrival delay, live versus batch drift, and consumer lag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    struct,
    unix_micros,
    when,
)

from hailstat.functions.clock import (
    MINUTE,
    STALENESS_BUDGET_SECONDS,
    arrival_delay,
    epoch_seconds,
    floor_to_interval,
    hour_start,
    seconds_to_timestamp,
    whole_millis,
)
from hailstat.functions.money import cents, from_cents
from hailstat.functions.numbers import sum_where
from hailstat.operators.ordered import with_ordered_window, running_max
from hailstat.schemas import ARRIVAL_ORDER, EVENT_SCHEMA, MESSAGE_KEY_SCHEMA
from hailstat.session import checkpointed

QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def compute_delay_quantiles(
    events: DataFrame, budget_seconds: float = STALENESS_BUDGET_SECONDS
) -> DataFrame:
    """Compute arrival delay statistics per hour and zone. Only the quantiles are approximate."""
    approx_quantiles = percentile_approx(
        "delay", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        events.withColumn("delay", whole_millis(arrival_delay()))
        .groupBy(hour_start(epoch_seconds("arrived_at")).alias("hour_start"), "zone")
        .agg(
            count("*").alias("events"),
            count_if(col("delay") > budget_seconds * 1000).alias("over_budget"),
            F.max("delay").alias("max_ms"),
            approx_quantiles.alias("estimates"),
        )
        .withColumns({name: col("estimates")[i] for i, name in enumerate(QUANTILES)})
        .drop("estimates")
    )


def stragglers(
    events: DataFrame,
    high_watermarks: DataFrame,
    budget_seconds: float = STALENESS_BUDGET_SECONDS,
) -> DataFrame:
    """Return events that arrived over `budget_seconds` late or out of order for their vehicle.

    `high_watermarks` holds each vehicle's maximum `timestamp` from earlier batches. Those rows have
    a null arrival time, so they sort before the new events.
    """
    combined = events.unionByName(high_watermarks, allowMissingColumns=True)
    windowed = with_ordered_window(
        combined, ["vehicle_id"], ARRIVAL_ORDER, newest=running_max("timestamp")
    )
    delays = windowed.filter(isnotnull("arrived_at")).select(
        *MESSAGE_KEY_SCHEMA,
        "arrived_at",
        "vehicle_id",
        whole_millis(arrival_delay()).alias("delay_ms"),
        whole_millis(col("newest") - col("timestamp")).alias("behind_ms"),
    )
    flags = {
        "late": col("delay_ms") > budget_seconds * 1000,
        "out_of_order": col("behind_ms") > 0,
    }
    return delays.withColumns(flags).filter("late OR out_of_order")


def compare_live_to_batch(events: DataFrame) -> DataFrame:
    """Compare totals by arrival time with deduplicated totals by event time, per minute and zone.

    Each event is exploded into one row per view, so payloads are decoded only once.
    """

    def build_entry(seconds: Column, dedup_key: Column) -> Column:
        return struct(
            floor_to_interval(seconds, MINUTE).alias("minute"),
            dedup_key.alias("identity"),
        )

    entries = array(
        build_entry(epoch_seconds("arrived_at"), lit(None)),
        build_entry(col("timestamp"), struct(*EVENT_SCHEMA)),
    )
    totals = (
        events.select("zone", cents("fare").alias("fare"), inline(entries))
        .groupBy("minute", "zone", "identity")
        .agg(count("*").alias("events"), F.sum("fare").alias("fares"))
    )
    is_live = isnull("identity")
    live_fare = sum_where(is_live, "fares")
    settled_fare = sum_where(~is_live, cents("identity.fare"))
    return totals.groupBy(
        seconds_to_timestamp("minute").alias("window_start"), "zone"
    ).agg(
        sum_where(is_live, "events").alias("live_events"),
        count_if(~is_live).alias("settled_events"),
        from_cents(live_fare).alias("live_fare"),
        from_cents(settled_fare).alias("settled_fare"),
        from_cents(live_fare - settled_fare).alias("fare_drift"),
    )


def compute_commit_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute consumer lag at each commit, in messages and milliseconds."""
    consumer_key = ["consumer_group", "partition_id"]
    windowed = with_ordered_window(
        commits, consumer_key, ["committed_at", "commit_id"], previous=["next_offset"]
    )
    next_messages = messages.select(
        "partition_id", col("msg_offset").alias("next_offset"), "arrived_at"
    )
    lag_messages = greatest(col("end_offset") - col("next_offset"), lit(0))
    is_rewind = col("next_offset") < col("previous.next_offset")
    lag_micros = unix_micros("committed_at") - unix_micros("arrived_at")
    return (
        windowed.join(_get_end_offsets(commits, messages), "commit_id")
        .join(next_messages, ["partition_id", "next_offset"], "left")
        .select(
            "commit_id",
            *consumer_key,
            "committed_at",
            "end_offset",
            lag_messages.alias("lag_messages"),
            when(lag_messages == 0, 0)
            .when(lag_micros >= 0, floor(lag_micros / 1000))
            .alias("lag_ms"),
            is_rewind.eqNullSafe(True).alias("rewound"),
        )
    )


def _get_end_offsets(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the partition's end offset at each commit, using a window-based as-of join."""
    by_arrival_time = messages.groupBy("partition_id", col("arrived_at").alias("time"))
    arrivals = checkpointed(
        by_arrival_time.agg(F.max("msg_offset").alias("msg_offset"))
    )
    commit_times = commits.select(
        "partition_id", col("committed_at").alias("time"), "commit_id"
    )
    # Arrivals have a null commit ID, so they sort before a commit with the same timestamp.
    windowed = with_ordered_window(
        arrivals.unionByName(commit_times, allowMissingColumns=True),
        ["partition_id"],
        ["time", "commit_id", "msg_offset"],
        newest=running_max("msg_offset"),
    )
    return windowed.filter(isnotnull("commit_id")).select(
        "commit_id", (col("newest") + 1).alias("end_offset")
    )
