"""Sessionize each vehicle's consecutive idle reports into episodes and detect threshold breaches.

Any other status, including null, ends an episode. Reporting gaps and day boundaries do not.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    some,
    struct,
    when,
)

from hailstat.functions.clock import seconds_to_timestamp
from hailstat.functions.events import has_valid_timestamp, is_idle
from hailstat.operators.ordered import with_ordered_window, running_max
from hailstat.schemas import EVENT_ORDER, IDLE

IDLE_THRESHOLD_SECONDS = 600
CANDIDATE_THRESHOLDS = (10, 60, 300, 600, 1800)


def episodes(telemetry: DataFrame) -> DataFrame:
    """Return all idle episodes in the archive; `closed_at` is null for those still open."""
    reports = telemetry.filter(has_valid_timestamp()).select(
        "vehicle_id", *EVENT_ORDER, "status", "zone"
    )
    start_time = col("opener.timestamp")
    event_time = col("timestamp")
    return (
        _get_episode_rows(reports, EVENT_ORDER, "zone")
        .groupBy("vehicle_id", "opener")
        .agg(
            F.max(when(col("idle"), event_time)).alias("last_idle"),
            F.max(when(~col("idle"), event_time)).alias("closed"),
            count_if("idle").alias("events"),
        )
        .select(
            "vehicle_id",
            col("opener.id").alias("first_id"),
            "opener.zone",
            seconds_to_timestamp(start_time).alias("started_at"),
            seconds_to_timestamp("last_idle").alias("last_idle_at"),
            seconds_to_timestamp("closed").alias("closed_at"),
            (col("last_idle") - start_time).alias("idle_seconds"),
            "events",
        )
    )


def find_threshold_breaches(
    reports: DataFrame,
    order_by: Sequence[str],
    threshold: float = IDLE_THRESHOLD_SECONDS,
) -> DataFrame:
    """Find each episode's first report, by `order_by`, with idle time over `threshold` seconds."""
    first_breach = F.min(struct(*_report_key_columns(order_by))).alias("overrun")
    breaching_reports = _get_episode_rows(reports, order_by).filter(
        _exceeds_threshold(threshold)
    )
    return _format_breaches(
        breaching_reports.groupBy("vehicle_id", "opener").agg(first_breach)
    )


def extend_episodes(
    open_episodes: DataFrame,
    reports: DataFrame,
    order_by: Sequence[str],
    threshold: float,
) -> DataFrame:
    """Extend the episodes left open by earlier batches with a new batch of `reports`.

    Each open episode becomes a synthetic idle report with a null partition and offset, so it sorts
    before the new reports. Returns one row per episode, as input to `find_new_breaches` and
    `get_open_episodes`.
    """
    carryover_reports = open_episodes.select(
        "vehicle_id",
        col("idle_since").alias("timestamp"),
        lit(IDLE).alias("status"),
        "alerted",
    )
    return (
        _get_episode_rows(
            reports.unionByName(carryover_reports, allowMissingColumns=True), order_by
        )
        .groupBy("vehicle_id", "opener")
        .agg(
            F.min(
                when(
                    _exceeds_threshold(threshold),
                    struct(*_report_key_columns(order_by)),
                )
            ).alias("overrun"),
            some(col("alerted").eqNullSafe(True)).alias("alerted_before"),
            F.min(when(~col("idle"), struct(*_report_key_columns(order_by)))).alias(
                "closer"
            ),
        )
    )


def find_new_breaches(extended_episodes: DataFrame) -> DataFrame:
    """Return the threshold breaches that no earlier batch has reported."""
    return _format_breaches(
        extended_episodes.filter(isnotnull("overrun") & ~col("alerted_before"))
    )


def get_open_episodes(
    extended_episodes: DataFrame, is_before_cutoff: Callable[[Column], Column]
) -> DataFrame:
    """Return the episodes open as of a cutoff, at most one per vehicle.

    Reports matching `is_before_cutoff` must sort before all others, and the predicate must be
    false for null.
    """
    is_carryover = isnull("opener.msg_offset")
    return extended_episodes.filter(
        (is_carryover | is_before_cutoff(col("opener")))
        & ~is_before_cutoff(col("closer"))
    ).select(
        "vehicle_id",
        col("opener.timestamp").alias("idle_since"),
        (col("alerted_before") | is_before_cutoff(col("overrun"))).alias("alerted"),
    )


def sweep_thresholds(
    idle_episodes: DataFrame, thresholds: Sequence[int] = CANDIDATE_THRESHOLDS
) -> DataFrame:
    """Count the alerts each threshold would have raised, and the vehicles affected, per zone."""
    alert_counts = array(
        *(count_if(col("idle_seconds") > seconds) for seconds in thresholds)
    )
    per_vehicle = idle_episodes.groupBy("zone", "vehicle_id").agg(
        count("*").alias("episodes"),
        map_from_arrays(lit(list(thresholds)), alert_counts).alias("sweep"),
    )
    return (
        per_vehicle.select("*", explode("sweep").alias("threshold_seconds", "alerts"))
        .groupBy("zone", "threshold_seconds")
        .agg(
            F.sum("episodes").alias("episodes"),
            F.sum("alerts").alias("alerts"),
            count_if(col("alerts") > 0).alias("alerted_vehicles"),
        )
    )


def _get_episode_rows(
    reports: DataFrame, order_by: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Return each episode's idle reports and closing report, with its first report as `opener`."""
    idle = col("idle")
    was_idle = col("previous.idle").eqNullSafe(True)
    first_report = running_max(
        when(idle & ~was_idle, struct(*_report_key_columns(order_by), *extra_columns))
    )
    flagged = reports.withColumn("idle", is_idle()).drop("status")
    return with_ordered_window(
        flagged,
        ["vehicle_id"],
        order_by,
        ["idle"],
        keep=idle | was_idle,
        opener=first_report,
    )


def _report_key_columns(order_by: Sequence[str]) -> list[str]:
    """Return the columns that identify a report, plus `timestamp`, without duplicates."""
    return list(dict.fromkeys([*order_by, "timestamp"]))


def _exceeds_threshold(threshold: float) -> Column:
    return col("idle") & (col("timestamp") - col("opener.timestamp") > threshold)


def _format_breaches(breached_episodes: DataFrame) -> DataFrame:
    start_time = col("opener.timestamp")
    breach_time = col("overrun.timestamp")
    return breached_episodes.select(
        "overrun.*",
        "vehicle_id",
        seconds_to_timestamp(start_time).alias("idle_since"),
        seconds_to_timestamp(breach_time).alias("alerted_at"),
        bround(breach_time - start_time, 1).alias("idle_seconds"),
    ).drop("timestamp")
