"""Exact utilization metrics (active vehicles, idle ratio, trips and fares) by time and location.

Zone is a skewed, low-cardinality key, so rows are never shuffled by zone alone. Spark computes
distinct counts by first grouping on the value, which distributes even the largest group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    desc,
    explode,
    get,
    grouping_id,
    lit,
)

from hailstat.functions.clock import (
    MINUTE,
    epoch_seconds,
    floor_to_interval,
    hour_of_day,
    hour_start,
    seconds_to_timestamp,
)
from hailstat.functions.events import current_trip_id, has_valid_timestamp, is_idle
from hailstat.functions.geo import (
    DISTRICT_CELLS_PER_DEGREE,
    grid_index,
    has_valid_position,
)
from hailstat.operators.skew import lookup_join

METRICS = ("active_vehicles", "idle_ratio", "trips_in_window", "total_fare")

# Live metrics cover 10 seconds of arrivals, but dashboards expect a 15-second window label.
REFRESH_SECONDS = 10
LABEL_SECONDS = 15


def aggregate_by_zone(telemetry: DataFrame, window_seconds: int = MINUTE) -> DataFrame:
    """Aggregate metrics per zone over tumbling event-time windows."""
    start = floor_to_interval("timestamp", window_seconds).alias("start")
    metric_inputs = _select_metric_inputs(
        telemetry.filter(has_valid_timestamp()), start, "zone"
    )
    return with_window_bounds(
        metric_inputs.groupBy("start", "zone").agg(*_metric_aggregates()),
        window_seconds,
    )


def aggregate_by_zone_sliding(
    telemetry: DataFrame,
    window_seconds: int = 15 * MINUTE,
    slide_seconds: int = 5 * MINUTE,
) -> DataFrame:
    """Aggregate metrics per zone over sliding windows.

    Events are pre-aggregated per slide interval, so only partial aggregates are copied to each window.
    """
    if window_seconds % slide_seconds:
        raise ValueError("window_seconds must be a multiple of slide_seconds")
    pane = floor_to_interval("timestamp", slide_seconds).alias("pane")
    panes = _pre_aggregate(
        _select_metric_inputs(telemetry.filter(has_valid_timestamp()), pane, "zone"),
        "pane",
        "zone",
    )
    window_starts = array(
        *(col("pane") - offset for offset in range(0, window_seconds, slide_seconds))
    )
    windows = panes.withColumn("start", explode(window_starts)).groupBy("start", "zone")
    return with_window_bounds(windows.agg(*_metric_aggregates()), window_seconds)


def aggregate_by_refresh(events: DataFrame) -> DataFrame:
    """Aggregate decoded `events` per zone and live refresh window, based on arrival time."""
    metric_inputs = _select_metric_inputs(events, *refresh_window(), "zone")
    return metric_inputs.groupBy("window_start", "window_end", "zone").agg(
        *_metric_aggregates()
    )


def refresh_window() -> list[Column]:
    """Return the `window_start` and `window_end` of the live refresh in which a message arrived."""
    end = (
        floor_to_interval(epoch_seconds("arrived_at"), REFRESH_SECONDS)
        + REFRESH_SECONDS
    )
    return [
        seconds_to_timestamp(end - LABEL_SECONDS).alias("window_start"),
        seconds_to_timestamp(end).alias("window_end"),
    ]


def aggregate_by_hour_of_day(telemetry: DataFrame) -> DataFrame:
    """Aggregate metrics by zone and hour of day across all days, with subtotals and a grand total."""
    hour = hour_of_day("timestamp").alias("hour_of_day")
    metric_inputs = _select_metric_inputs(
        telemetry.filter(has_valid_timestamp()), "zone", hour
    )
    grain = get(lit(["zone_hour", "zone", "hour", "all"]), grouping_id().cast("int"))
    return (
        _pre_aggregate(metric_inputs, "zone", "hour_of_day")
        .cube("zone", "hour_of_day")
        .agg(
            grain.alias("grain"), F.sum("events").alias("events"), *_metric_aggregates()
        )
        .select("grain", "zone", "hour_of_day", "events", *METRICS)
    )


def aggregate_by_cell(
    telemetry: DataFrame, cells_per_degree: int = DISTRICT_CELLS_PER_DEGREE
) -> DataFrame:
    """Aggregate hourly metrics per lat/lon grid cell."""
    metric_inputs = _select_metric_inputs(
        telemetry.filter(has_valid_timestamp() & has_valid_position()),
        hour_start("timestamp").alias("hour_start"),
        grid_index("lat", cells_per_degree).alias("cell_y"),
        grid_index("lon", cells_per_degree).alias("cell_x"),
    )
    return metric_inputs.groupBy("hour_start", "cell_y", "cell_x").agg(
        *_metric_aggregates()
    )


def aggregate_recent_by_zone(
    telemetry: DataFrame, num_rows: int, zone: str | None = None
) -> DataFrame:
    """Run `aggregate_by_zone` on just enough of the latest minutes to produce `num_rows` rows.

    A cheap two-column scan finds the cutoff time. Older events are then filtered out before the
    distinct counts, which shuffle every vehicle and trip id in their input.
    """
    valid_events = telemetry.filter(
        has_valid_timestamp() & (col("zone") == zone) if zone else has_valid_timestamp()
    )
    zone_minutes = valid_events.select(
        floor_to_interval("timestamp", MINUTE).alias("start"), "zone"
    ).distinct()
    cutoff = (
        zone_minutes.orderBy(desc("start")).limit(num_rows).agg(F.min("start")).scalar()
    )
    return aggregate_by_zone(valid_events.filter(col("timestamp") >= cutoff))


def aggregate_last_minute_by_zone(telemetry: DataFrame) -> DataFrame:
    """Aggregate metrics for only the latest minute in which each zone has events."""
    valid_events = telemetry.filter(has_valid_timestamp()).withColumn(
        "minute", floor_to_interval("timestamp", MINUTE)
    )
    latest_minutes = valid_events.groupBy("zone").agg(F.max("minute").alias("minute"))
    return aggregate_by_zone(
        lookup_join(valid_events, latest_minutes, ["zone", "minute"], spread_by="id")
    )


def with_window_bounds(metrics: DataFrame, window_seconds: int) -> DataFrame:
    """Select the zone metric output columns, converting `start` (epoch seconds) to window bounds."""
    return metrics.select(
        seconds_to_timestamp("start").alias("window_start"),
        seconds_to_timestamp(col("start") + window_seconds).alias("window_end"),
        "zone",
        *METRICS,
    )


def _select_metric_inputs(events: DataFrame, *keys: Column | str) -> DataFrame:
    """Select the grouping keys and the per-event inputs to the metric aggregates."""
    return events.select(
        *keys,
        "vehicle_id",
        current_trip_id().alias("trip"),
        lit(1).alias("events"),
        is_idle().cast("int").alias("idle_events"),
        "fare",
    )


def _pre_aggregate(metric_inputs: DataFrame, *keys: str) -> DataFrame:
    """Pre-aggregate metric inputs to one row per group, vehicle and trip."""
    totals = (F.sum(name).alias(name) for name in ("events", "idle_events", "fare"))
    return metric_inputs.groupBy(*keys, "vehicle_id", "trip").agg(*totals)


def _metric_aggregates() -> list[Column]:
    return [
        count_distinct("vehicle_id").alias("active_vehicles"),
        (F.sum("idle_events") / F.sum("events")).alias("idle_ratio"),
        count_distinct("trip").alias("trips_in_window"),
        F.sum("fare").alias("total_fare"),
    ]
