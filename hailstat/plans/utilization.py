"""Fleet utilization and earnings queries by zone, time, vehicle and driver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from hailstat import runlog
from hailstat.jobs.derived import summarize_days
from hailstat.models import demand
from hailstat.operators import decode, reports, sketches, utilization, vehicles
from hailstat.serving import reads
from hailstat.session import checkpointed
from hailstat.sources.dataset import read_for_parsing, read_table, stream_table
from hailstat.streaming import ingest, live_views
from hailstat.tables import MINUTE_METRICS, VEHICLE_STATE, ZONE_DAY_SUMMARIES
from hailstat.warehouse import Warehouse


def speed_layer(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the speed layer and return zone metrics per 10-second arrival-time window."""
    warehouse = warehouse or Warehouse.scratch(spark)
    messages = stream_table(spark, data_dir, "telemetry_messages")
    ingest.start_speed_layer(messages, warehouse).awaitTermination()
    return reads.live_metrics(warehouse)


def batch_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and metric rows in each 10-second refresh window of the speed layer."""
    events = decode.events(
        read_for_parsing(spark, data_dir, "telemetry_messages"), "zone"
    )
    by_window = (
        events.groupBy(*utilization.refresh_window(), "zone")
        .count()
        .groupBy("window_end")
    )
    return by_window.agg(
        F.sum("count").alias("events"), count("*").alias("metric_rows")
    )


def zone_metrics_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact speed layer metrics in a single batch, for backfill or validation."""
    messages = read_for_parsing(spark, data_dir, "telemetry_messages")
    return utilization.aggregate_by_refresh(
        decode.events(messages, "zone", "trip_id", "status", "fare")
    )


def zone_utilization_stream(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate the telemetry stream into exact zone metrics per minute of event time."""
    warehouse = warehouse or Warehouse.scratch(spark)
    messages = stream_table(spark, data_dir, "telemetry_messages")
    live_views.start_minute_metrics(messages, warehouse).awaitTermination()
    return MINUTE_METRICS.read(warehouse)


def vehicle_state_stream(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream telemetry into a table of each vehicle's current position and status."""
    warehouse = warehouse or Warehouse.scratch(spark)
    messages = stream_table(spark, data_dir, "telemetry_messages")
    live_views.start_vehicle_state(messages, warehouse).awaitTermination()
    return VEHICLE_STATE.read(warehouse)


def zone_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact utilization and fares per zone and minute from the archive."""
    return utilization.aggregate_by_zone(_read_archive(spark, data_dir))


def zone_utilization_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zone utilization over 15-minute windows that slide every 5 minutes."""
    return utilization.aggregate_by_zone_sliding(_read_archive(spark, data_dir))


def zone_utilization_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly zone utilization with approximate distinct counts, in one small shuffle."""
    return sketches.estimate_hourly_by_zone(_read_archive(spark, data_dir))


def utilization_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate utilization by zone and hour of day, with totals per zone, per hour and overall."""
    return utilization.aggregate_by_hour_of_day(_read_archive(spark, data_dir))


def cell_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly utilization on a grid of roughly 1 km cells."""
    return utilization.aggregate_by_cell(_read_archive(spark, data_dir))


def live_utilization(
    spark: SparkSession,
    data_dir: str,
    zone: str | None = "airport",
    limit: int = reports.PAGE_ROWS,
) -> DataFrame:
    """Return the latest per-minute metrics for `zone` (all zones if empty), newest first."""
    recent_metrics = utilization.aggregate_recent_by_zone(
        _read_archive(spark, data_dir), limit, zone
    )
    return reports.get_latest_metrics(recent_metrics, zone, limit)


def latest_zone_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics for each zone's latest one-minute window, regardless of its age."""
    return utilization.aggregate_last_minute_by_zone(_read_archive(spark, data_dir))


def utilization_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the 10 latest zone metric rows for the dashboard's live panel."""
    recent_metrics = utilization.aggregate_recent_by_zone(
        _read_archive(spark, data_dir), reports.PANEL_ROWS
    )
    return reports.format_utilization_panel(recent_metrics)


def rolling_active_vehicles_approx(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store a sketch per zone and day, and estimate rolling 7-day vehicle and trip counts."""
    warehouse = warehouse or Warehouse.scratch(spark)
    summarize_days(warehouse, _read_archive(spark, data_dir))
    return sketches.estimate_trailing_activity(ZONE_DAY_SUMMARIES.read(warehouse))


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the hourly trip forecast per zone on the last three days and log the error."""
    zones = read_table(spark, data_dir, "service_zones")
    predictions = checkpointed(demand.backtest(_read_archive(spark, data_dir), zones))
    runlog.record(
        "demand", "forecast tested", **demand.backtest_errors(predictions).asDict()
    )
    return predictions.drop("baseline_trips")


def vehicle_day_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fares and event counts per vehicle and day."""
    return vehicles.aggregate_earnings_by_vehicle(_read_archive(spark, data_dir))


def driver_day_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fares, trip counts and idle ratio per driver and day."""
    return vehicles.aggregate_earnings_by_driver(_read_archive(spark, data_dir))


def vehicle_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's events into shifts, with trip counts and fare per hour."""
    return vehicles.sessionize_shifts(_read_archive(spark, data_dir))


def vehicle_time_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seconds in each status and the on-trip ratio per vehicle and day."""
    return vehicles.compute_time_by_status(_read_archive(spark, data_dir))


def latest_vehicle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's latest archived state, idle duration and time since its last event."""
    return vehicles.get_last_known_state(_read_archive(spark, data_dir))


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_telemetry")
