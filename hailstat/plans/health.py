"""Health monitoring queries for the feed, its consumers and the services."""

from pyspark.sql import DataFrame, SparkSession

from hailstat.functions.clock import STALENESS_BUDGET_SECONDS
from hailstat.functions.events import has_vehicle_day
from hailstat.jobs.derived import load_logs
from hailstat.operators import (
    cost_files,
    days,
    decode,
    ingestion,
    logs,
    readers,
    sketches,
)
from hailstat.schemas import EVENT_SCHEMA
from hailstat.sources.dataset import read_for_parsing, read_table, stream_table
from hailstat.streaming import health, ingest, live_views
from hailstat.streaming.runner import stopping
from hailstat.tables import HEARTBEAT, SERVICE_LOG, STREAM_HEALTH
from hailstat.warehouse import Warehouse


def heartbeat_stream(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream ten-second heartbeats: message and event counts, and time since the last message."""
    warehouse = warehouse or Warehouse.scratch(spark)
    messages = stream_table(spark, data_dir, "telemetry_messages")
    health.start_heartbeat(messages, warehouse).awaitTermination()
    return HEARTBEAT.read(warehouse).drop("last_arrival")


def stream_progress_metrics(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the speed layer and vehicle state streams, and return metrics for each micro-batch."""
    warehouse = warehouse or Warehouse.scratch(spark)
    messages = stream_table(spark, data_dir, "telemetry_messages")
    static_messages = read_table(spark, data_dir, "telemetry_messages")
    jobs = [ingest.start_speed_layer, live_views.start_vehicle_state]
    with stopping(start_job(messages, warehouse) for start_job in jobs) as streams:
        health.supervise(streams, warehouse, source_rows=static_messages.count)
    return STREAM_HEALTH.read(warehouse)


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest day in the archive, loaded costs and cost files, to find stale feeds."""
    parsed_deliveries = cost_files.parse_deliveries(
        read_for_parsing(spark, data_dir, "cost_drops")
    )
    return days.freshness(
        archive=read_table(spark, data_dir, "raw_telemetry"),
        loaded_costs=read_table(spark, data_dir, "daily_costs").filter(
            has_vehicle_day()
        ),
        cost_files=cost_files.file_days(parsed_deliveries),
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag at every commit, and flag offset rewinds."""
    commits = read_table(spark, data_dir, "consumer_commits")
    return ingestion.compute_commit_lag(
        commits, read_table(spark, data_dir, "telemetry_messages")
    )


def consumer_lag_incidents(
    spark: SparkSession, data_dir: str, allowed_wait: float = STALENESS_BUDGET_SECONDS
) -> DataFrame:
    """Find periods when a consumer's lag exceeded `allowed_wait`, even if it never resumed."""
    commits = read_table(spark, data_dir, "consumer_commits")
    messages = read_table(spark, data_dir, "telemetry_messages")
    return readers.find_lag_incidents(commits, messages, allowed_wait)


def ingest_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ingestion delay quantiles per hour and zone against the one-minute budget."""
    return ingestion.compute_delay_quantiles(
        decode.timestamped_events(_messages(spark, data_dir), "zone")
    )


def speed_batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-minute live metrics to batch metrics corrected for late and duplicate events."""
    return ingestion.compare_live_to_batch(
        decode.timestamped_events(_messages(spark, data_dir), *EVENT_SCHEMA)
    )


def chatty_vehicles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate heavy hitters: vehicles that send at least 1% of a day's events."""
    return sketches.find_heavy_hitter_vehicles(
        read_table(spark, data_dir, "raw_telemetry")
    )


def log_decode(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load raw service log lines into the typed log table, and return it."""
    warehouse = warehouse or Warehouse.scratch(spark)
    load_logs(warehouse, read_for_parsing(spark, data_dir, "service_logs"))
    return SERVICE_LOG.read(warehouse)


def log_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log frequency and longest gap per service and message, to find stalled writers."""
    return logs.compute_log_cadence(
        logs.decode_lines(read_for_parsing(spark, data_dir, "service_logs"))
    )


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "telemetry_messages")
