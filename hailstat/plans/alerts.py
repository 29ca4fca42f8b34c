"""Alert queries for idle vehicles and telemetry feed outages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, unix_micros

from hailstat.functions.events import has_valid_timestamp
from hailstat.operators import alerts, idle, reports, silence
from hailstat.operators.alerts import AlertRules
from hailstat.schemas import EVENT_ORDER
from hailstat.sources.dataset import read_for_parsing, read_table, stream_table
from hailstat.streaming import alerting
from hailstat.tables import (
    ALERTS,
    EVENT_TIME_IDLE_ALERTS,
    WATCHDOG_ALERTS,
    WATCHER_JOURNAL,
)
from hailstat.warehouse import Warehouse


def alert_watcher(
    spark: SparkSession,
    data_dir: str,
    rules: AlertRules = AlertRules(),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run the alert job over the topic, and return its table of idle and no-data alerts."""
    warehouse = warehouse or Warehouse.scratch(spark)
    messages = stream_table(spark, data_dir, "telemetry_messages")
    alerting.start_alert_watcher(messages, warehouse, rules=rules).awaitTermination()
    return ALERTS.read(warehouse)


def ongoing_outage_alerts(
    spark: SparkSession,
    data_dir: str,
    rules: AlertRules = AlertRules(),
    watch_seconds: float = 120,
    wall_clock: bool = False,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run the alert job with a clock, so that the results include any `ongoing` outage.

    For a recorded feed, a simulated clock follows arrival times and then advances `watch_seconds`
    without waiting. With `wall_clock`, the feed is treated as live and monitored for that long.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    watch_feed = (
        alerting.watch_live_feed if wall_clock else alerting.watch_recorded_feed
    )
    watch_feed(
        stream_table(spark, data_dir, "telemetry_messages"),
        warehouse,
        rules,
        watch_seconds,
    )
    is_ongoing = unix_micros("created_at") > lit(
        WATCHER_JOURNAL.newest_micros(warehouse)
    )
    return ALERTS.read(warehouse).drop("detail").withColumn("ongoing", is_ongoing)


def idle_alerts_stream(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the topic and emit one event-time alert per idle episode that exceeds the threshold."""
    warehouse = warehouse or Warehouse.scratch(spark)
    messages = stream_table(spark, data_dir, "telemetry_messages")
    alerting.start_event_time_idle_alerts(messages, warehouse).awaitTermination()
    return EVENT_TIME_IDLE_ALERTS.read(warehouse)


def no_data_watchdog_live(
    spark: SparkSession,
    data_dir: str,
    rules: AlertRules = AlertRules(),
    watch_seconds: float | None = None,
) -> DataFrame:
    """Monitor the topic in wall-clock time until a no-data alert fires, and return that alert.

    Blocks while messages keep arriving, then for slightly longer than the no-data threshold. If
    `watch_seconds` is set, times out after that long, logs a warning and returns no rows.
    """
    warehouse = Warehouse.scratch(spark)
    messages = stream_table(spark, data_dir, "telemetry_messages")
    watchdog = alerting.start_watchdog(messages, warehouse, rules)
    alerting.watch_until_alert(watchdog, warehouse, watch_seconds)
    return WATCHDOG_ALERTS.read(warehouse)


def alert_feed(
    spark: SparkSession, data_dir: str, rules: AlertRules = AlertRules()
) -> DataFrame:
    """Compute the alert job's table in batch mode, for backfills or testing other thresholds."""
    return alerts.replay_alerts(
        read_for_parsing(spark, data_dir, "telemetry_messages"), rules
    )


def no_data_alerts(
    spark: SparkSession, data_dir: str, rules: AlertRules = AlertRules()
) -> DataFrame:
    """Return one row per topic outage, with its start time, end time and alert count."""
    return alerts.outages(read_table(spark, data_dir, "telemetry_messages"), rules)


def recent_alerts(
    spark: SparkSession, data_dir: str, limit: int = reports.PAGE_ROWS
) -> DataFrame:
    """Return the latest `limit` alerts, newest first."""
    return reports.get_latest_alerts(alert_feed(spark, data_dir).drop("detail"), limit)


def alerts_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the ten latest alerts as text for the dashboard's alert panel."""
    return reports.format_alerts_panel(alert_feed(spark, data_dir))


def alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per rule and vehicle, to identify recurring idling and feed instability."""
    return alerts.summarize_alerts(alert_feed(spark, data_dir))


def idle_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's continuous idle periods from the archive."""
    return idle.episodes(read_table(spark, data_dir, "raw_telemetry"))


def idle_alerts(
    spark: SparkSession, data_dir: str, threshold: float = idle.IDLE_THRESHOLD_SECONDS
) -> DataFrame:
    """Return one alert per archived idle episode longer than `threshold` seconds of event time."""
    valid_events = read_table(spark, data_dir, "raw_telemetry").filter(
        has_valid_timestamp()
    )
    return idle.find_threshold_breaches(
        valid_events.select("vehicle_id", "status", *EVENT_ORDER),
        EVENT_ORDER,
        threshold,
    )


def idle_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts each candidate idle threshold would raise per zone, to help with tuning."""
    return idle.sweep_thresholds(idle_episodes(spark, data_dir))


def no_data_gaps(
    spark: SparkSession, data_dir: str, limit: float = silence.SILENCE_LIMIT_SECONDS
) -> DataFrame:
    """Find gaps in the archive with no events from any vehicle for over `limit` seconds."""
    return silence.find_archive_gaps(
        read_table(spark, data_dir, "raw_telemetry"), limit
    )
