"""Dashboard queries that accept either stored tables or freshly computed DataFrames."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    format_string,
    lit,
    row_number,
    when,
)

from hailstat import runlog
from hailstat.functions.clock import seconds_to_timestamp
from hailstat.functions.display import currency_text, percent_text
from hailstat.operators.days import filter_by_day
from hailstat.operators.ordered import (
    with_ordered_window,
    get_last_per_key,
    running_count,
)
from hailstat.schemas import LIVE_EVENT_ORDER
from hailstat.session import checkpointed

PAGE_ROWS = 50
PANEL_ROWS = 10
HIGH_IDLE_RATIO = 0.6

_WORST_FIRST = ("net_profit", "vehicle_id")
_AMOUNT_COLUMNS = (
    "total_fare",
    "fuel_cost",
    "maintenance_cost",
    "total_cost",
    "net_profit",
)


class NoReportError(LookupError):
    """Raised when a required day has no profitability rows."""


def get_latest_metrics(
    metrics: DataFrame, zone: str | None = None, limit: int = PAGE_ROWS
) -> DataFrame:
    """Return the latest utilization rows, optionally filtered by `zone`."""
    filtered = metrics.filter(col("zone") == zone) if zone else metrics
    return _get_top_rows(filtered, limit, desc("window_start"), asc_nulls_last("zone"))


def get_latest_alerts(alerts: DataFrame, limit: int = PAGE_ROWS) -> DataFrame:
    """Return the latest alerts across both rules."""
    return _get_top_rows(
        alerts, limit, desc("created_at"), "rule", "vehicle_id", "seconds"
    )


def build_daily_report(
    profitability: DataFrame, day: int | None, required: bool = False
) -> DataFrame:
    """Rank vehicles by ascending net profit on `day`, avoiding a single-partition sort.

    If the day has no report, log a warning and return no rows, or raise `NoReportError` if `required`.
    """
    day_results = checkpointed(filter_by_day(profitability, day))
    if day_results.isEmpty():
        if required:
            raise NoReportError(f"day {day} has no profitability report")
        runlog.record("reports", "no report for the day", logging.WARNING, sim_day=day)
    ranked = with_ordered_window(
        day_results, ["sim_day"], _WORST_FIRST, row_no=running_count()
    )
    return ranked.select(
        "sim_day", "row_no", "vehicle_id", *_AMOUNT_COLUMNS, "unprofitable"
    )


def get_bottom_k_per_day(profitability: DataFrame, k: int = PANEL_ROWS) -> DataFrame:
    """Return the `k` least profitable vehicles per day. Spark applies the limit before shuffling."""
    row_no = row_number().over(Window.partitionBy("sim_day").orderBy(*_WORST_FIRST))
    ranked = profitability.select(
        "sim_day", row_no.alias("row_no"), "vehicle_id", "net_profit"
    )
    return ranked.filter(col("row_no") <= k)


def get_live_vehicle_states(live_events: DataFrame) -> DataFrame:
    """Return each vehicle's latest event on the topic, with its timestamp as `last_seen`."""
    latest_events = get_last_per_key(live_events, ["vehicle_id"], LIVE_EVENT_ORDER)
    return latest_events.withColumn("last_seen", seconds_to_timestamp("timestamp"))


def overview(states: DataFrame, profitability: DataFrame) -> DataFrame:
    """Full outer join each vehicle's live state to its latest daily result; a missing side is null."""
    states = states.select("vehicle_id", "status", "zone", "last_seen")
    results = profitability.select(
        "vehicle_id", col("sim_day").alias("report_day"), "net_profit", "unprofitable"
    )
    return states.join(
        get_last_per_key(results, ["vehicle_id"], ["report_day"]), "vehicle_id", "full"
    )


def format_utilization_panel(metrics: DataFrame, limit: int = PANEL_ROWS) -> DataFrame:
    """Format the latest zone metrics for the live panel and flag high idle ratios."""
    return get_latest_metrics(metrics, limit=limit).select(
        "row_no",
        "zone",
        "window_end",
        "active_vehicles",
        percent_text("idle_ratio").alias("idle_percent"),
        (col("idle_ratio") > HIGH_IDLE_RATIO).alias("high_idle"),
        currency_text("total_fare").alias("total_fare"),
    )


def format_alerts_panel(alerts: DataFrame, limit: int = PANEL_ROWS) -> DataFrame:
    """Format the latest alerts for the alert panel, each with a one-line summary."""
    text = format_string(
        "%s - %.1f s", coalesce("vehicle_id", lit("System")), "seconds"
    )
    return get_latest_alerts(alerts, limit).select(
        "row_no", "created_at", "rule", text.alias("text")
    )


def format_profitability_panel(report: DataFrame) -> DataFrame:
    """Format the output of `build_daily_report` for the report panel."""
    return report.select(
        "sim_day",
        "row_no",
        "vehicle_id",
        *(currency_text(name).alias(name) for name in _AMOUNT_COLUMNS),
        when(col("unprofitable"), "Unprofitable")
        .otherwise("Profitable")
        .alias("label"),
    )


def _get_top_rows(df: DataFrame, limit: int, *order_cols: Column | str) -> DataFrame:
    """Select the first `limit` rows with a per-partition top-k, then number only those rows."""
    row_no = row_number().over(Window.orderBy(*order_cols))
    return df.orderBy(*order_cols).limit(limit).select(row_no.alias("row_no"), "*")
