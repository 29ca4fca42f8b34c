"""Dashboard queries over the warehouse tables written by the jobs."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_micros

from hailstat.functions.clock import HOUR, MICROS
from hailstat.hourly import Hours
from hailstat.operators import reports, sketches
from hailstat.operators.days import newest_day
from hailstat.operators.utilization import METRICS
from hailstat.tables import (
    ALERTS,
    LIVE_METRICS,
    PROFITABILITY,
    VEHICLE_STATE,
    WATCHDOG_ALERTS,
    WATCHER_JOURNAL,
)
from hailstat.warehouse import Warehouse

_WINDOW_ZONE_KEY = ("window_start", "window_end", "zone")


def live_metrics(warehouse: Warehouse, hours: Hours = None) -> DataFrame:
    """Read live metrics for `hours` (default: all), merging windows split across micro-batches."""
    merged = sketches.merge_summaries(
        LIVE_METRICS.read(warehouse, hours), *_WINDOW_ZONE_KEY
    )
    return sketches.with_estimates(merged).select(*_WINDOW_ZONE_KEY, *METRICS)


def utilization(
    warehouse: Warehouse, zone: str | None = None, limit: int = reports.PAGE_ROWS
) -> DataFrame:
    """Return the latest live metrics for `zone` (default: all zones)."""
    return _read_latest_page(
        lambda hours: reports.get_latest_metrics(
            live_metrics(warehouse, hours), zone, limit
        ),
        LIVE_METRICS.partitions(warehouse),
        limit,
    )


def alerts(warehouse: Warehouse, limit: int = reports.PAGE_ROWS) -> DataFrame:
    """Return the latest `limit` alerts from `read_all_alerts`."""
    watermark = get_alert_watermark(warehouse)
    return _read_latest_page(
        lambda hours: reports.get_latest_alerts(
            read_all_alerts(warehouse, watermark, hours), limit
        ),
        {*ALERTS.partitions(warehouse), *WATCHDOG_ALERTS.partitions(warehouse)},
        limit,
    )


def read_all_alerts(
    warehouse: Warehouse, watermark: int, hours: Hours = None
) -> DataFrame:
    """Read alerts for `hours` (default: all), given the `watermark` from `get_alert_watermark`.

    The alert job only reports ended outages. Watchdog alerts after `watermark` cover ongoing ones.
    """
    ongoing_alerts = WATCHDOG_ALERTS.read(warehouse, hours).filter(
        unix_micros("created_at") > watermark
    )
    return ALERTS.read(warehouse, hours).unionByName(ongoing_alerts)


def get_alert_watermark(warehouse: Warehouse) -> int:
    """Return the alert job's high watermark in epoch microseconds, or 0 if it has never run."""
    return max(
        table.newest_micros(warehouse) or 0 for table in (WATCHER_JOURNAL, ALERTS)
    )


def read_watchdog_alerts_after(warehouse: Warehouse, cutoff_micros: int) -> DataFrame:
    """Read watchdog alerts created after `cutoff_micros`, pruning earlier hourly partitions."""
    hours = [
        hour
        for hour in WATCHDOG_ALERTS.partitions(warehouse)
        if hour >= cutoff_micros // (HOUR * MICROS)
    ]
    return WATCHDOG_ALERTS.read(warehouse, hours).filter(
        unix_micros("created_at") > cutoff_micros
    )


def report(warehouse: Warehouse, day: int | None = None) -> DataFrame:
    """Return the report for `day` (default: latest), or raise `NoReportError` if there is none."""
    profitability = PROFITABILITY.read(warehouse)
    day = newest_day(profitability) if day is None else day
    return reports.build_daily_report(profitability, day, required=True)


def overview(warehouse: Warehouse) -> DataFrame:
    """Join each vehicle's current state with its latest profitability result."""
    return reports.overview(
        VEHICLE_STATE.read(warehouse), PROFITABILITY.read(warehouse)
    )


def _read_latest_page(
    read_page: Callable[[Hours], DataFrame], hours: Collection[int], page_size: int
) -> DataFrame:
    """Read a page from the latest hourly partitions, doubling the lookback as needed to fill it."""
    hours_desc = sorted(hours, reverse=True)
    lookback = 1
    while (
        lookback < len(hours) and read_page(hours_desc[:lookback]).count() < page_size
    ):
        lookback *= 2
    return read_page(hours_desc[:lookback])
