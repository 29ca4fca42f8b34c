"""Warehouse table definitions: the schema and write strategy of each table."""

from hailstat.hourly import HourlyTable, Ledger
from hailstat.operators import increments
from hailstat.schemas import (
    ARCHIVED_EVENT_SCHEMA,
    COST_SCHEMA,
    DELIVERY_SCHEMA,
    EVENT_SCHEMA,
    LOADED_COST_SCHEMA,
    MESSAGE_KEY_SCHEMA,
    SERVICE_ZONE_SCHEMA,
)
from hailstat.warehouse import AppendTable, DailyTable, PatchedDailyTable, UpsertTable

_ENVELOPE = {**MESSAGE_KEY_SCHEMA, "arrived_at": "timestamp"}
_VEHICLE_DAY = {"vehicle_id": "string", "sim_day": "int"}
_QUARANTINED = {
    **_ENVELOPE,
    "reason": "string",
    "rejected": "boolean",
    "payload": "string",
}
_STATUS_REPORT = {
    **_ENVELOPE,
    "vehicle_id": "string",
    "timestamp": "double",
    "status": "string",
}
ZONE_METRICS = {
    "window_start": "timestamp",
    "window_end": "timestamp",
    "zone": "string",
    "active_vehicles": "bigint",
    "idle_ratio": "double",
    "trips_in_window": "bigint",
    "total_fare": "double",
}
_SUMMARY = {
    "events": "bigint",
    "idle_events": "bigint",
    "total_fare": "double",
    "vehicle_sketch": "binary",
    "trip_sketch": "binary",
}
_ALERT = {
    "rule": "string",
    "vehicle_id": "string",
    "created_at": "timestamp",
    "seconds": "double",
    "detail": "string",
}

# Telemetry

ARCHIVE = AppendTable(
    "raw_telemetry",
    {**ARCHIVED_EVENT_SCHEMA, **MESSAGE_KEY_SCHEMA},
    partition_by=("sim_day",),
)
COMPACTED_ARCHIVE = DailyTable(
    "compacted_archive", {**ARCHIVED_EVENT_SCHEMA, "copies": "bigint"}
)
TELEMETRY_QUARANTINE = AppendTable("telemetry_quarantine", _QUARANTINED, sparse=True)
DISTINCT_EVENTS = HourlyTable(
    "distinct_events",
    {
        **_ENVELOPE,
        **EVENT_SCHEMA,
        "replaces": "struct<partition_id: bigint, msg_offset: bigint>",
    },
    time="timestamp",
    merge=increments.standing_arrivals,
    sparse=True,
)
LATE_EVENTS = Ledger(
    "stragglers",
    {
        **_ENVELOPE,
        "vehicle_id": "string",
        "delay_ms": "bigint",
        "behind_ms": "bigint",
        "late": "boolean",
        "out_of_order": "boolean",
    },
    time="arrived_at",
)

# Utilization

SERVICE_ZONES = AppendTable("service_zones", SERVICE_ZONE_SCHEMA)
LIVE_METRICS = HourlyTable(
    "live_metrics", {**ZONE_METRICS, **_SUMMARY}, time="window_start", tracked=True
)
MINUTE_MEMBERS = HourlyTable(
    "minute_members",
    {"start": "double", "zone": "string", "kind": "string", "name": "string"},
    time="start",
    sparse=True,
)
MINUTE_METRICS = HourlyTable(
    "minute_metrics",
    {
        "start": "double",
        "zone": "string",
        "new_vehicles": "bigint",
        "new_trips": "bigint",
        "events": "bigint",
        "idle_events": "bigint",
        "total_fare": "double",
    },
    time="start",
    merge=increments.minute_metrics,
    sparse=True,
)
ZONE_DAY_SUMMARIES = DailyTable(
    "zone_days", {"zone": "string", "sim_day": "int", **_SUMMARY}
)
VEHICLE_STATE = UpsertTable(
    "vehicle_state",
    {
        "vehicle_id": "string",
        "last_seen": "timestamp",
        "driver_id": "string",
        "trip_id": "string",
        "status": "string",
        "zone": "string",
        "lat": "double",
        "lon": "double",
        "speed": "double",
        "events": "bigint",
    },
    key=("vehicle_id",),
)

# Trips

TRIPS = DailyTable(
    "trips",
    {
        "vehicle_id": "string",
        "trip_id": "string",
        "driver_id": "string",
        "sim_day": "int",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "start_zone": "string",
        "end_zone": "string",
        "total_fare": "double",
        "distance_km": "double",
    },
)
LIVE_TRIPS = HourlyTable(
    "live_trips",
    {
        "vehicle_id": "string",
        "trip_id": "string",
        "start": "double",
        "end": "double",
        "events": "bigint",
        "total_fare": "double",
        "heard_at": "timestamp",
    },
    time="heard_at",
    merge=increments.trip_totals,
    sparse=True,
)

# Costs

COST_RECORDS = AppendTable(
    "daily_costs",
    {**LOADED_COST_SCHEMA, **MESSAGE_KEY_SCHEMA},
    partition_by=("sim_day",),
    sparse=True,
)
FILE_COST_RECORDS = AppendTable(
    "file_cost_records",
    {**COST_SCHEMA, "arrived_at": "timestamp", "drop_id": "bigint", "record_no": "int"},
    partition_by=("sim_day",),
    sparse=True,
)
FILE_VERSIONS = AppendTable(
    "file_versions",
    {
        "folder": "string",
        "file_name": "string",
        "arrived_at": "timestamp",
        "drop_id": "bigint",
        "sim_day": "int",
    },
    partition_by=("sim_day",),
    sparse=True,
)
CURRENT_COSTS = PatchedDailyTable(
    "current_costs",
    {
        **_VEHICLE_DAY,
        "record_id": "bigint",
        **COST_SCHEMA,
        "received_at": "timestamp",
        "versions": "bigint",
        "valid": "boolean",
        "origin": "string",
    },
    key=tuple(_VEHICLE_DAY),
    version="versions",
)
COST_QUARANTINE = AppendTable("cost_quarantine", _QUARANTINED, sparse=True)
UNBOOKED_COSTS = AppendTable("unbooked_costs", LOADED_COST_SCHEMA)
UNUSABLE_DELIVERIES = AppendTable(
    "unusable_deliveries", {**DELIVERY_SCHEMA, "file_day": "int", "state": "string"}
)
COST_VIOLATIONS = AppendTable(
    "cost_violations",
    {"drop_id": "bigint", "record_no": "int", "rule": "string", "vehicle_id": "string"},
)

# Profitability

PROFITABILITY = DailyTable(
    "profitability",
    {
        "vehicle_id": "string",
        "total_fare": "double",
        "fuel_cost": "double",
        "maintenance_cost": "double",
        "total_cost": "double",
        "net_profit": "double",
        "unprofitable": "boolean",
        "sim_day": "int",
    },
)
# The same table, plus the source delivery ID for rows whose costs were loaded from a file.
TRACED_PROFITABILITY = DailyTable(
    PROFITABILITY.name, {**PROFITABILITY.columns, "drop_id": "bigint"}
)
# Each day also has a metadata row (null vehicle) whose `counted` tracks the archive data included.
FARE_TOTALS = DailyTable(
    "fare_totals",
    {
        **_VEHICLE_DAY,
        "fare": "double",
        "counted": "struct<loads: string, through: bigint>",
    },
)
OUTPUT_CHECKS = DailyTable(
    "output_checks",
    {
        "sim_day": "int",
        "report_rows": "bigint",
        "expected_vehicles": "bigint",
        "missing_vehicles": "bigint",
        "landed": "boolean",
        "complete": "boolean",
    },
)
EXPECTED_COSTS = AppendTable(
    "expected_costs",
    {
        **_VEHICLE_DAY,
        "cost_day": "int",
        "expected_cost": "double",
        "costs_version": "string",
    },
    partition_by=("sim_day",),
    sparse=True,
)
LIVE_MARGINS = UpsertTable(
    "live_margins",
    {
        **_VEHICLE_DAY,
        "live_fare": "double",
        "cost_day": "int",
        "expected_cost": "double",
        "margin": "double",
        "below_cost": "boolean",
    },
    key=tuple(_VEHICLE_DAY),
)

# Alerts and health

ALERTS = Ledger("alerts", _ALERT, time="created_at", tracked=True)
WATCHDOG_ALERTS = HourlyTable("watchdog_alerts", _ALERT, time="created_at")
EVENT_TIME_IDLE_ALERTS = Ledger(
    "event_time_idle_alerts",
    {
        **MESSAGE_KEY_SCHEMA,
        "vehicle_id": "string",
        "idle_since": "timestamp",
        "alerted_at": "timestamp",
        "idle_seconds": "double",
    },
    time="alerted_at",
)
TOO_LATE_FOR_ALERTS = AppendTable("too_late_for_alerts", _STATUS_REPORT, sparse=True)
HEARTBEAT = UpsertTable(
    "heartbeat",
    {
        "interval_start": "timestamp",
        "messages": "bigint",
        "events": "bigint",
        "silent_ms": "bigint",
        "stalled": "boolean",
        "last_arrival": "timestamp",
    },
    key=("interval_start",),
)
STREAM_HEALTH = AppendTable(
    "stream_health",
    {
        "stream": "string",
        "batch_id": "bigint",
        "started_at": "timestamp",
        "input_rows": "bigint",
        "rows_per_second": "double",
        "duration_ms": "bigint",
        "state_rows": "bigint",
        "backlog_rows": "bigint",
    },
    partition_by=("stream",),
)
SERVICE_LOG = AppendTable(
    "service_log",
    {
        "line_id": "bigint",
        "service": "string",
        "structured": "boolean",
        "logged_at": "timestamp",
        "level": "string",
        "stage": "string",
        "message": "string",
        "alert_rule": "string",
    },
)

# Input journals that let order-dependent jobs replay earlier messages

WATCHER_JOURNAL = HourlyTable(
    "journal/alert_watcher", _STATUS_REPORT, time="arrived_at"
)
IDLE_JOURNAL = HourlyTable(
    "journal/idle_alerts",
    {**_STATUS_REPORT, "happened_at": "timestamp"},
    time="happened_at",
    sparse=True,
)
LATE_EVENT_JOURNAL = HourlyTable(
    "journal/stragglers",
    {**_ENVELOPE, "vehicle_id": "string", "timestamp": "double"},
    time="arrived_at",
)

# Tables other than the archive that accumulate small files with every micro-batch.
LIVE_TABLES = (
    LIVE_METRICS,
    MINUTE_MEMBERS,
    MINUTE_METRICS,
    LIVE_TRIPS,
    DISTINCT_EVENTS,
    LATE_EVENTS,
    COST_RECORDS,
    FILE_COST_RECORDS,
    FILE_VERSIONS,
    CURRENT_COSTS.patches,
    EXPECTED_COSTS,
    ALERTS,
    WATCHDOG_ALERTS,
    EVENT_TIME_IDLE_ALERTS,
    WATCHER_JOURNAL,
    IDLE_JOURNAL,
    LATE_EVENT_JOURNAL,
)
