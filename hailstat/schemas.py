"""Schemas, keys and sort orders shared by the feeds and jobs."""

from collections.abc import Mapping

Columns = Mapping[str, str]

# Valid vehicle statuses.
IDLE = "idle"
ENROUTE = "enroute"
ON_TRIP = "on_trip"
STATUSES = (IDLE, ENROUTE, ON_TRIP)

# Telemetry event fields stored in the archive; `timestamp` is in epoch seconds.
EVENT_SCHEMA = {
    "trip_id": "string",
    "driver_id": "string",
    "vehicle_id": "string",
    "lat": "double",
    "lon": "double",
    "speed": "double",
    "status": "string",
    "fare": "double",
    "zone": "string",
    "timestamp": "double",
    "sim_day": "int",
}
EVENT_PAYLOAD_SCHEMA = {**EVENT_SCHEMA, "service_flag": "boolean"}
ARCHIVED_EVENT_SCHEMA = {"id": "bigint", **EVENT_SCHEMA}

# Costs per vehicle and day, as sent by providers in files or on a topic.
COST_SCHEMA = {
    "vehicle_id": "string",
    "fuel_cost": "double",
    "maintenance_cost": "double",
    "distance_covered": "double",
    "service_flag": "boolean",
    "sim_day": "int",
}
LOADED_COST_SCHEMA = {"record_id": "bigint", **COST_SCHEMA, "received_at": "timestamp"}
COST_AMOUNT_COLUMNS = ("fuel_cost", "maintenance_cost", "distance_covered")
COST_VALUE_COLUMNS = (*COST_AMOUNT_COLUMNS, "service_flag")

MESSAGE_KEY_SCHEMA = {"partition_id": "bigint", "msg_offset": "bigint"}
MESSAGE_SCHEMA = {**MESSAGE_KEY_SCHEMA, "arrived_at": "timestamp", "payload": "string"}

DELIVERY_SCHEMA = {
    "drop_id": "bigint",
    "folder": "string",
    "file_name": "string",
    "arrived_at": "timestamp",
    "content": "string",
}

CONSUMER_COMMIT_SCHEMA = {
    "commit_id": "bigint",
    "consumer_group": "string",
    "partition_id": "bigint",
    "next_offset": "bigint",
    "committed_at": "timestamp",
}

LOG_LINE_SCHEMA = {"line_id": "bigint", "line": "string"}
SERVICE_ZONE_SCHEMA = {"zone": "string", "centre_lat": "double", "centre_lon": "double"}

VEHICLE_DAY_KEY = ("vehicle_id", "sim_day")

# Sort keys: the trailing columns break ties, so "first" and "last" are always deterministic.
EVENT_ORDER = ("timestamp", "id")
ARRIVAL_ORDER = ("arrived_at", "partition_id", "msg_offset")
LIVE_EVENT_ORDER = ("timestamp", *ARRIVAL_ORDER)
RECEIPT_ORDER = ("received_at", "record_id")
DELIVERY_ORDER = ("arrived_at", "drop_id", "record_no")


def to_ddl(columns: Columns) -> str:
    """Format `columns` as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def to_struct_ddl(columns: Columns) -> str:
    """Format `columns` as a DDL struct type string."""
    return f"struct<{to_ddl(columns)}>"
