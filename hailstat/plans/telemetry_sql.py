"""DuckDB SQL equivalents of the queries in `plans.telemetry`."""

from hailstat.plans.shared_sql import (
    ARRIVAL_ORDER,
    DELAY_MS,
    EVENT_FIELDS,
    MESSAGES_CTES,
    text,
    extract_typed_json,
    to_utc,
)

TELEMETRY_DECODE = f"""
WITH {MESSAGES_CTES}
SELECT partition_id, msg_offset, {to_utc("arrived_at")} AS arrived_at, {EVENT_FIELDS}, service_flag,
    doc IS NULL AS malformed
FROM decoded
"""

_HAS_TYPE_MISMATCH = " OR ".join(
    f"({text('doc', key)} IS NOT NULL AND {extract_typed_json('doc', key, sql_type)} IS NULL)"
    for key, sql_type in {
        **dict.fromkeys(("lat", "lon", "speed", "fare", "timestamp"), "DOUBLE"),
        "sim_day": "HUGEINT",
        "service_flag": "BOOLEAN",
    }.items()
)

TELEMETRY_QUARANTINE = rf"""
WITH {MESSAGES_CTES}
SELECT partition_id, msg_offset, {to_utc("arrived_at")} AS arrived_at,
    CASE WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') THEN 'empty'
         WHEN doc IS NULL THEN 'malformed'
         WHEN vehicle_id IS NULL THEN 'no_vehicle'
         WHEN {_HAS_TYPE_MISMATCH} THEN 'wrong_type'
         WHEN timestamp IS NULL THEN 'no_timestamp' END AS reason,
    reason IN ('empty', 'malformed', 'no_vehicle') AS rejected, payload
FROM decoded WHERE reason IS NOT NULL
"""

RAW_ARCHIVE_STREAM = (
    f"WITH {MESSAGES_CTES} SELECT partition_id, msg_offset, {EVENT_FIELDS} FROM live"
)

TELEMETRY_DEDUP_STREAM = f"""
{RAW_ARCHIVE_STREAM}
QUALIFY row_number() OVER (PARTITION BY {EVENT_FIELDS} ORDER BY {ARRIVAL_ORDER}) = 1
"""

LATE_EVENTS_STREAM = f"""
WITH {MESSAGES_CTES},
measured AS (
    SELECT partition_id, msg_offset, vehicle_id, {DELAY_MS} AS delay_ms,
        greatest(0, round((max(timestamp) OVER earlier - timestamp) * 1000))::BIGINT AS behind_ms
    FROM live_timed
    WINDOW earlier AS (PARTITION BY vehicle_id ORDER BY {ARRIVAL_ORDER}
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT *, delay_ms > 60000 AS late, behind_ms > 0 AS out_of_order
FROM measured WHERE late OR out_of_order
"""

ARCHIVE_SCAN_DAY = f"SELECT id, {EVENT_FIELDS} FROM raw_telemetry WHERE sim_day = 3"

ARCHIVE_COMPACTION = f"""
SELECT min(id) AS id, {EVENT_FIELDS}, count(*) AS copies FROM raw_telemetry GROUP BY ALL
"""

ARCHIVE_MERGE = f"""
WITH {MESSAGES_CTES},
merged AS (
    SELECT {EVENT_FIELDS}, false AS added FROM raw_telemetry
    UNION ALL
    SELECT *, true
    FROM (SELECT {EVENT_FIELDS} FROM live EXCEPT SELECT {EVENT_FIELDS} FROM raw_telemetry))
SELECT vehicle_id, sim_day, count(*) FILTER (NOT added) AS rows_before,
    count(*) FILTER (added) AS rows_added, sum(fare) AS total_fare
FROM merged GROUP BY ALL
"""

CONTRACT_VIOLATIONS = " UNION ALL ".join(
    f"SELECT id, '{rule}' AS rule, vehicle_id FROM raw_telemetry WHERE {is_violated}"
    for rule, is_violated in {
        "vehicle_id_format": "NOT regexp_full_match(vehicle_id, 'veh_[0-9]{4,}')",
        "driver_id_format": "regexp_full_match(driver_id, 'drv_[0-9]{4,}') IS NOT TRUE",
        "unknown_status": "status IS NULL OR status NOT IN ('idle', 'enroute', 'on_trip')",
        "unknown_zone": "zone IS NULL OR zone NOT IN (SELECT zone FROM service_zones)",
        "bad_position": """lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon)
            OR abs(lat) > 90 OR abs(lon) > 180 OR (lat = 0 AND lon = 0)""",
        "bad_speed": "speed IS NULL OR NOT isfinite(speed) OR speed < 0",
        "bad_fare": "fare IS NULL OR NOT isfinite(fare) OR fare < 0",
        "fare_off_trip": "isfinite(fare) AND fare > 0 AND status IS DISTINCT FROM 'on_trip'",
        "trip_id_mismatch": "if(status = 'on_trip', trip_id IS NULL, trip_id IS NOT NULL)",
        "no_timestamp": "timestamp IS NULL OR NOT isfinite(timestamp)",
        "no_day": "sim_day IS NULL OR sim_day < 0",
    }.items()
)

SIM_DAY_STAMP = """
SELECT id, vehicle_id, sim_day,
    TRY_CAST(floor((timestamp - 1740960000) / 86400) AS INTEGER) AS clock_day,
    CASE WHEN clock_day IS NULL THEN 'no_time' WHEN sim_day IS NULL THEN 'unstamped'
         WHEN sim_day = clock_day THEN 'match' ELSE 'mismatch' END AS verdict
FROM raw_telemetry
"""

JDBC_ROUNDTRIP = """
SELECT vehicle_id, sim_day, count(*) AS stored_rows, min(id) AS first_id, max(id) AS last_id,
    count(DISTINCT driver_id) AS drivers, count(DISTINCT zone) AS zones, sum(fare) AS total_fare
FROM raw_telemetry GROUP BY ALL
"""
