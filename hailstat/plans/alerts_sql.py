"""DuckDB reference SQL for the `plans.alerts` queries that can be expressed in SQL."""

from hailstat.plans.shared_sql import (
    ARRIVAL_ORDER,
    MESSAGES_CTES,
    TIMED_CTE,
    epoch_to_timestamp,
    build_idle_breach_ctes,
    runs,
    to_utc,
)

_BREACH_COLUMNS = f"""vehicle_id, {epoch_to_timestamp("since")} AS idle_since, {epoch_to_timestamp("timestamp")} AS alerted_at,
    idle_seconds"""

ALERT_WATCHER = f"""
WITH {MESSAGES_CTES}, {build_idle_breach_ctes("live_timed", ARRIVAL_ORDER)},
pauses AS (
    SELECT epoch_us(arrived_at) AS heard,
        epoch_us(lead(arrived_at) OVER (ORDER BY {ARRIVAL_ORDER})) - heard AS pause
    FROM telemetry_messages),
checks AS (SELECT heard, unnest(range(11000000, pause, 6000000)) AS silent FROM pauses)
SELECT 'vehicle_idle_threshold' AS rule, vehicle_id, {to_utc("arrived_at")} AS created_at,
    idle_seconds AS seconds, json_object('idle_seconds', idle_seconds)::VARCHAR AS detail
FROM overruns
UNION ALL
SELECT 'no_data', 'system', make_timestamp(heard + silent), silent / 1e6,
    json_object('elapsed_seconds', silent / 1e6)::VARCHAR
FROM checks WHERE silent > 30000000
"""

ALERT_FEED = ALERT_WATCHER

ONGOING_OUTAGE_ALERTS = f"""
SELECT rule, vehicle_id, created_at, seconds, false AS ongoing FROM ({ALERT_WATCHER})
UNION ALL
SELECT 'no_data', 'system', make_timestamp(heard + silent * 1000000), silent::DOUBLE, true
FROM (SELECT max(epoch_us(arrived_at)) AS heard FROM telemetry_messages),
    generate_series(35, 120, 6) AS checks(silent)
WHERE heard IS NOT NULL
"""

NO_DATA_ALERTS = f"""
SELECT make_timestamp(heard) AS silent_since, make_timestamp(heard + pause) AS resumed_at,
    pause / 1e6 AS silent_seconds, len(range(35000000, pause, 6000000)) AS alerts
FROM (SELECT epoch_us(arrived_at) AS heard,
          epoch_us(lead(arrived_at) OVER (ORDER BY {ARRIVAL_ORDER})) - heard AS pause
      FROM telemetry_messages)
WHERE alerts > 0
"""

RECENT_ALERTS = f"""
SELECT (row_number() OVER (ORDER BY created_at DESC, rule, vehicle_id, seconds))::INTEGER AS row_no,
    rule, vehicle_id, created_at, seconds
FROM ({ALERT_WATCHER}) QUALIFY row_no <= 50
"""

ALERTS_DISPLAY = f"""
SELECT row_no, created_at, rule, printf('%s - %.1f s', vehicle_id, seconds) AS text
FROM ({RECENT_ALERTS}) WHERE row_no <= 10
"""

ALERT_COUNTS = f"""
SELECT rule, vehicle_id, count(*) AS alerts, min(created_at) AS first_at, max(created_at) AS last_at
FROM ({ALERT_WATCHER}) GROUP BY ALL
"""

IDLE_ALERTS_STREAM = f"""
WITH {MESSAGES_CTES},
punctual AS (SELECT * FROM live_timed WHERE epoch_us(arrived_at) - round(timestamp * 1e6) <= 6e7),
{build_idle_breach_ctes("punctual", f"timestamp, {ARRIVAL_ORDER}")}
SELECT partition_id, msg_offset, {_BREACH_COLUMNS} FROM overruns
"""

IDLE_ALERTS = f"""
WITH {TIMED_CTE}, {build_idle_breach_ctes("timed", "timestamp, id")} SELECT id, {_BREACH_COLUMNS} FROM overruns
"""

IDLE_EPISODES = f"""
WITH {TIMED_CTE}, {runs("timed", "idle", "timestamp, id")}
SELECT vehicle_id, first(id ORDER BY place) AS first_id, first(zone ORDER BY place) AS zone,
    {epoch_to_timestamp("min(timestamp)")} AS started_at, {epoch_to_timestamp("max(timestamp)")} AS last_idle_at,
    {epoch_to_timestamp("last(next_time ORDER BY place)")} AS closed_at,
    max(timestamp) - min(timestamp) AS idle_seconds, count(*) AS events
FROM runs GROUP BY vehicle_id, run
"""

IDLE_THRESHOLD_SWEEP = f"""
SELECT zone, threshold_seconds, count(*) AS episodes,
    count(*) FILTER (idle_seconds > threshold_seconds) AS alerts,
    count(DISTINCT vehicle_id) FILTER (idle_seconds > threshold_seconds) AS alerted_vehicles
FROM (SELECT *, unnest([10, 60, 300, 600, 1800]) AS threshold_seconds FROM ({IDLE_EPISODES}))
GROUP BY zone, threshold_seconds
"""

NO_DATA_GAPS = f"""
WITH {TIMED_CTE}
SELECT {epoch_to_timestamp("before")} AS gap_start, {epoch_to_timestamp("timestamp")} AS gap_end,
    timestamp - before AS gap_seconds
FROM (SELECT timestamp, lag(timestamp) OVER (ORDER BY timestamp) AS before FROM timed)
WHERE gap_seconds > 30
"""
