"""DuckDB SQL equivalents of the queries in `plans.utilization`.

The `EXACT_` statements provide the ground truth for evaluating approximations and forecasts.
"""

from hailstat.plans.shared_sql import (
    HAS_VEHICLE_DAY_KEY,
    IDLE_RATIO,
    ARRIVAL_ORDER_DESC,
    MESSAGES_CTES,
    METRICS,
    ON_KNOWN_TRIP,
    HAS_VALID_POSITION,
    TIMED_CTE,
    TRIP_COUNT,
    format_currency,
    epoch_to_timestamp,
    to_money,
    runs,
)


def _build_minute_metrics_cte(source: str) -> str:
    return f"""minutes AS (
        SELECT {epoch_to_timestamp("floor(timestamp / 60) * 60")} AS window_start,
            {epoch_to_timestamp("floor(timestamp / 60) * 60 + 60")} AS window_end, zone, {METRICS}
        FROM {source} GROUP BY ALL)"""


_HOUR_START = epoch_to_timestamp("floor(timestamp / 3600) * 3600")
_HOUR_OF_DAY = f"hour({_HOUR_START})::INTEGER"

ZONE_UTILIZATION = (
    f"WITH {TIMED_CTE}, {_build_minute_metrics_cte('timed')} SELECT * FROM minutes"
)

ZONE_UTILIZATION_STREAM = f"WITH {MESSAGES_CTES}, {_build_minute_metrics_cte('live_timed')} SELECT * FROM minutes"

LATEST_ZONE_METRICS = f"""
{ZONE_UTILIZATION} QUALIFY window_start = max(window_start) OVER (PARTITION BY zone)
"""

LIVE_UTILIZATION = f"""
WITH {TIMED_CTE}, {_build_minute_metrics_cte("timed")}
SELECT (row_number() OVER (ORDER BY window_start DESC))::INTEGER AS row_no, *
FROM minutes WHERE zone = 'airport' QUALIFY row_no <= 50
"""

UTILIZATION_DISPLAY = f"""
WITH {TIMED_CTE},
minutes AS (
    SELECT {epoch_to_timestamp("floor(timestamp / 60) * 60 + 60")} AS window_end, zone,
        count(DISTINCT vehicle_id) AS active_vehicles, count(*) AS reports,
        count(*) FILTER (status = 'idle') AS idle, sum(fare) AS fares
    FROM timed GROUP BY ALL),
rounded AS (
    SELECT *, (2000 * idle + reports) // (2 * reports) AS tenths, {to_money("fares")} AS amount
    FROM minutes)
SELECT (row_number() OVER (ORDER BY window_end DESC, zone NULLS LAST))::INTEGER AS row_no, zone,
    window_end, active_vehicles, (tenths // 10) || '.' || (tenths % 10) || '%' AS idle_percent,
    10 * idle > 6 * reports AS high_idle, {format_currency("amount")} AS total_fare
FROM rounded QUALIFY row_no <= 10
"""

ZONE_UTILIZATION_SLIDING = f"""
WITH {TIMED_CTE},
spread AS (SELECT *, floor(timestamp / 300) * 300 - unnest([0, 300, 600]) AS opens FROM timed)
SELECT {epoch_to_timestamp("opens")} AS window_start, {epoch_to_timestamp("opens + 900")} AS window_end, zone, {METRICS}
FROM spread GROUP BY ALL
"""

UTILIZATION_BY_HOUR_OF_DAY = f"WITH {TIMED_CTE} " + " UNION ALL ".join(
    f"""SELECT '{grain}' AS grain, {zone} AS zone, {hour} AS hour_of_day, count(*) AS events,
        {METRICS} FROM timed GROUP BY 1, 2, 3"""
    for grain, zone, hour in (
        ("zone_hour", "zone", _HOUR_OF_DAY),
        ("zone", "zone", "NULL"),
        ("hour", "NULL", _HOUR_OF_DAY),
        ("all", "NULL", "NULL"),
    )
)

CELL_UTILIZATION = f"""
WITH {TIMED_CTE}
SELECT {_HOUR_START} AS hour_start, floor(lat * 100)::INTEGER AS cell_y,
    floor(lon * 100)::INTEGER AS cell_x, {METRICS}
FROM timed WHERE {HAS_VALID_POSITION} GROUP BY ALL
"""

BATCH_ROW_COUNTS = f"""
WITH {MESSAGES_CTES}
SELECT {epoch_to_timestamp("floor(epoch(arrived_at) / 10) * 10 + 10")} AS window_end, count(*) AS events,
    count(DISTINCT [zone]) AS metric_rows
FROM live GROUP BY ALL
"""

VEHICLE_STATE_STREAM = f"""
WITH {MESSAGES_CTES}
SELECT vehicle_id, {epoch_to_timestamp("timestamp")} AS last_seen, driver_id, trip_id, status, zone, lat, lon,
    speed, count(*) OVER (PARTITION BY vehicle_id) AS events
FROM live_timed
QUALIFY row_number() OVER (
    PARTITION BY vehicle_id ORDER BY timestamp DESC, {ARRIVAL_ORDER_DESC}) = 1
"""

VEHICLE_DAY_EARNINGS = f"""
SELECT vehicle_id, sim_day, sum(fare) AS total_fare, count(*) AS num_events
FROM raw_telemetry WHERE {HAS_VEHICLE_DAY_KEY} GROUP BY ALL
"""

DRIVER_DAY_EARNINGS = f"""
SELECT driver_id, sim_day, count(DISTINCT vehicle_id) AS vehicles, {TRIP_COUNT} AS trips,
    {IDLE_RATIO} AS idle_ratio, sum(fare) AS total_fare,
    total_fare / nullif(trips, 0) AS fare_per_trip
FROM raw_telemetry WHERE driver_id IS NOT NULL AND sim_day IS NOT NULL GROUP BY driver_id, sim_day
"""

VEHICLE_SHIFTS = f"""
WITH {TIMED_CTE},
paused AS (
    SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY vehicle_id ORDER BY timestamp) AS pause
    FROM timed),
numbered AS (
    SELECT *, (1 + sum(if(pause > 1800, 1, 0)) OVER walk)::BIGINT AS shift_no
    FROM paused WINDOW walk AS (PARTITION BY vehicle_id ORDER BY timestamp))
SELECT vehicle_id, shift_no, {epoch_to_timestamp("min(timestamp)")} AS started_at,
    {epoch_to_timestamp("max(timestamp)")} AS ended_at, count(*) AS events, {TRIP_COUNT} AS trips,
    sum(fare) AS total_fare,
    total_fare * 3600 / nullif(max(timestamp) - min(timestamp), 0) AS fare_per_hour
FROM numbered GROUP BY vehicle_id, shift_no
"""

VEHICLE_TIME_BY_STATUS = f"""
WITH {TIMED_CTE},
spans AS (
    SELECT *, lead(timestamp) OVER walk - timestamp AS gap, if(gap <= 300, gap, 0) AS lasts
    FROM timed WHERE {HAS_VEHICLE_DAY_KEY}
    WINDOW walk AS (PARTITION BY vehicle_id, sim_day ORDER BY timestamp, id))
SELECT vehicle_id, sim_day, sum(if(status = 'idle', lasts, 0)) AS idle_seconds,
    sum(if(status = 'enroute', lasts, 0)) AS enroute_seconds,
    sum(if(status = 'on_trip', lasts, 0)) AS on_trip_seconds,
    sum(if(status IN ('idle', 'enroute', 'on_trip'), 0, lasts)) AS other_seconds,
    on_trip_seconds / nullif(sum(lasts), 0) AS utilization
FROM spans GROUP BY vehicle_id, sim_day
"""

LATEST_VEHICLE_STATE = f"""
WITH {TIMED_CTE}, {runs("timed", "idle", "timestamp, id")},
waits AS (
    SELECT id, timestamp - min(timestamp) OVER (PARTITION BY vehicle_id, run) AS idle_seconds
    FROM runs)
SELECT vehicle_id, {epoch_to_timestamp("timestamp")} AS last_seen, driver_id, trip_id, status, zone, lat, lon,
    idle_seconds, max(timestamp) OVER () - timestamp AS silent_seconds
FROM timed LEFT JOIN waits USING (id)
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY timestamp DESC, id DESC) = 1
"""

ZONE_METRICS_SNAPSHOT = f"""
WITH {MESSAGES_CTES},
batched AS (SELECT *, floor(epoch(arrived_at) / 10) * 10 + 10 AS closes FROM live)
SELECT {epoch_to_timestamp("closes - 15")} AS window_start, {epoch_to_timestamp("closes")} AS window_end, zone, {METRICS}
FROM batched GROUP BY ALL
"""

EXACT_HOURLY_METRICS = f"""
WITH {TIMED_CTE} SELECT {_HOUR_START} AS hour_start, zone, {METRICS} FROM timed GROUP BY ALL
"""

EXACT_TRAILING_WEEK = f"""
SELECT days.zone, days.sim_day, count(*) AS events,
    count(DISTINCT vehicle_id) AS active_vehicles, {TRIP_COUNT} AS trips
FROM (SELECT DISTINCT zone, sim_day FROM raw_telemetry) AS days
JOIN raw_telemetry AS reports ON reports.zone IS NOT DISTINCT FROM days.zone
    AND days.sim_day::BIGINT - reports.sim_day BETWEEN 0 AND 6
GROUP BY ALL
"""

EXACT_HOURLY_DEMAND = f"""
WITH {TIMED_CTE}
SELECT sim_day, zone, {_HOUR_OF_DAY} AS hour_of_day, count(DISTINCT trip_id) AS trips
FROM timed JOIN service_zones USING (zone)
WHERE {ON_KNOWN_TRIP} AND sim_day IS NOT NULL GROUP BY ALL
"""
