"""DuckDB equivalents of the queries in `plans.trips` that can be expressed in SQL."""

from hailstat.plans.shared_sql import (
    HAS_VEHICLE_DAY_KEY,
    LOADED_COSTS_CTE,
    MESSAGES_CTES,
    ON_KNOWN_TRIP,
    HAS_VALID_POSITION,
    TIMED_CTE,
    distance_km,
    epoch_to_timestamp,
    runs,
)


def _build_position_deltas_cte(condition: str, partition_by: str) -> str:
    return f"""hops AS (
        SELECT *, {distance_km("from_lat", "from_lon", "lat", "lon")} AS km,
            km > seconds * 200 / 3600 AS jump
        FROM (SELECT *, lag(lat) OVER walk AS from_lat, lag(lon) OVER walk AS from_lon,
                  lag(id) OVER walk AS from_id, lag(status) OVER walk AS from_status,
                  timestamp - lag(timestamp) OVER walk AS seconds
              FROM timed WHERE {HAS_VALID_POSITION} AND {condition}
              WINDOW walk AS (PARTITION BY {partition_by} ORDER BY timestamp, id)))"""


def _first(column: str) -> str:
    return f"first({column} ORDER BY timestamp, id)"


def _last(column: str) -> str:
    return f"last({column} ORDER BY timestamp, id)"


_TIME_RANGE_COLUMNS = f"{epoch_to_timestamp('min(timestamp)')} AS started_at, {epoch_to_timestamp('max(timestamp)')} AS ended_at"

COMPLETED_TRIPS = f"""
WITH {TIMED_CTE}, {_build_position_deltas_cte(ON_KNOWN_TRIP, "vehicle_id, trip_id")},
heard AS (SELECT *, max(timestamp) OVER (PARTITION BY vehicle_id) AS last_heard FROM timed)
SELECT vehicle_id, trip_id, {_first("driver_id")} AS driver_id, {_first("sim_day")} AS sim_day,
    {_TIME_RANGE_COLUMNS}, {_first("zone")} AS start_zone, {_last("zone")} AS end_zone, sum(fare) AS total_fare,
    coalesce(sum(km), 0) AS distance_km
FROM heard LEFT JOIN (SELECT id, km FROM hops WHERE NOT jump) USING (id)
WHERE {ON_KNOWN_TRIP} GROUP BY vehicle_id, trip_id HAVING max(timestamp) < max(last_heard)
"""

TRIP_TOTALS_STREAM = f"""
WITH {MESSAGES_CTES},
heard AS (SELECT *, max(timestamp) OVER (PARTITION BY vehicle_id) AS last_heard FROM live_timed)
SELECT vehicle_id, trip_id, {_TIME_RANGE_COLUMNS}, count(*) AS events, sum(fare) AS total_fare,
    max(timestamp) < max(last_heard) AS completed
FROM heard WHERE {ON_KNOWN_TRIP} GROUP BY vehicle_id, trip_id
"""

TRIP_SEGMENTS = f"""
WITH {TIMED_CTE}, {runs("timed", "on_trip", "timestamp, id")}
SELECT vehicle_id, row_number() OVER (PARTITION BY vehicle_id ORDER BY run) AS segment_no, {_TIME_RANGE_COLUMNS},
    count(*) AS events, sum(fare) AS total_fare, count(DISTINCT trip_id) AS trip_ids
FROM runs GROUP BY vehicle_id, run
"""

TRIPS_PER_HOUR = f"""
WITH {TIMED_CTE},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY timestamp, id) AS place
    FROM timed WHERE {ON_KNOWN_TRIP})
SELECT {epoch_to_timestamp("floor(timestamp / 3600) * 3600")} AS hour_start, zone,
    count(DISTINCT trip_id) AS active_trips, count(*) FILTER (place = 1) AS started_trips
FROM placed GROUP BY ALL
"""

PEAK_CONCURRENT_TRIPS = f"""
WITH {TIMED_CTE},
spans AS (
    SELECT trip_id, min(timestamp) AS opens, max(timestamp) AS closes
    FROM timed WHERE {ON_KNOWN_TRIP} GROUP BY trip_id),
counted AS (
    SELECT own.trip_id, own.opens, count(*) AS running
    FROM spans AS own JOIN spans AS other ON own.opens BETWEEN other.opens AND other.closes
    GROUP BY ALL)
SELECT {epoch_to_timestamp("floor(opens / 3600) * 3600")} AS hour_start, count(*) AS started_trips,
    max(running) AS peak_trips, {epoch_to_timestamp("first(opens ORDER BY running DESC, opens)")} AS peak_at
FROM counted GROUP BY 1
"""

VEHICLE_DAY_DISTANCE = f"""
WITH {TIMED_CTE}, {_build_position_deltas_cte(HAS_VEHICLE_DAY_KEY, "vehicle_id, sim_day")}
SELECT vehicle_id, sim_day, count(*) AS fixes, count(*) FILTER (jump) AS rejected_hops,
    sum(if(NOT jump, km, 0)) AS distance_km,
    sum(if(NOT jump AND from_status = 'on_trip', km, 0)) AS paid_km
FROM hops GROUP BY ALL
"""

DISTANCE_RECONCILIATION = f"""
WITH {LOADED_COSTS_CTE}
SELECT vehicle_id, sim_day, distance_km AS tracked_km,
    if(isfinite(distance_covered) AND distance_covered >= 0, distance_covered, NULL) AS reported_km,
    CASE WHEN reported_km IS NULL THEN 'unknown'
         WHEN abs(reported_km - tracked_km) <= greatest(1, 0.2 * tracked_km) THEN 'agrees'
         WHEN reported_km > tracked_km THEN 'over' ELSE 'under' END AS verdict
FROM ({VEHICLE_DAY_DISTANCE}) JOIN loaded_costs USING (vehicle_id, sim_day)
"""

GPS_JUMPS = f"""
WITH {TIMED_CTE}, {_build_position_deltas_cte("true", "vehicle_id")}
SELECT id, from_id AS previous_id, vehicle_id, km AS distance_km, seconds AS elapsed_seconds
FROM hops WHERE jump
"""

TRIP_FLOWS = f"""
WITH {TIMED_CTE},
gridded AS (
    SELECT *, floor(lat * 100)::INTEGER AS y, floor(lon * 100)::INTEGER AS x
    FROM timed WHERE {HAS_VALID_POSITION} AND {ON_KNOWN_TRIP}),
rides AS (
    SELECT {_first("y")} AS from_y, {_first("x")} AS from_x, {_last("y")} AS to_y,
        {_last("x")} AS to_x, sum(fare) AS fares, max(timestamp) - min(timestamp) AS seconds
    FROM gridded GROUP BY trip_id)
SELECT from_y, from_x, to_y, to_x, count(*) AS trips, sum(fares) AS total_fare,
    avg(seconds) AS mean_seconds
FROM rides GROUP BY ALL
"""

NEAREST_IDLE_VEHICLE = f"""
WITH {TIMED_CTE},
fixes AS (SELECT * FROM timed WHERE {HAS_VALID_POSITION}),
pickups AS (
    SELECT * FROM fixes WHERE {ON_KNOWN_TRIP}
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY timestamp, id) = 1),
candidates AS (
    SELECT p.trip_id, w.vehicle_id AS nearest_vehicle_id, w.id,
        round(1000 * {distance_km("p.lat", "p.lon", "w.lat", "w.lon")})::INTEGER AS distance_m
    FROM pickups AS p JOIN fixes AS w ON w.timestamp BETWEEN p.timestamp - 120 AND p.timestamp
    WHERE w.status = 'idle' AND w.vehicle_id <> p.vehicle_id),
nearest AS (
    SELECT * FROM candidates WHERE distance_m <= 2000
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY distance_m, id) = 1)
SELECT trip_id, vehicle_id, nearest_vehicle_id, distance_m
FROM pickups LEFT JOIN nearest USING (trip_id)
"""
