"""Equivalent DuckDB SQL for the queries in `plans.costs`."""

from hailstat.plans.shared_sql import (
    HAS_VEHICLE_DAY_KEY,
    COST_FILES_CTES,
    LOADED_COSTS_CTE,
    TOPIC_COSTS_CTE,
    to_money,
    to_utc,
)

_COST_VALUE_COLUMNS = "fuel_cost, maintenance_cost, distance_covered, service_flag"
_EXPECTED_JSON_KEYS = "['vehicle_id', 'fuel_cost', 'maintenance_cost', 'distance_covered', 'service_flag', 'sim_day']"
_TOTAL_COST = f"{to_money('fuel_cost')} + {to_money('maintenance_cost')}"


def _is_valid_amount(amount: str) -> str:
    return f"coalesce(isfinite({amount}) AND {amount} >= 0, false)"


COST_FEED_READ = f"""
WITH {COST_FILES_CTES}
SELECT drop_id, record_no, folder, file_day, vehicle_id, {_COST_VALUE_COLUMNS}, sim_day FROM file_records
"""

COST_DROP_MANIFEST = f"""
WITH {COST_FILES_CTES}
SELECT drop_id, folder, file_name, file_day,
    CASE WHEN file_day IS NULL THEN 'misnamed' WHEN elements IS NULL THEN 'unreadable'
         WHEN len(elements) = 0 THEN 'empty' ELSE 'ok' END AS state,
    len(elements)::INTEGER AS records,
    (row_number() OVER (PARTITION BY folder, file_name ORDER BY arrived_at, drop_id))::INTEGER
        AS delivery_no,
    elements IS NOT NULL AND file_day = (SELECT max(file_day) FROM cost_files) AS newest
FROM deliveries
"""

COST_SCHEMA_DRIFT = f"""
WITH {COST_FILES_CTES},
fields AS (SELECT *, unnest(list_distinct(json_keys(doc) || {_EXPECTED_JSON_KEYS})) AS field_name
           FROM file_records),
findings AS (
    SELECT *, json_type(doc, '/' || field_name) AS found,
        CASE WHEN NOT list_contains({_EXPECTED_JSON_KEYS}, field_name) THEN 'unknown'
             WHEN found IS NULL THEN 'missing'
             WHEN found <> 'NULL' AND NOT list_contains(
                 CASE field_name WHEN 'vehicle_id' THEN ['VARCHAR']
                                 WHEN 'service_flag' THEN ['BOOLEAN']
                                 WHEN 'sim_day' THEN ['BIGINT', 'UBIGINT']
                                 ELSE ['BIGINT', 'UBIGINT', 'DOUBLE'] END, found)
             THEN 'wrong_type' END AS kind
    FROM fields)
SELECT folder, field_name, kind, count(*) AS records, count(DISTINCT drop_id) AS files,
    min(file_day) AS first_day, max(file_day) AS last_day
FROM findings WHERE kind IS NOT NULL GROUP BY ALL
"""

COST_FEED_VIOLATIONS = f"""
WITH {COST_FILES_CTES},
mentions AS (
    SELECT *, min(record_no) OVER (PARTITION BY drop_id, vehicle_id) AS first_mention
    FROM file_records)
SELECT drop_id, 0 AS record_no, 'unreadable_file' AS rule, NULL::VARCHAR AS vehicle_id
FROM deliveries WHERE file_day IS NOT NULL AND elements IS NULL
""" + "".join(
    f"UNION ALL SELECT drop_id, record_no, '{rule}', vehicle_id FROM mentions WHERE {violation_condition}\n"
    for rule, violation_condition in {
        "no_vehicle": "vehicle_id IS NULL",
        "bad_fuel_cost": "coalesce(fuel_cost, -1) < 0",
        "bad_maintenance_cost": "coalesce(maintenance_cost, -1) < 0",
        "bad_distance_covered": "coalesce(distance_covered, -1) < 0",
        "bad_service_flag": "service_flag IS NULL",
        "wrong_day": "sim_day IS DISTINCT FROM file_day",
        "unknown_key": f"NOT list_has_all({_EXPECTED_JSON_KEYS}, json_keys(doc))",
        "repeated_vehicle": "vehicle_id IS NOT NULL AND record_no > first_mention",
    }.items()
)

COST_FEED_LATEST = f"""
WITH {LOADED_COSTS_CTE}
SELECT vehicle_id, sim_day, record_id, {_COST_VALUE_COLUMNS}, {to_utc("received_at")} AS received_at, versions,
    {_is_valid_amount("fuel_cost")} AND {_is_valid_amount("maintenance_cost")} AND {_is_valid_amount("distance_covered")}
        AS valid
FROM loaded_costs
"""

COST_FEED_STREAM = f"""
WITH {LOADED_COSTS_CTE}, {TOPIC_COSTS_CTE}
SELECT vehicle_id, sim_day, {_COST_VALUE_COLUMNS}, 'kept' AS origin
FROM loaded_costs ANTI JOIN topic_costs USING (vehicle_id, sim_day)
UNION ALL
SELECT vehicle_id, sim_day, {_COST_VALUE_COLUMNS}, 'updated'
FROM topic_costs SEMI JOIN loaded_costs USING (vehicle_id, sim_day)
UNION ALL
SELECT vehicle_id, sim_day, {_COST_VALUE_COLUMNS}, 'inserted'
FROM topic_costs ANTI JOIN loaded_costs USING (vehicle_id, sim_day)
"""

COST_HISTORY = f"""
WITH openers AS (
    SELECT * FROM daily_costs WHERE {HAS_VEHICLE_DAY_KEY}
    WINDOW walk AS (PARTITION BY vehicle_id, sim_day ORDER BY received_at, record_id)
    QUALIFY row_number() OVER walk = 1
        OR fuel_cost IS DISTINCT FROM lag(fuel_cost) OVER walk
        OR maintenance_cost IS DISTINCT FROM lag(maintenance_cost) OVER walk
        OR distance_covered IS DISTINCT FROM lag(distance_covered) OVER walk
        OR service_flag IS DISTINCT FROM lag(service_flag) OVER walk)
SELECT vehicle_id, sim_day, (row_number() OVER versions)::INTEGER AS version_no, record_id,
    {_COST_VALUE_COLUMNS}, {to_utc("received_at")} AS valid_from,
    {to_utc("lead(received_at) OVER versions")} AS valid_to
FROM openers WINDOW versions AS (PARTITION BY vehicle_id, sim_day ORDER BY received_at, record_id)
"""

COST_FEED_AGREEMENT = f"""
WITH {COST_FILES_CTES}, {LOADED_COSTS_CTE}
SELECT vehicle_id, sim_day, by_file::DOUBLE AS file_cost, by_topic::DOUBLE AS topic_cost,
    CASE WHEN by_topic IS NULL THEN 'file_only' WHEN by_file IS NULL THEN 'topic_only'
         ELSE 'different' END AS verdict
FROM (SELECT vehicle_id, sim_day, {_TOTAL_COST} AS by_file FROM file_costs)
FULL JOIN (SELECT vehicle_id, sim_day, {_TOTAL_COST} AS by_topic FROM loaded_costs)
    USING (vehicle_id, sim_day)
WHERE by_file IS DISTINCT FROM by_topic
"""

SERVICE_INTERVALS = f"""
WITH {LOADED_COSTS_CTE},
numbered AS (
    SELECT *, 1 + count(*) FILTER (service_flag) OVER (
        PARTITION BY vehicle_id ORDER BY sim_day
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS interval_no
    FROM loaded_costs)
SELECT vehicle_id, interval_no::INTEGER AS interval_no, min(sim_day) AS first_day,
    max(sim_day) AS last_day, count(*) AS recorded_days, bool_or(service_flag IS TRUE) AS serviced,
    sum(if({_is_valid_amount("distance_covered")}, distance_covered, 0)) AS distance_km,
    sum(if({_is_valid_amount("fuel_cost")}, fuel_cost, 0)
        + if({_is_valid_amount("maintenance_cost")}, maintenance_cost, 0)) AS total_cost,
    total_cost / nullif(distance_km, 0) AS cost_per_km
FROM numbered GROUP BY vehicle_id, interval_no
"""

FUEL_COST_MODEL = f"""
WITH {LOADED_COSTS_CTE},
fitted AS (
    SELECT vehicle_id, sim_day, distance_covered, fuel_cost,
        if(min(distance_covered) OVER () = max(distance_covered) OVER (), avg(fuel_cost) OVER (),
           regr_intercept(fuel_cost, distance_covered) OVER ()
           + regr_slope(fuel_cost, distance_covered) OVER () * distance_covered) AS expected_cost
    FROM loaded_costs
    WHERE isfinite(fuel_cost) AND fuel_cost > 0
        AND isfinite(distance_covered) AND distance_covered > 0)
SELECT *, fuel_cost - expected_cost
    > greatest(0.01, 3 * sqrt(avg(pow(fuel_cost - expected_cost, 2)) OVER ())) AS suspicious
FROM fitted
"""
