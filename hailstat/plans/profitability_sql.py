"""Equivalent DuckDB SQL for the queries in `plans.profitability` that can be expressed in SQL."""

from hailstat.plans.shared_sql import (
    HAS_VEHICLE_DAY_KEY,
    COST_FILES_CTES,
    EVENT_FIELDS,
    ARRIVAL_ORDER_DESC,
    LOADED_COSTS_CTE,
    MESSAGES_CTES,
    TOPIC_COSTS_CTE,
    format_currency,
    epoch_to_timestamp,
    to_money,
    results,
)

_RESULTS_CTES = f"{LOADED_COSTS_CTE}, {results('raw_telemetry', 'loaded_costs')}"
_FILE_RESULTS_CTES = f"{COST_FILES_CTES}, {results('raw_telemetry', 'file_costs')}"
_REPORT_COLUMNS = """vehicle_id, fare::DOUBLE AS total_fare, fuel::DOUBLE AS fuel_cost,
    upkeep::DOUBLE AS maintenance_cost, (fuel + upkeep)::DOUBLE AS total_cost,
    net::DOUBLE AS net_profit, net < 0 AS unprofitable"""
_VEHICLE_COUNTS = (
    "count(*) AS vehicles, count(*) FILTER (net < 0) AS unprofitable_vehicles"
)
_TOTAL_COST = f"({to_money('fuel_cost')} + {to_money('maintenance_cost')})"

DAILY_PROFITABILITY = (
    f"WITH {_RESULTS_CTES} SELECT {_REPORT_COLUMNS}, sim_day FROM results"
)

BATCH_RECONCILIATION = f"""
WITH {_FILE_RESULTS_CTES}
SELECT {_REPORT_COLUMNS}, sim_day FROM results WHERE sim_day = (SELECT max(file_day) FROM cost_files)
"""

RECONCILE_ON_ARRIVAL = f"""
WITH {_FILE_RESULTS_CTES}
SELECT {_REPORT_COLUMNS}, sim_day FROM results WHERE sim_day IN (SELECT file_day FROM cost_files)
"""

RECONCILE_REWRITTEN_FILES = f"""
WITH {COST_FILES_CTES},
standing AS (
    SELECT drop_id FROM cost_files
    QUALIFY row_number() OVER (
        PARTITION BY folder, file_name ORDER BY arrived_at DESC, drop_id DESC) = 1),
standing_costs AS (
    SELECT vehicle_id, file_day AS sim_day, fuel_cost, maintenance_cost, drop_id
    FROM file_records WHERE vehicle_id IS NOT NULL AND drop_id IN (FROM standing)
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, file_day
                               ORDER BY arrived_at DESC, drop_id DESC, record_no DESC) = 1),
{results("raw_telemetry", "standing_costs")}
SELECT {_REPORT_COLUMNS}, sim_day, drop_id
FROM results LEFT JOIN standing_costs USING (vehicle_id, sim_day)
WHERE sim_day IN (SELECT file_day FROM cost_files)
"""

PROFITABILITY_CATCH_UP = f"""
WITH {MESSAGES_CTES}, {LOADED_COSTS_CTE}, {TOPIC_COSTS_CTE},
merged AS (
    SELECT {EVENT_FIELDS} FROM raw_telemetry
    UNION ALL
    (SELECT {EVENT_FIELDS} FROM live EXCEPT SELECT {EVENT_FIELDS} FROM raw_telemetry)),
corrected AS (
    SELECT vehicle_id, sim_day, fuel_cost, maintenance_cost FROM topic_costs
    UNION ALL
    SELECT vehicle_id, sim_day, fuel_cost, maintenance_cost
    FROM loaded_costs ANTI JOIN topic_costs USING (vehicle_id, sim_day)),
{results("merged", "corrected")}
SELECT {_REPORT_COLUMNS}, sim_day FROM results
"""

FULL_DAY_CYCLE = f"""
WITH {MESSAGES_CTES}, {TOPIC_COSTS_CTE}, {results("live", "topic_costs")}
SELECT {_REPORT_COLUMNS}, sim_day FROM results WHERE sim_day = (SELECT max(sim_day) FROM topic_costs)
"""

PROFITABILITY_RESTATEMENT = f"""
WITH {_RESULTS_CTES}, {TOPIC_COSTS_CTE},
restated AS (
    SELECT vehicle_id, sim_day, net, coalesce(fare, 0) - {_TOTAL_COST} AS corrected
    FROM topic_costs LEFT JOIN results USING (vehicle_id, sim_day)
    WHERE sim_day IN (SELECT sim_day FROM results))
SELECT vehicle_id, sim_day, net::DOUBLE AS old_net, corrected::DOUBLE AS new_net,
    coalesce(net < 0, false) <> (corrected < 0) AS flag_changed
FROM restated WHERE corrected IS DISTINCT FROM net
"""

PROFITABILITY_AUDIT = f"""
WITH {_RESULTS_CTES},
judged AS (
    SELECT vehicle_id, sim_day, {to_money("fare")} AS amount,
        id > min(id) OVER (PARTITION BY {EVENT_FIELDS}) AS is_repeat,
        TRY_CAST(floor((timestamp - 1740960000) / 86400) AS INTEGER) AS clock_day
    FROM raw_telemetry),
moving AS (
    SELECT * FROM judged
    WHERE NOT is_repeat AND clock_day IS NOT NULL AND (sim_day IS NULL OR sim_day < clock_day)),
repeats AS (
    SELECT vehicle_id, sim_day, sum(amount) AS twice FROM judged WHERE is_repeat GROUP BY ALL),
gains AS (SELECT vehicle_id, clock_day AS sim_day, sum(amount) AS gained FROM moving GROUP BY 1, 2),
losses AS (SELECT vehicle_id, sim_day, sum(amount) AS lost FROM moving GROUP BY ALL),
audited AS (
    SELECT vehicle_id, sim_day, coalesce(net, 0) AS published, coalesce(twice, 0) AS repeated,
        coalesce(gained, 0) - coalesce(lost, 0) AS moved, published - repeated + moved AS sound
    FROM results
    FULL JOIN gains USING (vehicle_id, sim_day)
    LEFT JOIN losses USING (vehicle_id, sim_day)
    LEFT JOIN repeats USING (vehicle_id, sim_day))
SELECT vehicle_id, sim_day, published::DOUBLE AS published_net, repeated::DOUBLE AS repeated_fare,
    moved::DOUBLE AS moved_fare, sound::DOUBLE AS audited_net,
    (published < 0) <> (sound < 0) AS flag_changed
FROM audited WHERE {HAS_VEHICLE_DAY_KEY}
"""

OUTPUT_CHECK = f"""
WITH {_RESULTS_CTES}, {COST_FILES_CTES},
missing AS (SELECT * FROM file_costs ANTI JOIN results USING (vehicle_id, sim_day)),
counted AS (
    SELECT sim_day,
        (SELECT count(*) FROM results WHERE sim_day = days.sim_day) AS report_rows,
        (SELECT count(*) FROM file_costs WHERE sim_day = days.sim_day) AS expected_vehicles,
        (SELECT count(*) FROM missing WHERE sim_day = days.sim_day) AS missing_vehicles
    FROM (SELECT sim_day FROM results UNION SELECT file_day FROM cost_files) AS days)
SELECT *, report_rows > 0 AS landed, landed AND missing_vehicles = 0 AS complete FROM counted
"""

LIVE_MARGIN_STREAM = f"""
WITH {MESSAGES_CTES}, {LOADED_COSTS_CTE},
takings AS (
    SELECT vehicle_id, sim_day, sum({to_money("fare")}) AS fares
    FROM live WHERE {HAS_VEHICLE_DAY_KEY} GROUP BY ALL)
SELECT t.vehicle_id, t.sim_day, fares::DOUBLE AS live_fare, c.sim_day AS cost_day,
    {_TOTAL_COST}::DOUBLE AS expected_cost, (fares - {_TOTAL_COST})::DOUBLE AS margin, margin < 0 AS below_cost
FROM takings AS t
LEFT JOIN loaded_costs AS c ON c.vehicle_id = t.vehicle_id AND c.sim_day < t.sim_day
QUALIFY row_number() OVER (PARTITION BY t.vehicle_id, t.sim_day ORDER BY c.sim_day DESC) = 1
"""

PROFITABILITY_REPORT = f"""
WITH {_RESULTS_CTES}
SELECT row_number() OVER (ORDER BY net, vehicle_id) AS row_no, {_REPORT_COLUMNS}
FROM results WHERE sim_day = 3
"""

PROFITABILITY_DISPLAY = f"""
WITH {_RESULTS_CTES}
SELECT sim_day, row_number() OVER (ORDER BY net, vehicle_id) AS row_no, vehicle_id,
    {format_currency("fare")} AS total_fare, {format_currency("fuel")} AS fuel_cost,
    {format_currency("upkeep")} AS maintenance_cost, {format_currency("(fuel + upkeep)")} AS total_cost,
    {format_currency("net")} AS net_profit, if(net < 0, 'Unprofitable', 'Profitable') AS label
FROM results WHERE sim_day = (SELECT max(sim_day) FROM results)
"""

FLEET_OVERVIEW = f"""
WITH {MESSAGES_CTES}, {_RESULTS_CTES},
states AS (
    SELECT vehicle_id, status, zone, {epoch_to_timestamp("timestamp")} AS last_seen FROM live_timed
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id ORDER BY timestamp DESC, {ARRIVAL_ORDER_DESC}) = 1),
latest AS (
    SELECT vehicle_id, sim_day AS report_day, net::DOUBLE AS net_profit, net < 0 AS unprofitable
    FROM results QUALIFY sim_day = max(sim_day) OVER (PARTITION BY vehicle_id))
SELECT * FROM states FULL JOIN latest USING (vehicle_id)
"""

UNPROFITABLE_VEHICLES = f"""
WITH {_RESULTS_CTES}
SELECT vehicle_id, sim_day, fare::DOUBLE AS total_fare, (fuel + upkeep)::DOUBLE AS total_cost,
    net::DOUBLE AS net_profit
FROM results WHERE net < 0
"""

WORST_VEHICLES = f"""
WITH {_RESULTS_CTES}
SELECT sim_day,
    (row_number() OVER (PARTITION BY sim_day ORDER BY net, vehicle_id))::INTEGER AS row_no,
    vehicle_id, net::DOUBLE AS net_profit
FROM results QUALIFY row_no <= 10
"""

RECONCILIATION_SUMMARY = f"""
WITH {_RESULTS_CTES}
SELECT sim_day, {_VEHICLE_COUNTS}, sum(fare)::DOUBLE AS total_fare,
    sum(fuel + upkeep)::DOUBLE AS total_cost, sum(net)::DOUBLE AS net_profit
FROM results GROUP BY sim_day
"""

ZONE_PROFITABILITY = f"""
WITH {_RESULTS_CTES},
homes AS (
    SELECT vehicle_id, sim_day, zone FROM raw_telemetry WHERE zone IS NOT NULL
    GROUP BY vehicle_id, sim_day, zone
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, sim_day ORDER BY count(*) DESC, zone) = 1)
SELECT sim_day, zone, {_VEHICLE_COUNTS}, sum(net)::DOUBLE AS net_profit
FROM results LEFT JOIN homes USING (vehicle_id, sim_day) GROUP BY sim_day, zone
"""

LOSS_STREAKS = f"""
WITH {_RESULTS_CTES},
openings AS (
    SELECT *, lag(sim_day) OVER (PARTITION BY vehicle_id ORDER BY sim_day)
        IS DISTINCT FROM sim_day::BIGINT - 1 AS opens
    FROM results WHERE net < 0),
streaks AS (
    SELECT *, max(sim_day) FILTER (opens) OVER (PARTITION BY vehicle_id ORDER BY sim_day)
        AS first_day
    FROM openings)
SELECT vehicle_id, first_day, max(sim_day) AS last_day, count(*)::INTEGER AS loss_days,
    sum(net)::DOUBLE AS net_profit, last_day = (SELECT max(sim_day) FROM results) AS ongoing
FROM streaks GROUP BY vehicle_id, first_day
"""

BECOMING_UNPROFITABLE = f"""
WITH {_RESULTS_CTES},
pairs AS (
    SELECT own.*, past.net AS past_net, own.sim_day::BIGINT - past.sim_day AS ago
    FROM results AS own JOIN results AS past USING (vehicle_id) WHERE ago >= 0)
SELECT vehicle_id, sim_day, net::DOUBLE AS net_profit,
    (sum(past_net) FILTER (ago <= 2))::DOUBLE AS recent_net,
    (sum(past_net) FILTER (ago BETWEEN 3 AND 5))::DOUBLE AS earlier_net,
    sum(past_net)::DOUBLE AS running_net,
    coalesce(recent_net < 0 AND earlier_net >= 0, false) AS turning
FROM pairs GROUP BY vehicle_id, sim_day, net
"""

COST_COVERAGE = f"""
SELECT vehicle_id, sim_day, coalesce(reports, 0) AS events, coalesce(bills, 0) AS cost_records,
    CASE WHEN bills IS NULL THEN 'no_costs' WHEN reports IS NULL THEN 'no_telemetry'
         ELSE 'both' END AS coverage
FROM (SELECT vehicle_id, sim_day, count(*) AS reports FROM raw_telemetry GROUP BY ALL)
FULL JOIN (SELECT vehicle_id, sim_day, count(*) AS bills FROM daily_costs GROUP BY ALL)
    USING (vehicle_id, sim_day)
WHERE {HAS_VEHICLE_DAY_KEY}
"""

DAY_COMPLETENESS = f"""
WITH days AS (
    SELECT sim_day, sum(events)::BIGINT AS events,
        count(*) FILTER (coverage <> 'no_telemetry') AS reporting_vehicles,
        count(*) FILTER (coverage <> 'no_costs') AS costed_vehicles,
        count(*) FILTER (coverage = 'no_costs') AS uncosted_vehicles,
        coalesce(sim_day < (SELECT max(sim_day) FROM raw_telemetry), false) AS closed
    FROM ({COST_COVERAGE}) GROUP BY sim_day)
SELECT *, closed AND events > 0 AND costed_vehicles > 0 AS ready FROM days
"""
