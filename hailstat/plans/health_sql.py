"""Equivalent DuckDB SQL for the queries in `plans.health` that can be expressed in SQL.

The `EXACT_` queries provide the ground truth used to validate the approximate queries.
"""

from hailstat.plans.shared_sql import (
    HAS_VEHICLE_DAY_KEY,
    COST_FILES_CTES,
    DELAY_MS,
    EVENT_FIELDS,
    MESSAGES_CTES,
    epoch_to_timestamp,
    json_object,
    to_money,
    text,
    extract_typed_json,
    to_utc,
)

HEARTBEAT_STREAM = f"""
WITH {MESSAGES_CTES},
busy AS (
    SELECT floor(epoch(arrived_at) / 10)::BIGINT AS tick, count(*) AS arrivals,
        count(vehicle_id) AS usable, max(epoch_us(arrived_at)) AS heard
    FROM decoded GROUP BY ALL),
ticks AS (SELECT unnest(generate_series(min(tick), max(tick))) AS tick FROM busy)
SELECT make_timestamp(tick * 10000000) AS interval_start, coalesce(arrivals, 0) AS messages,
    coalesce(usable, 0) AS events,
    ((tick + 1) * 10000000 - max(heard) OVER (ORDER BY tick)) // 1000 AS silent_ms,
    silent_ms > 30000 AS stalled
FROM ticks LEFT JOIN busy USING (tick)
"""

FEED_FRESHNESS = f"""
WITH {COST_FILES_CTES},
stamps AS (
    SELECT 'archive' AS feed, sim_day FROM raw_telemetry WHERE sim_day IS NOT NULL
    UNION ALL SELECT 'loaded_costs', sim_day FROM daily_costs WHERE {HAS_VEHICLE_DAY_KEY}
    UNION ALL SELECT 'cost_files', file_day FROM cost_files)
SELECT feed, newest_day, count(*) FILTER (sim_day = newest_day) AS newest_day_rows,
    count(DISTINCT sim_day) AS days
FROM (SELECT *, max(sim_day) OVER (PARTITION BY feed) AS newest_day FROM stamps)
GROUP BY feed, newest_day
"""

CONSUMER_LAG = f"""
WITH known AS (
    SELECT c.*, max(msg_offset) + 1 AS end_offset,
        max(arrived_at) FILTER (msg_offset = next_offset) AS next_arrived_at
    FROM consumer_commits AS c
    LEFT JOIN telemetry_messages AS m
        ON m.partition_id = c.partition_id AND arrived_at <= committed_at
    GROUP BY ALL)
SELECT commit_id, consumer_group, partition_id, {to_utc("committed_at")} AS committed_at, end_offset,
    greatest(0, end_offset - next_offset) AS lag_messages,
    if(lag_messages = 0, 0, (epoch_us(committed_at) - epoch_us(next_arrived_at)) // 1000) AS lag_ms,
    coalesce(next_offset < lag(next_offset) OVER (
        PARTITION BY consumer_group, partition_id ORDER BY committed_at, commit_id), false)
        AS rewound
FROM known
"""

CONSUMER_LAG_INCIDENTS = """
WITH watch AS (
    SELECT greatest((SELECT max(epoch_us(committed_at)) FROM consumer_commits),
                    (SELECT max(epoch_us(arrived_at)) FROM telemetry_messages)) AS watch_end),
positions AS (
    SELECT consumer_group, partition_id, epoch_us(committed_at) AS since,
        lead(epoch_us(committed_at)) OVER (
            PARTITION BY consumer_group, partition_id ORDER BY committed_at, commit_id) AS until,
        (SELECT min(epoch_us(arrived_at)) FROM telemetry_messages AS m
         WHERE m.partition_id = c.partition_id AND msg_offset >= next_offset) AS oldest
    FROM consumer_commits AS c),
behind AS (
    SELECT *, greatest(since, oldest + 60000000) AS began,
        lag(until) OVER (PARTITION BY consumer_group, partition_id ORDER BY since) AS last_until
    FROM positions, watch
    WHERE oldest IS NOT NULL AND began < coalesce(until, watch_end + 1)),
numbered AS (
    SELECT *, sum((began IS DISTINCT FROM last_until)::INTEGER) OVER (
        PARTITION BY consumer_group, partition_id ORDER BY since) AS incident
    FROM behind)
SELECT consumer_group, partition_id, make_timestamp(min(began)) AS started_at,
    make_timestamp(last(until ORDER BY since)) AS ended_at,
    max(coalesce(until, watch_end) - oldest) // 1000 AS worst_wait_ms
FROM numbered GROUP BY consumer_group, partition_id, incident
"""

SPEED_BATCH_DRIFT = f"""
WITH {MESSAGES_CTES},
views AS (
    SELECT epoch(arrived_at) AS seconds, zone, {to_money("fare")} AS amount, true AS is_live
    FROM live_timed
    UNION ALL
    SELECT timestamp, zone, {to_money("fare")}, false
    FROM (SELECT DISTINCT {EVENT_FIELDS} FROM live_timed))
SELECT {epoch_to_timestamp("floor(seconds / 60) * 60")} AS window_start, zone,
    count(*) FILTER (is_live) AS live_events, count(*) FILTER (NOT is_live) AS settled_events,
    sum(if(is_live, amount, 0))::DOUBLE AS live_fare,
    sum(if(is_live, 0, amount))::DOUBLE AS settled_fare,
    sum(if(is_live, amount, -amount))::DOUBLE AS fare_drift
FROM views GROUP BY ALL
"""

LOG_DECODE = f"""
WITH split AS (
    SELECT line_id, NOT starts_with(line, '{{') AND contains(line, '|') AS prefixed,
        if(prefixed, trim(split_part(line, '|', 1), ' '), NULL) AS service,
        if(prefixed, line[strpos(line, '|') + 1:], line) AS body
    FROM service_logs)
SELECT line_id, service, doc IS NOT NULL AS structured,
    epoch_ms(round({extract_typed_json("doc", "ts", "DOUBLE")} * 1000)::BIGINT) AS logged_at,
    {text("doc", "level")} AS level,
    if(structured, coalesce({text("doc", "stage")}, 'unknown'), NULL) AS stage,
    {text("doc", "message")} AS message,
    if(message LIKE 'ALERT[%]', message[7:-2], NULL) AS alert_rule
FROM (SELECT *, {json_object("body")} AS doc FROM split)
"""

LOG_CADENCE = f"""
WITH spaced AS (
    SELECT *, epoch_ms(logged_at) - epoch_ms(lag(logged_at) OVER (
        PARTITION BY service, stage, level, message ORDER BY logged_at)) AS gap
    FROM ({LOG_DECODE}) WHERE logged_at IS NOT NULL)
SELECT service, stage, level, message, count(*) AS line_count, min(logged_at) AS first_at,
    max(logged_at) AS last_at, avg(gap) AS mean_gap_ms, max(gap) AS max_gap_ms
FROM spaced GROUP BY ALL
"""

EXACT_DELAYS = f"""
WITH {MESSAGES_CTES}
SELECT {epoch_to_timestamp("floor(epoch(arrived_at) / 3600) * 3600")} AS hour_start, zone,
    list({DELAY_MS}) AS delays
FROM live_timed GROUP BY ALL
"""

EXACT_REPORT_COUNTS = """
SELECT sim_day, vehicle_id, count(*) AS events,
    (sum(count(*)) OVER (PARTITION BY sim_day))::BIGINT AS day_events
FROM raw_telemetry WHERE sim_day IS NOT NULL GROUP BY sim_day, vehicle_id
"""
