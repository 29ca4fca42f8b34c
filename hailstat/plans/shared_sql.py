"""Shared DuckDB SQL fragments used to build the reference queries.

The SQL is deliberately naive: windows over entire partitions, decimals for money and brute-force
joins. It shares no implementation logic with the Spark code, so it serves as an independent check.
"""


def text(document: str, key: str) -> str:
    """Return SQL that extracts a top-level JSON value as text."""
    return f"json_extract_string({document}, '$.{key}')"


def extract_typed_json(document: str, key: str, sql_type: str) -> str:
    """Return SQL that extracts a top-level JSON value as `sql_type`, or null on a type mismatch."""
    json_types = {
        "DOUBLE": "'DOUBLE', 'BIGINT', 'UBIGINT'",
        "INTEGER": "'BIGINT', 'UBIGINT'",
        "HUGEINT": "'BIGINT', 'UBIGINT'",
        "BOOLEAN": "'BOOLEAN'",
    }[sql_type]
    return (
        f"CASE WHEN json_type({document}, '$.{key}') IN ({json_types})"
        f" THEN TRY_CAST({text(document, key)} AS {sql_type}) END"
    )


def json_object(source: str) -> str:
    """Return SQL that evaluates to `source` if it is a single JSON object, otherwise null."""
    return f"""CASE WHEN json_valid({source}) THEN
        CASE WHEN json_type({source}) = 'OBJECT' THEN {source} END END"""


def to_money(amount: str) -> str:
    """Return SQL that casts an amount to a two-place decimal, or zero if null or not finite."""
    return f"coalesce(CASE WHEN isfinite({amount}) THEN ({amount})::VARCHAR::DECIMAL(30, 2) END, 0)"


def format_currency(amount: str) -> str:
    """Return SQL that formats a decimal amount as US currency."""
    return f"if({amount} < 0, '-$', '$') || format('{{:,.2f}}', abs({amount})::DOUBLE)"


def epoch_to_timestamp(seconds: str) -> str:
    """Return SQL that converts epoch seconds to a UTC timestamp."""
    return f"make_timestamp(round(({seconds}) * 1e6)::BIGINT)"


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a stored timestamp to UTC."""
    return f"make_timestamp(epoch_us({timestamp}))"


def distance_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Return SQL for the haversine distance between two positions; null if the first is missing."""
    return f"""CASE WHEN {lat_a} IS NOT NULL THEN 2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians({lat_b} - {lat_a}) / 2), 2) + cos(radians({lat_a})) * cos(radians({lat_b}))
        * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)))) END"""


def extract_cost_fields(document: str) -> str:
    """Return a SELECT list that extracts the six fields of a JSON cost record."""
    return f"""
        {text(document, "vehicle_id")} AS vehicle_id,
        {extract_typed_json(document, "fuel_cost", "DOUBLE")} AS fuel_cost,
        {extract_typed_json(document, "maintenance_cost", "DOUBLE")} AS maintenance_cost,
        {extract_typed_json(document, "distance_covered", "DOUBLE")} AS distance_covered,
        {extract_typed_json(document, "service_flag", "BOOLEAN")} AS service_flag,
        {extract_typed_json(document, "sim_day", "INTEGER")} AS sim_day"""


def runs(source_table: str, status: str, order_by: str) -> str:
    """Build the `runs` CTE: rows with `status`, where a vehicle's consecutive rows share `run`."""
    return f"""runs AS (
        SELECT *, sum((status IS DISTINCT FROM '{status}')::INTEGER) OVER walk AS run,
            lead(timestamp) OVER walk AS next_time, row_number() OVER walk AS place
        FROM {source_table}
        WINDOW walk AS (PARTITION BY vehicle_id ORDER BY {order_by})
        QUALIFY status = '{status}')"""


def build_idle_breach_ctes(source_table: str, order_by: str) -> str:
    """Build CTEs ending in `overruns`: each idle run's first row past the 600-second threshold."""
    return f"""{runs(source_table, "idle", order_by)},
    overruns AS (
        SELECT *, round_even(timestamp - since, 1) AS idle_seconds
        FROM (SELECT *, first(timestamp) OVER (PARTITION BY vehicle_id, run ORDER BY place) AS since
              FROM runs)
        WHERE timestamp - since > 600
        QUALIFY row_number() OVER (PARTITION BY vehicle_id, run ORDER BY place) = 1)"""


def results(telemetry_table: str, costs_table: str) -> str:
    """Build the `results` CTE: fares, costs and net profit per vehicle-day, as decimals."""
    return f"""results AS (
        SELECT vehicle_id, sim_day, coalesce(fares, 0) AS fare, {to_money("fuel_cost")} AS fuel,
            {to_money("maintenance_cost")} AS upkeep, fare - fuel - upkeep AS net
        FROM (SELECT vehicle_id, sim_day, sum({to_money("fare")}) AS fares FROM {telemetry_table}
              WHERE {HAS_VEHICLE_DAY_KEY} GROUP BY ALL)
        FULL JOIN {costs_table} USING (vehicle_id, sim_day))"""


HAS_VEHICLE_DAY_KEY = "vehicle_id IS NOT NULL AND sim_day IS NOT NULL"
HAS_VALID_POSITION = "abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0)"
ON_KNOWN_TRIP = "status = 'on_trip' AND trip_id IS NOT NULL"
EVENT_FIELDS = "trip_id, driver_id, vehicle_id, lat, lon, speed, status, fare, zone, timestamp, sim_day"
ARRIVAL_ORDER = "arrived_at, partition_id, msg_offset"
ARRIVAL_ORDER_DESC = "arrived_at DESC, partition_id DESC, msg_offset DESC"
DELAY_MS = "round((epoch_us(arrived_at) - round(timestamp * 1e6)) / 1000)::BIGINT"

TRIP_COUNT = "count(DISTINCT trip_id) FILTER (status = 'on_trip')"
IDLE_RATIO = "count(*) FILTER (status = 'idle') / count(*)"
METRICS = f"""count(DISTINCT vehicle_id) AS active_vehicles, {IDLE_RATIO} AS idle_ratio,
    {TRIP_COUNT} AS trips_in_window, sum(fare) AS total_fare"""

TIMED_CTE = "timed AS (SELECT * FROM raw_telemetry WHERE isfinite(timestamp))"

MESSAGES_CTES = f"""decoded AS (
    SELECT *,
        {text("doc", "trip_id")} AS trip_id,
        {text("doc", "driver_id")} AS driver_id,
        {text("doc", "vehicle_id")} AS vehicle_id,
        {extract_typed_json("doc", "lat", "DOUBLE")} AS lat,
        {extract_typed_json("doc", "lon", "DOUBLE")} AS lon,
        {extract_typed_json("doc", "speed", "DOUBLE")} AS speed,
        {text("doc", "status")} AS status,
        {extract_typed_json("doc", "fare", "DOUBLE")} AS fare,
        {text("doc", "zone")} AS zone,
        {extract_typed_json("doc", "timestamp", "DOUBLE")} AS timestamp,
        {extract_typed_json("doc", "sim_day", "INTEGER")} AS sim_day,
        {extract_typed_json("doc", "service_flag", "BOOLEAN")} AS service_flag
    FROM (SELECT *, {json_object("payload")} AS doc FROM telemetry_messages)),
live AS (SELECT * FROM decoded WHERE vehicle_id IS NOT NULL),
live_timed AS (SELECT * FROM live WHERE isfinite(timestamp))"""

LOADED_COSTS_CTE = f"""loaded_costs AS (
    SELECT *, count(*) OVER (PARTITION BY vehicle_id, sim_day) AS versions
    FROM daily_costs WHERE {HAS_VEHICLE_DAY_KEY}
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id, sim_day ORDER BY received_at DESC, record_id DESC) = 1)"""

TOPIC_COSTS_CTE = f"""topic_costs AS (
    SELECT * FROM (SELECT *, {extract_cost_fields("doc")}
                   FROM (SELECT *, {json_object("payload")} AS doc FROM cost_messages))
    WHERE {HAS_VEHICLE_DAY_KEY}
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, sim_day ORDER BY {ARRIVAL_ORDER_DESC}) = 1
)"""

COST_FILES_CTES = rf"""deliveries AS (
    SELECT *,
        TRY_CAST(regexp_extract(file_name, '^costs_day_([0-9]+)\.json$', 1) AS INTEGER) AS file_day,
        CASE WHEN file_day IS NOT NULL AND json_valid(content) THEN
            CASE WHEN json_type(content) = 'ARRAY'
                  AND list_has_all(['OBJECT'], json_type(content, '$[*]'))
            THEN json_extract(content, '$[*]') END END AS elements
    FROM cost_drops),
cost_files AS (SELECT * FROM deliveries WHERE elements IS NOT NULL),
file_records AS (
    SELECT *, {extract_cost_fields("doc")}
    FROM (SELECT drop_id, folder, file_day, arrived_at, unnest(elements) AS doc,
              generate_subscripts(elements, 1)::INTEGER AS record_no FROM cost_files)),
file_costs AS (
    SELECT vehicle_id, file_day AS sim_day, fuel_cost, maintenance_cost
    FROM file_records WHERE vehicle_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, file_day
                               ORDER BY arrived_at DESC, drop_id DESC, record_no DESC) = 1)"""
