"""Streams that maintain the vehicle state, trip, margin and exact zone metric tables.

Late events are never dropped, so results are independent of arrival order. Spark's state store
holds only per-vehicle or per-vehicle-day state. State that grows with event volume is stored in
tables, and each batch reads and writes only the affected partitions. Every stream uses partial
aggregation before the shuffle, which handles skew from high-volume vehicles.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from hailstat.functions.clock import seconds_to_timestamp
from hailstat.functions.events import has_vehicle_day
from hailstat.functions.money import exact_sum
from hailstat.operators import decode, increments
from hailstat.operators.days import collect_distinct_days
from hailstat.operators.ordered import get_last_per_key
from hailstat.operators.trends import get_previous_costs, with_margins
from hailstat.operators.vehicles import STATE_COLUMNS
from hailstat.schemas import LIVE_EVENT_ORDER, VEHICLE_DAY_KEY
from hailstat.session import cached
from hailstat.sources.files import compute_table_version
from hailstat.streaming.runner import start_stream
from hailstat.tables import (
    CURRENT_COSTS,
    EXPECTED_COSTS,
    LIVE_MARGINS,
    LIVE_TRIPS,
    MINUTE_MEMBERS,
    MINUTE_METRICS,
    VEHICLE_STATE,
)
from hailstat.warehouse import Warehouse


def start_vehicle_state(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Track each vehicle's latest position and status by event time, not arrival order."""
    events = decode.timestamped_events(messages, *STATE_COLUMNS, "speed")
    latest = get_last_per_key(
        events, ["vehicle_id"], LIVE_EVENT_ORDER, count("*").alias("events")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        states = batch.withColumn("last_seen", seconds_to_timestamp("timestamp"))
        VEHICLE_STATE.upsert(warehouse, states, batch_id)

    return start_stream("vehicle_state", latest, warehouse, process_batch, every)


def start_trip_totals(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain running totals per trip, marking it completed once its vehicle has a later event.

    Each batch writes per-trip deltas without any lookups; the table merges them into totals.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        LIVE_TRIPS.write_batch(
            warehouse, increments.compute_trip_deltas(batch), batch_id
        )

    events = decode.timestamped_events(messages, "trip_id", "status", "fare")
    return start_stream("trip_totals", events, warehouse, process_batch, every)


def start_live_margins(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Compare each vehicle's running daily fare total with its most recent prior daily cost.

    Costs are looked up once per vehicle-day and cost table version, so updated costs take effect
    on the vehicle's next event.
    """
    fares = (
        decode.events(messages, "sim_day", "fare")
        .filter(has_vehicle_day())
        .groupBy(*VEHICLE_DAY_KEY)
        .agg(exact_sum("fare").alias("live_fare"))
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            margins = with_margins(
                batch, _update_expected_costs(warehouse, batch, batch_id)
            )
            LIVE_MARGINS.upsert(warehouse, margins, batch_id)

    return start_stream("live_margins", fares, warehouse, process_batch, every)


def start_minute_metrics(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain exact zone metrics per event-time minute, updating them as late events arrive.

    Streaming doesn't support exact distinct counts, and collecting a set per zone would create
    oversized rows. Instead, a membership table holds one row per vehicle and per trip in each
    minute, and each batch counts the members it adds.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(increments.minute_members(batch)) as members:
            existing_members = MINUTE_MEMBERS.around(warehouse, members, batch_id)
            new_members = increments.find_new_members(members, existing_members)
            named_members = new_members.filter("kind != 'total'")
            with cached(new_members), MINUTE_MEMBERS.writing(
                warehouse, named_members, batch_id
            ):
                MINUTE_METRICS.write_batch(
                    warehouse, increments.compute_minute_deltas(new_members), batch_id
                )

    events = decode.timestamped_events(messages, "zone", "trip_id", "status", "fare")
    return start_stream("minute_metrics", events, warehouse, process_batch, every)


def _update_expected_costs(
    warehouse: Warehouse, fares: DataFrame, batch_id: int
) -> DataFrame:
    """Look up and store missing expected costs, then return all costs for the days in `fares`."""
    costs = CURRENT_COSTS.read(warehouse)
    days = collect_distinct_days(fares)
    version = lit(compute_table_version(costs.inputFiles()))

    def read_expected_costs() -> DataFrame:
        return EXPECTED_COSTS.batches(warehouse, days).filter(
            col("costs_version") == version
        )

    existing = read_expected_costs().filter(col("batch_id") < batch_id)
    with cached(
        fares.select(*VEHICLE_DAY_KEY).join(
            existing, list(VEHICLE_DAY_KEY), "left_anti"
        )
    ) as missing_keys:
        if not missing_keys.isEmpty():
            new_costs = get_previous_costs(missing_keys, costs).withColumn(
                "costs_version", version
            )
            EXPECTED_COSTS.write_batch(warehouse, new_costs, batch_id)
    return read_expected_costs()
