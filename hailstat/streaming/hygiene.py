"""Streaming jobs that handle duplicate, late and out-of-order telemetry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hailstat.functions.clock import STALENESS_BUDGET_SECONDS
from hailstat.operators import decode
from hailstat.operators.increments import deduplicate_events
from hailstat.operators.ingestion import stragglers
from hailstat.schemas import EVENT_SCHEMA
from hailstat.session import cached
from hailstat.streaming.ordering import unsettled_stretch
from hailstat.streaming.runner import start_stream
from hailstat.tables import DISTINCT_EVENTS, LATE_EVENT_JOURNAL, LATE_EVENTS
from hailstat.warehouse import BatchStateTable, Warehouse

LATEST_EVENTS = BatchStateTable(
    "carry/newest_events", {"vehicle_id": "string", "timestamp": "double"}
)


def start_deduplication(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Deduplicate events, keeping the first arrival no matter how late the duplicates are.

    The stream is stateless. A duplicate has the same event time as its original, so each batch is
    compared only with the stored events in the hours it covers.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            stored_df = DISTINCT_EVENTS.around(warehouse, batch_df, batch_id)
            DISTINCT_EVENTS.write_batch(
                warehouse, deduplicate_events(batch_df, stored_df), batch_id
            )

    return start_stream(
        "deduplication",
        decode.events(messages, *EVENT_SCHEMA),
        warehouse,
        process_batch,
        every,
    )


def start_straggler_routing(
    messages: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    budget: float = STALENESS_BUDGET_SECONDS,
) -> StreamingQuery:
    """Write events that arrive late, or out of order for their vehicle, to a side table."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with unsettled_stretch(
            warehouse, LATE_EVENT_JOURNAL, batch_df, batch_id
        ) as pending_range:
            state_df = pending_range.resumed(LATEST_EVENTS)
            events_df = pending_range.messages()
            pending_range.book(LATE_EVENTS, stragglers(events_df, state_df, budget))
            finalized_df = events_df.filter(pending_range.settles("arrived_at")).select(
                *state_df.columns
            )
            by_vehicle = finalized_df.unionByName(state_df).groupBy("vehicle_id")
            LATEST_EVENTS.save(
                warehouse,
                by_vehicle.agg(F.max("timestamp").alias("timestamp")),
                batch_id,
            )

    return start_stream(
        "stragglers",
        decode.timestamped_events(messages),
        warehouse,
        process_batch,
        every,
    )
