"""Streaming jobs that ingest telemetry into the archive and live metrics tables."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit
from pyspark.sql.streaming import StreamingQuery

from hailstat import runlog
from hailstat.operators import decode, sketches
from hailstat.operators.archive import with_archive_id
from hailstat.operators.days import is_in_days
from hailstat.operators.utilization import refresh_window
from hailstat.session import cached
from hailstat.streaming.runner import BatchHandler, start_stream
from hailstat.tables import ARCHIVE, LIVE_METRICS, TELEMETRY_QUARANTINE
from hailstat.warehouse import Warehouse

# Days with at least this share of a batch are written by the decoding tasks, without a shuffle.
HIGH_VOLUME_DAY_SHARE = 0.05


def start_archiver(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Archive every event exactly once, partitioned by day, and quarantine invalid messages."""
    return _start_ingest_stream(
        messages, warehouse, every, lambda events_df, batch_id: None
    )


def start_speed_layer(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Archive events and publish live zone metrics from the same decoded batch.

    Events are counted on arrival, including late events and duplicates. This job shares a
    checkpoint with the archiver, so either can replace the other without a gap in the archive.
    """

    def publish_metrics(events_df: DataFrame, batch_id: int) -> None:
        summaries_df = sketches.summarize(events_df, *refresh_window(), "zone")
        LIVE_METRICS.write_batch(
            warehouse, sketches.with_estimates(summaries_df), batch_id
        )

    return _start_ingest_stream(messages, warehouse, every, publish_metrics)


def _start_ingest_stream(
    messages: DataFrame,
    warehouse: Warehouse,
    every: str | None,
    on_events: BatchHandler,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), ExitStack() as writes:
            event_count, invalid_count, high_volume_days = _compute_batch_stats(
                batch_df
            )
            if invalid_count:
                invalid_df = decode.invalid_messages(batch_df)
                writes.enter_context(
                    TELEMETRY_QUARANTINE.writing(warehouse, invalid_df, batch_id)
                )
            if event_count:
                events_df = decode.accepted_messages(batch_df)
                archive_df = _repartition_sparse_days(
                    with_archive_id(events_df), high_volume_days
                )
                writes.enter_context(ARCHIVE.writing(warehouse, archive_df, batch_id))
                on_events(events_df, batch_id)
        runlog.record(
            "ingest",
            "batch stored",
            batch_id=batch_id,
            events=event_count,
            faults=invalid_count,
        )

    return start_stream(
        "ingest", decode.validate_telemetry(messages), warehouse, process_batch, every
    )


def _compute_batch_stats(batch_df: DataFrame) -> tuple[int, int, list[int | None]]:
    """Compute a batch's event count, invalid message count and high-volume days in one pass."""
    top_days = call_function(
        "approx_top_k", "sim_day", lit(round(1 / HIGH_VOLUME_DAY_SHARE))
    )
    event_count, invalid_count, day_counts = batch_df.agg(
        F.count("vehicle_id"), F.count("reason"), top_days
    ).first()
    return (
        event_count,
        invalid_count,
        [
            day
            for day, count in day_counts
            if count >= HIGH_VOLUME_DAY_SHARE * event_count
        ],
    )


def _repartition_sparse_days(
    events_df: DataFrame, high_volume_days: list[int | None]
) -> DataFrame:
    """Rebalance the few late or misdated events to avoid one small file per task and day."""
    is_high_volume = is_in_days(high_volume_days).eqNullSafe(True)
    return events_df.filter(is_high_volume).union(
        events_df.filter(~is_high_volume).hint("rebalance", "sim_day")
    )
