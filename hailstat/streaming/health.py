"""Health monitoring tables for the feed and the streaming queries that read it."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from hailstat.operators import decode, silence
from hailstat.session import cached, create_single_row_df
from hailstat.streaming.runner import start_stream, stream_name
from hailstat.tables import HEARTBEAT, STREAM_HEALTH
from hailstat.warehouse import Warehouse

POLL_SECONDS = 5


def start_heartbeat(
    messages: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    limit: float = silence.SILENCE_LIMIT_SECONDS,
) -> StreamingQuery:
    """Upsert one row per ten-second interval with the feed's message counts and gap duration."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_df = HEARTBEAT.as_of(warehouse, batch_id - 1).filter(col("messages") > 0)
        with cached(silence.aggregate_heartbeats(batch_df)) as new_df:
            start_micros = unix_micros("interval_start")
            min_new_start = new_df.agg(F.min(start_micros)).first()[0]
            max_stored_start = stored_df.agg(F.max(start_micros)).first()[0]
            # Recompute from the last stored interval, or earlier if this batch updates older ones.
            overlap_df = stored_df.filter(
                start_micros >= least(lit(min_new_start), lit(max_stored_start))
            )
            merged_df = silence.merge_heartbeats(
                new_df.unionByName(overlap_df.select(*new_df.columns))
            )
            HEARTBEAT.upsert(
                warehouse, silence.heartbeat(merged_df, limit=limit), batch_id
            )

    return start_stream(
        "heartbeat", decode.decode_fields(messages), warehouse, process_batch, every
    )


def supervise(
    queries: Sequence[StreamingQuery],
    warehouse: Warehouse,
    source_rows: Callable[[], int] | None = None,
    after_progress: Callable[[], None] | None = None,
) -> None:
    """Wait for `queries` to terminate, recording each completed batch in the health table.

    If a query fails, its exception is raised immediately. Kafka reports its own backlog; for other
    sources it is computed only if `source_rows` supplies their current row count. `after_progress`
    is called whenever new batches have completed.
    """
    last_batch_ids = {query.id: -1 for query in queries}
    while True:
        active_queries = [query for query in queries if query.isActive]
        previous_batch_ids = dict(last_batch_ids)
        for query in queries:
            for progress in _get_completed_batches(
                query, after=last_batch_ids[query.id]
            ):
                _record_batch_progress(
                    warehouse, stream_name(query), progress, source_rows
                )
                last_batch_ids[query.id] = progress["batchId"]
            if error := query.exception():
                raise error
        if after_progress is not None and last_batch_ids != previous_batch_ids:
            after_progress()
        if not active_queries:
            return
        active_queries[0].awaitTermination(POLL_SECONDS)


def get_topic_backlog(source: dict) -> int | None:
    """Return the total offset lag at the end of a batch, or None for non-Kafka sources."""
    latest_offsets = source.get("latestOffset")
    end_offsets = source.get("endOffset")
    if (
        not source["description"].startswith("Kafka")
        or not latest_offsets
        or not end_offsets
    ):
        return None
    return sum(
        max(0, offset - end_offsets.get(topic, {}).get(partition, 0))
        for topic, offsets in latest_offsets.items()
        for partition, offset in offsets.items()
    )


def _get_completed_batches(query: StreamingQuery, after: int) -> list[dict]:
    """Return progress reports for batch IDs above `after`, skipping those emitted while idle."""
    reports = (json.loads(progress.json) for progress in query.recentProgress)
    return [
        report
        for report in reports
        if report["batchId"] > after and "addBatch" in report["durationMs"]
    ]


def _record_batch_progress(
    warehouse: Warehouse,
    name: str,
    progress: dict,
    source_rows: Callable[[], int] | None,
) -> None:
    batch_id = progress["batchId"]
    input_rows = progress["numInputRows"]
    backlog = get_topic_backlog(progress["sources"][0])
    if backlog is None and source_rows is not None:
        health_df = STREAM_HEALTH.read(warehouse)
        previous_df = health_df.filter(
            (health_df.stream == name) & (health_df.batch_id < batch_id)
        )
        previous_input_rows = previous_df.agg(F.sum("input_rows")).first()[0] or 0
        backlog = max(0, source_rows() - previous_input_rows - input_rows)
    metrics_df = create_single_row_df(
        warehouse.spark,
        stream=name,
        batch_id=batch_id,
        started_at=progress["timestamp"],
        input_rows=input_rows,
        rows_per_second=progress.get("processedRowsPerSecond"),
        duration_ms=progress["durationMs"]["triggerExecution"],
        state_rows=sum(
            operator["numRowsTotal"] for operator in progress["stateOperators"]
        ),
        backlog_rows=backlog,
    )
    STREAM_HEALTH.write_batch(warehouse, metrics_df, batch_id)
