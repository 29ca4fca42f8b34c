"""Shared checkpoint, trigger and state store setup for streaming queries."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hailstat.sources.files import path_exists
from hailstat.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, int], None]

STREAM_DEFAULTS = {
    # State grows with fleet size, so use RocksDB to keep it on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Avoid writing a small cached result as one tiny file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Pairs of streams that write to the same tables, so their batch IDs would collide.
_CONFLICTING_STREAMS = (
    {"catch_up", "ingest"},
    {"catch_up", "cost_feed"},
    {"alert_watcher", "clocked_watcher"},
)


class StreamConflictError(ValueError):
    """Raised when a stream would overwrite another stream's batches in the warehouse."""


def check_stream_conflicts(name: str, warehouse: Warehouse) -> None:
    """Raise if a stream that conflicts with `name` has already run in the warehouse."""
    for (other_stream,) in (
        pair - {name} for pair in _CONFLICTING_STREAMS if name in pair
    ):
        if path_exists(warehouse.spark, warehouse.checkpoint(other_stream)):
            raise StreamConflictError(
                f"{name} can't share the warehouse in which {other_stream} has run"
            )


def start_stream(
    name: str,
    df: DataFrame,
    warehouse: Warehouse,
    handler: BatchHandler,
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new or updated rows in `df` to `handler`.

    If `every` is a trigger interval such as "10 seconds", the stream runs until stopped. If it is
    None, the stream processes all available data and exits. Both modes resume from the warehouse's
    checkpoint and replay a failed batch, so `handler` must be idempotent.
    """
    check_stream_conflicts(name, warehouse)
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    writer = (
        df.writeStream.queryName(f"{name}@{warehouse.root}")
        .outputMode("update")
        .option("checkpointLocation", warehouse.checkpoint(name))
        .trigger(**trigger)
        .foreachBatch(handler)
    )
    with _stream_defaults(df.sparkSession):
        return writer.start()


@contextmanager
def stopping(starting: Iterable[StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    """Yield the started streams, stopping them all on exit or if one fails to start."""
    streams = []
    try:
        for stream in starting:
            streams.append(stream)
        yield streams
    finally:
        for stream in streams:
            stream.stop()


def stream_name(query: StreamingQuery) -> str:
    """Return the query name without its warehouse suffix."""
    return query.name.partition("@")[0]


def create_tick_stream(spark: SparkSession) -> DataFrame:
    """Create a stream with one row per micro-batch, for jobs that must run even without input."""
    return spark.readStream.format("rate-micro-batch").load(rowsPerBatch=1)


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset configs while a starting stream clones the session."""
    unset_keys = [key for key in STREAM_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STREAM_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
