"""Spark session configuration, plus caching and checkpointing that tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hailstat.schemas import Columns, to_ddl

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Streams run the same plans in every micro-batch. These two settings allow codegen cache reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "hailstat",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with `settings`. New sessions also get `RECOMMENDED_SETTINGS`.

    The recommended settings don't affect results, so they aren't applied to an active session.
    """
    defaults = RECOMMENDED_SETTINGS if SparkSession.getActiveSession() is None else {}
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def get_numeric_setting(spark: SparkSession, key: str, default: float) -> float:
    """Read a numeric hailstat tuning setting from the session config."""
    return float(spark.conf.get(key, str(default)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local_mode(spark: SparkSession) -> bool:
    """Return True in local mode, where all tasks share the driver's process and file system."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, as named in `spark.checkpoint.dir`."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hailstat-"))
    return spark.sparkContext.getCheckpointDir()


def get_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{get_shared_checkpoint_dir(spark).rstrip('/')}/hailstat-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, truncating the lineage."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def alongside(
    spark: SparkSession, step: Callable, *arguments: object
) -> Iterator[None]:
    """Run `step`, such as a small write, in a background thread during an independent `with` block.

    On exit, the block waits for the step and propagates its exception, if any. The step's Spark
    jobs inherit the caller's job group, so stopping a stream cancels them too.
    """
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(step), *arguments)
        yield
        future.result()


def create_literal_df(
    spark: SparkSession, columns: Columns, rows: Sequence[tuple]
) -> DataFrame:
    """Create a small DataFrame from `rows`, using Arrow to avoid starting a Python worker."""
    values = {name: [row[index] for row in rows] for index, name in enumerate(columns)}
    return spark.createDataFrame(pa.table(values), to_ddl(columns))


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame of literals, such as the metrics for one run."""
    return spark.range(1, numPartitions=1).select(
        *(lit(value).alias(name) for name, value in values.items())
    )
