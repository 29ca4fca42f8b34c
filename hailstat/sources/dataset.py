"""Readers for a fleet dataset: a directory with one Parquet file or directory per input table."""

from pyspark.sql import DataFrame, SparkSession

from hailstat import schemas
from hailstat.schemas import to_ddl
from hailstat.session import get_numeric_setting

INPUT_TABLES = {
    "raw_telemetry": schemas.ARCHIVED_EVENT_SCHEMA,
    "telemetry_messages": schemas.MESSAGE_SCHEMA,
    "daily_costs": schemas.LOADED_COST_SCHEMA,
    "cost_messages": schemas.MESSAGE_SCHEMA,
    "cost_drops": schemas.DELIVERY_SCHEMA,
    "consumer_commits": schemas.CONSUMER_COMMIT_SCHEMA,
    "service_logs": schemas.LOG_LINE_SCHEMA,
    "service_zones": schemas.SERVICE_ZONE_SCHEMA,
}

# Maximum on-disk bytes per micro-batch. Defaults to the input size of one read task per core.
BATCH_BYTES_SETTING = "spark.hailstat.maxBatchBytes"
BATCH_BYTES_PER_CORE = 128 << 20
# Unless `maxFileAge` is set, Spark ignores files more than a week older than the newest one.
_UNLIMITED_FILE_AGE = "100000d"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table `name` in a dataset."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a partitioned or unpartitioned input table using its declared schema."""
    columns = INPUT_TABLES[name]
    return (
        spark.read.schema(to_ddl(columns))
        .parquet(table_path(data_dir, name))
        .selectExpr(*columns)
    )


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of JSON strings, repartitioning if needed to parallelize parsing."""
    df = read_table(spark, data_dir, name)
    return _repartition_if_underutilized(df, like=df)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's files as they arrive, oldest first, repartitioned as in `read_for_parsing`.

    Files are read regardless of age. A backlog is processed in micro-batches limited by
    `files_per_batch` if set, and otherwise by `spark.hailstat.maxBatchBytes`.
    """
    reader = spark.readStream.schema(to_ddl(INPUT_TABLES[name]))
    reader = reader.options(recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE)
    if files_per_batch is None:
        default_batch_bytes = (
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
        batch_bytes = get_numeric_setting(
            spark, BATCH_BYTES_SETTING, default_batch_bytes
        )
        reader = reader.option("maxBytesPerTrigger", int(batch_bytes))
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(table_path(data_dir, name))
    return _repartition_if_underutilized(stream, like=read_table(spark, data_dir, name))


def _repartition_if_underutilized(df: DataFrame, like: DataFrame) -> DataFrame:
    """Repartition `df` if the batch scan `like` would leave at least half the cores idle.

    Spark splits files by on-disk size, but JSON compresses well and is slow to parse, so a few
    megabytes can take seconds. Large tables already have enough partitions and are unaffected.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if like.rdd.getNumPartitions() > num_cores // 2:
        return df
    id_columns = [name for name, data_type in df.dtypes if data_type == "bigint"]
    return df.repartition(num_cores, *id_columns)
