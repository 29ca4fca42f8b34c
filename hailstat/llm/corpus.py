"""Corpus loading, and document keys for joining shuffled results back to their source rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from hailstat.llm.arrays import CHUNK_BYTES
from hailstat.sources.dataset import table_path
from hailstat.sources.files import get_size_bytes

TABLES = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "conversations": ("conv_id", "turn", "role", "text"),
    "pages": ("page_id", "url", "html"),
}

# Columns added by `add_doc_keys`: the id, and a hash that distinguishes texts sharing an id.
KEY = ["doc", "tag"]
KEY_DDL = "doc bigint, tag int"
MAX_DOC_ID = 2**63 - 1
_SMALL_BYTES = 128 << 20
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read one of the `TABLES` from a dataset directory.

    Small inputs with few files are repartitioned across all cores, because each megabyte of text
    takes seconds to process.
    """
    path = table_path(data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path).select(*TABLES[name])
    is_small = (
        len(df.inputFiles()) <= parallelism // 2
        and get_size_bytes(spark, path) <= _SMALL_BYTES
    )
    return df.repartition(parallelism) if is_small else df


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to one text chunk, unless the session already sets a limit.

    With Spark's 64 MB default, each task holds several copies of a batch off-heap. The setting must
    stay in place after the call, because Spark reads it only when an action runs.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, CHUNK_BYTES * 7 // 8)


def add_doc_keys(docs: DataFrame) -> DataFrame:
    """Add the `KEY` columns, mapping a null id to `MAX_DOC_ID`.

    All columns except `doc_id` and `text` are renamed by position to avoid collisions with
    intermediate columns. `restore_columns` restores the original names.
    """
    doc_key = coalesce(col("doc_id").cast("bigint"), lit(MAX_DOC_ID))
    return docs.toDF(*_internal_column_names(docs)).withColumns(
        {"doc": doc_key, "tag": F.hash("text")}
    )


def restore_columns(
    df: DataFrame, original_df: DataFrame, **results: Column
) -> DataFrame:
    """Select original columns and `results` from `df`, derived from `add_doc_keys(original_df)`."""
    name_pairs = zip(_internal_column_names(original_df), original_df.columns)
    columns = [
        results.pop(name.lower(), col(internal_name))
        for internal_name, name in name_pairs
    ]
    # Rename last, or a restored name could shadow an intermediate column that a result references.
    return df.select(*columns, *results.values()).toDF(*original_df.columns, *results)


def _internal_column_names(docs: DataFrame) -> list[str]:
    return [
        name if name in ("doc_id", "text") else f"column_{index}"
        for index, name in enumerate(docs.columns)
    ]
