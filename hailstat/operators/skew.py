"""Detection of hot keys, such as a shared factory-default id, and skew-tolerant joins."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    floor,
    least,
    lit,
    min_by,
    pmod,
    rand,
    sequence,
    struct,
)

from hailstat.session import checkpointed, get_numeric_setting, get_shuffle_partitions

# A key is hot if its share of the rows exceeds this value. Defaults to 1 / shuffle partitions.
HOT_SHARE_SETTING = "spark.hailstat.hotKeyShare"
# Minimum average rows per split of a hot key. The default scales with the number of shuffle
# partitions, so that sampling stays cheap on a large cluster.
SPLIT_ROWS_SETTING = "spark.hailstat.minSplitRows"
SPLIT_ROWS_PER_PARTITION = 125
# Maximum size of a broadcast table.
BROADCAST_BYTES_SETTING = "spark.hailstat.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20
# Target number of events sorted per task when importing or merging into the archive.
TASK_ROWS_SETTING = "spark.hailstat.rowsPerTask"
DEFAULT_TASK_ROWS = 500_000

SAMPLES_PER_PARTITION = 32
MAX_SAMPLES = 2**16 - 1


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for a single task.

    `pieces` maps each key's hash to its number of splits. `sample` holds one randomly sampled row
    of that key per split.
    """

    hash_sql: str
    pieces: Mapping[int, int]
    sample: pa.Table

    def is_hot(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        hashes_sql = ", ".join(map(str, self.pieces))
        return expr(f"{self.hash_sql} IN ({hashes_sql})") if hashes_sql else lit(False)

    def piece_count(self) -> Column:
        """Return the number of splits for a row's key, or 1 if the key is not hot."""
        entries_sql = ", ".join(
            f"{key}L, {count}" for key, count in self.pieces.items()
        )
        return (
            expr(f"coalesce(map({entries_sql})[{self.hash_sql}], 1)")
            if entries_sql
            else lit(1)
        )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], sampled: Sequence[str] = ()
) -> HotKeys:
    """Detect hot values of `keys` and collect the `sampled` columns from a sample of their rows.

    Runs in a single pass without a count. A sparse sample is assigned to at most `MAX_SAMPLES`
    buckets and one row is kept per bucket, which bounds the data collected to the driver.
    """
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(df.sparkSession)
    hash_sql = f"xxhash64({', '.join(f'`{name}`' for name in keys) or 0})"
    num_buckets = min(num_partitions * SAMPLES_PER_PARTITION, MAX_SAMPLES)
    split_rows = get_numeric_setting(
        spark, SPLIT_ROWS_SETTING, num_partitions * SPLIT_ROWS_PER_PARTITION
    )
    sample = (
        df.sample(fraction=1 / split_rows, seed=0)
        .select(
            struct(expr(hash_sql).alias("_key"), *sampled).alias("row"),
            (rand(seed=1) * num_buckets).alias("lot"),
        )
        .groupBy(floor("lot"))
        .agg(min_by("row", "lot").alias("row"))
        .select("row.*")
        .toArrow()
    )
    hot_threshold = max(
        2,
        len(sample) * get_numeric_setting(spark, HOT_SHARE_SETTING, 1 / num_partitions),
    )
    key_counts = Counter(sample["_key"].to_pylist())
    split_counts = {
        key: count for key, count in key_counts.items() if count > hot_threshold
    }
    hot_key_mask = pc.is_in(sample["_key"], pa.array(list(split_counts), pa.int64()))
    return HotKeys(
        hash_sql, split_counts, sample.filter(hot_key_mask).drop_columns("_key")
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform a null-safe inner or left join, salting the hot keys of `left`.

    The salt is derived from the `spread_by` column, and matching rows in `right` are replicated
    for each salt value. `left` is read twice, so pass a table scan or a checkpoint.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    num_salts = least(find_hot_keys(left, on).piece_count(), lit(num_partitions))
    salted = left.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
    replicated = right.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return _null_safe_join(salted, replicated, [*on, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Like `salted_join`, but broadcast `lookup` if it is small enough, to avoid shuffling `df`."""
    lookup = checkpointed(lookup)
    if fits_broadcast(lookup):
        return _null_safe_join(df, broadcast(lookup), on, how)
    return salted_join(df, lookup, on, spread_by, how)


def fits_broadcast(df: DataFrame) -> bool:
    """Check if `df` fits the broadcast limit, using its JSON size to account for long strings."""
    size_bytes = df.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0
    max_bytes = get_numeric_setting(
        df.sparkSession, BROADCAST_BYTES_SETTING, DEFAULT_BROADCAST_BYTES
    )
    return size_bytes <= max_bytes


def estimate_task_count(df: DataFrame) -> int:
    """Derive a task count from the row count: one for small inputs, else at least one per core."""
    spark = df.sparkSession
    num_tasks = math.ceil(
        df.count() / get_numeric_setting(spark, TASK_ROWS_SETTING, DEFAULT_TASK_ROWS)
    )
    return max(num_tasks, spark.sparkContext.defaultParallelism) if num_tasks > 1 else 1


def _null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {name: f"_other_{name}" for name in on}
    conditions = [
        expr(f"`{left_key}` <=> `{right_key}`")
        for left_key, right_key in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
