"""Parquet tables with idempotent writes, stored under a single root directory.

Writes rely on Spark's dynamic partition overwrite: a rerun or a replayed micro-batch replaces only
the partitions it wrote before. Each table supports a single writer at a time.

Tables use the dataset layout, so the built-in queries can read a warehouse as a dataset.
"""

from collections.abc import Callable, Iterable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hailstat.operators.ordered import get_last_per_key
from hailstat.operators.skew import estimate_task_count
from hailstat.schemas import Columns, to_ddl
from hailstat.session import alongside, create_single_row_df, get_scratch_dir
from hailstat.sources.dataset import table_path
from hailstat.sources.files import list_partition_values, path_exists

# Reserved batch IDs for rows loaded or appended by batch jobs; streaming batch IDs start at 0.
BULK_LOAD = -1
APPENDED = -2


@dataclass(frozen=True)
class Warehouse:
    """A shared root directory for tables and stream checkpoints, which are only valid together."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared checkpoint directory."""
        return cls(spark, get_scratch_dir(spark))

    def path(self, name: str) -> str:
        """Return the path of a directory under the warehouse root."""
        return f"{self.root.rstrip('/')}/{name}"

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream's offsets and state."""
        return self.path(f"checkpoints/{stream_name}")


@dataclass(frozen=True)
class _ParquetTable:
    name: str
    columns: Columns

    def path(self, warehouse: Warehouse) -> str:
        """Return the table's directory."""
        return table_path(warehouse.root, self.name)

    def _empty(self, warehouse: Warehouse, **metadata_cols: str) -> DataFrame:
        columns = {**self.columns, **metadata_cols}
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
        )
        return warehouse.spark.range(1).selectExpr(*null_exprs).limit(0)

    def _scan(
        self,
        warehouse: Warehouse,
        subdirs: Sequence[str] | None = None,
        **metadata_cols: str,
    ) -> DataFrame:
        """Read the whole table or only `subdirs`. A table not yet written is read as empty."""
        root = self.path(warehouse)
        reader = warehouse.spark.read.schema(to_ddl({**self.columns, **metadata_cols}))
        if subdirs is None and path_exists(warehouse.spark, root):
            return reader.parquet(root)
        if not subdirs:
            return self._empty(warehouse, **metadata_cols)
        return reader.option("basePath", root).parquet(
            *(f"{root}/{name}" for name in subdirs)
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        casts = (
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self.columns.items()
        )
        return df.selectExpr(*casts)

    def _replace_partitions(
        self, warehouse: Warehouse, df: DataFrame, *partition_by: str
    ) -> None:
        writer = df.write.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path(warehouse), mode="overwrite")

    def _rewrite(
        self,
        warehouse: Warehouse,
        column: str,
        partitions: Iterable[int],
        write: Callable[[], None],
    ) -> None:
        """Run `write`, then truncate any of the given `partitions` that it did not overwrite.

        A dynamic overwrite alone would keep a partition's old rows when there are no new ones.
        """
        root = self.path(warehouse)
        existing = set(list_partition_values(warehouse.spark, root, column)) & set(
            map(str, partitions)
        )
        subdirs = [f"{column}={value}" for value in existing]
        old_files = set(self._scan(warehouse, subdirs).inputFiles())
        write()
        stale_files = old_files.intersection(
            self._scan(warehouse, subdirs).inputFiles()
        )
        for subdir in {file.split("/")[-2] for file in stale_files}:
            self._empty(warehouse).drop(column).write.parquet(
                f"{root}/{subdir}", mode="overwrite"
            )


@dataclass(frozen=True)
class DailyTable(_ParquetTable):
    """A table partitioned by `sim_day` and overwritten a whole day at a time."""

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read all rows. Filtering on `sim_day` prunes partitions."""
        return self._scan(warehouse).select(*self.columns)

    def days(self, warehouse: Warehouse) -> list[int]:
        """List all days that have ever been written."""
        return _parse_partition_values(
            list_partition_values(warehouse.spark, self.path(warehouse), "sim_day")
        )

    def replace_days(
        self,
        warehouse: Warehouse,
        df: DataFrame,
        days: Iterable[int] = (),
        rebalance: bool = True,
    ) -> None:
        """Overwrite the days present in `df` and truncate any other days listed in `days`.

        With `rebalance`, rows are first shuffled by day to produce evenly sized files. Disable it
        when the input already produces well-sized files.
        """
        df = self._conform(df)
        if rebalance:
            df = df.hint("rebalance", "sim_day")
        write = partial(self._replace_partitions, warehouse, df, "sim_day")
        self._rewrite(warehouse, "sim_day", days, write)


@dataclass(frozen=True)
class AppendTable(_ParquetTable):
    """A table that appends batches, storing each exactly once under its batch ID.

    Set `sparse` when each task has only a few rows, to rebalance them and avoid small files.
    """

    partition_by: tuple[str, ...] = ()
    sparse: bool = False

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the rows of all batches."""
        return self.batches(warehouse).select(*self.columns)

    def read_day(self, warehouse: Warehouse, day: int) -> DataFrame:
        """Read one day of a day-partitioned table without listing the batches of other days."""
        return self.batches(warehouse, [day]).select(*self.columns)

    def partitions(self, warehouse: Warehouse) -> list[int]:
        """List the table's integer partition values, such as days, in ascending order."""
        root = self.path(warehouse)
        return _parse_partition_values(
            list_partition_values(warehouse.spark, root, *self.partition_by)
        )

    def batches(
        self, warehouse: Warehouse, partitions: Iterable[int] | None = None
    ) -> DataFrame:
        """Read rows with their `batch_id`, optionally limited to the given `partitions`."""
        spark = warehouse.spark
        root = self.path(warehouse)
        compacted_root = self._copies(warehouse)
        if partitions is None and not path_exists(spark, compacted_root):
            return self._scan(warehouse, **self._bookkeeping)

        (column,) = self.partition_by
        existing = set(list_partition_values(spark, root, column))
        compacted = set(list_partition_values(spark, compacted_root, column))
        uncompacted_dirs, compacted_paths = [], []
        for value in (
            existing if partitions is None else existing & set(map(str, partitions))
        ):
            subdir = f"{column}={value}"
            last_compacted = (
                self._compacted_through(warehouse, subdir) if value in compacted else -1
            )
            if last_compacted < 0:
                uncompacted_dirs.append(subdir)
            else:
                compacted_paths.append(
                    f"{compacted_root}/{subdir}/through={last_compacted}"
                )
                batch_ids = self._batch_ids(warehouse, subdir)
                uncompacted_dirs += [
                    f"{subdir}/batch_id={i}"
                    for i in batch_ids
                    if not 0 <= i <= last_compacted
                ]
        df = self._scan(warehouse, uncompacted_dirs, **self._bookkeeping)
        reader = spark.read.schema(df.schema).option("recursiveFileLookup", True)
        return (
            df.unionByName(reader.parquet(*compacted_paths)) if compacted_paths else df
        )

    def compact(
        self, warehouse: Warehouse, partition: int, min_batches: int = 2
    ) -> None:
        """Compact a partition if it has at least `min_batches` uncompacted micro-batches.

        Subsequent reads use the compacted copy. The original batches are left in place, so a stream
        can keep writing concurrently and an interrupted compaction loses no data.
        """
        subdir = f"{self.partition_by[0]}={partition}"
        last_compacted = self._compacted_through(warehouse, subdir)
        uncompacted_ids = [
            i for i in self._batch_ids(warehouse, subdir) if i > last_compacted
        ]
        if len(uncompacted_ids) >= min_batches:
            in_batch_range = col("batch_id").between(0, uncompacted_ids[-1])
            df = (
                self.batches(warehouse, [partition])
                .filter(in_batch_range)
                .hint("rebalance")
            )
            compacted_path = (
                f"{self._copies(warehouse)}/{subdir}/through={uncompacted_ids[-1]}"
            )
            df.write.parquet(compacted_path, mode="overwrite")

    def write_batch(
        self, warehouse: Warehouse, df: DataFrame, batch_id: int = BULK_LOAD
    ) -> None:
        """Write a batch, overwriting the output of any earlier attempt with the same ID."""
        batch = self._numbered(df, batch_id)
        self._replace_partitions(warehouse, batch, *self.partition_by, "batch_id")

    def writing(
        self, warehouse: Warehouse, df: DataFrame, batch_id: int
    ) -> AbstractContextManager[None]:
        """Run `write_batch` concurrently with the body of a `with` block."""
        return alongside(warehouse.spark, self.write_batch, warehouse, df, batch_id)

    def import_rows(
        self, warehouse: Warehouse, df: DataFrame, spread_by: str | None = None
    ) -> None:
        """Bulk load `df`, overwriting any earlier import and filling missing columns with null.

        A partitioned write sorts each task's rows, and one input split can hold millions. With
        `spread_by`, partitions are first range-split on that column to limit the size of each task.
        """
        padded = self._empty(warehouse).unionByName(df, allowMissingColumns=True)
        if spread_by is not None and (num_tasks := estimate_task_count(df)) > 1:
            padded = padded.repartitionByRange(num_tasks, *self.partition_by, spread_by)
        self.write_batch(warehouse, padded, BULK_LOAD)

    def replace_findings(
        self, warehouse: Warehouse, results: DataFrame, input_keys: DataFrame
    ) -> None:
        """Replace a batch job's earlier results for the same inputs with `results`.

        `input_keys` holds the key columns of those inputs. Results for other inputs are retained.
        """
        existing = self.batches(warehouse).filter(col("batch_id") == BULK_LOAD)
        retained = existing.join(input_keys, input_keys.columns, "left_anti").select(
            *self.columns
        )
        write = partial(
            self.write_batch, warehouse, self._conform(results).union(retained)
        )
        self._rewrite(warehouse, "batch_id", [BULK_LOAD], write)

    def append(self, warehouse: Warehouse, df: DataFrame) -> None:
        """Append rows without modifying existing files. The caller must ensure the rows are new."""
        writer = self._numbered(df, APPENDED).write.partitionBy(
            *self.partition_by, "batch_id"
        )
        writer.parquet(self.path(warehouse), mode="append")

    @property
    def _bookkeeping(self) -> Columns:
        return {"batch_id": "bigint"}

    def _copies(self, warehouse: Warehouse) -> str:
        return warehouse.path(f"compacted/{self.name}")

    def _batch_ids(self, warehouse: Warehouse, subdir: str) -> list[int]:
        partition_path = f"{self.path(warehouse)}/{subdir}"
        return _parse_partition_values(
            list_partition_values(warehouse.spark, partition_path, "batch_id")
        )

    def _compacted_through(self, warehouse: Warehouse, subdir: str) -> int:
        """Return the last batch ID in a partition's latest completed compaction, or -1 if none."""
        spark = warehouse.spark
        compacted_dir = f"{self._copies(warehouse)}/{subdir}"
        started = reversed(
            _parse_partition_values(
                list_partition_values(spark, compacted_dir, "through")
            )
        )
        completed = (
            i
            for i in started
            if path_exists(spark, f"{compacted_dir}/through={i}/_SUCCESS")
        )
        return next(completed, -1)

    def _numbered(self, df: DataFrame, batch_id: int) -> DataFrame:
        df = self._conform(df)
        if self.sparse:
            df = df.hint("rebalance", *self.partition_by)
        return df.withColumn("batch_id", lit(batch_id).cast("bigint"))


@dataclass(frozen=True)
class PatchedDailyTable(DailyTable):
    """A `DailyTable` that supports streaming upserts without rewriting the day's partition.

    Patches are merged on read, keeping the row with the highest `version` for each `key`.
    """

    key: tuple[str, ...]
    version: str

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the current rows. Filtering on `sim_day` prunes partitions."""
        base = super().read(warehouse)
        if not path_exists(warehouse.spark, self.patches.path(warehouse)):
            return base
        patches = self.patches.read(warehouse).withColumn("whole_day", lit(False))
        combined = base.withColumn("whole_day", lit(True)).union(patches)
        return get_last_per_key(combined, self.key, [self.version, "whole_day"]).select(
            *self.columns
        )

    def upsert(self, warehouse: Warehouse, changes: DataFrame, batch_id: int) -> None:
        """Upsert `changes`, which must have at most one row per key."""
        self.patches.write_batch(warehouse, changes, batch_id)

    @property
    def patches(self) -> AppendTable:
        """The table that holds the upserted rows."""
        return AppendTable(
            f"{self.name}_patches", self.columns, ("sim_day",), sparse=True
        )


@dataclass(frozen=True)
class UpsertTable(_ParquetTable):
    """A table with one current row per key, maintained by a stream.

    Each micro-batch writes only changed rows, with a full snapshot every `full_copy_every` batches.
    Reads merge the latest snapshot with subsequent changes. Batches rotate through a fixed set of
    partitions, so the table doesn't grow with the number of batches.
    """

    key: tuple[str, ...]
    full_copy_every: int = 30

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the current rows."""
        latest_batch_id = self._versions(warehouse).agg(F.max("batch_id")).first()[0]
        return self.as_of(warehouse, -1 if latest_batch_id is None else latest_batch_id)

    def as_of(self, warehouse: Warehouse, batch_id: int) -> DataFrame:
        """Read the table as of a recent batch. Batch -1 is the initial empty state."""
        snapshot_id = max(0, batch_id - batch_id % self.full_copy_every)
        slots = [self._slot(i) for i in range(snapshot_id, batch_id + 1)]
        versions = self._versions(warehouse).filter(
            col("slot").isin(slots) & col("batch_id").between(snapshot_id, batch_id)
        )
        if len(slots) > 1:
            versions = get_last_per_key(versions, self.key, ["batch_id"])
        return versions.select(*self.columns)

    def upsert(self, warehouse: Warehouse, changes: DataFrame, batch_id: int) -> None:
        """Upsert at most one row per key. Must be called for every batch, even empty ones."""
        df = self._conform(changes)
        if batch_id > 0 and batch_id % self.full_copy_every == 0:
            existing = self.as_of(warehouse, batch_id - 1).withColumn(
                "changed", lit(False)
            )
            combined = df.withColumn("changed", lit(True)).unionByName(existing)
            df = get_last_per_key(combined, self.key, ["changed"]).select(*self.columns)
        metadata = {
            "batch_id": lit(batch_id).cast("bigint"),
            "slot": lit(self._slot(batch_id)),
        }
        self._replace_partitions(warehouse, df.withColumns(metadata), "slot")

    def _slot(self, batch_id: int) -> int:
        return batch_id % (2 * self.full_copy_every)

    def _versions(self, warehouse: Warehouse) -> DataFrame:
        return self._scan(warehouse, batch_id="bigint", slot="int")


@dataclass(frozen=True)
class BatchStateTable(_ParquetTable):
    """State carried from one micro-batch to the next, such as open idle episodes.

    Unlike the per-key state of a grouped function, these rows can be unioned with the next batch
    and processed with it in slices. Writes alternate between two partitions, so the previous
    batch's state is still intact when a batch is replayed after a failure.
    """

    def load(self, warehouse: Warehouse, batch_id: int) -> DataFrame:
        """Load the state saved by the batch before `batch_id`; empty for the first batch."""
        if batch_id == 0:
            return self._empty(warehouse)
        previous_id = batch_id - 1
        state = self._saved(warehouse).filter(
            (col("slot") == previous_id % 2) & (col("batch_id") == previous_id)
        )
        if state.isEmpty():
            raise RuntimeError(
                f"{self.name} lacks batch {previous_id}, which its checkpoint has seen"
            )
        return state.filter(col("receipt").isNull()).select(*self.columns)

    def save(self, warehouse: Warehouse, df: DataFrame, batch_id: int) -> None:
        """Save `df` with a sentinel row that distinguishes empty state from missing state."""
        sentinel = create_single_row_df(df.sparkSession, receipt=True)
        state = self._conform(df).unionByName(sentinel, allowMissingColumns=True)
        metadata = {"batch_id": lit(batch_id).cast("bigint"), "slot": lit(batch_id % 2)}
        self._replace_partitions(warehouse, state.withColumns(metadata), "slot")

    def _saved(self, warehouse: Warehouse) -> DataFrame:
        return self._scan(warehouse, receipt="boolean", batch_id="bigint", slot="int")


def _parse_partition_values(values: Iterable[str]) -> list[int]:
    """Parse partition values into sorted integers, skipping the null partition."""
    return sorted(int(value) for value in values if value.lstrip("-").isdecimal())
