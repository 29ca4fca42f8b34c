"""Warehouse tables partitioned by hour, so that performance doesn't degrade as history grows.

Micro-batches are append-only and read only the partitions they affect. Dashboards read the latest
partitions first, and partitions that accumulate many batches are compacted.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    lit,
    unix_micros,
)

from hailstat.functions.clock import HOUR, epoch_seconds
from hailstat.operators.skew import fits_broadcast
from hailstat.schemas import Columns
from hailstat.session import cached
from hailstat.warehouse import BULK_LOAD, AppendTable, Warehouse

# Sentinel partition for rows with a null time. Partition values are hours since the Unix epoch.
NO_HOUR = 2**63 - 1
MAX_LISTED_HOURS = 10_000
_BATCHES_PER_BLOCK = 100

Hours = Iterable[int] | None


@dataclass(frozen=True, kw_only=True)
class HourlyTable(AppendTable):
    """An `AppendTable` partitioned by the hour of its `time` column (timestamp or epoch seconds).

    If batches store partial results, `merge` combines them on read. A `tracked` table also keeps a
    change log of the time values each batch wrote, for incremental publishing.
    """

    time: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    tracked: bool = False
    partition_by: tuple[str, ...] = ("hour",)

    def read(
        self, warehouse: Warehouse, hours: Hours = None, before: int | None = None
    ) -> DataFrame:
        """Read the given hours (default: all), optionally limited to batch ids below `before`."""
        df = self.batches(warehouse, hours)
        return self._merged(
            df if before is None else df.filter(col("batch_id") < before)
        )

    def hours_of(self, df: DataFrame) -> Hours:
        """Return the distinct hours in `df`, or None (all) if corrupt timestamps yield too many."""
        hour_rows = df.select(self._hour()).distinct().take(MAX_LISTED_HOURS + 1)
        return (
            [hour for (hour,) in hour_rows]
            if len(hour_rows) <= MAX_LISTED_HOURS
            else None
        )

    def around(self, warehouse: Warehouse, df: DataFrame, batch_id: int) -> DataFrame:
        """Return unmerged rows from earlier batches in the same hour partitions as `df`.

        If the distinct time values in `df` are small enough to broadcast, filter to those times.
        """
        if batch_id == 0:
            return self._empty(warehouse)
        existing = self.batches(warehouse, self.hours_of(df)).filter(
            col("batch_id") < batch_id
        )
        time_keys = df.select(col(self.time).alias("wanted_time")).distinct()
        if fits_broadcast(time_keys):
            join_condition = col(self.time).eqNullSafe(col("wanted_time"))
            existing = existing.join(broadcast(time_keys), join_condition, "left_semi")
        return existing.select(*self.columns)

    def newest_micros(self, warehouse: Warehouse) -> int | None:
        """Return the maximum timestamp across all batches, in epoch microseconds."""
        hours = [hour for hour in self.partitions(warehouse) if hour != NO_HOUR]
        return (
            self.batches(warehouse, hours[-1:])
            .agg(F.max(unix_micros(self.time)))
            .first()[0]
        )

    def write_batch(
        self, warehouse: Warehouse, df: DataFrame, batch_id: int = BULK_LOAD
    ) -> None:
        """Write a batch idempotently, overwriting any output from a previous attempt."""
        if not self.tracked:
            super().write_batch(warehouse, df, batch_id)
            return
        with cached(df):
            super().write_batch(warehouse, df, batch_id)
            block = lit(batch_id // _BATCHES_PER_BLOCK).alias("block")
            self._changes.write_batch(warehouse, df.select(self.time, block), batch_id)

    def changes_after(self, warehouse: Warehouse, batch_id: int) -> DataFrame:
        """Return a `tracked` table's change log entries (time and batch id) after `batch_id`."""
        min_block = batch_id // _BATCHES_PER_BLOCK
        blocks = [
            block for block in self._changes.partitions(warehouse) if block >= min_block
        ]
        changes = self._changes.batches(warehouse, blocks).filter(
            col("batch_id") > batch_id
        )
        return changes.select(self.time, "batch_id")

    @property
    def _changes(self) -> AppendTable:
        columns = {self.time: self.columns[self.time], "block": "bigint"}
        return AppendTable(f"changes/{self.name}", columns, ("block",))

    @property
    def _bookkeeping(self) -> Columns:
        return {"hour": "bigint", "batch_id": "bigint"}

    def _merged(self, df: DataFrame) -> DataFrame:
        partial_results = df.select(*self.columns)
        return partial_results if self.merge is None else self.merge(partial_results)

    def _conform(self, df: DataFrame, *extra_cols: Column) -> DataFrame:
        casts = (col(name).cast(dtype) for name, dtype in self.columns.items())
        return df.select(*casts, *extra_cols, self._hour().alias("hour"))

    def _hour(self) -> Column:
        is_timestamp = self.columns[self.time] == "timestamp"
        seconds = epoch_seconds(self.time) if is_timestamp else col(self.time)
        return coalesce(floor(seconds / HOUR), lit(NO_HOUR))


@dataclass(frozen=True, kw_only=True)
class Ledger(HourlyTable):
    """An `HourlyTable` in which later batches can retract rows by writing negative counts."""

    def revise(
        self,
        warehouse: Warehouse,
        current: DataFrame,
        previous: DataFrame | None,
        batch_id: int,
    ) -> DataFrame:
        """Write the delta from `previous` to `current`, and return the inserted rows."""
        entries = current.select(*self.columns, lit(1).alias("copies"))
        if previous is not None:
            combined = entries.union(previous.select(*self.columns, lit(-1)))
            entries = self._balance(combined).filter("copies != 0")
        self.write_batch(warehouse, entries, batch_id)
        return self._spelled_out(entries)

    @property
    def _bookkeeping(self) -> Columns:
        return {"copies": "int", **super()._bookkeeping}

    def _merged(self, df: DataFrame) -> DataFrame:
        return self._spelled_out(self._balance(df))

    def _conform(self, df: DataFrame, *extra_cols: Column) -> DataFrame:
        copies = col("copies") if "copies" in df.columns else lit(1)
        return super()._conform(df, copies.cast("int").alias("copies"), *extra_cols)

    def _balance(self, entries: DataFrame) -> DataFrame:
        return entries.groupBy(*self.columns).agg(
            F.sum("copies").cast("int").alias("copies")
        )

    def _spelled_out(self, entries: DataFrame) -> DataFrame:
        exploded_copies = explode(array_repeat(lit(0), col("copies")))
        return entries.select(*self.columns, exploded_copies).select(*self.columns)
