"""Out-of-order message handling for order-dependent streaming jobs.

A job's state is finalized up to a watermark that tracks the slowest topic partition. Each batch
reprocesses everything from the watermark onward and writes the difference from its previous
results, so the output always matches a single pass over all messages received so far.

A message can still arrive behind the watermark, from a new or long-idle partition or from a
backfill. Its vehicle is then *rewound*: recomputed from scratch by replaying the job's journal.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, unix_micros

from hailstat import runlog
from hailstat.functions.clock import HOUR, MICROS, MINUTE
from hailstat.functions.numbers import ColumnOrName
from hailstat.hourly import HourlyTable, Ledger
from hailstat.operators.skew import lookup_join
from hailstat.session import alongside, cached, checkpointed, create_literal_df
from hailstat.warehouse import BatchStateTable, Warehouse

# An idle partition that lags by more than this many seconds no longer holds back the watermark.
MAX_PARTITION_LAG = 5 * MINUTE
_MIN_WATERMARK = -(2**63)
_PARTITION_WATERMARK_COLUMNS = {
    "partition_id": "bigint",
    "heard_micros": "bigint",
    "mark_micros": "bigint",
}


@dataclass(frozen=True)
class WatermarkRange:
    """A batch's watermarks: rows from `since` on are processed; those before `until` are final."""

    warehouse: Warehouse
    journal: HourlyTable
    batch: DataFrame
    batch_id: int
    since: int
    until: int
    rewound: DataFrame | None

    def messages(self) -> DataFrame:
        """Return the batch, earlier unfinalized messages, and the history of rewound vehicles."""
        previous = self._open_rows(self.journal, lit(False))
        return self.batch if previous is None else self.batch.unionByName(previous)

    def all_vehicles(self) -> DataFrame:
        """Like `messages`, but for feed-level results: replay all vehicles if any is rewound."""
        previous = self._open_rows(self.journal, lit(True))
        return self.batch if previous is None else self.batch.unionByName(previous)

    def resumed(self, state_table: BatchStateTable) -> DataFrame:
        """Load the finalized state, excluding rewound vehicles."""
        saved_state = state_table.load(self.warehouse, self.batch_id)
        if self.rewound is None:
            return saved_state
        return saved_state.join(self.rewound, "vehicle_id", "left_anti")

    def settles(self, time_col: ColumnOrName) -> Column:
        """Return a predicate matching the times that this batch's saved state must cover."""
        return (unix_micros(time_col) < self.until).eqNullSafe(True)

    def book(
        self, table: Ledger, results: DataFrame, of_feed: Column | None = None
    ) -> DataFrame:
        """Replace the stored results for this range with `results` and return the new ones.

        `of_feed` is a predicate matching the feed-level results computed from `all_vehicles`.
        """
        previous_results = self._open_rows(
            table, lit(False) if of_feed is None else of_feed
        )
        return table.revise(self.warehouse, results, previous_results, self.batch_id)

    def _open_rows(
        self, table: HourlyTable, include_on_rewind: Column
    ) -> DataFrame | None:
        if self.batch_id == 0:
            return None
        is_pending = isnull(table.time) | (unix_micros(table.time) >= self.since)
        if self.rewound is None:
            first_hour = self.since // (HOUR * MICROS)
            hours = [
                hour for hour in table.partitions(self.warehouse) if hour >= first_hour
            ]
            return table.read(self.warehouse, hours, before=self.batch_id).filter(
                is_pending
            )
        stored = table.read(self.warehouse, before=self.batch_id)
        flagged = lookup_join(stored, self.rewound, ["vehicle_id"], table.time, "left")
        return flagged.filter(is_pending | col("rewound") | include_on_rewind).drop(
            "rewound"
        )


@contextmanager
def unsettled_stretch(
    warehouse: Warehouse,
    journal: HourlyTable,
    batch: DataFrame,
    batch_id: int,
    patience: float = 0,
) -> Iterator[WatermarkRange]:
    """Yield the watermark range for `batch` while writing its rows to `journal` concurrently.

    Rows are ordered by the journal's time column, which may lag arrival by up to `patience` seconds.
    """
    watermark_table = BatchStateTable(
        f"{journal.name}_clocks", _PARTITION_WATERMARK_COLUMNS
    )
    with cached(batch):
        # Both collected lists hold just one row per topic partition.
        saved_watermarks = watermark_table.load(warehouse, batch_id).collect()
        max_arrival = F.max(unix_micros("arrived_at"))
        min_time = F.min(unix_micros(journal.time))
        batch_stats = batch.groupBy("partition_id").agg(max_arrival, min_time).collect()

        latest_arrivals = {}
        for partition, micros, _ in saved_watermarks + batch_stats:
            latest_arrivals[partition] = max(
                latest_arrivals.get(partition, _MIN_WATERMARK), micros or _MIN_WATERMARK
            )
        since = max(
            (row.mark_micros for row in saved_watermarks), default=_MIN_WATERMARK
        )
        min_active_time = _min_active_partition_time(
            latest_arrivals, delivering={row.partition_id for row in batch_stats}
        )
        until = max(since, min_active_time - round(patience * MICROS))

        rewound = None
        if any(
            earliest is not None and earliest < since for *_, earliest in batch_stats
        ):
            late_vehicles = batch.filter(unix_micros(journal.time) < since).select(
                "vehicle_id"
            )
            rewound = checkpointed(
                late_vehicles.distinct().withColumn("rewound", lit(True))
            )
            runlog.record(
                journal.name, "vehicles rewound", logging.WARNING, count=rewound.count()
            )

        spark = warehouse.spark
        watermarks = create_literal_df(
            spark,
            _PARTITION_WATERMARK_COLUMNS,
            [(*entry, until) for entry in latest_arrivals.items()],
        )
        with (
            journal.writing(warehouse, batch, batch_id),
            alongside(
                spark, watermark_table.save, warehouse, watermarks.coalesce(1), batch_id
            ),
        ):
            yield WatermarkRange(
                warehouse, journal, batch, batch_id, since, until, rewound
            )


def _min_active_partition_time(
    latest_arrivals: dict[int, int], delivering: set[int]
) -> int:
    """Return the minimum of the partitions' latest arrival times, ignoring long-idle partitions."""
    idle_cutoff = (
        max(latest_arrivals.values(), default=_MIN_WATERMARK)
        - MAX_PARTITION_LAG * MICROS
    )
    active_times = (
        micros
        for partition, micros in latest_arrivals.items()
        if partition in delivering or micros >= idle_cutoff
    )
    return min(active_times, default=_MIN_WATERMARK)
