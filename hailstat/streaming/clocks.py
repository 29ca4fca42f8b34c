"""Streams of `clock_time` ticks that trigger micro-batches while a feed is idle.

Ticks are ordinary stream input, so a batch that is retried after a failure sees the same time.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit, timestamp_micros

from hailstat.session import create_single_row_df
from hailstat.streaming.runner import create_tick_stream
from hailstat.warehouse import Warehouse


def wall_clock(spark: SparkSession) -> DataFrame:
    """Return a clock stream for live feeds that emits the start time of each micro-batch."""
    return create_tick_stream(spark).select(current_timestamp().alias("clock_time"))


@dataclass(frozen=True)
class ReplayClock:
    """A manually advanced clock for replaying a recorded feed."""

    warehouse: Warehouse

    def readings(self) -> DataFrame:
        """Return a stream of the timestamps written by `set`."""
        reader = self.warehouse.spark.readStream.schema("clock_time timestamp")
        return reader.parquet(f"{self._folder}/*.parquet")

    def set(self, epoch_micros: int) -> None:
        """Set the time seen by the next micro-batch, in epoch microseconds."""
        tick_df = create_single_row_df(
            self.warehouse.spark, clock_time=timestamp_micros(lit(epoch_micros))
        )
        tick_df.write.parquet(self._folder, mode="append")

    @property
    def _folder(self) -> str:
        return self.warehouse.path("replay_clock")
