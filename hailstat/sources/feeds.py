"""Configurable streaming sources for telemetry, cost messages and cost files."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from hailstat.sources.dataset import stream_table
from hailstat.sources.topics import COST_TOPIC, TELEMETRY_TOPIC, stream_topic


class MissingFeedError(ValueError):
    """Raised when a job requires a feed that has no configured source."""


@dataclass(frozen=True)
class Feeds:
    """Input streams from Kafka and a drop folder if configured, falling back to dataset tables.

    Drop folder files are read from `collected_in`, the warehouse they were ingested into.
    """

    spark: SparkSession
    data_dir: str | None = None
    kafka_servers: str | None = None
    collected_in: str | None = None
    kafka_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    files_per_batch: int | None = None

    def telemetry(self) -> DataFrame:
        """Return the stream of telemetry messages."""
        return self._messages(TELEMETRY_TOPIC, "telemetry_messages")

    def costs(self) -> DataFrame:
        """Return the stream of cost messages."""
        return self._messages(COST_TOPIC, "cost_messages")

    def deliveries(self) -> DataFrame:
        """Return the stream of cost files."""
        if self.collected_in is None:
            return self._recorded("cost_drops", instead_of="a drop folder")
        return stream_table(
            self.spark, self.collected_in, "cost_drops", self.files_per_batch
        )

    def _messages(self, topic: str, table: str) -> DataFrame:
        if self.kafka_servers is None:
            return self._recorded(table, instead_of="Kafka servers")
        return stream_topic(self.spark, self.kafka_servers, topic, **self.kafka_options)

    def _recorded(self, table: str, instead_of: str) -> DataFrame:
        if self.data_dir is None:
            raise MissingFeedError(f"name {instead_of}, or a dataset that has {table}")
        return stream_table(self.spark, self.data_dir, table, self.files_per_batch)
