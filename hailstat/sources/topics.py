"""Kafka topic readers. Requires Spark's Kafka connector on the classpath."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

# The topics that trackers and cost providers publish to.
TELEMETRY_TOPIC = "telemetry"
COST_TOPIC = "daily-cost"
# Caps the micro-batch size when processing a backlog, unless `maxOffsetsPerTrigger` is set.
BATCH_MESSAGES_PER_CORE = 1_000_000


def stream_topic(
    spark: SparkSession, bootstrap_servers: str, topic: str, **options: str
) -> DataFrame:
    """Stream a topic. A new checkpoint starts at the latest offsets unless `startingOffsets` is set."""
    reader = spark.readStream.format("kafka").option(
        "kafka.bootstrap.servers", bootstrap_servers
    )
    batch_size = BATCH_MESSAGES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = reader.option("maxOffsetsPerTrigger", batch_size)
    return as_messages(reader.load(subscribe=topic, **options))


def read_topic(
    spark: SparkSession, bootstrap_servers: str, topic: str, **options: str
) -> DataFrame:
    """Read all retained messages in a topic, for use with the batch operators."""
    reader = spark.read.format("kafka").option(
        "kafka.bootstrap.servers", bootstrap_servers
    )
    return as_messages(reader.load(subscribe=topic, **options))


def as_messages(kafka_df: DataFrame) -> DataFrame:
    """Map Kafka records to the message schema. The topic should use `LogAppendTime` timestamps."""
    return kafka_df.select(
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("arrived_at"),
        col("value").cast("string").alias("payload"),
    )
