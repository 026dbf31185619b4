"""The tick message topic, backed by Kafka or a Parquet folder.

Both implementations read and write rows of `schemas.TICK_MESSAGES_SCHEMA`.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow import schemas
from tickflow.session import configure_session
from tickflow.settings import StreamSettings
from tickflow.sources.tables import read_parquet, stream_parquet

_KAFKA_SCHEME = "kafka://"
_PARTITION_BITS = 16
_RECORDS_PER_CORE = 500_000


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet folder, with new messages appended as new files."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return read_parquet(spark, self.path, schemas.TICK_MESSAGES_SCHEMA)

    def stream(self, spark: SparkSession, settings: StreamSettings) -> DataFrame:
        return stream_parquet(spark, self.path, schemas.TICK_MESSAGES_SCHEMA, settings)

    def publish(self, messages: DataFrame) -> None:
        messages.write.mode("append").parquet(self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, read from the earliest offset. Requires Spark's Kafka connector."""

    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)

    @property
    def read_options(self) -> dict[str, str]:
        source_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
        }
        return source_options | {"startingOffsets": "earliest"} | self.options

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            configure_session(spark).read.load(format="kafka", **self.read_options)
        )

    def stream_options(
        self, spark: SparkSession, settings: StreamSettings
    ) -> dict[str, str]:
        max_offsets = (
            settings.intake_records
            or _RECORDS_PER_CORE * spark.sparkContext.defaultParallelism
        )
        return {"maxOffsetsPerTrigger": str(max_offsets)} | self.read_options

    def stream(self, spark: SparkSession, settings: StreamSettings) -> DataFrame:
        reader = configure_session(spark).readStream.format("kafka")
        return from_kafka_records(
            reader.options(**self.stream_options(spark, settings)).load()
        )

    def publish(self, messages: DataFrame) -> None:
        writer = (
            to_kafka_records(messages)
            .write.format("kafka")
            .options(topic=self.name, **self.options)
        )
        writer.option("kafka.bootstrap.servers", self.servers).save()


def open_topic(uri: str) -> FolderTopic | KafkaTopic:
    """The topic at `kafka://host:port[,host:port]/name[?option=value]`, or at a folder's path."""
    if not uri.startswith(_KAFKA_SCHEME):
        return FolderTopic(uri)
    parts = urlsplit(uri)
    servers = parts.netloc
    name = parts.path.strip("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://host:port/topic, got {uri}")
    return KafkaTopic(servers, name, dict(parse_qsl(parts.query)))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, with a unique id that increases within each partition."""
    return records.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias("msg_id"),
        F.col("timestamp").alias("arrived_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records. Kafka assigns their offsets and timestamps."""
    return messages.select(
        F.col("msg_key").alias("key"), F.col("payload").alias("value")
    )
