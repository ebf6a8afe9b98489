"""Streaming message sources. A live Kafka cluster and a retained log in Parquet share the same schema."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.execution import repartition_small_input
from millrace.folders import Folder
from millrace.sources.tables import MESSAGE_SCHEMA, table_path

# Maps Spark's Kafka source columns to this project's column names.
_KAFKA_COLUMNS = {
    "topic": "topic",
    "partition": "msg_partition",
    "offset": "msg_offset",
    "key": "msg_key",
    "value": "msg_value",
    "timestamp": "msg_timestamp",
    "timestampType": "msg_timestamp_type",
}

# Sentinel for a partition's earliest offset in Spark's Kafka source.
_EARLIEST = -2
_MAX_PUSHED_PARTITIONS = 256

# Starting offsets (inclusive), keyed by topic and partition.
Offsets = Mapping[tuple[str, int], int]


class MessageSource(Protocol):
    """A streaming source of broker messages.

    ``may_repeat`` is true if the stream can deliver the same topic, partition and offset more than once.
    ``keeps_topics_apart`` is true if one topic can be read without scanning the others.
    """

    may_repeat: bool
    keeps_topics_apart: bool

    def stream(self, topics: Sequence[str] = ()) -> DataFrame:
        """Return a streaming DataFrame of messages from ``topics``, or from all topics if none are given."""


@dataclass(frozen=True)
class KafkaSource:
    """A live Kafka cluster. Requires the ``spark-sql-kafka-0-10`` package.

    ``starting_offsets`` applies to the first start only; restarts resume from the checkpoint. ``max_batch_messages``
    caps the batch size after an outage, and ``max_task_messages`` splits a busy partition across several tasks.
    """

    spark: SparkSession
    servers: str
    starting_offsets: str = "latest"
    max_batch_messages: int = 100_000_000
    max_task_messages: int = 500_000
    extra_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    first_offsets: Offsets | None = field(default=None, repr=False)

    # Spark reads each offset of a Kafka partition once.
    may_repeat = False
    keeps_topics_apart = True

    def skipping_to(self, offsets: Offsets) -> Self:
        """Return a copy that starts at ``offsets``. Unlisted partitions start at their earliest offset."""
        return replace(self, starting_offsets="earliest", first_offsets=offsets)

    def partitions(self, topic: str) -> list[int]:
        """Fetch a topic's partition IDs from the cluster."""
        jvm = self.spark._jvm
        properties = self.spark._jvm.java.util.Properties()
        for name, value in {
            "kafka.bootstrap.servers": self.servers,
            **self.extra_options,
        }.items():
            if name.startswith("kafka."):
                properties.setProperty(name.removeprefix("kafka."), value)
        deserializer = jvm.org.apache.kafka.common.serialization.ByteArrayDeserializer()
        consumer = jvm.org.apache.kafka.clients.consumer.KafkaConsumer(
            properties, deserializer, deserializer
        )
        try:
            return [
                partition_info.partition()
                for partition_info in consumer.partitionsFor(topic)
            ]
        finally:
            consumer.close()

    def _start(self, topics: Sequence[str]) -> str:
        if self.first_offsets is None:
            return self.starting_offsets
        # Spark requires explicit starting offsets to cover every partition.
        offsets = {
            topic: {
                partition: self.first_offsets.get((topic, partition), _EARLIEST)
                for partition in self.partitions(topic)
            }
            for topic in topics
        }
        return json.dumps(offsets) if any(offsets.values()) else self.starting_offsets

    def options(self, topics: Sequence[str]) -> dict[str, str]:
        """Build Spark's Kafka source options for ``topics``, or for all topics if none are given."""
        subscription = (
            {"subscribe": ",".join(topics)} if topics else {"subscribePattern": ".*"}
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            **subscription,
            "startingOffsets": self._start(topics),
            "maxOffsetsPerTrigger": str(self.max_batch_messages),
            "maxRecordsPerPartition": str(self.max_task_messages),
            **self.extra_options,
        }

    def stream(self, topics: Sequence[str] = ()) -> DataFrame:
        return from_kafka_rows(
            self.spark.readStream.format("kafka").options(**self.options(topics)).load()
        )


@dataclass(frozen=True)
class LogSource:
    """A retained log in Parquet: one file, or a folder that may still receive files."""

    log: Folder
    max_batch_bytes: int = 64 * 2**30
    may_repeat: bool = True
    first_offsets: Offsets = field(default_factory=dict, repr=False)

    keeps_topics_apart = False

    def skipping_to(self, offsets: Offsets) -> Self:
        """Return a copy that uses predicate pushdown to skip messages below ``offsets``.

        The filter covers at most ``_MAX_PUSHED_PARTITIONS`` partitions, choosing those with the highest offsets.
        The caller must filter the rest.
        """
        pushed_partitions = sorted(offsets, key=offsets.get)[-_MAX_PUSHED_PARTITIONS:]
        return replace(
            self,
            first_offsets={
                partition: offsets[partition] for partition in pushed_partitions
            },
        )

    def stream(self, topics: Sequence[str] = ()) -> DataFrame:
        spark, path = self.log.spark, self.log.path
        reader = spark.readStream.schema(MESSAGE_SCHEMA).option(
            "maxBytesPerTrigger", self.max_batch_bytes
        )
        if self.log.is_file():
            num_splits = (
                spark.read.schema(MESSAGE_SCHEMA).parquet(path).rdd.getNumPartitions()
            )
            # The file stream source requires a folder or a glob, so match the single file with a glob.
            messages_df = repartition_small_input(
                reader.parquet(f"{path[:-1]}[{path[-1]}]"), num_splits
            )
        else:
            messages_df = reader.parquet(path)
        if self.first_offsets:
            messages_df = messages_df.filter(
                _build_offset_filter(list(self.first_offsets.items()))
            )
        return (
            messages_df.filter(F.col("topic").isin(*topics)) if topics else messages_df
        )


def _build_offset_filter(offsets: list[tuple[tuple[str, int], int]]) -> Column:
    """Build a predicate that excludes messages below their partition's starting offset.

    It uses only simple comparisons, so it can be evaluated against Parquet statistics.
    """
    if len(offsets) > 1:
        return _build_offset_filter(offsets[0::2]) & _build_offset_filter(offsets[1::2])
    (topic, partition), offset = offsets[0]
    return (
        (F.col("topic") != topic)
        | (F.col("msg_partition") != partition)
        | (F.col("msg_offset") >= offset)
    )


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Rename Spark's Kafka source columns to the names that all jobs expect."""
    return kafka_df.select(
        [
            F.col(source_col).alias(target_col)
            for source_col, target_col in _KAFKA_COLUMNS.items()
        ]
    )


def retained_log(spark: SparkSession, data_dir: str) -> LogSource:
    """Return a streaming source for the broker messages in ``data_dir``."""
    return LogSource(Folder(spark, table_path(data_dir, "broker_messages")))
