"""Detect messages that a sender published more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.folders import Folder
from millrace.operators.messages import LOG_ORDER
from millrace.streaming.job import Batch
from millrace.streaming.ledger import DeduplicatingJob
from millrace.streaming.tables import BatchTable, PartitionSpec


def _merge_duplicates(contents: DataFrame) -> DataFrame:
    return contents.groupBy("digest", "topic").agg(
        F.min("first").alias("first"),
        F.max("last_sent_at").alias("last_sent_at"),
        F.sum("copies").alias("copies"),
    )


class DistinctContents(DeduplicatingJob):
    """Deduplicates messages by topic, key and value, regardless of the time between duplicates.

    Content is identified by its SHA-256 digest, so payloads are never shuffled or stored. A digest lookup can't be
    pruned by time and would scan the full history in every batch. Instead, each batch appends its own partial
    counts, which are merged per topic and digest during compaction or on read.
    """

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self._tallies = BatchTable(
            folder / "contents",
            "topic string, digest binary, first struct<msg_timestamp: timestamp, msg_partition: int, "
            "msg_offset: bigint>, last_sent_at timestamp, copies bigint",
            _merge_duplicates,
            PartitionSpec("digest", "unix_micros(last_sent_at)"),
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        """Compute a digest of the key and value for each message with a non-null value."""
        # Length-prefix the key so that null keys, empty keys and different key/value splits all hash differently.
        hash_input = F.expr(
            "concat(binary(nvl(length(msg_key), -1) || ':'), nvl(msg_key, X''), msg_value)"
        )
        digest = F.unhex(F.sha2(hash_input, 256)).alias("digest")
        return messages.filter("msg_value IS NOT NULL").select(
            "topic", *LOG_ORDER, digest
        )

    def add(self, new_rows: DataFrame, batch: Batch) -> None:
        initial_aggregates = {
            "first": F.struct(*LOG_ORDER),
            "last_sent_at": F.col("msg_timestamp"),
            "copies": F.lit(1),
        }
        self._tallies.add(
            batch.number, _merge_duplicates(new_rows.withColumns(initial_aggregates))
        )

    def read(self) -> DataFrame:
        """Return the first occurrence and message count for each distinct topic, key and value."""
        return self._tallies.read().selectExpr(
            "topic",
            "first.msg_partition",
            "first.msg_offset",
            "first.msg_timestamp AS first_sent_at",
            "last_sent_at",
            "copies",
        )
