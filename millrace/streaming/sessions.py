"""Sessionize messages to track when each hub and controller is online."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.folders import Folder
from millrace.functions.layouts import MEMBERS
from millrace.functions.times import MINUTE, micros_between, period_start
from millrace.operators.messages import MESSAGE_KEY, is_heartbeat, parse_messages
from millrace.routes import CONTROLLER_TOPIC, HUB_TOPIC
from millrace.streaming.job import Batch
from millrace.streaming.ledger import DeduplicatingJob
from millrace.streaming.tables import BatchTable, PartitionSpec

_SENDER_KEY = ["topic", "sender"]


def _merge_sessions(spans: DataFrame, *group_cols: Column | str) -> DataFrame:
    merged = spans.groupBy(*_SENDER_KEY, *group_cols).agg(
        F.min("started_at").alias("started_at"),
        F.max("end_us").alias("end_us"),
        F.sum("messages").alias("messages"),
        F.sum("heartbeats").alias("heartbeats"),
    )
    return merged.select(*_SENDER_KEY, "started_at", "end_us", "messages", "heartbeats")


class SenderSessions(DeduplicatingJob):
    """Groups each sender's messages into sessions, split at gaps over ``max_gap``. Any message counts as activity.

    Messages are pre-aggregated into time buckets of length ``max_gap``, so the per-sender window processes only a
    few rows per hour regardless of volume. Each batch writes only its own sessions and reads no history. Sessions
    that extend or bridge stored sessions are merged with them when their daily partition is compacted or read.
    """

    topics = (HUB_TOPIC, CONTROLLER_TOPIC)

    def __init__(self, folder: Folder, max_gap: int = 10 * MINUTE) -> None:
        super().__init__(folder)
        self._max_gap = max_gap
        self.table = BatchTable(
            folder / "sessions",
            "topic string, sender string, started_at timestamp, end_us bigint, messages bigint, heartbeats bigint",
            self._join_up,
            PartitionSpec("sender", "end_us", buckets=1),
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        """Map each message that has a sender to a single-message session for ``add`` to merge."""
        return parse_messages(
            messages.filter("msg_key IS NOT NULL"), data=MEMBERS
        ).select(
            *MESSAGE_KEY,
            "sender",
            F.col("msg_timestamp").alias("started_at"),
            F.unix_micros("msg_timestamp").alias("end_us"),
            F.lit(1).alias("messages"),
            is_heartbeat(F.col("data")).cast("int").alias("heartbeats"),
        )

    def add(self, new_rows: DataFrame, batch: Batch) -> None:
        self.table.add(
            batch.number,
            self._join_up(
                _merge_sessions(
                    new_rows, period_start(F.col("started_at"), self._max_gap)
                )
            ),
        )

    def _join_up(self, spans: DataFrame) -> DataFrame:
        """Merge a sender's spans that overlap or are at most ``max_gap`` apart."""
        sender_window = Window.partitionBy(_SENDER_KEY).orderBy("started_at", "end_us")
        previous_end = F.timestamp_micros(
            F.max("end_us").over(
                sender_window.rowsBetween(Window.unboundedPreceding, -1)
            )
        )
        flagged_spans = spans.withColumn(
            "is_start", micros_between(previous_end, "started_at") > self._max_gap
        )
        return _merge_sessions(
            flagged_spans.withColumn(
                "session_no", F.count_if("is_start").over(sender_window)
            ),
            "session_no",
        )

    def read(self) -> DataFrame:
        """Return all sessions, including open ones."""
        return self.table.read().selectExpr(
            *_SENDER_KEY,
            "started_at",
            "timestamp_micros(end_us) AS ended_at",
            "messages",
            "heartbeats",
            "messages = heartbeats AS only_heartbeats",
        )
