"""Quarantine (dead-letter) tables for records that could not be ingested."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.folders import Folder
from millrace.functions.nodes import exceeds_reader_limits
from millrace.functions.text import utf8_text
from millrace.operators.messages import MESSAGE_KEY, decode
from millrace.sinks.tables import AppendTable
from millrace.sources.tables import MESSAGE_SCHEMA


def _marked(rejected_df: DataFrame) -> DataFrame:
    exceeds_limits = (F.col("reason") == "bad_json") & exceeds_reader_limits(
        utf8_text(F.col("msg_value"))
    )
    return rejected_df.withColumn("beyond_reader_limits", exceeds_limits)


class Quarantine:
    """Storage for rejected messages (as raw bytes) and malformed spool lines, each with a ``reason``.

    Recovered messages are recorded as released; nothing is deleted. ``beyond_reader_limits`` flags ``bad_json``
    messages that may be valid JSON but exceed Spark's limits on nesting depth, field name length or string length.
    """

    def __init__(self, folder: Folder) -> None:
        self.rejected = AppendTable(
            folder / "quarantine.parquet",
            f"{MESSAGE_SCHEMA}, reason string, beyond_reader_limits boolean",
        )
        self.released = AppendTable(
            folder / "quarantine_releases.parquet",
            "topic string, msg_partition int, msg_offset bigint, repair string",
        )
        self.unsound_lines = AppendTable(
            folder / "unsound_lines.parquet",
            "line_no bigint, envelope string, reason string",
        )

    def add_batch(self, rejected_df: DataFrame, batch_name: str) -> None:
        """Append a batch's rejected messages, if any. Most live batches have none, so skipping avoids empty files."""
        if not rejected_df.isEmpty():
            self.rejected.append(_marked(rejected_df), batch_name)

    def add_missing(self, rejected_df: DataFrame) -> None:
        """Append the rejected messages that are not already quarantined."""
        self.rejected.append_missing(_marked(rejected_df), MESSAGE_KEY)

    def held(self) -> DataFrame:
        """Return the rejected messages that have not been released."""
        return self.rejected.read().join(
            self.released.read(), list(MESSAGE_KEY), "left_anti"
        )

    def held_as_text(self) -> DataFrame:
        """Return unreleased messages in human-readable form, with the full decoded text in ``value``."""
        return decode(self.held()).selectExpr(
            *MESSAGE_KEY, "message_text AS value", "reason"
        )
