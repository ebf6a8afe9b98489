"""Message-level jobs: parsing, quarantine and data quality audits."""

from pyspark.sql import DataFrame, SparkSession

from millrace.folders import get_workspace
from millrace.operators.audits import (
    find_misclassified_heartbeats,
    find_rejected_messages,
    summarise_sender_quality,
)
from millrace.operators.messages import MESSAGE_KEY, describe_messages
from millrace.routes import CONTROLLER_TOPIC, HUB_ROUTE, HUB_TOPIC, STANDARD_ROUTES
from millrace.sinks.quarantine import Quarantine
from millrace.sinks.tables import AppendTable
from millrace.sources.tables import read_messages


def parsed_message_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode and classify all messages and persist them beyond log retention, partitioned by topic and day."""
    parsed_df = describe_messages(read_messages(spark, data_dir), [HUB_TOPIC])
    schema = ", ".join(f"{name} {data_type}" for name, data_type in parsed_df.dtypes)
    table = AppendTable(
        get_workspace(spark, out_dir) / "parsed_messages",
        schema,
        partition_by=["topic", "msg_day"],
        spread_by="hash(msg_partition, shiftright(msg_offset, 12))",
    )
    table.append_missing(parsed_df, MESSAGE_KEY)
    # Empty partition values are read back as null. Topics are never null, so restore the empty string.
    return table.read().fillna({"topic": ""})


def quarantine_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine every message in the log that ingestion rejects, with its raw bytes and rejection reason."""
    messages_df = read_messages(spark, data_dir, HUB_TOPIC, CONTROLLER_TOPIC)
    quarantine = Quarantine(get_workspace(spark, out_dir))
    quarantine.add_missing(find_rejected_messages(messages_df, STANDARD_ROUTES))
    return quarantine.held_as_text()


def sender_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise message outcomes per sender and day to identify hubs and controllers with many rejections."""
    return summarise_sender_quality(
        read_messages(spark, data_dir, HUB_TOPIC, CONTROLLER_TOPIC), STANDARD_ROUTES
    )


def heartbeat_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find data messages that the legacy loader drops because their data length matches a heartbeat's."""
    return find_misclassified_heartbeats(
        read_messages(spark, data_dir, HUB_TOPIC, CONTROLLER_TOPIC), STANDARD_ROUTES
    )
