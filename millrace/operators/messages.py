"""Decode, parse and classify broker messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import nodes
from millrace.functions.layouts import NODE, Layout, parse_by_level
from millrace.functions.text import utf8_text
from millrace.functions.times import utc_date, valid_time
from millrace.operators.json_columns import parse_json_column

MESSAGE_KEY = ("topic", "msg_partition", "msg_offset")
LOG_ORDER = ("msg_timestamp", "msg_partition", "msg_offset")

# A sender with nothing to report sends a heartbeat containing only this member and value.
HEARTBEAT_MEMBER, HEARTBEAT_VALUE = "rssi", -64


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Return one row per message with its ``deliveries`` count. Duplicates are pre-aggregated before the shuffle."""
    non_key_cols = [name for name in messages.columns if name not in MESSAGE_KEY]
    return messages.groupBy(*reversed(MESSAGE_KEY), *non_key_cols).agg(
        F.count("*").alias("deliveries")
    )


def decode(messages: DataFrame) -> DataFrame:
    """Decode the message key and value as UTF-8 into ``sender`` and ``message_text``."""
    return messages.withColumns(
        {
            "sender": utf8_text(F.col("msg_key")),
            "message_text": utf8_text(F.col("msg_value")),
        }
    )


def parse_messages(
    messages: DataFrame, *, exact_numbers: bool = False, **members: Layout
) -> DataFrame:
    """Decode messages, and add ``is_object`` and a column for each top-level member that is given a layout."""
    parsed_df = parse_json_column(
        decode(messages), "message_text", "_json", members, exact_numbers=exact_numbers
    )
    return parsed_df.selectExpr(
        "* EXCEPT (_json)", "_json.*", "_json IS NOT NULL AS is_object"
    )


def has_member(name: str) -> Column:
    """Check whether a parsed message's member is present and not JSON null, even if it didn't match its layout."""
    return (
        F.col(name).isNotNull()
        | parse_by_level(F.col("odd_json"), {name: NODE})[name].isNotNull()
    )


def is_heartbeat(data_members: Column) -> Column:
    """Check whether data parsed as ``MEMBERS`` is a heartbeat. Never returns null."""
    value = nodes.as_double(data_members[nodes.name_node(HEARTBEAT_MEMBER)])
    return F.size(data_members).eqNullSafe(1) & value.eqNullSafe(HEARTBEAT_VALUE)


def is_heartbeat_node(data: Column) -> Column:
    """Check whether data parsed as a ``NODE`` is a heartbeat. Never returns null."""
    is_candidate = nodes.starts_with_key(data, HEARTBEAT_MEMBER)
    return F.when(is_candidate, nodes.let(nodes.members(data), is_heartbeat)).otherwise(
        False
    )


def parse_error_reason() -> Column:
    """Label parsed messages as ``null_value`` or ``bad_json`` in a CASE expression that callers can extend."""
    return F.when(F.col("message_text").isNull(), "null_value").when(
        ~F.col("is_json"), "bad_json"
    )


def documents(
    controller_messages: DataFrame, *, exact_numbers: bool = False
) -> DataFrame:
    """Return non-heartbeat messages that have ``data``, parsed as a node."""
    data = F.col("data")
    parsed_df = parse_messages(
        controller_messages, data=NODE, exact_numbers=exact_numbers
    )
    return parsed_df.filter(data.isNotNull() & ~is_heartbeat_node(data))


def describe_messages(messages: DataFrame, hub_topics: Sequence[str]) -> DataFrame:
    """Return distinct messages with their layout and top-level members as flat columns."""
    members = dict.fromkeys(["data", "receivedtime", "tag", "body", "status"], NODE)
    data = F.col("data")
    receivedtime = F.col("receivedtime")
    layout = (
        parse_error_reason()
        .when(is_heartbeat_node(data), "heartbeat")
        .when(data.isNotNull(), "data")
        .when(
            F.col("topic").isin(*hub_topics) & F.coalesce("body", "status").isNotNull(),
            "response",
        )
        .otherwise("other")
    )
    classified_df = parse_messages(messages, exact_numbers=True, **members).select(
        *MESSAGE_KEY,
        "sender",
        utc_date(F.col("msg_timestamp")).alias("msg_day"),
        layout.alias("layout"),
        F.when(data.isNotNull(), nodes.as_json(data)).alias("data_json"),
        nodes.as_text(receivedtime).alias("receivedtime"),
        valid_time(nodes.content(receivedtime)).alias("received_at"),
        nodes.as_text(F.col("tag")).alias("tag"),
    )
    return classified_df.distinct()
