"""Read-only audits of expected and actual ingestion results across routes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import nodes
from millrace.functions.layouts import ANY_OBJECT, MEMBERS, NODE
from millrace.functions.stored_form import has_heartbeat_length, stored_form
from millrace.functions.times import utc_date
from millrace.operators.devices import HUB_IP_MEMBER
from millrace.operators.json_columns import with_columns_no_pushdown
from millrace.operators.messages import (
    MESSAGE_KEY,
    has_member,
    is_heartbeat,
    parse_messages,
)
from millrace.operators.shapes import (
    ACCEPTED,
    HEARTBEAT,
    is_rejected,
    rejection_reason,
    verdict_counts,
)
from millrace.routes import DEVICE_MAP, Route, get_topics


def _is_device_map_topic(routes: Sequence[Route]) -> Column:
    return F.col("topic").isin(get_topics(routes, DEVICE_MAP))


def row_count(data_members: Column, routes: Sequence[Route]) -> Column:
    """Return the number of rows that ingestion would write for each parsed message."""
    device_count = F.zeroifnull(
        F.array_size(
            F.array_remove(F.map_keys(data_members), nodes.name_node(HUB_IP_MEMBER))
        )
    )
    count = F.when(is_heartbeat(data_members), 0).when(
        _is_device_map_topic(routes), device_count
    )
    return count.otherwise(has_member("data").cast("int")).cast("long")


def find_rejected_messages(messages: DataFrame, routes: Sequence[Route]) -> DataFrame:
    """Return the distinct messages that can't be stored, with their original columns and a rejection ``reason``."""
    missing_data = parse_messages(messages, data=ANY_OBJECT).filter("data IS NULL")
    classified = with_columns_no_pushdown(
        missing_data, reason=rejection_reason(_is_device_map_topic(routes))
    )
    return (
        classified.filter("reason IS NOT NULL")
        .select(*messages.columns, "reason")
        .distinct()
    )


def find_misclassified_heartbeats(
    messages: DataFrame, routes: Sequence[Route]
) -> DataFrame:
    """Return the data messages dropped by the legacy loader's heartbeat length check, with their lost row counts."""
    data, members = F.col("data"), F.col("members")
    dropped = with_columns_no_pushdown(
        parse_messages(messages, data=NODE).filter(has_heartbeat_length(data)),
        members=nodes.members(data),
    )
    return (
        dropped.filter(~is_heartbeat(members))
        .select(
            *MESSAGE_KEY,
            stored_form(data).alias("stored_text"),
            row_count(members, routes).alias("lost_rows")
        )
        .distinct()
    )


def summarise_sender_quality(messages: DataFrame, routes: Sequence[Route]) -> DataFrame:
    """Count messages by verdict for each topic, sender and day. Messages without a key share a null sender."""
    verdict = (
        rejection_reason(_is_device_map_topic(routes))
        .when(is_heartbeat(F.col("data")), HEARTBEAT)
        .otherwise(ACCEPTED)
    )
    day = utc_date(F.col("msg_timestamp")).alias("msg_day")
    classified = (
        parse_messages(messages, data=MEMBERS)
        .select(*MESSAGE_KEY, "sender", day, verdict.alias("verdict"))
        .distinct()
    )
    return classified.groupBy("topic", "sender", "msg_day").agg(
        *verdict_counts(F.col("verdict")),
        (F.count_if(is_rejected()) / F.count("*")).alias("rejected_share")
    )


def count_stored_records(stored: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Count stored and quarantined records per topic partition, for reconciling a loader against its source."""
    combined = stored.select(*MESSAGE_KEY, F.lit(True).alias("is_stored")).unionByName(
        quarantined.select(*MESSAGE_KEY, F.lit(False).alias("is_stored"))
    )
    counts_by_message = combined.groupBy(*MESSAGE_KEY).agg(
        F.count_if("is_stored").alias("stored"),
        F.count_if(~F.col("is_stored")).alias("quarantined"),
    )
    return counts_by_message.groupBy("topic", "msg_partition").agg(
        F.sum("stored").alias("stored_rows"),
        F.count_if(F.col("stored") > 0).alias("stored_messages"),
        F.sum("quarantined").alias("quarantined"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )
