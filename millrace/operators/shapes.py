"""Classify messages and convert them to table rows according to their route's row shape.

A *row format* adds three columns to messages: ``verdict``, ``receivedtime`` and, for accepted messages only,
``entries`` with the ``mac`` and ``value`` of each row to store. A document is one entry with an empty mac.
Row formats don't shuffle and support both streaming and batch DataFrames.
"""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import nodes
from millrace.functions.layouts import MEMBERS, NODE
from millrace.functions.stored_form import has_heartbeat_length, stored_form
from millrace.operators.devices import HUB_IP_MEMBER
from millrace.operators.json_columns import with_columns_no_pushdown
from millrace.operators.messages import (
    MESSAGE_KEY,
    has_member,
    is_heartbeat,
    is_heartbeat_node,
    parse_messages,
    parse_error_reason,
)
from millrace.routes import DEVICE_MAP, Route, get_topics

REJECTION_REASONS = ("null_value", "bad_json", "no_data", "not_object")
HEARTBEAT = "heartbeat"
ACCEPTED = "accepted"

# Maps each report column to the verdict it counts.
VERDICT_COUNTS = {
    **{reason: reason for reason in REJECTION_REASONS},
    "heartbeats": HEARTBEAT,
    "accepted": ACCEPTED,
}

ROW_KEY = (*MESSAGE_KEY, "row_no")
ROW_COLUMNS = (*MESSAGE_KEY, "mac", "value", "receivedtime")
ROW_SCHEMA = "topic string, msg_partition int, msg_offset bigint, row_no int, mac string, value string, receivedtime string"

RowFormat = Callable[[DataFrame, Route], DataFrame]


def rejection_reason(requires_object: Column) -> Column:
    """Return a parsed message's first match in ``REJECTION_REASONS``, as a CASE expression callers can extend."""
    return (
        parse_error_reason()
        .when(~has_member("data"), "no_data")
        .when(requires_object & F.col("data").isNull(), "not_object")
    )


def _build_entry(mac: Column, value: Column) -> Column:
    return F.struct(mac.alias("mac"), value.alias("value"))


def _build_device_entries(
    data_members: Column, serialize: Callable[[Column], Column]
) -> Column:
    devices = F.filter(
        F.map_entries(data_members),
        lambda member: member["key"] != nodes.name_node(HUB_IP_MEMBER),
    )
    return F.transform(
        devices,
        lambda device: _build_entry(
            nodes.content(device["key"]), serialize(device["value"])
        ),
    )


def _with_verdict(
    parsed_df: DataFrame, drop_reason: Column, receivedtime: Column, entries: Column
) -> DataFrame:
    classified_df = with_columns_no_pushdown(
        parsed_df, verdict=drop_reason.otherwise(ACCEPTED), receivedtime=receivedtime
    )
    return with_columns_no_pushdown(
        classified_df, entries=F.when(F.col("verdict") == ACCEPTED, entries)
    )


@cache
def _standard_columns(is_device_map: bool) -> tuple[Column, Column, Column]:
    data = F.col("data")
    if is_device_map:
        heartbeat = is_heartbeat(data)
        entries = _build_device_entries(data, nodes.as_json)
    else:
        heartbeat = is_heartbeat_node(data)
        entries = F.array(_build_entry(F.lit(""), nodes.as_json(data)))
    return (
        rejection_reason(F.lit(is_device_map)).when(heartbeat, HEARTBEAT),
        nodes.as_text(F.col("receivedtime")),
        entries,
    )


def standard_format(messages: DataFrame, route: Route) -> DataFrame:
    """Format messages, preserving the original JSON and dropping only true heartbeats."""
    is_device_map = route.row_shape == DEVICE_MAP
    parsed_df = parse_messages(
        messages,
        data=MEMBERS if is_device_map else NODE,
        receivedtime=NODE,
        exact_numbers=True,
    )
    return _with_verdict(parsed_df, *_standard_columns(is_device_map))


def _stored_member(name: str) -> Column:
    is_missing = F.col(name).isNull() & ~F.array_contains(
        F.json_object_keys("message_text"), name
    )
    return F.when(is_missing, "").otherwise(stored_form(F.col(name)))


@cache
def _legacy_columns(is_device_map: bool) -> tuple[Column, Column, Column]:
    data = F.col("data")
    drop_reason = parse_error_reason().when(~F.col("is_object"), "no_data")
    if is_device_map:
        drop_reason = drop_reason.when(data.isNull(), "no_data").when(
            ~nodes.is_object(data), "not_object"
        )
        entries = _build_device_entries(nodes.members(data), stored_form)
    else:
        entries = F.array(_build_entry(F.lit(""), _stored_member("data")))
    return (
        drop_reason.when(has_heartbeat_length(data), HEARTBEAT),
        _stored_member("receivedtime"),
        entries,
    )


def legacy_format(messages: DataFrame, route: Route) -> DataFrame:
    """Format messages like the legacy loader: values use ``stored_form`` and missing members become empty strings.

    Any message whose data has the same length as a heartbeat's is dropped as a heartbeat.
    """
    return _with_verdict(
        parse_messages(messages, data=NODE, receivedtime=NODE),
        *_legacy_columns(route.row_shape == DEVICE_MAP)
    )


def format_routed_messages(
    messages: DataFrame, routes: Sequence[Route], row_format: RowFormat
) -> DataFrame:
    """Apply ``row_format`` to messages from several routes in one pass. Each shape parses only its own messages."""
    route_by_shape = {route.row_shape: route for route in routes}
    if len(route_by_shape) == 1:
        return row_format(messages, routes[0])
    result_df = messages.withColumns(
        {"original": F.col("msg_value"), "shaped": F.lit(None)}
    )
    for shape, route in route_by_shape.items():
        has_shape = F.col("topic").isin(get_topics(routes, shape))
        classified_df = row_format(
            result_df.withColumn("msg_value", F.when(has_shape, F.col("original"))),
            route,
        )
        formatted = F.when(
            has_shape, F.struct("verdict", "receivedtime", "entries")
        ).otherwise(F.col("shaped"))
        result_df = classified_df.select(
            *messages.columns, "original", formatted.alias("shaped")
        )
    return result_df.withColumn("msg_value", F.col("original")).select(
        *messages.columns, "shaped.*"
    )


def explode_entries(classified_df: DataFrame) -> DataFrame:
    """Explode a row format's output to one row per entry, with ``mac``, ``value`` and its ``row_no`` in the message."""
    exploded_df = classified_df.select(
        "*", F.posexplode("entries").alias("row_no", "entry")
    )
    return exploded_df.selectExpr("* EXCEPT (entries, entry)", "entry.*")


def is_rejected() -> Column:
    """Return whether a message in a row format's output should be quarantined."""
    return F.col("verdict").isin(*REJECTION_REASONS)


def verdict_counts(verdict: Column) -> list[Column]:
    """Build aggregates that count all ``messages`` with a verdict and each verdict in ``VERDICT_COUNTS``."""
    counts = [
        F.count_if(verdict == value).alias(name)
        for name, value in VERDICT_COUNTS.items()
    ]
    return [F.count(verdict).alias("messages"), *counts]


def select_output_columns(classified_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the columns to write from a row format's output. Only rejected messages keep their key and value."""
    raw_cols = [
        F.when(is_rejected(), F.col(name)).alias(name)
        for name in ("msg_key", "msg_value")
    ]
    timestamp_cols = ["msg_timestamp", "msg_timestamp_type"]
    return classified_df.select(
        *MESSAGE_KEY,
        *raw_cols,
        *timestamp_cols,
        "verdict",
        "receivedtime",
        "entries",
        *extra_cols
    )
