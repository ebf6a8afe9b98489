"""Parse and validate hub responses: messages with a ``status`` and a ``body.packets`` array instead of data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import nodes, sensors
from millrace.functions.layouts import NODE
from millrace.functions.times import valid_time
from millrace.operators.devices import sensor_columns, sensor_layout
from millrace.operators.json_columns import with_columns_no_pushdown
from millrace.operators.messages import MESSAGE_KEY, has_member, parse_messages

# The status code of a successful response.
STATUS_OK = "0000"


def _parse_responses(hub_messages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each response's ``status`` and the ``body`` fields needed for the sensor ``columns``. Keeps redeliveries."""
    text = F.col("msg_value").cast("string")
    # Prefilter, as most messages are not responses. A response has one of these keys, literal or Unicode-escaped.
    candidates_df = hub_messages.filter(
        text.contains("body") | text.contains("status") | text.contains("\\u")
    )
    packet_layout = {"data": sensor_layout(columns), "tag": NODE, "received.time": NODE}
    parsed_df = parse_messages(
        candidates_df,
        data=NODE,
        body={"counts": NODE, "packets": [{"packet": packet_layout}]},
        status={"code": NODE, "message": NODE},
        exact_numbers=True,
    )
    return parsed_df.filter(
        F.col("data").isNull() & (has_member("body") | has_member("status"))
    )


def packets(hub_messages: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate responses and return one row per packet, with its ``tag`` and the requested sensor columns."""
    responses_df = _parse_responses(hub_messages, columns).select(
        *MESSAGE_KEY, "msg_timestamp", "status", "body.packets.packet"
    )
    exploded_df = responses_df.dropDuplicates(list(reversed(MESSAGE_KEY))).selectExpr(
        "* EXCEPT (packet)", "posexplode(packet) AS (packet_index, packet)"
    )
    typed_cols = {
        **sensor_columns(F.col("packet.data"), columns),
        "tag": nodes.as_text(F.col("packet.tag")),
    }
    return with_columns_no_pushdown(
        exploded_df.filter("packet.data IS NOT NULL"), **typed_cols
    )


def parse_packets(hub_messages: DataFrame) -> DataFrame:
    """Return one row per packet with all of its typed fields and the response status."""
    received_time = F.col("packet.`received.time`")
    columns = ("mac", "msgid", "rssi", "payload", "reading_time")
    return packets(hub_messages, *columns).select(
        "msg_partition",
        "msg_offset",
        "packet_index",
        *columns,
        "tag",
        nodes.as_text(received_time).alias("received_text"),
        valid_time(nodes.content(received_time)).alias("received_at"),
        nodes.as_text(F.col("status.code")).alias("status_code"),
        nodes.as_text(F.col("status.message")).alias("status_message"),
    )


def to_datalist_records(hub_messages: DataFrame) -> DataFrame:
    """Build one datalist record per response and tag. Each list is bounded by the size of its source message."""
    element = F.struct(
        "msgid", F.col("time_text").alias("time"), "mac", "payload", "rssi"
    ).alias("element")
    sorted_packets = F.sort_array(F.collect_list(F.struct("packet_index", element)))
    return (
        packets(hub_messages, "msgid", "time_text", "mac", "payload", "rssi")
        .groupBy(
            "msg_offset",
            "msg_partition",
            "topic",
            F.coalesce("tag", F.lit("")).alias("tag"),
        )
        .agg(sorted_packets["element"].alias("datalist"))
        .select("msg_partition", "msg_offset", "topic", "tag", "datalist")
    )


def find_invalid_responses(hub_messages: DataFrame) -> DataFrame:
    """Return responses with a failed status, a packet count mismatch, or packets lacking a valid address or time."""
    required_cols = ("mac", "reading_time")

    def is_valid_packet(element: Column) -> Column:
        sensor = sensor_columns(element["packet"]["data"], required_cols)
        return (
            sensors.is_mac_address(sensor["mac"]) & sensor["reading_time"].isNotNull()
        )

    metrics = {
        "status_code": nodes.as_text(F.col("status.code")),
        "declared": nodes.as_integer(F.col("body.counts"), "bigint"),
        "listed": F.coalesce(F.array_size("body.packets"), F.lit(0)),
        "usable": F.coalesce(
            F.array_size(F.filter("body.packets", is_valid_packet)), F.lit(0)
        ),
    }
    error_flags = {
        "bad_status": ~F.col("status_code").eqNullSafe(STATUS_OK),
        "bad_count": ~F.col("declared").eqNullSafe(F.col("listed")),
        "bad_packets": F.col("usable") < F.col("listed"),
    }
    flagged_df = with_columns_no_pushdown(
        _parse_responses(hub_messages, required_cols), **metrics
    ).withColumns(error_flags)
    return (
        flagged_df.filter(" OR ".join(error_flags))
        .select("msg_partition", "msg_offset", *metrics, *error_flags)
        .distinct()
    )
