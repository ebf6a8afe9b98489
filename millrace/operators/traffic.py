"""Broker traffic metrics: load, offset gaps, out-of-order messages and sender clock skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions import nodes
from millrace.functions.layouts import ANY_OBJECT, MEMBERS, NODE
from millrace.functions.text import byte_length, utf8_text
from millrace.functions.times import (
    HOUR,
    MILLISECOND,
    MINUTE,
    SECOND,
    floor_to,
    micros_between,
    period_start,
    add_micros,
    utc_date,
    valid_time,
)
from millrace.operators.audits import row_count
from millrace.operators.json_columns import with_columns_no_pushdown
from millrace.operators.messages import (
    LOG_ORDER,
    MESSAGE_KEY,
    decode,
    deduplicate_messages,
    has_member,
    parse_messages,
)
from millrace.operators.offsets import PARTITION_KEY
from millrace.operators.sequences import with_global_row_number, with_preceding_max
from millrace.routes import Pace, Route

_LATENESS_THRESHOLDS = {
    "late": 0,
    "over_5s": 5 * SECOND,
    "over_1m": MINUTE,
    "over_1h": HOUR,
}


def get_first_message_per_poll(
    messages: DataFrame, intervals: Pace = Pace()
) -> DataFrame:
    """Return the message with the lowest partition and offset per topic and poll, with a count of the others.

    First messages and counts are aggregated separately, so a task shuffles one message value per poll and only the
    keys of the rest.
    """
    poll_key = ["slot_start", "topic"]
    bucketed_df = messages.withColumn(
        "slot_start",
        period_start(F.col("msg_timestamp"), intervals.poll_ms * MILLISECOND),
    )
    first_messages_df = bucketed_df.groupBy(poll_key).agg(
        F.min(F.struct("msg_partition", "msg_offset", "msg_value")).alias("head")
    )
    counts_df = bucketed_df.groupBy(poll_key).agg(
        (F.count_distinct("msg_partition", "msg_offset") - 1).alias("skipped")
    )
    text = utf8_text(F.col("head.msg_value")).alias("message_text")
    return first_messages_df.join(counts_df.hint("shuffle_merge"), poll_key).select(
        "topic", "slot_start", "head.msg_partition", "head.msg_offset", text, "skipped"
    )


def compute_flush_loads(
    messages: DataFrame, routes: Sequence[Route], intervals: Pace = Pace()
) -> DataFrame:
    """Compute, per topic and flush, the backlog queued since the previous flush and the number of rows it produces."""
    flush_us = intervals.flush_ms * MILLISECOND
    sizes_df = parse_messages(messages, data=MEMBERS).select(
        "topic",
        *LOG_ORDER,
        byte_length(F.col("msg_value")).alias("bytes"),
        row_count(F.col("data"), routes).alias("row_count"),
    )
    flush_at = add_micros(
        period_start(F.col("msg_timestamp"), flush_us), flush_us
    ).alias("flush_at")
    flush_stats_df = (
        sizes_df.distinct()
        .groupBy(flush_at, "topic")
        .agg(
            F.count("*").alias("queued"),
            F.sum("bytes").alias("queued_bytes"),
            F.sum("row_count").alias("rows_to_write"),
            F.min(F.struct(*LOG_ORDER)).alias("head"),
        )
    )
    return flush_stats_df.select(
        "topic",
        "flush_at",
        "queued",
        "queued_bytes",
        "rows_to_write",
        micros_between("head.msg_timestamp", "flush_at").alias("longest_wait_us"),
        F.col("head.msg_partition").alias("head_partition"),
        F.col("head.msg_offset").alias("head_offset"),
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find the ranges of missing offsets between consecutive messages in each partition."""
    offsets_df = messages.select(*MESSAGE_KEY, "msg_timestamp").distinct()
    lagged_df = with_preceding_max(
        offsets_df,
        PARTITION_KEY,
        "msg_offset",
        below=F.struct("msg_offset", "msg_timestamp"),
    )
    return lagged_df.filter("below.msg_offset + 1 < msg_offset").selectExpr(
        *PARTITION_KEY,
        "below.msg_offset + 1 AS first_missing",
        "msg_offset - 1 AS last_missing",
        "msg_offset - 1 - below.msg_offset AS missing",
        "below.msg_timestamp AS before_at",
        "msg_timestamp AS after_at",
    )


def profile_lateness(messages: DataFrame) -> DataFrame:
    """Summarize, per topic and hour, how far messages lag behind the latest preceding timestamp in their partition."""
    offsets_df = messages.select(*MESSAGE_KEY, "msg_timestamp").distinct()
    preceding_max_df = with_preceding_max(
        offsets_df, PARTITION_KEY, "msg_offset", newest=F.col("msg_timestamp")
    )
    lateness = F.greatest(micros_between("msg_timestamp", "newest"), F.lit(0))
    return preceding_max_df.groupBy(
        "topic", period_start(F.col("msg_timestamp"), HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("messages"),
        *[
            F.count_if(lateness > threshold).alias(name)
            for name, threshold in _LATENESS_THRESHOLDS.items()
        ],
        F.max(lateness).alias("max_lateness_us"),
    )


def compute_partition_loads(messages: DataFrame) -> DataFrame:
    """Compute each partition's size, redelivery count, share of the topic and top sender."""
    sizes_df = deduplicate_messages(
        decode(messages).select(
            *MESSAGE_KEY, "sender", byte_length(F.col("msg_value")).alias("bytes")
        )
    )
    sender_stats_df = sizes_df.groupBy(*PARTITION_KEY, "sender").agg(
        F.count("*").alias("sent"),
        F.sum("deliveries").alias("deliveries"),
        F.sum("bytes").alias("bytes"),
        F.max("bytes").alias("largest"),
    )
    sender_sort_key = F.when(
        F.col("sender").isNotNull(), F.struct(-F.col("sent"), "sender")
    )
    partition_stats_df = sender_stats_df.groupBy(PARTITION_KEY).agg(
        F.sum("sent").alias("messages"),
        F.expr("sum(deliveries - sent)").alias("redelivered"),
        F.sum("bytes").alias("value_bytes"),
        F.max("largest").alias("largest_bytes"),
        F.min_by(F.struct("sender", "sent"), sender_sort_key).alias("top"),
    )
    return partition_stats_df.select(
        *partition_stats_df.columns[:-1],
        (F.col("messages") / F.sum("messages").over(Window.partitionBy("topic"))).alias(
            "topic_share"
        ),
        F.col("top.sender").alias("top_sender"),
        F.zeroifnull("top.sent").alias("top_sender_messages"),
    )


def compute_clock_skew(messages: DataFrame) -> DataFrame:
    """Compute the exact median clock skew (receive time minus broker timestamp) per sender and day."""
    group_cols = ["sender", "msg_day"]
    parsed_df = parse_messages(
        messages.filter("msg_key IS NOT NULL"), data=ANY_OBJECT, receivedtime=NODE
    ).filter(has_member("data"))
    received_at = valid_time(nodes.content(F.col("receivedtime")))
    clock_skew_df = (
        with_columns_no_pushdown(
            parsed_df, lead_us=micros_between("msg_timestamp", received_at)
        )
        .filter("lead_us IS NOT NULL")
        .select(
            *MESSAGE_KEY,
            "sender",
            utc_date(F.col("msg_timestamp")).alias("msg_day"),
            "lead_us",
        )
        .distinct()
    )
    ranked_df = with_global_row_number(
        clock_skew_df, [*group_cols, "lead_us", *MESSAGE_KEY]
    )
    median_positions_df = ranked_df.groupBy(group_cols).agg(
        F.count("*").alias("messages"),
        F.expr("(min(position) + max(position)) DIV 2").alias("position"),
    )
    median = F.col("lead_us")
    zone_offset = floor_to(median + HOUR // 2, HOUR)
    return median_positions_df.join(
        ranked_df.select("position", "lead_us"), "position"
    ).select(
        *group_cols,
        "messages",
        median.alias("median_us"),
        F.round(zone_offset / HOUR).cast("long").alias("zone_hours"),
        (median - zone_offset).alias("drift_us"),
    )
