"""Derive machine states and output from controller messages, and join states to sensor readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions import nodes, sensors
from millrace.functions.layouts import NODE, Layout
from millrace.functions.times import HOUR, MINUTE, floor_to, period_start, valid_time
from millrace.operators.json_columns import with_columns_no_pushdown
from millrace.operators.messages import LOG_ORDER, parse_messages
from millrace.operators.running import (
    nearest_non_null,
    with_lag_by_order,
    with_lag_by_time,
    with_running_aggregates,
)

FAULT = "FAULT"
STATES = ("RUN", "IDLE", "STOP", FAULT)

# A reported state stays valid for this long, unless a later report supersedes it.
STATE_TTL = 5 * MINUTE

MAX_PIECE_COUNT = 2**32 - 1

_TIME_BLOCK = 2 * STATE_TTL


def filter_messages_with_site(parsed_df: DataFrame) -> DataFrame:
    """Extract ``site`` from each parsed message's ``tag`` and drop messages without one."""
    return with_columns_no_pushdown(
        parsed_df, site=sensors.site(nodes.as_text(F.col("tag")))
    ).filter("site IS NOT NULL")


def extract_state_reports(
    controller_messages: DataFrame, **members: Layout
) -> DataFrame:
    """Return documents whose state is in ``STATES``, ignoring ASCII case. Redeliveries are not deduplicated."""
    parsed_df = parse_messages(controller_messages, data={"state": NODE}, **members)
    state = nodes.content(F.col("data.state"))
    return parsed_df.filter(state.rlike(rf"(?i)\A(?:{'|'.join(STATES)})\z")).withColumn(
        "state", F.upper(state)
    )


def _get_last_state_per_timestamp(reports_df: DataFrame, key: str) -> DataFrame:
    """Keep the last reported state per key and timestamp, which also deduplicates redeliveries."""
    last_state = F.max_by("state", F.struct("msg_partition", "msg_offset"))
    return reports_df.groupBy(F.unix_micros("msg_timestamp").alias("moment"), key).agg(
        last_state.alias("state")
    )


def state_hours(controller_messages: DataFrame) -> DataFrame:
    """Compute the time spent in each state per controller and hour."""
    start_us = F.col("moment")
    end_us = F.col("until")
    hour = F.col("hour")
    states_df = _get_last_state_per_timestamp(
        extract_state_reports(controller_messages.filter("msg_key IS NOT NULL")),
        "sender",
    )
    intervals_df = with_lag_by_time(
        states_df, ["sender"], -start_us, STATE_TTL, _TIME_BLOCK, until=start_us
    ).withColumn("until", F.coalesce(end_us, start_us + STATE_TTL))
    return (
        intervals_df.withColumn(
            "hour",
            F.explode(F.sequence(floor_to(start_us, HOUR), end_us - 1, F.lit(HOUR))),
        )
        .groupBy("sender", F.timestamp_micros(hour).alias("hour_start"), "state")
        .agg(
            F.sum(F.least(end_us, hour + HOUR) - F.greatest(start_us, hour)).alias(
                "duration_us"
            )
        )
        .withColumn("hour_share", F.col("duration_us") / HOUR)
    )


def compute_hourly_output(controller_messages: DataFrame) -> DataFrame:
    """Compute pieces produced per controller and hour from a cumulative counter that may reset."""
    count = F.col("count")
    previous_count = F.col("last_count")
    order_cols = ["received_at", *LOG_ORDER]
    typed_df = with_columns_no_pushdown(
        parse_messages(
            controller_messages.filter("msg_key IS NOT NULL"),
            data={"count": NODE},
            receivedtime=NODE,
        ),
        count=nodes.as_integer(F.col("data.count"), "bigint"),
        received_at=valid_time(nodes.content(F.col("receivedtime"))),
    )
    counters_df = typed_df.filter(
        count.between(0, MAX_PIECE_COUNT) & F.col("received_at").isNotNull()
    )
    counters_df = counters_df.select("sender", *order_cols, count).distinct()
    lagged_df = with_lag_by_order(counters_df, ["sender"], order_cols, last_count=count)
    is_reset = count < previous_count
    return lagged_df.groupBy(
        "sender", period_start(F.col("msg_timestamp"), HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("documents"),
        F.sum(
            F.when(is_reset, count).otherwise(F.zeroifnull(count - previous_count))
        ).alias("pieces"),
        F.count_if(is_reset).alias("resets"),
        F.max_by(count, F.struct(*order_cols)).alias("closing_count"),
    )


def with_machine_state(
    readings: DataFrame, controller_messages: DataFrame
) -> DataFrame:
    """Add the latest ``state`` reported for each reading's ``site`` within ``STATE_TTL``, and its time ``state_at``.

    This is a sort-merge as-of join: reports and readings are sorted together in short time blocks, and a report
    is replicated to the next block if its TTL extends into it. Readings must be distinct.
    """
    time_us = F.col("moment")
    report_blocks = F.sequence(
        floor_to(time_us, _TIME_BLOCK),
        time_us + STATE_TTL,
        F.lit(_TIME_BLOCK).cast("long"),
    )
    reports_df = _get_last_state_per_timestamp(
        filter_messages_with_site(extract_state_reports(controller_messages, tag=NODE)),
        "site",
    ).select(
        "site",
        "moment",
        F.explode(report_blocks).alias("block"),
        F.struct("moment", "state").alias("report"),
    )
    # Readings with a null site match no report, so each can get its own block to avoid skew.
    reading_block = F.when(F.col("site").isNull(), F.col("reading")).otherwise(
        floor_to(time_us, _TIME_BLOCK)
    )
    probe_df = readings.withColumns(
        {
            "moment": F.unix_micros("reading_time"),
            "reading": F.xxhash64(*readings.columns),
        }
    )
    combined_df = probe_df.withColumn("block", reading_block).unionByName(
        reports_df, allowMissingColumns=True
    )
    # Reports have a null ``reading``, so they sort before readings with the same timestamp.
    merged_df = with_running_aggregates(
        combined_df,
        ["block", "site"],
        ["moment", "reading"],
        {"last": nearest_non_null(F.col("report"))},
    )
    unexpired_report = F.when(
        time_us - F.col("last.moment") <= STATE_TTL, F.col("last")
    )
    state = unexpired_report["state"].alias("state")
    state_at = F.timestamp_micros(unexpired_report["moment"]).alias("state_at")
    return merged_df.filter("report IS NULL").select(*readings.columns, state, state_at)
