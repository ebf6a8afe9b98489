"""Parse the legacy loader's database tables and find missing or duplicate rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import nodes
from millrace.functions.layouts import MEMBERS, NODE
from millrace.functions.times import valid_time
from millrace.operators.devices import (
    HUB_IP_MEMBER,
    sensor_columns,
    sensor_layout,
    with_sensor_columns,
)
from millrace.operators.json_columns import (
    with_columns_no_pushdown,
    explode_members,
    parse_json_column,
)
from millrace.operators.messages import LOG_ORDER, is_heartbeat, parse_messages


def unquoted_receive_time() -> Column:
    """Return a stored row's receive time without its surrounding quotes, or null if it is not quoted."""
    return nodes.unquote(F.col("receivedtime"))


def received_at() -> Column:
    """Return a stored row's receive time as a timestamp, or null if it is invalid."""
    return valid_time(unquoted_receive_time())


def parse_device_rows(device_store: DataFrame) -> DataFrame:
    """Parse stored device rows into typed columns. The oldest rows have no mac and hold an entire device map."""
    columns = ("msgid", "rssi", "payload", "reading_time")
    single_device_df = parse_json_column(
        device_store.filter("mac IS NOT NULL"),
        "value",
        "sensor",
        sensor_layout(columns),
    )
    single_device_df = single_device_df.withColumns(
        sensor_columns(F.col("sensor"), columns)
    )
    device_maps_df = parse_json_column(
        device_store.filter("mac IS NULL"), "value", "data", MEMBERS
    )
    exploded_df = with_sensor_columns(
        _explode_device_entries(device_maps_df.drop("mac")), *columns
    )
    output_cols = ["mbr_no", "mac", *columns, received_at().alias("received_at")]
    return single_device_df.select(output_cols).unionByName(
        exploded_df.select(output_cols)
    )


def _explode_device_entries(parsed_df: DataFrame) -> DataFrame:
    entries_df = explode_members(parsed_df, "data").withColumnRenamed(
        "member_name", "mac"
    )
    return entries_df.filter(F.col("mac") != HUB_IP_MEMBER)


def deduplicate_stored_rows(stored_df: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in ``mbr_no``, keeping the lowest and counting the rest in ``removed``.

    Rows without a valid receive time are all kept, because identical ones may be separate readings.
    """
    content_cols = [
        name for name in stored_df.columns if name not in ("mbr_no", "removed")
    ]
    invalid_time_key = F.when(received_at().isNull(), F.col("mbr_no"))
    deduplicated_df = stored_df.groupBy(invalid_time_key, *content_cols).agg(
        F.min("mbr_no").alias("mbr_no"), (F.count("*") - 1).alias("removed")
    )
    return deduplicated_df.select("mbr_no", *content_cols, "removed")


def _get_stored_keys(device_store: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(
        device_store.select("mac", "receivedtime"), receivedtime=unquoted_receive_time()
    )


def _extract_log_entries(
    hub_messages: DataFrame, extract_time: Callable[[Column], Column]
) -> DataFrame:
    parsed_df = parse_messages(
        hub_messages, data=MEMBERS, receivedtime=NODE, exact_numbers=True
    )
    timestamped_df = with_columns_no_pushdown(
        parsed_df.filter(~is_heartbeat(F.col("data"))),
        receivedtime=extract_time(F.col("receivedtime")),
    )
    return _explode_device_entries(timestamped_df.filter("receivedtime IS NOT NULL"))


def find_count_mismatches(
    consumed_hub_messages: DataFrame, device_store: DataFrame
) -> DataFrame:
    """Find the (device, receive time) keys whose stored row count differs from the consumed count."""
    key_cols = ["mac", "receivedtime"]
    expected_df = _extract_log_entries(consumed_hub_messages, nodes.as_text).select(
        *key_cols, "msg_partition", "msg_offset"
    )
    combined_df = (
        expected_df.distinct()
        .select(*key_cols, F.lit(False).alias("is_stored"))
        .unionByName(
            _get_stored_keys(device_store).withColumn("is_stored", F.lit(True))
        )
    )
    return (
        combined_df.groupBy(key_cols)
        .agg(
            F.count_if(~F.col("is_stored")).alias("expected_rows"),
            F.count_if("is_stored").alias("stored_rows"),
        )
        .filter("expected_rows > 0 AND expected_rows <> stored_rows")
        .withColumn(
            "verdict", F.expr("if(stored_rows < expected_rows, 'lost', 'doubled')")
        )
    )


def find_missing_device_rows(
    hub_messages: DataFrame, device_store: DataFrame
) -> DataFrame:
    """Return one row per (device, receive time) key missing from the store, from the first message containing it."""
    log_entries_df = _extract_log_entries(hub_messages, nodes.content).select(
        "mac", "receivedtime", F.struct(*LOG_ORDER, "member").alias("entry")
    )
    # An anti-join would be pushed below the aggregation and would then shuffle every duplicate of a hot key.
    grouped_df = (
        log_entries_df.unionByName(
            _get_stored_keys(device_store), allowMissingColumns=True
        )
        .groupBy("mac", "receivedtime")
        .agg(
            F.min("entry").alias("first"),
            F.some(F.col("entry").isNull()).alias("is_stored"),
        )
    )
    return grouped_df.filter("NOT is_stored").select(
        *[f"first.{name}" for name in LOG_ORDER],
        "mac",
        nodes.as_json(F.col("first.member")).alias("value"),
        nodes.quote(F.col("receivedtime")).alias("receivedtime"),
    )
