"""Extract and deduplicate sensor readings, keyed by address and time. Multiple hubs and retries cause duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import sensors
from millrace.functions.times import valid_time
from millrace.operators.devices import sightings, with_sensor_columns
from millrace.operators.json_columns import with_columns_no_pushdown
from millrace.operators.messages import LOG_ORDER
from millrace.operators.packets import packets
from millrace.operators.stores import parse_device_rows

READING_KEY = ("address", "reading_time")

# Reading sources, highest priority first.
SOURCES = ("datalist", "packet", "device_map")

_IS_VALID_READING = "address IS NOT NULL AND reading_time IS NOT NULL"


def explode_datalists(records: DataFrame) -> DataFrame:
    """Return one row per non-null element, with ``address`` and ``reading_time`` where its MAC and time are valid."""
    elements_df = (
        records.select(
            "record_id",
            "topic",
            "tag",
            F.posexplode("datalist").alias("list_index", "element"),
        )
        .filter("element IS NOT NULL")
        .select("record_id", "list_index", "topic", "tag", "element.*")
    )
    return with_columns_no_pushdown(
        elements_df,
        address=sensors.address(F.col("mac")),
        reading_time=valid_time(F.col("time")),
    )


def _deduplicate_readings(
    candidates_df: DataFrame,
    order_cols: list[str],
    value_cols: list[Column | str],
    *extra_aggs: Column
) -> DataFrame:
    # Group by time first because it sorts as a plain number, while addresses share long prefixes.
    first_record = F.min_by(F.struct(*value_cols), F.struct(*order_cols)).alias("first")
    grouped_df = (
        candidates_df.filter(_IS_VALID_READING)
        .groupBy("reading_time", "address")
        .agg(first_record, *extra_aggs)
    )
    return grouped_df.select(*READING_KEY, "first.*", *grouped_df.columns[3:])


def readings(records: DataFrame, *columns: str, **derived_cols: Column) -> DataFrame:
    """Deduplicate readings, keeping the first occurrence. Unneeded columns are pruned before the shuffle."""
    value_cols = [
        *columns,
        *[value.alias(name) for name, value in derived_cols.items()],
    ]
    return _deduplicate_readings(
        explode_datalists(records), ["record_id", "list_index"], value_cols
    )


def get_stored_readings(device_store: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate readings in the legacy loader's device table, keeping the first row by ``mbr_no`` and ``mac``."""
    parsed_df = parse_device_rows(device_store).withColumn(
        "address", sensors.address(F.col("mac"))
    )
    return _deduplicate_readings(parsed_df, ["mbr_no", "mac"], list(columns))


def levels(records: DataFrame) -> DataFrame:
    """Return the readings that have a vibration ``level``."""
    return readings(records, level=sensors.level(F.col("payload"))).filter(
        "level IS NOT NULL"
    )


def channel_values(df: DataFrame) -> DataFrame:
    """Explode ``payload`` into one row per finite value, replacing it with ``channel`` and ``channel_value``."""
    exploded_df = df.select(
        "*", F.posexplode("payload").alias("channel", "channel_value")
    )
    return exploded_df.filter(sensors.is_finite(F.col("channel_value"))).drop("payload")


def validate_datalist_elements(records: DataFrame) -> DataFrame:
    """Label each datalist element with a ``verdict``: ``bad_mac``, ``bad_time``, ``copy`` or ``ok``.

    First occurrences are joined back on the unique record ID and list index, so duplicates can't create a hot key.
    """
    join_keys = ["record_id", "list_index"]
    first_occurrences_df = readings(records, *join_keys).select(
        *join_keys, F.lit("ok").alias("if_first")
    )
    verdict = (
        F.when(F.col("address").isNull(), "bad_mac")
        .when(F.col("reading_time").isNull(), "bad_time")
        .otherwise(F.coalesce("if_first", F.lit("copy")))
    )
    return (
        explode_datalists(records)
        .join(first_occurrences_df.hint("shuffle_merge"), join_keys, "left")
        .select(
            "record_id",
            "list_index",
            "topic",
            "tag",
            "mac",
            "msgid",
            "rssi",
            "payload",
            F.col("time").alias("time_text"),
            "reading_time",
            verdict.alias("verdict"),
        )
    )


def unify_readings(records: DataFrame, hub_messages: DataFrame) -> DataFrame:
    """Deduplicate readings across ``SOURCES`` by source priority, counting all occurrences in ``copies``."""
    value_cols = ["msgid", "rssi", "payload"]
    datalist_df = explode_datalists(records).select(
        *READING_KEY, *value_cols, "record_id", F.col("list_index").alias("place")
    )
    packets_df = (
        packets(hub_messages, "mac", "reading_time", *value_cols)
        .withColumn("address", sensors.address(F.col("mac")))
        .select(
            *READING_KEY, *value_cols, *LOG_ORDER, F.col("packet_index").alias("place")
        )
    )
    sightings_df = (
        sightings(hub_messages)
        .select(*LOG_ORDER, "member_name", "address", "member")
        .distinct()
    )
    device_map_df = with_sensor_columns(
        sightings_df, "reading_time", *value_cols
    ).select(*READING_KEY, *value_cols, *LOG_ORDER, "member_name")
    candidates_df = datalist_df.withColumn("rank", F.lit(0))
    for rank, source_df in enumerate([packets_df, device_map_df], start=1):
        candidates_df = candidates_df.unionByName(
            source_df.withColumn("rank", F.lit(rank)), allowMissingColumns=True
        )
    source = F.lit(list(SOURCES))[F.col("rank")].alias("source")
    order_cols = ["rank", "record_id", *LOG_ORDER, "place", "member_name"]
    return _deduplicate_readings(
        candidates_df, order_cols, [source, *value_cols], F.count("*").alias("copies")
    )
