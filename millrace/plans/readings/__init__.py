"""Jobs that flatten sensor readings from each input format into typed rows."""

from pyspark.sql import DataFrame, SparkSession

from millrace.folders import get_workspace
from millrace.operators.packets import (
    to_datalist_records,
    find_invalid_responses,
    parse_packets,
)
from millrace.operators.readings import (
    channel_values,
    validate_datalist_elements,
    readings,
    unify_readings,
)
from millrace.routes import HUB_TOPIC
from millrace.sinks.tables import SnapshotTable
from millrace.sources.tables import read_datalists, read_messages


def packet_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse hub responses into one typed row per packet, including the response status."""
    return parse_packets(read_messages(spark, data_dir, HUB_TOPIC))


def packets_to_datalist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert hub responses to datalist records with a topic, a tag and an array of readings."""
    return to_datalist_records(read_messages(spark, data_dir, HUB_TOPIC))


def packet_response_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find responses with a failed status, a packet count mismatch or invalid packets."""
    return find_invalid_responses(read_messages(spark, data_dir, HUB_TOPIC))


def datalist_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode datalist records and label each element as valid, invalid or a duplicate."""
    return validate_datalist_elements(read_datalists(spark, data_dir))


def payload_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode payloads into a long-format time series with one row per sensor, timestamp and channel."""
    return channel_values(readings(read_datalists(spark, data_dir), "payload"))


def unified_sensor_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write readings from datalists, packets and device maps to a single deduplicated table."""
    unified_df = unify_readings(
        read_datalists(spark, data_dir), read_messages(spark, data_dir, HUB_TOPIC)
    )
    return SnapshotTable(get_workspace(spark, out_dir) / "readings").replace(unified_df)
