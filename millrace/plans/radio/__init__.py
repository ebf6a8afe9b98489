"""Reports on the hubs and their radio coverage."""

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.radio import (
    estimate_active_devices,
    estimate_delivery_delays,
    build_ip_history,
    find_strongest_hubs,
    assign_hub_zones,
)
from millrace.routes import HUB_TOPIC
from millrace.sources.tables import read_messages


def hub_ip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each hub's IP address history from the JSON field that ingestion skips."""
    return build_ip_history(read_messages(spark, data_dir, HUB_TOPIC))


def strongest_hub_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hub with the strongest signal per device and day, and whether a fallback hub is available."""
    return find_strongest_hubs(read_messages(spark, data_dir, HUB_TOPIC))


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct devices detected by the hubs per hour, per day and overall."""
    return estimate_active_devices(read_messages(spark, data_dir, HUB_TOPIC))


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate hourly percentiles of measurement-to-broker latency."""
    return estimate_delivery_delays(read_messages(spark, data_dir, HUB_TOPIC))


def radio_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hubs into zones of overlapping coverage, within which a reading can be received more than once."""
    return assign_hub_zones(read_messages(spark, data_dir, HUB_TOPIC))
