"""Broker log reports for loader operations and capacity planning."""

from pyspark.sql import DataFrame, SparkSession

from millrace.operators import traffic
from millrace.operators.offsets import SavedOffsets, get_saved_offsets
from millrace.routes import CONTROLLER_TOPIC, HUB_TOPIC, STANDARD_ROUTES
from millrace.sources.tables import read_messages, read_table


def batch_head_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first message of each 120 ms poll (the only one the legacy loader kept) and the number skipped."""
    return traffic.get_first_message_per_poll(
        read_table(spark, data_dir, "broker_messages")
    )


def flush_queue_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report queue depth, queue head and rows to write per five-second flush, to size the interval and database."""
    return traffic.compute_flush_loads(
        read_messages(spark, data_dir, HUB_TOPIC, CONTROLLER_TOPIC), STANDARD_ROUTES
    )


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ranges of missing offsets in each partition."""
    return traffic.find_offset_gaps(read_table(spark, data_dir, "broker_messages"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far the loader's committed offset lags behind the end of each partition."""
    saved_offsets = SavedOffsets(
        get_saved_offsets(read_table(spark, data_dir, "offset_commits"))
    )
    return saved_offsets.lag(read_table(spark, data_dir, "broker_messages"))


def partition_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's load, redeliveries and top sender, to detect poorly chosen partition keys."""
    return traffic.compute_partition_loads(
        read_table(spark, data_dir, "broker_messages")
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lateness of out-of-order messages per hour, to choose how long downstream jobs wait for late data."""
    return traffic.profile_lateness(read_table(spark, data_dir, "broker_messages"))


def sender_clock_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time zone offset inferred from receive times and the residual clock drift, per sender and day."""
    return traffic.compute_clock_skew(read_messages(spark, data_dir))
