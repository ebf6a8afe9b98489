"""Streaming monitors. Each job runs its stream to the end of the retained log and returns the output table."""

from pyspark.sql import DataFrame, SparkSession

from millrace.folders import get_workspace
from millrace.sources.broker import retained_log
from millrace.streaming.alarms import VibrationAlarms
from millrace.streaming.faults import FaultContexts
from millrace.streaming.latest import LatestDevices, LatestMessages
from millrace.streaming.outages import SensorOutages
from millrace.streaming.resends import DistinctContents
from millrace.streaming.sessions import SenderSessions
from millrace.streaming.windows import SignalWindows


def latest_message_peek(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest message per topic, so an operator can check that data is arriving."""
    return (
        LatestMessages(get_workspace(spark, out_dir))
        .catch_up(retained_log(spark, data_dir))
        .read()
    )


def device_latest_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each device's current state: latest entry, receiving hub, and first-seen and last-seen times."""
    return (
        LatestDevices(get_workspace(spark, out_dir))
        .catch_up(retained_log(spark, data_dir))
        .read()
    )


def resent_message_dedupe(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate messages by content, reporting how many times and over what period each was sent."""
    return (
        DistinctContents(get_workspace(spark, out_dir))
        .catch_up(retained_log(spark, data_dir))
        .read()
    )


def stream_signal_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate traffic, signal strength and vibration per site in 10-minute windows sliding every 5 minutes."""
    return (
        SignalWindows(get_workspace(spark, out_dir))
        .catch_up(retained_log(spark, data_dir))
        .read()
    )


def stream_sender_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the online sessions of each hub and controller, flagging heartbeat-only sessions."""
    return (
        SenderSessions(get_workspace(spark, out_dir))
        .catch_up(retained_log(spark, data_dir))
        .read()
    )


def stream_vibration_alarms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each sensor's vibration alarms, raised at a level of 1.0 and cleared below 0.5."""
    return (
        VibrationAlarms(get_workspace(spark, out_dir))
        .catch_up(retained_log(spark, data_dir))
        .read()
    )


def stream_fault_context(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich each fault report with the vibration at its site over the preceding five minutes."""
    return (
        FaultContexts(get_workspace(spark, out_dir))
        .catch_up(retained_log(spark, data_dir))
        .read()
    )


def stream_sensor_outages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect gaps in a sensor's readings during which its site's hubs kept sending for at least ten minutes."""
    return (
        SensorOutages(get_workspace(spark, out_dir))
        .catch_up(retained_log(spark, data_dir))
        .read()
    )
