"""Sensor time series jobs: dashboard aggregates and health checks for sensors and their machines."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.execution import repartition_small_input
from millrace.folders import get_workspace
from millrace.functions.sensors import site
from millrace.functions.times import utc_date
from millrace.models.drift import compute_distribution_drift
from millrace.operators import series
from millrace.operators.deadband import channel_deadbands, apply_deadband
from millrace.operators.readings import (
    channel_values,
    levels,
    readings,
    get_stored_readings,
)
from millrace.sinks.tables import DailySnapshotTable, SnapshotTable
from millrace.sources.tables import read_datalists, read_table

_ARCHIVE_SCHEMA = (
    "address string, channel int, reading_time timestamp, channel_value double, samples bigint, held_until timestamp, "
    "reading_day date"
)


def channel_rollups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write hourly and daily rollup tables covering every sensor channel, and return their union."""
    workspace = get_workspace(spark, out_dir)
    values_df = channel_values(readings(read_datalists(spark, data_dir), "payload"))
    hourly_df = SnapshotTable(workspace / "hourly").replace(
        series.compute_hourly_rollup(values_df)
    )
    daily_df = SnapshotTable(workspace / "daily").replace(
        series.compute_daily_rollup(hourly_df)
    )
    return hourly_df.selectExpr("'hour' AS grain", "*").unionByName(
        daily_df.selectExpr("'day' AS grain", "*")
    )


def approx_channel_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles per site and channel as a basis for alarm thresholds."""
    readings_df = readings(
        read_datalists(spark, data_dir), "payload", site=site(F.col("tag"))
    )
    return series.compute_channel_ranges(readings_df)


def level_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's vibration level on a one-minute grid, carried forward for less than five minutes."""
    return series.resample(levels(read_datalists(spark, data_dir)))


def device_counter_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's daily transmission loss rate from its message counter."""
    return series.counter_loss(readings(read_datalists(spark, data_dir), "msgid"))


def vibration_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose level is more than four deviations above the sensor's trailing 30-minute baseline."""
    return series.spikes(levels(read_datalists(spark, data_dir)))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more consecutive identical payloads from the same sensor."""
    return series.stuck_runs(readings(read_datalists(spark, data_dir), "payload"))


def channel_distribution_drift(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 2, 28, tzinfo=UTC),
) -> DataFrame:
    """Compare each channel's values since ``cutoff`` to earlier stored values to detect wear and calibration drift."""
    if cutoff.tzinfo is None:
        raise ValueError("the cutoff needs a time zone")
    is_recent = F.col("reading_time") >= cutoff
    baseline_df = get_stored_readings(
        repartition_small_input(read_table(spark, data_dir, "ble_store")), "payload"
    ).filter(~is_recent)
    recent_df = readings(read_datalists(spark, data_dir), "payload").filter(is_recent)
    return compute_distribution_drift(
        channel_values(baseline_df), channel_values(recent_df)
    )


def channel_deadband_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    motion_band: float = 0.05,
    other_band: float = 2,
) -> DataFrame:
    """Archive deadband-compressed values by day, so each channel can be reconstructed to within its deadband.

    A rerun replaces only the day partitions present in the input.
    """
    archive = DailySnapshotTable(
        get_workspace(spark, out_dir) / "archive",
        _ARCHIVE_SCHEMA,
        "reading_day",
        "hash(address)",
    )
    values_df = channel_values(readings(read_datalists(spark, data_dir), "payload"))
    compressed_df = apply_deadband(
        values_df, channel_deadbands(motion_band, other_band)
    )
    archive.replace_days(
        compressed_df.withColumn("reading_day", utc_date(F.col("reading_time")))
    )
    return archive.read().drop("reading_day")
