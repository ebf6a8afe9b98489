"""Time series operators for sensor readings: rollups, resampling, packet loss, spikes and stuck sensors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import sensors
from millrace.functions.times import DAY, HOUR, MINUTE, floor_to, period_start, utc_date
from millrace.operators.running import moments, with_lag_by_time
from millrace.operators.sequences import find_runs_by_time, with_lag
from millrace.operators.trailing import TrailingWindow

COUNTER_MODULUS = 2**16

# Differences up to this size are treated as rounding error.
TOLERANCE = 1e-6

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

_SENSOR_KEY = ["address"]
_TIME_BLOCK = 20 * MINUTE
_SLICE_CHANNELS = sensors.BATTERY + 1


def compute_hourly_rollup(channel_values: DataFrame) -> DataFrame:
    """Compute statistics per sensor, channel and hour."""
    hour = period_start(F.col("reading_time"), HOUR).alias("period_start")
    return channel_values.groupBy("address", "channel", hour).agg(
        F.count("*").alias("samples"),
        F.min("channel_value").alias("min_value"),
        F.max("channel_value").alias("max_value"),
        F.avg("channel_value").alias("mean_value"),
        F.expr("sqrt(avg(channel_value * channel_value))").alias("rms_value"),
        F.max_by("channel_value", "reading_time").alias("latest_value"),
    )


def compute_daily_rollup(hourly_df: DataFrame) -> DataFrame:
    """Roll hourly statistics up to daily ones without rescanning the readings."""
    day = period_start(F.col("period_start"), DAY).alias("day")
    daily_df = hourly_df.groupBy("address", "channel", day).agg(
        F.sum("samples").alias("samples"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.expr("sum(mean_value * samples) / sum(samples)").alias("mean_value"),
        F.expr("sqrt(sum(rms_value * rms_value * samples) / sum(samples))").alias(
            "rms_value"
        ),
        F.max_by("latest_value", "period_start").alias("latest_value"),
    )
    return daily_df.withColumnRenamed("day", "period_start")


def compute_channel_ranges(readings: DataFrame) -> DataFrame:
    """Compute the exact min and max and approximate 5th, 50th and 95th percentiles per site and payload channel.

    Spark sorts the input of sketch aggregates. Payloads are therefore split into slices whose channels are
    aggregated as separate columns, so a typical reading contributes one row to the sort instead of one per value.
    """

    def summarize_channel(index: int) -> Column:
        value = sensors.channel(F.col("slice"), index)
        return F.struct(
            (F.col("first_channel") + index).alias("channel"),
            F.count(value).alias("samples"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.percentile_approx(value, [0.05, 0.5, 0.95], QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )

    return (
        readings.filter("site IS NOT NULL AND array_size(payload) > 0")
        .selectExpr(
            "*",
            f"explode(sequence(0, size(payload) - 1, {_SLICE_CHANNELS})) AS first_channel",
        )
        .withColumn(
            "slice", F.slice("payload", F.col("first_channel") + 1, _SLICE_CHANNELS)
        )
        .groupBy("site", "first_channel")
        .agg(
            F.array(
                [summarize_channel(index) for index in range(_SLICE_CHANNELS)]
            ).alias("summaries")
        )
        .select("site", F.inline("summaries"))
        .filter("samples > 0")
        .selectExpr(
            "* EXCEPT (quantiles)",
            "quantiles[0] AS p05",
            "quantiles[1] AS p50",
            "quantiles[2] AS p95",
        )
    )


def resample(
    levels: DataFrame, step: int = MINUTE, max_age: int = 5 * MINUTE
) -> DataFrame:
    """Forward-fill each sensor's latest level to every multiple of ``step`` while its age is below ``max_age``."""
    reading_us = F.unix_micros("reading_time")
    first_tick = F.col("first_tick")
    latest_df = levels.groupBy(
        "address", floor_to(reading_us + (step - 1), step).alias("first_tick")
    ).agg(
        F.max_by("level", "reading_time").alias("level"),
        F.max("reading_time").alias("reading_time"),
    )
    intervals_df = with_lag(
        latest_df,
        _SENSOR_KEY,
        -first_tick,
        max_age,
        1_000 * max_age,
        next_tick=first_tick,
    )
    last_tick = F.least(F.col("next_tick"), reading_us + max_age) - 1
    ticks = F.when(
        first_tick <= last_tick,
        F.sequence(first_tick, last_tick, F.lit(step).cast("long")),
    )
    return intervals_df.withColumn("tick", F.explode(ticks)).select(
        "address",
        F.timestamp_micros("tick").alias("grid_time"),
        "level",
        "reading_time",
        (F.col("tick") - reading_us >= step).alias("carried"),
    )


def counter_loss(readings: DataFrame, max_gap: int = 10 * MINUTE) -> DataFrame:
    """Count missed readings and counter restarts per sensor and day, based on the message counter.

    An increment of less than half the counter's range counts as progress, and any other as a restart. Increments
    across a time gap longer than ``max_gap`` are treated as downtime and ignored.
    """
    valid_df = readings.filter(F.col("msgid").between(0, COUNTER_MODULUS - 1))
    reading_us = F.unix_micros("reading_time")
    lagged_df = with_lag_by_time(
        valid_df, _SENSOR_KEY, reading_us, max_gap, _TIME_BLOCK, last=F.col("msgid")
    )
    increment = F.pmod(F.col("msgid") - F.col("last"), F.lit(COUNTER_MODULUS))
    is_progress = increment.between(1, COUNTER_MODULUS // 2 - 1)
    return (
        lagged_df.groupBy(
            "address", utc_date(F.col("reading_time")).alias("reading_day")
        )
        .agg(
            F.count("*").alias("readings"),
            F.sum(F.when(is_progress, increment - 1).otherwise(0)).alias("missed"),
            F.count_if(~is_progress).alias("restarts"),
        )
        .withColumn("loss_rate", F.expr("missed / (missed + readings)"))
    )


def spikes(
    levels: DataFrame,
    lookback: int = 30 * MINUTE,
    deviations: float = 4,
    min_samples: int = 10,
) -> DataFrame:
    """Return levels more than ``deviations`` standard deviations above the sensor's mean over ``lookback``."""
    window = TrailingWindow(_SENSOR_KEY, lookback)
    baseline_df = window.entries_with(
        window.row_events(levels, "reading_time"), baseline=(moments, "level")
    ).select(
        "address",
        "reading_time",
        "level",
        F.col("baseline.n").alias("baseline_n"),
        F.col("baseline.mean").alias("baseline_mean"),
        (F.col("baseline.mean") + deviations * F.sqrt("baseline.variance")).alias(
            "upper_limit"
        ),
    )
    return baseline_df.filter(
        (F.col("baseline_n") >= min_samples)
        & (F.expr("level - upper_limit") > TOLERANCE)
    )


def stuck_runs(readings: DataFrame, min_readings: int = 5) -> DataFrame:
    """Find runs of at least ``min_readings`` consecutive readings in which a sensor's payload is identical."""
    normalized_df = readings.filter(F.array_size("payload") > 0).select(
        "address",
        F.transform("payload", sensors.finite).alias("payload"),
        F.col("reading_time").alias("started_at"),
        F.col("reading_time").alias("ended_at"),
        F.lit(1).alias("readings"),
    )
    measures = {"started_at": F.min, "ended_at": F.max, "readings": F.sum}
    has_min_readings = F.col("readings") >= min_readings
    runs_df = find_runs_by_time(
        normalized_df,
        _SENSOR_KEY,
        F.unix_micros("started_at"),
        _TIME_BLOCK,
        "payload",
        measures,
        has_min_readings,
    )
    return runs_df.selectExpr("address", *measures, "is_last AS ongoing")
