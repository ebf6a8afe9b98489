"""Forecast each sensor's remaining battery life."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions import sensors
from millrace.functions.layouts import NUMBERS
from millrace.functions.times import DAY, micros_between
from millrace.operators.json_columns import with_columns_no_pushdown, parse_json_column
from millrace.operators.stores import received_at

_FLAT_SLOPE_TOLERANCE = 1e-6


def get_battery_readings(device_store: DataFrame) -> DataFrame:
    """Return the distinct battery readings (``address``, ``seen_at``, ``charge``) from stored device rows."""
    readings = with_columns_no_pushdown(
        parse_json_column(
            device_store.filter(sensors.is_mac_address(F.col("mac"))),
            "value",
            "sensor",
            {"payload": NUMBERS},
        ),
        address=F.upper("mac"),
        seen_at=received_at(),
        charge=sensors.channel(F.col("sensor.payload"), sensors.BATTERY),
    )
    return readings.select("address", "seen_at", "charge").dropna().distinct()


def forecast(readings: DataFrame, min_span: int = DAY) -> DataFrame:
    """Fit a least-squares trend per sensor observed for at least ``min_span``, with ``days_left`` if it is draining."""
    day = F.unix_micros("seen_at") / DAY
    slope = F.regr_slope("charge", day)
    trends = readings.groupBy("address").agg(
        F.count("*").alias("points"),
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
        F.when(F.abs(slope) < _FLAT_SLOPE_TOLERANCE, 0.0)
        .otherwise(slope)
        .alias("slope_per_day"),
        (F.avg("charge") + slope * (F.max(day) - F.avg(day))).alias("fitted_charge"),
    )
    days_left = F.expr(
        "CASE WHEN slope_per_day < 0 THEN greatest(fitted_charge / -slope_per_day, 0D) END"
    )
    eligible_trends = trends.filter(
        micros_between("first_seen", "last_seen") >= min_span
    )
    return eligible_trends.drop("first_seen").withColumn("days_left", days_left)
