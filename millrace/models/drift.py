"""Detect gradual wear and calibration drift by comparing each channel's recent and past distributions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.running import total, with_running_aggregates

_CHANNEL_KEYS = ["address", "channel"]
_SIDES = ("past", "recent")


def compute_distribution_drift(past: DataFrame, recent: DataFrame) -> DataFrame:
    """Return counts, lower medians and the Kolmogorov-Smirnov distance for each sensor channel in both inputs.

    All statistics are exact. Equal values are aggregated before sorting, and skewed channels are split into slices.
    """
    columns = [*_CHANNEL_KEYS, "channel_value"]
    value = F.col("channel_value")
    combined = past.select(*columns, F.lit("past").alias("side")).union(
        recent.select(*columns, F.lit("recent"))
    )
    counts = combined.groupBy(columns).agg(
        *[F.count_if(F.col("side") == side).alias(side) for side in _SIDES]
    )
    below_aggs, above_aggs = (
        {f"{side}_{suffix}": total(F.col(side)) for side in _SIDES}
        for suffix in ("below", "above")
    )
    ranked = with_running_aggregates(
        counts, _CHANNEL_KEYS, ["channel_value"], below_aggs, above_aggs
    )

    rank = {side: F.zeroifnull(f"{side}_below") + F.col(side) for side in _SIDES}
    size = {side: rank[side] + F.zeroifnull(f"{side}_above") for side in _SIDES}
    return (
        ranked.filter((size["past"] > 0) & (size["recent"] > 0))
        .groupBy(_CHANNEL_KEYS)
        .agg(
            *[F.sum(side).alias(f"{side}_n") for side in _SIDES],
            *[
                F.min(F.when(2 * rank[side] >= size[side], value)).alias(
                    f"{side}_median"
                )
                for side in _SIDES
            ],
            F.max(
                F.abs(rank["past"] / size["past"] - rank["recent"] / size["recent"])
            ).alias("distance"),
        )
    )
