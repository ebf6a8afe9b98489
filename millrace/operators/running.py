"""Skew-tolerant running aggregates over ordered groups.

A window sorts each group in one task. Here a *skewed* group, one with more than a task's even share of all rows,
is split into slices by row count. Each slice is aggregated independently, and one partial aggregate per slice is
propagated across slice boundaries. All other groups use a regular window, with a single shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from millrace.execution import get_shuffle_partitions
from millrace.operators.hot_keys import LookupTable
from millrace.operators.sequences import (
    SORT_INDEX,
    SLICE,
    SLICES_PER_TASK,
    split_skewed_groups,
    replicate_to_later_blocks,
)


class RunningAggregate(NamedTuple):
    """A mergeable aggregate that is null for an empty frame.

    ``over`` evaluates it over a window frame. ``from_parts`` merges two partial aggregates, taking the one nearer
    the current row first.
    """

    over: Callable[[WindowSpec], Column]
    from_parts: Callable[[Column, Column], Column]

    def joined(self, near: Column, far: Column) -> Column:
        return (
            F.when(near.isNull(), far)
            .when(far.isNull(), near)
            .otherwise(self.from_parts(near, far))
        )


def total(value: Column) -> RunningAggregate:
    return RunningAggregate(F.sum(value).over, add)


def greatest(value: Column) -> RunningAggregate:
    return RunningAggregate(F.max(value).over, F.greatest)


def nearest_non_null(value: Column) -> RunningAggregate:
    """Build a running aggregate that returns the nearest non-null value."""
    return RunningAggregate(F.last(value, True).over, lambda near, _: near)


def moments(value: Column) -> RunningAggregate:
    """Build a running aggregate of the count ``n``, ``mean`` and ``variance``.

    Merging avoids subtracting large sums (catastrophic cancellation), so constant values have zero variance.
    """

    def build_stats_struct(n: Column, mean: Column, variance: Column) -> Column:
        return F.when(
            n > 0,
            F.struct(n.alias("n"), mean.alias("mean"), variance.alias("variance")),
        )

    def merge_stats(near: Column, far: Column) -> Column:
        n = near["n"] + far["n"]
        delta = near["mean"] - far["mean"]
        weight = near["n"] / n
        variance = weight * near["variance"] + (1 - weight) * (
            far["variance"] + weight * delta * delta
        )
        return build_stats_struct(n, far["mean"] + weight * delta, variance)

    return RunningAggregate(
        lambda frame: build_stats_struct(
            *(agg_fn(value).over(frame) for agg_fn in (F.count, F.avg, F.var_pop))
        ),
        merge_stats,
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    preceding: Mapping[str, RunningAggregate],
    following: Mapping[str, RunningAggregate] | None = None,
) -> DataFrame:
    """Add aggregates over the group's ``preceding`` and ``following`` rows. ``order_cols`` must leave no ties."""
    scan_specs = [(F.asc, F.max_by, preceding), (F.desc, F.min_by, following or {})]

    def build_window_exprs(
        partition_cols: Sequence[str], sort_cols: Sequence[str], frame_end: int
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).rowsBetween(
            Window.unboundedPreceding, frame_end
        )
        return {
            name: agg.over(window.orderBy(*map(direction, sort_cols)))
            for direction, _, aggregates in scan_specs
            for name, agg in aggregates.items()
        }

    unskewed_df, skewed_df = split_skewed_groups(rows, keys, order_cols)
    unskewed_result_df = unskewed_df.withColumns(
        build_window_exprs(keys, order_cols, -1)
    )
    if skewed_df is None:
        return unskewed_result_df

    slice_key = [*keys, SLICE]
    all_aggregates = {**preceding, **(following or {})}
    slice_aggs = [
        pick_last(name, SORT_INDEX).alias(name)
        for _, pick_last, aggregates in scan_specs
        for name in aggregates
    ]
    slices_df = (
        skewed_df.withColumns(build_window_exprs(slice_key, [SORT_INDEX], 0))
        .groupBy(slice_key)
        .agg(*slice_aggs)
    )
    for direction, _, aggregates in scan_specs:
        slices_df = _prefix_scan_slices(
            slices_df, Window.partitionBy(*keys).orderBy(direction(SLICE)), aggregates
        )
    prefix_lookup = LookupTable(
        slices_df.select(
            F.struct(slice_key).alias("_place"), F.struct(*all_aggregates).alias("_far")
        ),
        ["_place"],
    )
    partial_df = skewed_df.withColumns(
        {
            **build_window_exprs(slice_key, [SORT_INDEX], -1),
            "_place": F.struct(slice_key),
        }
    )
    merged_exprs = {
        name: agg.joined(F.col(name), F.col("_far")[name])
        for name, agg in all_aggregates.items()
    }
    return unskewed_result_df.union(
        prefix_lookup.join_to(partial_df)
        .withColumns(merged_exprs)
        .select(unskewed_result_df.columns)
    )


def _prefix_scan_slices(
    slices_df: DataFrame, window: WindowSpec, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Compute an exclusive prefix scan of the per-slice aggregates. Each step doubles the number of slices covered."""
    max_slices = 2 * SLICES_PER_TASK * get_shuffle_partitions(slices_df.sparkSession)
    for step in range(max_slices.bit_length()):
        lagged_aggs = {name: F.lag(name, 2**step).over(window) for name in aggregates}
        slices_df = slices_df.withColumns(
            {
                name: aggregates[name].joined(F.col(name), lagged_aggs[name])
                for name in aggregates
            }
        )
    return slices_df.withColumns(
        {name: F.lag(name).over(window) for name in aggregates}
    )


def with_lag_by_order(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str], **values: Column
) -> DataFrame:
    """Add ``values`` from the previous row with the same key, ordered by ``order_cols``, with no lookback limit."""
    values_struct = F.struct(*[value.alias(name) for name, value in values.items()])
    lagged_df = with_running_aggregates(
        rows, keys, order_cols, {"_previous": nearest_non_null(values_struct)}
    )
    return lagged_df.withColumns(
        {name: F.col("_previous")[name] for name in values}
    ).drop("_previous")


def with_lag_by_time(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: Column,
    max_lookback: int,
    block_size: int,
    **values: Column
) -> DataFrame:
    """Add ``values`` from the previous row with the same key, or null if it is more than ``max_lookback`` earlier.

    ``time_col`` must be unique within a key. Rows are also partitioned into time blocks of ``block_size``, which
    makes skew rare. Negate ``time_col`` to get the next row (lead) instead.
    """
    replicated_df = replicate_to_later_blocks(
        rows.withColumn("_moment", time_col),
        "_moment",
        max_lookback,
        block_size,
        "_period",
    )
    lagged_df = with_lag_by_order(
        replicated_df,
        ["_period", *keys],
        ["_moment"],
        _earlier=F.col("_moment"),
        **values
    )
    is_within_lookback = F.col("_moment") - F.col("_earlier") <= max_lookback
    result_df = lagged_df.filter("_copy = 0").withColumns(
        {name: F.when(is_within_lookback, F.col(name)) for name in values}
    )
    return result_df.drop("_copy", "_period", "_moment", "_earlier")
