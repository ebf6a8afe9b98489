"""Skew-resistant operators on ordered rows that avoid processing all rows of a key in one task.

A window partitioned by sender or sensor sorts the key's entire history in a single task. These operators produce
the same results by splitting each history into blocks, processing them in parallel and merging across boundaries.
"""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from millrace.execution import materialize, get_shuffle_partitions
from millrace.functions.times import floor_to
from millrace.operators.hot_keys import LookupTable

# Maps column names to aggregates that can be reapplied to their partial results, such as F.min, F.max or F.sum.
Measures = Mapping[str, Callable[[str], Column]]

# A key with 10^11 rows has about 25 million block boundaries, which one task can process in a minute or two.
BLOCK_ROWS = 2**12

# Groups with at most this many rows are not worth splitting.
MIN_CROWD = 2**14
SLICES_PER_TASK = 16

SORT_INDEX = "_line"
SLICE = "_slice"

_RANK_ACCURACY = 10_000
_BLOCK = "_block"
_POSITION = "_position"
# monotonically_increasing_id stores the row index in this many low bits and the partition ID in the upper bits.
_ROW_INDEX_BITS = 33


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _with_sort_index(rows: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Add an index that increases with ``order_by``, with gaps between partitions. The ordering must have no ties.

    Range partitioning on the full sort key is balanced for any distribution, even if most rows share a key and a
    timestamp. A retried task sorts the same range and produces the same indexes. However, the range bounds are
    resampled for every action, so the result must be used in only one action.
    """
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn(name, F.monotonically_increasing_id())


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[str], name: str = "position"
) -> DataFrame:
    """Add a consecutive, zero-based row number ordered by ``order_by``, which must have no ties.

    Collects one count per range partition, of which there are at most ``spark.sql.shuffle.partitions``.
    """
    indexed_df = materialize(_with_sort_index(rows, order_by, name))
    partition_id = F.shiftright(name, _ROW_INDEX_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate((sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0)
    )
    offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[partition_id]
    return indexed_df.withColumn(
        name, offset + F.col(name).bitwiseAND(2**_ROW_INDEX_BITS - 1)
    )


def collect_rows_at_ranks(
    rows: DataFrame, order_by: Sequence[str], ranks: Collection[int]
) -> list[Row]:
    """Collect the rows at a few zero-based ``ranks``. ``order_by`` must start with a numeric column and have no ties.

    A quantile sketch gives lower and upper bounds for each rank, and only the few rows within them are sorted.
    """
    if not ranks:
        return []
    ranks, sort_col, count = sorted(ranks), F.col(order_by[0]), rows.count()
    margin = 2 / _RANK_ACCURACY + 2 / count
    quantiles = [
        min(max(rank / count + delta, 0.0), 1.0)
        for rank in ranks
        for delta in (-margin, margin)
    ]
    bounds = rows.agg(F.percentile_approx(sort_col, quantiles, _RANK_ACCURACY)).first()[
        0
    ]
    lows, highs = bounds[0::2], bounds[1::2]
    is_candidate = F.greatest(
        F.lit(False), *[sort_col.between(low, high) for low, high in zip(lows, highs)]
    )
    offsets = (
        rows.filter(~is_candidate)
        .agg(*[F.count_if(sort_col < low) for low in lows])
        .first()
    )
    candidates_df = with_global_row_number(
        rows.filter(is_candidate), order_by, SORT_INDEX
    )
    matched_df = candidates_df.filter(
        F.col(SORT_INDEX).isin([rank - offset for rank, offset in zip(ranks, offsets)])
    )
    return sorted(matched_df.collect(), key=lambda row: row[SORT_INDEX])


def split_skewed_groups(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit an average-sized partition and skewed groups (``None`` if there are none).

    Skewed rows get a ``SORT_INDEX`` that increases with ``order_by``, which must have no ties, and a ``SLICE`` that
    buckets consecutive indexes. Slices are sized by row count, so they are balanced for any distribution over time.
    """
    rows = materialize(rows)
    group_key = F.struct(*keys).alias("_group")
    sizes_df = rows.groupBy(*keys).agg(F.count("*").alias("_size"))
    max_size, total_rows = sizes_df.agg(
        F.zeroifnull(F.max("_size")), F.zeroifnull(F.sum("_size"))
    ).first()
    threshold = max(MIN_CROWD, total_rows // get_shuffle_partitions(rows.sparkSession))
    if max_size <= threshold:
        return rows, None
    hot_keys = LookupTable(
        sizes_df.filter(F.col("_size") > threshold).select(group_key), ["_group"]
    )
    keyed_df = rows.select("*", group_key)
    indexed_df = materialize(
        _with_sort_index(
            hot_keys.join_to(keyed_df, "left_semi").drop("_group"),
            [*keys, *order_by],
            SORT_INDEX,
        )
    )
    sliced_df = indexed_df.withColumn(
        SLICE, floor_to(F.col(SORT_INDEX), -(-threshold // SLICES_PER_TASK))
    )
    return hot_keys.join_to(keyed_df, "left_anti").drop("_group"), sliced_df


def replicate_to_later_blocks(
    rows: DataFrame, position: str, max_distance: int, block: int, name: str
) -> DataFrame:
    """Emit each row in its own block (``_copy`` 0) and replicate it to every later block within ``max_distance``."""
    pos = F.col(position)
    blocks = F.sequence(
        floor_to(pos, block),
        floor_to(pos + max_distance, block),
        F.lit(block).cast("long"),
    )
    return rows.select("*", F.posexplode(blocks).alias("_copy", name))


def with_lag(
    rows: DataFrame,
    keys: Sequence[str],
    position: Column,
    max_distance: int,
    block: int,
    **values: Column,
) -> DataFrame:
    """Add ``values`` from the key's previous row, or null if its ``position`` is more than ``max_distance`` lower.

    Positions must be integers, unique per key and sparse enough that a ``block`` holds few rows. Rows within
    ``max_distance`` of a block's end are replicated to the next block, so only one shuffle is needed. Negate the
    position to get the next row (lead) instead.
    """
    pos = F.col(_POSITION)
    replicated_df = replicate_to_later_blocks(
        rows.withColumn(_POSITION, position), _POSITION, max_distance, block, _BLOCK
    )
    block_window = Window.partitionBy(_BLOCK, *keys).orderBy(pos)
    is_in_range = pos - F.lag(pos).over(block_window) <= max_distance
    lag_cols = {
        name: F.when(is_in_range, F.lag(value).over(block_window))
        for name, value in values.items()
    }
    return (
        replicated_df.withColumns(lag_cols)
        .filter("_copy = 0")
        .drop("_copy", _BLOCK, _POSITION)
    )


def with_preceding_max(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    block: int = BLOCK_ROWS,
    **values: Column,
) -> DataFrame:
    """Add the maximum of each of ``values`` over all rows with the same key and a lower ``position``.

    Positions must be integers and unique per key, so no block has more than ``block`` rows. The window over the
    entire key processes only one row per block.
    """
    blocked_df = rows.withColumn(_BLOCK, floor_to(F.col(position), block))
    preceding_blocks = _preceding_frame(Window.partitionBy(*keys).orderBy(_BLOCK))
    preceding_rows = _preceding_frame(
        Window.partitionBy(*keys, _BLOCK).orderBy(position)
    )
    block_max_df = blocked_df.groupBy(*keys, _BLOCK).agg(
        *[F.max(value).alias(name) for name, value in values.items()]
    )
    preceding_max_df = block_max_df.withColumns(
        {name: F.max(name).over(preceding_blocks) for name in values}
    )
    max_cols = {
        name: F.greatest(F.max(value).over(preceding_rows), name)
        for name, value in values.items()
    }
    return blocked_df.join(preceding_max_df, [*keys, _BLOCK]).withColumns(max_cols)


def _build_run_aggregates(value: str, measures: Measures) -> list[Column]:
    return [
        F.any_value(value, True).alias(value),
        *[agg_fn(name).alias(name) for name, agg_fn in measures.items()],
    ]


def _pieces(
    blocked_df: DataFrame, keys: Sequence[str], value: str, measures: Measures
) -> DataFrame:
    """Aggregate the partial runs in each block, numbered from 1 as ``_piece``. A block's leading nulls are piece 0."""
    current = F.col(value)
    block_window = Window.partitionBy(_BLOCK, *keys).orderBy(_POSITION)
    is_run_start = current.isNotNull() & ~current.eqNullSafe(
        F.last(current, True).over(_preceding_frame(block_window))
    )
    return (
        blocked_df.withColumn("_starts", is_run_start.cast("int"))
        .withColumn("_piece", F.sum("_starts").over(_cumulative_frame(block_window)))
        .groupBy(_BLOCK, *keys, "_piece")
        .agg(*_build_run_aggregates(value, measures))
    )


def _summarize_block_boundaries(
    partial_runs_df: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Return, per block, whether its first partial run ``_continues`` the previous run, along with run counts."""
    key_window = Window.partitionBy(*keys).orderBy(_BLOCK)
    continues_run = F.coalesce(
        F.col("_first") == F.last("_last", True).over(_preceding_frame(key_window)),
        F.lit(False),
    )
    new_run_count = F.sum(F.col("_pieces") - F.col("_continues"))
    return (
        partial_runs_df.groupBy(_BLOCK, *keys)
        .agg(
            F.max(F.when(F.col("_piece") == 1, F.col(value))).alias("_first"),
            F.max_by(value, "_piece").alias("_last"),
            F.max("_piece").alias("_pieces"),
        )
        .withColumn("_continues", continues_run.cast("int"))
        .select(
            _BLOCK,
            *keys,
            "_continues",
            F.zeroifnull(new_run_count.over(_preceding_frame(key_window))).alias(
                "_runs_before"
            ),
            new_run_count.over(Window.partitionBy(*keys)).alias("_all_runs"),
        )
    )


def _find_runs(
    blocked_df: DataFrame,
    keys: Sequence[str],
    value: str,
    measures: Measures,
    having: Column | None = None,
) -> DataFrame:
    partial_runs_df = _pieces(blocked_df, keys, value, measures)
    if having is not None:
        local_run_no = F.col("_piece")
        is_at_boundary = (local_run_no <= 1) | (
            local_run_no == F.max(local_run_no).over(Window.partitionBy(_BLOCK, *keys))
        )
        partial_runs_df = partial_runs_df.withColumn(
            "_is_needed", is_at_boundary | having
        ).filter("_is_needed")
    partial_runs_df = materialize(partial_runs_df)
    run_no = F.expr("_runs_before + greatest(_piece - _continues, 0)")
    runs_df = (
        partial_runs_df.join(
            _summarize_block_boundaries(partial_runs_df, keys, value), [_BLOCK, *keys]
        )
        .filter(run_no > 0)
        .groupBy(
            run_no.alias("run_no"),
            *keys,
            (run_no == F.col("_all_runs")).alias("is_last"),
        )
        .agg(*_build_run_aggregates(value, measures))
    )
    return runs_df if having is None else runs_df.filter(having)


def find_runs_by_time(
    rows: DataFrame,
    keys: Sequence[str],
    moment: Column,
    period: int,
    value: str,
    measures: Measures,
    having: Column | None = None,
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows with equal ``value``. Nulls continue a run.

    The output has the keys, a one-based ``run_no``, ``is_last``, the value and the ``measures``. Only runs that
    satisfy ``having`` are returned, and most others are filtered out before the blocks are merged. A block is one
    ``period`` of a key, or a slice of that period if it is skewed.
    """
    bucketed_df = rows.withColumns(
        {_POSITION: moment, "_period": floor_to(moment, period)}
    )
    regular_df, skewed_df = split_skewed_groups(
        bucketed_df, [*keys, "_period"], [_POSITION]
    )
    sliced_df = regular_df.withColumn(SLICE, F.lit(0).cast("long"))
    if skewed_df is not None:
        sliced_df = sliced_df.unionByName(skewed_df.drop(SORT_INDEX))
    return _find_runs(
        sliced_df.withColumn(_BLOCK, F.struct("_period", SLICE)),
        keys,
        value,
        measures,
        having,
    )


def find_runs_by_order(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    measures: Measures,
) -> DataFrame:
    """Find runs like ``find_runs_by_time``, but for arbitrary ``order_by`` columns.

    The sort key values are returned in the ``start`` and ``next_start`` structs. A key that is not skewed forms a
    single block, so its runs need no merging across block boundaries.
    """
    regular_df, skewed_df = split_skewed_groups(rows, keys, order_by)
    position_cols = dict.fromkeys(["start", _POSITION], F.struct(*order_by))
    measures = {"start": F.min, **measures}
    next_start = (
        F.lead("start")
        .over(Window.partitionBy(_BLOCK, *keys).orderBy("_piece"))
        .alias("next_start")
    )
    block_runs_df = _pieces(
        regular_df.withColumns({**position_cols, _BLOCK: F.lit(0)}),
        keys,
        value,
        measures,
    ).filter("_piece > 0")
    regular_runs_df = block_runs_df.select(
        *keys, F.col("_piece").alias("run_no"), value, *measures, next_start
    )
    if skewed_df is None:
        return regular_runs_df
    skewed_runs_df = _find_runs(
        skewed_df.withColumns({**position_cols, _BLOCK: F.col(SLICE)}),
        keys,
        value,
        measures,
    ).drop("is_last")
    return regular_runs_df.unionByName(
        with_lag(
            skewed_runs_df,
            keys,
            -F.col("run_no"),
            1,
            BLOCK_ROWS,
            next_start=F.col("start"),
        )
    )
