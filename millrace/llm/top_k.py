"""Exact top-k maximum inner product search, with one ball tree per shard.

Shards are searched in waves that grow eightfold. After each wave, every query's k-th result becomes a pruning threshold
for later shards, which return only better results. The rows shuffled per query therefore scale with the number of
waves rather than the number of shards.
"""

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from millrace.execution import (
    ensure_importable_on_workers,
    materialize,
    get_shuffle_partitions,
)
from millrace.llm.ball_tree import HIGHEST, LOWEST, BallTree, TopKResults, as_matrix

SHARD_ROWS = 2**13
BLOCK_QUERIES = 2**13
LEAF_ROWS = 2**7

_WAVE_GROWTH = 8
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantise(vector: Column | str, scale: float) -> Column:
    """Quantise each component to int64 as ``floor(scale * x)``. Return null if any component is null or not finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<bigint>")
    )
    valid = typed.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return materialize(valid.groupBy("vec_id").agg(F.min("vector").alias("vector")))


def _assign_hash_buckets(
    df: DataFrame, bucket_col: str, bucket_size: int
) -> tuple[DataFrame, int]:
    """Hash ``vec_id`` into buckets of about ``bucket_size`` rows. Return the DataFrame and the number of buckets."""
    n_buckets = max(1, -(-df.count() // bucket_size))
    return (
        df.withColumn(
            bucket_col, F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)).cast("int")
        ),
        n_buckets,
    )


def _replicate_rows(df: DataFrame, bucket_col: str, bucket_ids: range) -> DataFrame:
    return df.withColumn(
        bucket_col, F.explode(F.sequence(F.lit(bucket_ids[0]), F.lit(bucket_ids[-1])))
    )


def _iter_shard_waves(n_shards: int) -> Iterator[range]:
    start = 0
    while start < n_shards:
        yield (wave := range(start, min(n_shards, max(1, start * _WAVE_GROWTH))))
        start = wave.stop


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
    leaf_rows: int = LEAF_ROWS,
) -> DataFrame:
    """Return the top ``k`` candidates per query by inner product: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``, e.g. from ``quantise``. Ranks start at 1, ties go to the lower
    id, and a query never matches its own id. Rows with a null id, vector or component are dropped, and duplicate ids
    keep the minimum vector. Shorter vectors are zero-padded. Scores are exact and saturate at the int64 limits.
    A task holds one shard of about ``shard_rows`` candidates and one block of about ``block_queries`` queries.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    if min(k, shard_rows, block_queries, leaf_rows) < 1:
        raise ValueError(
            "k and the sizes of shards, blocks and leaves must be positive"
        )
    spark = candidates.sparkSession
    ensure_importable_on_workers(spark)

    def build_tree(shard: pa.Table) -> pa.Table:
        tree = BallTree(
            shard["vec_id"].to_numpy(), as_matrix(shard["vector"]), leaf_rows
        )
        return pa.table({"shard": shard["shard"][:1], "tree": [pickle.dumps(tree)]})

    def search_tree(trees: pa.Table, block: pa.Table) -> pa.Table:
        query_ids = block["query_id"].to_numpy()
        threshold_ids = block["floor_id"].fill_null(HIGHEST).to_numpy()
        threshold_scores = block["floor_score"].fill_null(LOWEST).to_numpy()
        results = TopKResults(k, threshold_scores, threshold_ids)
        if len(trees) and len(block):
            pickle.loads(trees["tree"][0].as_py()).search(
                as_matrix(block["vector"]), query_ids, results
            )
        hits = np.nonzero(
            (results.ids != threshold_ids[:, None])
            | (results.scores != threshold_scores[:, None])
        )
        return pa.table(
            {
                "query_id": query_ids[hits[0]],
                "vec_id": results.ids[hits],
                "score": results.scores[hits],
            }
        )

    # A (shard, block) pair is small but CPU-heavy, so set the partition count to stop Spark coalescing by size.
    def group_by_pair(df: DataFrame) -> GroupedData:
        return df.repartition(get_shuffle_partitions(spark), "shard", "block").groupBy(
            "shard", "block"
        )

    shards, n_shards = _assign_hash_buckets(
        _prepare_vectors(candidates), "shard", shard_rows
    )
    blocks, n_blocks = _assign_hash_buckets(
        _prepare_vectors(queries), "block", block_queries
    )
    trees = materialize(
        shards.groupBy("shard").applyInArrow(build_tree, "shard int, tree binary")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    top_hits = (
        spark.range(0)
        .selectExpr("id AS query_id", "id AS vec_id", "id AS score", "int(id) AS rank")
        .limit(0)
    )
    for wave in _iter_shard_waves(n_shards):
        thresholds = top_hits.filter(F.col("rank") == k).selectExpr(
            "query_id", "score AS floor_score", "vec_id AS floor_id"
        )
        wave_queries = blocks.withColumnRenamed("vec_id", "query_id").join(
            thresholds, "query_id", "left"
        )
        wave_trees = _replicate_rows(
            trees.filter(F.col("shard").between(wave[0], wave[-1])),
            "block",
            range(n_blocks),
        )
        wave_hits = (
            group_by_pair(wave_trees)
            .cogroup(group_by_pair(_replicate_rows(wave_queries, "shard", wave)))
            .applyInArrow(search_tree, _RESULT_SCHEMA)
        )
        top_hits = materialize(
            top_hits.drop("rank")
            .union(wave_hits)
            .withColumn("rank", rank)
            .filter(F.col("rank") <= k)
        )
    return top_hits.select("query_id", "rank", "vec_id", "score")
