"""Tests for top-k search, validated against brute-force scoring of all pairs."""

import random

import numpy as np
import pytest

from millrace.llm.ball_tree import HIGHEST, LOWEST, BallTree, TopKResults
from millrace.llm.queries import nearest_embeddings
from millrace.llm.top_k import quantise, top_k
from tests.building import create_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpus import assert_query_matches_sql

SCHEMA = "vec_id bigint, vector array<bigint>"


def _brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    rows = []
    for query_id, query in queries:
        dot_products = [
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        ]
        scores = sorted(
            (-max(LOWEST, min(score, HIGHEST)), vec_id)
            for score, vec_id in dot_products
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return rows


@pytest.mark.parametrize("shard_rows", [25, 1000])
def test_matches_brute_force_with_ties_and_heavily_duplicated_vector(spark, shard_rows):
    rng = random.Random(3)
    ids = rng.sample(range(-1000, 1000), 450)
    rows = [
        (
            vec_id,
            [rng.randint(-3, 3) for _ in range(4)] if vec_id % 3 else [3, 3, 0, -1],
        )
        for vec_id in ids
    ]
    queries = [*rows[::15], (5000, [0, 0, 0, 0])]
    result = top_k(
        create_dataframe(spark, SCHEMA, queries),
        create_dataframe(spark, SCHEMA, rows),
        7,
        shard_rows,
        12,
        leaf_rows=16,
    )
    assert_same_rows(result, _brute_force_top_k(queries, rows, 7))


def test_vector_edge_cases(spark):
    valid_rows = [
        (1, [2**30 + 1, 1]),
        (2, [2**30 + 1, 2]),
        (3, [HIGHEST]),
        (4, []),
        (5, [LOWEST, 1, 1]),
        (6, [1, -128]),
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        (6, [9, 9]),
        (None, [1, 1]),
        (7, None),
        (8, [1, None]),
    ]
    df = create_dataframe(spark, SCHEMA, rows).selectExpr(
        "*", "1 AS shard", "2 AS score"
    )
    assert_same_rows(
        top_k(df, df, 20, leaf_rows=2), _brute_force_top_k(valid_rows, valid_rows, 20)
    )
    assert_same_rows(top_k(df.limit(0), df, 3), [])
    assert_same_rows(top_k(df, df.limit(0), 3), [])


def test_quantise_rounds_down_and_rejects_non_finite_values(spark):
    vectors = [[-0.01, 0.5, 1e30], [float("nan")], [1.0, float("-inf")], [None], None]
    result = create_dataframe(spark, "vector array<float>", zip(vectors)).select(
        quantise("vector", 64).alias("vector")
    )
    assert_same_rows(result, [([-1, 32, HIGHEST],), *[(None,)] * 4])


def test_bounds_and_shared_threshold_prune_most_candidates():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.integers(-60, 60, (32, 16)), 128, axis=0) + rng.integers(
        -3, 4, (4096, 16)
    )
    tree = BallTree(np.arange(4096), vectors, 32)
    queries = vectors[::200]
    query_ids = np.arange(0, 4096, 200)
    results = TopKResults(
        5, np.full(len(queries), LOWEST), np.full(len(queries), HIGHEST)
    )
    n_scored = tree.search(queries, query_ids, results)
    n_scored_with_threshold = tree.search(
        queries, query_ids, TopKResults(5, results.scores[:, -1], results.ids[:, -1])
    )
    assert n_scored_with_threshold < n_scored < len(queries) * len(vectors) / 2


def test_query_matches_reference_sql(spark, sample_dir):
    assert_query_matches_sql(spark, nearest_embeddings, sample_dir)
