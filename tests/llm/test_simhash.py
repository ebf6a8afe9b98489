"""Tests for SimHash near-duplicate grouping, validated against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from millrace.llm.simhash import (
    find_near_duplicate_edges,
    near_duplicate_groups,
    with_blocking_keys,
    remove_near_duplicates,
)
from tests.building import create_dataframe
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def _to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def _hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def _reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return _to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
        )
    )


def _reference_connected_components(nodes, edges) -> dict:
    components, edges = {node: node for node in nodes}, list(edges)
    while any(components[src] != components[dst] for src, dst in edges):
        for src, dst in edges:
            components[src] = components[dst] = min(components[src], components[dst])
    return components


def test_fingerprints_within_two_bits_share_a_blocking_key(spark):
    masks = [0, *(1 << i | 1 << j for i in range(64) for j in range(i + 1))]
    bases = [
        0,
        -1,
        *(_to_signed_int64(random.Random(seed).getrandbits(64)) for seed in range(4)),
    ]
    fingerprints = create_dataframe(
        spark,
        "fingerprint bigint",
        [(_to_signed_int64(base ^ mask),) for base in bases for mask in masks],
    )
    keys = dict(
        collect_rows(
            with_blocking_keys(fingerprints)
            .groupBy("fingerprint")
            .agg(F.collect_list("key"))
        )
    )
    assert all(
        set(keys[base]) & set(keys[_to_signed_int64(base ^ mask)])
        for base in bases
        for mask in masks
    )
    assert set(map(len, keys.values())) == {3, 8, 13, 18}
    assert not any(
        set(keys[left]) & set(keys[right]) for left, right in combinations(bases, 2)
    )


@pytest.mark.parametrize(
    ("max_distance", "crowded_bucket"), [(2, 1000), (2, 4), (2, 1), (1, 4)]
)
def test_connected_components_match_brute_force_for_any_bucket_threshold(
    spark, max_distance, crowded_bucket
):
    rng = random.Random(2)
    centers = [rng.getrandbits(64) for _ in range(4)]
    masks = (
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(0, 5)))
        for _ in range(400)
    )
    fingerprints = {_to_signed_int64(rng.choice(centers) ^ mask) for mask in masks}
    edges = collect_rows(
        find_near_duplicate_edges(
            create_dataframe(spark, "fingerprint bigint", zip(fingerprints)),
            max_distance,
            crowded_bucket,
        )
    )
    assert all(_hamming_distance(*edge) <= max_distance for edge in edges)
    close_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if _hamming_distance(*pair) <= max_distance
    ]
    assert _reference_connected_components(
        fingerprints, edges
    ) == _reference_connected_components(fingerprints, close_pairs)


def test_groups_match_brute_force(spark):
    texts = [*EDGE_CASE_TEXTS, "two  words", "a b c " * 20_000 + "d"]
    texts += [
        f"{generate_text(seed % 4, 400)} {generate_text(seed, seed % 7)}"
        for seed in range(60)
    ]
    fingerprints = list(map(_reference_simhash, texts))
    pairs = combinations(range(len(texts)), 2)
    close_pairs = [
        (left, right)
        for left, right in pairs
        if _hamming_distance(fingerprints[left], fingerprints[right]) <= 2
    ]
    components = _reference_connected_components(range(len(texts)), close_pairs)
    assert any(
        _hamming_distance(fingerprints[doc_id], fingerprints[root]) > 2
        for doc_id, root in components.items()
    )
    docs = documents(spark, texts).selectExpr("*", "1 AS fingerprint", "2 AS salt")
    assert_same_rows(
        near_duplicate_groups(docs),
        [(doc_id, fingerprints[doc_id], components[doc_id]) for doc_id in components],
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    first, second, third = (generate_text(seed, 3000) for seed in range(3))
    rows = [
        (5, first),
        (5, first),
        (9, first + " x"),
        (None, first),
        (9, second),
        (None, third),
        (7, None),
        (8, ""),
    ]
    docs = create_dataframe(spark, "doc_id bigint, text string", rows).selectExpr(
        "*", "1 AS rank", "2 AS key", "3 AS count"
    )
    expected = [(5, first), (9, second), (None, third), (7, None)]
    assert_same_rows(
        remove_near_duplicates(docs), [(*row, 1, 2, 3) for row in expected]
    )
    groups = near_duplicate_groups(docs).select("doc_id", "component_id")
    assert_same_rows(
        groups,
        [(5, 5), (5, 5), (9, 5), (None, 5), (9, 9), (None, None), (7, 7), (8, 7)],
    )


def test_empty_input(spark):
    assert_same_rows(near_duplicate_groups(documents(spark, [])), [])
    assert_same_rows(remove_near_duplicates(documents(spark, [])), [])
