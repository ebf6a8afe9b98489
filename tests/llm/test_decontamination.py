"""Test benchmark decontamination against brute-force reference implementations."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.automaton import SuffixAutomaton
from millrace.llm.decontamination import (
    ContaminationThresholds,
    decontaminate,
    with_contamination,
)
from millrace.llm.queries import benchmark_overlap
from tests.building import create_dataframe
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_query_matches_sql,
    documents,
    generate_text,
)

ITEM_SCHEMA = "item_id bigint, text string"


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=25))
def test_automaton_finds_longest_match_at_each_position(sequences, text):
    automaton = SuffixAutomaton()
    for sequence in sequences:
        automaton.add(sequence.encode())
    expected = [
        max(
            (
                size
                for size in range(end + 1)
                if any(text[end - size : end] in seq for seq in sequences)
            ),
            default=0,
        )
        for end in range(1, len(text) + 1)
    ]
    assert [
        length for _, length in automaton.longest_matches(text.encode())
    ] == expected


def _words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def _brute_force_contamination(
    text: str | None, items: list[tuple], ngram_size: int
) -> tuple:
    words = _words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_words = _words(item)
        size = min(ngram_size, len(item_words))
        ngrams = [
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
        ]
        for start in range(len(words) - size + 1):
            if size and words[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add("" if item_id is None else str(item_id))
    return (
        len(words),
        len(hit_positions),
        sorted(matched_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("shard_chars", [150, 10_000])
def test_contamination_matches_brute_force_regardless_of_shard_size(spark, shard_chars):
    rng = random.Random(1)

    def make_text(n_words: int) -> str:
        return "".join(
            rng.choice("aAbcdéÉ") + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(n_words)
        )

    items = [
        (item_id, make_text(rng.choice([2, 3, 4, 5, 12]))) for item_id in range(25)
    ]
    items += [
        items[0],
        (100, items[1][1]),
        (None, "one"),
        (30, None),
        (31, "..."),
        (9, "東京 🔥"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_text(rng.randint(1, 120)) for _ in range(60)),
        items[2][1],
        items[2][1],
    ]
    result = with_contamination(
        documents(spark, texts),
        create_dataframe(spark, ITEM_SCHEMA, items),
        ContaminationThresholds(4),
        shard_chars=shard_chars,
    )
    expected = [
        (doc_id, *_brute_force_contamination(text, items, 4))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        result.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        expected,
    )


def test_automata_are_built_in_tasks_and_not_broadcast(spark, monkeypatch):
    texts = [generate_text(seed, 20) for seed in range(6)]
    docs = documents(spark, texts)
    items = create_dataframe(spark, ITEM_SCHEMA, enumerate(texts))
    monkeypatch.setattr(
        SuffixAutomaton, "add", lambda *_: pytest.fail("built outside a task")
    )
    monkeypatch.setattr(
        spark.sparkContext, "broadcast", lambda *_: pytest.fail("broadcast")
    )
    result = with_contamination(docs, items, shard_chars=300).select(
        "doc_id", "n_hit", "item_ids"
    )
    assert_same_rows(result, [(doc_id, 20, [str(doc_id)]) for doc_id in range(6)])


def test_removes_long_spans_and_drops_documents_at_five_percent_overlap(spark):
    item = " ".join(f"w{i}" for i in range(30))
    ngram = item.upper()[: item.index(" w13")]
    filler = "é " * 247
    long_filler = "é " * 1_000_000
    texts = [
        filler + ngram,
        f"{filler}{ngram}. x",
        f"{long_filler}({item})",
        ngram[3:],
        filler + "so short",
        None,
    ]
    docs = documents(spark, texts).selectExpr(
        "*", "1 AS row", "2 AS contaminated", "3 AS clean_text"
    )
    items = create_dataframe(spark, ITEM_SCHEMA, [(1, item), (2, "So short!")])
    expected = [
        (1, f"{filler}. x"),
        (2, f"{long_filler}()"),
        (3, texts[3]),
        (4, texts[4]),
        (5, None),
    ]
    assert_same_rows(decontaminate(docs, items), [(*row, 1, 2, 3) for row in expected])
    result = (
        with_contamination(docs, items)
        .filter("doc_id IN (0, 2)")
        .select("longest_match", "removed_spans")
    )
    assert_same_rows(
        result, [(13, [(494, len(texts[0]))]), (30, [(2_000_001, len(texts[2]) - 1)])]
    )


def test_handles_empty_inputs_and_avoids_shuffle(spark):
    docs = create_dataframe(
        spark, "doc_id bigint, text string", [(None, generate_text(0, 20))] * 2
    )
    items = create_dataframe(spark, ITEM_SCHEMA, [])
    result = with_contamination(docs, items)
    assert_same_rows(
        result.select("n_words", "n_hit", "contaminated"), [(20, 0, False)] * 2
    )
    assert "Exchange" not in get_physical_plan(result)
    assert_same_rows(
        with_contamination(docs.limit(0), docs.toDF("item_id", "text")), []
    )
    assert_same_rows(
        with_contamination(
            documents(spark, [None]), docs.toDF("item_id", "text")
        ).select("n_hit"),
        [(0,)],
    )


def test_benchmark_overlap_matches_reference_sql(spark, larger_sample_dir):
    assert_query_matches_sql(spark, benchmark_overlap, larger_sample_dir)
