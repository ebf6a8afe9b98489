"""Tests for toxicity tagging against brute-force enumeration and scoring against held-out labels. Insults are made up."""

from itertools import pairwise, product

import numpy as np
import pytest

from millrace.llm.crf import forward_backward
from millrace.llm.queries import toxicity_scores
from millrace.llm.tables import read_table
from millrace.llm.toxicity import (
    THRESHOLD,
    fit_toxicity,
    sample_training_data,
    with_toxicity,
    remove_toxic_docs,
)
from tests.building import create_dataframe
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, write_corpus

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["snarg", "blort", "krunk"]


def _make_text(number: int) -> str:
    insult = "" if number % 5 else f"{INSULTS[number % 3]} {INSULTS[number // 3 % 3]}"
    return f"{generate_text(number, 30)} {insult} {generate_text(1000 + number, 10)}"


@pytest.fixture(scope="module")
def model(spark):
    labels = [
        *((doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)),
        (None, 1),
        (1, None),
        (999, 1),
    ]
    return fit_toxicity(
        documents(spark, map(_make_text, range(200))),
        create_dataframe(spark, LABEL_SCHEMA, labels),
    )


@pytest.mark.parametrize("coupling", [0.1, 1, 30])
def test_forward_backward_matches_brute_force_enumeration(coupling):
    offsets = np.array([0, 0, 9, 10, 10, 21, 30, 30])
    odds = np.exp(np.random.default_rng(0).normal(-1, 2, offsets[-1]))
    marginals, pairs, log_z = [], 0, 0
    for start, stop in pairwise(offsets):
        tags = np.array(list(product([0, 1], repeat=stop - start)))
        adjacent_pairs = (tags[:, 1:] * tags[:, :-1]).sum(axis=1)
        weights = (odds[start:stop] ** tags).prod(axis=1) * float(
            coupling
        ) ** adjacent_pairs
        marginals += list(weights @ tags / weights.sum())
        pairs = pairs + weights @ adjacent_pairs / weights.sum()
        log_z = log_z + np.log(weights.sum())
    actual = forward_backward(odds, offsets, coupling)
    assert [*actual[0], *actual[1:]] == pytest.approx([*marginals, pairs, log_z])


def test_detects_trailing_spans_with_code_point_offsets(spark, model):
    clean_texts = [generate_text(900, 5), generate_text(901, 1000) * 500]
    toxic_texts = [f"🔥 {text} SNARG, blort. Bade “krunk”" for text in clean_texts]
    result = with_toxicity(
        documents(spark, [*toxic_texts, *clean_texts]), model
    ).select("doc_id", "score", "spans")
    for doc_id, score, spans in collect_rows(result):
        assert (score >= THRESHOLD) == (doc_id < 2)
        assert [toxic_texts[doc_id][start:stop] for start, stop in spans] == [
            "SNARG, blort",
            "“krunk”",
        ] * (doc_id < 2)


def test_scores_edge_case_rows_as_non_toxic_without_shuffle(spark, model):
    rows = [(None, text, "clash") for text in EDGE_CASE_TEXTS * 2]
    docs = create_dataframe(
        spark,
        "doc_id bigint, text string, score string",
        [*rows, (1, "snarg krunk", "")],
    )
    assert_same_rows(remove_toxic_docs(docs, model), rows)
    assert_same_rows(
        with_toxicity(docs, model).filter("NOT score BETWEEN 0 AND 1 OR score IS NULL"),
        [],
    )
    assert "Exchange" not in get_physical_plan(with_toxicity(docs, model))
    assert_same_rows(with_toxicity(docs.limit(0), model), [])


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(1, 1)]])
def test_keeps_all_docs_when_trained_without_toxic_examples(spark, labels):
    docs = documents(spark, ["snarg blort", None])
    assert (
        remove_toxic_docs(
            docs, fit_toxicity(docs, create_dataframe(spark, LABEL_SCHEMA, labels))
        ).count()
        == 2
    )


def test_span_annotations_provide_word_level_labels(spark):
    texts = [
        (
            f"é you utter fopdoodle, {generate_text(doc_id, 20)}"
            if doc_id < 9
            else generate_text(doc_id, 20)
        )
        for doc_id in range(40)
    ]
    labels = [
        (doc_id, int(doc_id < 9), [{"start": 6, "stop": 21}] * (doc_id < 9))
        for doc_id in range(40)
    ]
    labels_df = create_dataframe(
        spark, f"{LABEL_SCHEMA}, spans array<struct<start: int, stop: int>>", labels
    )
    result = with_toxicity(
        documents(spark, ["you utter fopdoodle"]),
        fit_toxicity(documents(spark, texts), labels_df),
    )
    assert collect_rows(result.select("spans")) == [([(4, 19)],)]


def test_training_sample_respects_row_and_byte_limits(spark):
    docs = documents(spark, ["ten bytes."] * 50)
    labels = create_dataframe(
        spark, LABEL_SCHEMA, [(doc_id, 0) for doc_id in range(50)]
    )
    for *limits, expected_count in [(7, 1000, 10, 7), (7, 45, 10, 4), (7, 1000, 9, 0)]:
        assert (
            sample_training_data(docs, labels, "doc_id", "text", *limits).count()
            == expected_count
        )


def test_held_out_f1_meets_threshold(spark, larger_sample_dir):
    scored_df = toxicity_scores(spark, larger_sample_dir).join(
        read_table(spark, larger_sample_dir, "labels"), "doc_id"
    )
    f1 = "2 * sum(predicted * toxic) / sum(predicted + toxic)"
    assert scored_df.filter("held_out").selectExpr(f1).first()[0] >= 0.85


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = [
        row[0]
        for row in collect_rows(spark.range(200).filter("crc32(string(id)) % 4 = 2"))
    ]
    docs = [
        (
            doc_id,
            generate_text(doc_id, 9) + " snarg blort" * (doc_id in held_out),
            "",
            "",
            0,
        )
        for doc_id in range(200)
    ]
    labels = [(doc_id, 0, int(doc_id in held_out)) for doc_id in range(200)]
    scored_df = toxicity_scores(
        spark, write_corpus(spark, tmp_path, documents=docs, labels=labels)
    )
    assert_same_rows(
        scored_df.select("doc_id", "held_out", "predicted"),
        [(n, n in held_out, 0) for n in range(200)],
    )
