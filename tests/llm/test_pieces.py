"""Tests that sampled segmentations follow the exact distribution, are reproducible, and decode losslessly."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from millrace.llm.lattice import PieceVocabulary
from millrace.llm.pieces import decode_pieces, with_sampled_pieces
from millrace.llm.queries import PIECE_MODEL
from millrace.llm.vocabularies import vocabulary_path
from tests.building import create_dataframe
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


@pytest.fixture(scope="module")
def model_path():
    return vocabulary_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def vocabulary(model_path):
    return PieceVocabulary.load(model_path)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


def _segmentations(processor, text: str) -> list[tuple[int, ...]]:
    if not text:
        return [()]
    prefixes = [
        (processor.piece_to_id(text[:size]), size) for size in range(1, len(text) + 1)
    ]
    return [
        (piece_id, *rest)
        for piece_id, size in prefixes
        if piece_id
        for rest in _segmentations(processor, text[size:])
    ]


@pytest.mark.parametrize("alpha", [0, 0.1, 0.5])
def test_sampled_segmentations_follow_exact_distribution(vocabulary, library, alpha):
    n_samples = 40_000
    segmentations = _segmentations(library, "▁there▁it")
    weights = np.array(
        [
            np.exp(alpha * vocabulary.log_chances[list(ids)].sum())
            for ids in segmentations
        ]
    )
    seeds = np.random.default_rng(0).integers(-(2**63), 2**63, n_samples)
    observed = Counter(
        map(
            tuple,
            vocabulary.sample(
                pa.array(["there it"] * n_samples), seeds, alpha
            ).to_pylist(),
        )
    )
    assert set(observed) <= set(segmentations)
    expected = n_samples * weights / weights.sum()
    assert (
        abs(np.array([observed[ids] for ids in segmentations]) - expected)
        <= 5 * np.sqrt(expected) + 2
    ).all()


def test_text_round_trips_with_vocabulary_and_sentencepiece_decoders(
    vocabulary, library
):
    @settings(max_examples=100, deadline=None, database=None)
    @given(
        st.lists(
            st.text() | st.text(" ▁a\né") | st.sampled_from(EDGE_CASE_TEXTS[1:]),
            min_size=1,
        )
    )
    def check(texts):
        ids = vocabulary.sample(pa.array(texts), np.arange(len(texts)), 0.1)
        assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]
        assert [library.decode(piece_ids) for piece_ids in ids.to_pylist()] == texts

    check()


@pytest.mark.parametrize("letter", ["a", " ", "н", "🫠"])
def test_encodes_very_long_word_without_truncation(vocabulary, letter):
    ids = vocabulary.sample(pa.array([letter * 100_001]), np.arange(1), 0.5)
    assert vocabulary.decode(ids).to_pylist() == [letter.encode() * 100_001]
    assert vocabulary.is_byte[ids.values.to_numpy()].any() == (letter == "🫠")


def test_sampling_depends_on_key_and_seed_but_not_other_rows(spark, model_path):
    def sample_piece_ids(docs, seed=0) -> dict:
        return dict(
            collect_rows(
                with_sampled_pieces(docs, model_path, seed=seed).select(
                    "doc_id", "piece_ids"
                )
            )
        )

    docs = documents(
        spark,
        [
            generate_text(1, 200),
            generate_text(1, 200),
            *(generate_text(seed, 50) for seed in range(20)),
        ],
    )
    baseline = sample_piece_ids(docs)
    assert baseline == sample_piece_ids(docs.orderBy("text").coalesce(1))
    assert baseline[0] == sample_piece_ids(docs.filter("doc_id = 0"))[0] != baseline[1]
    assert baseline[0] != sample_piece_ids(docs, seed=1)[0]


def test_encodes_edge_case_rows_losslessly_without_shuffle(spark, model_path):
    rows = [
        (None, text, "clash")
        for text in [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(0, 1000) * 400]
    ]
    docs = create_dataframe(spark, "doc_id bigint, text string, piece_ids string", rows)
    result = with_sampled_pieces(docs, model_path)
    assert_same_rows(
        result.selectExpr("n_pieces > 0", "lossless"),
        [(bool(row[1]), True) for row in rows],
    )
    assert_same_rows(
        result.select(decode_pieces(spark, "piece_ids", model_path)),
        [(row[1] or "",) for row in rows],
    )
    assert "Exchange" not in get_physical_plan(result)
    assert_same_rows(with_sampled_pieces(docs.limit(0), model_path), [])


def test_decode_skips_invalid_and_special_ids(spark, model_path, library):
    ids_df = create_dataframe(
        spark,
        "ids array<int>",
        [(None,), ([1, None, -7, *library.encode("ok"), 2, 99_999],), ([258],)],
    )
    assert_same_rows(
        ids_df.select(decode_pieces(spark, "ids", model_path)), [("",), ("ok",), ("�",)]
    )
