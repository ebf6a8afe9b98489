"""Tests that the fast byte-level tokenizer matches Hugging Face Tokenizers on IDs, offsets and decoded text."""

import pickle

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_array_equal
from tokenizers import AddedToken, normalizers, pre_tokenizers

from millrace.llm.token_offsets import (
    ByteOffsetTokenizer,
    OffsetTokenizer,
    create_offset_tokenizer,
)
from millrace.llm.vocabularies import load_tokenizer, vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS

FRAGMENTS = [
    *EDGE_CASE_TEXTS[1:],
    "</s>",
    "<|endoftext|>",
    " ",
    "\n",
    "'ll",
    "12",
    "\x00",
    "漢字",
    "🙂",
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(st.characters(max_codepoint=0x4FF))
).map("".join)


def byte_bpe():
    tokenizer = load_tokenizer(vocabulary_path("byte_bpe_50k.json"))
    tokenizer.add_special_tokens(["</s>"])
    return tokenizer


@pytest.fixture(scope="module")
def assert_as_the_library():
    reference = OffsetTokenizer(byte_bpe())
    fast = pickle.loads(pickle.dumps(create_offset_tokenizer(byte_bpe())))
    assert isinstance(fast, ByteOffsetTokenizer)

    def check(text):
        (ids, offsets), (expected_ids, expected_offsets) = fast.encode(
            text
        ), reference.encode(text)
        assert_array_equal(ids, expected_ids, strict=True)
        assert_array_equal(offsets, expected_offsets, strict=True)
        for id_slice in (ids, ids[1:-1]):
            assert fast.decode(id_slice) == reference.decode(id_slice)

    return check


def test_ids_offsets_and_decoded_text_match_reference(assert_as_the_library):
    settings(max_examples=300, deadline=None, database=None)(
        given(TEXTS)(assert_as_the_library)
    )()


@pytest.mark.parametrize("unit", ["a", " ", "=", "漢", "word "])
@pytest.mark.parametrize("repeats", [0, 2040, 2050, 30_000])
def test_repeated_text_matches_reference_at_any_length(
    assert_as_the_library, unit, repeats
):
    assert_as_the_library(unit * repeats + "</s>")


def test_unsupported_tokenizers_fall_back_to_offset_tokenizer():
    lowercase_bpe = byte_bpe()
    prefix_space_bpe = byte_bpe()
    lstrip_bpe = byte_bpe()
    lowercase_bpe.normalizer = normalizers.Lowercase()
    prefix_space_bpe.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    lstrip_bpe.add_special_tokens([AddedToken("<mask>", lstrip=True)])
    for tokenizer in (
        lowercase_bpe,
        prefix_space_bpe,
        lstrip_bpe,
        load_tokenizer(vocabulary_path("word_bpe_49k.json")),
    ):
        assert type(create_offset_tokenizer(tokenizer)) is OffsetTokenizer
