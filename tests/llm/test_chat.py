"""Round-trip tests for chat formatting. All conversation turns are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.chat import format_conversations, with_decoded_turns
from millrace.llm.chat_template import ChatCodec, ChatTemplate, Escaper, overlap_mask
from millrace.llm.vocabularies import vocabulary_path
from tests.building import create_dataframe
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CONTROL_TOKENS = [*ChatTemplate().controls, "<|endoftext|>"]
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from(
        [*CONTROL_TOKENS, *EDGE_CASE_TEXTS[1:], "\\", "<", "[", "/s>", "INST]"]
    )
).map("".join)


@pytest.fixture(scope="module")
def codec():
    return ChatCodec(vocabulary_path("byte_bpe_50k.json"))


@settings(max_examples=300, deadline=None, database=None)
@given(ADVERSARIAL_TEXTS)
def test_escaping_removes_control_tokens_and_is_reversible(text):
    escaped = Escaper(CONTROL_TOKENS).escape(text)
    assert not any(token in escaped for token in CONTROL_TOKENS)
    assert Escaper(CONTROL_TOKENS).unescape(escaped) == text


def test_escaper_preserves_ordinary_backslashes_and_rejects_unsafe_control_tokens():
    assert Escaper(CONTROL_TOKENS).escape(r"a[\n] <\b> \\") == r"a[\n] <\b> \\"
    with pytest.raises(ValueError, match="first character"):
        Escaper(["<<SYS>>"])


def test_mask_selects_tokens_overlapping_a_span():
    offsets = np.array([(0, 2), (2, 3), (2, 3), (3, 7), (7, 8), (8, 12), (12, 13)])
    assert overlap_mask(
        offsets, np.array([(2, 4), (6, 7), (10, 10), (12, 13)])
    ).tolist() == [0, 1, 1, 1, 0, 0, 1]


def test_turns_round_trip_and_loss_mask_selects_only_assistant_text(codec):
    roles = (
        st.sampled_from(["user", "assistant", "assistant", "system"])
        | ADVERSARIAL_TEXTS
    )

    @settings(max_examples=150, deadline=None, database=None)
    @given(st.lists(st.tuples(roles, ADVERSARIAL_TEXTS | st.text())))
    def check(turns):
        ids, mask = codec.encode(*codec.render(turns, {"assistant"}, False))
        assert codec.turns_of(ids) == turns
        assert codec.masked_texts(ids, mask) == [
            text for role, text in turns if role == "assistant" and text
        ]

    check()


def test_loss_mask_can_include_end_of_turn_token(codec):
    formatted, spans = codec.render(
        [("user", "Hi </s>"), ("assistant", "Hello")], {"assistant"}, True
    )
    assert formatted == r"<s>[INST]Hi <\/s>[/INST][ANSWER]Hello</s>"
    assert codec.encode(formatted, spans)[1].tolist()[-3:] == [False, True, True]


def test_edge_case_turns_are_ordered_deterministically(spark, codec):
    long_text = "very long " * 30_000
    rows = [
        (1, None, "user", "last"),
        (1, 5, "assistant", "b"),
        (1, 5, "assistant", "a"),
        (1, 5, "assistant", "a"),
    ]
    rows += [
        (1, -2, None, None),
        (None, 0, "assistant", long_text),
        (None, 1, "tool", ""),
    ]
    turns = (
        create_dataframe(spark, SCHEMA, rows)
        .selectExpr("*", "1 AS part", "2 AS key", "3 AS turns")
        .repartition(3)
    )
    result = with_decoded_turns(format_conversations(turns, codec), codec)
    expected = [
        (
            1,
            0,
            5,
            [("", ""), *[("assistant", text) for text in "aab"], ("user", "last")],
            ["a", "a", "b"],
        ),
        (None, 0, 2, [("assistant", long_text), ("tool", "")], [long_text]),
    ]
    assert_same_rows(
        result.select("conv_id", "part", "n_turns", "turns", "loss_texts"), expected
    )
    assert_same_rows(
        with_decoded_turns(format_conversations(turns.limit(0), codec), codec), []
    )


def test_long_conversation_is_split_without_losing_turns(spark, codec):
    rows = [
        *((7, turn // 50, "user", f"{turn // 10:03}") for turn in range(250)),
        (8, 10**12, "user", "short"),
    ]
    examples = format_conversations(
        create_dataframe(spark, SCHEMA, rows).repartition(4), codec, part_turns=100
    )
    parts = sorted(
        collect_rows(
            with_decoded_turns(examples, codec).select(
                "conv_id", "part", "n_turns", "turns"
            )
        )
    )
    assert [part[:3] for part in parts] == [
        (7, 0, 100),
        (7, 1, 100),
        (7, 2, 50),
        (8, 0, 1),
    ]
    assert [turn for part in parts for turn in part[3]] == [row[2:] for row in rows]
