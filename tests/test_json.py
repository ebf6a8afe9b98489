"""Tests for JSON parsing, using Python's `json` module as the reference."""

import json
import random
import timeit

import pytest
from pyspark.sql import functions as F

from millrace.functions import nodes
from millrace.functions.layouts import MEMBERS, NODE, NUMBERS
from millrace.functions.leaves import leaves
from millrace.operators.json_columns import explode_members, parse_json_column
from tests.building import compact, create_dataframe
from tests.comparing import collect_rows

# String fragments that could be mistaken for JSON syntax or the parser's internal markers.
_EDGE_CASE_FRAGMENTS = [
    '"',
    '" ',
    " ",
    "\\",
    "\\u0022",
    "\\uD83D",
    "#",
    '"#1"',
    "7",
    "null",
    "{",
    "]",
    ":",
    "/~",
    "\n",
    "é",
    "🔥",
]
_SCALARS = [None, True, False, 0, -64, 28.0, 0.0001, 12345678.5, 1e22, 10**25]


def _random_text(rng: random.Random) -> str:
    return "".join(rng.choices(_EDGE_CASE_FRAGMENTS, k=rng.randrange(4)))


def _random_value(rng: random.Random, depth: int = 4):
    draw = rng.random() if depth else 1
    if draw < 0.4:
        return {
            _random_text(rng): _random_value(rng, depth - 1)
            for _ in range(rng.randrange(4))
        }
    if draw < 0.55:
        return [_random_value(rng, depth - 1) for _ in range(rng.randrange(4))]
    return _random_text(rng) if rng.random() < 0.5 else rng.choice(_SCALARS)


_RNG = random.Random(3)
VALUES = [_random_value(_RNG) for _ in range(600)]
TEXTS = [
    _RNG.choice([compact(value), json.dumps(value), json.dumps(value, indent=1)])
    for value in VALUES
]


def _parse_texts(spark, texts, layout, exact_numbers=True):
    df = create_dataframe(spark, "n int, text string", enumerate(texts))
    return parse_json_column(df, "text", "json", layout, exact_numbers=exact_numbers)


def _collect_values(df, column) -> list:
    return [
        value
        for _, value in sorted(collect_rows(df.select("n", column.alias("value"))))
    ]


def _flatten_leaves(value, path=""):
    children = (
        value.items()
        if isinstance(value, dict)
        else enumerate(value) if isinstance(value, list) else ()
    )
    escaped_children = [
        (str(key).replace("~", "~0").replace("/", "~1"), child)
        for key, child in children
    ]
    return [
        leaf
        for key, child in escaped_children
        for leaf in _flatten_leaves(child, f"{path}/{key}")
    ] or [(path, compact(value))]


def test_values_round_trip_to_compact_json(spark):
    assert _collect_values(
        _parse_texts(spark, TEXTS, NODE), nodes.as_json(F.col("json"))
    ) == list(map(compact, VALUES))


def test_as_text_unquotes_strings(spark):
    expected = [
        value if isinstance(value, str | None) else compact(value) for value in VALUES
    ]
    assert (
        _collect_values(_parse_texts(spark, TEXTS, NODE), nodes.as_text(F.col("json")))
        == expected
    )


def test_explode_members_preserves_names_and_order(spark):
    members_df = explode_members(_parse_texts(spark, TEXTS, MEMBERS), "json")
    result_df = members_df.select(
        "n", "member_no", "member_name", nodes.as_json(F.col("member"))
    )
    assert sorted(collect_rows(result_df)) == [
        (n, position, name, compact(member))
        for n, value in enumerate(VALUES)
        if isinstance(value, dict)
        for position, (name, member) in enumerate(value.items())
    ]


def test_leaves_are_found_at_any_depth(spark):
    nested_value = json.loads('{"a":[' * 100 + "1" + "]}" * 100)
    leaf_pairs = F.transform(
        leaves(F.col("json")),
        lambda leaf: F.struct(leaf["path"], nodes.as_json(leaf["node"])),
    )
    actual = _collect_values(
        _parse_texts(spark, [*TEXTS, compact(nested_value)], NODE), leaf_pairs
    )
    assert list(map(sorted, actual)) == [
        sorted(_flatten_leaves(value)) for value in [*VALUES, nested_value]
    ]


def test_numeric_literals_are_preserved(spark):
    texts = [
        "1.50",
        "-0",
        "1e3",
        "[0.10000000000000000001,1E400]",
        '{"a":-0.0,"b":100000000.25}',
    ]
    assert (
        _collect_values(_parse_texts(spark, texts, NODE), nodes.as_json(F.col("json")))
        == texts
    )


@pytest.mark.parametrize(
    "layout", [NODE, MEMBERS, {"a": [NODE]}], ids=["node", "members", "nested"]
)
def test_is_json_is_true_only_for_valid_json(spark, layout):
    # The malformed inputs are synthetic test data.
    invalid = [
        None,
        "",
        " ",
        "{",
        '{"a":1',
        '{"a":[1}',
        "{1:2}",
        "{'a':1}",
        "NaN",
        "01",
        "[1,]",
        '{"a":1}{"a":2}',
        '"',
    ]
    valid = ["null", " 1 ", '""', "[]", '{"a":1}', '{"a":[1]}']
    assert (
        _collect_values(_parse_texts(spark, invalid + valid, layout), F.col("is_json"))
        == [False] * 13 + [True] * 6
    )


def test_type_mismatch_does_not_affect_other_fields(spark):
    texts = [
        '{"list":[{"xs":[1,2.5]},{"xs":[3]}],"last":1}',
        '{"list":[{"xs":[1,"2",null,[3],true]},7,{"xs":{"last":0}},{}],"last":2}',
        '{"list":{"last":0},"last":3}',
    ]
    parsed_df = _parse_texts(spark, texts, {"list": [{"xs": NUMBERS}], "last": NODE})
    assert _collect_values(
        parsed_df, F.struct("json.list.xs", nodes.as_integer(F.col("json.last"), "int"))
    ) == [
        ([[1.0, 2.5], [3.0]], 1),
        ([[1.0, None, None, None, None], None, None, None], 2),
        (None, 3),
    ]


def test_duplicate_keys_keep_last_value(spark):
    members_df = explode_members(
        _parse_texts(spark, ['{"a":1,"b":2,"a":null,"\\u0062":4,"A":5}'], MEMBERS),
        "json",
    )
    result_df = members_df.select("member_name", nodes.as_json(F.col("member")))
    assert collect_rows(result_df) == [("a", "null"), ("b", "4"), ("A", "5")]


def test_as_integer_requires_integral_number_in_range(spark):
    cases = {
        "-59.0": -59,
        "1e3": 1000,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "1.5": None,
        '"7"': None,
    }
    assert _collect_values(
        _parse_texts(spark, cases, NODE), nodes.as_integer(F.col("json"), "bigint")
    ) == list(cases.values())


def test_only_strings_are_unquoted(spark):
    df = create_dataframe(
        spark, "n int, text string", enumerate([*TEXTS, '"cut', '"a" "b"'])
    )
    expected = [value if isinstance(value, str) else None for value in VALUES]
    assert _collect_values(df, nodes.unquote(F.col("text"))) == [*expected, None, None]


def test_large_and_deeply_nested_documents_do_not_fail_tasks(spark):
    wide_object = {
        f"device {index}": {"payload": [0.0001, "\\🔥"]} for index in range(20_000)
    }
    parsed_df = _parse_texts(
        spark, [compact(wide_object), "[" * 50_000 + "]" * 50_000], MEMBERS
    )
    distinct_values = F.array_distinct(F.transform(F.map_values("json"), nodes.as_json))
    assert _collect_values(
        parsed_df,
        F.struct("is_json", F.array_size(F.map_keys("json")), distinct_values),
    ) == [
        (True, len(wide_object), [compact(wide_object["device 0"])]),
        (False, None, None),
    ]


def test_duplicate_key_does_not_slow_parsing_of_wide_object(spark):
    def measure_parse_seconds(text: str) -> float:
        parsed_df = parse_json_column(
            create_dataframe(spark, "text string", [(text,)]),
            "text",
            "json",
            MEMBERS,
            exact_numbers=True,
        )
        assert collect_rows(parsed_df.select(F.size("json"))) == [(16_000,)]
        return min(
            timeit.repeat(
                lambda: collect_rows(parsed_df.select(F.size("json"))),
                number=1,
                repeat=3,
            )
        )

    members = ",".join(f'"{index}":0' for index in range(16_000))
    assert (
        measure_parse_seconds(f'{{{members},"7":1}}')
        < 2 * measure_parse_seconds(f"{{{members}}}") + 0.5
    )
