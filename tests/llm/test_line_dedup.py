"""Tests for cross-site boilerplate line removal, validated against exact counts."""

import pytest

from millrace.llm.line_dedup import find_boilerplate_lines, remove_boilerplate_lines
from millrace.llm.queries import boilerplate_free_texts
from tests.building import create_dataframe
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import assert_query_matches_sql

SCHEMA = "doc_id bigint, source string, text string"


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_removes_lines_by_distinct_site_count_not_occurrences(spark, broadcast_bytes):
    rows = [
        (
            1,
            "a",
            "menu\nown\n\ntwo sites\nlocal\nlocal\nlocal",
            "own\n\ntwo sites\nlocal\nlocal\nlocal",
            1,
        ),
        (2, "b", "\n menu\r\n two sites\nMenu\nmenu\n", "\n two sites\nMenu\n", 2),
        (3, "c", "menu", "", 1),
        (3, "c", "menu", "", 1),
        (3, "c", "same id\n\nmenu", "same id\n", 1),
        (None, None, "two sites\nmenu", "two sites", 1),
        (None, "d", None, None, 0),
        (4, "d", "", "", 0),
        (5, "a", "menu\nlocal\n" * 50_000, "local\n" * 50_000, 50_000),
    ]
    docs = create_dataframe(spark, SCHEMA, [row[:3] for row in rows]).selectExpr(
        "*", "1 AS key", "2 AS _salt", "3 AS removed"
    )
    result = remove_boilerplate_lines(
        docs, min_sites=3, count_as="removed", broadcast_bytes=broadcast_bytes
    )
    assert_same_rows(result, [(*row[:2], row[3], 1, 2, row[4]) for row in rows])


def test_optionally_preserves_fully_duplicated_documents(spark):
    duplicates = [(doc_id, site, "story\n\nmenu") for doc_id, site in enumerate("abc")]
    docs = create_dataframe(spark, SCHEMA, [*duplicates, (9, "a", "menu\nown")])
    assert_same_rows(
        remove_boilerplate_lines(docs, 3, spare_whole_copies=True),
        [*duplicates, (9, "a", "own")],
    )


def test_low_precision_sketches_fall_back_to_exact_counts_near_threshold(spark):
    site_counts = [*range(80, 120), 1, 5, 400, 1000]
    lines = create_dataframe(
        spark, "line_hash bigint", [(site_count,) for site_count in site_counts * 2]
    )
    lines = lines.selectExpr(
        "*", "explode(sequence(1000 * line_hash, 1001 * line_hash - 1)) AS site"
    ).repartition(4)
    actual = {
        line: (n_sites, is_exact)
        for line, n_sites, is_exact in collect_rows(
            find_boilerplate_lines(lines, 100, 6)
        )
    }
    assert {line: actual[line] for line in actual if line < 400} == {
        line: (line, True) for line in range(100, 120)
    }
    assert not actual[400][1] and not actual[1000][1]


def test_empty_input(spark):
    assert_same_rows(remove_boilerplate_lines(create_dataframe(spark, SCHEMA, [])), [])


def test_query_matches_reference_sql(spark, larger_sample_dir):
    assert_query_matches_sql(spark, boilerplate_free_texts, larger_sample_dir)
