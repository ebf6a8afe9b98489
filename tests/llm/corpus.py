"""Helpers for building small synthetic corpora and comparing queries with their reference SQL."""

import random
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from millrace.llm.statements import load_duckdb_sql
from millrace.llm.tables import SCHEMAS
from millrace.sources.tables import table_path
from tests.building import create_dataframe
from tests.comparing import assert_same_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\n",
    "one",
    "Two WORDS",
    "  Leading,  doubled and trailing  ",
    "ÉCOLE straße İ 東京 🔥 é ́x y z",
    "nul\0byte \x1c \x7f ▁mark▁ <s> </s> <|endoftext|> <0x41> it's 12345",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of ``texts``, using each text's index as its ``doc_id``."""
    return create_dataframe(
        spark, "doc_id bigint, text string", enumerate(texts)
    ).repartition(3)


def write_corpus(spark: SparkSession, data_dir: Path, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        create_dataframe(spark, SCHEMAS[name], rows).write.parquet(
            table_path(str(data_dir), name)
        )
    return str(data_dir)


def assert_query_matches_sql(
    spark: SparkSession, query: Callable, data_dir: str
) -> None:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        expected = conn.execute(load_duckdb_sql(query)).fetchall()
        result = query(spark, data_dir)
        assert result.columns == [column[0] for column in conn.description]
    assert expected
    assert_same_rows(result, expected)
