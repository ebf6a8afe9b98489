"""Compare results, ignoring row order, time zone representation and small floating-point differences."""

import math
from datetime import UTC, datetime

import duckdb
from pyspark.sql import DataFrame

from millrace.sources.tables import SCHEMAS, table_path


def _plain(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(map(_plain, value.values()))
    if isinstance(value, list):
        return list(map(_plain, value))
    return value


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, with timestamps in UTC."""
    return [_plain(row) for row in df.toArrow().to_pylist()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Capturing the output of ``explain`` would not be thread-safe."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
        rows = conn.execute(statement).fetchall()
        return [column[0] for column in conn.description], [
            tuple(map(_plain, row)) for row in rows
        ]


def _is_close(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: (
            repr([value for value in row if not isinstance(value, float)]),
            repr(row),
        ),
    )


def assert_same_rows(actual: DataFrame | list[tuple], expected: list[tuple]) -> None:
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    for row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert _is_close(
            row, expected_row
        ), f"got {row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    columns, rows = run_sql(statement, data_dir)
    assert result.columns == columns
    assert_same_rows(result, rows)
