"""Parse JSON text into columns and rows, in a single pass for nearly all records.

JSON that matches the expected layout (see ``millrace.functions.layouts``) is parsed once. Mismatched records
are reparsed one level at a time, so a member of the wrong type does not affect the other members.
"""

import json
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import nodes
from millrace.functions.layouts import (
    NODE,
    Layout,
    needs_reparse,
    parse_single_pass,
    parse_by_level,
)


def with_columns_no_pushdown(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but block predicate pushdown so expensive expressions are not re-evaluated.

    The optimiser pushes a filter below a projection by inlining the projection's expressions, which would
    reparse the same JSON for every predicate. It can't do that with the output of a generator.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.select(
        *passthrough_cols,
        F.inline(
            F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))
        ),
    )


@cache
def _build_parse_expressions(
    layout_json: str, exact_numbers: bool
) -> tuple[Column, ...]:
    """Build expressions for both parse attempts, the parsed value, ``is_json`` and ``odd_json``.

    Cached because building them takes longer than parsing a batch.
    """
    layout = json.loads(layout_json)
    source = F.col("_source") if exact_numbers else None
    marked_json = F.col("_marked")
    first_pass = F.col("_first")
    second_pass = F.col("_second")
    should_reparse = first_pass["broken"].isNotNull() | needs_reparse(
        first_pass["value"], layout, source
    )
    protect_numbers = (
        nodes.protect_numbers if exact_numbers else nodes.protect_long_numbers
    )
    fallback_parse = F.when(
        should_reparse, parse_single_pass(protect_numbers(marked_json), NODE)
    )
    fallback_node = F.when(second_pass["broken"].isNull(), second_pass["value"])
    value = F.when(second_pass.isNull(), first_pass["value"]).otherwise(
        parse_by_level(fallback_node, layout)
    )
    return (
        parse_single_pass(marked_json, layout),
        fallback_parse,
        value,
        first_pass.isNotNull() & second_pass["broken"].isNull(),
        fallback_node,
    )


def _parse_marked_json(
    rows: DataFrame, output_col: str, layout: Layout, exact_numbers: bool
) -> DataFrame:
    first_pass, second_pass, *output_exprs = _build_parse_expressions(
        json.dumps(layout), exact_numbers
    )
    attempts_df = rows.withColumn("_first", first_pass).withColumn(
        "_second", second_pass
    )
    parsed_df = with_columns_no_pushdown(
        attempts_df, **dict(zip([output_col, "is_json", "odd_json"], output_exprs))
    )
    return parsed_df.drop("_marked", "_source", "_first", "_second")


def parse_json_column(
    rows: DataFrame,
    input_col: str,
    output_col: str,
    layout: Layout,
    *,
    exact_numbers: bool = False,
) -> DataFrame:
    """Parse the untrusted JSON in ``input_col`` into ``output_col``.

    Also adds ``is_json`` and, for reparsed records, the whole document as the node ``odd_json``. Spark's parser
    reformats some numbers (``0.0001`` as ``1.0E-4``) and truncates long ones; ``exact_numbers`` prevents that.
    """
    prepared_df = rows.withColumns(
        {
            "_marked": nodes.add_type_markers(F.col(input_col)),
            "_source": nodes.remove_spaces(F.col(input_col)),
        }
    )
    return _parse_marked_json(prepared_df, output_col, layout, exact_numbers)


def parse_node_column(
    rows: DataFrame, node: Column, output_col: str, layout: Layout
) -> DataFrame:
    """Parse a JSON node into ``output_col`` using ``layout``."""
    return _parse_marked_json(
        rows.withColumn("_marked", node), output_col, layout, False
    )


def explode_members(rows: DataFrame, map_col: str, *, outer: bool = False) -> DataFrame:
    """Explode ``map_col`` into one row per member: zero-based ``member_no``, ``member_name`` and the node ``member``.

    With ``outer``, rows without members are kept with a null name, so each input row yields one with ``member_no`` 0.
    """
    explode = F.posexplode_outer if outer else F.posexplode
    exploded_df = rows.select(
        "*", explode(map_col).alias("member_no", "member_name", "member")
    )
    return exploded_df.withColumns(
        {
            "member_no": F.zeroifnull("member_no"),
            "member_name": nodes.content(F.col("member_name")),
        }
    )
