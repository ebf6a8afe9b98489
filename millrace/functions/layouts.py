"""Layouts are schemas that specify which parts of a JSON value to parse and their expected types.

==================  ==================================================================
``NODE``            any value, as a node (see ``millrace.functions.nodes``)
``MEMBERS``         an object with unknown keys, as a map from key nodes to nodes
``NUMBERS``         an array of doubles, with null for each non-numeric element
``{name: layout}``  an object, as a struct of the named members
``[layout]``        an array
==================  ==================================================================

A field that is missing or has an unexpected type becomes null without affecting its siblings.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions import nodes

Layout = str | dict[str, "Layout"] | list["Layout"]

NODE = "string"
MEMBERS = "map<string, string>"
NUMBERS = "array<double>"

# Detects whether a value is an object while letting the parser skip its contents.
ANY_OBJECT = {"unused": NODE}

# Above this many members, reparsing the text is cheaper than searching it for each member.
_MAX_COMPARED_MEMBERS = 256


def _spark_type(layout: Layout, format_name: Callable[[str], str]) -> str:
    if isinstance(layout, dict):
        fields = [
            f"`{format_name(name)}`: {_spark_type(child, format_name)}"
            for name, child in layout.items()
        ]
        return f"struct<{', '.join(fields)}>"
    return (
        f"array<{_spark_type(layout[0], format_name)}>"
        if isinstance(layout, list)
        else layout
    )


def parse_single_pass(marked: Column, layout: Layout) -> Column:
    """Parse type-marked JSON into a struct in one pass. The ``value`` field is valid only if ``broken`` is null.

    The text is wrapped in an outer object because the parser would otherwise ignore trailing content.
    """
    schema_template = "struct<value: {}, broken: string>"
    wrapped_json = F.concat(F.lit('{"value":'), marked, F.lit("}"))
    options = {**nodes.STRICT_JSON, "columnNameOfCorruptRecord": "broken"}
    parsed = F.from_json(
        wrapped_json,
        schema_template.format(_spark_type(layout, nodes.name_node)),
        options,
    )
    return parsed.cast(schema_template.format(_spark_type(layout, str)))


def needs_reparse(value: Column, layout: Layout, source: Column | None) -> Column:
    """Check a ``parse_single_pass`` value for duplicate keys or, given ``source``, possibly reformatted numbers."""
    if isinstance(layout, dict):
        return reduce(
            or_,
            [
                needs_reparse(value[name], child, source)
                for name, child in layout.items()
            ],
        )
    if isinstance(layout, list):
        return F.exists(
            value, lambda element: needs_reparse(element, layout[0], source)
        )
    if layout == MEMBERS and source is not None:
        exceeds_limit = F.size(value) > _MAX_COMPARED_MEMBERS
        return (
            nodes.has_duplicate_keys(value)
            | exceeds_limit
            | needs_reparse(F.map_values(value), [NODE], source)
        )
    if layout == MEMBERS:
        return nodes.has_duplicate_keys(value)
    return (
        nodes.may_have_reformatted_number(value, source)
        if layout == NODE and source is not None
        else F.lit(False)
    )


def parse_by_level(node: Column, layout: Layout) -> Column:
    """Parse a node one nesting level at a time. This costs one pass per level, but no field can fail the parse."""
    if isinstance(layout, dict):

        def build_struct(parsed: Column) -> Column:
            fields = [
                parse_by_level(parsed[nodes.name_node(name)], child).alias(name)
                for name, child in layout.items()
            ]
            return F.struct(*fields)

        schema = _spark_type(dict.fromkeys(layout, NODE), nodes.name_node)
        return F.when(
            nodes.is_object(node),
            nodes.let(F.from_json(node, schema, nodes.STRICT_JSON), build_struct),
        )
    if isinstance(layout, list):
        return F.transform(
            nodes.elements(node), lambda element: parse_by_level(element, layout[0])
        )
    if layout == NUMBERS:
        return F.transform(nodes.elements(node), nodes.as_double)
    return nodes.members(node) if layout == MEMBERS else node
