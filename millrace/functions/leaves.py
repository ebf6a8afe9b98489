"""Flatten arbitrarily nested JSON without exploding rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions import nodes

_PATH_NODES_TYPE = "array<struct<path: string, node: string>>"


def _path_node(path: Column, node: Column) -> Column:
    return F.struct(path.alias("path"), node.alias("node"))


def _escape_pointer_token(key: Column) -> Column:
    """Escape an object key for use in a JSON Pointer (RFC 6901)."""
    return F.replace(F.replace(key, F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1"))


def _children(parent: Column) -> Column:
    def wrap_member(entry: Column) -> Column:
        return _path_node(
            F.concat_ws(
                "/", parent["path"], _escape_pointer_token(nodes.content(entry["key"]))
            ),
            entry["value"],
        )

    def wrap_element(node: Column, index: Column) -> Column:
        return _path_node(F.concat_ws("/", parent["path"], index), node)

    members = F.map_entries(nodes.members(parent["node"]))
    elements = nodes.elements(parent["node"])
    return F.coalesce(
        F.transform(members, wrap_member), F.transform(elements, wrap_element)
    )


def leaves(root: Column, *, open_arrays: bool = True) -> Column:
    """Return an array with the JSON Pointer ``path`` and ``node`` of every scalar, null and empty container."""
    is_expandable = nodes.is_container if open_arrays else nodes.is_object

    def expand_entry(entry: Column) -> Column:
        is_branch = is_expandable(entry["node"]) & ~entry["node"].isin("{}", "[]")
        return F.when(is_branch, _children(entry)).otherwise(F.array(entry))

    def expand_level(entries: Column, _level: Column) -> Column:
        return F.flatten(F.transform(entries, expand_entry))

    levels = F.array_repeat(F.lit(0), nodes.depth(root))
    return F.aggregate(
        levels,
        F.array(_path_node(F.lit(""), root)).cast(_PATH_NODES_TYPE),
        expand_level,
    )
