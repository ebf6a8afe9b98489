"""A typed wide table with one column per controller register, whose schema evolves with new registers and types."""

import hashlib
import re
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.execution import cached
from millrace.folders import Folder
from millrace.functions import nodes
from millrace.functions.leaves import leaves
from millrace.operators.messages import documents
from millrace.routes import CONTROLLER_TOPIC
from millrace.sinks.tables import AppendTable
from millrace.streaming.job import Batch
from millrace.streaming.ledger import DeduplicatingJob
from millrace.streaming.tables import BatchTable

_FIXED_COLUMN_TYPES = {
    "msg_partition": "int",
    "msg_offset": "bigint",
    "msg_timestamp": "timestamp",
    "sender": "string",
}
_PLAIN_PATH_PATTERN = re.compile(r"(/[a-z0-9]+(_[a-z0-9]+)*)+")


def column_name(path: str) -> str:
    """Return a unique column name for a register, derived only from its JSON Pointer.

    ``/motor/amps`` becomes ``motor__amps``. A hash suffix is added if the conversion is lossy or the name collides
    with a fixed column.
    """
    name = "__".join(
        "_".join(re.findall(r"[a-z0-9]+", segment))
        for segment in path.lower().split("/")[1:]
    )
    if _PLAIN_PATH_PATTERN.fullmatch(path) and name not in _FIXED_COLUMN_TYPES:
        return name
    return f"{name or 'register'}___{hashlib.sha256(path.encode()).hexdigest()[:12]}"


def _widest_type(types: Collection[str]) -> str:
    if len(types) == 1:
        return next(iter(types))
    return "double" if set(types) == {"bigint", "double"} else "string"


def _extract_registers(document: Column) -> Column:
    """Return an array with the ``path``, ``text`` and ``value_type`` of each non-null register."""

    def to_register(leaf: Column) -> Column:
        kind = nodes.kind(leaf["node"])
        text = nodes.as_text(leaf["node"])
        number_type = F.when(text.rlike(r"\A-?\d{1,18}\z"), "bigint").otherwise(
            "double"
        )
        value_type = (
            F.when(kind == "number", number_type)
            .when(kind == "boolean", "boolean")
            .otherwise("string")
        )
        return F.struct(
            leaf["path"].alias("path"),
            text.alias("text"),
            value_type.alias("value_type"),
        )

    return F.transform(
        F.filter(
            leaves(document, open_arrays=False), lambda leaf: leaf["node"].isNotNull()
        ),
        to_register,
    )


class RegisterTable(DeduplicatingJob):
    """One row per controller document, of any width. Nested objects are flattened, and arrays kept as JSON text.

    Each row stores its registers as a map, and a catalogue tracks the types observed for each register, so schema
    evolution needs no rewrites. On read, each register is cast to the narrowest type that holds all its values.
    """

    topics = (CONTROLLER_TOPIC,)

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        fixed_schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _FIXED_COLUMN_TYPES.items()
        )
        self._rows = AppendTable(
            folder / "registers", f"{fixed_schema}, cells map<string, string>"
        )
        self._types = BatchTable(
            folder / "catalogue",
            "path string, value_type string",
            lambda df: df.distinct(),
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        return documents(messages, exact_numbers=True).select(
            "topic", *_FIXED_COLUMN_TYPES, "data"
        )

    def add(self, new_df: DataFrame, batch: Batch) -> None:
        with cached(
            new_df.select(
                *_FIXED_COLUMN_TYPES, _extract_registers(F.col("data")).alias("cells")
            )
        ) as flat_df:
            self._types.add(
                batch.number, flat_df.select(F.inline("cells")).drop("text").distinct()
            )
            self._rows.append(
                flat_df.withColumn(
                    "cells", F.map_from_arrays("cells.path", "cells.text")
                ),
                batch.name,
            )

    def catalogue(self) -> DataFrame:
        """Return the ``path`` and observed ``value_types`` of every register."""
        return (
            self._types.read()
            .groupBy("path")
            .agg(F.sort_array(F.collect_set("value_type")).alias("value_types"))
        )

    def read(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Return all documents with one column per register, optionally limited to the JSON Pointers in ``paths``."""
        # Types are written before rows and read after them, so they cover every visible row.
        rows = self._rows.read()
        catalogue = self.catalogue()
        types = dict(
            (
                catalogue
                if paths is None
                else catalogue.filter(F.col("path").isin(list(paths)))
            ).collect()
        )
        register_cols = [
            F.col("cells")[path]
            .cast(_widest_type(types.get(path, ())))
            .alias(column_name(path))
            for path in (sorted(types) if paths is None else paths)
        ]
        return rows.select(*_FIXED_COLUMN_TYPES, *register_cols)
