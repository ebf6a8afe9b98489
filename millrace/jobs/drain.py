"""Drain spooled envelope lines into the target tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.execution import cached, materialize, run_concurrently
from millrace.folders import Folder
from millrace.operators.envelopes import (
    parse_envelopes,
    get_spooled_messages,
    unsound_lines,
)
from millrace.operators.shapes import (
    ROW_KEY,
    ROW_SCHEMA,
    is_rejected,
    select_output_columns,
    explode_entries,
    standard_format,
)
from millrace.routes import Route
from millrace.sinks.quarantine import Quarantine
from millrace.sinks.tables import AppendTable
from millrace.sinks.targets import ParquetTarget


def get_drain_table(folder: Folder, name: str) -> AppendTable:
    """Return a loader's target table with an extra ``line_no`` column for each row's source spool line."""
    return AppendTable(
        ParquetTarget(folder).table(name).folder, f"{ROW_SCHEMA}, line_no bigint"
    )


def _drain_route(opened: DataFrame, route: Route, folder: Folder) -> None:
    messages_df = get_spooled_messages(opened.filter(F.col("topic") == route.topic))
    validated_df = materialize(
        select_output_columns(standard_format(messages_df, route), "line_no")
    )
    rejected_df = validated_df.filter(is_rejected()).withColumnRenamed(
        "verdict", "reason"
    )
    run_concurrently(
        folder.spark,
        lambda: get_drain_table(folder, route.target_table).append_missing(
            explode_entries(validated_df), ROW_KEY
        ),
        lambda: Quarantine(folder).add_missing(rejected_df),
    )


def drain_spool(lines_df: DataFrame, routes: Sequence[Route], folder: Folder) -> None:
    """Load or quarantine every line into the tables in ``folder``, skipping records that already exist."""
    with cached(parse_envelopes(lines_df)) as envelopes_df:
        Quarantine(folder).unsound_lines.append_missing(
            unsound_lines(envelopes_df), ["line_no"]
        )
        run_concurrently(
            folder.spark,
            *[partial(_drain_route, envelopes_df, route, folder) for route in routes],
        )
