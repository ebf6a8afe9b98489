"""Jobs for the spool, an on-disk queue of messages stored as envelope lines."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.execution import run_concurrently, repartition_small_input
from millrace.folders import get_workspace
from millrace.jobs.drain import drain_spool, get_drain_table
from millrace.operators.envelopes import (
    merge_history,
    parse_envelopes,
    unsound_lines,
    with_message_key,
)
from millrace.operators.shapes import ROW_COLUMNS
from millrace.routes import STANDARD_ROUTES
from millrace.sinks.quarantine import Quarantine
from millrace.sinks.tables import SnapshotTable
from millrace.sources.broker import retained_log
from millrace.sources.tables import read_table
from millrace.streaming.queued import QueuedIngestion
from millrace.streaming.spool import EnvelopeSpool


def _read_envelope_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "envelope_lines"))


def envelope_spool(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Persist each streamed message to the spool as a JSON line, so the broker can safely expire it."""
    return with_message_key(
        EnvelopeSpool(get_workspace(spark, out_dir))
        .catch_up(retained_log(spark, data_dir))
        .read()
    )


def spool_flush(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drain the spool into the device and document tables, and quarantine rejected records."""
    workspace = get_workspace(spark, out_dir)
    drain_spool(_read_envelope_lines(spark, data_dir), STANDARD_ROUTES, workspace)
    target_dfs = [
        get_drain_table(workspace, route.target_table).read()
        for route in STANDARD_ROUTES
    ]
    return reduce(DataFrame.unionByName, target_dfs).select("line_no", *ROW_COLUMNS)


def log_spool_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the spool and the retained log into a deduplicated message history for replays."""
    workspace = get_workspace(spark, out_dir)
    envelopes_df = parse_envelopes(_read_envelope_lines(spark, data_dir))
    merged_df = merge_history(
        read_table(spark, data_dir, "broker_messages"), envelopes_df
    )
    history_df, _ = run_concurrently(
        spark,
        lambda: SnapshotTable(workspace / "history").replace(merged_df),
        lambda: Quarantine(workspace).unsound_lines.append_missing(
            unsound_lines(envelopes_df), ["line_no"]
        ),
    )
    return history_df
