"""Maintenance jobs for the legacy loader's tables. Jobs that modify a table work on a copy."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.execution import run_concurrently, repartition_small_input
from millrace.folders import get_workspace
from millrace.jobs.upkeep import (
    TieredStore,
    append_documents,
    backfill_devices,
    get_or_create_working_copy,
)
from millrace.operators.offsets import SavedOffsets, get_saved_offsets
from millrace.operators.stores import (
    find_count_mismatches,
    parse_device_rows,
    deduplicate_stored_rows,
)
from millrace.routes import CONTROLLER_ROUTE, CONTROLLER_TOPIC, HUB_TOPIC
from millrace.sinks.tables import AppendTable, SnapshotTable
from millrace.sources.tables import SCHEMAS, read_messages, read_table

ARCHIVE_CUTOFF = datetime(2024, 2, 15, tzinfo=UTC)

# New rows record their source message; these columns are null for legacy rows.
_PROVENANCE_SCHEMA = "msg_partition int, msg_offset bigint"


def _saved(spark: SparkSession, data_dir: str) -> SavedOffsets:
    return SavedOffsets(
        get_saved_offsets(read_table(spark, data_dir, "offset_commits"))
    )


def _create_working_copy(
    spark: SparkSession, data_dir: str, out_dir: str | None, table_name: str
) -> AppendTable:
    source_df = read_table(spark, data_dir, table_name)
    return get_or_create_working_copy(
        source_df,
        get_workspace(spark, out_dir) / f"{table_name}.parquet",
        f"{SCHEMAS[table_name]}, {_PROVENANCE_SCHEMA}",
    )


def surrogate_key_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append unconsumed controller documents, continuing the table's surrogate key without a database sequence."""
    table = _create_working_copy(spark, data_dir, out_dir, "plc_store")
    pending_df = _saved(spark, data_dir).pending(
        read_messages(spark, data_dir, CONTROLLER_TOPIC)
    )
    append_documents(table, pending_df, CONTROLLER_ROUTE)
    return table.read()


def store_backfill_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill missing device rows from the retained log. Backfilled rows have a null ``old_mbr_no``."""
    table = _create_working_copy(spark, data_dir, out_dir, "ble_store")
    backfill_devices(table, read_messages(spark, data_dir, HUB_TOPIC))
    return table.read().selectExpr(
        "if(msg_offset IS NULL, mbr_no, NULL) AS old_mbr_no",
        "mac",
        "value",
        "receivedtime",
    )


def store_loss_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find device rows that the legacy loader consumed but lost or duplicated."""
    consumed_df = _saved(spark, data_dir).consumed(
        read_messages(spark, data_dir, HUB_TOPIC)
    )
    return find_count_mismatches(consumed_df, read_table(spark, data_dir, "ble_store"))


def store_duplicate_cleanup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write copies of both legacy tables without the duplicates caused by retries."""
    workspace = get_workspace(spark, out_dir)

    def write_deduplicated(table_name: str) -> DataFrame:
        deduplicated_df = SnapshotTable(workspace / table_name).replace(
            deduplicate_stored_rows(read_table(spark, data_dir, table_name))
        )
        return deduplicated_df.select(F.lit(table_name).alias("store_name"), "*")

    devices_df, documents_df = run_concurrently(
        spark,
        lambda: write_deduplicated("ble_store"),
        lambda: write_deduplicated("plc_store"),
    )
    return devices_df.unionByName(documents_df, allowMissingColumns=True)


def store_retention_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = ARCHIVE_CUTOFF,
) -> DataFrame:
    """Move the controller rows received before ``cutoff`` to a daily archive, and return both tiers."""
    store = TieredStore(get_workspace(spark, out_dir), SCHEMAS["plc_store"])
    store.archive_before(
        cutoff,
        None if store.live.version() else read_table(spark, data_dir, "plc_store"),
    )
    return store.read().select(
        "mbr_no", "tier", "received_day", "value", "receivedtime"
    )
