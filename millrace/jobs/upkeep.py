"""Maintenance jobs for tables keyed by an increasing ``mbr_no``: append, backfill and archive."""

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.execution import materialize
from millrace.folders import Folder
from millrace.functions.times import utc_date
from millrace.operators.json_columns import with_columns_no_pushdown
from millrace.operators.messages import LOG_ORDER
from millrace.operators.sequences import with_global_row_number
from millrace.operators.shapes import explode_entries, standard_format
from millrace.operators.stores import find_missing_device_rows, received_at
from millrace.routes import Route
from millrace.sinks.tables import AppendTable, SnapshotTable, empty_dataframe


def get_or_create_working_copy(
    source_df: DataFrame, folder: Folder, schema: str
) -> AppendTable:
    """Return a table in ``folder``, initialised once from ``source_df``. Missing columns are filled with nulls."""
    table = AppendTable(folder, schema)
    table.append(
        empty_dataframe(folder.spark, schema).unionByName(
            source_df, allowMissingColumns=True
        ),
        "original",
    )
    return table


def append_with_surrogate_keys(
    table: AppendTable, df: DataFrame, order_by: Sequence[str]
) -> None:
    """Atomically append ``df`` with consecutive ``mbr_no`` keys, in ``order_by`` order from the current maximum + 1."""
    max_key = table.read().agg(F.max("mbr_no")).first()[0] or 0
    keyed_df = with_global_row_number(df, order_by, "mbr_no").withColumn(
        "mbr_no", F.col("mbr_no") + (max_key + 1)
    )
    table.append(keyed_df, f"after-{max_key}-{uuid.uuid4().hex}")


def append_documents(table: AppendTable, messages_df: DataFrame, route: Route) -> None:
    """Append documents in log order, skipping messages that already have a row in the table."""
    documents_df = explode_entries(standard_format(messages_df, route)).select(
        *LOG_ORDER, "value", "receivedtime"
    )
    new_df = materialize(documents_df.distinct()).join(
        table.read(), ["msg_offset", "msg_partition"], "left_anti"
    )
    append_with_surrogate_keys(table, new_df, LOG_ORDER)


def backfill_devices(table: AppendTable, hub_messages_df: DataFrame) -> None:
    """Append the messages' device rows that are missing from the table, in log order."""
    append_with_surrogate_keys(
        table,
        find_missing_device_rows(hub_messages_df, table.read()),
        [*LOG_ORDER, "mac"],
    )


class TieredStore:
    """A table split into a live tier and an archive tier partitioned by day."""

    def __init__(self, folder: Folder, schema: str) -> None:
        self.live = SnapshotTable(folder / "live")
        self.archive = AppendTable(
            folder / "archive",
            f"{schema}, received_day date",
            ["received_day"],
            spread_by="shiftright(mbr_no, 10)",
        )

    def archive_before(
        self, cutoff: datetime, source_df: DataFrame | None = None
    ) -> None:
        """Move rows received before ``cutoff`` from the live table, or ``source_df`` if given, to the archive.

        A row is removed from the live table only after it has been read back from the archive.
        """
        if cutoff.tzinfo is None:
            raise ValueError("the cutoff needs a time zone")
        live_df = self.live.read() if source_df is None else source_df
        expired_df = with_columns_no_pushdown(
            live_df, received_at=received_at()
        ).filter(F.col("received_at") < cutoff)
        self.archive.append_missing(
            expired_df.withColumn("received_day", utc_date(F.col("received_at"))),
            ["mbr_no"],
        )
        self.live.replace(live_df.join(self.archive.read(), "mbr_no", "left_anti"))

    def read(self) -> DataFrame:
        """Return the union of both tiers, with ``tier`` and ``received_day`` columns."""
        live_df = self.live.read().withColumns(
            {"received_day": utc_date(received_at()), "tier": F.lit("live")}
        )
        return live_df.unionByName(
            self.archive.read().withColumn("tier", F.lit("archive"))
        )
