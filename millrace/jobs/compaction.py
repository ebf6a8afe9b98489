"""Compact the small parts appended by loaders into a few large files, while the loaders keep running.

A compacted part replaces its source parts in a single rename, so ``AppendTable.read`` always returns each row exactly
once, and compaction can be interrupted at any point and rerun. Run only one compaction per folder at a time.
"""

import math
import time
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

from pyspark.sql import functions as F

from millrace.execution import run_concurrently
from millrace.folders import Folder
from millrace.operators.hot_keys import measure_size_bytes
from millrace.operators.messages import MESSAGE_KEY
from millrace.sinks.quarantine import Quarantine
from millrace.sinks.reports import BatchReports, queue_reports
from millrace.sinks.tables import AppendTable, Part
from millrace.sinks.targets import ParquetTarget


@dataclass(frozen=True)
class Compaction:
    """Compacts files to a target size of ``file_bytes``, skipping parts with a file of at least half that size.

    Replaced parts are retained for ``grace_seconds`` so that in-flight queries can finish, and are retired by the
    first compaction after the grace period.

    Each file holds one key range. Uncompressed, that data is many times the file size, so it is sorted in partitions
    of about ``sort_bytes`` of memory. Each sorted partition is written to the file contiguously, in arrival order.
    """

    file_bytes: int = 256 * 2**20
    grace_seconds: float = 600
    sort_bytes: int = 64 * 2**20

    def __post_init__(self) -> None:
        if self.file_bytes < 1 or self.grace_seconds < 0:
            raise ValueError(
                f"files need a size, and the grace period can't be negative: {self}"
            )
        if self.sort_bytes < 1:
            raise ValueError(f"sorting needs some memory: {self}")

    def of_folder(self, folder: Folder) -> None:
        """Compact the target, quarantine and report tables that loaders write to ``folder``."""
        quarantine = Quarantine(folder)
        audit_tables = [
            quarantine.rejected,
            quarantine.unsound_lines,
            BatchReports(folder).table,
            queue_reports(folder),
        ]
        tables = [*ParquetTarget(folder).tables(), *audit_tables]
        run_concurrently(
            folder.spark, *[partial(self.of_table, table) for table in tables]
        )

    def of_table(self, table: AppendTable) -> None:
        for parts, file_sizes in self._small_runs(table):
            n_files = max(1, sum(file_sizes) // self.file_bytes)
            if len(parts) > 1 or len(file_sizes) > n_files and not parts[0].is_combined:
                self._rewrite(table, parts, n_files)
        for part, replaced_parts in table.parts().items():
            if (
                replaced_parts
                and max(0, time.time() - (table.folder / part.name).modified_at())
                >= self.grace_seconds
            ):
                table.retire(replaced_parts)

    def _small_runs(self, table: AppendTable) -> Iterator[tuple[list[Part], list[int]]]:
        """Yield each group of a writer's consecutive parts that contain only small files, with the file sizes."""
        sizes_by_part = {
            part: (table.folder / part.name).file_sizes() for part in table.parts()
        }

        def group_key(part: Part) -> tuple[str, bool]:
            return (
                part.writer,
                2 * max(sizes_by_part[part], default=0) < self.file_bytes,
            )

        for (_, is_small), group in groupby(sizes_by_part, group_key):
            if is_small:
                parts = list(group)
                yield parts, [size for part in parts for size in sizes_by_part[part]]

    def _rewrite(self, table: AppendTable, parts: list[Part], n_files: int) -> None:
        # Read the schema from the files, since a writer may add columns that the table does not declare.
        reader = table.folder.spark.read.option("mergeSchema", True)
        df = reader.parquet(*[(table.folder / part.name).path for part in parts])
        sort_columns = [
            name for name in (*MESSAGE_KEY, "next_offset") if name in df.columns
        ] or df.columns[:1]
        partitions_per_file = max(
            1, math.ceil(measure_size_bytes(df) / (n_files * self.sort_bytes))
        )
        df = df.repartitionByRange(
            n_files * partitions_per_file, *sort_columns
        ).sortWithinPartitions(sort_columns)
        if partitions_per_file > 1:
            # Coalescing would move the sorts into the write tasks, and merge partitions by host rather than by key.
            file_index = (F.spark_partition_id() / partitions_per_file).cast("int")
            df = (
                df.withColumn("_file", file_index)
                .repartitionById(n_files, "_file")
                .drop("_file")
            )
        table.combine(parts, df)
