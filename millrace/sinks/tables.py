"""Plain Parquet tables that stay consistent when a job fails.

Rows are written to a hidden staging folder inside the table and then renamed into place, so readers never see a
partial write. Nothing is overwritten.
"""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.folders import Folder, Marker

_PART_NAME_PATTERN = re.compile(
    r"part=(?P<writer>.*?)(?:-(?P<first>\d{9,})(?:-(?P<last>\d{9,}))?)?"
)
_SALTS_PER_PARTITION = 8


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimiser recognises as empty."""
    return (
        spark.range(0)
        .select(F.inline(F.lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )


@cache
def _column_names(schema: str) -> tuple[str, ...]:
    return tuple(StructType.fromDDL(schema).names)


def _stage(
    rows: DataFrame,
    table: Folder,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> Folder:
    staging_dir = table.staging()
    rows.write.partitionBy(*partition_by).format(file_format).save(staging_dir.path)
    return staging_dir


def write_atomically(rows: DataFrame, folder: Folder) -> None:
    """Write ``rows`` to ``folder`` atomically. Do nothing if the folder already exists."""
    if not folder.exists():
        _stage(rows, folder.parent).move_to(folder)


def _rebalance_for_write(
    rows: DataFrame, partition_by: Sequence[str], spread_by: str
) -> DataFrame:
    # Adaptive query execution further splits any partition that is still large after salting.
    salt = F.expr(f"pmod({spread_by}, {_SALTS_PER_PARTITION})")
    return (
        rows.withColumn("_share", salt)
        .hint("rebalance", *partition_by, "_share")
        .drop("_share")
    )


class Part(NamedTuple):
    """A ``part=<writer>[-<first>[-<last>]]`` folder containing one writer's output for a range of batches.

    A compacted part has both batch IDs. As soon as it exists, it supersedes all parts within its range.
    """

    writer: str
    first: int
    last: int
    is_combined: bool
    name: str

    @classmethod
    def named(cls, name: str) -> "Part":
        writer, first, last = _PART_NAME_PATTERN.fullmatch(name).groups()
        return cls(
            writer, int(first or 0), int(last or first or 0), last is not None, name
        )


@dataclass(frozen=True)
class AppendTable:
    """An append-only table, laid out as ``[<partition folders>/]part=<name>/``.

    Each partition's rows are salted across a few tasks using the SQL expression ``spread_by``. This limits the
    number of files per partition without leaving a skewed partition to a single task.
    """

    folder: Folder
    schema: str
    partition_by: Sequence[str] = ()
    spread_by: str = "0"
    file_format: str = "parquet"

    def read(self) -> DataFrame:
        """Read each row exactly once, even during compaction. The result is empty if the table was never written."""
        if self.partition_by:
            return self.load([self.folder] if self.folder.exists() else [])
        return self.read_parts(list(self.parts()))

    def read_parts(self, parts: Sequence[Part]) -> DataFrame:
        return self.load([self.folder / part.name for part in parts])

    def load(self, folders: Sequence[Folder]) -> DataFrame:
        """Read the rows in the given folders of this table."""
        spark = self.folder.spark
        paths = [folder.path for folder in folders]
        if not paths:
            return empty_dataframe(spark, self.schema)
        return (
            spark.read.schema(self.schema)
            .format(self.file_format)
            .load(paths)
            .select(self.columns)
        )

    @property
    def columns(self) -> list[str]:
        return list(_column_names(self.schema))

    def parts(self) -> dict[Part, list[Part]]:
        """Map each active part, ordered by writer and batch, to the parts it supersedes that are still on disk."""
        all_parts = map(Part.named, self.folder.children("part="))
        parts, active_part = {}, None
        for part in sorted(
            all_parts,
            key=lambda part: (
                part.writer,
                part.first,
                -part.last,
                not part.is_combined,
            ),
        ):
            if (
                active_part
                and active_part.writer == part.writer
                and active_part.last >= part.last
            ):
                parts[active_part].append(part)
            else:
                parts[active_part := part] = []
        return parts

    def has_part(self, part_name: str) -> bool:
        """Return whether the part was appended, even if it has since been retired."""
        part = Part.named(f"part={part_name}")
        return (self.folder / part.name).exists() or part.last <= self.retired_through(
            part.writer
        )

    def append(self, rows: DataFrame, part_name: str) -> list[Folder]:
        """Append ``rows`` as ``part_name`` and return the target folders. A retry completes an interrupted append."""
        dir_name = f"part={part_name}"
        if self.has_part(part_name):
            return [self.folder]
        rows = rows.select(self.columns)
        if self.partition_by:
            rows = _rebalance_for_write(rows, self.partition_by, self.spread_by)
        staging_dir = _stage(rows, self.folder, self.partition_by, self.file_format)
        moves = [(staging_dir, self.folder)]
        for column in self.partition_by:
            moves = [
                (src / partition, dst / partition)
                for src, dst in moves
                for partition in src.children(f"{column}=")
            ]
        for src, dst in moves:
            if not (dst / dir_name).exists():
                src.move_to(dst / dir_name)
        staging_dir.remove_if_own()
        return [dst for _, dst in moves]

    def combine(self, parts: Sequence[Part], rows: DataFrame) -> None:
        """Atomically compact one writer's consecutive parts into a part holding ``rows``. The old folders remain."""
        write_atomically(
            rows,
            self.folder
            / f"part={parts[0].writer}-{parts[0].first:09d}-{parts[-1].last:09d}",
        )

    def retired_through(self, writer: str) -> int:
        """Return the writer's highest retired batch ID, or -1 if there is none."""
        return int(Marker(self.folder / f"_retired_through/{writer}").get() or -1)

    def retire(self, parts: Sequence[Part]) -> None:
        """Retire one writer's parts whose rows are persisted elsewhere. Their batches can't be appended again.

        Only parts written by this run are deleted. Parts from earlier runs move to the hidden ``_retired`` folder.
        """
        if parts:
            writer = parts[0].writer
            max_batch_id = max(
                self.retired_through(writer), *(part.last for part in parts)
            )
            Marker(self.folder / f"_retired_through/{writer}").set(str(max_batch_id))
        for part in parts:
            if not (self.folder / part.name).remove_if_own():
                (self.folder / part.name).move_to(self.folder / f"_retired/{part.name}")

    def append_missing(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose ``keys`` are not in the table, so a rerun completes a partial run without duplicates."""
        self.append(rows.join(self.read(), list(keys), "left_anti"), uuid.uuid4().hex)


@dataclass(frozen=True)
class SnapshotTable:
    """A table of full snapshots, laid out as ``version=<n>/``. The highest version is current."""

    folder: Folder

    def version(self) -> int:
        """Return the current version, or 0 if the table was never written."""
        return max(
            (
                int(name.removeprefix("version="))
                for name in self.folder.children("version=")
            ),
            default=0,
        )

    def read(self) -> DataFrame:
        """Read the current version."""
        return self.folder.spark.read.parquet(
            (self.folder / f"version={self.version()}").path
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Publish ``rows`` as the next version and return a DataFrame that reads from it."""
        version_dir = self.folder / f"version={self.version() + 1}"
        write_atomically(rows, version_dir)
        return self.folder.spark.read.schema(rows.schema).parquet(version_dir.path)


@dataclass(frozen=True)
class DailySnapshotTable:
    """A table with full snapshots per day partition, laid out as ``<day column>=<date>/version=<n>/``."""

    folder: Folder
    schema: str
    day: str
    spread_by: str = "0"

    def read(self) -> DataFrame:
        """Read the current version of every day. Filtering on the day column enables partition pruning."""
        day_dirs = [self.folder / name for name in self.folder.children(f"{self.day}=")]
        paths = [
            (day_dir / f"version={version}").path
            for day_dir in day_dirs
            if (version := SnapshotTable(day_dir).version())
        ]
        if not paths:
            return empty_dataframe(self.folder.spark, self.schema)
        reader = self.folder.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths).select(*_column_names(self.schema))

    def replace_days(self, rows: DataFrame) -> None:
        """Publish the next version of each day partition present in ``rows``. Other partitions are unchanged."""
        staging_dir = _stage(
            _rebalance_for_write(rows, [self.day], self.spread_by),
            self.folder,
            [self.day],
        )
        for name in staging_dir.children(f"{self.day}="):
            day_dir = self.folder / name
            (staging_dir / name).move_to(
                day_dir / f"version={SnapshotTable(day_dir).version() + 1}"
            )
        staging_dir.remove_if_own()
