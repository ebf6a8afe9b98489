"""Tables that a single streaming job appends to in every micro-batch and reads back in later batches."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.folders import Folder
from millrace.functions.times import DAY, NEVER, floor_to
from millrace.sinks.tables import AppendTable, Part

Merge = Callable[[DataFrame], DataFrame]

FOLD = 16

_MAX_LISTED_VALUES = 1_000


class PartitionSpec(NamedTuple):
    """Partitions a table by a hash bucket of ``key`` and the UTC day of ``moment``, a timestamp in microseconds."""

    key: str
    moment: str
    buckets: int = 8

    @property
    def bucket(self) -> Column:
        return F.expr(f"int(pmod(xxhash64({self.key}), {self.buckets}))")

    @property
    def day(self) -> Column:
        return (floor_to(F.expr(self.moment), DAY) / DAY).cast("int")


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class BatchTable:
    """A table stored as one part per batch and partition, with rows combined by ``merge``.

    The result of ``merge`` must not depend on how rows were grouped in earlier merges.

    A batch compacts at most one of the partitions it writes to, once that partition has ``FOLD`` uncompacted parts,
    so no batch rewrites more than one day of one bucket. ``prune`` is applied when a compaction covers a whole
    partition. Writes are idempotent: a replayed batch reads the earlier table state and reuses its existing parts.
    """

    folder: Folder
    schema: str
    merge: Merge = _identity
    cells: PartitionSpec | None = None
    prune: Merge = _identity

    @property
    def _file_schema(self) -> str:
        """The on-disk schema. Partitioned tables store the bucket so per-bucket filters can use Parquet statistics."""
        return f"{self.schema}, in_bucket int" if self.cells else self.schema

    def _as_filed(self, rows: DataFrame) -> DataFrame:
        rows = rows.to(StructType.fromDDL(self.schema))
        return rows.withColumn("in_bucket", self.cells.bucket) if self.cells else rows

    def _cell(self, folder: Folder) -> AppendTable:
        return AppendTable(folder, self._file_schema)

    def _load(
        self, cells: Sequence[Folder], before: float, predicate: str = "true"
    ) -> DataFrame:
        parts = [
            folder / part.name
            for folder in cells
            for part in self._cell(folder).parts()
            if part.last < before
        ]
        return self._cell(self.folder).load(parts).filter(predicate).drop("in_bucket")

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch is already written, so adding it again would not even evaluate its rows."""
        return self._cell(self.folder).has_part(f"batch-{batch_id:09d}")

    def add(self, batch_id: int, rows: DataFrame) -> None:
        rows = self._as_filed(rows)
        table = self._cell(self.folder)
        if self.cells:
            rows = rows.withColumns(
                {"bucket": F.col("in_bucket"), "day": self.cells.day}
            )
            table = AppendTable(
                self.folder,
                f"{self._file_schema}, bucket int, day int",
                ["bucket", "day"],
            )
        written = map(self._cell, table.append(rows, f"batch-{batch_id:09d}"))
        prior_parts = {
            partition: [p for p in partition.parts() if p.last < batch_id]
            for partition in written
        }
        candidate = max(
            prior_parts,
            key=lambda partition: _count_uncompacted_parts(prior_parts[partition]),
            default=None,
        )
        if candidate and _count_uncompacted_parts(prior_parts[candidate]) >= FOLD:
            self._fold(candidate, prior_parts[candidate])

    def _fold(self, partition: AppendTable, parts: list[Part]) -> None:
        """Compact the uncompacted parts, adding older parts while each is no larger than all newer ones combined."""
        # Readers have had time to finish with the parts replaced by the previous compaction.
        for replaced in partition.parts().values():
            partition.retire(replaced)
        sizes = [sum((partition.folder / part.name).file_sizes()) for part in parts]
        start = len(parts) - _count_uncompacted_parts(parts)
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        rows = self.merge(partition.read_parts(parts[start:]))
        partition.combine(
            parts[start:],
            self._as_filed(rows if start else self.prune(rows)).hint("rebalance"),
        )

    def unmerged_before(self, batch_id: float) -> DataFrame:
        """Return the unmerged rows of all earlier batches, so callers can merge only the rows they need."""
        bucket_dirs = [self.folder / name for name in self.folder.children("bucket=")]
        day_dirs = [
            bucket_dir / name
            for bucket_dir in bucket_dirs
            for name in bucket_dir.children("day=")
        ]
        return self._load(day_dirs if self.cells else [self.folder], batch_id)

    def around(
        self, lookup_df: DataFrame, before: int, *, onward: bool = False
    ) -> DataFrame:
        """Return the rows for the keys and timestamps in ``lookup_df``, as of the start of batch ``before``.

        With ``onward``, later timestamps are included too. Only matching partitions are read, and each bucket's
        timestamp filter is pushed down to the scan. The result also includes other keys in the same buckets.
        """
        time_col = self.cells.moment
        partitions = []
        predicates = ["false"]
        bounds = lookup_df.groupBy(self.cells.bucket).agg(
            F.min(time_col), F.max(time_col), F.collect_set(self.cells.day)
        )
        for bucket, min_time, max_time, days in bounds.collect():
            folder = self.folder / f"bucket={bucket}"
            if onward:
                stored_days = [
                    int(name.removeprefix("day=")) for name in folder.children("day=")
                ]
                days, max_time = [day for day in stored_days if day >= min(days)], NEVER
            partitions += [folder / f"day={day}" for day in days]
            predicates.append(
                f"in_bucket = {bucket} AND {time_col} >= {min_time} AND {time_col} <= {max_time}"
            )
        return self.merge(self._load(partitions, before, " OR ".join(predicates)))

    def read(self) -> DataFrame:
        """Return the current table contents.

        Safe to call from any session while the job runs, but a batch becomes visible one partition at a time.
        """
        return self.merge(self.unmerged_before(float("inf")))


def _count_uncompacted_parts(parts: list[Part]) -> int:
    return len(list(takewhile(lambda part: not part.is_combined, reversed(parts))))


class UpsertTable:
    """A merge-on-read table with one row per key. Batches write only changed rows; reads return the latest version.

    The keys must determine a row's partition. A tombstone is kept until a compaction covers every version it could mask.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str],
        cells: PartitionSpec | None = None,
    ) -> None:
        self._keys = list(keys)
        self.versions = BatchTable(
            folder,
            f"{schema}, _batch bigint, _deleted boolean",
            self._newest,
            cells,
            _live,
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(self._keys).orderBy(F.desc("_batch"), "_deleted")
        )
        return versions.withColumn("_age", version_rank).filter("_age = 1").drop("_age")

    def upsert(
        self, batch_id: int, rows: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Insert or update ``rows``, after deleting the keys in ``replacing``."""
        changes = rows.withColumn("_deleted", F.lit(False))
        if replacing is not None:
            tombstones = replacing.select(*self._keys, F.lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self.versions.add(batch_id, changes.withColumn("_batch", F.lit(batch_id)))

    def onward_from(self, lookup_df: DataFrame, before: int) -> DataFrame:
        """Return the rows for the keys in ``lookup_df`` from its timestamps on, as of the start of batch ``before``."""
        return _live(self.versions.around(lookup_df, before, onward=True)).drop(
            "_batch", "_deleted"
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        return _live(self.versions.read()).drop("_batch", "_deleted")


def _live(versions: DataFrame) -> DataFrame:
    return versions.filter("NOT _deleted")


def prune_history(
    history_df: DataFrame,
    lookup_df: DataFrame,
    column: str,
    max_values: int = _MAX_LISTED_VALUES,
) -> DataFrame:
    """Filter ``history_df`` to the values that ``lookup_df`` has in a coarse-grained integer ``column``.

    The values become a literal IN filter, so Parquet statistics can skip the rest of the history. Above
    ``max_values``, a min/max range filter is used instead; callers join on the exact keys afterwards.
    """
    values = [
        row[0] for row in lookup_df.select(column).distinct().take(max_values + 1)
    ]
    if len(values) <= max_values:
        return history_df.filter(F.col(column).isin(values))
    return history_df.filter(
        F.col(column).between(*lookup_df.agg(F.min(column), F.max(column)).first())
    )
