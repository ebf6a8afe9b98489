"""Tests that compaction rewrites files without changing rows, regardless of when it runs or is interrupted."""

from itertools import pairwise
from pathlib import Path

import pyarrow.parquet
import pytest
from pyspark.sql import functions as F
from millrace.folders import Folder
from millrace.jobs.compaction import Compaction
from millrace.sinks.tables import AppendTable
from millrace.streaming.job import Batch
from tests.comparing import assert_same_rows, collect_rows

IMMEDIATE_COMPACTION = Compaction(grace_seconds=0)


@pytest.fixture
def table(spark, folder) -> AppendTable:
    """Return a table containing five batches of ten rows."""
    table = AppendTable(folder, "id bigint")
    for batch_id in range(5):
        _append_batch(table, batch_id)
    return table


def _append_batch(table: AppendTable, batch_id: int) -> None:
    table.append(
        table.folder.spark.range(10 * batch_id, 10 * batch_id + 10, 1, 2),
        Batch("job", batch_id).name,
    )


def _list_parquet_files(table: AppendTable) -> list[Path]:
    return [
        path for path in Path(table.folder.path).rglob("*.parquet") if path.is_file()
    ]


def test_deletes_replaced_files_and_ignores_replayed_batches(table):
    IMMEDIATE_COMPACTION.of_table(table)
    assert len(_list_parquet_files(table)) == 1
    for batch_id in (4, 5):
        _append_batch(table, batch_id)
    assert_same_rows(table.read(), list(zip(range(60))))
    assert table.folder.spark.read.parquet(table.folder.path).count() == 60


def test_in_flight_query_succeeds_within_grace_period(table):
    pre_compaction_df = table.read()
    Compaction().of_table(table)
    assert len(table.read().inputFiles()) == 1
    for df in (pre_compaction_df, table.read()):
        assert_same_rows(df, list(zip(range(50))))


@pytest.mark.parametrize(
    ("step", "calls_before"), [("move_to", 0), ("create", 0), ("remove_if_own", 2)]
)
def test_interrupted_compaction_preserves_rows_and_can_be_retried(
    table, monkeypatch, step, calls_before
):
    original_method, calls = getattr(Folder, step), []

    def inject_failure(*args):
        if len(calls) == calls_before:
            raise OSError("stopped")
        calls.append(args)
        return original_method(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, step, inject_failure)
        IMMEDIATE_COMPACTION.of_table(table)
    for batch_id in (0, 4, 5):
        _append_batch(table, batch_id)
    assert_same_rows(table.read(), list(zip(range(60))))
    IMMEDIATE_COMPACTION.of_table(table)
    assert_same_rows(table.read(), list(zip(range(60))))
    assert len(table.folder.children("part=")) == 1


def test_compacts_to_target_file_size_and_skips_large_files(spark, folder):
    table = AppendTable(folder, "id bigint")
    for batch_id, row_count in enumerate([2000, 2000, 30_000, *[2000] * 8]):
        table.append(
            spark.range(0, row_count, 1, 1).selectExpr(
                f"xxhash64(id, {batch_id}) AS id"
            ),
            Batch("job", batch_id).name,
        )
    (large_file,) = [
        path for path in _list_parquet_files(table) if path.stat().st_size > 100_000
    ]
    Compaction(file_bytes=60_000, grace_seconds=0).of_table(table)
    assert [len((folder / part.name).file_sizes()) for part in table.parts()] == [
        1,
        1,
        2,
    ]
    assert large_file.exists() and table.read().count() == 50_000


def test_sort_of_highly_compressible_rows_is_split_across_tasks(
    spark, folder, monkeypatch
):
    table = AppendTable(folder, "id bigint, value string")
    df = spark.range(0, 100_000, 1, 2)
    for batch_id in range(2):
        table.append(
            df.selectExpr(f"2 * id + {batch_id} AS id", "repeat('x', 1000) value"),
            Batch("job", batch_id).name,
        )
    original_sort = type(df).sortWithinPartitions
    partition_bytes = []

    def measure_and_sort(unsorted_df, *sort_cols):
        partition_sizes_df = unsorted_df.groupBy(F.spark_partition_id()).agg(
            F.sum(F.octet_length("value"))
        )
        partition_bytes.extend(size for _, size in collect_rows(partition_sizes_df))
        return original_sort(unsorted_df, *sort_cols)

    monkeypatch.setattr(type(df), "sortWithinPartitions", measure_and_sort)
    IMMEDIATE_COMPACTION.of_table(table)
    assert sum(partition_bytes) == 200_000_000 and max(partition_bytes) < 100_000_000
    assert len(_list_parquet_files(table)) == 1
    assert_same_rows(
        table.read().selectExpr("count(value)", "count(DISTINCT id)"),
        [(200_000, 200_000)],
    )


def test_files_are_range_partitioned_with_sorted_slices(spark, folder):
    table = AppendTable(folder, "id bigint")
    ids_df = spark.range(0, 1000, 1, 1)
    for batch_id in range(9):
        table.append(
            ids_df.selectExpr(f"(9 * id + {batch_id}) * 7919 % 9000 AS id"),
            Batch("job", batch_id).name,
        )
    file_bytes = sum(path.stat().st_size for path in _list_parquet_files(table)) // 3
    # A row takes 16 bytes, so each of the three files has four slices.
    Compaction(file_bytes, grace_seconds=0, sort_bytes=12_000).of_table(table)
    file_contents = [
        pyarrow.parquet.ParquetFile(path).read().to_pydict()
        for path in _list_parquet_files(table)
    ]
    assert [list(columns) for columns in file_contents] == [["id"]] * 3
    key_ranges = sorted((columns["id"] for columns in file_contents), key=min)
    assert [key for keys in key_ranges for key in sorted(keys)] == list(range(9000))
    for keys in key_ranges:
        assert (
            2000 < len(keys) < 4000
            and sum(next_key != prev_key + 1 for prev_key, next_key in pairwise(keys))
            < 4
        )
