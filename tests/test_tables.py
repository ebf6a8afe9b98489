"""Test the sink tables and the ledger that tracks processed offsets."""

from pathlib import Path

import pytest

from millrace.folders import Folder, get_workspace
from millrace.sinks.tables import AppendTable, SnapshotTable
from millrace.streaming import tables
from millrace.streaming.job import Batch
from millrace.streaming.ledger import OffsetLedger
from millrace.streaming.tables import (
    BatchTable,
    PartitionSpec,
    UpsertTable,
    prune_history,
)
from tests.building import create_dataframe
from tests.comparing import assert_same_rows

SCHEMA = "key int, value int"


def test_workspace_defaults_to_session_checkpoint_dir(spark):
    assert get_workspace(spark, None).path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_failed_write_is_not_visible_to_readers(spark, folder):
    df = create_dataframe(spark, SCHEMA, [(1, 1), (2, 0)])
    table = AppendTable(folder, SCHEMA)
    with pytest.raises(Exception, match="bad row"):
        table.append(
            df.repartition(2).selectExpr(
                "key", "if(value = 0, raise_error('bad row'), 1) AS value"
            ),
            "a",
        )
    assert_same_rows(table.read(), [])
    table.append(df, "a")
    table.append(df, "a")
    assert_same_rows(table.read(), [(1, 1), (2, 0)])


def test_retry_completes_write_interrupted_between_partitions(
    spark, folder, monkeypatch
):
    original_move_to = Folder.move_to

    def failing_move_to(source, target):
        if "key=2" in target.path:
            raise OSError("stopped")
        original_move_to(source, target)

    rows = [(1, 1), (2, 2), (3, 3)]
    table = AppendTable(folder, SCHEMA, partition_by=["key"])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "move_to", failing_move_to)
        table.append_missing(create_dataframe(spark, SCHEMA, rows), ["value"])
    table.append_missing(create_dataframe(spark, SCHEMA, rows), ["value"])
    assert_same_rows(table.read(), rows)


def test_snapshot_can_be_overwritten_with_derived_dataframe(spark, folder):
    table = SnapshotTable(folder)
    table.replace(create_dataframe(spark, SCHEMA, [(1, 1), (2, 2)]))
    table.replace(table.read().filter("key = 2"))
    assert_same_rows(table.read(), [(2, 2)])


def test_deletes_only_data_written_by_current_run(spark, folder):
    Path(folder.path, "part=theirs").mkdir(parents=True)
    table = AppendTable(folder, SCHEMA)
    table.append(create_dataframe(spark, SCHEMA, [(1, 1)]), "ours")
    assert not folder.remove_if_own()
    for part in table.parts():
        table.retire([part])
    assert [path.parts[-2:] for path in Path(folder.path).rglob("part=*")] == [
        ("_retired", "part=theirs")
    ]


def test_compaction_preserves_upserts_and_deletes(spark, folder, monkeypatch):
    monkeypatch.setattr(tables, "FOLD", 3)
    table = UpsertTable(folder, SCHEMA, ["key"])
    expected = {}
    for batch_id in [*range(10), 9]:
        upserted_key = batch_id % 7
        deleted_key = (batch_id + 2) % 7
        table.upsert(
            batch_id,
            create_dataframe(spark, SCHEMA, [(upserted_key, batch_id)]),
            create_dataframe(spark, SCHEMA, [(deleted_key, None)]),
        )
        expected.pop(deleted_key, None)
        expected[upserted_key] = batch_id
    assert_same_rows(table.read(), list(expected.items()))
    assert table.versions.unmerged_before(9).filter("_deleted").isEmpty()
    assert len(folder.children("part=")) <= 6


def test_batch_compacts_at_most_one_partition(spark, folder, monkeypatch):
    monkeypatch.setattr(tables, "FOLD", 2)
    table = BatchTable(folder, SCHEMA, cells=PartitionSpec("key", "value", 3))
    rows = [(key, 0) for key in range(20)]
    for batch_id, compacted_count in enumerate([0, 0, 1, 2]):
        table.add(batch_id, create_dataframe(spark, SCHEMA, rows))
        assert (
            len(list(Path(folder.path).glob("*/*/part=batch-*-*"))) == compacted_count
        )
    assert_same_rows(table.read(), rows * 4)


@pytest.mark.parametrize(("max_listed", "expected"), [(2, [2, 5]), (1, [2, 3, 4, 5])])
def test_prune_history_uses_in_list_or_falls_back_to_range(spark, max_listed, expected):
    assert_same_rows(
        prune_history(spark.range(9), spark.range(2, 6, 3), "id", max_listed),
        list(zip(expected)),
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_ledger_tracks_processed_offsets_exactly(spark, folder, broadcast_bytes):
    def assert_flags(batch_id: int, keys: list[tuple], expected: list[tuple]) -> None:
        df = create_dataframe(
            spark, "topic string, msg_partition int, msg_offset bigint", keys
        )
        with OffsetLedger(folder, broadcast_bytes).flagged(
            df, Batch("job", batch_id)
        ) as flagged_df:
            assert_same_rows(
                flagged_df.select(*df.columns, "deliveries", "is_new"), expected
            )

    seen_keys = [("t", 0, offset) for offset in (-1, 0, 63, 2**20, 2**63 - 1)]
    new_keys = [("t", 0, 1), ("t", 0, 64), ("t", 0, -64), ("t", 1, 0), ("T", 0, 0)]
    assert_flags(0, seen_keys * 2, [(*key, 2, True) for key in seen_keys])
    for _ in range(2):
        assert_flags(
            1,
            seen_keys + new_keys,
            [(*key, 1, key in new_keys) for key in seen_keys + new_keys],
        )
