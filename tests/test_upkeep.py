"""Test the output and idempotency of batch jobs that write tables."""

from datetime import UTC, datetime
from pathlib import Path

import pytest
from millrace.plans import messages, sensors, spool, stores
from millrace.plans.statements import load_duckdb_sql
from millrace.sinks.quarantine import Quarantine
from millrace.sinks.tables import SnapshotTable
from tests.building import SENSOR, message, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows, get_physical_plan


def test_backfill_assigns_surrogate_keys_above_existing_max(spark, tmp_path, folder):
    broker_messages = [
        message(1, {"data": {"A": 1, "B": 2, "C": 3}, "receivedtime": "t"})
    ]
    data_dir = write_tables(
        tmp_path / "data",
        broker_messages=broker_messages,
        ble_store=[(40, "B", "2.0", '"t"')],
    )
    stores.store_backfill_merge(spark, data_dir, folder.path)
    written_df = spark.read.parquet((folder / "ble_store.parquet").path)
    assert_same_rows(
        written_df.select("mbr_no", "mac"), [(40, "B"), (41, "A"), (42, "C")]
    )


def test_interrupted_archival_recovers_without_data_loss_or_duplicates(
    spark, odd_dir, folder, monkeypatch
):
    def failing_replace(*_):
        raise OSError("stopped")

    job = stores.store_retention_archive
    job(spark, odd_dir, folder.path, cutoff=datetime(2024, 2, 12, tzinfo=UTC))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(SnapshotTable, "replace", failing_replace)
        job(spark, odd_dir, folder.path)
    assert_matches_sql(job(spark, odd_dir, folder.path), load_duckdb_sql(job), odd_dir)
    assert Path(folder.path, "archive/received_day=2024-02-14").is_dir()


def test_archive_overwrites_only_days_present_in_input(spark, tmp_path, folder):
    def run_archive(dir_name: str, *readings: tuple[str, float]):
        datalist = [
            {"mac": SENSOR, "time": time, "payload": [value]}
            for time, value in readings
        ]
        data_dir = write_tables(
            tmp_path / dir_name, datalist_records=[(1, "t", None, datalist)]
        )
        return sensors.channel_deadband_archive(spark, data_dir, folder.path).select(
            "channel_value", "samples"
        )

    drifting_readings = [
        (f"2024-03-01T00:00:0{second}", value)
        for second, value in enumerate([0, 1.5, 2, 3, 1.5])
    ]
    assert_same_rows(
        run_archive("first", *drifting_readings, ("2024-03-02T00:00:00", 3)),
        [(0.0, 3), (3.0, 2), (3.0, 1)],
    )
    assert_same_rows(
        run_archive("second", ("2024-03-02T00:00:00", 9)),
        [(0.0, 3), (3.0, 2), (9.0, 1)],
    )


def test_spool_flush_quarantines_invalid_lines_and_messages_separately(
    spark, tmp_path, folder
):
    line_template = '{"topic":"plc","partition":0,"offset":%s,"value":%s}'
    lines = [
        "{",
        line_template % ('"1"', "null"),
        line_template % (2, "7"),
        line_template % (3, '"{"'),
        line_template % (4, '"{\\"data\\":1}"'),
    ]
    data_dir = write_tables(tmp_path / "data", envelope_lines=list(enumerate(lines)))
    assert_same_rows(
        spool.spool_flush(spark, data_dir, folder.path),
        [(4, "plc", 0, 4, "", "1", None)],
    )
    quarantine = Quarantine(folder)
    invalid_lines = [
        (0, lines[0], "not_an_envelope"),
        (1, lines[1], "bad_offset"),
        (2, lines[2], "bad_value"),
    ]
    assert_same_rows(quarantine.unsound_lines.read(), invalid_lines)
    assert_same_rows(quarantine.held_as_text(), [("plc", 0, 3, "{", "bad_json")])


def test_parsed_message_scan_prunes_partitions_by_topic_and_day(spark, odd_dir):
    filtered_df = messages.parsed_message_table(spark, odd_dir).filter(
        "topic = 'plc' AND msg_day = DATE '2024-03-01'"
    )
    (partition_filters,) = [
        line
        for line in get_physical_plan(filtered_df).splitlines()
        if line.startswith("PartitionFilters")
    ]
    assert "plc" in partition_filters and "2024-03-01" in partition_filters
