"""Streaming tables end up the same however the log is cut into batches, reordered, repeated and interrupted."""

import re

import pytest
from pyspark.errors import StreamingQueryException

from millrace.folders import get_workspace
from millrace.operators.envelopes import with_message_key
from millrace.plans import monitors, spool
from millrace.plans.statements import load_duckdb_sql
from millrace.routes import Pace
from millrace.sinks.tables import AppendTable
from millrace.streaming import tables
from millrace.streaming.alarms import VibrationAlarms
from millrace.streaming.faults import FaultContexts
from millrace.streaming.job import stopping
from millrace.streaming.latest import LatestDevices, LatestMessages
from millrace.streaming.outages import SensorOutages
from millrace.streaming.resends import DistinctContents
from millrace.streaming.sessions import SenderSessions
from millrace.streaming.spool import EnvelopeSpool
from millrace.streaming.wide_table import RegisterTable, column_name
from millrace.streaming.windows import SignalWindows
from tests import odd_plant
from tests.building import SENSOR, GrowingLog, at, message
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows

REFERENCE_JOBS = {
    LatestMessages: monitors.latest_message_peek,
    LatestDevices: monitors.device_latest_upsert,
    DistinctContents: monitors.resent_message_dedupe,
    SignalWindows: monitors.stream_signal_windows,
    SenderSessions: monitors.stream_sender_sessions,
    VibrationAlarms: monitors.stream_vibration_alarms,
    FaultContexts: monitors.stream_fault_context,
    SensorOutages: monitors.stream_sensor_outages,
    EnvelopeSpool: spool.envelope_spool,
}


def _with_crash_after_second_write(job_type):
    class Crashing(job_type):
        def write_batch(self, rows, batch):
            super().write_batch(rows, batch)
            if batch.number == 1:
                raise OSError("power cut")

    return Crashing


@pytest.mark.parametrize("job_type", REFERENCE_JOBS)
def test_late_rows_copies_and_a_crash_change_nothing(
    side_by_side, tmp_path_factory, odd_dir, job_type
):
    in_time_order = sorted(odd_plant.messages(), key=lambda row: row.msg_timestamp)
    punctual = [row for place, row in enumerate(in_time_order) if place % 9]

    def check(spark, job_type):
        folder = get_workspace(spark, None)
        log = GrowingLog(spark, tmp_path_factory.mktemp(job_type.__name__) / "log")
        log.deliver(*punctual[:300])
        log.deliver(*punctual[280:])
        with pytest.raises(StreamingQueryException, match="power cut"):
            _with_crash_after_second_write(job_type)(folder).catch_up(log.source)
        log.deliver(*in_time_order[::9], *punctual[::20])
        result = job_type(folder).catch_up(log.source).read()
        result = with_message_key(result) if job_type is EnvelopeSpool else result
        assert_matches_sql(result, load_duckdb_sql(REFERENCE_JOBS[job_type]), odd_dir)

    side_by_side(check)


def test_starting_a_stream_leaves_the_sessions_settings_as_they_were(
    spark, folder, log
):
    before = spark.conf.getAll
    LatestMessages(folder).catch_up(log.source)
    assert spark.conf.getAll == before


def test_the_latest_message_can_be_read_while_the_stream_runs(folder, log):
    with stopping([LatestMessages(folder).start(log.source, Pace(flush_ms=0))]) as (
        running,
    ):
        for offset, seconds, latest in [(1, 10, "1"), (2, 5, "1"), (3, 10, "3")]:
            log.deliver(message(offset, str(offset), seconds=seconds))
            while not (folder / f"checkpoint/commits/{offset - 1}").exists():
                assert not running.wait(0.1)
            assert collect_rows(
                LatestMessages(folder).read().select("message_text")
            ) == [(latest,)]


def test_a_late_message_joins_two_sessions(folder, log):
    heartbeat = {"data": {"rssi": -64}}
    log.deliver(
        message(1, heartbeat),
        message(2, heartbeat, seconds=1200),
        message(3, heartbeat, seconds=1801),
    )
    log.deliver()
    log.deliver(message(4, "late", seconds=600))
    sessions = (
        SenderSessions(folder).catch_up(log.source).read().drop("topic", "sender")
    )
    assert_same_rows(
        sessions, [(at(0), at(1200), 3, 2, False), (at(1801), at(1801), 1, 1, True)]
    )


def test_one_session_folds_to_one_row(folder, log, monkeypatch):
    monkeypatch.setattr(tables, "FOLD", 2)
    for number in range(5):
        log.deliver(message(number, "hello", seconds=number))
    sessions = SenderSessions(folder).catch_up(log.source)
    assert_same_rows(sessions.table.unmerged_before(4).select("messages"), [(4,)])
    assert_same_rows(sessions.read().select("messages"), [(5,)])


def sample(seconds: int, level: float, number: int = 0xAA):
    """A message with one sensor's level. Each ``number`` is another sensor at another site."""
    data = {f"{SENSOR[:-2]}{number:02X}": {"payload": [0, level, 0, 0]}}
    return message(
        seconds,
        {"data": data, "tag": f"site-{number}"},
        partition=number,
        seconds=seconds,
    )


@pytest.mark.parametrize(
    ("job_type", "cells_needed"),
    [
        (VibrationAlarms, 3),
        (FaultContexts, 1),
        (SignalWindows, 0),
        (SenderSessions, 0),
        (SensorOutages, 0),
    ],
)
def test_a_late_row_opens_only_the_history_that_it_touches(
    folder, log, monkeypatch, job_type, cells_needed
):
    load = AppendTable.load
    opened = set()
    noons = [86_400 * day + 46_800 for day in range(4)]

    def recording_load(table, folders):
        opened.update(
            cell
            for part in folders
            for cell in re.findall(r"\w+/bucket=\d+/day=\d+", part.path)
        )
        return load(table, folders)

    log.deliver(
        *(
            sample(noon, 2.0 * (noon == noons[3]), number)
            for noon in noons
            for number in range(20)
        )
    )
    job_type(folder).catch_up(log.source)
    log.deliver(sample(noons[2] + 1, 2.0, 7))
    monkeypatch.setattr(AppendTable, "load", recording_load)
    job_type(folder).catch_up(log.source)
    assert len(opened) == cells_needed


def test_late_rows_create_shorten_and_remove_outages(folder, log):
    def heartbeats(*minutes: int):
        return [
            message(
                n, {"data": {"rssi": -64}, "tag": "site-170/hub"}, seconds=60 * n + 59
            )
            for n in minutes
        ]

    def outages_after(*messages) -> list[tuple]:
        log.deliver(*messages)
        return collect_rows(
            SensorOutages(folder).catch_up(log.source).read().drop("address", "site")
        )

    assert outages_after(sample(3000, 0.1), *heartbeats(50, *range(55, 64))) == []
    assert outages_after(*heartbeats(51, 63, 64, 500)) == [(at(3000), None, 12)]
    assert outages_after(sample(64 * 60, 0.1)) == [(at(3000), at(64 * 60), 10)]
    assert outages_after(sample(53 * 60, 0.1)) == []


def test_an_open_alarm_is_carried_on_and_a_late_sample_splits_it(folder, log):
    log.deliver(sample(10, 1.0), sample(20, 0.5))
    log.deliver(sample(40, 3.0))
    alarms = VibrationAlarms(folder).catch_up(log.source)
    assert_same_rows(alarms.read(), [(SENSOR, 1, at(10), None, 3, 3.0)])
    log.deliver(sample(30, 0.4), sample(50, 0.9))
    expected = [(SENSOR, 1, at(10), at(30), 2, 1.0), (SENSOR, 2, at(40), None, 2, 3.0)]
    assert_same_rows(alarms.catch_up(log.source).read(), expected)


def _controller_message(offset: int, data):
    return message(offset, {"data": data}, topic="plc")


def test_the_register_table_widens_without_losing_a_value(folder, log):
    log.deliver(
        _controller_message(1, {"speed": 1450, "motor": {"amps": 12}, "door": False}),
        _controller_message(2, {"rssi": -64}),
    )
    table = RegisterTable(folder).catch_up(log.source)
    assert dict(table.read().dtypes).items() >= {
        ("speed", "bigint"),
        ("motor__amps", "bigint"),
        ("door", "boolean"),
    }
    sender = column_name("/Sender")
    log.deliver(
        _controller_message(
            3,
            {"speed": "9 rpm", "motor": {"amps": 3.5}, "Sender": [1, 2], "door": None},
        )
    )
    widened = (
        table.catch_up(log.source)
        .read()
        .select("msg_offset", "speed", "motor__amps", "door", sender)
    )
    assert_same_rows(
        widened, [(1, "1450", 12.0, False, None), (3, "9 rpm", 3.5, None, "[1,2]")]
    )


def test_a_very_wide_document_takes_no_column_from_later_ones(folder, log):
    log.deliver(
        _controller_message(
            1, {"speed": 1, **{f"r{number}": number for number in range(600)}}
        )
    )
    log.deliver(_controller_message(2, {"speed": 2.5, "state": "RUN"}))
    table = RegisterTable(folder).catch_up(log.source)
    assert_same_rows(
        table.read().select("speed", "state", "r599"),
        [(1.0, None, 599), (2.5, "RUN", None)],
    )
    assert table.read(["/state", "/unknown"]).columns[4:] == ["state", "unknown"]


def test_each_path_has_a_column_name_of_its_own():
    long = "/" + "x" * 100
    paths = [
        "",
        "/",
        "/a/b",
        "/a_b",
        "/a__b",
        "/A/b",
        "/a b",
        "/sender",
        "/ü",
        "/ö",
        f"{long}1",
        f"{long}2",
    ]
    names = list(map(column_name, paths))
    assert len({*names, "sender"}) == len(paths) + 1
    assert all(re.fullmatch("[a-z0-9_]+", name) for name in names)
