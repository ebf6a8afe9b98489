"""Tests that ingestion neither loses nor duplicates records when messages are redelivered or a run is interrupted."""

import json
import logging
import threading
import time
from dataclasses import replace

import pytest
from pyspark.sql.streaming import StreamingQuery

from millrace.execution import run_concurrently
from millrace.operators.shapes import legacy_format, explode_entries, standard_format
from millrace.routes import HUB_ROUTE, Pace, Route, load_routes
from millrace.sources.broker import KafkaSource, from_kafka_rows
from millrace.sources.tables import MESSAGE_SCHEMA, SCHEMAS, read_table
from millrace.streaming.job import StreamJob, supervise
from tests.building import at, create_dataframe, message
from tests.comparing import get_physical_plan, collect_rows

TWO_DEVICES = message(
    70,
    {"data": {"ip": "192.0.2.1", "A": {"rssi": -70}, "B": "on"}, "receivedtime": "t"},
)
ONE_DEVICE = message(3, {"data": {"C": None}})
HEARTBEAT = message(4, {"data": {"rssi": -64}})
# Synthetic test message, deliberately corrupted.
TRUNCATED_MESSAGE = message(5, b'{"data":\xff')

EXPECTED_ROWS = [
    (70, "A", '{"rssi":-70}', "t"),
    (70, "B", '"on"', "t"),
    (3, "C", "null", None),
]


def test_row_formatting_pushes_down_filter_and_avoids_shuffle(spark, sample_dir):
    hub_messages_df = read_table(spark, sample_dir, "broker_messages").filter(
        "topic = 'ble'"
    )
    plan = get_physical_plan(
        explode_entries(standard_format(hub_messages_df, HUB_ROUTE)).select(
            "mac", "value"
        )
    )
    assert "EqualTo(topic,ble)" in plan
    assert "ReadSchema: struct<topic:string,msg_value:binary>" in plan
    assert "Exchange" not in plan


class _BatchTimingRecorder(StreamJob):
    """Streaming job that records the start and end of each micro-batch."""

    def __init__(self, folder):
        super().__init__(folder)
        self.events, self.is_busy = [], threading.Event()

    def write_batch(self, df, batch):
        self.events.append(f"began {batch.number}")
        self.is_busy.set()
        run_concurrently(df.sparkSession, df.count, lambda: time.sleep(1))
        self.events.append(f"ended {batch.number}")


def test_graceful_stop_under_load_completes_in_flight_batch(folder, log):
    for _ in range(2):
        log.deliver(HEARTBEAT)
    job = _BatchTimingRecorder(folder)
    running_job = job.start(log.source, Pace(poll_ms=0, flush_ms=0))
    supervise([running_job], stop=job.is_busy)
    assert job.events == ["began 0", "ended 0"]
    assert running_job.query.exception() is None
    assert job.catch_up(log.source).events[-2:] == ["began 1", "ended 1"]


def test_batch_triggered_during_shutdown_is_deferred_until_restart(
    folder, log, monkeypatch
):
    def deliver_before_stopping(query):
        log.deliver(HEARTBEAT)
        while query.isActive:
            time.sleep(0.05)

    job = _BatchTimingRecorder(folder)
    running_job = job.start(log.source, Pace())
    monkeypatch.setattr(StreamingQuery, "stop", deliver_before_stopping)
    running_job.stop()
    assert running_job.wait() and job.events == []
    assert job.catch_up(log.source).events == ["began 0", "ended 0"]


def _last_plan(job) -> str:
    return job.query._jsq.explainInternal(False)


def test_routes_with_unknown_shape_are_logged_and_skipped(spark, caplog):
    routes_df = create_dataframe(
        spark,
        SCHEMAS["topic_routes"],
        [("a", "t", "document", 1, 2), ("b", "t", "off", 1, 2)],
    )
    assert load_routes(routes_df) == [Route("a", "t", "document", Pace(1, 2))]
    assert "unknown row shape 'off'" in caplog.text


def test_load_routes_has_no_row_limit(spark):
    routes_df = create_dataframe(
        spark,
        SCHEMAS["topic_routes"],
        [(str(index), "t", "document", 1, 2) for index in range(10_001)],
    )
    assert len(load_routes(routes_df)) == 10_001


def test_kafka_source_reads_from_latest_offsets_in_bounded_batches(spark):
    options = KafkaSource(
        spark, "broker.invalid:9092", extra_options={"minPartitions": "4"}
    ).options(["ble", "plc"])
    assert options["subscribe"] == "ble,plc"
    assert options["startingOffsets"] == "latest"
    assert {"kafka.bootstrap.servers", "maxOffsetsPerTrigger", "minPartitions"} <= set(
        options
    )


def test_kafka_rows_are_mapped_to_message_schema(spark):
    position_fields = "topic string, partition int, offset bigint"
    schema = f"key binary, value binary, {position_fields}, timestamp timestamp, timestampType int"
    renamed_df = from_kafka_rows(
        create_dataframe(
            spark,
            schema,
            [(b"hub", TRUNCATED_MESSAGE.msg_value, "ble", 0, 5, at(0), 0)],
        )
    )
    assert (
        renamed_df.dtypes
        == create_dataframe(spark, MESSAGE_SCHEMA, [TRUNCATED_MESSAGE]).dtypes
    )
    assert collect_rows(renamed_df) == [TRUNCATED_MESSAGE]
