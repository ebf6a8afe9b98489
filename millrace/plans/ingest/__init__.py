"""Ingestion jobs that convert broker messages into target table rows."""

import threading
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.folders import get_workspace
from millrace.operators.messages import MESSAGE_KEY
from millrace.operators.shapes import (
    ROW_COLUMNS,
    RowFormat,
    legacy_format,
    explode_entries,
    standard_format,
)
from millrace.routes import (
    CONTROLLER_ROUTE,
    HUB_ROUTE,
    STANDARD_ROUTES,
    Pace,
    Route,
    load_routes,
)
from millrace.sources.broker import KafkaSource, retained_log
from millrace.sources.tables import read_messages, read_table
from millrace.streaming.job import stopping, supervise

_DEVICE_COLUMNS = ("msg_partition", "msg_offset", "mac", "value", "receivedtime")
_DOCUMENT_COLUMNS = ("msg_partition", "msg_offset", "value", "receivedtime")


def _build_route_rows(spark: SparkSession, data_dir: str, route: Route) -> DataFrame:
    classified_df = standard_format(read_messages(spark, data_dir, route.topic), route)
    return explode_entries(
        classified_df.select(*MESSAGE_KEY, "receivedtime", "entries").distinct()
    )


def device_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per device in each hub message in the log, as ingestion would store it, without writing."""
    return _build_route_rows(spark, data_dir, HUB_ROUTE).select(*_DEVICE_COLUMNS)


def document_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per controller document in the log, as ingestion would store it, without writing."""
    return _build_route_rows(spark, data_dir, CONTROLLER_ROUTE).select(
        *_DOCUMENT_COLUMNS
    )
