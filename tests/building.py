"""Helpers for building small test inputs."""

import json
import os
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.folders import Folder
from millrace.sources.broker import LogSource
from millrace.sources.tables import MESSAGE_SCHEMA, SCHEMAS, table_path

START = datetime(2024, 2, 29, 23, 0)
SENSOR = "02:00:00:00:00:AA"


class Message(NamedTuple):
    topic: str
    msg_partition: int
    msg_offset: int
    msg_key: bytes | None
    msg_value: bytes | None
    msg_timestamp: datetime
    msg_timestamp_type: int = 0


def at(seconds: float) -> datetime:
    """Return the UTC timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def compact(value) -> str:
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def message(
    offset: int, value, *, topic="ble", partition=0, sender="hub", seconds: float = 0
) -> Message:
    """Build a message, serializing ``value`` as JSON unless it is bytes, a string or None."""
    if not isinstance(value, bytes | str | None):
        value = compact(value)
    key, value = (
        field.encode() if isinstance(field, str) else field for field in (sender, value)
    )
    return Message(topic, partition, offset, key, value, at(seconds))


def _arrow_table(schema: str, rows: Iterable[tuple]) -> pyarrow.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pyarrow.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame, interpreting naive datetimes as UTC."""
    return spark.createDataFrame(_arrow_table(schema, rows))


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all source tables to ``data_dir``. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pyarrow.parquet.write_table(
            _arrow_table(schema, tables.get(name, [])), table_path(str(data_dir), name)
        )
    return str(data_dir)


class GrowingLog:
    """A file-backed message log whose ``source`` yields one micro-batch per ``deliver`` call."""

    def __init__(
        self, spark: SparkSession, path: Path, may_repeat: bool = True
    ) -> None:
        path.mkdir()
        self.path = path
        self.source = LogSource(
            Folder(spark, str(path)), max_batch_bytes=1, may_repeat=may_repeat
        )
        self._deliveries = 0

    def deliver(self, *messages: Message) -> None:
        staging_path = self.path / "_arriving"
        pyarrow.parquet.write_table(
            _arrow_table(MESSAGE_SCHEMA, messages), staging_path
        )
        self._deliveries += 1
        # The source processes files in order of modification time.
        os.utime(staging_path, (0, staging_path.stat().st_mtime + self._deliveries))
        staging_path.rename(self.path / f"{self._deliveries}.parquet")
