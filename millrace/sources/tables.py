"""Telemetry table schemas and readers. Each table is a ``<name>.parquet`` file or folder in the data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.execution import repartition_small_input

MESSAGE_SCHEMA = (
    "topic string, msg_partition int, msg_offset bigint, msg_key binary, msg_value binary, "
    "msg_timestamp timestamp, msg_timestamp_type int"
)

SCHEMAS = {
    "broker_messages": MESSAGE_SCHEMA,
    "datalist_records": (
        "record_id bigint, topic string, tag string, "
        "datalist array<struct<msgid: bigint, time: string, mac: string, payload: array<double>, rssi: int>>"
    ),
    "envelope_lines": "line_no bigint, envelope string",
    "ble_store": "mbr_no bigint, mac string, value string, receivedtime string",
    "plc_store": "mbr_no bigint, value string, receivedtime string",
    "offset_commits": "batch_id bigint, topic string, msg_partition int, next_offset bigint, committed_at timestamp",
    "topic_routes": "topic string, target_table string, row_shape string, poll_ms int, flush_ms int",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid opening files for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_messages(spark: SparkSession, data_dir: str, *topics: str) -> DataFrame:
    """Read the broker's retained log, optionally filtered by ``topics``. The result may contain duplicates."""
    messages_df = repartition_small_input(
        read_table(spark, data_dir, "broker_messages")
    )
    return messages_df.filter(F.col("topic").isin(*topics)) if topics else messages_df


def read_datalists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the datalist records, each containing an array of sensor readings."""
    return repartition_small_input(read_table(spark, data_dir, "datalist_records"))
