"""Jobs that extract register values and machine metrics from controller (PLC) documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.folders import get_workspace
from millrace.functions.sensors import level, site
from millrace.operators import faults, machines, registers
from millrace.operators.readings import readings
from millrace.routes import CONTROLLER_TOPIC
from millrace.sources.broker import retained_log
from millrace.sources.tables import read_datalists, read_messages
from millrace.streaming.wide_table import RegisterTable


def plc_register_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten arbitrarily nested documents into one typed row per register, identified by JSON Pointer."""
    return registers.flatten_registers(read_messages(spark, data_dir, CONTROLLER_TOPIC))


def plc_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the registers each controller sends, when they were first seen and any type changes."""
    return registers.profile_schema_drift(
        read_messages(spark, data_dir, CONTROLLER_TOPIC)
    )


def plc_wide_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream documents into a typed table with one column per register, evolving the schema as needed."""
    return (
        RegisterTable(get_workspace(spark, out_dir))
        .catch_up(retained_log(spark, data_dir))
        .read()
    )


def plc_register_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert repeated controller snapshots into a change log."""
    return registers.register_changes(read_messages(spark, data_dir, CONTROLLER_TOPIC))


def plc_state_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time each machine spent running, idle, stopped or faulted per hour."""
    return machines.state_hours(read_messages(spark, data_dir, CONTROLLER_TOPIC))


def plc_fault_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the start and end of each machine fault, for deriving time to repair and time between failures."""
    return faults.find_fault_episodes(read_messages(spark, data_dir, CONTROLLER_TOPIC))


def plc_hourly_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pieces each machine produced per hour, accounting for counter resets."""
    return machines.compute_hourly_output(
        read_messages(spark, data_dir, CONTROLLER_TOPIC)
    )


def reading_machine_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each sensor reading with the state its site's machine reported in the preceding five minutes."""
    readings_df = readings(
        read_datalists(spark, data_dir),
        site=site(F.col("tag")),
        level=level(F.col("payload")),
    )
    return machines.with_machine_state(
        readings_df, read_messages(spark, data_dir, CONTROLLER_TOPIC)
    )
