"""Extract device entries from hub messages and parse the sensor objects they usually contain."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import nodes, sensors
from millrace.functions.layouts import MEMBERS, NODE, NUMBERS, Layout
from millrace.functions.times import valid_time
from millrace.operators.json_columns import (
    with_columns_no_pushdown,
    explode_members,
    parse_node_column,
)
from millrace.operators.messages import parse_messages

# The member of a device map that holds the hub's own IP address instead of a device.
HUB_IP_MEMBER = "ip"


class _SensorColumn(NamedTuple):
    member: str
    layout: Layout
    convert: Callable[[Column], Column]


_SENSOR_COLUMNS = {
    "mac": _SensorColumn("mac", NODE, nodes.as_text),
    "msgid": _SensorColumn(
        "msgId", NODE, lambda node: nodes.as_integer(node, "bigint")
    ),
    "rssi": _SensorColumn("rssi", NODE, lambda node: nodes.as_integer(node, "int")),
    "payload": _SensorColumn("payload", NUMBERS, lambda numbers: numbers),
    "level": _SensorColumn("payload", NUMBERS, sensors.level),
    "time_text": _SensorColumn("time", NODE, nodes.as_text),
    "reading_time": _SensorColumn(
        "time", NODE, lambda node: valid_time(nodes.content(node))
    ),
}


def sensor_layout(columns: Iterable[str]) -> Layout:
    """Return the layout of the sensor fields needed to derive the given columns."""
    return {
        _SENSOR_COLUMNS[name].member: _SENSOR_COLUMNS[name].layout for name in columns
    }


def sensor_columns(sensor: Column, columns: Iterable[str]) -> dict[str, Column]:
    """Return typed columns from a sensor object parsed with ``sensor_layout``."""
    return {
        name: _SENSOR_COLUMNS[name].convert(sensor[_SENSOR_COLUMNS[name].member])
        for name in columns
    }


def with_sensor_columns(entries: DataFrame, *columns: str) -> DataFrame:
    """Add typed columns from the sensor object in each entry's ``member``. A malformed field doesn't affect others."""
    member = F.col("member")
    parsed = parse_node_column(
        entries,
        F.when(nodes.is_object(member), member),
        "sensor",
        sensor_layout(columns),
    )
    return with_columns_no_pushdown(parsed, **sensor_columns(F.col("sensor"), columns))


def explode_devices(parsed: DataFrame, *, outer: bool = False) -> DataFrame:
    """Explode each parsed message's data to one row per member, with the ``address`` parsed from its name, if any."""
    return with_columns_no_pushdown(
        explode_members(parsed, "data", outer=outer),
        address=sensors.address(F.col("member_name")),
    )


def sightings(
    hub_messages: DataFrame, *, exact_numbers: bool = False, **member_layouts: Layout
) -> DataFrame:
    """Return the device entries keyed by a valid address, with ``address``, ``member_name`` and the ``member`` node.

    This excludes heartbeats and the hub's ``ip``. Redelivered messages are not deduplicated here, since that is
    far cheaper once the caller has selected the few columns it needs.
    """
    parsed = parse_messages(
        hub_messages, data=MEMBERS, exact_numbers=exact_numbers, **member_layouts
    )
    return explode_devices(parsed).filter("address IS NOT NULL")


def filter_entries_with_level(entries: DataFrame) -> DataFrame:
    """Add the vibration ``level`` to device entries and drop those without one."""
    return with_sensor_columns(entries, "level").filter("level IS NOT NULL")
