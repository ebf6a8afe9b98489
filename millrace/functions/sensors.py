"""Column expressions for sensor data: MAC addresses, sites, payload channels and vibration levels."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Channel indices in a sensor payload.
TEMPERATURE = 0
VIBRATION_AXES = (1, 2, 3)
SHOCK_AXES = (4, 5, 6)
BATTERY = 7

_MAC_ADDRESS_PATTERN = r"\A\p{XDigit}{2}(?::\p{XDigit}{2}){5}\z"


def is_mac_address(mac: Column) -> Column:
    """Check whether the string is exactly six colon-separated pairs of hex digits."""
    return mac.rlike(_MAC_ADDRESS_PATTERN)


def address(mac: Column) -> Column:
    """Return the MAC address in upper case, or null if it is invalid."""
    return F.when(is_mac_address(mac), F.upper(mac))


def site(tag: Column) -> Column:
    """Return the part of a ``site/kind`` tag before the first slash, or null if it is empty."""
    return F.nullif(F.substring_index(tag, "/", 1), F.lit(""))


def is_finite(value: Column) -> Column:
    """Check that the value is neither infinite nor NaN (which Spark orders above infinity)."""
    return F.abs(value) < float("inf")


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def channel(payload: Column, index: int) -> Column:
    """Return the payload channel at ``index``, or null if it is missing or not finite."""
    return finite(F.get(payload, index))


def level(payload: Column) -> Column:
    """Return the maximum of the three vibration axes, or null if any is missing or not finite."""
    axes = [F.get(payload, index) for index in VIBRATION_AXES]
    return F.when(reduce(and_, map(is_finite, axes)), F.greatest(*axes))
