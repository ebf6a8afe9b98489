"""Conversions between bytes and text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_PADDED_BASE64 = r"\A(?:[A-Za-z0-9+/]{4})*+(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"


def utf8_text(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def base64_bytes(text: Column) -> Column:
    """Decode padded standard base64, returning null for any other text."""
    return F.when(text.rlike(_PADDED_BASE64), F.unbase64(text))


def byte_length(data: Column) -> Column:
    """Return the length in bytes, or 0 for null."""
    return F.coalesce(F.octet_length(data), F.lit(0)).cast("long")


def utf16_length(text: Column) -> Column:
    """Return the length in UTF-16 code units, which is how the JVM measures strings."""
    return F.shiftright(F.octet_length(F.encode(text, "UTF-16BE")), 1)
