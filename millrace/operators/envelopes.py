"""Serialise and parse envelopes: complete broker messages as JSON lines, the format of the loader's on-disk queue."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import nodes
from millrace.functions.layouts import NODE
from millrace.functions.text import base64_bytes, utf8_text
from millrace.functions.times import parse_sql_timestamp
from millrace.operators.json_columns import with_columns_no_pushdown, parse_json_column
from millrace.operators.messages import MESSAGE_KEY, decode

# JSON writer options for envelopes: keep null fields and truncate the timestamp to seconds.
_ENVELOPE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
}

_CONTENT_COLUMNS = ("msg_key", "msg_value", "msg_timestamp")


def envelope() -> Column:
    """Serialise a message as a JSON envelope line. The key is written as base64 and the value as text."""
    fields = F.struct(
        F.col("msg_key").alias("key"),
        utf8_text(F.col("msg_value")).alias("value"),
        F.col("topic"),
        F.col("msg_partition").alias("partition"),
        F.col("msg_offset").alias("offset"),
        F.col("msg_timestamp").alias("timestamp"),
        F.col("msg_timestamp_type").alias("timestampType"),
    )
    return F.to_json(fields, _ENVELOPE_OPTIONS)


def with_message_key(lines: DataFrame) -> DataFrame:
    """Return each line written by ``envelope`` with its topic, partition and offset."""
    message_key = F.from_json("envelope", "topic string, partition int, offset bigint")
    return lines.select(F.inline(F.array(message_key)).alias(*MESSAGE_KEY), "envelope")


def parse_envelopes(lines: DataFrame, topics: Sequence[str] = ()) -> DataFrame:
    """Parse untrusted lines into message columns, with any validation error in ``flaw`` (null if valid).

    Only invalid lines keep their raw ``envelope``. A malformed key or timestamp becomes null and is not an error.
    If ``topics`` is given, lines from any other topic are invalid.
    """
    field_names = (
        "key",
        "value",
        "topic",
        "partition",
        "offset",
        "timestamp",
        "timestampType",
    )
    parsed = with_columns_no_pushdown(
        parse_json_column(lines, "envelope", "line", dict.fromkeys(field_names, NODE)),
        topic=nodes.content(F.col("line.topic")),
        msg_partition=nodes.as_integer(F.col("line.partition"), "int"),
        msg_offset=nodes.as_integer(F.col("line.offset"), "bigint"),
    )
    value = F.col("line.value")
    has_value = F.when(
        value.isNull(), F.array_contains(F.json_object_keys("envelope"), "value")
    )
    validation_error = (
        F.when(F.col("line").isNull(), "not_an_envelope")
        .when(F.col("topic").isNull(), "bad_topic")
        .when(F.col("msg_partition").isNull(), "bad_partition")
        .when(F.col("msg_offset").isNull(), "bad_offset")
        .when(~has_value.otherwise(nodes.is_string(value)), "bad_value")
    )
    if topics:
        validation_error = validation_error.when(
            ~F.col("topic").isin(*topics), "no_route"
        )
    return with_columns_no_pushdown(parsed, flaw=validation_error).select(
        "line_no",
        "flaw",
        F.when(F.col("flaw").isNotNull(), F.col("envelope")).alias("envelope"),
        *MESSAGE_KEY,
        base64_bytes(nodes.content(F.col("line.key"))).alias("msg_key"),
        nodes.content(value).cast("binary").alias("msg_value"),
        parse_sql_timestamp(nodes.content(F.col("line.timestamp"))).alias(
            "msg_timestamp"
        ),
        nodes.as_integer(F.col("line.timestampType"), "int").alias(
            "msg_timestamp_type"
        ),
    )


def unsound_lines(envelopes: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with the ``reason``."""
    return envelopes.filter("flaw IS NOT NULL").select(
        "line_no", "envelope", F.col("flaw").alias("reason")
    )


def get_spooled_messages(envelopes: DataFrame) -> DataFrame:
    """Deduplicate valid envelopes by topic, partition and offset, keeping the lowest ``line_no``."""
    first_record = F.min_by(
        F.struct("line_no", *_CONTENT_COLUMNS, "msg_timestamp_type"), "line_no"
    ).alias("first")
    return (
        envelopes.filter("flaw IS NULL")
        .groupBy(*reversed(MESSAGE_KEY))
        .agg(first_record)
        .select(*MESSAGE_KEY, "first.*")
    )


def merge_history(messages: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Merge and deduplicate log and spool messages, preferring the log record, then the lowest ``line_no``."""
    logged = messages.select(
        *MESSAGE_KEY,
        *_CONTENT_COLUMNS,
        F.lit(False).alias("is_spooled"),
        F.lit(0).alias("line_no"),
    )
    spooled = envelopes.filter("flaw IS NULL").select(
        *MESSAGE_KEY, *_CONTENT_COLUMNS, F.lit(True).alias("is_spooled"), "line_no"
    )
    origin = (
        F.when(F.every("is_spooled"), "spool")
        .when(F.some("is_spooled"), "both")
        .otherwise("log")
    )
    preferred_record = F.min_by(
        F.struct(*_CONTENT_COLUMNS), F.struct("is_spooled", "line_no")
    )
    merged = (
        logged.unionByName(spooled)
        .groupBy(*reversed(MESSAGE_KEY))
        .agg(origin.alias("origin"), preferred_record.alias("best"))
    )
    decoded = decode(merged.select(*MESSAGE_KEY, "origin", "best.*"))
    return decoded.select(
        *MESSAGE_KEY, "origin", "msg_timestamp", "sender", "message_text"
    )
