"""Flatten and profile controller registers, which have no declared schema and vary by controller and over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.execution import materialize
from millrace.functions import nodes
from millrace.functions.layouts import MEMBERS
from millrace.functions.leaves import leaves
from millrace.operators.hot_keys import with_group_aggregates
from millrace.operators.json_columns import with_columns_no_pushdown, explode_members
from millrace.operators.messages import (
    LOG_ORDER,
    documents,
    is_heartbeat,
    parse_messages,
)
from millrace.operators.running import with_lag_by_order


def flatten_registers(controller_messages: DataFrame) -> DataFrame:
    """Flatten each document into one typed row per leaf, identified by its JSON Pointer ``path``."""
    node, json_type = F.col("node"), F.col("kind")
    return (
        with_columns_no_pushdown(
            documents(controller_messages), leaves=leaves(F.col("data"))
        )
        .select("msg_partition", "msg_offset", "leaves")
        .distinct()
        .select("msg_partition", "msg_offset", F.inline("leaves"))
        .withColumn("kind", nodes.kind(node))
        .withColumn(
            "number_value", F.when(json_type == "number", nodes.as_double(node))
        )
        .withColumn(
            "text_value",
            F.when(json_type == "boolean", node).otherwise(nodes.content(node)),
        )
        .drop("node")
    )


def _explode_top_level_registers(
    controller_messages: DataFrame, *, exact_numbers: bool
) -> DataFrame:
    """Explode the members of distinct object documents that have a sender. Empty documents yield a null name."""
    data = F.col("data")
    documents_df = (
        parse_messages(
            controller_messages.filter("msg_key IS NOT NULL"),
            data=MEMBERS,
            exact_numbers=exact_numbers,
        )
        .filter(data.isNotNull() & ~is_heartbeat(data))
        .select("sender", *LOG_ORDER, F.map_entries(data).alias("data"))
        .distinct()
    )
    return explode_members(
        documents_df.withColumn("data", F.map_from_entries(data)), "data", outer=True
    )


def profile_schema_drift(controller_messages: DataFrame) -> DataFrame:
    """Report frequency and first and last occurrence per controller, top-level register and JSON type."""
    registers_df = _explode_top_level_registers(
        controller_messages, exact_numbers=False
    )
    register = F.col("member_name").alias("register")
    json_type = nodes.kind(F.col("member")).alias("kind")
    type_stats_df = materialize(
        registers_df.groupBy("sender", register, json_type).agg(
            F.count("*").alias("documents"),
            F.count_if(F.col("member_no") == 0).alias("documents_begun"),
            F.min("msg_timestamp").alias("first_seen"),
            F.max("msg_timestamp").alias("last_seen"),
        )
    )
    non_null_type_count = F.count_if(F.col("kind") != "null").over(
        Window.partitionBy("sender", "register")
    )
    return (
        with_group_aggregates(
            type_stats_df,
            ["sender"],
            F.col("register"),
            all_documents=F.sum("documents_begun"),
        )
        .filter("register IS NOT NULL")
        .select(
            "sender",
            "register",
            "kind",
            "documents",
            F.expr("documents / all_documents").alias("presence"),
            "first_seen",
            "last_seen",
            (non_null_type_count > 1).alias("type_conflict"),
        )
    )


def register_changes(controller_messages: DataFrame) -> DataFrame:
    """Emit a row whenever the JSON text of a controller's top-level register differs from its previous value."""
    registers_df = (
        _explode_top_level_registers(controller_messages, exact_numbers=True)
        .filter("member_name IS NOT NULL")
        .withColumns(
            {
                "register": F.col("member_name"),
                "new_value": nodes.as_json(F.col("member")),
            }
        )
        .select("sender", "register", *LOG_ORDER, "new_value")
    )
    lagged_df = with_lag_by_order(
        registers_df, ["sender", "register"], LOG_ORDER, old_value=F.col("new_value")
    )
    return lagged_df.filter("NOT old_value <=> new_value").selectExpr(
        "msg_partition",
        "msg_offset",
        "register",
        "sender",
        "msg_timestamp AS changed_at",
        "old_value",
        "new_value",
    )
