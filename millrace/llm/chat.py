"""Convert rows of chat turns into training examples, with loss masks aligned by character offsets."""

from collections.abc import Collection
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.execution import get_shuffle_partitions
from millrace.llm.arrays import to_list_array, lengths_to_offsets, to_struct_array
from millrace.llm.chat_template import ChatCodec
from millrace.llm.columns import apply_arrow_udf, text_or_empty, expand_struct
from millrace.operators.hot_keys import LookupTable
from millrace.operators.sequences import with_global_row_number

MAX_TURNS_PER_PART = 2**10

_TURNS_PER_BATCH = 2**10
_EXAMPLE_SCHEMA = "formatted string, token_ids array<int>, loss_mask array<boolean>"
_DECODED_SCHEMA = (
    "turns array<struct<role: string, text: string>>, loss_texts array<string>"
)


def _assign_parts(turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Add a ``part`` number to each turn. Only conversations with multiple parts need a distributed sort."""
    oversized = LookupTable(
        turns_df.groupBy("key")
        .count()
        .filter(F.col("count") > part_turns)
        .drop("count"),
        ["key"],
    )
    if oversized.is_empty:
        return turns_df.withColumn("part", F.lit(0).cast("long"))
    # Exact duplicates can be ordered arbitrarily, so the partition id is a safe tie-breaker.
    oversized_turns_df = oversized.join_to(turns_df).withColumn(
        "copy", F.spark_partition_id()
    )
    numbered_df = with_global_row_number(oversized_turns_df, ["key", "entry", "copy"])
    offsets = LookupTable(
        numbered_df.groupBy("key").agg(F.min("position").alias("first")), ["key"]
    )
    split_df = offsets.join_to(numbered_df).selectExpr(
        "key", "entry", f"(position - first) div {part_turns} AS part"
    )
    return (
        oversized.join_to(turns_df, "left_anti")
        .selectExpr("key", "entry", "0L AS part")
        .union(split_df)
    )


def format_conversations(
    turns_df: DataFrame,
    codec: ChatCodec,
    trained_roles: Collection[str] = ("assistant",),
    train_on_end: bool = False,
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Build one training example per conversation from ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``n_turns``, the ``formatted`` text, its ``token_ids`` from a single encoding pass,
    and a ``loss_mask`` over the texts of ``trained_roles``. With ``train_on_end``, the mask also covers their closing
    delimiters.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept as separate turns. Null
    roles and texts become empty strings, and rows with a null ``conv_id`` form one conversation. Conversations longer
    than ``part_turns`` turns, far beyond any context window, are split into parts of that size so that no task has to
    hold one in full. Other columns are ignored, and empty input produces no rows.
    """
    spark = turns_df.sparkSession
    broadcast_codec = spark.sparkContext.broadcast(codec)
    roles = frozenset(trained_roles)

    def render_and_encode(conversations: pa.Array) -> pa.Array:
        fields = (
            conversations.flatten().field(name).to_numpy(zero_copy_only=False)
            for name in ("role", "text")
        )
        flat_turns = zip(*fields)
        grouped_turns = (
            list(islice(flat_turns, n_turns))
            for n_turns in conversations.value_lengths().to_numpy()
        )
        rendered = [
            broadcast_codec.value.render(conversation, roles, train_on_end)
            for conversation in grouped_turns
        ]
        token_ids, masks = zip(
            *(
                broadcast_codec.value.encode(formatted, spans)
                for formatted, spans in rendered
            )
        )
        offsets = lengths_to_offsets(np.array(list(map(len, token_ids))))
        return to_struct_array(
            formatted=pa.array([formatted for formatted, _ in rendered], pa.string()),
            token_ids=to_list_array(np.concatenate(token_ids), offsets),
            loss_mask=to_list_array(np.concatenate(masks), offsets),
        )

    role = text_or_empty("role").alias("role")
    text = text_or_empty("text").alias("text")
    entry = F.struct(F.col("turn").isNull().alias("is_unnumbered"), "turn", role, text)
    entries_df = _assign_parts(
        turns_df.select(F.struct("conv_id").alias("key"), entry.alias("entry")),
        part_turns,
    )
    keyed_df = entries_df.select(F.struct("key.conv_id", "part").alias("key"), "entry")
    # Encoding costs far more than reading, so partitions must not be coalesced based on input size.
    repartitioned_df = keyed_df.repartition(get_shuffle_partitions(spark), "key")
    grouped_df = repartitioned_df.groupBy("key").agg(
        F.sort_array(F.collect_list("entry")).alias("entries")
    )
    example = apply_arrow_udf(
        spark,
        render_and_encode,
        _EXAMPLE_SCHEMA,
        F.col("entries"),
        slice_size=_TURNS_PER_BATCH,
    )
    conversations_df = grouped_df.selectExpr(
        "key.*", "bigint(size(entries)) AS n_turns", "entries"
    )
    return expand_struct(conversations_df, example).drop("entries")


def with_decoded_turns(examples_df: DataFrame, codec: ChatCodec) -> DataFrame:
    """Decode ``token_ids`` and add the unescaped ``turns`` and the ``loss_texts`` selected by ``loss_mask``."""
    broadcast_codec = examples_df.sparkSession.sparkContext.broadcast(codec)

    def decode_turns(token_ids: pa.Array, masks: pa.Array) -> pa.Array:
        ids = token_ids.to_numpy(zero_copy_only=False)
        turn_type = pa.struct({"role": pa.string(), "text": pa.string()})
        loss_texts = map(
            broadcast_codec.value.masked_texts,
            ids,
            masks.to_numpy(zero_copy_only=False),
        )
        return to_struct_array(
            turns=pa.array(
                map(broadcast_codec.value.turns_of, ids), pa.list_(turn_type)
            ),
            loss_texts=pa.array(loss_texts, pa.list_(pa.string())),
        )

    ids, mask = (F.coalesce(name, F.array()) for name in ("token_ids", "loss_mask"))
    return expand_struct(
        examples_df,
        apply_arrow_udf(
            examples_df.sparkSession, decode_turns, _DECODED_SCHEMA, ids, mask
        ),
    )
