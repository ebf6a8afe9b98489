"""Use a loader's committed offsets to find consumed and pending messages and compute consumer lag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import byte_length
from millrace.operators.hot_keys import LookupTable
from millrace.operators.messages import MESSAGE_KEY

PARTITION_KEY = ["topic", "msg_partition"]


def get_saved_offsets(commits: DataFrame) -> DataFrame:
    """Return each partition's latest ``saved_offset``, flagged as ``rewound`` if an earlier commit was higher."""
    latest_offset = F.max(F.struct("committed_at", "next_offset"))["next_offset"]
    return commits.groupBy(PARTITION_KEY).agg(
        latest_offset.alias("saved_offset"),
        (F.max("next_offset") > latest_offset).alias("rewound"),
    )


class SavedOffsets:
    """Splits batch or streaming messages at the offsets returned by ``get_saved_offsets``."""

    def __init__(self, offsets_df: DataFrame) -> None:
        self._saved = LookupTable(offsets_df, PARTITION_KEY)

    def _with_pending_flag(self, messages: DataFrame) -> DataFrame:
        joined_df = self._saved.join_to(messages, "left")
        return joined_df.selectExpr(
            *messages.columns,
            "coalesce(msg_offset >= saved_offset, true) AS is_pending"
        )

    def pending(self, messages: DataFrame) -> DataFrame:
        """Return messages at or above their partition's saved offset, or all of them if it has no saved offset."""
        return self._with_pending_flag(messages).filter("is_pending").drop("is_pending")

    def consumed(self, messages: DataFrame) -> DataFrame:
        """Return messages below their partition's saved offset."""
        return (
            self._with_pending_flag(messages)
            .filter("NOT is_pending")
            .drop("is_pending")
        )

    def lag(self, messages: DataFrame) -> DataFrame:
        """Compute the backlog size and oldest pending timestamp for each partition with messages or commits."""
        message_sizes_df = messages.select(
            *MESSAGE_KEY,
            "msg_timestamp",
            byte_length(F.col("msg_value")).alias("bytes")
        )
        is_pending = F.col("is_pending")
        partition_stats_df = (
            self._with_pending_flag(message_sizes_df.distinct())
            .groupBy(PARTITION_KEY)
            .agg(
                F.max("msg_offset").alias("last_offset"),
                F.count_if(is_pending).alias("pending_messages"),
                F.sum(F.when(is_pending, F.col("bytes"))).alias("pending_bytes"),
                F.min(F.when(is_pending, F.col("msg_timestamp"))).alias(
                    "oldest_pending_at"
                ),
            )
        )
        joined_df = self._saved.facts.join(partition_stats_df, PARTITION_KEY, "full")
        return joined_df.fillna(
            {"rewound": False, "pending_messages": 0, "pending_bytes": 0}
        )
