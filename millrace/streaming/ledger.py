"""Exact deduplication of redelivered messages, using one bit of state per message.

Streaming ``dropDuplicates`` either keeps a state row per message forever, or evicts state behind a watermark and
misses late duplicates. A per-partition high-water mark drops out-of-order messages. Offsets are nearly dense,
however, so a bitmap of seen offsets is compact, and each batch accesses only a small part of it.
"""

from abc import abstractmethod
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.execution import cached
from millrace.folders import Folder
from millrace.operators.hot_keys import BROADCAST_THRESHOLD_BYTES, measure_size_bytes
from millrace.operators.messages import deduplicate_messages
from millrace.streaming.job import Batch, StreamJob
from millrace.streaming.tables import BatchTable, prune_history

# Each bitmap word covers 64 offsets; ``stretch`` identifies a block of about a million offsets.
_WORD_KEY = ["topic", "msg_partition", "stretch", "word"]
_BITMAP_INDEX_EXPRS = [
    "shiftright(msg_offset, 20) AS stretch",
    "shiftright(msg_offset, 6) AS word",
]
_BIT_MASK_EXPR = "shiftleft(1L, int(msg_offset & 63))"


def _merge_bitmap_words(words: DataFrame) -> DataFrame:
    return (
        words.groupBy(_WORD_KEY)
        .agg(F.bit_or("bits").alias("bits"))
        .sortWithinPartitions("stretch")
    )


class OffsetLedger:
    """Records the offsets that a job has seen in each batch."""

    def __init__(
        self, folder: Folder, broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES
    ) -> None:
        schema = (
            "topic string, msg_partition int, stretch bigint, word bigint, bits bigint"
        )
        self._words = BatchTable(
            folder / "checkpoint/ledger", schema, _merge_bitmap_words
        )
        self._broadcast_bytes = broadcast_bytes

    @contextmanager
    def flagged(self, batch_df: DataFrame, batch: Batch) -> Iterator[DataFrame]:
        """Yield the batch deduplicated and cached, with a ``deliveries`` count and an ``is_new`` message flag.

        Only earlier batches are checked, so a batch replayed after a crash gets the same flags. If the source
        never redelivers messages, the shuffle and the ledger write are skipped.
        """
        with ExitStack() as stack:

            def cache_until_exit(df: DataFrame) -> DataFrame:
                return stack.enter_context(cached(df))

            if not batch.may_repeat:
                # Materialize the cache now so that concurrent writers don't each read the source.
                cache_until_exit(batch_df).count()
                yield batch_df.selectExpr("*", "1L AS deliveries", "true AS is_new")
                return
            deduplicated_df = cache_until_exit(deduplicate_messages(batch_df))
            words = _merge_bitmap_words(
                deduplicated_df.selectExpr(
                    "topic",
                    "msg_partition",
                    *_BITMAP_INDEX_EXPRS,
                    f"{_BIT_MASK_EXPR} AS bits",
                )
            )
            if batch.number == 0:
                self._words.add(batch.number, words)
                yield deduplicated_df.withColumn("is_new", F.lit(True))
                return
            self._words.add(batch.number, cache_until_exit(words))
            previous_words = prune_history(
                self._words.unmerged_before(batch.number), words, "stretch"
            )
            overlaps = words.join(
                previous_words.withColumnRenamed("bits", "seen"), _WORD_KEY
            ).filter("bits & seen <> 0")
            yield self._flag(
                deduplicated_df,
                cache_until_exit(
                    overlaps.groupBy(_WORD_KEY).agg(F.bit_or("seen").alias("seen"))
                ),
            )

    def _flag(self, df: DataFrame, seen_words: DataFrame) -> DataFrame:
        size_bytes = measure_size_bytes(seen_words)
        if size_bytes == 0:
            return df.withColumn("is_new", F.lit(True))
        # The join key isn't skewed, so a shuffle join needs no salting.
        seen_words = (
            F.broadcast(seen_words)
            if size_bytes <= self._broadcast_bytes
            else seen_words.hint("shuffle_merge")
        )
        joined_df = df.selectExpr("*", *_BITMAP_INDEX_EXPRS).join(
            seen_words, _WORD_KEY, "left"
        )
        return joined_df.select(
            *df.columns,
            F.expr(f"coalesce(seen, 0) & {_BIT_MASK_EXPR} = 0").alias("is_new"),
        )


class DeduplicatingJob(StreamJob):
    """Base class for jobs that process each message exactly once, however often or late it is delivered.

    ``transform`` must map each message to distinct rows that include the message's topic, partition and offset.
    Only these rows are shuffled for deduplication, so they should be narrow.
    """

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self._ledger = OffsetLedger(folder)

    @abstractmethod
    def add(self, new_rows: DataFrame, batch: Batch) -> None:
        """Write the rows of previously unseen messages. Implementations must be idempotent."""

    def write_batch(self, batch_df: DataFrame, batch: Batch) -> None:
        with self._ledger.flagged(batch_df, batch) as flagged_df:
            self.add(flagged_df.filter("is_new").select(batch_df.columns), batch)
