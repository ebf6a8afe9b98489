"""Aggregates over a trailing time window in linear time.

A sliding frame, like a range join, processes every pair of nearby rows. This module instead buckets time into
slots of the window's length. The window ending at a row is then a prefix of the row's own slot plus a suffix
of the previous slot. Both are running aggregates, which process each row once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import floor_to
from millrace.operators.json_columns import with_columns_no_pushdown
from millrace.operators.running import RunningAggregate, with_running_aggregates

# A running aggregate factory and the name of its input column.
Aggregate = tuple[Callable[[Column], RunningAggregate], str]


@dataclass(frozen=True)
class TrailingWindow:
    """A window over the last ``length`` microseconds (start inclusive), partitioned by ``keys``."""

    keys: Sequence[str]
    length: int

    def events(self, df: DataFrame, entry_time: Column, exit_time: Column) -> DataFrame:
        """Expand each row into a window entry event and an exit event, adding ``moment`` and ``is_entry``.

        ``exit_time`` is the last instant the row is in the window. Both times are in microseconds; null emits no event.
        """
        event_cols = F.stack(
            F.lit(2), F.lit(True), entry_time, F.lit(False), exit_time
        ).alias("is_entry", "moment")
        events_df = df.select("*", event_cols).filter("moment IS NOT NULL")
        return events_df.withColumn("slot", floor_to(F.col("moment"), self.length))

    def row_events(self, df: DataFrame, time_col: str) -> DataFrame:
        """Build events for rows that enter the window at ``time_col`` and exit one window length later."""
        return self.events(
            df, F.unix_micros(time_col), F.unix_micros(time_col) + self.length
        )

    def entries_with(self, events_df: DataFrame, **aggregates: Aggregate) -> DataFrame:
        """Return each entry event with ``aggregates`` over the other rows in the window ending at that event.

        A key must have at most one entry event and one exit event per timestamp.
        """
        is_entry = F.col("is_entry")
        entry_aggs = {
            name: agg_fn(F.when(is_entry, F.col(column)))
            for name, (agg_fn, column) in aggregates.items()
        }
        exit_aggs = {
            f"_old_{name}": agg_fn(F.when(~is_entry, F.col(column)))
            for name, (agg_fn, column) in aggregates.items()
        }
        flagged_df = events_df.withColumn("is_exit", ~is_entry)
        partials_df = with_running_aggregates(
            flagged_df,
            ["slot", *self.keys],
            ["moment", "is_exit"],
            entry_aggs,
            exit_aggs,
        ).filter(is_entry)
        merged_aggs = {
            name: agg.joined(F.col(name), F.col(f"_old_{name}"))
            for name, agg in entry_aggs.items()
        }
        # Predicate pushdown would inline these expressions into each filter condition, making it too large to compile.
        return with_columns_no_pushdown(partials_df, **merged_aggs).drop(
            "is_exit", *exit_aggs
        )
