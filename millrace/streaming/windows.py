"""Sliding-window metrics for each site's radio traffic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.folders import Folder
from millrace.functions.layouts import MEMBERS, NODE
from millrace.functions.times import MINUTE, floor_to
from millrace.operators.devices import explode_devices, with_sensor_columns
from millrace.operators.json_columns import with_columns_no_pushdown
from millrace.operators.machines import filter_messages_with_site
from millrace.operators.messages import (
    MESSAGE_KEY,
    has_member,
    is_heartbeat,
    parse_messages,
)
from millrace.routes import HUB_TOPIC
from millrace.streaming.job import Batch
from millrace.streaming.ledger import DeduplicatingJob
from millrace.streaming.tables import BatchTable, PartitionSpec

_WINDOW_KEY = ["site", "start_us"]
_SUM_COLUMNS = ("messages", "heartbeats", "entries", "rssi_total", "rssi_count")


def _merge_window_metrics(figures: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in _SUM_COLUMNS]
    return figures.groupBy(_WINDOW_KEY).agg(
        *sums, F.max("max_level").alias("max_level")
    )


class SignalWindows(DeduplicatingJob):
    """Aggregates traffic, signal strength and vibration per site in windows of ``length`` that start every ``slide``.

    Each batch writes partial aggregates per window, however late the data is, without reading history. The partial
    aggregates are merged when their day partition is compacted or read.
    """

    topics = (HUB_TOPIC,)

    def __init__(
        self, folder: Folder, length: int = 10 * MINUTE, slide: int = 5 * MINUTE
    ) -> None:
        super().__init__(folder)
        if length % slide:
            raise ValueError("the window length must be a multiple of the slide")
        self._length, self._slide = length, slide
        sum_fields = ", ".join(f"{name} bigint" for name in _SUM_COLUMNS)
        schema = f"site string, start_us bigint, {sum_fields}, max_level double"
        self._windows = BatchTable(
            folder / "windows",
            schema,
            _merge_window_metrics,
            PartitionSpec(*_WINDOW_KEY, buckets=1),
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        """Return one row per device entry. Member 0 of each message is always kept so messages can be counted."""
        site_messages = filter_messages_with_site(
            parse_messages(messages, data=MEMBERS, tag=NODE).filter(has_member("data"))
        )
        site_messages = with_columns_no_pushdown(
            site_messages, is_heartbeat=is_heartbeat(F.col("data"))
        )
        is_entry = F.col("address").isNotNull()
        members = explode_devices(site_messages, outer=True).filter(
            is_entry | (F.col("member_no") == 0)
        )
        entries_only = members.withColumn("member", F.when(is_entry, F.col("member")))
        return with_sensor_columns(entries_only, "rssi", "level").select(
            *MESSAGE_KEY,
            "member_no",
            "site",
            floor_to(F.unix_micros("msg_timestamp"), self._slide).alias("start_us"),
            "is_heartbeat",
            is_entry.alias("is_entry"),
            "rssi",
            "level",
        )

    def add(self, new_df: DataFrame, batch: Batch) -> None:
        slide_metrics = new_df.groupBy(_WINDOW_KEY).agg(
            F.expr("count_if(member_no = 0)").alias("messages"),
            F.expr("count_if(member_no = 0 AND is_heartbeat)").alias("heartbeats"),
            F.count_if("is_entry").alias("entries"),
            F.sum("rssi").alias("rssi_total"),
            F.count("rssi").alias("rssi_count"),
            F.max("level").alias("max_level"),
        )
        starts = F.array(
            [
                F.col("start_us") - offset
                for offset in range(0, self._length, self._slide)
            ]
        )
        self._windows.add(
            batch.number,
            _merge_window_metrics(
                slide_metrics.withColumn("start_us", F.explode(starts))
            ),
        )

    def read(self) -> DataFrame:
        """Return all windows with at least one message, including those still open."""
        return self._windows.read().selectExpr(
            "site",
            "timestamp_micros(start_us) AS window_start",
            "messages",
            "heartbeats",
            "entries",
            "try_divide(rssi_total, rssi_count) AS mean_rssi",
            "max_level",
        )
