"""Detect sensors that stop reporting while the hubs at their site are still sending."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.execution import cached, materialize
from millrace.folders import Folder
from millrace.functions.layouts import MEMBERS, NODE
from millrace.functions.times import HOUR, MINUTE, NEVER, floor_to
from millrace.operators.devices import explode_devices, with_sensor_columns
from millrace.operators.hot_keys import LookupTable
from millrace.operators.machines import filter_messages_with_site
from millrace.operators.messages import MESSAGE_KEY, has_member, parse_messages
from millrace.routes import HUB_TOPIC
from millrace.streaming.job import Batch, StreamJob
from millrace.streaming.tables import BatchTable, PartitionSpec

_SITE_HOUR_KEY = ["site", "hour"]


def _merge_spans(spans: DataFrame, group_col: Column | str) -> DataFrame:
    merged = spans.groupBy("address", group_col).agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    return merged.select("address", "first", "last")


def _merge_minute_bitmaps(hours: DataFrame) -> DataFrame:
    return hours.groupBy(_SITE_HOUR_KEY).agg(F.bit_or("minutes").alias("minutes"))


def _minute_bit(time_col: str) -> Column:
    return F.expr(f"shiftleft(1L, int(pmod({time_col}, {HOUR}) div {MINUTE}))")


class SensorOutages(StreamJob):
    """Detects gaps in a sensor's readings that contain at least ``min_live_minutes`` whole live minutes.

    A minute is live if the sensor's site sent a message in it, so sensors at an offline site have no outages. The
    job maintains two small tables: each sensor's activity spans, whose gaps are too short to be outages, and a bitmap
    of live minutes per site and hour. Both hold a few rows per key and hour regardless of volume. Batches only append
    to them, and neither is affected by duplicates or out-of-order data. Outages are the gaps between spans. They are
    computed at read time, because an ongoing outage grows every minute.
    """

    topics = (HUB_TOPIC,)

    def __init__(self, folder: Folder, min_live_minutes: int = 10) -> None:
        super().__init__(folder)
        if min_live_minutes < 1:
            raise ValueError("an outage has at least one live minute")
        self._min_live_minutes = min_live_minutes
        self._short_gap = min_live_minutes * MINUTE
        self._heard = BatchTable(
            folder / "heard",
            "address string, first bigint, last struct<moment: bigint, msg_partition: int, msg_offset: bigint, "
            "site: string>",
            self._join_up,
            PartitionSpec("address", "first", buckets=1),
        )
        self._live = BatchTable(
            folder / "live",
            "site string, hour bigint, minutes bigint",
            _merge_minute_bitmaps,
            PartitionSpec(*_SITE_HOUR_KEY, buckets=1),
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        """Return one row per sensor reading, plus a null-``address`` row for each message not starting with one."""
        site_messages = filter_messages_with_site(
            parse_messages(messages, data=MEMBERS, tag=NODE).filter(has_member("data"))
        )
        entries = with_sensor_columns(
            explode_devices(site_messages, outer=True), "level"
        )
        readings = entries.withColumn(
            "address", F.when(F.col("level").isNotNull(), F.col("address"))
        )
        return readings.filter("address IS NOT NULL OR member_no = 0").select(
            *MESSAGE_KEY,
            F.unix_micros("msg_timestamp").alias("moment"),
            "site",
            "address",
        )

    def write_batch(self, batch_df: DataFrame, batch: Batch) -> None:
        event_time = F.col("moment")
        last_event = F.struct("moment", "msg_partition", "msg_offset", "site")
        with cached(batch_df):
            spans = batch_df.filter("address IS NOT NULL").withColumns(
                {"first": event_time, "last": last_event}
            )
            self._heard.add(
                batch.number,
                self._join_up(
                    _merge_spans(spans, floor_to(event_time, self._short_gap))
                ),
            )
            minute_bitmaps = batch_df.withColumns(
                {"hour": floor_to(event_time, HOUR), "minutes": _minute_bit("moment")}
            )
            self._live.add(batch.number, _merge_minute_bitmaps(minute_bitmaps))

    def _join_up(self, spans: DataFrame) -> DataFrame:
        """Merge a sensor's spans that overlap or are separated by a gap too short to be an outage."""
        sensor_window = Window.partitionBy("address").orderBy("first", "last")
        previous_end = F.max("last.moment").over(
            sensor_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_spans = spans.withColumn(
            "is_start", F.col("first") - previous_end > self._short_gap
        )
        return _merge_spans(
            flagged_spans.withColumn(
                "stretch_no", F.count_if("is_start").over(sensor_window)
            ),
            "stretch_no",
        )

    def read(self) -> DataFrame:
        """Return all outages in the data received so far. ``silent_until`` is null for ongoing outages."""
        # Live minutes are written after spans and read before them, so an in-flight batch can't cause a false outage.
        live_bitmaps = self._live.read()
        next_start = F.lead("first").over(
            Window.partitionBy("address").orderBy("first")
        )
        gaps = materialize(
            self._heard.read().select(
                "address", "last.site", "last.moment", next_start.alias("until")
            )
        )

        # For each gap boundary, look up the site's cumulative count of live minutes before that minute.
        boundaries = {
            "at_start": F.col("moment") + MINUTE,
            "at_end": F.coalesce("until", F.lit(NEVER)),
        }
        boundary_hours = gaps.withColumn(
            "hour",
            F.explode(
                F.array([floor_to(boundary, HOUR) for boundary in boundaries.values()])
            ),
        )
        hourly_bitmaps = _merge_minute_bitmaps(
            live_bitmaps.union(boundary_hours.select(*_SITE_HOUR_KEY, F.lit(0)))
        )
        running_total = F.sum(F.bit_count("minutes")).over(
            Window.partitionBy("site").orderBy("hour")
        )
        count_lookup = LookupTable(
            hourly_bitmaps.withColumn(
                "earlier", running_total - F.bit_count("minutes")
            ),
            _SITE_HOUR_KEY,
        )
        for col_name, boundary in boundaries.items():
            joined_df = count_lookup.join_to(
                gaps.withColumns({col_name: boundary, "hour": floor_to(boundary, HOUR)})
            )
            live_minutes_before = F.col("earlier") + F.bit_count(
                F.col("minutes").bitwiseAND(_minute_bit(col_name) - 1)
            )
            gaps = joined_df.withColumn(col_name, live_minutes_before).drop(
                "hour", "minutes", "earlier"
            )
        outages = gaps.selectExpr(
            "address",
            "timestamp_micros(moment) AS silent_from",
            "timestamp_micros(until) AS silent_until",
            "site",
            "at_end - at_start AS live_minutes",
        )
        return outages.filter(F.col("live_minutes") >= self._min_live_minutes)
