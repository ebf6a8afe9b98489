"""Vibration alarms with hysteresis: separate raise and clear thresholds prevent flapping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.execution import cached, run_concurrently
from millrace.folders import Folder
from millrace.functions.times import NEVER
from millrace.operators.devices import sightings, filter_entries_with_level
from millrace.operators.hot_keys import LookupTable
from millrace.operators.messages import MESSAGE_KEY
from millrace.operators.running import total, with_running_aggregates
from millrace.operators.sequences import find_runs_by_order
from millrace.routes import HUB_TOPIC
from millrace.streaming.job import Batch
from millrace.streaming.ledger import DeduplicatingJob
from millrace.streaming.tables import BatchTable, PartitionSpec, UpsertTable

# Sort key for a sensor's samples: log order, with the entry name as a tiebreaker.
_ORDER_COLUMNS = ("moment", "msg_partition", "msg_offset", "member_name")
_ORDER_SCHEMA = (
    "moment bigint, msg_partition int, msg_offset bigint, member_name string"
)


def _to_alarm_steps(samples: DataFrame) -> DataFrame:
    """Convert samples to alarm steps. A step is either one sample or the aggregate of an open alarm's samples."""
    return samples.select(
        "address",
        *_ORDER_COLUMNS,
        "level",
        F.lit(1).alias("samples"),
        F.struct(*_ORDER_COLUMNS).alias("last"),
    )


class VibrationAlarms(DeduplicatingJob):
    """Opens a sensor's alarm at a level of ``raise_at`` or more and closes it at the next level below ``clear_below``.

    An open alarm is carried across batches as a single row. A sensor's alarms are recomputed from stored samples
    only when a sample arrives late, starting from the alarm that contains it. Samples are partitioned by sensor
    bucket and day, and alarms by the day they closed. Each batch scans only the buckets it affects, starting from
    the day of its earliest sample in each.
    """

    topics = (HUB_TOPIC,)

    def __init__(
        self, folder: Folder, raise_at: float = 1.0, clear_below: float = 0.5
    ) -> None:
        super().__init__(folder)
        self._raise_at = raise_at
        self._clear_below = clear_below
        sort_key_type = f"struct<{_ORDER_SCHEMA}>"
        partition_spec = PartitionSpec("address", "moment")
        self._alarms = UpsertTable(
            folder / "alarms",
            f"address string, moment bigint, start {sort_key_type}, last {sort_key_type}, next_start {sort_key_type}, samples bigint, "
            "level double",
            keys=["address", "moment", "start"],
            cells=partition_spec,
        )
        self._samples = BatchTable(
            folder / "samples",
            f"address string, {_ORDER_SCHEMA}, level double",
            cells=partition_spec,
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        """Return a narrow sample row for each device entry that has a level."""
        samples = filter_entries_with_level(sightings(messages)).withColumn(
            "moment", F.unix_micros("msg_timestamp")
        )
        return samples.select(*MESSAGE_KEY, "moment", "member_name", "address", "level")

    def add(self, new_rows: DataFrame, batch: Batch) -> None:
        def update_alarms() -> None:
            if batch.number == 0:
                self._alarms.upsert(
                    batch.number, self._find_alarms(_to_alarm_steps(new_rows))
                )
            else:
                self._revise(new_rows, batch.number)

        run_concurrently(
            new_rows.sparkSession,
            lambda: self._samples.add(batch.number, new_rows),
            update_alarms,
        )

    def _find_alarms(self, steps: DataFrame) -> DataFrame:
        level = F.col("level")
        is_high = F.when(level >= self._raise_at, True).when(
            level < self._clear_below, False
        )
        aggregations = {"samples": F.sum, "level": F.max, "last": F.max}
        runs = find_runs_by_order(
            steps.withColumn("is_high", is_high),
            ["address"],
            _ORDER_COLUMNS,
            "is_high",
            aggregations,
        )
        return runs.filter("is_high").withColumn(
            "moment", F.coalesce("next_start.moment", F.lit(NEVER))
        )

    def _revise(self, new_samples: DataFrame, batch_number: int) -> None:
        """Update the alarms of each sensor in ``new_samples``, based on that sensor's earliest new sample.

        Alarms that closed before that sample are unchanged. Any other alarm whose samples all precede it is
        carried forward as a single step. An alarm that spans it is recomputed from its start, as are all later
        alarms.
        """
        sort_key = F.struct(*_ORDER_COLUMNS)
        earliest_lookup = LookupTable(
            new_samples.groupBy("address").agg(F.min(sort_key).alias("earliest")),
            ["address"],
        )
        recent_alarms = self._alarms.onward_from(
            earliest_lookup.facts.select("address", "earliest.moment"), batch_number
        )
        with cached(
            earliest_lookup.join_to(recent_alarms).filter(
                "coalesce(next_start >= earliest, true)"
            )
        ) as affected_alarms:
            invalidated_starts = affected_alarms.filter(
                "start < earliest AND earliest < last"
            ).select("address", "start")
            resume_points = (
                earliest_lookup.facts.union(invalidated_starts)
                .groupBy("address")
                .agg(F.min("earliest").alias("resume_at"))
            )
            resume_lookup = LookupTable(resume_points, ["address"])
            lower_bounds = resume_lookup.facts.select("address", "resume_at.moment")
            stored_samples = self._samples.around(
                lower_bounds, batch_number, onward=True
            )
            replayed_samples = resume_lookup.join_to(stored_samples).filter(
                sort_key >= F.col("resume_at")
            )
            carryover_steps = affected_alarms.filter("last < earliest").select(
                "address", "start.*", "level", "samples", "last"
            )
            updated_alarms = self._find_alarms(
                _to_alarm_steps(new_samples)
                .union(_to_alarm_steps(replayed_samples))
                .unionByName(carryover_steps)
            )
            self._alarms.upsert(batch_number, updated_alarms, replacing=affected_alarms)

    def read(self) -> DataFrame:
        """Return all alarms, numbered per sensor. ``closed_at`` is null for open alarms."""
        return with_running_aggregates(
            self._alarms.read(), ["address"], ["start"], {"earlier": total(F.lit(1))}
        ).selectExpr(
            "address",
            "1 + zeroifnull(earlier) AS alarm_no",
            "timestamp_micros(start.moment) AS opened_at",
            "timestamp_micros(next_start.moment) AS closed_at",
            "samples",
            "level AS peak_level",
        )
