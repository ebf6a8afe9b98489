"""Summarize a site's vibration in the minutes before each fault reported by its controller."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.folders import Folder
from millrace.functions.layouts import NODE
from millrace.functions.times import MINUTE, floor_to
from millrace.operators.devices import sightings, filter_entries_with_level
from millrace.operators.faults import fault_context
from millrace.operators.hot_keys import LookupTable
from millrace.operators.machines import (
    FAULT,
    extract_state_reports,
    filter_messages_with_site,
)
from millrace.operators.messages import MESSAGE_KEY
from millrace.routes import CONTROLLER_TOPIC, HUB_TOPIC
from millrace.streaming.job import Batch
from millrace.streaming.ledger import DeduplicatingJob
from millrace.streaming.tables import (
    BatchTable,
    PartitionSpec,
    UpsertTable,
    prune_history,
)

_SITE_PERIOD_KEY = ["site", "period"]
_IS_FAULT = "address IS NULL"


def _filter_to_periods(events: DataFrame, periods: DataFrame) -> DataFrame:
    return LookupTable(periods, _SITE_PERIOD_KEY).join_to(events, "left_semi")


class FaultContexts(DeduplicatingJob):
    """Joins the controller and hub streams by site and time, with no bound on lateness.

    Faults and samples are stored as narrow event rows, partitioned by day and site bucket, and assigned to periods
    of length ``lookback``. Each batch recomputes the faults in the periods it affects and in those immediately
    after, scanning only the partitions it needs.
    """

    topics = (HUB_TOPIC, CONTROLLER_TOPIC)

    def __init__(self, folder: Folder, lookback: int = 5 * MINUTE) -> None:
        super().__init__(folder)
        self._lookback = lookback
        self._events = BatchTable(
            folder / "events",
            "msg_partition int, msg_offset bigint, msg_timestamp timestamp, site string, period bigint, "
            "address string, level double",
            cells=PartitionSpec(*_SITE_PERIOD_KEY),
        )
        self._faults = UpsertTable(
            folder / "faults",
            "msg_partition int, msg_offset bigint, site string, fault_at timestamp, samples bigint, devices bigint, "
            "peak_level double",
            keys=["msg_partition", "msg_offset"],
            cells=PartitionSpec("site", "unix_micros(fault_at)", buckets=1),
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        """Union samples and faults into one event stream. Faults have a null ``address``."""
        topic = F.col("topic")
        common_columns = [*MESSAGE_KEY, "msg_timestamp", "site"]
        reports = extract_state_reports(
            messages.filter(topic == CONTROLLER_TOPIC), tag=NODE
        )
        faults = filter_messages_with_site(reports.filter(F.col("state") == FAULT))
        samples = filter_entries_with_level(
            filter_messages_with_site(
                sightings(messages.filter(topic == HUB_TOPIC), tag=NODE)
            )
        )
        events = samples.select(
            *common_columns, "member_no", "address", "level"
        ).unionByName(faults.select(common_columns), allowMissingColumns=True)
        return events.withColumn(
            "period", floor_to(F.unix_micros("msg_timestamp"), self._lookback)
        )

    def _periods_around(self, events: DataFrame, *period_offsets: int) -> DataFrame:
        periods = F.array(
            [F.col("period") + offset * self._lookback for offset in period_offsets]
        )
        return events.select("site", F.explode(periods).alias("period")).distinct()

    def add(self, new_rows: DataFrame, batch: Batch) -> None:
        self._events.add(batch.number, new_rows)
        events = new_rows
        faults = new_rows.filter(_IS_FAULT)
        if batch.number > 0:
            periods_to_scan = self._periods_around(new_rows, -1, 0, 1)
            events = prune_history(
                self._events.around(periods_to_scan, batch.number + 1),
                periods_to_scan,
                "period",
            )
            faults = _filter_to_periods(
                events.filter(_IS_FAULT), self._periods_around(new_rows, 0, 1)
            )
        samples = _filter_to_periods(
            events.filter(f"NOT {_IS_FAULT}"), self._periods_around(faults, -1, 0)
        )
        contexts = fault_context(faults, samples, self._lookback)
        self._faults.upsert(
            batch.number, contexts.withColumnRenamed("msg_timestamp", "fault_at")
        )

    def read(self) -> DataFrame:
        """Return one row per fault report, with context from the samples received so far."""
        return self._faults.read()
