"""Find machine fault episodes, their downtime and the vibration that precedes them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import micros_between
from millrace.operators.hot_keys import LookupTable
from millrace.operators.machines import FAULT, extract_state_reports
from millrace.operators.messages import LOG_ORDER
from millrace.operators.running import greatest, total
from millrace.operators.sequences import find_runs_by_order
from millrace.operators.trailing import TrailingWindow


def find_fault_episodes(controller_messages: DataFrame) -> DataFrame:
    """Return one row per run of consecutive FAULT reports from a controller. ``recovered_at`` is null if ongoing."""
    reports = (
        extract_state_reports(controller_messages.filter("msg_key IS NOT NULL"))
        .select("sender", *LOG_ORDER, (F.col("state") == FAULT).alias("is_fault"))
        .distinct()
        .withColumn("reports", F.lit(1))
    )
    # Fault and non-fault runs alternate, so halving run_no numbers the episodes whichever comes first.
    return (
        find_runs_by_order(
            reports, ["sender"], LOG_ORDER, "is_fault", {"reports": F.sum}
        )
        .filter("is_fault")
        .selectExpr(
            "sender",
            "(run_no + 1) DIV 2 AS episode_no",
            "start.msg_timestamp AS failed_at",
            "next_start.msg_timestamp AS recovered_at",
            "reports",
        )
        .withColumn("downtime_us", micros_between("failed_at", "recovered_at"))
    )


def _build_device_count_events(
    window: TrailingWindow, sample_events: DataFrame
) -> DataFrame:
    """Build entry and exit events that count each device once, however many of its samples are in the window.

    A device is counted until its last sample from the previous slot expires, then again once it has a new sample.
    """
    presence = sample_events.groupBy("site", "slot", "address").agg(
        F.expr("min(moment) FILTER (WHERE is_entry)").alias("first_in"),
        F.expr("max(moment) FILTER (WHERE NOT is_entry)").alias("last_out"),
    )
    entry_time = F.when(
        F.col("first_in").isNotNull(), F.greatest("first_in", F.col("last_out") + 1)
    )
    return window.events(
        presence,
        F.when(entry_time < F.col("slot") + window.length, entry_time),
        F.col("last_out"),
    )


def fault_context(faults: DataFrame, samples: DataFrame, lookback: int) -> DataFrame:
    """Enrich each fault with its site's ``samples``, distinct ``devices`` and ``peak_level`` over the ``lookback``.

    Both inputs need ``site`` and ``msg_timestamp``; samples also need ``address`` and ``level``. Faults are never
    joined to individual samples, and events are pre-aggregated by timestamp, so a burst becomes a single row.
    """
    window = TrailingWindow(["site"], lookback)
    sample_events = window.row_events(samples, "msg_timestamp")
    fault_events = window.events(faults, F.unix_micros("msg_timestamp"), F.lit(None))
    event_keys = ["slot", "site", "moment", "is_entry"]
    aggregated_events = (
        sample_events.select(*event_keys, "level")
        .unionByName(
            _build_device_count_events(window, sample_events).select(
                *event_keys, "address"
            ),
            allowMissingColumns=True,
        )
        .unionByName(
            fault_events.select(*event_keys, "msg_timestamp"), allowMissingColumns=True
        )
        .groupBy(event_keys)
        .agg(
            F.count("level").alias("samples"),
            F.count("address").alias("devices"),
            F.max("level").alias("level"),
            F.max("msg_timestamp").alias("msg_timestamp"),
        )
    )
    window_aggs = {
        "other_samples": (total, "samples"),
        "other_devices": (total, "devices"),
        "peak": (greatest, "level"),
    }
    contexts = window.entries_with(aggregated_events, **window_aggs).selectExpr(
        "site",
        "msg_timestamp",
        "samples + zeroifnull(other_samples) AS samples",
        "devices + zeroifnull(other_devices) AS devices",
        "greatest(level, peak) AS peak_level",
    )
    return LookupTable(
        contexts.filter("msg_timestamp IS NOT NULL"), ["site", "msg_timestamp"]
    ).join_to(faults)
