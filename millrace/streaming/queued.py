"""Two-stage ingestion, decoupled by a durable queue of envelope lines.

The spool keeps consuming from the broker while the target is down, so an outage can safely exceed the broker's
retention period. Each stage can be stopped and started independently.
"""

import logging
import threading
from collections.abc import Sequence
from itertools import groupby
from typing import Self

from pyspark.sql import functions as F

from millrace.execution import (
    cached,
    repeating,
    run_concurrently,
    repartition_small_input,
)
from millrace.folders import Marker
from millrace.operators.envelopes import parse_envelopes, unsound_lines
from millrace.operators.shapes import format_routed_messages, select_output_columns
from millrace.routes import Pace, get_topics
from millrace.sinks.reports import queue_reports
from millrace.sinks.tables import Part
from millrace.sources.broker import MessageSource
from millrace.streaming.ingest import Ingestion
from millrace.streaming.job import supervise
from millrace.streaming.spool import EnvelopeSpool

log = logging.getLogger(__name__)


class QueuedIngestion:
    """Loads the tables and quarantine of ``ingestion`` through a queue. Flushes must not run concurrently."""

    def __init__(self, ingestion: Ingestion) -> None:
        if not ingestion.routes:
            raise ValueError("a queue needs at least one route")
        ingestion.record_reader("queue", ingestion.routes)
        self.ingestion = ingestion
        self.spool = EnvelopeSpool(
            ingestion.home / "queue", get_topics(ingestion.routes)
        )
        self.reports = queue_reports(ingestion.home)

    def serve(
        self,
        source: MessageSource,
        intervals: Pace = Pace(),
        stop: threading.Event | None = None,
    ) -> None:
        """Enqueue messages as they arrive and flush every ``flush_ms``, until ``stop`` is set or the spool fails."""
        with repeating(self.spool.folder.spark, self.flush, intervals.flush_ms / 1000):
            supervise([self.spool.start(source, Pace(intervals.poll_ms, 0))], stop)

    def catch_up(
        self,
        source: MessageSource,
        intervals: Pace = Pace(),
        stop: threading.Event | None = None,
    ) -> Self:
        """Enqueue all currently available messages, and return once the queue is drained or ``stop`` is set."""
        with repeating(self.spool.folder.spark, self.flush, intervals.flush_ms / 1000):
            supervise([self.spool.start(source, None)], stop)
        while self.spool.table.parts() and not (stop and stop.is_set()):
            self.flush()
        return self

    def flush(self) -> None:
        """Write queued batches to the target, dequeuing them only after the write succeeds.

        Each flush first records the last batch number it claims. If it fails, the next flush retries the same
        batches under the same name to complete the write.
        """
        queue = self.spool.table
        for writer, parts in groupby(queue.parts(), lambda part: part.writer):
            parts, last_flushed = list(parts), queue.retired_through(writer)
            claim_marker = Marker(self.spool.folder / f"claimed/{writer}")
            if (last_claimed := int(claim_marker.get() or -1)) <= last_flushed:
                claim_marker.set(str(last_claimed := max(last_flushed, parts[-1].last)))
            if pending_parts := [part for part in parts if part.last > last_flushed]:
                batch_name = f"{writer}-{last_claimed:09d}"
                self._report(pending_parts, batch_name)
                self._store(
                    [part for part in pending_parts if part.last <= last_claimed],
                    batch_name,
                )
            queue.retire([part for part in parts if part.last <= last_claimed])

    def _report(self, pending_parts: Sequence[Part], batch_name: str) -> None:
        n_lines = self.spool.table.read_parts(pending_parts).count()
        log.info("queue size: %d lines in %d batches", n_lines, len(pending_parts))
        report_columns = (
            F.current_timestamp(),
            F.lit(len(pending_parts)),
            F.lit(n_lines).cast("long"),
        )
        self.reports.append(
            self.spool.folder.spark.range(0, 1, 1, 1)
            .select(*report_columns)
            .toDF(*self.reports.columns),
            batch_name,
        )

    def _store(self, parts: Sequence[Part], batch_name: str) -> None:
        ingestion = self.ingestion
        routes = self.ingestion.routes
        for route in routes:
            ingestion.target.prepare(route.target_table)
        parsed_df = parse_envelopes(
            repartition_small_input(self.spool.lines(parts)), get_topics(routes)
        )
        formatted_df = format_routed_messages(parsed_df, routes, ingestion.row_format)
        with cached(
            select_output_columns(formatted_df, "line_no", "envelope", "flaw")
        ) as output_df:
            malformed_df = unsound_lines(output_df)
            if malformed_df.count():
                ingestion.quarantine.unsound_lines.append(malformed_df, batch_name)
            run_concurrently(
                output_df.sparkSession,
                *ingestion.writes(output_df.filter("flaw IS NULL"), routes, batch_name),
            )
