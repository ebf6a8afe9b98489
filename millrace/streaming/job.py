"""Base classes for streaming jobs: durable checkpoints, continuous and catch-up runs, and graceful shutdown."""

import logging
import threading
import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import Self

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from millrace.folders import Folder
from millrace.routes import Pace
from millrace.sources.broker import MessageSource

log = logging.getLogger(__name__)

# A streaming query captures the session config at startup. These defaults apply unless the caller overrides them.
_STREAM_SETTINGS = {
    # State grows with the number of devices, so keep it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Coalesce small batches into a few files instead of one per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Listing a few hundred history directories on the driver is faster than launching a Spark job for it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    # Batches are cached for only seconds, so compression isn't worth the overhead.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}
_SETTINGS_LOCK = threading.Lock()
_POLL_INTERVAL_SECONDS = 0.02
_BATCH_DEFERRED_MESSAGE = "the job is stopping and leaves this batch to its next start"


@dataclass(frozen=True)
class Batch:
    """Micro-batch metadata. A batch replayed after a restart has the same number, name and rows.

    If ``may_repeat`` is true, messages can be duplicated both within the batch and from earlier batches.
    """

    job_id: str
    number: int
    may_repeat: bool = True

    @property
    def name(self) -> str:
        """The batch name, unique across jobs so that several jobs can append to the same table."""
        return f"{self.job_id}-{self.number:09d}"


class StreamJob(ABC):
    """Base class for jobs that read a message stream and write tables in micro-batches.

    Errors in ``write_batch`` always propagate. They stop the job, and the batch is replayed on restart.
    """

    topics: Sequence[str] = ()
    output_mode = "append"
    required_settings: Mapping[str, str] = {}

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def transform(self, messages: DataFrame) -> DataFrame:
        """Build the streaming transformation. Called once at startup, not for every batch."""
        return messages

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch: Batch) -> None:
        """Write one micro-batch of ``transform`` output. Implementations must be idempotent."""

    def start(self, source: MessageSource, intervals: Pace | None) -> "RunningJob":
        """Run in the background until stopped or, if ``intervals`` is None, until available messages are processed."""
        return RunningJob(self, source, intervals)

    def catch_up(self, source: MessageSource) -> Self:
        """Process all currently available messages, blocking until done."""
        self.start(source, None).wait()
        return self


class RunningJob:
    """A handle to a started ``StreamJob``."""

    def __init__(
        self, job: StreamJob, source: MessageSource, intervals: Pace | None
    ) -> None:
        stream_df = job.transform(source.stream(job.topics))
        checkpoint = job.folder / "checkpoint"
        self._job = job
        self._job_id = _job_id(checkpoint)
        self._may_repeat = source.may_repeat
        self._flush_seconds = intervals.flush_ms / 1000 if intervals else 0
        self._stopping = threading.Event()
        self._writing = threading.Lock()
        trigger = (
            {"processingTime": f"{intervals.poll_ms} milliseconds"}
            if intervals
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(job.output_mode)
            .foreachBatch(self._run_batch)
            .trigger(**trigger)
        )
        with _apply_job_settings(job, stream_df.sparkSession):
            self.query = writer.start(checkpointLocation=checkpoint.path)

    def _run_batch(self, batch_df: DataFrame, batch_number: int) -> None:
        next_flush = time.monotonic() + self._flush_seconds
        with self._writing:
            if self._stopping.is_set():
                raise InterruptedError(_BATCH_DEFERRED_MESSAGE)
            self._job.write_batch(
                batch_df, Batch(self._job_id, batch_number, self._may_repeat)
            )
        # Until the next flush, new messages accumulate safely in the broker to form a single batch.
        if self._stopping.wait(next_flush - time.monotonic()):
            # Block until the query is inactive, or it could start another batch.
            while self.query.isActive:
                time.sleep(_POLL_INTERVAL_SECONDS)

    def wait(self, timeout_seconds: float | None = None) -> bool:
        """Wait for the job and return whether it terminated before the timeout. Raises its error if it failed."""
        try:
            return self.query.awaitTermination(timeout_seconds) is not False
        except StreamingQueryException as error:
            if _BATCH_DEFERRED_MESSAGE not in str(error):
                raise
            return True

    def stop(self) -> None:
        """Stop gracefully, letting the in-flight batch finish its writes without starting another.

        If that batch was not committed to the checkpoint, the next run replays it idempotently and commits it.
        """
        self._stopping.set()
        with self._writing:
            log.debug("stopping the job in %s", self._job.folder.path)
        self.query.stop()


@contextmanager
def stopping(jobs: Sequence[RunningJob]) -> Iterator[Sequence[RunningJob]]:
    """Stop all ``jobs`` gracefully on exit, even if the block raises."""
    with ExitStack() as stack:
        for job in jobs:
            stack.callback(job.stop)
        yield jobs


def supervise(jobs: Sequence[RunningJob], stop: threading.Event | None = None) -> None:
    """Wait until all jobs terminate, one fails or ``stop`` is set, then stop any that are still running."""
    stop = stop or threading.Event()
    with stopping(jobs) as active_jobs:
        while active_jobs and not stop.is_set():
            active_jobs = [
                job for job in active_jobs if not job.wait(_POLL_INTERVAL_SECONDS)
            ]
    for job in jobs:
        job.wait()


def _job_id(checkpoint: Folder) -> str:
    """Get or create the job ID. It is stored in the checkpoint because batch numbers reset with a new checkpoint."""
    if not checkpoint.children("job="):
        (checkpoint / f"job={uuid.uuid4().hex}").create()
    return min(checkpoint.children("job=")).removeprefix("job=")


@contextmanager
def _apply_job_settings(job: StreamJob, spark: SparkSession) -> Iterator[None]:
    """Apply the job's settings to the session while the query starts, then restore the previous values."""
    with _SETTINGS_LOCK, ExitStack() as stack:
        defaults = {
            name: value
            for name, value in _STREAM_SETTINGS.items()
            if spark.conf.get(name, None) is None
        }
        for name, value in {**defaults, **job.required_settings}.items():
            if (previous_value := spark.conf.get(name, None)) is None:
                stack.callback(spark.conf.unset, name)
            else:
                stack.callback(spark.conf.set, name, previous_value)
            spark.conf.set(name, value)
        yield
