"""Execution helpers for caching, partitioning and concurrency. None of them affects query results."""

import logging
import os
import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from millrace.folders import get_shared_folder

log = logging.getLogger(__name__)

_SMALL_INPUT_PARTITIONS = 16
_MAX_CONCURRENT_ACTIONS = 8


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder to truncate lineage and survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the block. Lineage is kept, so executor loss only causes recomputation."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def repartition_small_input(df: DataFrame, num_splits: int | None = None) -> DataFrame:
    """Repartition an input with very few splits to increase parallelism. Larger inputs are returned unchanged.

    Spark splits files by compressed size, and telemetry compresses so well that one split takes seconds to process.
    A streaming DataFrame can't report its partition count, so the caller must pass ``num_splits``.
    """
    num_splits = df.rdd.getNumPartitions() if num_splits is None else num_splits
    target_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, _SMALL_INPUT_PARTITIONS
    )
    return (
        df.repartition(target_partitions) if 2 * num_splits <= target_partitions else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent actions concurrently and return their results. Errors are raised only after all finish."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def repeating(
    spark: SparkSession, action: Callable[[], Any], pause_seconds: float
) -> Iterator[None]:
    """Run ``action`` periodically in a background thread until the block exits. Failures are logged and retried."""
    stop_event = threading.Event()

    def run_until_stopped() -> None:
        while not stop_event.is_set():
            try:
                action()
            except Exception:
                log.exception(
                    "background work failed, and is tried again in %g s", pause_seconds
                )
            stop_event.wait(pause_seconds)

    with ThreadPoolExecutor(1) as pool:
        pool.submit(inheritable_thread_target(spark)(run_until_stopped))
        try:
            yield
        finally:
            stop_event.set()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_importable_on_workers(spark: SparkSession) -> None:
    """Add this package's location on the driver to the workers' PYTHONPATH, so a checkout runs without installation."""
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[1])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
