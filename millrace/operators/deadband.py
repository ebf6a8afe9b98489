"""Deadband filtering: retain channel values that differ from the last retained value by more than a threshold.

Each decision depends on the previous one, which no window function can express, so rows stream through a Python loop
in order without loading a whole series into memory. Skewed series are first split into slices. Each slice computes its
end state for every possible start state, these transitions are chained, and then all slices are filtered in parallel.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.execution import ensure_importable_on_workers
from millrace.functions import sensors
from millrace.functions.times import DAY, floor_to
from millrace.operators.hot_keys import LookupTable
from millrace.operators.sequences import SLICE, split_skewed_groups
from millrace.operators.series import TOLERANCE

_SERIES_KEYS = ["address", "channel", "day"]
_VALUE_COLUMNS = ["moment", "value", "band"]
_HELD = ["kept_at", "kept"]
_HELD_SCHEMA = "kept_at bigint, kept double"
_RETAINED_SCHEMA = f"{_HELD_SCHEMA}, samples bigint, until bigint"
_ROWS_PER_BATCH = 10_000


def channel_deadbands(motion_band: float = 0.05, default_band: float = 2) -> Column:
    """Return ``motion_band`` for the vibration and shock channels, and ``default_band`` for all others."""
    return F.when(
        F.col("channel").isin(*sensors.VIBRATION_AXES, *sensors.SHOCK_AXES), motion_band
    ).otherwise(default_band)


def _iter_retained_values(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Yield retained values and their sample counts from rows of timestamp, value, band and optional start state."""
    retained_at = retained_value = held_until = None
    sample_count = 0
    for timestamp, value, band, *start_state in rows:
        if start_state and not sample_count:
            retained_at, retained_value = start_state
        if retained_value is None or abs(value - retained_value) > band:
            if sample_count:
                yield retained_at, retained_value, sample_count, held_until
            retained_at = timestamp
            retained_value = value
            sample_count = 0
        sample_count = sample_count + 1
        held_until = timestamp
    yield retained_at, retained_value, sample_count, held_until


def _iter_slice_transitions(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Yield each candidate for a slice's first retained value, with the last retained value it would lead to.

    Only a new running maximum or minimum is a candidate, and only until the range is too wide for a single deadband.
    """
    timestamps, values, (band, *_) = zip(*rows)
    last_retained = [0] * len(values)
    max_stack = []
    min_stack = []
    for index, value in reversed(list(enumerate(values))):
        num_above = bisect_left(
            max_stack, True, key=lambda i: values[i] - value <= band
        )
        num_below = bisect_left(
            min_stack, True, key=lambda i: value - values[i] <= band
        )
        out_of_band = (
            max_stack[num_above - 1 : num_above] + min_stack[num_below - 1 : num_below]
        )
        last_retained[index] = last_retained[min(out_of_band)] if out_of_band else index
        while max_stack and values[max_stack[-1]] <= value:
            max_stack.pop()
        while min_stack and values[min_stack[-1]] >= value:
            min_stack.pop()
        max_stack.append(index)
        min_stack.append(index)
    for index in sorted({*max_stack, *min_stack}):
        yield timestamps[index], values[index], band, timestamps[
            last_retained[index]
        ], values[last_retained[index]]
        if abs(values[index] - values[0]) > 3 * band:
            return


def _resolve_slice_start_states(outcomes: Iterable[tuple]) -> Iterator[tuple]:
    retained_at = retained_value = None
    for slice_no, transitions in groupby(outcomes, itemgetter(0)):
        yield slice_no, retained_at, retained_value
        end_states = (
            end
            for _, _, value, band, *end in transitions
            if retained_value is None or abs(value - retained_value) > band
        )
        retained_at, retained_value = next(end_states, (retained_at, retained_value))


def _map_sorted_groups(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    func: Callable,
    output_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each group's ``columns`` in sorted order. Return the keys plus the ``output_ddl`` fields."""
    ensure_importable_on_workers(rows.sparkSession)
    schema = StructType([*rows.select(*keys).schema, *StructType.fromDDL(output_ddl)])
    arrow_schema = to_arrow_schema(schema)
    num_keys = len(keys)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        column_lists = (
            [column.to_pylist() for column in batch.columns] for batch in batches
        )
        keyed = chain.from_iterable(
            zip(zip(*values[:num_keys]), zip(*values[num_keys:]))
            for values in column_lists
        )
        results = (
            key + row
            for key, group in groupby(keyed, itemgetter(0))
            for row in func(map(itemgetter(1), group))
        )
        while batch_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch_rows)), schema=arrow_schema)

    sorted_rows = (
        rows.select(*keys, *columns)
        .repartition(*keys)
        .sortWithinPartitions(*keys, *columns)
    )
    return sorted_rows.mapInArrow(process_partition, schema)


def _apply_deadband_by_slice(sliced: DataFrame) -> DataFrame:
    slice_keys = [*_SERIES_KEYS, SLICE]
    transition_schema = f"moment bigint, value double, band double, {_HELD_SCHEMA}"
    transitions = _map_sorted_groups(
        sliced, slice_keys, _VALUE_COLUMNS, _iter_slice_transitions, transition_schema
    )
    start_states = _map_sorted_groups(
        transitions,
        _SERIES_KEYS,
        [SLICE, *_VALUE_COLUMNS, *_HELD],
        _resolve_slice_start_states,
        f"{SLICE} long, {_HELD_SCHEMA}",
    )
    slice_results = _map_sorted_groups(
        LookupTable(start_states, slice_keys).join_to(sliced),
        slice_keys,
        [*_VALUE_COLUMNS, *_HELD],
        _iter_retained_values,
        _RETAINED_SCHEMA,
    )
    return slice_results.groupBy(*_SERIES_KEYS, "kept_at").agg(
        F.first("kept"), F.sum("samples"), F.max("until")
    )


def apply_deadband(channel_values: DataFrame, band: Column) -> DataFrame:
    """Retain the first value per sensor, channel and UTC day, then each more than ``band`` from the last retained.

    ``samples`` counts a retained value and those dropped after it, and ``held_until`` is the time of the last of these.
    """
    timestamp_us = F.unix_micros("reading_time")
    threshold = band + TOLERANCE
    values = channel_values.select(
        "address",
        "channel",
        floor_to(timestamp_us, DAY),
        timestamp_us,
        "channel_value",
        threshold,
    )
    unskewed, skewed = split_skewed_groups(
        values.toDF(*_SERIES_KEYS, *_VALUE_COLUMNS), _SERIES_KEYS, ["moment"]
    )
    retained = _map_sorted_groups(
        unskewed, _SERIES_KEYS, _VALUE_COLUMNS, _iter_retained_values, _RETAINED_SCHEMA
    )
    if skewed is not None:
        retained = retained.union(_apply_deadband_by_slice(skewed))
    return retained.selectExpr(
        "address",
        "channel",
        "timestamp_micros(kept_at) AS reading_time",
        "kept AS channel_value",
        "samples",
        "timestamp_micros(until) AS held_until",
    )
