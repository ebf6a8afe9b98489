"""Test the hot-key operators against plain Python references, using tiny blocks to exercise block boundaries."""

import random
import re
from itertools import accumulate, groupby
from statistics import pvariance

import pytest
from pyspark.sql import functions as F

from millrace.execution import run_concurrently
from millrace.functions.times import MINUTE
from millrace.models.drift import compute_distribution_drift
from millrace.operators import sequences, series
from millrace.operators.components import find_connected_components
from millrace.operators.deadband import apply_deadband
from millrace.operators.faults import fault_context
from millrace.operators.hot_keys import LookupTable, with_group_aggregates
from millrace.operators.machines import state_hours, with_machine_state
from millrace.operators.registers import register_changes
from millrace.operators.running import (
    greatest,
    moments,
    total,
    with_lag_by_order,
    with_running_aggregates,
)
from millrace.operators.sequences import (
    with_global_row_number,
    collect_rows_at_ranks,
    find_runs_by_order,
    with_preceding_max,
    with_lag,
)
from millrace.sources.tables import MESSAGE_SCHEMA
from tests.building import GrowingLog, at, create_dataframe, message
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows

SCHEMA = "key string, place bigint, value int"

_RNG = random.Random(4)
ROWS = sorted(
    (
        _RNG.choice(["hot", "hot", "hot", "b", "c"]),
        position,
        _RNG.choice([1, 1, 1, 2, 3, None]),
    )
    for position in _RNG.sample(range(-300, 300), 400)
)


@pytest.fixture
def rows(uncoalesced):
    return create_dataframe(uncoalesced, SCHEMA, ROWS).repartition(5)


def _earlier(key: str, position: int) -> list[tuple]:
    return [row for row in ROWS if row[0] == key and row[1] < position]


@pytest.fixture
def uncoalesced(spark):
    """Return a session with AQE coalescing disabled, so small shuffle partitions stay separate as large ones would."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def _max_partition_size(df) -> int:
    return max(
        size for _, size in collect_rows(df.groupBy(F.spark_partition_id()).count())
    )


def test_global_row_numbers_are_contiguous_across_partitions(uncoalesced):
    numbered_df = with_global_row_number(
        create_dataframe(uncoalesced, SCHEMA, ROWS).repartition(5), ["key", "place"]
    )
    assert_same_rows(
        numbered_df, [(*row, row_number) for row_number, row in enumerate(ROWS)]
    )
    assert _max_partition_size(numbered_df) < len(ROWS) / 4


def test_lag_is_limited_to_lookback_range(rows):
    result_df = with_lag(rows, ["key"], F.col("place"), 3, 7, previous=F.col("place"))
    lookback_positions = [
        [position for _, position, _ in _earlier(*row[:2]) if row[1] - position <= 3]
        for row in ROWS
    ]
    assert_same_rows(
        result_df,
        [
            (*row, max(positions, default=None))
            for row, positions in zip(ROWS, lookback_positions)
        ],
    )


def test_rows_at_ranks_are_exact_with_many_ties(spark):
    tied_df = spark.range(50_000).selectExpr(
        "double(id * 7919 % 1000 div 3) AS level", "id"
    )
    sorted_rows = sorted(collect_rows(tied_df))
    ranks = [0, 1, 12_500, 25_000, 49_999]
    assert [
        row[:2] for row in collect_rows_at_ranks(tied_df, ["level", "id"], ranks)
    ] == [sorted_rows[rank] for rank in ranks]


@pytest.mark.parametrize("min_crowd", [100, 1000])
def test_running_aggregates_span_slices_of_skewed_groups(rows, monkeypatch, min_crowd):
    monkeypatch.setattr(sequences, "MIN_CROWD", min_crowd)
    value, expected = F.col("value"), []
    for key, position, _ in ROWS:
        preceding = [row[2] for row in _earlier(key, position) if row[2]]
        following = [row[1] % 97 for row in ROWS if row[0] == key and row[1] > position]
        variance = float(pvariance(preceding)) if preceding else None
        expected.append(
            (
                key,
                position,
                sum(preceding) or None,
                variance,
                max(following, default=None),
            )
        )
    preceding = {"sum": total(value), "all": moments(value)}
    following = {"top": greatest(F.expr("pmod(place, 97)"))}
    result_df = with_running_aggregates(rows, ["key"], ["place"], preceding, following)
    assert_same_rows(
        result_df.select("key", "place", "sum", "all.variance", "top"), expected
    )


def _run_burst_scenario(spark) -> dict:
    """Return a callable per time-blocked operator, on 600 sensor and 600 controller messages within five minutes."""
    rng = random.Random(6)
    random_walk = accumulate(
        rng.choice([0, 0, 0, 0, 0.01, 0.01, -0.02, 0.3 * rng.random() ** 9])
        for _ in range(600)
    )
    reading_rows = [
        ("A", "site", at(n / 2), n + n // 50, level, [level], 1, level)
        for n, level in enumerate(random_walk)
    ]
    schema = "address string, site string, reading_time timestamp, msgid long, level double, payload array<double>"
    readings_df = create_dataframe(
        spark, f"{schema}, channel int, channel_value double", reading_rows
    )
    documents = [
        {"data": {"state": rng.choice(["RUN", "IDLE"])}, "tag": "site"}
        for _ in range(600)
    ]
    reports_df = create_dataframe(
        spark,
        MESSAGE_SCHEMA,
        [message(n, document, seconds=n / 3) for n, document in enumerate(documents)],
    )
    samples_df = readings_df.withColumnRenamed("reading_time", "msg_timestamp")
    return {
        "spikes": lambda: series.spikes(readings_df, 2 * MINUTE, deviations=1),
        "counter_loss": lambda: series.counter_loss(readings_df),
        "stuck_runs": lambda: series.stuck_runs(readings_df),
        "machine_state": lambda: with_machine_state(
            readings_df, reports_df.filter("msg_offset % 90 = 9")
        ),
        "state_hours": lambda: state_hours(reports_df),
        "register_changes": lambda: register_changes(reports_df),
        "fault_context": lambda: fault_context(
            samples_df.select("site", "msg_timestamp"), samples_df, 2 * MINUTE
        ),
        "drift": lambda: compute_distribution_drift(
            readings_df.filter("msgid % 3 = 0"), readings_df.filter("msgid > 99")
        ),
        "deadband": lambda: apply_deadband(readings_df, F.lit(0.05)),
    }


def test_splitting_skewed_blocks_preserves_results(spark, monkeypatch):
    actions = [
        lambda operator=operator: collect_rows(operator())
        for operator in _run_burst_scenario(spark).values()
    ]
    unsplit_results = run_concurrently(spark, *actions)
    monkeypatch.setattr(sequences, "MIN_CROWD", 20)
    for actual, expected in zip(run_concurrently(spark, *actions), unsplit_results):
        assert expected
        assert_same_rows(actual, expected)


def test_skewed_block_plan_compiles_without_codegen_fallback(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.fallback", "false")
    monkeypatch.setattr(sequences, "MIN_CROWD", 20)
    assert collect_rows(_run_burst_scenario(session)["spikes"]())


def test_single_sensor_burst_is_distributed_across_partitions(uncoalesced):
    uncoalesced.conf.set("spark.sql.shuffle.partitions", 32)
    burst_df = uncoalesced.range(300_000).selectExpr(
        "'A' address", "timestamp_millis(id) reading_time", "id level"
    )
    partition_sizes = [
        size
        for _, size in collect_rows(
            series.spikes(burst_df, deviations=1)
            .groupBy(F.spark_partition_id())
            .count()
        )
    ]
    assert sum(partition_sizes) == 299_990
    assert max(partition_sizes) < 30_000


def test_register_changes_uses_single_shuffle(spark):
    changes_df = _run_burst_scenario(spark)["register_changes"]()
    assert (
        len(
            re.findall(
                r"^\(\d+\) Exchange", get_physical_plan(changes_df), re.MULTILINE
            )
        )
        == 1
    )


def test_lag_by_order_has_unbounded_lookback(rows, monkeypatch):
    monkeypatch.setattr(sequences, "MIN_CROWD", 100)
    result_df = with_lag_by_order(rows, ["key"], ["place"], previous=F.col("value"))
    assert_same_rows(
        result_df,
        [
            (*row, preceding[-1][2] if (preceding := _earlier(*row[:2])) else None)
            for row in ROWS
        ],
    )


def test_preceding_max_propagates_across_blocks(rows):
    result_df = with_preceding_max(
        rows, ["key"], "place", block=8, greatest=F.expr("pmod(place * 37, 101)")
    )
    expected = [
        (
            *row,
            max(
                (position * 37 % 101 for _, position, _ in _earlier(*row[:2])),
                default=None,
            ),
        )
        for row in ROWS
    ]
    assert_same_rows(result_df.select(*rows.columns, "greatest"), expected)


@pytest.mark.parametrize(("min_crowd", "slices"), [(1, 50), (100, 16), (1000, 16)])
def test_runs_are_merged_across_blocks(rows, monkeypatch, min_crowd, slices):
    monkeypatch.setattr(sequences, "MIN_CROWD", min_crowd)
    monkeypatch.setattr(sequences, "SLICES_PER_TASK", slices)
    expected = []
    for key, group_rows in groupby(ROWS, lambda row: row[0]):
        runs = []
        for _, position, value in group_rows:
            if value is not None and (not runs or runs[-1][0] != value):
                runs.append((value, []))
            if runs:
                runs[-1][1].append(position)
        next_starts = [positions[0] for _, positions in runs[1:]] + [None]
        for run_no, ((value, positions), next_start) in enumerate(
            zip(runs, next_starts), start=1
        ):
            expected.append(
                (key, run_no, value, len(positions), positions[0], next_start)
            )
    result_df = find_runs_by_order(
        rows.withColumn("size", F.lit(1)), ["key"], ["place"], "value", {"size": F.sum}
    )
    assert_same_rows(
        result_df.selectExpr(
            "key", "run_no", "value", "size", "start.place", "next_start.place p"
        ),
        expected,
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1000])
def test_lookup_is_broadcast_only_within_size_threshold(spark, rows, broadcast_bytes):
    lookup = LookupTable(
        create_dataframe(spark, "key string, fact int", [("hot", 1), ("c", 3)]),
        ["key"],
        broadcast_bytes,
    )
    joined_df = lookup.join_to(rows, "left")
    assert ("SortMergeJoin" in get_physical_plan(joined_df)) == (broadcast_bytes == 0)
    assert_same_rows(
        joined_df, [(*row, {"hot": 1, "c": 3}.get(row[0])) for row in ROWS]
    )


def test_large_lookup_join_distributes_identical_rows_across_partitions(uncoalesced):
    lookup_df = create_dataframe(uncoalesced, "key int, fact int", [(0, 5), (1, 6)])
    skewed_df = uncoalesced.range(0, 4000, 1, 40).selectExpr("int(id = 0) AS key")
    joined_df = LookupTable(
        lookup_df, ["key"], broadcast_bytes=0, share_rows=100
    ).join_to(skewed_df)
    assert_same_rows(
        joined_df.groupBy("key", "fact").count(), [(0, 5, 3999), (1, 6, 1)]
    )
    assert _max_partition_size(joined_df) < 4000 / 3


def test_large_lookup_supports_stream_static_join(spark, tmp_path):
    log = GrowingLog(spark, tmp_path / "log")
    log.deliver(message(1, None), message(2, None, partition=1))
    lookup = LookupTable(
        create_dataframe(spark, "msg_partition int, fact int", [(1, 6)]),
        ["msg_partition"],
        broadcast_bytes=0,
    )
    joined_df = lookup.join_to(log.source.stream(), "left").select("msg_offset", "fact")
    writer = joined_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    )
    writer.start(str(tmp_path / "joined")).awaitTermination()
    assert_same_rows(spark.read.parquet(str(tmp_path / "joined")), [(1, None), (2, 6)])


def test_group_aggregates_are_added_to_every_row_without_duplicates(rows):
    result_df = with_group_aggregates(rows, ["key"], F.col("place"), size=F.count("*"))
    assert_same_rows(
        result_df, [(*row, sum(other[0] == row[0] for other in ROWS)) for row in ROWS]
    )


@pytest.mark.parametrize("hot_degree", [0, 1000])
def test_connected_components_of_long_chain_and_large_star(spark, hot_degree):
    chain = random.Random(5).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, spoke) for spoke in range(200, 400)],
        (900, 900),
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in [*range(201, 400), 500]
    ]
    assert_same_rows(
        find_connected_components(
            create_dataframe(spark, "one int, other int", edges), hot_degree
        ),
        expected,
    )
