"""Test models and approximations that SQL cannot express against brute-force reference results."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from millrace.models.baselines import SigmaClipping
from millrace.models.modes import assign_operating_modes
from millrace.models.states import StateClassifier
from millrace.operators.readings import levels
from millrace.plans import controllers, learning, radio, sensors
from millrace.plans.statements import load_duckdb_sql, with_shared_definitions
from millrace.sources.tables import read_datalists
from tests.building import SENSOR, at, create_dataframe, message, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows, run_sql


def _query_rows(query: str, data_dir: str) -> list[tuple]:
    return run_sql(with_shared_definitions(query), data_dir)[1]


def _group_values(rows: list[tuple]) -> dict[tuple, list]:
    """Group the values of the last column by all preceding columns."""
    groups = defaultdict(list)
    for *key, value in rows:
        groups[tuple(key)].append(value)
    return groups


def _assert_near_ranks(
    estimates: list, probabilities: list[float], values: list
) -> None:
    sorted_values, count = sorted(values), len(values)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = math.floor((probability - 0.005) * count)
        max_rank = math.ceil((probability + 0.005) * count)
        assert (
            sorted_values[max(min_rank, 1) - 1]
            <= estimate
            <= sorted_values[min(max_rank, count) - 1]
        )


def test_channel_quantiles_are_within_half_percent_rank_error(spark, data_dir):
    groups = _group_values(
        _query_rows(
            "SELECT site, channel, channel_value FROM channel_values WHERE site NOTNULL",
            data_dir,
        )
    )
    actual = collect_rows(sensors.approx_channel_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:5] for row in actual],
        [
            (*key, len(values), min(values), max(values))
            for key, values in groups.items()
        ],
    )
    for row in actual:
        _assert_near_ranks(row[5:], [0.05, 0.5, 0.95], groups[row[:2]])


def test_delivery_delay_quantiles_are_within_half_percent_rank_error(spark, data_dir):
    delay_exprs = "date_trunc('hour', msg_timestamp), epoch_us(msg_timestamp) - epoch_us(reading_time)"
    groups = _group_values(
        _query_rows(
            f"SELECT {delay_exprs} FROM entries WHERE address NOTNULL AND reading_time NOTNULL",
            data_dir,
        )
    )
    actual = collect_rows(radio.approx_delivery_delay(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in actual],
        [(*key, len(delays), max(delays)) for key, delays in groups.items()],
    )
    for row in actual:
        _assert_near_ranks(row[3:], [0.5, 0.95, 0.99], groups[row[:1]])


def test_extreme_delay_quantiles_are_not_rounded_above_max(spark, tmp_path):
    messages = [message(1, {"data": {SENSOR: {"time": "0001-01-01T00:00:00.000001Z"}}})]
    (row,) = collect_rows(
        radio.approx_delivery_delay(
            spark, write_tables(tmp_path, broker_messages=messages)
        )
    )
    assert row[3:] == (row[2],) * 3


def test_active_device_counts_are_within_five_percent(spark, data_dir):
    observations = _query_rows(
        "SELECT date_trunc('hour', msg_timestamp), address FROM entries WHERE address NOTNULL",
        data_dir,
    )
    first_day = min(observations)[0].replace(hour=0)
    groups = _group_values(
        [
            (*period, address)
            for hour, address in observations
            for period in [
                ("hour", hour),
                ("day", hour.replace(hour=0)),
                ("all", first_day),
            ]
        ]
    )
    actual = collect_rows(radio.approx_active_devices(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in actual],
        [(*key, len(addresses)) for key, addresses in groups.items()],
    )
    for row in actual:
        assert row[3] == pytest.approx(len(set(groups[row[:2]])), rel=0.05, abs=2)


def test_anomaly_scores_are_mahalanobis_distances(spark, data_dir):
    valid_predicate = "level NOTNULL AND isfinite(payload[1])"
    groups = _group_values(
        _query_rows(
            f"SELECT address, (reading_time, payload[:4]) FROM readings WHERE {valid_predicate}",
            data_dir,
        )
    )
    expected = []
    for (address,), readings in groups.items():
        points = np.array([point for _, point in readings])
        deviations = points - points.mean(axis=0)
        inv_cov = np.linalg.inv(
            deviations.T @ deviations / len(deviations) + 1e-4 * np.eye(4)
        )
        for (time, _), deviation in zip(readings, deviations):
            expected.append(
                (
                    address,
                    time,
                    len(deviations),
                    (
                        math.sqrt(deviation @ inv_cov @ deviation)
                        if len(deviations) >= 20
                        else None
                    ),
                )
            )
    assert_same_rows(learning.device_anomaly_scores(spark, data_dir), expected)


@pytest.mark.parametrize("array_limit", [0, 60])
def test_multi_pass_clipping_of_high_volume_sensors_matches_sql(
    spark, odd_dir, array_limit
):
    baselines_df = SigmaClipping(array_limit=array_limit).baselines(
        levels(read_datalists(spark, odd_dir))
    )
    assert_matches_sql(
        baselines_df, load_duckdb_sql(learning.clipped_baselines), odd_dir
    )


def _within_cluster_sum_of_squares(clusters) -> float:
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def test_mode_clustering_converges_and_beats_equal_frequency_bins(spark, data_dir):
    axes_query = "SELECT level, address, reading_time, payload[2:4] FROM readings WHERE level NOTNULL"
    readings = sorted(_query_rows(axes_query, data_dir))
    actual = sorted(
        collect_rows(learning.operating_mode_clusters(spark, data_dir)),
        key=lambda row: (row[2], *row[:2]),
    )
    assert [(row[2], *row[:2]) for row in actual] == [row[:3] for row in readings]

    points = np.array([row[3] for row in readings])
    modes = np.array([row[3] for row in actual])
    centroids = np.array(
        [
            centroid
            for _, centroid in sorted({(row[3], tuple(row[4])) for row in actual})
        ]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert len(centroids) == 4 and (np.diff(centroids.sum(axis=1)) > 0).all()
    assert (modes == distances.argmin(axis=1)).all()
    assert [row[5] for row in actual] == pytest.approx(distances.min(axis=1))
    cost = (distances.min(axis=1) ** 2).sum()
    assert cost <= _within_cluster_sum_of_squares(np.array_split(points, 4))
    assert (
        _within_cluster_sum_of_squares(points[modes == mode] for mode in range(4))
        >= 0.98 * cost
    )


@pytest.mark.parametrize(
    ("levels_sent", "modes"),
    [
        ([0.1] * 9, 1),
        ([0.1] * 20 + [0.2, 0.3, 0.7], 4),
        ([1e-200, 2e-200, 0.3, 0.3, 1e200], 4),
        ([1e308] * 9, 1),
    ],
)
def test_mode_count_is_limited_by_distinct_points(spark, levels_sent, modes):
    rows = [
        (SENSOR, at(i), [0.0, level, 0.0, 0.0]) for i, level in enumerate(levels_sent)
    ]
    modes_df = assign_operating_modes(
        create_dataframe(
            spark, "address string, reading_time timestamp, payload array<double>", rows
        )
    )
    assert set(collect_rows(modes_df.select("mode_no", "distance"))) == {
        (mode, 0.0) for mode in range(modes)
    }


def test_classifier_is_accurate_on_held_out_days(spark, larger_sample_dir):
    training_end = learning.TRAINING_END.replace(tzinfo=None)
    _, labelled_rows = run_sql(
        load_duckdb_sql(controllers.reading_machine_state), larger_sample_dir
    )
    valid_rows = [
        (address, time, state)
        for address, time, _, level, state, _ in labelled_rows
        if level is not None
    ]
    predictions = collect_rows(
        learning.machine_state_classifier(spark, larger_sample_dir)
    )
    assert_same_rows(
        [row[:3] for row in predictions],
        [row for row in valid_rows if row[1] >= training_end],
    )

    training_label_counts = Counter(
        state for _, time, state in valid_rows if state and time < training_end
    )
    label_pairs = [
        (actual, predicted) for _, _, actual, predicted in predictions if actual
    ]
    accuracy = np.mean([actual == predicted for actual, predicted in label_pairs])
    assert {row[3] for row in predictions} <= set(training_label_counts)
    assert accuracy >= 0.8
    assert accuracy > np.mean(
        [
            actual == training_label_counts.most_common(1)[0][0]
            for actual, _ in label_pairs
        ]
    )


@pytest.mark.parametrize("state", ["FAULT", None])
def test_classifier_predicts_only_training_labels(spark, state):
    df = create_dataframe(
        spark,
        "payload array<double>, state string",
        [([1, 2, 3, 4], state), ([0, -1, 0, 1e300], None)],
    )
    assert (
        collect_rows(StateClassifier.fit(df).predict(df).select("predicted_state"))
        == [(state,)] * 2
    )
