"""Identify operating modes by k-means clustering on the three vibration axes.

Centroids are initialised to the means of equal-frequency bins of the vibration level. This needs no random seed, so
the result is deterministic, and Lloyd's iterations can only improve on the initial binning.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from millrace.execution import cached, materialize
from millrace.functions import sensors
from millrace.operators.readings import READING_KEY
from millrace.operators.sequences import collect_rows_at_ranks

Point = tuple[float, ...]

_AXES = ("x", "y", "z")
# Squared doubles can overflow or underflow, so they are summed at three scales, one of which is always safe.
_SCALE_FACTORS = (2.0**-600, 1.0, 2.0**600)
# Dividing by this factor keeps the sum of any number of doubles finite.
_SUM_SCALE_FACTOR = 2.0**64


def _assign_nearest_centroid(
    points: DataFrame, centroids: Sequence[Point]
) -> DataFrame:
    """Add the nearest centroid's index (``mode_no``) and ``distance``. Ties go to the lowest index."""

    def distance_sql(centroid: Point) -> str:
        return "hypot(hypot({}, {}), {})".format(
            *(f"{axis} - double('{coord!r}')" for axis, coord in zip(_AXES, centroid))
        )

    distances = F.expr(f"array({', '.join(map(distance_sql, centroids))})").cast(
        "array<double>"
    )
    with_distances = points.withColumn("distances", distances).withColumn(
        "distance", F.array_min("distances")
    )
    return with_distances.withColumn(
        "mode_no", F.expr("int(array_position(distances, distance) - 1)")
    )


def _collect_cluster_stats(assigned: DataFrame, *extra_aggs: Column) -> list[Row]:
    """Collect one row per non-empty cluster with its ``size`` and ``mean``."""

    def axis_mean(axis: str) -> Column:
        average = F.coalesce(
            sensors.finite(F.avg(axis)),
            F.avg(F.col(axis) / _SUM_SCALE_FACTOR) * _SUM_SCALE_FACTOR,
        )
        # Clamp to the observed range, since rounding error can shift the mean of identical values.
        return F.least(F.greatest(average, F.min(axis)), F.max(axis))

    means = F.array(*map(axis_mean, _AXES)).alias("mean")
    return (
        assigned.groupBy("mode_no")
        .agg(F.count("*").alias("size"), means, *extra_aggs)
        .collect()
    )


def _norm_from_scaled_sums(sums: Sequence[float]) -> float:
    return next(
        (
            math.sqrt(total) * scale
            for total, scale in zip(sums, _SCALE_FACTORS)
            if total < math.inf
        ),
        math.inf,
    )


def _sort_distinct_centroids(centroids: Iterable[Sequence[float]]) -> list[Point]:
    return sorted(
        set(map(tuple, centroids)), key=lambda centroid: (sum(centroid), centroid)
    )


def _init_centroids(points: DataFrame, num_modes: int) -> list[Point]:
    """Return the means of equal-frequency bins of points ordered by level, address and time."""
    order_by = ["level", "address", "moment"]
    count = points.count()
    points = points.withColumn("moment", F.unix_micros("reading_time")).drop(
        "reading_time"
    )
    ranks = {
        rank
        for bin_no in range(1, num_modes)
        if (rank := -(-bin_no * count // num_modes)) < count
    }
    boundaries = [
        F.struct(*[F.lit(row[name]).alias(name) for name in order_by])
        for row in collect_rows_at_ranks(points, order_by, ranks)
    ]
    bin_no = sum(
        ((F.struct(*order_by) >= boundary).cast("int") for boundary in boundaries),
        F.lit(0),
    )
    return _sort_distinct_centroids(
        cluster.mean
        for cluster in _collect_cluster_stats(points.withColumn("mode_no", bin_no))
    )


def _fit_kmeans(
    points: DataFrame, centroids: list[Point], num_modes: int, min_gain: float
) -> list[Point]:
    """Run Lloyd's algorithm until convergence. Empty clusters are reseeded at the point farthest from any centroid."""
    sums_sq = F.array(
        [F.sum(F.pow(F.col("distance") / scale, 2)) for scale in _SCALE_FACTORS]
    ).alias("squares")
    visited = set()
    while True:
        clusters = _collect_cluster_stats(
            _assign_nearest_centroid(points, centroids), sums_sq
        )
        # Cost and gain are both square roots of sums of squares.
        cost = math.hypot(
            *(_norm_from_scaled_sums(cluster.squares) for cluster in clusters)
        )
        gain = math.hypot(
            *(
                math.sqrt(cluster.size)
                * math.dist(cluster.mean, centroids[cluster.mode_no])
                for cluster in clusters
            )
        )
        has_converged = (
            len(clusters) == num_modes and gain <= math.sqrt(min_gain) * cost
        )
        # Guard against cycles, which only rounding error can cause.
        if cost == 0 or has_converged or tuple(centroids) in visited:
            return _sort_distinct_centroids(
                centroids[cluster.mode_no] for cluster in clusters
            )
        visited.add(tuple(centroids))
        centroids = _sort_distinct_centroids(cluster.mean for cluster in clusters)
        if len(centroids) < num_modes:
            farthest_point = (
                _assign_nearest_centroid(points, centroids)
                .agg(F.max(F.struct("distance", *_AXES)))
                .first()[0]
            )
            centroids = _sort_distinct_centroids([*centroids, farthest_point[1:]])


def assign_operating_modes(
    readings: DataFrame, num_modes: int = 4, min_gain: float = 0.002
) -> DataFrame:
    """Return each reading that has a level with its mode, the mode's centroid (``centre``) and the ``distance`` to it.

    Modes are numbered by ascending vibration. Fewer than ``num_modes`` are found only if there are too few distinct
    points. Fitting stops when the next relative decrease in the sum of squared distances would be at most ``min_gain``.
    """
    payload = F.col("payload")
    axes = [
        F.get(payload, index).alias(axis)
        for axis, index in zip(_AXES, sensors.VIBRATION_AXES)
    ]
    points = readings.select(
        *READING_KEY, sensors.level(payload).alias("level"), *axes
    ).filter("level IS NOT NULL")
    points = materialize(points)
    with cached(points.select(*_AXES)) as coordinates:
        centroids = _fit_kmeans(
            coordinates, _init_centroids(points, num_modes), num_modes, min_gain
        )
    centroid = F.lit([list(centroid) for centroid in centroids]).cast(
        "array<array<double>>"
    )[F.col("mode_no")]
    return _assign_nearest_centroid(points, centroids).select(
        *READING_KEY, "level", "mode_no", centroid.alias("centre"), "distance"
    )
