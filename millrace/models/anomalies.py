"""Per-sensor anomaly scoring of readings using Mahalanobis distance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.execution import materialize
from millrace.functions import sensors
from millrace.operators.hot_keys import LookupTable
from millrace.operators.readings import READING_KEY

CHANNELS = (sensors.TEMPERATURE, *sensors.VIBRATION_AXES)

_NUM_CHANNELS = len(CHANNELS)
_ZERO_TOLERANCE = 1e-6


def _subtract_products_sql(
    base_expr: str, left_prefix: str, right_prefix: str, n_terms: int
) -> str:
    return "({})".format(
        " - ".join(
            [
                base_expr,
                *[f"{left_prefix}{k} * {right_prefix}{k}" for k in range(n_terms)],
            ]
        )
    )


def _fit(features: DataFrame, ridge: float) -> DataFrame:
    """Compute each sensor's means ``m<i>`` and the Cholesky factor ``l<i><j>`` of its regularised covariance."""
    lower_triangle = [(i, j) for i in range(_NUM_CHANNELS) for j in range(i + 1)]
    model = features.groupBy("address").agg(
        F.count("*").alias("trained_on"),
        *[F.avg(f"x{i}").alias(f"m{i}") for i in range(_NUM_CHANNELS)],
        *[F.covar_pop(f"x{i}", f"x{j}").alias(f"l{i}{j}") for i, j in lower_triangle],
    )
    for i, j in lower_triangle:
        residual = _subtract_products_sql(f"l{i}{j}", f"l{i}", f"l{j}", j)
        entry = (
            f"sqrt(greatest({residual}, 0) + double({ridge!r}))"
            if i == j
            else f"{residual} / l{j}{j}"
        )
        model = model.withColumn(f"l{i}{j}", F.expr(entry))
    return model


def compute_anomaly_scores(
    readings: DataFrame, min_readings: int = 20, ridge: float = 1e-4
) -> DataFrame:
    """Score readings that have all ``CHANNELS``. The score is null for sensors with fewer than ``min_readings``.

    ``ridge`` is added to every variance so that a constant channel does not make the covariance matrix singular.
    """
    feature_cols = [
        sensors.channel(F.col("payload"), channel).alias(f"x{i}")
        for i, channel in enumerate(CHANNELS)
    ]
    features = materialize(readings.select(*READING_KEY, *feature_cols).dropna())
    scored = LookupTable(_fit(features, ridge), ["address"]).join_to(features)
    # Whiten the deviations by forward substitution, which decorrelates the channels.
    for i in range(_NUM_CHANNELS):
        scored = scored.withColumn(
            f"z{i}",
            F.expr(
                f"{_subtract_products_sql(f'x{i} - m{i}', f'l{i}', 'z', i)} / l{i}{i}"
            ),
        )
    distance = F.sqrt(F.expr(" + ".join(f"z{i} * z{i}" for i in range(_NUM_CHANNELS))))
    score = F.when(
        F.col("trained_on") >= min_readings,
        F.when(distance < _ZERO_TOLERANCE, 0.0).otherwise(distance),
    )
    return scored.select(*READING_KEY, "trained_on", score.alias("score"))
