"""Predict a machine's state from sensor data alone, for periods when its controller is not reporting."""

from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.execution import materialize
from millrace.functions import sensors
from millrace.operators.machines import STATES

# Amplitudes are clamped to these bounds and quantised on a logarithmic scale.
_QUIETEST = 1e-3
_LOUDEST = 1e2
_GRADES_PER_DECADE = 12


def _quantise_amplitude(amplitude: Column) -> Column:
    clamped = F.least(F.greatest(amplitude, F.lit(_QUIETEST)), F.lit(_LOUDEST))
    return F.rint(F.log10(clamped) * _GRADES_PER_DECADE)


def _quantised_features() -> Column:
    """Return quantised max vibration, min vibration and max shock, which don't depend on how a sensor is mounted."""
    payload = F.col("payload")
    vibration = [sensors.channel(payload, index) for index in sensors.VIBRATION_AXES]
    shock = [sensors.channel(payload, index) for index in sensors.SHOCK_AXES]
    return F.array(
        _quantise_amplitude(F.greatest(*vibration)),
        _quantise_amplitude(F.least(*vibration)),
        _quantise_amplitude(F.greatest(*shock)),
    )


@dataclass(frozen=True)
class StateClassifier:
    """A decision tree over quantised amplitudes. ``tree`` is None if there was no training data."""

    tree: DecisionTreeClassificationModel | None

    @classmethod
    def fit(cls, labelled: DataFrame, max_depth: int = 4) -> "StateClassifier":
        """Train on rows with a ``payload`` and a ``state``.

        All rows are used, but are first aggregated into weights per feature bin and label to bound the training set.
        """
        label = (
            (F.array_position(F.lit(list(STATES)), F.col("state")) - 1)
            .cast("double")
            .alias("label")
        )
        bin_counts = materialize(
            labelled.filter("state IS NOT NULL")
            .groupBy(_quantised_features().alias("grades"), label)
            .count()
        )
        if bin_counts.isEmpty():
            return cls(None)
        estimator = DecisionTreeClassifier(
            weightCol="count", maxDepth=max_depth, maxBins=1024, seed=0
        )
        return cls(
            estimator.fit(
                bin_counts.withColumn("features", array_to_vector(F.col("grades")))
            )
        )

    def predict(self, readings: DataFrame) -> DataFrame:
        """Add ``predicted_state``, which depends on a reading's ``payload`` only."""
        if self.tree is None:
            return readings.withColumn("predicted_state", F.lit(None).cast("string"))
        predictions = self.tree.transform(
            readings.withColumn("features", array_to_vector(_quantised_features()))
        )
        state = F.lit(list(STATES))[F.col("prediction").cast("int")]
        return predictions.select(*readings.columns, state.alias("predicted_state"))
