"""ML jobs on sensor data: baselines, operating modes, anomaly scores, machine states and battery life."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.execution import materialize, repartition_small_input
from millrace.functions.sensors import level, site
from millrace.models.anomalies import compute_anomaly_scores
from millrace.models.baselines import SigmaClipping
from millrace.models.batteries import forecast, get_battery_readings
from millrace.models.modes import assign_operating_modes
from millrace.models.states import StateClassifier
from millrace.operators.machines import with_machine_state
from millrace.operators.readings import READING_KEY, levels, readings
from millrace.routes import CONTROLLER_TOPIC
from millrace.sources.tables import read_datalists, read_messages, read_table

TRAINING_END = datetime(2024, 3, 1, tzinfo=UTC)


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's baseline vibration level and upper limit using iterative sigma clipping."""
    return SigmaClipping().baselines(levels(read_datalists(spark, data_dir)))


def operating_mode_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster readings into four operating modes, fitted on vibration data from all sensors."""
    return assign_operating_modes(readings(read_datalists(spark, data_dir), "payload"))


def device_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a joint temperature and vibration anomaly score for each reading, relative to its own sensor."""
    return compute_anomaly_scores(readings(read_datalists(spark, data_dir), "payload"))


def machine_state_classifier(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train a machine state classifier on readings before ``training_end`` and predict states for the rest."""
    readings_df = readings(
        read_datalists(spark, data_dir), "payload", site=site(F.col("tag"))
    )
    valid_df = readings_df.filter(level(F.col("payload")).isNotNull())
    labelled_df = materialize(
        with_machine_state(valid_df, read_messages(spark, data_dir, CONTROLLER_TOPIC))
    )
    is_training = F.col("reading_time") < training_end
    predictions_df = StateClassifier.fit(labelled_df.filter(is_training)).predict(
        labelled_df.filter(~is_training)
    )
    return predictions_df.select(
        *READING_KEY, F.col("state").alias("actual_state"), "predicted_state"
    )


def battery_life_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's battery drain rate and remaining days of life from its stored history."""
    return forecast(
        get_battery_readings(
            repartition_small_input(read_table(spark, data_dir, "ble_store"))
        )
    )
