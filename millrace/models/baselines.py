"""Estimate each sensor's baseline vibration level with sigma clipping."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.execution import materialize
from millrace.operators.hot_keys import LookupTable
from millrace.operators.series import TOLERANCE

_RESULT_COLUMNS = ["address", "samples", "kept", "rounds", "mean", "deviation"]


def _moments(values: Column) -> Column:
    """Return the array as ``kept`` with its ``mean`` and population standard ``deviation`` (Welford's algorithm)."""

    def update(acc: Column, value: Column) -> Column:
        count = acc["count"] + 1
        delta = value - acc["mean"]
        sum_sq = acc["squares"] + delta * delta * acc["count"] / count
        return F.struct(
            count.alias("count"),
            (acc["mean"] + delta / count).alias("mean"),
            sum_sq.alias("squares"),
        )

    def finish(acc: Column) -> Column:
        stddev = F.sqrt(F.try_divide(acc["squares"], acc["count"]))
        return F.struct(
            values.alias("kept"), acc["mean"].alias("mean"), stddev.alias("deviation")
        )

    return F.aggregate(
        values,
        F.expr("named_struct('count', 0D, 'mean', 0D, 'squares', 0D)"),
        update,
        finish,
    )


@dataclass(frozen=True)
class SigmaClipping:
    """Iteratively drops levels over ``deviations`` standard deviations from the mean, for at most ``max_rounds``.

    Sensors with up to ``array_limit`` levels are clipped in an array column after a single shuffle. Sensors with
    more levels stay distributed and need one aggregation per round.
    """

    deviations: float = 3
    max_rounds: int = 10
    array_limit: int = 200_000

    def baselines(self, levels: DataFrame) -> DataFrame:
        """Return each sensor's inlier count (``kept``), inlier mean (``baseline``) and ``upper_limit``."""
        levels = materialize(levels)
        sample_counts = levels.groupBy("address").agg(F.count("*").alias("samples"))
        hot_sensors = LookupTable(
            sample_counts.filter(F.col("samples") > self.array_limit), ["address"]
        )
        if hot_sensors.is_empty:
            clipped = self._clip_in_arrays(levels)
        else:
            unskewed = hot_sensors.join_to(levels, "left_anti")
            skewed = materialize(hot_sensors.join_to(levels, "left_semi"))
            clipped = self._clip_in_arrays(unskewed).unionByName(
                self._clip_in_passes(skewed, hot_sensors.facts)
            )
        upper_limit = F.col("mean") + self.deviations * F.col("deviation")
        return clipped.select(
            *_RESULT_COLUMNS[:4],
            F.col("mean").alias("baseline"),
            upper_limit.alias("upper_limit"),
        )

    def _reach(self, stddev: Column) -> Column:
        return self.deviations * stddev + TOLERANCE

    def _clip_in_arrays(self, levels: DataFrame) -> DataFrame:
        def clip(state: Column, round_no: Column) -> Column:
            def is_inlier(level: Column) -> Column:
                return F.abs(level - state["mean"]) <= self._reach(state["deviation"])

            has_converged = is_inlier(F.array_min(state["kept"])) & is_inlier(
                F.array_max(state["kept"])
            )
            clipped = _moments(F.filter(state["kept"], is_inlier))
            return F.when(has_converged, state).otherwise(
                _with_rounds(clipped, round_no)
            )

        round_numbers = F.slice(
            F.sequence(F.lit(0), F.lit(self.max_rounds)), 2, self.max_rounds
        )
        final_state = F.aggregate(
            round_numbers, _with_rounds(_moments(F.col("levels")), F.lit(0)), clip
        )
        sensors = levels.groupBy("address").agg(
            F.count("*").alias("samples"), F.collect_list("level").alias("levels")
        )
        clipped = sensors.select("address", "samples", F.inline(F.array(final_state)))
        return clipped.withColumn("kept", F.size("kept").cast("long")).select(
            _RESULT_COLUMNS
        )

    def _clip_in_passes(self, levels: DataFrame, sample_counts: DataFrame) -> DataFrame:
        initial_state = {
            "kept": F.col("samples"),
            "rounds": F.lit(0),
            "low": F.lit(float("-inf")),
            "high": F.lit(float("inf")),
        }
        state = LookupTable(sample_counts.withColumns(initial_state), ["address"])
        mean = F.avg("level")
        threshold = self._reach(F.stddev_pop("level"))
        for round_no in range(self.max_rounds + 1):
            inliers = state.join_to(levels).filter("level BETWEEN low AND high")
            stats = inliers.groupBy("address", "samples").agg(
                F.count("*").alias("kept"),
                F.expr("first(rounds) + int(count(*) < first(kept))").alias("rounds"),
                mean.alias("mean"),
                F.stddev_pop("level").alias("deviation"),
                F.greatest(F.first("low"), mean - threshold).alias("low"),
                F.least(F.first("high"), mean + threshold).alias("high"),
            )
            state = LookupTable(stats, ["address"])
            if state.facts.filter(F.col("rounds") == round_no).isEmpty():
                break
        return state.facts.select(_RESULT_COLUMNS)


def _with_rounds(moments: Column, rounds: Column) -> Column:
    """Add ``rounds`` inside a lambda so the struct is evaluated once; a direct ``withField`` evaluates it per field."""
    return F.transform(
        F.array(moments), lambda state: state.withField("rounds", rounds)
    )[0]
