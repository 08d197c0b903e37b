"""A stored table of isolated meals and their glucose response, kept up to date after late uploads.

Late rows touch few meals: a diary line those close to it, a reading those in the hours before it. Only
these are computed again, and only rows that differ are written, as a newer version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycoflow.functions.time import to_micros
from glycoflow.operators.events import HOUR_MICROS, isolated_meals, window_glucose_stats
from glycoflow.operators.intervals import bucketed_range_join
from glycoflow.plans.study import Study
from glycoflow.session import materialize
from glycoflow.streaming.sinks import MergedTable, newest_version

KEY = ["subject_id", "time_begin"]
VALUES = ["items", "start_glucose", "max_glucose"]


class MealResponses:
    """The stored table; ``hours`` is both the distance between isolated meals and the length of the response."""

    def __init__(self, path: str, hours: float = 2.0):
        self.hours, self.window = hours, int(round(hours * HOUR_MICROS))
        schema = "subject_id long, ts timestamp_ntz, items long, start_glucose double, max_glucose double, gone boolean"
        self.table = MergedTable(path, schema, newest_version(["subject_id", "ts"]))

    def current(self, spark: SparkSession) -> DataFrame:
        return self.table.current(spark).select("subject_id", F.col("ts").alias("time_begin"), *VALUES)

    def _computed(self, study: Study, wanted: DataFrame | None = None) -> DataFrame:
        """Isolated meals and their responses from the raw tables, all of them or only the ``wanted`` ones."""
        meals = study.meals
        if wanted is not None:
            meals = meals.join(wanted.select("subject_id").distinct(), "subject_id", "left_semi")
        isolated = isolated_meals(meals, self.hours).select(*KEY, "items")
        if wanted is not None:
            isolated = isolated.join(wanted, KEY, "left_semi")
        isolated = materialize(isolated)
        windows = isolated.withColumn("_lo", to_micros("time_begin")).withColumn("_hi", F.col("_lo") + self.window)
        stats = window_glucose_stats(windows, study.readings, "_lo", "_hi").withColumnRenamed("first_glucose", "start_glucose")
        return isolated.join(stats, KEY, "left").select(*KEY, *VALUES)

    def _write(self, rows: DataFrame, version: int) -> None:
        self.table.merge(rows.withColumnRenamed("time_begin", "ts"), version)

    def create(self, study: Study) -> None:
        """Fill the empty table."""
        self._write(self._computed(study).withColumn("gone", F.lit(False)), 0)

    def refresh(self, study: Study, late_readings: DataFrame, late_meals: DataFrame, version: int) -> DataFrame:
        """Apply late rows, which the study's tables hold by now, and return the rows written, with ``gone`` for deleted ones.

        ``late_readings`` has ``subject_id, ts``, ``late_meals`` has ``subject_id, time_begin``. ``version`` must
        rise from call to call. Applying rows again writes nothing.
        """
        stored = materialize(self.current(study.spark))
        fed = late_meals.select("subject_id", to_micros("time_begin").alias("t")).select("subject_id", (F.col("t") - self.window).alias("lo"), (F.col("t") + self.window).alias("hi"))
        read = late_readings.select("subject_id", to_micros("ts").alias("hi")).select("subject_id", (F.col("hi") - self.window).alias("lo"), "hi")
        known = study.meals.select(*KEY).union(stored.select(*KEY)).distinct().withColumn("t", to_micros("time_begin"))
        touched = materialize(bucketed_range_join(fed.union(read).distinct(), known, ["subject_id"], "lo", "hi", "t", HOUR_MICROS).select(*KEY).distinct())
        old = stored.join(touched, KEY, "left_semi").select(*KEY, F.struct(*VALUES).alias("old"))
        new = self._computed(study, touched).select(*KEY, F.struct(*VALUES).alias("new"))
        changed = old.join(new, KEY, "full").where(~F.col("old").eqNullSafe(F.col("new")))
        changed = materialize(changed.select(*KEY, "new.*", F.col("new").isNull().alias("gone")))
        if not changed.isEmpty():
            self._write(changed, version)
        return changed


def response_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every meal of two states of the table with its later values, and ``change``: new, removed, changed or same."""
    both = before.select(*KEY, F.struct(*VALUES).alias("old")).join(after.select(*KEY, F.struct(*VALUES).alias("new")), KEY, "full")
    change = F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "removed").when(F.col("old") != F.col("new"), "changed").otherwise("same")
    return both.select(*KEY, "new.*", change.alias("change"))
