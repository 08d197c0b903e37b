"""Lazy handle on the cleaned tables of one study.

Each property is a lazy DataFrame built from the raw tables; nothing runs until
an action. Jobs compose these instead of re-reading and re-cleaning inputs. With
``subjects`` (ids or a DataFrame) a study covers that cohort only.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycoflow.operators.events import meal_totals
from glycoflow.operators.filters import DEFAULT_CHUNK_ROWS, highpass_zero_phase, movement_bins, signal_bins
from glycoflow.operators.intervals import second_bins
from glycoflow.functions.units import magnitude
from glycoflow.sources.cgm import clean_glucose
from glycoflow.sources.demographics import subject_roster
from glycoflow.sources.food import clean_food_log
from glycoflow.sources.tables import Tables
from glycoflow.session import materialize
from glycoflow.sources.wrist import acc_counts, distinct_signal, hr_series, scaled_acc_rows, signal_rows


class Study:
    def __init__(self, spark: SparkSession, data_dir: str, chunk_rows: int = DEFAULT_CHUNK_ROWS, subjects=None):
        self.spark = spark
        self.data_dir = data_dir
        self.raw = Tables(spark, data_dir, subjects)
        self.chunk_rows = chunk_rows

    @cached_property
    def glucose(self) -> DataFrame:
        """Clean readings ``(subject_id, ts, glucose)``, null glucose included."""
        return clean_glucose(self.raw.cgm_export)

    @cached_property
    def readings(self) -> DataFrame:
        """Clean readings with a glucose value."""
        return self.glucose.where(F.col("glucose").isNotNull())

    @cached_property
    def items(self) -> DataFrame:
        return clean_food_log(self.raw.food_log, self.raw.gi_lookup, self.raw.subjects)

    @cached_property
    def meals(self) -> DataFrame:
        return meal_totals(self.items)

    @cached_property
    def meals_table(self) -> DataFrame:
        """The meal table written once to the checkpoint folder.

        Meal datasets read the meals in several branches (isolation, windows,
        each sensor); one small materialized table replaces re-deriving it from
        the diary in every branch.
        """
        return materialize(self.meals)

    @cached_property
    def roster(self) -> DataFrame:
        return subject_roster(self.raw.subjects)

    @cached_property
    def acc(self) -> DataFrame:
        return acc_counts(self.raw.wrist_acc)

    @cached_property
    def acc_scaled(self) -> DataFrame:
        """Scaled accelerometer rows before removing uploaded-twice copies."""
        return scaled_acc_rows(self.raw.wrist_acc)

    @cached_property
    def acc_filtered(self) -> DataFrame:
        # Copies of a time are dropped where the filter sorts its chunks.
        return highpass_zero_phase(self.acc_scaled, chunk_rows=self.chunk_rows, drop_repeats=True)

    @cached_property
    def activity(self) -> DataFrame:
        """Movement magnitude ``(subject_id, ts, acc)`` of the high-passed axes."""
        f = self.acc_filtered
        return f.select("subject_id", "ts", magnitude(F.col("x"), F.col("y"), F.col("z")).alias("acc"))

    @cached_property
    def hr(self) -> DataFrame:
        return hr_series(self.raw.wrist_hr)

    @cached_property
    def eda(self) -> DataFrame:
        return distinct_signal(self.raw.wrist_eda, "eda")

    @cached_property
    def temp(self) -> DataFrame:
        return distinct_signal(self.raw.wrist_temp, "temp")

    @cached_property
    def ibi(self) -> DataFrame:
        return distinct_signal(self.raw.wrist_ibi, "ibi")

    def sensor(self, name: str) -> DataFrame:
        """A wrist signal as ``(subject_id, ts, value)``: 'hr', 'eda', 'temp', 'ibi' or 'acc'."""
        if name == "hr":
            return self.hr.select("subject_id", "ts", F.col("hr").alias("value"))
        if name == "acc":
            return self.activity.select("subject_id", "ts", F.col("acc").alias("value"))
        return getattr(self, name)

    def sensor_bins(self, name: str) -> DataFrame:
        """A wrist signal reduced to one row per subject and second, as from ``second_bins``."""
        if name == "acc":
            return movement_bins(self.acc_scaled, chunk_rows=self.chunk_rows, drop_repeats=True)
        if name == "hr":
            return second_bins(self.sensor(name), ["subject_id"], "ts", "value")
        return signal_bins(signal_rows(getattr(self.raw, f"wrist_{name}"), name))
