"""Interval joins between events and time series.

Spark plans ``key = key AND t BETWEEN lo AND hi`` as an equi-join on the key with
a residual filter, so each subject compares every event with every sample. Here
each interval is exploded into the fixed-width time buckets it touches, each
point gets one bucket, the equi-join runs on ``(key, bucket)`` and the exact
bounds are applied afterwards. A point and an interval meet in exactly one
bucket, so no deduplication is needed, and one busy subject is spread over as
many join keys as it has buckets.

High-rate samples are first reduced to one row per subject and second
(``second_bins``). Interval bounds in this library are whole seconds (they come
from second-resolution clock strings), and for such bounds the bins give exact
counts, sums, minima and maxima:

* a right-closed interval ``(lo, hi]`` is the union of the bins ``lo+1 .. hi``,
  where bin ``s`` holds the samples in ``(s - 1, s]``;
* a closed interval ``[lo, hi]`` adds the samples exactly at ``lo``, kept
  separately in each bin as the ``*_at`` columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glycoflow.functions.time import MICROS_PER_SECOND, to_micros


def bucketed_range_join(
    intervals: DataFrame,
    points: DataFrame,
    key: Sequence[str],
    lo: str,
    hi: str,
    t: str,
    bucket: int,
    lo_closed: bool = True,
    hi_closed: bool = True,
) -> DataFrame:
    """Inner join of each interval ``[lo, hi]`` with the points of the same key inside it.

    ``lo``, ``hi`` and ``t`` are numeric columns in the same unit and ``bucket``
    is the bucket width in that unit. ``lo_closed``/``hi_closed`` choose open or
    closed ends. Intervals with a null bound match nothing. Apart from ``key``,
    the two sides must not share column names.
    """
    key = list(key)
    lo_b = F.floor(F.col(lo) / F.lit(bucket))
    hi_b = F.floor(F.col(hi) / F.lit(bucket))
    iv = intervals.where(F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(hi) >= F.col(lo)))
    iv = iv.withColumn("_bucket", F.explode(F.sequence(lo_b, hi_b)))
    pts = points.withColumn("_bucket", F.floor(F.col(t) / F.lit(bucket)))
    joined = iv.join(pts, [*key, "_bucket"], "inner")
    low_ok = F.col(t) >= F.col(lo) if lo_closed else F.col(t) > F.col(lo)
    high_ok = F.col(t) <= F.col(hi) if hi_closed else F.col(t) < F.col(hi)
    return joined.where(low_ok & high_ok).drop("_bucket")


def bin_second(ts: str | Column) -> tuple[Column, Column]:
    """Epoch microseconds, and the second ``sec`` whose bin ``(sec - 1, sec]`` holds that time."""
    us = to_micros(ts)
    rem = F.pmod(us, F.lit(MICROS_PER_SECOND))
    return us, ((us - rem) / F.lit(MICROS_PER_SECOND)).cast("long") + F.when(rem > 0, 1).otherwise(0)


def second_bins(samples: DataFrame, key: Sequence[str], ts: str, value: str, prefix: str = "", drop_repeats: bool = False) -> DataFrame:
    """Reduce samples to one row per key and second.

    Bin ``sec`` covers ``(sec - 1, sec]`` (in epoch seconds). Columns: ``sec``,
    ``n`` (non-null values), ``s`` (their sum), ``mn``, ``mx``, and ``n_at``,
    ``s_at`` for the samples exactly at ``sec``. Partial aggregation runs before
    the shuffle, so a 32 Hz signal moves about 32 times fewer rows. With
    ``drop_repeats`` rows of equal key, time and value count once; the samples are
    then shuffled, but only once for both steps.
    """
    key = list(key)
    us, sec = bin_second(ts)
    v = F.col(value)
    times = [F.col(ts).alias("_ts")] if drop_repeats else []
    d = samples.where(F.col(ts).isNotNull()).select(
        *key, sec.alias("sec"), (F.pmod(us, F.lit(MICROS_PER_SECOND)) == 0).alias("_at"), v.alias("_v"), *times
    )
    if drop_repeats:
        d = d.repartition(*key, "sec").distinct()
    at_v = F.when(F.col("_at"), F.col("_v"))
    return d.groupBy(*key, "sec").agg(
        F.count("_v").alias(f"{prefix}n"),
        F.sum("_v").alias(f"{prefix}s"),
        F.min("_v").alias(f"{prefix}mn"),
        F.max("_v").alias(f"{prefix}mx"),
        F.count(at_v).alias(f"{prefix}n_at"),
        F.sum(at_v).alias(f"{prefix}s_at"),
    )


def closed_window_means(
    windows: DataFrame,
    bins: DataFrame,
    key: Sequence[str],
    id_cols: Sequence[str],
    lo_sec: str,
    hi_sec: str,
    out: str,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Mean of the samples in each closed window ``[lo_sec, hi_sec]`` (whole epoch seconds).

    ``windows`` has ``key``, ``id_cols`` (which include the key), ``lo_sec`` and
    ``hi_sec``. Windows without samples are absent; left-join the result to keep them.
    """
    key = list(key)
    w = windows.select(*id_cols, F.col(lo_sec).alias("_lo"), F.col(hi_sec).alias("_hi"))
    b = bins.select(*key, "sec", "n", "s", "n_at", "s_at")
    j = bucketed_range_join(w, b, key, "_lo", "_hi", "sec", bucket_seconds)
    inner = F.col("sec") > F.col("_lo")
    n = F.sum(F.when(inner, F.col("n")).otherwise(F.col("n_at")))
    s = F.sum(F.when(inner, F.col("s")).otherwise(F.col("s_at")))
    return j.groupBy(*id_cols).agg(F.try_divide(s, n).alias(out)).where(F.col(out).isNotNull())


def right_closed_stats(
    intervals: DataFrame,
    bins: DataFrame,
    key: Sequence[str],
    id_cols: Sequence[str],
    lo_sec: str,
    hi_sec: str,
    bucket_seconds: int = 600,
) -> DataFrame:
    """Count, sum, min and max of the samples in each interval ``(lo_sec, hi_sec]``.

    Returns ``id_cols`` plus ``n``, ``s``, ``mn`` and ``mx`` for intervals that hold bins.
    """
    key = list(key)
    w = intervals.select(*id_cols, F.col(lo_sec).alias("_lo"), F.col(hi_sec).alias("_hi"))
    b = bins.select(*key, "sec", F.col("n").alias("_n"), F.col("s").alias("_s"), "mn", "mx")
    j = bucketed_range_join(w, b, key, "_lo", "_hi", "sec", bucket_seconds, lo_closed=False)
    return j.groupBy(*id_cols).agg(
        F.sum("_n").alias("n"), F.sum("_s").alias("s"), F.min("mn").alias("mn"), F.max("mx").alias("mx")
    )


def seconds_of(ts: str | Column) -> Column:
    """Whole epoch seconds of a second-resolution ``timestamp_ntz``."""
    return F.floor(to_micros(ts) / F.lit(MICROS_PER_SECOND)).cast("long")
