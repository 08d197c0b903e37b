"""Evaluation of scored binary classifiers: ROC, AUC, Youden cutoff and confusion counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


SCORE_BLOCKS = 1 << 16


def roc_counts(scored: DataFrame, group: str = "model", blocks: int = SCORE_BLOCKS) -> DataFrame:
    """Per group and distinct score: positives and negatives at the score and at or above it.

    Running sums in descending score order come from per-block totals and a
    prefix sum over the block table, so no group is sorted by a single task.
    Adds ``_pos``, ``_neg`` (at the score), ``tp``, ``fp`` (at or above it) and
    the group totals ``_P`` and ``_N``.
    """
    counts = scored.groupBy(group, F.col("p").alias("threshold")).agg(
        F.count_if(F.col("y")).alias("_pos"), F.count_if(~F.col("y")).alias("_neg")
    )
    # Ascending blocks of -score are descending scores.
    counts = counts.withColumn("_blk", F.floor(-F.col("threshold") * blocks))
    inside = Window.partitionBy(group, "_blk").orderBy(F.col("threshold").desc()).rowsBetween(Window.unboundedPreceding, 0)
    d = counts.withColumn("_cp", F.sum("_pos").over(inside)).withColumn("_cn", F.sum("_neg").over(inside))
    totals = counts.groupBy(group, "_blk").agg(F.sum("_pos").alias("_bp"), F.sum("_neg").alias("_bn"))
    before = Window.partitionBy(group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(group)
    offsets = totals.select(
        group,
        "_blk",
        F.coalesce(F.sum("_bp").over(before), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_on"),
        F.sum("_bp").over(whole).alias("_P"),
        F.sum("_bn").over(whole).alias("_N"),
    )
    d = d.join(offsets, [group, "_blk"], "inner")
    return d.select(
        group, "threshold", "_pos", "_neg",
        (F.col("_op") + F.col("_cp")).cast("long").alias("tp"),
        (F.col("_on") + F.col("_cn")).cast("long").alias("fp"),
        "_P", "_N",
    )


def roc_points(scored: DataFrame, group: str = "model") -> DataFrame:
    """One row per group and distinct score: ``tp``, ``fp``, ``tpr`` and ``fpr`` at ``p >= threshold``.

    ``scored`` has ``group``, ``p`` (score) and ``y`` (boolean label). Every
    distinct score is kept; no extra (0, 0) point is added.
    """
    d = roc_counts(scored, group)
    return d.select(
        group, "threshold", "tp", "fp",
        F.try_divide(F.col("tp").cast("double"), F.col("_P")).alias("tpr"),
        F.try_divide(F.col("fp").cast("double"), F.col("_N")).alias("fpr"),
    )


def youden(roc: DataFrame, group: str = "model") -> DataFrame:
    """Per group, the threshold with the largest ``tpr - fpr``; ties go to the highest threshold."""
    d = roc.where(F.col("tpr").isNotNull() & F.col("fpr").isNotNull()).withColumn("j", F.col("tpr") - F.col("fpr"))
    best = d.groupBy(group).agg(F.max(F.struct("j", "threshold", "tpr", "fpr")).alias("_b"))
    return best.select(group, "_b.threshold", "_b.j", "_b.tpr", "_b.fpr")


def auc(scored: DataFrame, group: str = "model") -> DataFrame:
    """Area under the ROC curve with (0, 0) and (1, 1) added, by the trapezoid rule; null when a class is absent.

    With every distinct score as a point, the trapezoid area equals the
    Mann-Whitney form: for each score, its negatives times the positives
    scored strictly higher, plus half of its positives (ties), over P * N. That
    is one aggregation, with no ordering across rows.
    """
    d = roc_counts(scored, group)
    area = F.sum(F.col("_neg") * (F.col("tp") - F.col("_pos")) + 0.5 * F.col("_neg") * F.col("_pos"))
    a = d.groupBy(group).agg(area.alias("_a"), F.first("_P").alias("_P"), F.first("_N").alias("_N"))
    ok = (F.col("_P") > 0) & (F.col("_N") > 0)
    return a.select(group, F.when(ok, F.col("_a") / (F.col("_P") * F.col("_N"))).alias("auc"))


def confusion(scored: DataFrame, group: str = "model", cutoff: str = "cutoff") -> DataFrame:
    """Confusion counts at ``p >= cutoff``; sensitivity and specificity rounded to 4 places."""
    pred = F.col("p") >= F.col(cutoff)
    y = F.col("y")
    d = scored.groupBy(group).agg(
        F.first(cutoff).alias(cutoff),
        F.count(F.lit(1)).alias("n"),
        F.count_if(~pred & ~y).alias("tn"),
        F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & y).alias("fn"),
        F.count_if(pred & y).alias("tp"),
    )
    return d.withColumn(
        "sensitivity", F.round(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn")), 4)
    ).withColumn("specificity", F.round(F.try_divide(F.col("tn").cast("double"), F.col("tn") + F.col("fp")), 4))
