"""Row-order operators that stay distributed when one series is very long.

A window partitioned only by the series key sorts a whole series in one task.
High-rate wrist signals can hold tens of millions of rows per subject, so these
helpers cut each series into blocks of the ordering column, work inside blocks,
and carry what crosses a block boundary through a small per-block table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(
    df: DataFrame,
    key: Sequence[str],
    order_col: str,
    block_width: int,
    pos_col: str = "pos",
    start: int = 1,
    tie_cols: Sequence[str] = (),
    size_col: str | None = None,
    drop_repeats: bool = False,
) -> DataFrame:
    """Add ``pos_col``: the row number per ``key`` in ``order_col`` order, from ``start``.

    ``order_col`` must be numeric. Rows are grouped into blocks of ``block_width``
    units of it and numbered inside their block; block offsets come from the
    per-block counts and a prefix sum over the (small) block table. The rows are
    shuffled once, by ``(key, block)``; rows without a key or order are left out. With ``drop_repeats`` rows repeating the
    previous row's ``order_col`` are dropped first (for tables whose repeated
    keys are exact copies). With ``size_col`` the row count of the key is added.
    """
    key = list(key)
    blk = "_nr_blk"
    d = df.withColumn(blk, F.floor(F.col(order_col) / F.lit(block_width)))
    for c in (*key, blk):
        d = d.where(F.col(c).isNotNull())
    inside = Window.partitionBy(*key, blk).orderBy(order_col, *tie_cols)
    if drop_repeats:
        prev = F.lag(order_col).over(inside)
        d = d.withColumn("_nr_prev", prev).where(
            F.col("_nr_prev").isNull() | (F.col("_nr_prev") != F.col(order_col))
        ).drop("_nr_prev")
    d = d.withColumn("_nr_rn", F.row_number().over(inside))
    # The largest row, not only its number: with the same columns as the join below, both read one shuffle.
    last = F.max(F.struct("_nr_rn", *[c for c in df.columns if c not in key]))
    counts = d.groupBy(*key, blk).agg(last["_nr_rn"].alias("_nr_cnt"))
    before = Window.partitionBy(*key).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    sizes = [F.sum("_nr_cnt").over(Window.partitionBy(*key)).alias(size_col)] if size_col else []
    offsets = counts.select(
        *key, blk, F.coalesce(F.sum("_nr_cnt").over(before), F.lit(0)).alias("_nr_off"), *sizes
    )
    d = d.join(offsets, [*key, blk], "inner")
    return d.withColumn(pos_col, (F.col("_nr_off") + F.col("_nr_rn") - 1 + start).cast("long")).drop(
        blk, "_nr_rn", "_nr_off"
    )


def nearest_non_null(
    df: DataFrame,
    key: Sequence[str],
    pos_col: str,
    value_col: str,
    block_width: int,
    prefix: str = "_nn",
) -> DataFrame:
    """Add the position and value of the nearest non-null ``value_col`` before and after each row.

    The current row counts as its own neighbour when it is not null. Adds
    ``{prefix}_prev_pos``, ``{prefix}_prev_val``, ``{prefix}_next_pos`` and
    ``{prefix}_next_val``. Neighbours inside the row's block come from windows
    over the block; the ones beyond it come from a per-block summary carried
    across blocks, so the input is read once and no task holds a whole series.
    """
    key = list(key)
    blk = f"{prefix}_blk"
    d = df.withColumn(blk, F.floor(F.col(pos_col) / F.lit(block_width)))
    present_pos = F.when(F.col(value_col).isNotNull(), F.col(pos_col))
    present_val = F.when(F.col(value_col).isNotNull(), F.struct(F.col(pos_col).alias("p"), F.col(value_col).alias("v")))
    w_before = Window.partitionBy(*key, blk).orderBy(pos_col).rowsBetween(Window.unboundedPreceding, 0)
    # "Next" lookups run as a growing frame in reverse order: a frame that ends at
    # the partition's end would be re-aggregated for every row.
    w_after = Window.partitionBy(*key, blk).orderBy(F.col(pos_col).desc()).rowsBetween(Window.unboundedPreceding, 0)
    w_block = Window.partitionBy(*key, blk)
    d = (
        d.withColumn(f"{prefix}_pp", F.last(present_pos, ignorenulls=True).over(w_before))
        .withColumn(f"{prefix}_pv", F.last(F.col(value_col), ignorenulls=True).over(w_before))
        .withColumn(f"{prefix}_np", F.last(present_pos, ignorenulls=True).over(w_after))
        .withColumn(f"{prefix}_nv", F.last(F.col(value_col), ignorenulls=True).over(w_after))
        .withColumn(f"{prefix}_bl", F.max(present_val).over(w_block))
        .withColumn(f"{prefix}_bf", F.min(present_val).over(w_block))
    )
    summary = d.groupBy(*key, blk).agg(
        F.first(f"{prefix}_bl").alias("_last"), F.first(f"{prefix}_bf").alias("_first")
    )
    prev_blocks = Window.partitionBy(*key).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    next_blocks = Window.partitionBy(*key).orderBy(F.col(blk).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *key,
        blk,
        F.last("_last", ignorenulls=True).over(prev_blocks).alias("_cp"),
        F.last("_first", ignorenulls=True).over(next_blocks).alias("_cn"),
    )
    d = d.join(carry, [*key, blk], "left")
    use_prev_carry = F.col(f"{prefix}_pp").isNull()
    use_next_carry = F.col(f"{prefix}_np").isNull()
    return d.select(
        *[c for c in df.columns],
        F.when(use_prev_carry, F.col("_cp.p")).otherwise(F.col(f"{prefix}_pp")).alias(f"{prefix}_prev_pos"),
        F.when(use_prev_carry, F.col("_cp.v")).otherwise(F.col(f"{prefix}_pv")).alias(f"{prefix}_prev_val"),
        F.when(use_next_carry, F.col("_cn.p")).otherwise(F.col(f"{prefix}_np")).alias(f"{prefix}_next_pos"),
        F.when(use_next_carry, F.col("_cn.v")).otherwise(F.col(f"{prefix}_nv")).alias(f"{prefix}_next_val"),
    )


def linear_fill(
    df: DataFrame, key: Sequence[str], pos_col: str, value_col: str, block_width: int, out_col: str | None = None
) -> DataFrame:
    """Fill nulls linearly by position between the nearest non-null neighbours.

    Leading nulls stay null; trailing nulls take the last value.
    """
    out_col = out_col or value_col
    d = nearest_non_null(df, key, pos_col, value_col, block_width, prefix="_lf")
    pp, pv, np_, nv = (F.col(f"_lf_{s}") for s in ("prev_pos", "prev_val", "next_pos", "next_val"))
    pos = F.col(pos_col)
    filled = (
        F.when(F.col(value_col).isNotNull(), F.col(value_col))
        .when(pp.isNull(), F.lit(None).cast("double"))
        .when(np_.isNull(), pv)
        .otherwise(pv + (nv - pv) * F.try_divide(pos - pp, np_ - pp))
    )
    cols = [c for c in df.columns if c != out_col]
    return d.select(*cols, filled.alias(out_col)).select(*df.columns if out_col in df.columns else [*df.columns, out_col])


def gaps(df: DataFrame, key: Sequence[str], t_col: str, block_width: int, min_gap: int) -> DataFrame:
    """Gaps longer than ``min_gap`` between consecutive times of each key.

    ``t_col`` is numeric (e.g. epoch microseconds). Each row is compared with the
    previous row of its block; the first row of a block with the last row of the
    nearest earlier non-empty block, found through the small per-block table.
    Returns ``key..., gap_start, gap_end`` (the times on both sides of the gap).
    """
    key = list(key)
    blk = "_g_blk"
    d = df.select(*key, t_col).where(F.col(t_col).isNotNull()).withColumn(blk, F.floor(F.col(t_col) / F.lit(block_width)))
    inside = Window.partitionBy(*key, blk).orderBy(t_col)
    d = d.withColumn("_prev", F.lag(t_col).over(inside))
    ends = d.groupBy(*key, blk).agg(F.max(t_col).alias("_last"))
    before = Window.partitionBy(*key).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.select(*key, blk, F.max("_last").over(before).alias("_carry"))
    d = d.join(carry, [*key, blk], "left").withColumn("_prev", F.coalesce(F.col("_prev"), F.col("_carry")))
    return d.where(F.col(t_col) - F.col("_prev") > min_gap).select(
        *key, F.col("_prev").alias("gap_start"), F.col(t_col).alias("gap_end")
    )
