"""Running totals over all rows of a large table in a given order.

Rows are range-partitioned and sorted; each partition numbers its own rows as it
streams them out, and a table with one row per partition shifts them. No task
holds more than its own range, and no window runs over the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glycoflow.session import materialize

PART, IN_PART = "part", "start_in_part"


class PartCounter:
    """Gives rows of one task the total of the rows before them."""

    def __init__(self) -> None:
        self.part = TaskContext.get().partitionId()
        self.total = 0

    def starts(self, sizes):
        """Totals before each of the next rows, whose own values are ``sizes`` (a NumPy array)."""
        ends = sizes.cumsum() + self.total
        self.total = int(ends[-1]) if len(ends) else self.total
        return ends - sizes


def part_bases(stored: DataFrame, size: str | Column) -> DataFrame:
    """Per partition of a stored ordered table: the total of all partitions before it."""
    totals = stored.groupBy(PART).agg(F.max(F.col(IN_PART) + (F.col(size) if isinstance(size, str) else size)).alias("_total"))
    before = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    return totals.select(PART, F.coalesce(F.sum("_total").over(before), F.lit(0)).cast("long").alias("_base"))


def global_start(stored: DataFrame, size: str, name: str = "start") -> DataFrame:
    """Turn totals inside partitions into totals over the whole table, as column ``name``."""
    joined = stored.join(part_bases(stored, size), PART)
    return joined.withColumn(name, F.col("_base") + F.col(IN_PART)).drop(PART, IN_PART, "_base")


def running_start(df: DataFrame, order: Sequence[str], size: str, name: str = "start") -> DataFrame:
    """Add ``name``: the sum of ``size`` over all rows before, in the order of the columns ``order``.

    Rows that tie in every order column come in any order, fixed by the one
    written copy that this function reads back.
    """
    from glycoflow.llm.arrow import add_columns

    def setup():
        import pyarrow as pa

        counter = PartCounter()

        def number(batch):
            starts = counter.starts(batch.column(size).to_numpy(zero_copy_only=False))
            return pa.array([counter.part] * len(starts), pa.int32()), pa.array(starts, pa.int64())

        return number

    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = materialize(add_columns(ordered, setup, f"{PART} int, {IN_PART} long", text=None))
    return global_start(stored, size, name)
