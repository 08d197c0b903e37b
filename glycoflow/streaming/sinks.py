"""Idempotent tables for ``foreachBatch`` and for repeated loads.

Without a transactional table format, a batch that is run again after a failure
must leave exactly the same files. Both tables therefore write a batch's rows into
partitions named by their date and the batch's number, replace only those, and
never change what other batches wrote. A batch costs its own size, not the table's.

* ``MergedTable`` takes every row and settles rows with the same key when it is
  read. ``compact`` writes the settled rows to a new folder from time to time.
* ``AppendNewKeysTable`` keeps only keys that earlier batches did not bring, which
  it looks up in the dates the batch touches. Readers need not settle anything.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The batch number of compacted rows: before all batches.
COMPACTED = -1


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


class BatchTable:
    """Rows with a time ``ts``, stored by ``date`` and batch number ``b``."""

    def __init__(self, path: str, schema: str):
        self.path = path
        self.schema = schema

    def stored(self, spark: SparkSession, dates: Iterable | None = None) -> DataFrame:
        """All rows written so far; with ``dates``, only the folders of those dates are listed and read."""
        columns = f"{self.schema}, date date, b long"
        folders = [self.path] if dates is None else [f"{self.path}/date={d}" for d in dates]
        folders = [f for f in folders if _exists(spark, f)]
        if not folders:
            return spark.createDataFrame([], columns)
        return spark.read.schema(columns).option("basePath", self.path).parquet(*folders)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        dated = rows.withColumns({"date": F.to_date("ts"), "b": F.lit(batch_id).cast("long")})
        (
            dated.hint("rebalance", "date")  # few files per date, and a large date is split over several tasks
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("date", "b")
            .parquet(self.path)
        )


class MergedTable(BatchTable):
    """A table whose rows are settled on read by ``settle``, which gets the batch number as ``b``.

    ``settle`` returns the table's columns and must give the same rows when it is
    applied to its own output together with later batches.
    """

    def __init__(self, path: str, schema: str, settle: Callable[[DataFrame], DataFrame]):
        super().__init__(path, schema)
        self.settle = settle

    def current(self, spark: SparkSession) -> DataFrame:
        return self.settle(self.stored(spark))

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        self.write(batch, batch_id)

    def compact(self, spark: SparkSession, path: str) -> MergedTable:
        """Write the settled rows to a new folder; later batches go on there under their next numbers."""
        fresh = MergedTable(path, self.schema, self.settle)
        fresh.write(self.current(spark), COMPACTED)
        return fresh


def newest_version(key: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Settle rows by keeping each key's row of the latest batch, unless that row says the key is ``gone``."""

    def settle(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in (*key, "date", "b")]
        newest = rows.groupBy(*key).agg(F.max_by(F.struct(*values), "b").alias("v"))
        return newest.select(*key, "v.*").where("not gone")

    return settle


class AppendNewKeysTable(BatchTable):
    """A table that holds each key once; ``key`` includes ``ts``."""

    def __init__(self, path: str, schema: str, key: Sequence[str]):
        super().__init__(path, schema)
        self.key = list(key)

    def current(self, spark: SparkSession) -> DataFrame:
        return self.stored(spark)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(self.key).persist()
        # One value per calendar day of the batch, however many rows or subjects it has.
        dates = [r[0] for r in rows.select(F.to_date("ts")).distinct().collect()]
        earlier = self.stored(batch.sparkSession, dates).where(F.col("b") != batch_id)
        self.write(rows.join(earlier.select(*self.key), self.key, "left_anti"), batch_id)
        rows.unpersist()
