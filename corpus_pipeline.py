"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's documents. All stages but
the last return the columns of ``documents``. A stage drops what it objects to and
leaves other documents as they are:

1. languages    documents without a recognisable language go
2. shared_lines lines that at least 10 documents hold stay in the first of them only
3. near_copies  of each group of near-duplicates one row stays, that with the lowest id;
                rows without an id come last
4. leaks        documents that hold benchmark passages go
5. packing      what is left becomes sequences of 2048 tokens
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycoflow.llm.decontamination import drop_contaminated
from glycoflow.llm.language_id import UNKNOWN, fit, held_out, identify
from glycoflow.llm.line_dedup import drop_shared_lines
from glycoflow.llm.packing import packing_digest
from glycoflow.llm.simhash import near_duplicates
from glycoflow.session import materialize


def carried(docs: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns, and all others inside one column, so that no name of theirs can clash."""
    return docs.select(*used, F.struct(*[c for c in docs.columns if c not in used]).alias("document"))


def unfolded(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` from rows made by ``carried``; those in use may have changed."""
    return docs.select(*[F.col(c) if c in docs.columns and c not in docs.schema["document"].dataType.names else F.col("document").getField(c).alias(c) for c in columns])


def languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose text has a language; the declared one is not changed.

    Without a labelled document to learn from, every text with a letter stays.
    """
    model = fit(docs.where(~held_out()))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify(carried(docs, "text"), model)
    return unfolded(found.where(F.col("lang_pred") != UNKNOWN), docs.columns)


def shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take boilerplate lines out of all texts but the first and count their characters anew.

    A text with many copies consists of shared lines only, so they have to stay in one of them.
    """
    left = drop_shared_lines(carried(docs, "doc_id", "text", "n_chars"), keep_first=True, keep_repeats=True)
    return unfolded(left.withColumn("n_chars", F.length("text").cast("long")), docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group.

    Rows are told apart by a written number, since ids can be missing or repeated.
    """
    numbered = materialize(docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("_row")))
    groups = near_duplicates(numbered.select(F.col("_row").alias("doc_id"), F.col("document.doc_id").alias("_id"), "document.text"))
    first = F.min(F.struct(F.col("_id").isNull(), "_id", F.col("doc_id").alias("_row")))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first._row")
    return numbered.join(kept, "_row", "left_semi").select("document.*")


def leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the documents along the curve and cut them into sequences."""
    return packing_digest(docs)


STAGES = [
    ("languages", languages),
    ("shared_lines", shared_lines),
    ("near_copies", near_copies),
    ("leaks", leaks),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
