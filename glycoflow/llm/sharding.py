"""Sharding documents by vector bin packing.

Equal texts form a group that stays in one shard. Each group has a vector of
bytes, words and rows; shards fill toward the same total of each. Groups go, the
largest first, to the shard where the dot product of their vector with the
shard's residual capacity is highest. Small groups are packed in a fixed number
of bundles, so the driver places a bounded number of items at any corpus size. A
group that no shard can hold alone is divided among shards.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycoflow.llm.running import running_start
from glycoflow.session import materialize

SIZES = ["size", "words", "rows"]
# Groups that hold less than one part in this many of every total are bundled by hash.
BUNDLES = 8192
# Where a group of copies makes it impossible to balance all sizes, bytes come first.
WEIGHTS = np.array([32.0, 1.0, 1.0])


def place(items: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item; ``items`` has a row per item and a column per size."""
    share = items.sum(axis=0) / shards
    scaled = items / np.where(share > 0, share, 1)
    residual = np.ones((shards, items.shape[1]))
    shard = np.empty(len(items), np.int64)
    for i in np.argsort(-scaled.max(axis=1), kind="stable"):
        shard[i] = best = int(np.argmax(residual @ (WEIGHTS * scaled[i])))
        residual[best] -= scaled[i]
    return shard


def shard_documents(docs: DataFrame, shards: int = 16, bundles: int = BUNDLES) -> DataFrame:
    """Give every document a shard and a place in it.

    Returns ``doc_id, size`` (UTF-8 bytes plus one), ``words, text_crc32, shard,
    slot``; slots count from 0 without gaps, by ``doc_id``. A null text counts as
    empty and is in the group of empty texts. Repeated rows are placed each. An
    empty table gives no rows. Bytes, words and rows of the shards come near
    equal when no single document is larger than a shard's share.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = materialize(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("words"),
            F.lit(1).cast("long").alias("rows"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
            F.xxhash64(text).alias("group"),
        )
    )
    totals = rows.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in SIZES)).first()
    groups = rows.groupBy("group").agg(*(F.sum(c).alias(c) for c in SIZES))
    # At most len(SIZES) * bundles groups can pass this, whatever the size of the table.
    heavy = groups.where(" or ".join(f"{c} * {bundles} > {totals[c]}" for c in SIZES)).collect()
    parts = [(g["group"], max(1, math.ceil(max(g[c] * shards / totals[c] for c in SIZES if totals[c])) ** 2)) for g in heavy]
    table = spark.createDataFrame(parts, "group long, parts int")
    item = F.when(F.col("parts").isNull(), F.pmod(F.col("group"), F.lit(bundles)).cast("string")).otherwise(
        F.concat_ws("/", "group", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
    )
    rows = rows.join(F.broadcast(table), "group", "left").withColumn("item", item).drop("group", "parts")
    loads = rows.groupBy("item").agg(*(F.sum(c).alias(c) for c in SIZES)).orderBy("item").collect()
    sizes = np.array([[r[c] for c in SIZES] for r in loads], float).reshape(-1, len(SIZES))
    shard = place(sizes, shards)
    placed = spark.createDataFrame([(r["item"], int(s)) for r, s in zip(loads, shard)], "item string, shard int")
    rows = running_start(rows.join(F.broadcast(placed), "item").drop("item"), ["shard", "doc_id"], "rows", "slot")
    before = np.concatenate([[0], np.cumsum(np.bincount(shard, sizes[:, 2], shards))]).astype(int)
    first = F.element_at(F.array(*(F.lit(int(n)).cast("long") for n in before[:-1])), F.col("shard") + 1)
    return rows.withColumn("slot", F.col("slot") - first).drop("rows")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal the whole ``documents`` table to 16 shards of near equal bytes, words and rows."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return shard_documents(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "words"
    )
