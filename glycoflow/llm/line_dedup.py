"""Removing lines that many documents share.

Two Bloom filters, for hashes of lines seen once and seen again, find the suspects.
Lines that the second filter does not know are unique and never shuffle. Suspects
are confirmed by their exact text, which also settles their first occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycoflow.llm.arrow import add_columns, sliced
from glycoflow.llm.bloom import HASHES, hash_batch, maybe_repeated, repeat_filter
from glycoflow.session import materialize


def line_key(line: bytes) -> bytes:
    """What makes two lines equal: ASCII white space at both ends and the case of A-Z do not count."""
    return line.strip().lower()


def document_keys(text: str | None) -> set[bytes]:
    """The distinct keys of a document's lines, without the empty one."""
    return {k for k in map(line_key, (text or "").encode().split(b"\n")) if k}


def line_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch, each distinct line's hash and whether several documents of the batch hold it."""
    for batch in sliced(batches, "text"):
        found = [xxhash.xxh3_64_intdigest(k) for text in batch.column("text").to_pylist() for k in document_keys(text)]
        yield hash_batch(np.array(found, np.uint64))


def suspects(docs: DataFrame) -> DataFrame:
    """``doc_id, key`` of every distinct line per document that another document may hold too."""
    shared = docs.sparkSession.sparkContext.broadcast(repeat_filter(docs.select("text").mapInArrow(line_hashes, HASHES)))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in sliced(batches, "text"):
            keys, owner = [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                own = document_keys(text)
                keys += own
                owner += [i] * len(own)
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))
            hit = np.flatnonzero(maybe_repeated(bits, hashes))
            ids = batch.column("doc_id").take(pa.array(np.array(owner, np.int64)[hit]))
            yield pa.RecordBatch.from_arrays([ids, pa.array([keys[i].decode() for i in hit], pa.string())], names=["doc_id", "key"])

    return docs.select("doc_id", "text").mapInArrow(pick, "doc_id long, key string")


def drop_shared_lines(docs: DataFrame, min_documents: int = 10, keep_first: bool = False, keep_repeats: bool = False) -> DataFrame:
    """Take lines found in at least ``min_documents`` documents (2 or more) out of all texts.

    With ``keep_first`` the first such line of the document with the lowest
    ``doc_id`` stays, and with ``keep_repeats`` that document keeps the line wherever
    it has it. The rest of each text is joined again by newlines; ``n_lines`` counts
    its lines before, ``n_dropped`` those taken away. A null text has one
    empty line and stays null; empty lines always stay. Each row counts as a
    document, but rows without a ``doc_id`` or sharing one lose the same lines.
    """
    seen = materialize(suspects(docs))
    shared = seen.groupBy("key").agg(F.count("*").alias("documents"), F.min("doc_id").alias("first_id"))
    # Written first, so that the join can split a line that very many documents hold over several tasks.
    shared = materialize(shared.where(F.col("documents") >= min_documents))
    once = F.col("doc_id").eqNullSafe(F.col("first_id")) if keep_first else F.lit(False)
    drops = seen.join(shared, "key").groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set(F.struct("key", once.alias("once"))).alias("_drops"))

    def setup():
        def cut(batch: pa.RecordBatch) -> list[pa.Array]:
            texts, lines, dropped = [], [], []
            for text, drop in zip(batch.column("text").to_pylist(), batch.column("_drops").to_pylist()):
                own = (text or "").split("\n")
                lines.append(len(own))
                if drop:
                    spared = {d["key"].encode() for d in drop if d["once"]}
                    keys = {d["key"].encode() for d in drop}
                    kept = []
                    for line in own:
                        key = line_key(line.encode())
                        if key not in keys or key in spared:
                            kept.append(line)
                            if not keep_repeats:
                                spared.discard(key)
                    text, own = "\n".join(kept), kept
                texts.append(text)
                dropped.append(lines[-1] - len(own))
            return [pa.array(texts, pa.string()), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())]

        return cut

    joined = docs.join(drops, docs["doc_id"].eqNullSafe(drops["_id"]), "left").drop("_id")
    return add_columns(joined, setup, "text string, n_lines long, n_dropped long", drop=["_drops"])


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that at least 10 documents hold and return what is left of each document, as a hash."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
