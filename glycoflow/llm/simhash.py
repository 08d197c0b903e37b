"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most two bits share at least six of
their eight bytes, each in its own position. The inverted index therefore has a
posting for every choice of six byte positions: fingerprints that meet there have
reached the guaranteed count of shared bytes and only need their other two bytes
verified. A posting list holds at most 65,536 distinct fingerprints, and it is
reduced to a spanning set of links, never to all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycoflow.llm.arrow import add_columns
from glycoflow.llm.components import components
from glycoflow.session import materialize

SEED = 42
MAX_BITS = 2
# The two byte positions that each posting leaves open.
OPEN_BYTES = list(combinations(range(8), MAX_BITS))
# All ways to change up to MAX_BITS bits of the 16 open ones.
CHANGES = [sum(1 << b for b in bits) for n in range(1, MAX_BITS + 1) for bits in combinations(range(16), n)]


def text_fingerprint(text: str | None, size: int) -> int:
    """SimHash over the hashes of all runs of ``size`` words, repeats included.

    Words are separated by ASCII white space, with A-Z lower-cased. A text of fewer
    words has one run; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(size))) if len(words) >= size else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], "<u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, size: int = 3) -> DataFrame:
    """Add ``fingerprint`` (the 64 bits as a signed long) and take ``text`` away."""

    def setup():
        return lambda batch: [pa.array(np.array([text_fingerprint(t, size) for t in batch.column("text").to_pylist()], np.uint64).view(np.int64))]

    return add_columns(docs, setup, "fingerprint long", drop=["text"])


def postings(prints: DataFrame) -> DataFrame:
    """``posting, fingerprint``: one row for each choice of six bytes of each fingerprint."""
    rows = []
    for i, (a, b) in enumerate(OPEN_BYTES):
        kept = ~((0xFF << 8 * a) | (0xFF << 8 * b)) & (1 << 64) - 1
        signed = kept - (1 << 64) if kept >> 63 else kept
        rows.append(F.struct(F.lit(i).cast("byte").alias("open"), F.col("fingerprint").bitwiseAND(F.lit(signed)).alias("bytes")))
    return prints.select(F.explode(F.array(*rows)).alias("p"), "fingerprint").select("p.*", "fingerprint")


def posting_links(prints: np.ndarray, opened: int) -> np.ndarray:
    """For fingerprints that share six bytes: the first of those each one is linked to, directly or through others."""
    a, b = (np.uint64(8 * i) for i in OPEN_BYTES[opened])
    rest = ((prints >> a & np.uint64(0xFF)) | (prints >> b & np.uint64(0xFF)) << np.uint64(8)).astype(np.int64)
    if len(prints) == 2:
        return np.array([0, 0 if int(rest[0] ^ rest[1]).bit_count() <= MAX_BITS else 1])
    label = np.full(1 << 16, len(prints), np.int64)
    label[rest] = np.arange(len(prints))
    while True:
        low = label[rest]
        for change in CHANGES:
            low = np.minimum(low, label[rest ^ change])
        if np.array_equal(low, label[rest]):
            return low
        label[rest] = low


def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within the posting lists of one partition, which come sorted."""
    left = None
    for batch in batches:
        opened, key, prints = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        if left is not None:
            opened, key, prints = (np.concatenate(x) for x in zip(left, (opened, key, prints)))
        turns = np.flatnonzero((opened[1:] != opened[:-1]) | (key[1:] != key[:-1])) + 1
        last = int(turns[-1]) if len(turns) else 0  # the last list may go on in the next batch
        left = opened[last:], key[last:], prints[last:]
        yield from list_links(opened[:last], prints[:last], turns)
    if left is not None:
        yield from list_links(left[0], left[2], np.array([len(left[0])]))


def list_links(opened: np.ndarray, prints: np.ndarray, ends: np.ndarray) -> Iterator[pa.RecordBatch]:
    starts = np.concatenate([[0], ends[:-1]])
    many = np.flatnonzero(ends - starts > 1)
    found: list[np.ndarray] = []
    for start, end in zip(starts[many].tolist(), ends[many].tolist()):
        own = prints[start:end].view(np.uint64)
        to = posting_links(own, int(opened[start]))
        linked = np.flatnonzero(to != np.arange(len(own)))
        found.append(np.stack([own[linked], own[to[linked]]]))
    if found:
        a, b = np.concatenate(found, axis=1).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def near_duplicates(docs: DataFrame, size: int = 3) -> DataFrame:
    """Add ``fingerprint`` and ``component_id`` to every document and take ``text`` away.

    Documents whose fingerprints differ in at most two bits are linked;
    ``component_id`` is the smallest ``doc_id`` that links reach, the document's own
    included. Null, empty and blank texts have fingerprint 0 and are linked like
    any other. Rows without a ``doc_id`` take part but never name a component.
    """
    marked = materialize(fingerprints(docs, size))
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    sorted_lists = postings(distinct).repartition("open", "bytes").sortWithinPartitions("open", "bytes")
    groups = components(sorted_lists.mapInArrow(link, "a long, b long")).withColumnRenamed("node", "fingerprint")
    named = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = named.join(names, "component").select("fingerprint", "component_id")
    return marked.drop("component_id").join(by_print, "fingerprint")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs).select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
