"""Ranked search of a set of queries over all documents with a sharded inverted index.

A shard holds the postings of a few thousand documents, in compressed blocks. Each
block notes its highest term frequency and its shortest document, which bound the
score of any document in it. A query first reads the lists that can lift a
document into its results by themselves (the essential ones). The other lists are
only looked up for documents that these brought up, and a block is decompressed only
if its bound can still carry one of them into the results. Every shard returns its
best documents, and the best of all shards are the answer.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from glycoflow.llm.arrow import sliced
from glycoflow.llm.words import words_of
from glycoflow.session import materialize, new_work_dir

BLOCK = 128  # postings
# A shard ends at this many documents or words, which bounds the memory of building and of searching it.
SHARD_DOCUMENTS, SHARD_WORDS = 1 << 15, 4 << 20
QUERY_BYTES = 4 << 20  # query text searched at once
ROWS = 1 << 14  # index rows passed on at once

# One row per shard and term. The row without a term lists the shard's documents: their ids and lengths.
INDEX = (
    "shard long, term long, postings int, blocks binary, documents binary, frequencies binary, "
    "doc_ids array<long>, lengths array<long>"
)
# Of each block: its first and last document, where its bytes start, the bytes of a number, and its bounds.
BLOCK_TYPE = np.dtype(
    [("first", "<u2"), ("last", "<u2"), ("at", "<u4"), ("step_bytes", "u1"), ("tf_at", "<u4"), ("tf_bytes", "u1"), ("max_tf", "<u4"), ("min_length", "<u4")]
)


def pack_blocks(values: np.ndarray, block: np.ndarray, place: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The values of all blocks as bytes, each block with the fewest bytes a number (1, 2 or 4) that hold its values.

    ``block`` and ``place`` tell where each value belongs. Also returns each block's bytes a number and its start.
    """
    most = np.maximum.reduceat(values, starts)
    width = np.where(most < 1 << 8, 1, np.where(most < 1 << 16, 2, 4))
    size = width * np.diff(np.append(starts, len(values)))
    at = np.cumsum(size) - size
    data = np.empty(int(size.sum()), np.uint8)
    own_width = width[block]
    to = at[block] + place * own_width
    for byte in range(int(width.max())):
        wide = own_width > byte
        data[to[wide] + byte] = values[wide] >> 8 * byte & 255
    return data, width, at


def unpack_numbers(data: bytes, at: int, count: int, width: int) -> np.ndarray:
    return np.frombuffer(data, f"<u{width}", count, at).astype(np.int64)


def slices(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """One binary value per term, cut from ``data`` at ``starts``; a single shard's bytes fit 32-bit offsets."""
    offsets = np.append(starts, len(data)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def compress(text: np.ndarray, tf: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> list[pa.Array]:
    """All posting lists of a shard, which begin at ``starts``: block headers, steps between documents, frequencies."""
    sizes = np.diff(np.append(starts, len(text)))
    in_list = np.arange(len(text)) - np.repeat(starts, sizes)
    place = in_list % BLOCK
    first = np.flatnonzero(place == 0)
    block = np.cumsum(place == 0) - 1
    steps = np.where(place == 0, 0, np.diff(text, prepend=0))
    step_data, step_width, step_at = pack_blocks(steps, block, place, first)
    tf_data, tf_width, tf_at = pack_blocks(tf, block, place, first)
    list_block = block[starts]  # each list's first block
    lists_of_blocks = np.searchsorted(list_block, np.arange(len(first)), side="right") - 1
    heads = np.zeros(len(first), BLOCK_TYPE)
    heads["first"], heads["last"] = text[first], text[np.append(first[1:], len(text)) - 1]
    heads["step_bytes"], heads["at"] = step_width, step_at - step_at[list_block][lists_of_blocks]
    heads["tf_bytes"], heads["tf_at"] = tf_width, tf_at - tf_at[list_block][lists_of_blocks]
    heads["max_tf"] = np.maximum.reduceat(tf, first)
    heads["min_length"] = np.minimum(np.minimum.reduceat(lengths[text], first), (1 << 32) - 1)
    return [slices(heads.view(np.uint8), list_block * BLOCK_TYPE.itemsize), slices(step_data, step_at[list_block]), slices(tf_data, tf_at[list_block])]


class PostingList:
    """One term's compressed postings in a shard."""

    def __init__(self, postings: int, blocks: bytes, documents: bytes, frequencies: bytes) -> None:
        self.postings, self.documents, self.frequencies = postings, documents, frequencies
        self.heads = np.frombuffer(blocks, BLOCK_TYPE)

    def read(self, blocks: np.ndarray | range) -> tuple[np.ndarray, np.ndarray]:
        """Documents and term frequencies of the given blocks."""
        docs, times = [], []
        for i in blocks:
            head = self.heads[i]
            count = min(BLOCK, self.postings - int(i) * BLOCK)
            steps = unpack_numbers(self.documents, int(head["at"]), count, int(head["step_bytes"]))
            docs.append(np.cumsum(steps) + int(head["first"]))
            times.append(unpack_numbers(self.frequencies, int(head["tf_at"]), count, int(head["tf_bytes"])))
        return np.concatenate(docs), np.concatenate(times)


def shard_rows(shard: int, ids: list[pa.Array], texts: list[np.ndarray], terms: list[np.ndarray], lengths: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The index rows of one shard, from each word's document number and term."""
    length = np.concatenate(lengths)
    text, term = np.concatenate(texts), np.concatenate(terms)
    order = np.lexsort((text, term))
    text, term = text[order], term[order]
    new = np.ones(len(term), bool)
    new[1:] = (term[1:] != term[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    tf = np.diff(np.append(at, len(term)))
    text, term = text[at], term[at]
    names = [c.split(" ")[0] for c in INDEX.split(", ")]
    heads = [pa.array([shard]), pa.nulls(1, pa.int64()), pa.array([len(length)], pa.int32()), *[pa.nulls(1, pa.binary())] * 3]
    own = [pa.ListArray.from_arrays(pa.array([0, len(length)], pa.int32()), v) for v in (pa.concat_arrays(ids), pa.array(length, pa.int64()))]
    yield pa.RecordBatch.from_arrays([*heads, *own], names=names)
    if len(term):
        starts = np.flatnonzero(np.concatenate([[True], term[1:] != term[:-1]]))
        sizes = np.diff(np.append(starts, len(term)))
        columns = [pa.array(np.full(len(starts), shard)), pa.array(term[starts].view(np.int64)), pa.array(sizes.astype(np.int32)), *compress(text, tf, starts, length)]
        found = pa.RecordBatch.from_arrays([*columns, *[pa.nulls(len(starts), pa.list_(pa.int64()))] * 2], names=names)
        for low in range(0, len(found), ROWS):
            yield found.slice(low, ROWS)


def index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index the documents of one partition, shard by shard."""
    shard = TaskContext.get().partitionId() << 32
    parts: tuple[list, list, list, list] = ([], [], [], [])
    docs = words = 0
    for big in sliced(batches, "text"):
        for start in range(0, len(big), SHARD_DOCUMENTS):
            batch = big.slice(start, SHARD_DOCUMENTS)
            found = words_of(batch.column("text"))
            if docs and (docs + len(batch) > SHARD_DOCUMENTS or words + len(found.text) > SHARD_WORDS):
                yield from shard_rows(shard, *parts)
                parts, docs, words, shard = ([], [], [], []), 0, 0, shard + 1
            own = batch.column("doc_id"), found.text + docs, found.hash, np.bincount(found.text, minlength=len(batch))
            for part, values in zip(parts, own):
                part.append(values)
            docs, words = docs + len(batch), words + len(found.text)
    if docs:
        yield from shard_rows(shard, *parts)


def build_index(docs: DataFrame, path: str) -> DataFrame:
    """Write the inverted index of ``docs`` (``doc_id``, ``text``) and return it.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII, with A-Z
    lower-cased, known by a 64-bit hash. Null and empty texts have none.
    Rows are sorted by term within a shard, so a search reads few row groups.
    """
    docs.select("doc_id", "text").mapInArrow(index_shards, INDEX).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


class Scoring(NamedTuple):
    """Corpus counts that scores depend on."""

    documents: int
    words: int

    def weight(self, df: int) -> int:
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * df + 1)))

    def impact(self, tf: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What a term of weight 1 adds: more for more occurrences, less in longer documents."""
        norm = 75 + 25 * length * self.documents // max(self.words, 1)
        return 1_000_000_000 * tf // (1000 * tf + 12 * norm)


def kth_best(scores: np.ndarray, k: int) -> int:
    """The score that a document must reach to be among the best ``k``; at least 1."""
    return max(1, int(np.partition(scores, len(scores) - k)[len(scores) - k])) if len(scores) >= k else 1


def search_shard(
    query: list[tuple[int, int]], lists: dict[int, PostingList], length: np.ndarray, place: np.ndarray, scoring: Scoring, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The best ``k`` documents of a shard for a query, and their exact scores.

    ``query`` has each term with its weight, repeats counted in. Of equal scores, that
    with the lower ``place`` wins.
    """
    used = []
    for term, weight in query:
        own = lists.get(term)
        if weight > 0 and own:
            bounds = weight * scoring.impact(own.heads["max_tf"].astype(np.int64), own.heads["min_length"].astype(np.int64))
            used.append((int(bounds.max()), weight, own, bounds))
    used.sort(key=lambda u: u[0], reverse=True)
    # What the lists from each one on can add together.
    rest = np.append(np.cumsum([u[0] for u in used[::-1]])[::-1], 0)
    scores = np.zeros(len(length), np.int64)
    least, i = 1, 0
    while i < len(used) and rest[i] >= least:  # essential: these lists alone can lift a document into the results
        _, weight, own, _ = used[i]
        docs, tf = own.read(range(len(own.heads)))
        scores[docs] += weight * scoring.impact(tf, length[docs])
        least = max(least, kth_best(scores[docs], k))
        i += 1
    found = np.flatnonzero(scores)
    for j in range(i, len(used)):
        _, weight, own, bounds = used[j]
        found = found[scores[found] + rest[j] >= least]
        block = np.searchsorted(own.heads["last"], found)
        inside = block < len(own.heads)
        inside[inside] = own.heads["first"][block[inside]] <= found[inside]
        bound = np.zeros(len(found), np.int64)
        bound[inside] = bounds[block[inside]]
        hopeful = scores[found] + bound + rest[j + 1] >= least
        found, wanted = found[hopeful], np.unique(block[hopeful & inside])
        if len(wanted):
            docs, tf = own.read(wanted)
            hit = np.isin(docs, found)
            scores[docs[hit]] += weight * scoring.impact(tf[hit], length[docs[hit]])
            least = max(least, kth_best(scores[found], k))
    found = found[scores[found] >= least]
    found = found[np.lexsort((place[found], -scores[found]))[:k]]
    return found, scores[found]


def query_blocks(queries: DataFrame, limit: int) -> Iterator[list[tuple]]:
    """The queries in blocks of about ``limit`` bytes of text, each as its id and its terms with their counts."""
    block, size = [], 0
    for row in queries.select("item_id", "text").distinct().toLocalIterator():
        block.append((row["item_id"], Counter(words_of(pa.array([row["text"]], pa.string())).hash.view(np.int64).tolist())))
        size += len(row["text"] or "")
        if size >= limit:
            yield block
            block, size = [], 0
    if block:
        yield block


def search_block(index: DataFrame, block: list[tuple], item_type: DataType, scoring: Scoring, k: int) -> DataFrame:
    """``item_id, doc_id, score`` of the best documents of each shard for a block of queries."""
    spark = index.sparkSession
    wanted = spark.createDataFrame([(t,) for t in sorted({t for _, terms in block for t in terms})], "term long")
    lists = index.join(F.broadcast(wanted), "term").select(*index.columns)  # at most one row for 2 bytes of query text
    df = {r["term"]: r["df"] for r in lists.groupBy("term").agg(F.sum("postings").alias("df")).toLocalIterator()}
    weighted = [(item, [(t, n * scoring.weight(df[t])) for t, n in terms.items() if t in df]) for item, terms in block]
    shared = spark.sparkContext.broadcast(weighted)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def best(rows: dict[int, PostingList], ids: pa.Array, length: np.ndarray) -> pa.RecordBatch:
            items, found, scores = [], [], []
            place = np.argsort(pc.sort_indices(ids).to_numpy())  # missing ids come last
            for item, query in shared.value:
                docs, score = search_shard(query, rows, length, place, scoring, k)
                items += [item] * len(docs)
                found.append(docs)
                scores.append(score)
            columns = [pa.array(items, to_arrow_type(item_type)), ids.take(pa.array(np.concatenate(found))), pa.array(np.concatenate(scores))]
            return pa.RecordBatch.from_arrays(columns, names=["item_id", "doc_id", "score"])

        shard, rows, ids, length = None, {}, None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["shard"] != shard:
                    if rows:
                        yield best(rows, ids, length)
                    shard, rows = row["shard"], {}
                if row["term"] is None:
                    ids, length = pa.array(row["doc_ids"], pa.int64()), np.array(row["lengths"], np.int64)
                else:
                    rows[row["term"]] = PostingList(row["postings"], row["blocks"], row["documents"], row["frequencies"])
        if rows:
            yield best(rows, ids, length)

    needed = lists.union(index.where("term is null")).repartition("shard").sortWithinPartitions("shard", F.col("term").asc_nulls_first())
    return needed.mapInArrow(search, f"item_id {item_type.simpleString()}, doc_id long, score long")


def search(index: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents of every query (``item_id``, ``text``): ``item_id, rank, doc_id, score``.

    Only scores above 0 count. Equal scores are ranked by rising ``doc_id``, missing ids
    last; repeated documents each count. A query without terms, or with none
    that a document holds, has no rows. Repeated queries count once; different ones that
    share an ``item_id`` are ranked together. Large query sets are searched block by block.
    """
    spark, item_type = index.sparkSession, queries.schema["item_id"].dataType
    counts = index.where("term is null").select(F.explode("lengths").alias("n")).where("n > 0").agg(F.count("*"), F.sum("n")).first()
    scoring = Scoring(counts[0], counts[1] or 0)
    found = None
    for block in query_blocks(queries, QUERY_BYTES):
        own = materialize(search_block(index, block, item_type, scoring, k))
        found = own if found is None else found.union(own)
    if found is None:
        found = spark.createDataFrame([], f"item_id {item_type.simpleString()}, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    index = build_index(docs, new_work_dir(spark, "index"))
    return search(index, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
