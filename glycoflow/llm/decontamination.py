"""Finding benchmark passages in training documents and removing them.

The windows of consecutive words of all benchmark items form a hash set that goes
to every executor. Each document's word windows are looked up in it; hits are
verified word by word. A benchmark too large for one broadcast is split into
blocks, each checked against all documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycoflow.llm.arrow import add_columns
from glycoflow.llm.words import Words, mix, words_of
from glycoflow.session import materialize

WINDOW = 10
# Benchmark text in one broadcast set; more makes further blocks.
BLOCK_BYTES = 16 << 20
FILTER_BITS = 20
FOUND = "spans array<struct<word:int,words:int,byte:long,bytes:long>>, items array<string>"
SPAN_TYPE = pa.list_(pa.struct([("word", pa.int32()), ("words", pa.int32()), ("byte", pa.int64()), ("bytes", pa.int64())]))


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words inside one text."""
    n = len(words.text) - size + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    first = np.flatnonzero(words.text[:n] == words.text[size - 1 :])
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words.hash[i : i + n]
    return first, mix(total[first])


def window_text(words: Words, first: int, size: int) -> bytes:
    """The words of a window, joined by single spaces."""
    return b" ".join(words.data[s : s + n].tobytes() for s, n in zip(words.start[first : first + size].tolist(), words.length[first : first + size].tolist()))


def item_windows(items: list[tuple[str, str | None]], window: int) -> dict[int, dict[int, dict[bytes, set[str]]]]:
    """By window size and hash: the windows' words and the items that hold them.

    An item shorter than a window, but not empty, is one window of its own size.
    """
    words = words_of(pa.array([text for _, text in items], pa.string()))
    n_words = np.bincount(words.text, minlength=len(items))
    found: dict = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
    for size in sorted({min(int(n), window) for n in n_words if n}):
        for first, key in zip(*(x.tolist() for x in window_hashes(words, size))):
            item = int(words.text[first])
            if size == min(n_words[item], window):
                found[size][key][window_text(words, first, size)].add(items[item][0])
    return {size: {key: dict(texts) for key, texts in by_key.items()} for size, by_key in found.items()}


def item_blocks(items: DataFrame, limit: int) -> Iterator[list[tuple[str, str | None]]]:
    """The benchmark in lists of at most ``limit`` bytes of text (one item at least)."""
    block, size = [], 0
    for item_id, text in items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        if block and size + len(text or "") > limit:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text or "")
    yield block


def scan_block(block: list[tuple[str, str | None]], window: int, found: DataFrame) -> DataFrame:
    """Add what the items of one block find to the spans and items already found."""
    shared = found.sparkSession.sparkContext.broadcast(item_windows(block, window))

    def setup():
        sets, shift = shared.value, np.uint64(64 - FILTER_BITS)
        keys = {size: np.sort(np.fromiter(by_key, np.uint64, len(by_key))) for size, by_key in sets.items()}
        maybe = {size: np.bincount(k >> shift, minlength=1 << FILTER_BITS) > 0 for size, k in keys.items()}

        def verified_hits(words: Words) -> Iterator[tuple[int, int, set[str]]]:
            for size, known in keys.items():
                first, key = window_hashes(words, size)
                near = maybe[size][key >> shift]  # most windows end here
                first, key = first[near], key[near]
                same = known[np.minimum(np.searchsorted(known, key), len(known) - 1)] == key
                for at, k in zip(first[same].tolist(), key[same].tolist()):
                    if owners := sets[size][k].get(window_text(words, at, size)):
                        yield at, size, owners

        def look_up(batch: pa.RecordBatch) -> list[pa.Array]:
            words = words_of(batch.column("text"))
            edges = np.searchsorted(words.text, np.arange(len(batch) + 1))
            change = np.zeros(len(words.text) + 1, np.int32)  # +1 where a hit begins, -1 after its end
            items = [set(x) for x in batch.column("items").to_pylist()]
            for doc, spans in enumerate(batch.column("spans").to_pylist()):
                for span in spans:
                    change[edges[doc] + span["word"]] += 1
                    change[edges[doc] + span["word"] + span["words"]] -= 1
            for at, size, owners in verified_hits(words):
                change[at] += 1
                change[at + size] -= 1
                items[words.text[at]] |= owners
            hit = np.cumsum(change[:-1]) > 0
            spans = [hit_spans(words, hit, doc, a, b) if items[doc] else [] for doc, (a, b) in enumerate(zip(edges.tolist(), edges[1:].tolist()))]
            return [pa.array(spans, SPAN_TYPE), pa.array([sorted(x) for x in items], pa.list_(pa.string())), pa.array(np.diff(edges))]

        return look_up

    return add_columns(found, setup, f"{FOUND}, n_words long")


def hit_spans(words: Words, hit: np.ndarray, doc: int, begin: int, end: int) -> list[dict]:
    """The runs of hit words of one text, whose words are ``begin`` to ``end``."""
    turns = np.flatnonzero(np.diff(np.concatenate([[0], hit[begin:end].astype(np.int8), [0]]))).tolist()
    spans = []
    for first, after in zip(turns[::2], turns[1::2]):
        last = begin + after - 1
        byte = int(words.start[begin + first] - words.text_start[doc])
        stop = int(words.start[last] + words.length[last] - words.text_start[doc])
        spans.append({"word": first, "words": after - first, "byte": byte, "bytes": stop - byte})
    return spans


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add to each document the places where windows of benchmark items occur.

    New columns: ``spans`` (runs of hit words, by word and by byte), ``items``
    (distinct ids of the items found, sorted), ``n_words`` and ``n_hit``. Words are
    runs of letters, digits and characters beyond ASCII, with A-Z lower-cased. Null
    texts have no words; an empty benchmark finds nothing; an item without an id
    has an empty one. Columns with the new names are replaced.
    """
    found = docs.drop("spans", "items", "n_words", "n_hit")
    found = found.withColumns({c: F.expr(f"cast(array() as {t})") for c, t in (x.split(" ", 1) for x in FOUND.split(", "))})
    for i, block in enumerate(item_blocks(items, block_bytes)):
        found = scan_block(block, window, materialize(found) if i else found)
    return found.withColumn("n_hit", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["words"]))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Only the documents in which no benchmark window occurs, with their own columns."""
    found = find_contamination(docs.select(F.struct("*").alias("row"), "text"), items, window)
    return found.where("n_hit = 0").select("row.*")


def cut_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """All documents with the hit spans cut out of their texts; other columns stay."""
    found = find_contamination(docs.select(F.struct("*").alias("row"), "text"), items, window)

    def setup():
        def cut(batch):
            texts = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                if spans:
                    data = text.encode()
                    starts = [0, *(s["byte"] + s["bytes"] for s in spans)]
                    text = b"".join(data[a:b] for a, b in zip(starts, [*(s["byte"] for s in spans), len(data)])).decode()
                texts.append(text)
            return [pa.array(texts, pa.string())]

        return cut

    kept = [F.col("text") if c.lower() == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    return add_columns(found, setup, "text string").select(*kept)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: how many of its words lie in benchmark passages, and from how many items."""
    docs, items = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_contamination(docs.select("doc_id", "text"), items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
