"""Near-duplicate documents by the overlap of their word runs, found with b-bit MinHash.

A document is the set of its runs of five words. 128 hash functions each pick the
set's minimum; two sets agree on a minimum as often as they overlap. Groups of minima
(bands) bring candidates together. Only two bits of each minimum are kept, packed
into four integers, and counting equal ones estimates the overlap, corrected for
chance. What passes is verified on the full sets.

Texts with equal sets count as one from the start. The others are sorted so that texts
which share bands lie together, and cut into blocks. A task has the texts of two blocks,
compares those that share a band and are not connected yet, and returns only the
links that connect them. So no pair leaves a task unless it is such a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycoflow.llm.arrow import add_columns, ragged
from glycoflow.llm.components import components
from glycoflow.llm.running import running_start
from glycoflow.llm.words import NOT_SPACE, mix, words_of
from glycoflow.session import materialize

MINIMA = 128
MISSED = 1e-6  # a pair just similar enough is missed by all bands with at most this probability
BLOCK_BYTES = 2 << 20  # text of one block; a task has two of them
SEEDS = mix(np.arange(1, 2 * MINIMA + 1, dtype=np.uint64))
PLANES = [f"plane{i}" for i in range(4)]  # low bits of all minima in the first two, high bits in the others


def rows_per_band(percent: int) -> int:
    """The longest band that still misses hardly any pair."""
    return max(r for r in range(1, 17) if r == 1 or (1 - (percent / 100) ** r) ** (MINIMA // r) < MISSED)


def least_equal(percent: int) -> int:
    """How many of the kept minima are equal in all but one in a billion pairs that are just similar enough."""
    share = percent / 100 + (1 - percent / 100) / 4  # a quarter of unequal minima agree in two bits
    return int(MINIMA * share - 6 * sqrt(MINIMA * share * (1 - share)))


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of ``size`` words of each text as hashes, sorted by text: the text of each, and the hash.

    Words are separated by ASCII white space, with A-Z lower-cased. A text of fewer words has one run.
    """
    words = words_of(texts, NOT_SPACE)
    count = np.bincount(words.text, minlength=len(texts))
    place = np.arange(len(words.text)) - np.repeat(np.cumsum(count) - count, count)
    left = count[words.text] - place  # words from here to the end of the text
    runs = np.zeros(len(words.text), np.uint64)
    for step in range(size):
        following = np.zeros(len(runs), np.uint64)
        following[: len(runs) - step] = words.hash[step:]
        runs = mix(runs * np.uint64(0x9E3779B97F4A7C15) ^ np.where(left > step, following, np.uint64(0)))
    whole = (left >= size) | (place == 0)
    text, runs = words.text[whole], runs[whole]
    order = np.lexsort((runs, text))
    text, runs = text[order], runs[order]
    new = np.ones(len(runs), bool)
    new[1:] = (text[1:] != text[:-1]) | (runs[1:] != runs[:-1])
    return text[new], runs[new]


def signatures(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Add to each document the size of its set, a 128-bit hash of it, its packed minima and its bands; take ``text`` away."""
    rows = rows_per_band(percent)
    bands = MINIMA // rows

    def setup():
        def sign(batch: pa.RecordBatch) -> list[pa.Array]:
            n = len(batch)
            text, runs = shingle_sets(batch.column("text"), size)
            count = np.bincount(text, minlength=n)
            some = np.flatnonzero(count)
            starts = (np.cumsum(count) - count)[some]
            low = np.zeros((MINIMA, n), np.uint64)
            whole = np.zeros((2, n), np.uint64)
            if len(some):
                for i in range(MINIMA):
                    low[i, some] = np.minimum.reduceat((runs ^ SEEDS[i]) * (SEEDS[MINIMA + i] | np.uint64(1)), starts)
                for i in range(2):
                    whole[i, some] = np.add.reduceat(mix(runs ^ SEEDS[i]), starts)
            low = mix(low)
            planes = []
            for bit in (0, 1):
                packed = np.packbits((low.T >> np.uint64(bit) & np.uint64(1)).astype(np.uint8), axis=1)
                planes += list(np.ascontiguousarray(packed).view("<i8").T)
            keys = np.zeros((n, bands), np.uint64)
            for r in range(rows):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) ^ low[r : rows * bands : rows].T)
            keys = mix(keys + SEEDS[:bands])
            offsets = pa.array(np.arange(n + 1) * bands, pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array(keys.reshape(-1).view(np.int64)))
            return [pa.array(count), *(pa.array(w.view(np.int64)) for w in whole), *map(pa.array, planes), lists]

        return sign

    return add_columns(docs, setup, f"n_shingles long, set_a long, set_b long, {', '.join(p + ' long' for p in PLANES)}, bands array<long>", drop=["text"])


def runs_of(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """One batch for each run of rows that are equal in the columns ``names``."""
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        values = [batch.column(n).to_numpy() for n in names]
        turn = np.logical_or.reduce([v[1:] != v[:-1] for v in values])
        edges = [0, *(np.flatnonzero(turn) + 1).tolist(), len(batch)]
        for start, end in zip(edges, edges[1:]):
            key = tuple(v[start] for v in values)
            if waiting and key != last:
                yield pa.concat_batches(waiting)
                waiting = []
            waiting.append(batch.slice(start, end - start))
            last = key
    if waiting:
        yield pa.concat_batches(waiting)


def tiles(members: DataFrame, texts: DataFrame) -> DataFrame:
    """``low, high, node, bands``: each text with every block that holds a text of one of its bands.

    ``members`` has ``band, node``, ``texts`` has ``node, block``.
    """
    placed = materialize(members.join(texts.select("node", "block"), "node"))
    others = placed.select("band", F.col("block").alias("other")).distinct()
    met = placed.join(others, "band").select(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "band")
    return met.groupBy("low", "high", "node").agg(F.collect_set("band").alias("bands"))


def tile_links(tile: pa.RecordBatch, size: int, percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of rows similar enough that connect all rows of a tile which such pairs can connect."""
    text, runs = shingle_sets(tile.column("text"), size)
    count = np.bincount(text, minlength=len(tile))
    starts = np.cumsum(count) - count
    runs = np.unique(runs, return_inverse=True)[1]
    held = np.zeros(len(runs), bool)
    planes = np.stack([tile.column(p).to_numpy() for p in PLANES]).view(np.uint64)
    block = tile.column("block").to_numpy()
    apart = tile.column("low")[0].as_py() != tile.column("high")[0].as_py()  # pairs inside a block have a tile of their own
    bands = tile.column("bands")
    row_of = np.repeat(np.arange(len(tile)), bands.value_lengths().to_numpy())
    band = np.unique(bands.flatten().to_numpy(), return_inverse=True)[1]
    order = np.argsort(band, kind="stable")
    in_band, sizes = row_of[order], np.bincount(band)
    band_start = np.cumsum(sizes) - sizes
    own_bands = np.split(band, np.flatnonzero(np.diff(row_of)) + 1)
    group = np.arange(len(tile))
    least = least_equal(percent)
    for row, own in enumerate(own_bands):
        near = np.zeros(len(tile), bool)
        near[in_band[ragged(band_start[own], sizes[own])]] = True
        near[: row + 1] = False
        others = np.flatnonzero(near & (group != group[row]))
        if apart:
            others = others[block[others] != block[row]]
        x = planes[:, others] ^ planes[:, row : row + 1]
        equal = MINIMA - np.bitwise_count(x[0] | x[2]).astype(np.int64) - np.bitwise_count(x[1] | x[3])
        others = others[equal >= least]
        if not len(others):
            continue
        mine = runs[starts[row] : starts[row] + count[row]]
        held[mine] = True
        both = np.add.reduceat(held[runs[ragged(starts[others], count[others])]].astype(np.int64), np.cumsum(count[others]) - count[others])
        held[mine] = False
        for other in others[100 * both >= percent * (count[row] + count[others] - both)].tolist():
            if group[other] != group[row]:
                group[group == group[other]] = group[row]
                yield row, other


def links(members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``a, b``: pairs similar enough that connect all texts which such pairs can connect."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in runs_of(batches, ["low", "high"]):
            found = np.array(list(tile_links(tile, size, percent)), np.int64).reshape(-1, 2)
            node = tile.column("node").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(node[found[:, 0]]), pa.array(node[found[:, 1]])], names=["a", "b"])

    met = tiles(members, texts).join(texts, "node").repartition("low", "high").sortWithinPartitions("low", "high")
    return materialize(met.mapInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Add ``n_shingles`` and ``component_id`` to every document and take ``text`` away.

    Two documents are linked if the intersection of their sets is at least ``percent``
    hundredths of the union; ``component_id`` is the smallest ``doc_id`` that links reach,
    the document's own included. Documents without words have an empty set and are linked with
    nothing. Rows without a ``doc_id`` take part but never name a component.
    """
    docs = docs.drop("n_shingles", "component_id")
    inputs = materialize(docs.select(F.struct(*docs.drop("text").columns).alias("document"), "text", F.monotonically_increasing_id().alias("row")))
    signed = materialize(signatures(inputs.select("row", "document.doc_id", "text"), size, percent))
    filled = signed.where("n_shingles > 0")
    sets = materialize(filled.groupBy("set_a", "set_b").agg(F.min("row").alias("node"), F.min("doc_id").alias("first_id")))
    nodes = materialize(filled.join(sets.select(F.col("node").alias("row")), "row", "left_semi").withColumnRenamed("row", "node"))
    members = nodes.select("node", F.explode("bands").alias("band"))
    members = materialize(members.join(members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band"), "band", "left_semi"))

    # Texts that may be alike lie next to each other: sorted by the first text they share a band with.
    first = members.groupBy("band").agg(F.min("node").alias("first"))
    family = members.join(first, "band").groupBy("node").agg(F.min("first").alias("family"))
    wanted = inputs.select(F.col("row").alias("node"), "text", F.length(F.col("text").cast("binary")).cast("long").alias("bytes")).join(family, "node")
    placed = running_start(wanted.join(nodes.select("node", *PLANES), "node"), ["family", "node"], "bytes")
    texts = materialize(placed.select("node", "text", *PLANES, F.floor(F.col("start") / BLOCK_BYTES).alias("block")))
    found = links(members, texts, size, percent)
    named = sets.join(components(found), "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_set = materialize(named.join(names, "component").select("set_a", "set_b", "component_id"))
    grouped = signed.select("row", "n_shingles", "set_a", "set_b").join(by_set, ["set_a", "set_b"], "left")
    joined = inputs.select("row", "document").join(grouped, "row")
    alone = F.when(F.col("n_shingles") == 0, F.col("document.doc_id")).otherwise(F.col("component_id"))
    return joined.select("document.*", "n_shingles", alone.alias("component_id"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of five-word runs overlap by 85% or more; one of each group is kept."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs, percent=85).withColumn("kept", F.col("doc_id") == F.col("component_id"))
