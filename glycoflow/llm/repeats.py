"""Removing every byte that lies in a long string found elsewhere in the corpus.

A suffix array over the whole corpus would not fit one machine, so it is built
sparsely. Any two equal strings of ``length`` bytes contain the same anchor: the
run of ``SEED`` bytes whose first 16 have the lowest hash. Suffixes are taken at
anchors only and gathered by anchor with the bytes around them. Within one anchor's
suffixes, a stack scan over the common-prefix array gives the tree of common-prefix
intervals; each interval's members are then tested for how far they also agree to
the left. Those that reach the length together form a maximal repeat with all its
occurrences.

Occurrences whose surroundings are equal throughout are settled by counting, so
large groups of copies come down to one member. An anchor with very many different
surroundings is split by longer common cores until its groups are small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycoflow.llm.arrow import add_columns, sliced
from glycoflow.llm.bloom import HASHES, hash_batch, maybe_repeated, repeat_filter
from glycoflow.llm.words import hash_spans, mix
from glycoflow.session import materialize

LENGTH = 200
# Bytes that make two anchors equal; fewer would bring together more places that only share a common phrase.
SEED = 48
# Surroundings compared in one task; an anchor with more is split.
GROUP_LIMIT = 500
# Window starts looked at together while anchors are searched.
BLOCK = 1 << 20


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of UTF-8 bytes, and where each begins (with the end); null texts are empty."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[offsets[0] : offsets[-1]] if body else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def anchors(data: np.ndarray, edges: np.ndarray, length: int) -> np.ndarray:
    """Positions of the lowest-hashed seed of every string of ``length`` bytes (more than ``SEED``) inside one text."""
    width = length - SEED + 1
    found = []
    for start in range(0, len(data) - length + 1, BLOCK):
        part = data[start : start + BLOCK + length - 1]
        eight = np.ndarray(len(part) - 7, "<u8", part.tobytes(), strides=(1,))
        seeds = mix(eight[:-8] * np.uint64(0x9E3779B97F4A7C15) ^ eight[8:])[: len(part) - SEED + 1]
        ranked = seeds >> np.uint64(24) << np.uint64(24) | np.arange(len(seeds), dtype=np.uint64)  # ties: the first
        n = len(ranked) - width + 1
        grid = np.full(-(-len(ranked) // width) * width, np.iinfo(np.uint64).max, np.uint64)
        grid[: len(ranked)] = ranked
        grid = grid.reshape(-1, width)
        ahead = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].reshape(-1)
        behind = np.minimum.accumulate(grid, axis=1).reshape(-1)
        lowest = (np.minimum(ahead[:n], behind[width - 1 : width - 1 + n]) & np.uint64((1 << 24) - 1)).astype(np.int64)
        text_end = edges[np.searchsorted(edges, np.arange(start, start + n), side="right")]
        inside = lowest[np.arange(start, start + n) + length <= text_end]
        found.append(np.unique(inside[np.diff(inside, prepend=-1) != 0]) + start)
    return np.unique(np.concatenate([*found, np.empty(0, np.int64)]))


def seed_hashes(length: int):
    """The hashes of all anchors' seeds, to find those that occur more than once."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", 2 << 20):
            data, edges = bytes_of(batch.column("text"))
            at = anchors(data, edges, length)
            yield hash_batch(hash_spans(data, at, np.full(len(at), SEED)))

    return hashes


def anchor_rows(length: int, repeated: Broadcast):
    """Per anchor that may recur: hash of its seed and of its surroundings, its text, position and reach."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", 2 << 20):
            data, edges = bytes_of(batch.column("text"))
            at = anchors(data, edges, length)
            seed = hash_spans(data, at, np.full(len(at), SEED))
            kept = maybe_repeated(repeated.value, seed)
            at, seed = at[kept], seed[kept]
            text = np.searchsorted(edges, at, side="right") - 1
            left = np.minimum(at - edges[text], length - SEED)
            right = np.minimum(edges[text + 1] - at, length)
            around = hash_spans(data, at - left, left + right) ^ mix(left.astype(np.uint64))
            columns = [
                *(pa.array(x.view(np.int64)) for x in (seed, around)),
                batch.column("row").take(pa.array(text)),
                *(pa.array(x.astype(np.int32)) for x in (at - edges[text], left, right)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["seed", "around", "row", "at", "left", "right"])

    return rows


def common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def prefix_intervals(shared: list[int]) -> Iterator[tuple[int, int, int]]:
    """Common-prefix intervals of a sorted list: length, first and last member, inner intervals first.

    ``shared[i]`` is the common prefix of members i and i + 1.
    """
    stack: list[tuple[int, int]] = []
    for i, value in enumerate([*shared, -1]):
        start = i
        while stack and stack[-1][0] > value:
            longer, start = stack.pop()
            yield longer, start, i
        if value >= 0 and (not stack or stack[-1][0] < value):
            stack.append((value, start))


def maximal_repeats(before: list[bytes], after: list[bytes], length: int) -> Iterator[tuple[int, list[int], list[int]]]:
    """Groups of places that share at least ``length`` bytes around an anchor.

    ``before`` holds the bytes left of each place, nearest first; ``after`` those
    from it on. Yields how far the group agrees to the right, its members, and how
    far each agrees to the left with its closest relative.
    """
    order = sorted(range(len(after)), key=after.__getitem__)
    by_left = sorted(range(len(before)), key=before.__getitem__)
    rank = {place: i for i, place in enumerate(by_left)}
    shared = [common(after[a], after[b]) for a, b in zip(order, order[1:])]
    for right, first, last in prefix_intervals(shared):
        members = sorted(order[first : last + 1], key=rank.__getitem__)
        lefts = [common(before[a], before[b]) for a, b in zip(members, members[1:])]
        lefts = [-1, *lefts, -1]  # each member's agreement with the one before it
        start = 0
        for i in range(1, len(members) + 1):
            if lefts[i] + right < length:  # here the left sides part too early for one repeat
                if i - start > 1:
                    inner = [0, *lefts[start + 1 : i], 0]
                    yield right, members[start:i], [max(pair) for pair in zip(inner, inner[1:])]
                start = i


def compare_groups(length: int):
    """Spans repeated within each group of surroundings; groups come sorted by ``key``."""

    def spans(rows: list[dict]) -> Iterator[tuple[int, int, int]]:
        before, after = [r["before"][::-1] for r in rows], [r["after"] for r in rows]
        best: dict[int, set[tuple[int, int]]] = {}
        for right, group, reach in maximal_repeats(before, after, length):
            for place, left in zip(group, reach):
                best.setdefault(place, set()).add((left, right))
        for place, reaches in best.items():
            row = rows[place]
            if row["copies"] == 1:  # equal surroundings have been settled by counting
                for left, right in reaches:
                    yield row["row"], row["at"] - left, row["at"] + right

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[dict] = []
        for batch in batches:
            found: list[tuple[int, int, int]] = []
            for row in batch.to_pylist():
                if group and row["key"] != group[0]["key"]:
                    found += spans(group)
                    group = []
                group.append(row)
            yield span_batch(found)
        yield span_batch(list(spans(group)) if group else [])

    return compare


def span_batch(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
    rows, starts, ends = zip(*found) if found else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())], names=["row", "start", "end"])


SPANS = "row long, start int, end int"


def with_surroundings(places: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Add the bytes ``before`` and ``after`` each place, as far as a string of ``length`` bytes can reach.

    ``texts`` is joined with all its columns, so that Spark shuffles it once for
    this and every other join of a query that needs it by ``_row``.
    """
    wanted = places.groupBy(F.col("row").alias("_row")).agg(F.collect_list(F.struct("at", "copies", "key")).alias("_places"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("row", pa.int64()), ("at", pa.int32()), ("copies", pa.int64()), ("key", pa.int64()), ("before", pa.binary()), ("after", pa.binary())])
        for batch in sliced(batches, "text", 2 << 20):
            out: list[dict] = []
            for row, text, own in zip(*(batch.column(c).to_pylist() for c in ("_row", "text", "_places"))):
                data = text.encode()
                for p in own:
                    at = p["at"]
                    out.append({"row": row, **p, "before": data[max(0, at - length + SEED) : at], "after": data[at : at + length]})
            yield pa.RecordBatch.from_pylist(out, schema=kinds)

    return texts.join(wanted, "_row").mapInArrow(read, "row long, at int, copies long, key long, before binary, after binary")


def grouped_spans(places: DataFrame, length: int) -> DataFrame:
    """Compare the surroundings of each ``key``."""
    return places.repartition("key").sortWithinPartitions("key").mapInArrow(compare_groups(length), SPANS)


def crowded_spans(places: DataFrame, length: int) -> DataFrame:
    """The same for anchors with more surroundings than one task should compare.

    Strings around an anchor start 0 to ``length - SEED`` bytes before it. Those that
    start in a narrower range share a longer core, so a crowded group falls apart; in
    a range of one byte the core is the whole string and only needs counting.
    """
    left = places.withColumns({"low": F.lit(0), "high": F.lit(length - SEED)})
    found = []
    for width in (24, 1):
        starts = left.withColumn("low", F.explode(F.sequence("low", "high", F.lit(width)))).withColumn("high", F.least("high", F.col("low") + width - 1))
        before = F.expr("substring(before, octet_length(before) - low + 1, low)")
        key = F.xxhash64("low", before, F.expr(f"substring(after, 1, {length} - high)"))
        keyed = starts.where(f"octet_length(before) >= low and octet_length(after) >= {length} - high").withColumn("key", key)
        keyed = keyed.join(keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "key")
        if width > 1:
            found.append(grouped_spans(keyed.where(F.col("size") <= GROUP_LIMIT).drop("low", "high", "size"), length))
            left = keyed.where(F.col("size") > GROUP_LIMIT).drop("key", "size")
    start = F.col("at") - F.col("low")
    return found[0].union(keyed.where("copies = 1").select("row", start.alias("start"), (start + length).alias("end")))


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """``row, start, end`` of byte ranges of ``texts`` (``_row, text``) covered by strings that start elsewhere too."""
    long = texts.where(F.octet_length("text") >= length).select(F.col("_row").alias("row"), "text")
    repeated = texts.sparkSession.sparkContext.broadcast(repeat_filter(long.select("text").mapInArrow(seed_hashes(length), HASHES)))
    places = materialize(long.mapInArrow(anchor_rows(length, repeated), "seed long, around long, row long, at int, left int, right int"))
    kinds = materialize(places.groupBy("seed", "around").agg(F.count("*").alias("copies"), F.min(F.struct("row", "at")).alias("first")))
    copied = places.join(kinds.where("copies > 1").select("seed", "around"), ["seed", "around"]).where(F.col("left") + F.col("right") >= length)
    whole = copied.select("row", (F.col("at") - F.col("left")).alias("start"), (F.col("at") + F.col("right")).alias("end"))
    # Anchors with several surroundings, one of which at least occurs once, may agree in part.
    mixed = materialize(kinds.groupBy("seed").agg(F.count("*").alias("kinds"), F.min("copies").alias("fewest")).where("kinds > 1 and fewest = 1"))
    partly = kinds.join(mixed.select("seed", "kinds"), "seed").select("first.*", "copies", F.col("seed").alias("key"), "kinds")
    few = with_surroundings(partly.where(F.col("kinds") <= GROUP_LIMIT), texts, length)
    spans = whole.union(grouped_spans(few, length))
    if not mixed.where(F.col("kinds") > GROUP_LIMIT).isEmpty():
        many = with_surroundings(partly.where(F.col("kinds") > GROUP_LIMIT), texts, length)
        spans = spans.union(crowded_spans(many, length))
    return spans


def drop_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Take every byte out of all texts that lies in a string of ``length`` bytes found at another place too.

    The other place may be in any row, the same one included; matches never cross
    rows and are judged on the input. Adds ``n_bytes`` (before), ``n_removed``,
    ``n_spans`` (runs taken out) and ``kept``, the bytes left over, in place of
    ``text``: a cut may split a character. Null and short texts lose nothing unless
    they are part of a longer match, which they cannot be. Repeated rows are copies
    of each other and lose all if long enough.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(keyed, length)
    by_row = spans.groupBy(F.col("row").alias("_row")).agg(F.collect_set(F.struct("start", "end")).alias("_spans"))

    def setup():
        def cut(batch: pa.RecordBatch) -> list[pa.Array]:
            sizes, removed, runs, kept = [], [], [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("_spans").to_pylist()):
                data = (text or "").encode()
                left, end, n = [], 0, 0
                for start, stop in sorted((s["start"], s["end"]) for s in spans or ()):
                    if start > end or n == 0:
                        left.append(data[end:start])
                        n += 1
                    end = max(end, stop)
                left.append(data[end:])
                kept.append(b"".join(left))
                sizes.append(len(data))
                removed.append(len(data) - len(kept[-1]))
                runs.append(n)
            return [*(pa.array(x, pa.int64()) for x in (sizes, removed, runs)), pa.array(kept, pa.binary())]

        return cut

    joined = keyed.join(by_row, "_row", "left")
    return add_columns(joined, setup, "n_bytes long, n_removed long, n_spans long, kept binary", drop=["text", "_spans", "_row"])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is found elsewhere in runs of 200 bytes, and a hash of what is not."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
