"""I-Match fingerprints with randomised lexicon subsets.

Words too frequent or too rare to tell documents apart are left out: the lexicon
keeps the terms within a band of document frequency, in which copies of a text count
once. It is divided at random into subsets, and a document's fingerprint has one hash for each subset, over the
document's distinct terms in it. An edit changes only the subsets of the words it
touches, so the share of equal hashes tells how alike two documents are. Longer
documents use sparser subsets, which keeps the expected number of terms in each
below one. A second, shorter part has subsets of all the document's terms; it serves
where one of two documents has no term of the lexicon.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glycoflow.llm.arrow import add_columns, sliced
from glycoflow.llm.bloom import HASHES, hash_batch, maybe_repeated, repeat_filter
from glycoflow.llm.running import PART, PartCounter
from glycoflow.llm.words import mix, words_of
from glycoflow.session import materialize

# A term is kept if this share of the distinct texts holds it. The lower end bounds the
# lexicon: at most (mean distinct terms of a document) / RAREST terms.
RAREST, MOST_FREQUENT = 0.001, 0.25
SUBSETS, OWN_SUBSETS = 32, 16  # of the lexicon and of all terms, at each of two neighbouring densities
NO_TERMS = 255
MOST_HELD = 1 << 21  # terms that a task counts at once


class Subsets(NamedTuple):
    """The density level of several texts and their subsets' hashes (0: no term)."""

    level: np.ndarray
    hashes: np.ndarray

    def bytes(self) -> list[bytes]:
        return [bytes([lv]) + h.tobytes() for lv, h in zip(self.level.tolist(), self.hashes)]


class Prints(NamedTuple):
    """Fingerprints of several texts: subsets of the lexicon and of all their terms."""

    known: Subsets
    own: Subsets

    def bytes(self) -> list[bytes]:
        return [known + own for known, own in zip(self.known.bytes(), self.own.bytes())]


def add_up(terms: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms and the sums of their counts."""
    distinct, place = np.unique(terms, return_inverse=True)
    return distinct, np.bincount(place, times, len(distinct)).astype(np.int64)


def term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each distinct term and the number of documents that hold it, added up over a task.

    Counts are passed on early when there are too many terms to hold.
    """
    terms, times = np.empty(0, np.uint64), np.empty(0, np.int64)
    for own, count in batch_terms(batches):
        terms, times = add_up(np.concatenate([terms, own]), np.concatenate([times, count]))
        if len(terms) > MOST_HELD:
            yield counted(terms, times)
            terms, times = terms[:0], times[:0]
    yield counted(terms, times)


def counted(terms: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(times)], names=["term", "documents"])


def batch_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per batch, its distinct terms and the number of documents that hold each."""
    for batch in sliced(batches, "text"):
        words = words_of(batch.column("text"))
        order = np.lexsort((words.text, words.hash))
        term, text = words.hash[order], words.text[order]
        new = np.ones(len(term), bool)
        new[1:] = (term[1:] != term[:-1]) | (text[1:] != text[:-1])
        yield np.unique(term[new], return_counts=True)


def lexicon(docs: DataFrame, rarest: float = RAREST, most_frequent: float = MOST_FREQUENT) -> np.ndarray:
    """Sorted hashes of the terms held by between ``rarest`` and ``most_frequent`` of all distinct texts.

    Only texts that several rows may hold are shuffled to find their copies.
    """
    text = F.coalesce("text", F.lit(""))
    hashed = docs.select(text.alias("text"), F.xxhash64(text).alias("hash"))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield hash_batch(batch.column("hash").to_numpy().view(np.uint64))

    shared = docs.sparkSession.sparkContext.broadcast(repeat_filter(hashed.select("hash").mapInArrow(keys, HASHES)))

    def pick(batches: Iterator[pa.RecordBatch], repeated: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit = maybe_repeated(shared.value, batch.column("hash").to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([batch.column("text").filter(pa.array(hit == repeated))], names=["text"])

    total = hashed.select("hash").distinct().count()
    columns = "term long, documents long"
    single = hashed.mapInArrow(lambda batches: term_counts(pick(batches, False)), columns)
    copied = hashed.mapInArrow(lambda batches: pick(batches, True), "text string").distinct().mapInArrow(term_counts, columns)
    counts = single.union(copied).groupBy("term").agg(F.sum("documents").alias("n"))
    kept = counts.where(F.col("n").between(rarest * total, most_frequent * total)).select("term")
    return np.sort(kept.toPandas()["term"].to_numpy(np.int64).view(np.uint64))


def subset_hashes(text: np.ndarray, term: np.ndarray, texts: pa.Array, subsets: int) -> Subsets:
    """Hash the subsets of each text's distinct terms; a text without terms is known by its whole content."""
    count = np.bincount(text, minlength=len(texts))
    level = np.ceil(np.log2(np.maximum(count / subsets, 1))).astype(np.int64)
    draw = mix(term ^ np.uint64(0x5851F42D4C957F2D))
    sums = np.zeros((len(texts), 2 * subsets), np.uint64)
    for half in range(2):
        wanted = (np.uint64(1) << (level[text] + half).astype(np.uint64)) - np.uint64(1)
        kept = draw & wanted == 0
        subset = (draw[kept] >> np.uint64(59)).astype(np.int64) % subsets + half * subsets
        np.add.at(sums, (text[kept], subset), mix(draw[kept]) | np.uint64(1))
    hashes = np.where(sums > 0, mix(sums) >> np.uint64(48) | np.uint64(1), 0).astype("<u2")
    for i in np.flatnonzero(count == 0).tolist():
        level[i] = NO_TERMS
        hashes[i, :4] = np.frombuffer(xxhash.xxh3_64_digest((texts[i].as_py() or "").encode()), "<u2")
    return Subsets(level, hashes)


def fingerprint(texts: pa.Array, terms: np.ndarray) -> Prints:
    """Fingerprints over the lexicon ``terms`` and over all terms of each text."""
    words = words_of(texts)
    at = np.minimum(np.searchsorted(terms, words.hash), max(len(terms) - 1, 0))
    known = terms[at] == words.hash if len(terms) else np.zeros(len(at), bool)
    pairs = np.unique(words.text[known] * max(len(terms), 1) + at[known])  # distinct terms of each text, sorted
    text, term = np.divmod(pairs, max(len(terms), 1))
    # Of all terms, 40 bits of the hash; the text's number takes the other 24.
    own = np.unique(words.text.astype(np.uint64) << np.uint64(40) | words.hash >> np.uint64(24))
    own_text, own_term = (own >> np.uint64(40)).astype(np.int64), own & np.uint64((1 << 40) - 1)
    return Prints(
        subset_hashes(text, terms[term] if len(terms) else np.empty(0, np.uint64), texts, SUBSETS),
        subset_hashes(own_text, own_term, texts, OWN_SUBSETS),
    )


def shared_subsets(a: Subsets, b: Subsets) -> np.ndarray:
    """Share of equal hashes among the subsets in which either text has a term, row by row."""
    result, half = np.zeros(len(a.level)), a.hashes.shape[1] // 2
    for shift, one, other in ((0, slice(None), slice(None)), (1, slice(half, None), slice(half)), (-1, slice(half), slice(half, None))):
        rows = np.flatnonzero(b.level - a.level == shift)
        x, y = a.hashes[rows, one], b.hashes[rows, other]
        used = np.maximum(((x > 0) | (y > 0)).sum(axis=1), 1)
        result[rows] = ((x == y) & (x > 0)).sum(axis=1) / used
    whole = (a.level == NO_TERMS) | (b.level == NO_TERMS)
    result[whole] = ((a.level == b.level) & (a.hashes == b.hashes).all(axis=1))[whole]
    return result


def likeness(a: Prints, b: Prints) -> np.ndarray:
    """How alike texts are, row by row: by the lexicon if both have terms of it, else by all their terms."""
    known = (a.known.level != NO_TERMS) & (b.known.level != NO_TERMS)
    return np.where(known, shared_subsets(a.known, b.known), shared_subsets(a.own, b.own))


def edited(text: str, following: str) -> str:
    """The text with its last third replaced by as much of the beginning of the following one."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


COMPARED = "doc_id long, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"


def compare(doc_ids: pa.Array, texts: list[str], following: list[str], terms: np.ndarray) -> list[pa.Array]:
    """The columns of ``COMPARED`` for texts and the texts that follow them."""
    changed = [edited(a, b) for a, b in zip(texts, following)]
    own, new, after = (fingerprint(pa.array(x, pa.string()), terms) for x in (texts, changed, following))
    return [
        doc_ids,
        pa.array([len(t) for t in texts], pa.int64()),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed], pa.string()),
        pa.array(own.bytes(), pa.binary()),
        pa.array(new.bytes(), pa.binary()),
        pa.array(likeness(own, new)),
        pa.array(likeness(own, after)),
    ]


def packed(docs: DataFrame) -> DataFrame:
    """``doc_id, packed``: the texts compressed, for the way to the task that compares them."""

    def setup():
        press = zstandard.ZstdCompressor()
        return lambda batch: [pa.array([press.compress((t or "").encode()) for t in batch.column("text").to_pylist()], pa.binary())]

    return add_columns(docs.select("doc_id", "text"), setup, "packed binary", drop=["text"])


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and texts of packed rows, some megabytes at a time."""
    opener = zstandard.ZstdDecompressor()
    for batch in sliced(batches, "packed", 1 << 20):
        yield batch.column("doc_id"), [opener.decompress(t).decode() for t in batch.column("packed").to_pylist()]


def compare_with_next(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Compare every document with an edited copy of itself and with the next one, by falling ``doc_id``.

    The first document follows the last. Null texts are empty. Rows that share a
    ``doc_id`` follow each other in an order that their texts decide. Partitions are read as streams; the last
    document of each waits for the first of the next, in a table of two rows per
    partition.
    """
    shared = docs.sparkSession.sparkContext.broadcast(terms)
    names = [c.split(" ")[0] for c in COMPARED.split(", ")]

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, waiting, head = PartCounter().part, None, None
        nothing = pa.nulls(1)

        def rows(columns: list[pa.Array], head: str | None, tail: str | None) -> pa.RecordBatch:
            n = len(columns[0])
            extra = [pa.array([part] * n, pa.int32()), pa.array([head] + [None] * (n - 1), pa.string()), pa.array([tail] * n, pa.string())]
            return pa.RecordBatch.from_arrays([*columns, *extra], names=[*names, PART, "head", "tail"])

        for ids, texts in unpacked(batches):
            if waiting:
                ids, texts = pa.concat_arrays([waiting[0], ids]), [waiting[1], *texts]
            else:
                head = texts[0]
            if len(texts) > 1:
                yield rows(compare(ids[:-1], texts[:-1], texts[1:], shared.value), head, None)
                head = None
            waiting = ids[-1:], texts[-1]
        if waiting:
            kinds = [pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.float64(), pa.float64()]
            yield rows([waiting[0], *(nothing.cast(k) for k in kinds)], head, waiting[1])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, following = batch.column("tail").to_pylist(), batch.column("following").to_pylist()
            yield pa.RecordBatch.from_arrays(compare(batch.column("doc_id"), texts, following, shared.value), names=names)

    order = [F.col("doc_id").desc(), F.col("packed").desc()]
    ordered = packed(docs).repartitionByRange(order[0]).sortWithinPartitions(*order)
    stored = materialize(ordered.mapInArrow(stream, f"{COMPARED}, {PART} int, head string, tail string"))
    heads = stored.where("head is not null").select(PART, "head")
    whole = Window.orderBy(PART)  # one row per partition
    heads = heads.select(PART, F.coalesce(F.lead("head").over(whole), F.first("head").over(whole)).alias("following"))
    ends = stored.where("tail is not null").select("doc_id", "tail", PART).join(heads, PART)
    return stored.where("tail is null").select(*names).union(ends.mapInArrow(finish, COMPARED))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy of it, and tell how alike neighbours are."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = compare_with_next(docs, lexicon(docs))
    return found.withColumns({c: F.lower(F.hex(c)) for c in ("fingerprint", "edited_fingerprint")})
