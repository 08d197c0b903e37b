"""Packing documents into training sequences along a space-filling curve.

Each document's hashed token vector is projected to a few dimensions; its place
there gives a Hilbert key, so documents near each other on the curve share
vocabulary. All documents are laid end to end in key order and cut every
``length`` tokens. Sequences hold neighbouring documents, and only the last one
needs padding.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycoflow.llm.arrow import add_columns, ragged
from glycoflow.llm.running import running_start
from glycoflow.llm.token_files import ENCODE_BYTES, checksums
from glycoflow.llm.tokens import read_vocabulary, text_encoder, tokenizer_file, with_end
from glycoflow.session import new_work_dir

DIMENSIONS = 4
BITS = 15  # per dimension; the key has 60
BUCKETS = 1 << 16  # of hashed token ids


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of integer points (one row per dimension, ``bits`` bits each)."""
    x = [p.astype(np.int64) for p in points]
    for bit in range(bits - 1, 0, -1):  # undo the rotations and reflections of each level
        high, low = 1 << bit, (1 << bit) - 1
        for i in range(len(x)):
            is_set = (x[i] & high) != 0
            swap = np.where(is_set, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(is_set, x[0] ^ low, x[0] ^ swap)
            if i:
                x[i] = x[i] ^ swap
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn = np.where(x[-1] & (1 << bit), turn ^ ((1 << bit) - 1), turn)
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | ((axis ^ turn) >> bit & 1)
    return key


def curve_keys(ids: np.ndarray, lengths: np.ndarray, seed: int = 7) -> np.ndarray:
    """Hilbert key of each document: its token counts, hashed, projected at random and scaled to direction only.

    Every document must have at least one id.
    """
    directions = np.random.default_rng(seed).standard_normal((DIMENSIONS, BUCKETS)).astype(np.float32)
    bucket = (ids * np.uint32(2654435761)) >> np.uint32(16)
    starts = np.cumsum(lengths) - lengths
    sums = np.stack([np.add.reduceat(d[bucket], starts, dtype=np.float64) for d in directions]) if len(lengths) else np.empty((DIMENSIONS, 0))
    unit = sums / np.maximum(np.sqrt((sums**2).sum(axis=0)), 1e-12)
    return hilbert_key(np.clip((unit + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1), BITS)


def pack(docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048, leading_space: bool = True, keep_ids: bool = True) -> DataFrame:
    """Cut all documents into pieces that fill sequences of ``length`` tokens.

    Returns one row per piece: ``doc_id, start`` (ids of its document before it),
    ``ids`` (unless told not to), ``length, ids_crc32`` (of the ids as little-endian
    32-bit integers), ``doc_tokens, sequence_id, offset``. Null texts are empty and
    still hold their end id. Documents with equal keys follow by ``doc_id``;
    repeated rows are packed as often as they occur. An empty table gives no
    pieces. Only the last sequence can be short.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(tokenizer))
    # Stored ids take two bytes where the vocabulary allows it.
    stored = "<u2" if max(end_id, text_encoder(vocabulary.value, leading_space).tokenizer.get_vocab_size()) < 1 << 16 else "<u4"

    def encode_setup():
        encoder = text_encoder(vocabulary.value, leading_space)

        def encode(batch):
            ids, lengths = with_end(*encoder.encode(batch.column("text")), end_id)
            return binary_lists(ids.astype(stored), lengths), pa.array(lengths), pa.array(curve_keys(ids, lengths))

        return encode

    coded = add_columns(docs.select("doc_id", "text"), encode_setup, "ids binary, doc_tokens long, key long", drop=["text"], limit=ENCODE_BYTES)
    path = new_work_dir(spark, "encoded")
    coded.withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    coded = spark.read.parquet(path)
    places = running_start(coded.select("key", "doc_id", "row", "doc_tokens"), ["key", "doc_id", "row"], "doc_tokens", "at")
    placed = coded.select("row", "doc_id", "ids", "doc_tokens").join(places.select("row", "at"), "row").drop("row")
    columns = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return placed.mapInArrow(
        lambda batches: (cut(batch, length, stored, keep_ids) for batch in batches), columns + ", ids array<int>" * keep_ids
    )


def binary_lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Consecutive runs of ``values`` as binary strings."""
    edges = np.concatenate([[0], np.cumsum(lengths)]) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(values)])


def cut(batch: pa.RecordBatch, length: int, stored: str, keep_ids: bool) -> pa.RecordBatch:
    """Cut each document where its tokens pass from one sequence to the next."""
    at, size = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("at", "doc_tokens"))
    first = at // length
    pieces = (at + size - 1) // length - first + 1
    doc = np.repeat(np.arange(len(at)), pieces)
    sequence = ragged(first, pieces).astype(np.int64)
    begin = np.maximum(sequence * length, at[doc])
    end = np.minimum((sequence + 1) * length, (at + size)[doc])
    ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), stored).astype("<u4")
    edges = np.concatenate([[0], np.cumsum(end - begin)])  # pieces keep the order of the ids
    columns = {
        "doc_id": batch.column("doc_id").take(pa.array(doc)),
        "start": begin - at[doc],
        "length": end - begin,
        "ids_crc32": checksums(ids, edges),
        "doc_tokens": size[doc],
        "sequence_id": sequence,
        "offset": begin - sequence * length,
    }
    if keep_ids:
        columns["ids"] = pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(ids.view(np.int32)))
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], names=list(columns))


def write_sequences(pieces: DataFrame, path: str) -> None:
    """Write ``sequence_id, ids`` with each sequence's pieces joined, neighbours on the curve in the same files."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = pieces.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
    joined.repartitionByRange("sequence_id").sortWithinPartitions("sequence_id").write.parquet(path)


def packing_digest(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 2048 tokens and return each piece's place with a checksum of its ids."""
    return pack(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1, keep_ids=False)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the whole ``documents`` table along the curve."""
    return packing_digest(spark.read.parquet(f"{data_dir}/documents.parquet"))
