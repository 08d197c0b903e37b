"""Token-id files: ORC tables of whole documents as token ids, in document order.

ORC stores the ids with integer run-length encoding in stripes, which Spark reads
in parallel. Row indexes and Bloom filters on ``doc_id`` let a read for a few
documents skip all other stripes and row groups.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycoflow.llm.arrow import add_columns
from glycoflow.llm.running import IN_PART, PART, PartCounter, global_start
from glycoflow.llm.tokens import read_vocabulary, text_encoder, tokenizer_file, with_end
from glycoflow.session import new_work_dir

ENCODE_BYTES = 8 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    leading_space: bool = False,
    stripe_bytes: int = 64 << 20,
    rows_per_index: int = 1000,
) -> None:
    """Encode every whole text and write ``doc_id, ids, n_tokens`` as ORC in ascending ``doc_id`` order.

    ``tokenizer`` is the path of a file of the tokenizers library; ``end_id`` is
    appended to each document. A null text is empty. Rows without a ``doc_id``
    come first; rows that share one lie next to each other in the order of their
    texts. An empty table gives an empty dataset. Other columns are not written.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer))

    def setup():
        encoder, counter = text_encoder(vocabulary.value, leading_space), PartCounter()

        def encode(batch):
            ids, lengths = with_end(*encoder.encode(batch.column("text")), end_id)
            edges = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(edges), pa.array(ids.view(np.int32)))
            return lists, pa.array(lengths), pa.array([counter.part] * len(lengths), pa.int32()), pa.array(counter.starts(lengths))

        return encode

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    types = f"ids array<int>, n_tokens long, {PART} int, {IN_PART} long"
    coded = add_columns(ordered, setup, types, drop=["text"], limit=ENCODE_BYTES)
    (
        coded.write.option("compression", "zstd")
        .option("orc.stripe.size", stripe_bytes)
        .option("orc.row.index.stride", rows_per_index)
        .option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", 0.01)
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """All documents of a token-id dataset: ``doc_id, ids, n_tokens, start``.

    ``start`` counts the ids of all documents before this one. A filter on
    ``doc_id`` reaches the files' indexes.
    """
    return global_start(spark.read.orc(path), "n_tokens")


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """``doc_id, ids`` of the named documents, reading only stripes whose index and Bloom filter may hold them."""
    return spark.read.orc(path).where(F.col("doc_id").isin(doc_ids)).select("doc_id", "ids")


def checksums(ids: np.ndarray, edges: np.ndarray) -> pa.Array:
    """CRC-32 of consecutive runs of ids, taken as little-endian unsigned 32-bit integers."""
    data = memoryview(ids.astype("<u4", copy=False)).cast("B")
    ends = (edges.astype(np.int64) * 4).tolist()
    return pa.array([zlib.crc32(data[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())


def token_file_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``documents`` as token-id files, read them back, and give each document's place and checksum.

    Returns ``doc_id, start, n_tokens, ids_crc32``; proves that the files hold
    every id of every document in order.
    """
    path = new_work_dir(spark, "token-ids")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    stored = read_token_files(spark, path)

    def check(batch: pa.RecordBatch) -> list[pa.Array]:
        ids = batch.column("ids")
        return [checksums(ids.values.to_numpy(zero_copy_only=False).view(np.uint32), ids.offsets.to_numpy())]

    checked = add_columns(stored, lambda: check, "ids_crc32 long", text=None, drop=["ids"])
    return checked.select("doc_id", "start", "n_tokens", "ids_crc32")
