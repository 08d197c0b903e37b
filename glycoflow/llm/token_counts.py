"""Token counts by byte-pair merging, without producing token ids.

Each word's symbols form a linked list and its adjacent pairs a heap by merge
rank. Popping the lowest rank (leftmost first) merges a pair and offers the new
neighbours; the count is the number of symbols minus the number of merges.
Words recur, so each distinct word of a batch is counted once.
"""

from __future__ import annotations

import heapq
import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycoflow.llm.arrow import add_columns
from glycoflow.llm.tokens import LONG_PIECE, byte_symbols, distinct_pieces, read_vocabulary, sum_by_text, tokenizer_file

# How byte-level vocabularies cut text into words before merging.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# Words a worker remembers the count of (about 130 bytes each).
REMEMBERED = 800_000


class TokenCounter:
    """Counts the tokens that a byte-level pair-merging vocabulary gives a text."""

    def __init__(self, vocabulary: str) -> None:
        import regex

        read = json.loads(vocabulary)
        pairs = (m if isinstance(m, list) else m.split(" ") for m in read["model"]["merges"])
        self.ranks = {(left, right): rank for rank, (left, right) in enumerate(pairs)}
        special = [regex.escape(t["content"]) for t in read["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None
        self.words = regex.compile(WORD_PATTERN)
        self.symbols = byte_symbols()
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Symbols of the word minus the merges that apply to it."""
        symbols: list[str | None] = [self.symbols[b] for b in word.encode()]
        count, ranks = len(symbols), self.ranks
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        heap = [(r, i, p) for i, p in enumerate(zip(symbols, symbols[1:])) if (r := ranks.get(p)) is not None]
        heapq.heapify(heap)
        end = count
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != pair[0] or j >= end or symbols[j] != pair[1]:
                continue  # one of the two has been merged meanwhile
            symbols[i], symbols[j] = pair[0] + pair[1], None
            count -= 1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (r := ranks.get(p := (symbols[i], symbols[k]))) is not None:
                    heapq.heappush(heap, (r, i, p))
            if (h := before[i]) >= 0 and (r := ranks.get(p := (symbols[h], symbols[i]))) is not None:
                heapq.heappush(heap, (r, h, p))
        return count

    def count_piece(self, piece: str) -> int:
        """Tokens of a stretch of text; special strings in it count as one each."""
        if self.special is None:
            return sum(map(self.count_word, self.words.findall(piece)))
        parts = self.special.split(piece)
        return len(parts) - 1 + sum(self.count_word(w) for part in parts for w in self.words.findall(part))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; null texts have none."""
        at, pieces, counts = distinct_pieces(texts, leading_space=True)
        if len(self.known) > REMEMBERED:
            self.known = {}
        known = self.known
        found = np.empty(len(pieces), np.int64)
        for i, piece in enumerate(pieces):
            n = known.get(piece)
            if n is None:
                n = self.count_piece(piece)
                if len(piece) <= LONG_PIECE:
                    known[piece] = n
            found[i] = n
        return sum_by_text(found[at], counts)


@lru_cache(maxsize=2)
def token_counter(vocabulary: str) -> TokenCounter:
    """The worker process's counter; it outlives a task."""
    return TokenCounter(vocabulary)


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` to every row and take ``text`` away.

    ``tokenizer`` is the path of a byte-level pair-merging vocabulary of the
    tokenizers library. Null and empty texts have 0 of both. Repeated rows are
    counted each; columns of the same names are replaced.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer))

    def setup():
        counter = token_counter(vocabulary.value)

        def count(batch):
            text = batch.column("text")
            return pc.fill_null(pc.binary_length(text), 0).cast(pa.int64()), pa.array(counter.count(text))

        return count

    return add_columns(docs, setup, "n_bytes long, n_tokens long", drop=["text"])


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it passes a context of 512 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, tokenizer_file("byte_bpe_50k.json")).withColumn("over_limit", F.col("n_tokens") > 512)
