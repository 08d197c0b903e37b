"""Grouping spelling variants: words one letter apart, and the frequent form behind a rare one.

Words are found through grams of variable length. A gram that few words hold stays
short; a frequent one is extended, so that lists of words stay short. One edit
touches only the grams around it: their greatest possible number is each word's own
bound, and the word is listed only under that many of its rarest grams and one more.
Two words one edit apart always meet in one of these lists; their distance is then verified.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycoflow.session import materialize

LETTERS = r"A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORTEST, LONGEST = 3, 5  # grams; they get shorter where words have no more letters than the longest
FREQUENT = 40  # words; a gram that more of them hold is extended
MOST_FREQUENT_GRAMS = 1 << 20  # at most so many go to every task
END = "\n"  # fills the grams at the end of a word


def word_counts(docs: DataFrame, min_letters: int = 6, min_count: int = 5, noise: int | None = None) -> DataFrame:
    """``word, n``: words of at least ``min_letters`` letters and how often they occur, at least ``min_count`` times.

    Words are runs of ASCII letters and the characters U+00C0 to U+00FF; only A-Z are
    lower-cased. With ``noise``, one letter is missing from about one word in so many,
    chosen by a hash of ``doc_id`` and word, to try the grouping on known errors. Null texts have no words.
    """
    found = F.expr(f"regexp_extract_all(text, '[{LETTERS}]{{{min_letters},}}', 0)".replace("\\", "\\\\"))
    words = docs.select("doc_id", F.explode(found).alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))
    if noise:
        key = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.col("word")).cast("binary"))
        at = (key % F.length("word")).cast("int")
        shorter = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.length("word")))
        words = words.select(F.when(key % noise == 0, shorter).otherwise(F.col("word")).alias("word")).where(F.length("word") >= min_letters)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


class Grams(NamedTuple):
    """The gram dictionary: the lengths allowed, and the grams too frequent to stay as short as they are."""

    shortest: int
    longest: int
    frequent: frozenset[str]

    def decompose(self, word: str) -> list[str]:
        """The gram that starts at each letter: the shortest that is not frequent, or the longest allowed."""
        padded, result = word + END * self.longest, []
        for i in range(len(word)):
            size = self.shortest
            while size < self.longest and padded[i : i + size] in self.frequent:
                size += 1
            result.append(padded[i : i + size])
        return result


def gram_dictionary(words: DataFrame) -> Grams:
    """Find the grams that too many words hold.

    Even a change of the last letter must leave the first gram alone, so all grams are shorter than the shortest word.
    Of all occurrences, only a share of 1 in ``MOST_FREQUENT_GRAMS`` or more makes a gram frequent in a very large
    vocabulary, so there are never more of them than that number.
    """
    letters, least = words.agg(F.sum(F.length("word")), F.min(F.length("word"))).first()
    longest = max(1, min(LONGEST, (least or LONGEST) - 1))
    shortest = min(SHORTEST, longest)

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            padded = [(len(w), w + END * longest) for w in batch.column("word").to_pylist()]
            found = Counter(word[i : i + q] for size, word in padded for i in range(size) for q in range(shortest, longest))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["gram", "n"])

    counts = words.select("word").mapInArrow(grams, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    limit = max(FREQUENT, (letters or 0) * (longest - shortest) // MOST_FREQUENT_GRAMS)
    return Grams(shortest, longest, frozenset(r["gram"] for r in counts.where(F.col("n") > limit).select("gram").toLocalIterator()))


def most_affected(grams: list[str]) -> int:
    """How many grams one inserted, deleted or replaced letter can touch at most."""
    change = np.zeros(len(grams) + max(map(len, grams), default=0) + 1, np.int64)
    starts = np.arange(len(grams))
    np.add.at(change, starts, 1)
    np.add.at(change, starts + np.array([len(g) for g in grams]), -1)
    return int(np.cumsum(change).max())


def postings(words: DataFrame, grams: Grams) -> DataFrame:
    """``gram, at, before, after, word, n``: each word under its rarest grams, one more than an edit can touch.

    ``before`` and ``after`` are hashes of the letters on both sides of the gram.
    """
    shared = words.sparkSession.sparkContext.broadcast(grams)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [shared.value.decompose(w) for w in batch.column("word").to_pylist()]
            columns = [batch.column("word"), batch.column("n"), pa.array(own, pa.list_(pa.string())), pa.array([most_affected(g) for g in own], pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=["word", "n", "grams", "affected"])

    split_words = materialize(words.mapInArrow(split, "word string, n long, grams array<string>, affected int"))
    listed = split_words.select("word", "n", "affected", F.posexplode("grams").alias("at", "gram"))
    sizes = listed.groupBy("gram").agg(F.count("*").alias("size"))
    # One order of all grams, from rare to frequent, decides which ones list a word.
    ranked = listed.join(sizes, "gram").groupBy("word", "n").agg(
        F.array_sort(F.collect_list(F.struct("size", "gram", "at"))).alias("grams"), F.first("affected").alias("affected")
    )
    listed = ranked.select("word", "n", F.explode(F.slice("grams", F.lit(1), F.col("affected") + 1)).alias("g")).select("g.gram", "g.at", "word", "n")
    before = F.xxhash64(F.substring("word", F.lit(1), F.col("at")))
    after = F.xxhash64(F.substring("word", F.col("at") + F.length("gram") + 1, F.length("word")))
    return listed.select("gram", "at", before.alias("before"), after.alias("after"), "word", "n")


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: all pairs of words exactly one inserted, deleted or replaced letter apart, both ways."""
    lists = materialize(postings(words, gram_dictionary(words)))
    # An edit moves the grams behind it by one place at most.
    moved = F.explode(F.array(*(F.col("at") + step for step in (-1, 0, 1))))
    a, b = lists.withColumn("at", moved).alias("a"), lists.alias("b")
    # It lies before or behind a gram that it leaves alone, so the other side is the same. This cheap test comes first.
    one_side = (F.col("a.before") == F.col("b.before")) | (F.col("a.after") == F.col("b.after"))
    same_place = (F.col("a.gram") == F.col("b.gram")) & (F.col("a.at") == F.col("b.at"))
    met = a.join(b, same_place & one_side & (F.col("a.word") < F.col("b.word")) & (F.levenshtein("a.word", "b.word", 1) == 1))
    pairs = met.select(F.col("a.word").alias("a"), F.col("a.n").alias("a_n"), F.col("b.word").alias("b"), F.col("b.n").alias("b_n"))
    pairs = materialize(pairs.distinct())
    return pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")).union(pairs.select("b", "a", "a_n"))


def roots(forms: DataFrame, max_count: int, ratio: int) -> DataFrame:
    """``word, root``: where the forms (``word, form``) lead in the end.

    Each step multiplies the count by ``ratio`` at least, which bounds the steps; every round doubles those taken.
    """
    found = materialize(forms.select("word", F.col("form").alias("root")))
    steps = math.log(max(max_count, 2), max(ratio, 2))
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        further = found.select(F.col("word").alias("root"), F.col("root").alias("further"))
        found = materialize(found.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    return found


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Group the words of a table ``word, n`` around their most frequent spellings.

    ``form`` is the word one edit away with the highest count, if that is at least
    ``ratio`` (2 or more) times the word's own; ties go to the first in code-point order. ``root``
    follows the forms to the last, or is the word itself. ``n_near`` counts all words one edit away.
    Words are expected once each; a null word is left out, and one of a single letter has no near words.
    """
    words = materialize(words.where("word is not null"))
    longer = words.where(F.length("word") > 1)
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(longer).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = words.join(near, "word", "left")
    likely = -F.col("best.order") >= ratio * F.col("n")
    formed = materialize(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(likely, F.col("best.near")).alias("form"), F.when(likely, -F.col("best.order")).alias("form_n")))
    last = roots(formed.where("form is not null"), words.agg(F.max("n")).first()[0] or 0, ratio)
    return formed.join(last, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents, with a letter taken out of one word in 199."""
    return spelling_variants(word_counts(spark.read.parquet(f"{data_dir}/documents.parquet"), noise=199))
