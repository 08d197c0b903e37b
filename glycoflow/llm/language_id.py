"""Language identification by cross-parsing entropy.

For each language a suffix automaton holds all substrings of a labelled sample. A
text is cut greedily into the longest phrases that the sample contains; the
language that needs the fewest phrases per character explains the text best. Many
stretches of text walk through the automata at once, one character per step.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glycoflow.llm.arrow import add_columns

# The labelled sample per language: so many documents, and from each one stretch of so many characters.
SAMPLE_DOCUMENTS = 60
SAMPLE_CHARACTERS = 600
# Texts are parsed in stretches of this many symbols, side by side.
STRETCH = 256

UNKNOWN = "und"


class Model(NamedTuple):
    """The automata of all languages, their states numbered through.

    A state's moves lie in ``moves`` at its ``places`` entry plus the symbol, between
    those of other states; each holds the state it belongs to and the next one.
    """

    languages: list[str]
    letters: str
    places: np.ndarray
    moves: np.ndarray
    starts: np.ndarray  # by language and symbol: the state after a phrase's first symbol, or the start state


def substring_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """The suffix automaton of a sequence: transitions of each state, state 0 being the start."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols:
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if length[at] + 1 == length[target]:
                link[state] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[state] = copy
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = link[at]
        last = state
    return moves


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """For every code point: its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for code in range(len(table)):
        if chr(code).isalpha():
            table[code] = ord(chr(code).lower()[0])
    return table


@lru_cache(maxsize=2)
def symbol_table(letters: str) -> np.ndarray:
    """For every code point its symbol: 0 between words, 1 for a letter not in ``letters``, then those."""
    lower = letter_table()
    own = np.ones(len(lower), np.int32)
    own[[ord(c) for c in letters]] = np.arange(2, len(letters) + 2)
    return np.where(lower > 0, own[lower], 0).astype(np.int32)


def symbols_of(text: str, letters: str) -> np.ndarray:
    """A text's symbols, with everything between two words taken as one."""
    codes = np.frombuffer(unicodedata.normalize("NFC", text).encode("utf-32-le", "surrogatepass"), "<u4")
    symbols = symbol_table(letters)[codes]
    return symbols[(symbols > 0) | np.concatenate([[True], symbols[:-1] > 0])] if len(symbols) else symbols


def sample(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS, characters: int = SAMPLE_CHARACTERS) -> list[tuple[str, str]]:
    """One stretch of text from each of at most ``documents`` documents per language.

    A hash of the row draws the documents and the place of the stretch, which may be
    anywhere in the text.
    """
    drawn = F.xxhash64("doc_id", "text")
    begin = F.pmod(drawn, F.greatest(F.length("text") - characters, F.lit(0)) + 1) + 1
    stretches = labelled.where("text is not null and lang is not null").select(
        "lang", drawn.alias("_drawn"), F.col("text").substr(begin.cast("int"), F.lit(characters)).alias("_stretch")
    )
    order = Window.partitionBy("lang").orderBy("_drawn")
    rows = stretches.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= documents).collect()
    return sorted({(r["lang"], r["_stretch"]) for r in rows})


def pack_moves(moves: list[dict[int, int]], symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Lay the moves of all states into one array, those of a state at its place plus the symbol.

    States with several moves are tried at random places until all their moves fall on
    free ones; states with one move then take what is left.
    """
    total = sum(len(to) for to in moves)
    size = 2 * total + symbols + 1
    taken = bytearray(size + symbols)
    places = np.zeros(len(moves), np.int64)
    packed = np.full(size + symbols, -1, np.int64)
    random = Random(0)
    for state in sorted((s for s, to in enumerate(moves) if len(to) > 1), key=lambda s: -len(moves[s])):
        to = moves[state]
        place = random.randrange(size)
        while any(taken[place + symbol] for symbol in to):
            place = random.randrange(size)
        places[state] = place
        for symbol, target in to.items():
            taken[place + symbol] = 1
            packed[place + symbol] = state << 32 | target
    single = [(state, *next(iter(to.items()))) for state, to in enumerate(moves) if len(to) == 1]
    if single:
        state, symbol, target = np.array(single, np.int64).T
        free = np.flatnonzero(np.frombuffer(taken, np.uint8)[symbols:] == 0)[: len(single)] + symbols
        places[state] = free - symbol
        packed[free] = state << 32 | target
    return places, packed


def fit(labelled: DataFrame) -> Model:
    """Build the automata from a bounded sample of ``doc_id, text, lang``; every letter in it has its own symbol."""
    return model_of(sample(labelled))


def model_of(sampled: list[tuple[str, str]]) -> Model:
    """The automata of pairs of language and text."""
    texts: dict[str, list[str]] = {}
    for lang, text in sampled:
        texts.setdefault(lang, []).append(unicodedata.normalize("NFC", text))
    codes = np.frombuffer("".join(t for own in texts.values() for t in own).encode("utf-32-le", "surrogatepass"), "<u4")
    letters = "".join(chr(c) for c in np.unique(letter_table()[codes]) if c)
    symbols = len(letters) + 2
    moves: list[dict[int, int]] = []
    starts = np.zeros((len(texts), symbols), np.int64)
    for i, own in enumerate(texts.values()):
        first = len(moves)
        automaton = substring_automaton(symbols_of(" ".join(own), letters).tolist())
        starts[i] = first
        starts[i, list(automaton[0])] = [first + target for target in automaton[0].values()]
        automaton[0] = {}  # every phrase begins by ``starts``
        moves += [{symbol: first + target for symbol, target in to.items()} for to in automaton]
    return Model(list(texts), letters, *pack_moves(moves, symbols), starts)


def phrase_rates(texts: list[str | None], model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Phrases per symbol of each text in each language, and which texts have a letter."""
    symbols = [symbols_of(t or "", model.letters) for t in texts]
    sizes = np.array([len(s) for s in symbols], np.int64)
    lettered = np.array([bool(s.any()) for s in symbols], bool)
    # Each text becomes equal stretches; the last one is filled with words' gaps that are not counted.
    rows = -(-sizes // STRETCH)
    lengths = np.full(int(rows.sum()), STRETCH, np.int64)
    last = np.cumsum(rows)[rows > 0] - 1
    lengths[last] -= (rows * STRETCH - sizes)[rows > 0]
    grid = np.zeros((len(lengths), STRETCH), np.int32)
    if len(lengths):
        grid[np.arange(STRETCH) < lengths[:, None]] = np.concatenate(symbols)
    order = np.argsort(-lengths, kind="stable")
    grid, active = np.ascontiguousarray(grid[order].T), np.searchsorted(-lengths[order], -np.arange(STRETCH), side="left")
    known = np.arange(len(model.languages))
    phrases = np.zeros((len(lengths), len(known)), np.int64)
    state = np.tile(model.starts[:, 1], (len(lengths), 1))  # the start states, which have no moves
    for i in range(STRETCH):
        n = int(active[i])
        if not n:
            break
        symbol = grid[i, :n, None]
        move = model.moves[model.places[state[:n]] + symbol]
        ends = move >> 32 != state[:n]
        phrases[:n] += ends
        state[:n] = np.where(ends, model.starts[known, symbol], move & 0xFFFFFFFF)
    owner = np.repeat(np.arange(len(texts)), rows)[order]
    total = np.zeros((len(texts), len(model.languages)))
    np.add.at(total, owner, phrases)
    return total / np.maximum(sizes, 1)[:, None], lettered


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every document; only its text is looked at.

    ``score`` is the margin by which the best language beats the second: 1 minus
    the ratio of their phrase rates (1 with a single language). Ties go to the first
    language in alphabetical order. Null texts and texts without a letter are
    ``und`` with score 0, as is everything if the sample was empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def setup():
        own = Model(*shared.value)

        def predict(batch: pa.RecordBatch) -> list[pa.Array]:
            rates, lettered = phrase_rates(batch.column("text").to_pylist(), own)
            if not own.languages:
                return [pa.array([UNKNOWN] * len(rates)), pa.array(np.zeros(len(rates)))]
            best = rates.argmin(axis=1)
            ranked = np.sort(rates, axis=1)
            margin = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-12) if rates.shape[1] > 1 else np.ones(len(rates))
            names = [own.languages[b] if known else UNKNOWN for b, known in zip(best, lettered)]
            return [pa.array(names, pa.string()), pa.array(np.where(lettered, margin, 0.0))]

        return predict

    return add_columns(docs, setup, "lang_pred string, score double", limit=2 << 20)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model fitted on four fifths of the labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit(docs.where(~held_out()))
    found = identify(docs.select("doc_id", "text", held_out().alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")
