"""Token ids of whole texts, computed once per distinct word of a batch.

A subword tokenizer never merges across a space, so a text's ids are the ids of
its space-separated pieces in order. Text repeats words far more often than it
brings new ones: Arrow finds the distinct pieces of a batch, the tokenizer
library encodes those it has not just met, and NumPy copies their ids to every
place where they occur. The result equals encoding each text as a whole.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from glycoflow.llm.arrow import ragged

# Distinct pieces are encoded in joined runs of this many.
RUN = 64
# Pieces a worker remembers from earlier batches (about 200 bytes each).
REMEMBERED = 300_000
# Longer pieces (texts without usable spaces) are not remembered.
LONG_PIECE = 200
# Words of Latin letters, perhaps with a mark or a new line after them: these need no search for word limits.
PLAIN_WORD = re.compile("( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([,.]?)(?:\n([A-Za-zÀ-ÖØ-öø-ÿ]+)([,.]?))?")
# A space inside a longer run of white space: there the ids depend on the whole run.
ODD_SPACES = r"[\pZ\pC] (?:[\pZ\pC]|$)"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file below ``folder``, by default the one named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> str:
    """The tokenizer file's content, to be broadcast to the executors (a few MB at most)."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def distinct_pieces(texts: pa.Array, leading_space: bool) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Split texts at spaces into pieces that a tokenizer treats independently.

    Returns the distinct pieces, for every piece in order its index among them,
    and the number of pieces of each text. With ``leading_space`` a piece starts
    with the space before it, and a text whose white space does not allow a cut
    stays whole. Null texts are empty.
    """
    texts = pc.fill_null(texts.cast(pa.string()), "")
    words = pc.split_pattern(texts, " ") if leading_space else pc.ascii_split_whitespace(texts)
    if leading_space:
        odd = pc.match_substring_regex(texts, ODD_SPACES)
        if pc.any(odd).as_py():
            whole = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1), pa.int32()), texts)
            words = pc.if_else(odd, whole, words)
    counts = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = words.flatten().dictionary_encode()
    at, pieces = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.to_pylist()
    if leading_space:  # all but a text's first piece have a space before them
        at = at.copy()
        first = np.cumsum(counts) - counts
        openers = np.unique(at[first])
        at[first] = len(pieces) + np.searchsorted(openers, at[first])
        pieces = [" " + p for p in pieces] + [pieces[i] for i in openers]
    return at, pieces, counts


def sum_by_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``; run i holds ``counts[i]`` of them."""
    ends = np.concatenate([[0], np.cumsum(values)])
    return np.diff(ends[np.concatenate([[0], np.cumsum(counts)])])


def byte_symbols() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the code points
    from 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class TextEncoder:
    """Encodes arrays of texts with one tokenizer.

    ``leading_space`` says how the tokenizer treats a space: True if it belongs to
    the word after it (byte-level vocabularies), False if white space is dropped.
    Null texts are empty. Special strings inside texts become special ids, as the
    library does by default.
    """

    def __init__(self, vocabulary: str, leading_space: bool) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.leading_space = leading_space
        marks = sorted(self.tokenizer.get_added_tokens_decoder().items())
        self.mark_id, self.mark = (marks[-1][0], marks[-1][1].content) if marks else (None, None)
        self.lowers = self.tokenizer.normalizer is not None and self.tokenizer.normalizer.normalize_str("A") == "a"
        self.byte_map = dict(enumerate(byte_symbols()))
        self.known: dict[str, bytes] = {}
        self._encode_new([",", ".", "\n"])
        self.after_word = {"": b"", **self.known}

    def _encode_word(self, word: str) -> bytes:
        """Ids of one word of Latin letters, which the vocabulary's merges apply to as a whole."""
        if self.lowers:
            word = word.lower()
        ids = self.known.get(word)
        if ids is None:
            symbols = word.encode().decode("latin-1").translate(self.byte_map)
            ids = self.known[word] = array("I", [t.id for t in self.tokenizer.model.tokenize(symbols)]).tobytes()
        return ids

    def _encode_new(self, pieces: list[str]) -> None:
        """Put the ids of pieces met for the first time into ``known``."""
        alone = [p for p in pieces if self.mark is None or self.mark in p]
        for piece, coded in zip(alone, self.tokenizer.encode_batch_fast(alone, add_special_tokens=False)):
            self.known[piece] = np.array(coded.ids, np.uint32).tobytes()
        if alone:
            pieces = [p for p in pieces if self.mark is not None and self.mark not in p]
        # One call for many pieces: a special string after each marks where it ends.
        runs = [self.mark.join(pieces[i : i + RUN]) + self.mark for i in range(0, len(pieces), RUN)]
        coded = self.tokenizer.encode_batch_fast(runs, add_special_tokens=False)
        ids = np.concatenate([np.empty(0, np.uint32), *(np.array(e.ids, np.uint32) for e in coded)])
        ends = np.flatnonzero(ids == self.mark_id) * 4
        data, start = ids.tobytes(), 0
        for piece, end in zip(pieces, ends.tolist()):
            self.known[piece] = data[start:end]
            start = end + 4

    def _look_up(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, concatenated, and the number of ids of each."""
        if len(self.known) > REMEMBERED:
            self.known = {p: self.known[p] for p in pieces if p in self.known}
        new = []
        for piece in pieces:
            if piece not in self.known:
                if (plain := PLAIN_WORD.fullmatch(piece)) and len(piece) <= LONG_PIECE:
                    ids = self._encode_word(plain[1]) + self.after_word[plain[2]]
                    if plain[3]:
                        ids += self.after_word["\n"] + self._encode_word(plain[3]) + self.after_word[plain[4]]
                    self.known[piece] = ids
                else:
                    new.append(piece)
        self._encode_new(new)
        found = [self.known[p] for p in pieces]
        for long in (p for p in new if len(p) > LONG_PIECE):
            del self.known[long]
        return np.frombuffer(b"".join(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found)) // 4

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, concatenated, and the number of ids of each text."""
        at, pieces, counts = distinct_pieces(texts, self.leading_space)
        ids, lengths = self._look_up(pieces)
        return ids[ragged((np.cumsum(lengths) - lengths)[at], lengths[at])], sum_by_text(lengths[at], counts)


@lru_cache(maxsize=2)
def text_encoder(vocabulary: str, leading_space: bool) -> TextEncoder:
    """The worker process's encoder; it outlives a task."""
    return TextEncoder(vocabulary, leading_space)


def with_end(ids: np.ndarray, lengths: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to every text's ids."""
    return np.insert(ids, np.cumsum(lengths), np.uint32(end_id)), lengths + 1
