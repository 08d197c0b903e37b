"""Words of many texts at once, as positions and 64-bit hashes in NumPy arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A-Z become a-z; all other bytes stay.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
IS_WORD = np.zeros(256, bool)
IS_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
# Or runs of anything but ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, *range(9, 14)]] = False

FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(8)] + [(1 << 64) - 1], np.uint64)


class Words(NamedTuple):
    """Words in reading order: lower-cased bytes of all texts, and per word its text, start, length and hash."""

    data: np.ndarray
    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    hash: np.ndarray
    text_start: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_spans(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte string ``data[start : start + length]``, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))  # the eight bytes from each position on
    result = mix(length.astype(np.uint64))
    rest = np.arange(len(start))
    done = 0
    while len(rest):
        left = length[rest] - done
        chunk = eight[start[rest] + done] & FIRST_BYTES[np.minimum(left, 8)]
        result[rest] = mix(result[rest] * np.uint64(0x9E3779B97F4A7C15) ^ chunk)
        done += 8
        rest = rest[left > 8]
    return result


def words_of(texts: pa.Array, is_word: np.ndarray = IS_WORD) -> Words:
    """The lower-cased words of each text, made of the bytes that ``is_word`` marks; null texts have none."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    body = texts.buffers()[2]
    data = LOWER[np.frombuffer(body, np.uint8)[offsets[0] : offsets[-1]]] if body else np.empty(0, np.uint8)
    edges = offsets - offsets[0]
    inside = np.concatenate([[False], is_word[data], [False]])
    cut = np.zeros(len(data) + 1, bool)
    cut[edges] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    text = np.searchsorted(edges, start, side="right") - 1
    return Words(data, text, start, end - start, hash_spans(data, start, end - start), edges[:-1])
