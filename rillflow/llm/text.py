"""Columns of texts as flat arrays, so that numpy works on many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Hashing a block takes about 50 times its bytes of memory, whatever the texts are.
BLOCK_BYTES = 1_000_000

# Odd, so that powers have inverses modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
IN_WORD = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])


def blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """UTF-8 bytes, end offsets and texts of runs of rows of about ``most`` bytes."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    cuts = np.unique(np.r_[0, np.flatnonzero(np.diff(offsets // most)) + 1, len(texts)])
    for a, b in pairwise(cuts):
        yield data[offsets[a]:offsets[b]], offsets[a + 1:b + 1] - offsets[a], texts[a:b]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def words(data: np.ndarray, ends: np.ndarray, in_word: np.ndarray = IN_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in a block of UTF-8 texts, and the text of each.

    Words are runs of bytes in ``in_word``: by default of ASCII letters and digits and
    of all other non-ASCII characters.
    """
    inside = np.r_[False, in_word[data], False]
    edges = inside[1:] != inside[:-1]
    cuts = np.unique(ends[:-1][(ends[:-1] > 0) & (ends[:-1] < len(data))])  # empty texts end where others do
    joint = cuts[inside[cuts] & inside[cuts + 1]]  # where one text's word touches the next one's
    start = np.sort(np.r_[np.flatnonzero(edges & inside[1:]), joint])
    end = np.sort(np.r_[np.flatnonzero(edges & inside[:-1]), joint])
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=total[1:])
    hashes = mixed((total[end] - total[start]) * powers(INVERSE, len(data) + 1)[start])
    return hashes, np.searchsorted(ends, start, side="right")


def shingles(data: np.ndarray, ends: np.ndarray, size: int,
             in_word: np.ndarray = IN_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the text of each, in order.

    A text of fewer words has one shingle of them all; a text without words has none.
    """
    word, text = words(data, ends, in_word)
    if not len(word):
        return word, text
    count = np.bincount(text, minlength=len(ends))
    first = np.cumsum(count) - count
    n = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    owner = np.repeat(np.arange(len(ends)), n)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n) + first[owner]
    out, last = np.zeros(len(owner), np.uint64), (first + count)[owner]
    for i in range(size):
        part = word[np.minimum(at + i, len(word) - 1)]
        out = np.where(at + i < last, out * np.uint64(BASE) + part, out)
    return mixed(out), owner
