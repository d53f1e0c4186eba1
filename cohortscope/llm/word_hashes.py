"""Hashing the words of many texts at once, on arrays of bytes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = [0x20, *range(0x09, 0x0E)]
_LOWER = np.arange(256)
_LOWER[ord("A"):ord("Z") + 1] += 32
_CODES = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)[_LOWER]
_BASE = np.uint64(0x9E3779B97F4A7C13)
_PART_BYTES = 1 << 18

#: Kinds of bytes: 0 separates words, any other change of kind starts a new word.
WORDS = np.ones(256, np.uint8)
WORDS[_SPACE] = 0
WORDS_AND_MARKS = WORDS.copy()
WORDS_AND_MARKS[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = 2


def mixed(h: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values, in which every bit counts."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts on end, and where each begins (and the last ends)."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    return data, ends - ends[0]


def bounded(batches: Iterator[pa.RecordBatch], text_col: str, volume: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The rows in batches that hold about ``volume`` bytes of text; a longer text comes alone."""
    for batch in batches:
        sizes = pc.binary_length(batch[text_col]).fill_null(0).to_numpy(zero_copy_only=False)
        place = np.cumsum(sizes) // volume
        cuts = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), len(batch)] if len(batch) else []
        for start, end in pairwise(cuts):
            yield batch.slice(start, end - start)


def word_hashes(texts: pa.Array, kinds: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of the texts in order (A-Z as a-z), and each text's first word.

    The second array has one entry more than there are texts: the number of words.
    """
    data, ends = text_bytes(texts)
    kind = kinds[data]
    new = np.ones(len(data), bool)
    np.not_equal(kind[1:], kind[:-1], out=new[1:])
    new[ends[:-1][ends[:-1] < len(data)]] = True
    starts = np.flatnonzero(new)
    sizes = np.diff(starts, append=len(data))
    powers = np.full(max(sizes, default=1), _BASE)
    powers[0] = 1
    powers = np.cumprod(powers)
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):  # part by part, to keep the arrays small
        upto = max(at + 1, int(np.searchsorted(starts, starts[at] + _PART_BYTES)))
        part, first = sizes[at:upto], starts[at]
        place = np.arange(part.sum()) - np.repeat(starts[at:upto] - first, part)
        codes = _CODES[data[first:first + len(place)]]
        hashes[at:upto] = np.add.reduceat(codes * powers[place], starts[at:upto] - first)
        at = upto
    words = kind[starts] > 0
    return mixed(hashes[words]), np.searchsorted(starts[words], ends)
