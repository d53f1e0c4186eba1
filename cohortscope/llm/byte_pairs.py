"""Byte-level BPE encoding and decoding by tree reduction.

Encodings of byte strings form a monoid. A long piece is halved until its parts
are short, the parts are encoded, and neighbours are joined: a sequence of tokens
is the encoding of its bytes exactly when every two adjacent tokens are the
encoding of theirs, so where the two tokens at the seam are stable, joining is
concatenation. Where they are not, a window around the seam is encoded anew, and
grows until its tokens are stable towards both neighbours. Decoding concatenates
the tokens' bytes.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .word_hashes import bounded

# How a text is cut into pieces, each encoded by itself.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_BYTES = 6
CACHED_PIECES = 100_000
CACHED_CHARS = 1 << 23  # beyond this the pieces kept are given up, so long ones cannot fill the memory
ROWS_AT_ONCE = 200


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: a base64 token and its rank in each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class Encoder:
    """Encodes and decodes by one vocabulary. Holds every single byte as a token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(PIECES).findall
        self.stable = lru_cache(CACHED_PIECES)(self._stable)
        self.piece = lru_cache(CACHED_PIECES)(self._piece)
        self.kept = 0  # characters of the pieces encoded since
        self.leaf = lru_cache(CACHED_PIECES)(self.merged)

    def merged(self, data: bytes) -> list[int]:
        """The encoding by its definition: merge the pair of lowest rank, leftmost first."""
        if len(data) > 64:
            return self._merged_long([data[i:i + 1] for i in range(len(data))])
        get, none = self.ranks.get, len(self.ranks)
        cuts = list(range(len(data) + 1))
        pairs = [get(data[i:i + 2], none) for i in range(len(data) - 1)]
        while pairs and (least := min(pairs)) < none:
            i = pairs.index(least)
            del cuts[i + 1], pairs[i]
            if i < len(pairs):
                pairs[i] = get(data[cuts[i]:cuts[i + 2]], none)
            if i:
                pairs[i - 1] = get(data[cuts[i - 1]:cuts[i + 1]], none)
        return [get(data[i:j]) for i, j in pairwise(cuts)]

    def _merged_long(self, parts: list[bytes]) -> list[int]:
        """The same for many parts, with the pairs in a heap."""
        ranks, end = self.ranks, len(parts)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(r, i, 2) for i in range(end - 1) if (r := ranks.get(parts[i] + parts[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, size = heapq.heappop(heap)
            j = after[i]
            if not parts[i] or j == end or len(parts[i]) + len(parts[j]) != size:
                continue  # one of the two has been merged since
            parts[i], parts[j] = parts[i] + parts[j], b""
            after[i] = after[j]
            if after[j] < end:
                before[after[j]] = i
            for a in (before[i], i):
                if a >= 0 and (b := after[a]) < end:
                    pair = parts[a] + parts[b]
                    if (rank := ranks.get(pair)) is not None:
                        heapq.heappush(heap, (rank, a, len(pair)))
        return [ranks[p] for p in parts if p]

    def _stable(self, left: int, right: int) -> bool:
        return self.merged(self.tokens[left] + self.tokens[right]) == [left, right]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two neighbours' bytes together."""
        if not left or not right or self.stable(left[-1], right[0]):
            return left + right
        width = 1
        while True:
            window = self.decode(left[-width:] + right[:width])
            middle = self.leaf(window) if len(window) <= 2 * LEAF_BYTES else self.merged(window)
            if ((width >= len(left) or self.stable(left[-width - 1], middle[0]))
                    and (width >= len(right) or self.stable(middle[-1], right[width]))):
                return left[:-width] + middle + right[width:]
            width *= 2

    def tree(self, data: bytes) -> list[int]:
        if len(data) <= LEAF_BYTES:
            return self.leaf(data)
        half = len(data) // 2
        return self.join(self.tree(data[:half]), self.tree(data[half:]))

    def _piece(self, piece: str) -> bytes:
        """A piece's ids as 4 bytes each, which is small to keep and quick to put on end."""
        self.kept += len(piece)
        data = piece.encode()
        rank = self.ranks.get(data)
        return array("i", self.tree(data) if rank is None else (rank,)).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        ids = np.frombuffer(b"".join(map(self.piece, self.split(text))), np.int32)
        if self.kept > CACHED_CHARS:
            self.piece.cache_clear()
            self.kept = 0
        return ids

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def _with(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    """``batch`` with the column ``name`` at its end."""
    kept = [c for c in batch.schema.names if c != name]
    return pa.record_batch([*[batch[c] for c in kept], values], [*kept, name])


def _schema(docs: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*[f for f in docs.schema.fields if f.name != name], T.StructField(name, kind)])


def encode_texts(docs: DataFrame, ranks_path: str, *, text_col: str = "text",
                 ids_col: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each whole text, as ordinary text without special tokens.

    ``ranks_path`` is a file on the driver; the vocabulary, whose size does not
    depend on the data, is broadcast. A null or empty text has an empty list of ids.
    An existing column ``ids_col`` is replaced and an empty table stays empty.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks.value)
        for batch in bounded(batches, text_col):
            ids = [encoder.encode(text.as_py() or "") for text in batch[text_col]]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield _with(batch, ids_col, pa.ListArray.from_arrays(ends, np.concatenate(ids)))

    return docs.mapInArrow(encoded, _schema(docs, ids_col, T.ArrayType(T.IntegerType())))


def decode_ids(docs: DataFrame, ranks_path: str, *, ids_col: str = "ids",
               bytes_col: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the ids of each row stand for; none for a null or empty list.

    The bytes of any text's ids are the text's UTF-8 bytes.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks.value)
        for whole in batches:
            for start in range(0, len(whole), ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                texts = [encoder.decode(ids.values.to_pylist() if ids.is_valid else ()) for ids in batch[ids_col]]
                yield _with(batch, bytes_col, pa.array(texts, pa.binary()))

    return docs.mapInArrow(decoded, _schema(docs, bytes_col, T.BinaryType()))
