"""Removing byte strings that also occur in an earlier document, by suffix arrays.

Every string of ``LENGTH`` bytes contains shorter strings, one of which has the least
hash: its anchor. Equal strings have equal anchors, so a string can only repeat
where its anchor does. Stretches of text around anchors that occur in one document
alone are left out; the others are sent to the shard of their anchor.

A shard sorts the suffixes of its stretches by Larsson-Sadakane refinement: suffixes
are ranked by their first 8 bytes, and groups of equal rank are sorted by the rank
of what follows, which doubles the compared length each time. At ``LENGTH`` bytes a
group holds exactly the suffixes whose common prefix has that length or more. Large
shards are cut into blocks with a suffix array each; strings of one anchor that lie in
several blocks are merged by binary search among those of the blocks before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .word_hashes import bounded, mixed

LENGTH = 50
ANCHOR_BYTES = 16
PIECE_BYTES = 1 << 20
BLOCK_BYTES = 1 << 21
ROWS = 20_000
_CODEC = pa.Codec("zstd", compression_level=3)


def _words(data: np.ndarray, order: str) -> np.ndarray:
    """The 8 bytes from each position on as a number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    out = np.empty(len(data) + 8, np.uint64)
    for k in range(8):
        part = padded[k:k + (len(data) + 8 - k + 7) // 8 * 8]
        part = part[:len(part) // 8 * 8].view(order)
        out[k::8][:len(part)] = part[:len(out[k::8])]
    return out[:len(data)]


def anchored_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of all strings of ``length`` bytes in ``data``.

    Neighbouring strings with one anchor form a run: its anchor's hash, the first
    string's position and the number of strings. Long texts are taken piece by piece.
    """
    runs = [(np.zeros(0, np.int64),) * 3]
    for piece in range(0, len(data) - length + 1, PIECE_BYTES):
        anchor, first, count = _runs_of_piece(data[piece:piece + PIECE_BYTES + length - 1], length)
        runs.append((anchor, first + piece, count))
    return tuple(np.concatenate(column) for column in zip(*runs, strict=True))


def _runs_of_piece(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = _words(data, "<u8")
    least = mixed(words[:-8] * np.uint64(0x9E3779B97F4A7C15) + words[8:])[:len(data) - ANCHOR_BYTES + 1]
    span, width = length - ANCHOR_BYTES + 1, 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return least[starts].view(np.int64), starts, np.diff(starts, append=len(data) - length + 1)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed for their way to other tasks."""
    for batch in bounded(batches, "whole"):
        texts = batch["whole"].cast(pa.binary()).fill_null(b"")
        yield pa.record_batch([batch["id"], pc.binary_length(texts).cast(pa.int64()),
                               pa.array([_CODEC.compress(t.as_buffer(), asbytes=True) for t in texts], pa.binary())],
                              ["id", "n_bytes", "packed"])


def _unpacked(batch: pa.RecordBatch) -> Iterator[pa.Buffer]:
    """The bytes of each text in turn."""
    for packed, size in zip(batch["packed"], batch["n_bytes"].to_pylist(), strict=True):
        yield _CODEC.decompress(packed.as_buffer(), size) if size else pa.py_buffer(b"")


def _anchors(length: int):
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The anchors of each document."""
        for batch in batches:
            held: list[tuple[np.ndarray, np.ndarray]] = []
            rows = 0
            for text, doc in zip(_unpacked(batch), batch["id"].to_pylist(), strict=True):
                found = np.unique(anchored_runs(np.frombuffer(text, np.uint8), length)[0])
                held.append((found, np.full(len(found), doc)))
                rows += len(found)
                if rows > ROWS:
                    yield pa.record_batch([np.concatenate(c) for c in zip(*held, strict=True)], ["anchor", "id"])
                    held, rows = [], 0
            if rows:
                yield pa.record_batch([np.concatenate(c) for c in zip(*held, strict=True)], ["anchor", "id"])
    return anchors


def _stretches(length: int):
    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes of each run whose anchor is shared."""
        for batch in batches:
            for text, doc, shared in zip(_unpacked(batch), batch["id"].to_pylist(), batch["shared"], strict=True):
                anchor, first, count = anchored_runs(np.frombuffer(text, np.uint8), length)
                chosen = np.flatnonzero(np.isin(anchor, shared.values.to_numpy()))
                data = memoryview(text)
                for at in range(0, len(chosen), ROWS):
                    part = chosen[at:at + ROWS]
                    cut = [bytes(data[a:b]) for a, b in zip(
                        first[part].tolist(), (first + count + length - 1)[part].tolist(), strict=True)]
                    yield pa.record_batch([anchor[part], np.full(len(cut), doc), first[part], pa.array(cut, pa.binary())],
                                          ["anchor", "id", "first", "bytes"])
    return stretches


def equal_prefixes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """A suffix array of ``data`` by its first ``length`` bytes, and each suffix's rank.

    Suffixes have the same rank when their first ``length`` bytes are equal.
    """
    words = _words(data, ">u8")
    order = np.argsort(words)
    new = np.concatenate([[True], np.diff(words[order]) != 0])
    slots = np.arange(len(data))
    rank = np.empty(len(data) + length, np.int64)
    rank[len(data):] = 0
    rank[order] = np.maximum.accumulate(np.where(new, slots, 0))
    known = 8
    while known < length:
        step = min(known, length - known)
        alone = new & np.append(new[1:], True)
        slots = np.flatnonzero(~alone)
        if not len(slots):
            break
        suffixes = order[slots]
        keys = (rank[suffixes] << 32) | rank[suffixes + step]
        by_key = np.argsort(keys)
        order[slots], keys = suffixes[by_key], keys[by_key]
        parted = np.concatenate([[True], keys[1:] != keys[:-1]])
        new[slots] = parted
        rank[order[slots]] = np.maximum.accumulate(np.where(parted, slots, 0))
        known += step
    return order, rank[:len(data)]


class Shard:
    """Finds the repeated strings of stretches that come by anchor, then by document."""

    def __init__(self, length: int):
        self.length = length
        self.anchor: int | None = None
        self.seen: list[np.ndarray] = []  # sorted strings of that anchor in earlier blocks
        self.since: list[np.ndarray] = []  # the first document of each

    def block(self, anchor: np.ndarray, doc: np.ndarray, first: np.ndarray, stretches: list[bytes]) -> pa.RecordBatch:
        """The repeated spans of bytes in one block's documents."""
        length = self.length
        sizes = np.array([len(s) for s in stretches])
        data = np.frombuffer(b"".join(stretches), np.uint8)
        begins = np.cumsum(sizes) - sizes
        strings = sizes - length + 1
        row = np.repeat(np.arange(len(sizes)), strings)
        at = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings) + begins[row]
        _, rank = equal_prefixes(data, length)
        rank, own = rank[at], doc[row]
        earliest = np.full(len(data), np.iinfo(np.int64).max)
        np.minimum.at(earliest, rank, own)
        repeated = own > earliest[rank]
        if self.anchor is not None and anchor[0] == self.anchor:
            same = np.flatnonzero(anchor[row] == self.anchor)
            texts = self._strings(data, at[same])
            for seen, since in zip(self.seen, self.since, strict=True):
                place = np.minimum(np.searchsorted(seen, texts), len(seen) - 1)
                repeated[same] |= (seen[place] == texts) & (since[place] < own[same])
        if anchor[-1] != self.anchor:
            self.anchor, self.seen, self.since = int(anchor[-1]), [], []
        last = np.flatnonzero((anchor[row] == self.anchor) & ~repeated)
        if len(last):
            texts, where = np.unique(self._strings(data, at[last]), return_index=True)
            self.seen.append(texts)
            self.since.append(own[last][where])
        hit = np.flatnonzero(repeated)
        position = first[row[hit]] + at[hit] - begins[row[hit]]
        new = np.ones(len(hit), bool)
        new[1:] = (row[hit][1:] != row[hit][:-1]) | (np.diff(position) > length)
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], len(hit)) - 1
        return pa.record_batch([own[hit[starts]], position[starts], position[ends[:len(starts)]] + length],
                               ["id", "start", "end"])

    def _strings(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The strings at these positions, as values that can be sorted and searched."""
        rows = np.lib.stride_tricks.sliding_window_view(data, self.length)[at] if len(at) else np.zeros((0, self.length), np.uint8)
        return np.ascontiguousarray(rows).view(f"V{self.length}").ravel()


def _repeats(length: int):
    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = Shard(length)
        held: list[pa.RecordBatch] = []
        volume = 0

        def found() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            return shard.block(table["anchor"].to_numpy(), table["id"].to_numpy(), table["first"].to_numpy(),
                               table["bytes"].to_pylist())

        for batch in batches:
            for start in range(0, len(batch), 1000):
                held.append(batch.slice(start, 1000))
                volume += sum(len(s.as_buffer()) for s in held[-1]["bytes"])
                if volume >= BLOCK_BYTES:
                    yield found()
                    held, volume = [], 0
        if held:
            yield found()
    return repeats


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merges each document's spans and takes their bytes out."""
    for batch in batches:
        held: list[tuple[int | None, int, list[dict[str, int]], bytes]] = []
        volume = 0
        for text, doc, found in zip(_unpacked(batch), batch["id"].to_pylist(), batch["spans"].to_pylist(), strict=True):
            merged: list[list[int]] = []
            for span in sorted((s["start"], s["end"]) for s in found or ()):
                if merged and span[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span[1])
                else:
                    merged.append(list(span))
            ends = [0, *(e for _, e in merged)]
            starts = [*(s for s, _ in merged), text.size]
            data = memoryview(text)
            held.append((doc, text.size, [{"start": s, "end": e} for s, e in merged],
                         b"".join(data[a:b] for a, b in zip(ends, starts, strict=True))))
            volume += text.size
            if volume > PIECE_BYTES:
                yield _documents(held)
                held, volume = [], 0
        yield _documents(held)


def _documents(rows: list[tuple[int | None, int, list[dict[str, int]], bytes]]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), _SPANS, pa.binary())
    return pa.record_batch([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
                           ["id", "n_bytes", "spans", "kept"])


def remove_repeats(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                   length: int = LENGTH) -> DataFrame:
    """Each document without the strings of ``length`` bytes that occur in an earlier one.

    Earlier means a smaller id; repeats within a document stay, and strings are judged
    on the texts as they come. Returns the id, ``n_bytes`` (of the text in UTF-8),
    ``spans`` (``start`` and ``end`` of each stretch removed, in bytes) and ``kept``
    (the remaining bytes, which may begin or end within a character).

    Null, empty and shorter texts and rows without an id stay whole. Rows that repeat
    an id count as one document. An empty table gives an empty result; other columns
    are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("whole"))
    named = texts.where(F.col("id").isNotNull())
    packed = "id long, n_bytes long, packed binary"
    # Shuffled once and read by each join below; the filter keeps these reads alike for Spark.
    known = named.mapInArrow(_packed, packed).where(F.col("id").isNotNull()).repartition("id")
    # Of equal texts only the first is searched; the others go as a whole.
    same = [F.xxhash64("whole").alias("x"), F.xxhash64(F.lit(1), "whole").alias("y"), F.octet_length("whole").cast("long").alias("end")]
    long_enough = named.select("id", *same).where(F.col("end") >= length)
    first_of = long_enough.groupBy("x", "y", "end").agg(F.min("id").alias("first"))
    copies = (long_enough.join(first_of, ["x", "y", "end"]).where("id != first")
              .select("id", F.array(F.struct(F.lit(0).cast("long").alias("start"), "end")).alias("spans")).distinct())
    of_anchor = Window.partitionBy("anchor")
    shared = (known.join(first_of.select(F.col("first").alias("id")).distinct(), "id")
              .mapInArrow(_anchors(length), "anchor long, id long")
              .withColumn("low", F.min("id").over(of_anchor)).withColumn("high", F.max("id").over(of_anchor))
              .where("low < high")
              .groupBy("id").agg(F.collect_list("anchor").alias("shared")))
    spans = (known.join(shared, "id")
             .mapInArrow(_stretches(length), "anchor long, id long, first long, bytes binary")
             .repartition("anchor").sortWithinPartitions("anchor", "id")
             .mapInArrow(_repeats(length), "id long, start long, end long")
             .groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    marked = known.join(spans.union(copies), "id", "left")
    nameless = (texts.where(F.col("id").isNull()).mapInArrow(_packed, packed)
                .withColumn("spans", F.lit(None).cast(marked.schema["spans"].dataType)))
    return marked.union(nameless).mapInArrow(
        _removed, "id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
    ).withColumnRenamed("id", id_col)
