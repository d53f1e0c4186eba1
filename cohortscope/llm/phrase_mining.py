"""Finding phrases whose words occur together far more often than apart.

Every place in a text where a word begins is a suffix; a phrase occurs as often as
suffixes begin with it. Words are counted first. Then each suffix goes, by its leading
words, to one task, which sorts pointers to its suffixes by multikey three-way
quicksort: pointers are parted into those whose word is less than, equal to or greater
than a chosen one, and the equal ones go on to the next word. The size of an equal part
is the count of its phrase, and parts that hold too few suffixes are abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .lineage import checkpointed
from .word_hashes import bounded, mixed, text_bytes

LEAST = 10
TOP = 2000
WITHIN = 50
PIECE_ENDS = b".,;:!?\n\v\f\r"
GAPS = b" \t"
SUFFIXES = 1 << 21  # a task sorts about so many
_PLAIN = 1 << 12  # parts up to this size are sorted together
_SKETCH_BITS = 24
_HOT_SHARE = 1000
_SHARES = 64
_HOT_WORDS = 1 << 20
_BLOCK = 1 << 23
_BASE = np.uint64(0x9E3779B97F4A7C13)
_LOWER = np.arange(256)
_LOWER[ord("A"):ord("Z") + 1] += 32
_CODES = np.random.default_rng(13).integers(0, 1 << 64, 256, np.uint64)[_LOWER]
_KIND = np.zeros(256, np.uint8)
_KIND[list(GAPS)] = 1
_KIND[list(PIECE_ENDS)] = 2


class Words:
    """The words of many texts: where each begins, its size, row and code, and whether the next one follows in its piece."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        self.data, ends = text_bytes(texts)
        kind = _KIND[self.data]
        inside = np.concatenate([[False], kind == 0, [False]])
        cuts = np.zeros(len(self.data) + 1, bool)
        cuts[ends] = True
        self.starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cuts))
        self.sizes = np.flatnonzero(inside[:-1] & (~inside[1:] | cuts)) - self.starts
        self.row = np.searchsorted(ends, self.starts, "right") - 1
        self.goes_on = np.zeros(len(self.starts), bool)
        if len(self.starts):
            ended = np.maximum.reduceat(kind, self.starts) == 2
            self.goes_on[:-1] = ~ended[:-1] & (self.row[1:] == self.row[:-1])
        self.codes = mixed(self._hashes() + _salts(langs)[self.row])

    def _hashes(self) -> np.ndarray:
        powers = np.full(max(self.sizes, default=1), _BASE)
        powers[0] = 1
        powers = np.cumprod(powers)
        out = np.empty(len(self.starts), np.uint64)
        for at in range(0, len(out), 1 << 16):  # part by part, to keep the arrays small
            place, first = self._places(np.arange(at, min(len(out), at + (1 << 16))))
            letters = self.data[place + np.repeat(self.starts[at:at + (1 << 16)], self.sizes[at:at + (1 << 16)])]
            out[at:at + (1 << 16)] = np.add.reduceat(_CODES[letters] * powers[place], first)
        return out

    def _places(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each letter of these words its place in the word, and where each word's letters begin."""
        sizes = self.sizes[chosen]
        first = np.cumsum(sizes) - sizes
        return np.arange(sizes.sum()) - np.repeat(first, sizes), first

    def strings(self, chosen: np.ndarray) -> pa.Array:
        """These words in lower case."""
        place, first = self._places(chosen)
        letters = _LOWER[self.data[place + np.repeat(self.starts[chosen], self.sizes[chosen])]].astype(np.uint8)
        ends = np.append(first, len(letters)).astype(np.int32)
        return pa.StringArray.from_buffers(len(chosen), pa.py_buffer(ends), pa.py_buffer(letters))


def _salts(langs: pa.Array) -> np.ndarray:
    """A number for each row's language, so that words of different languages have different codes."""
    coded = langs.dictionary_encode()
    known = [int.from_bytes(blake2b(lang.encode(), digest_size=8).digest()) for lang in coded.dictionary.to_pylist()]
    return np.array(known, np.uint64)[coded.indices.to_numpy()]


def _counted_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, "text", _BLOCK):
        words = Words(batch["text"], batch["lang"])
        codes, first, n = np.unique(words.codes, return_index=True, return_counts=True)
        yield pa.record_batch([batch["lang"].take(pa.array(words.row[first])), pa.array(codes.view(np.int64)),
                               words.strings(first), pa.array(n)], ["lang", "code", "word", "n"])


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs in each language: ``lang``, ``code``, ``word`` and ``n``."""
    return (texts.mapInArrow(_counted_words, "lang string, code long, word string, n long")
            .groupBy("lang", "code", "word").agg(F.sum("n").alias("n")))


def _sketch(words: DataFrame) -> np.ndarray:
    """One bit for each value of a code's leading bits, set if one of these words has it; of fixed size."""
    place = F.shiftrightunsigned("code", 64 - _SKETCH_BITS) + 1
    parts = words.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bits = np.zeros((1 << _SKETCH_BITS) // 8, np.uint8)
    for part, found in parts:
        bits[(part - 1) * len(found):part * len(found)] = np.frombuffer(found, np.uint8)
    return bits


def _combined(words: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Equal suffixes as one, in order of their words, and how many there were of each."""
    order = np.lexsort(words[::-1])
    words = [w[order] for w in words]
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([w[1:] != w[:-1] for w in words])
    starts = np.flatnonzero(new)
    return [w[starts] for w in words], np.diff(starts, append=len(order))


def _suffixes(frequent: Broadcast, hot: Broadcast):
    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The first three words of each suffix (0: none, or a rare one) and how many of them are very frequent."""
        shift = np.uint64(64 - _SKETCH_BITS)
        is_frequent, is_hot = (np.unpackbits(s.value, bitorder="little").view(bool) for s in (frequent, hot))
        for batch in bounded(batches, "text", _BLOCK):
            words = Words(batch["text"], batch["lang"])
            code = np.append(words.codes, np.zeros(2, np.uint64))
            known = is_frequent[code >> shift]
            follows = np.append(words.goes_on, [False, False])[:-1] & known[1:]
            start = np.flatnonzero(known[:-1] & follows)
            third = np.where(follows[start + 1], code[start + 2], np.uint64(0))
            (a, b, c), n = _combined([code[start], code[start + 1], third])
            first_hot = is_hot[a >> shift]
            hot_words = first_hot.astype(np.int8) + (first_hot & is_hot[b >> shift])
            yield pa.record_batch([*(x.view(np.int64) for x in (a, b, c)), n.astype(np.int32), hot_words],
                                  ["a", "b", "c", "n", "hot"])
    return suffixes


Found = tuple[np.ndarray, np.ndarray, np.ndarray]


def sorted_counts(words: list[np.ndarray], n: np.ndarray, least: Sequence[int]) -> Found:
    """The phrases that begin enough suffixes: a pointer to one such suffix, how many words, and the count.

    ``words`` holds the codes of the suffixes' first words, one array for each place (0:
    no word), ``n`` how often each suffix occurs, and ``least`` the count that phrases
    of one word, of two and so on must reach.
    """
    pointers = np.arange(len(n))
    found: list[Found] = []
    small: list[tuple[int, int, int]] = []
    stack = [(0, len(n), 0)]
    while stack:
        low, high, depth = stack.pop()
        part = pointers[low:high]
        if n[part].sum() < min(least[depth:]):
            continue
        if high - low <= _PLAIN:
            small.append((low, high, depth))
            continue
        keys = words[depth][part]
        chosen = np.sort(keys[::len(keys) // 9])[4]
        less, more = keys < chosen, keys > chosen
        equal = part[~(less | more)]
        middle = low + int(less.sum())
        pointers[low:high] = np.concatenate([part[less], equal, part[more]])
        stack += [(low, middle, depth), (middle + len(equal), high, depth)]
        if chosen:
            count = n[equal].sum()
            if count >= least[depth]:
                found.append((equal[:1], np.array([depth + 1]), np.array([count])))
            if depth + 1 < len(words):
                stack.append((middle, middle + len(equal), depth + 1))
    found += _plainly_sorted(words, n, least, pointers, small)
    return tuple(np.concatenate([f[k] for f in found]).astype(np.int64) for k in range(3))


def _plainly_sorted(words: list[np.ndarray], n: np.ndarray, least: Sequence[int], pointers: np.ndarray,
                    parts: list[tuple[int, int, int]]) -> list[Found]:
    """The phrases of small parts, all sorted together; a part's suffixes agree in their first ``depth`` words."""
    empty = np.zeros(0, np.int64)
    rows = np.concatenate([empty, *(pointers[low:high] for low, high, _ in parts)])
    depth = np.repeat([d for *_, d in parts], [high - low for low, high, _ in parts]).astype(np.int64)
    order = np.lexsort([w[rows] for w in reversed(words)])
    rows, depth = rows[order], depth[order]
    new = np.zeros(len(rows), bool)
    new[:1] = True
    found = [(empty, empty, empty)]
    for at, column in enumerate(words):
        keys = column[rows]
        new[1:] |= keys[1:] != keys[:-1]
        starts = np.flatnonzero(new)
        if len(starts):
            counts = np.add.reduceat(n[rows], starts)
            good = (counts >= least[at]) & (keys[starts] != 0) & (depth[starts] <= at)
            found.append((rows[starts[good]], np.full(good.sum(), at + 1), counts[good]))
    return found


_SUFFIX_TYPES = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("c", pa.int64()), ("n", pa.int32()), ("hot", pa.int8())])


def _phrases(least: int):
    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, _SUFFIX_TYPES)
        never = np.iinfo(np.int64).max  # single words are counted elsewhere
        for spread, of_two in ((False, least), (True, 1)):  # of a spread pair other tasks have shares too
            part = table.filter(pc.equal(pc.equal(table["hot"], 2), spread))
            words = [part[c].to_numpy().view(np.uint64) for c in "abc"]
            row, size, count = sorted_counts(words, part["n"].to_numpy().astype(np.int64), (never, of_two, least))
            third = np.where(size > 2, words[2][row], np.uint64(0))
            yield pa.record_batch([words[0][row].view(np.int64), words[1][row].view(np.int64), third.view(np.int64), count],
                                  ["a", "b", "c", "n"])
    return phrases


def phrase_counts(texts: DataFrame, words: DataFrame, least: int = LEAST) -> DataFrame:
    """Phrases of two and three words (``a``, ``b``, ``c``: codes, 0 for none) with at least ``least`` occurrences.

    Rare words cannot be part of one; a sketch of fixed size tells most of them, and
    takes no frequent word for one. Suffixes are dealt by their first word; where that is
    very frequent by the second too, and where both are, by all three, and the shares of
    such a pair's count are added up.
    """
    spark = texts.sparkSession
    total = words.agg(F.sum("n")).first()[0] or 0
    hot_from = min(_HOT_WORDS, max(least, total // _HOT_SHARE))
    frequent, hot = (spark.sparkContext.broadcast(_sketch(words.where(F.col("n") >= n))) for n in (least, hot_from))
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // SUFFIXES + 1)
    leading = F.xxhash64("a", F.when(F.col("hot") > 0, F.col("b")), F.when(F.col("hot") > 1, F.col("c")))
    return (texts.mapInArrow(_suffixes(frequent, hot), "a long, b long, c long, n int, hot byte")
            .repartition(parts, leading)
            .mapInArrow(_phrases(least), "a long, b long, c long, n long")
            .groupBy("a", "b", "c").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def _score(a: str, left: str, right: str) -> Column:
    """``floor(1000000 * a * a / (left * right))``, exactly."""
    a, left, right = (f"CAST({c} AS DECIMAL(15, 0))" for c in (a, left, right))
    return F.expr(f"({a} * {a} * CAST(1000000 AS DECIMAL(7, 0))) DIV ({left} * {right})")


def mine_phrases(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang", least: int = LEAST,
                 top: int = TOP) -> DataFrame:
    """The phrases of two or three words that stick together most, ``top`` for each language.

    Texts are lower-cased (A-Z) and cut at punctuation and line ends; phrases lie within
    the pieces. A phrase needs ``least`` occurrences. Cut in two, it scores the square
    of its count over the product of its halves' counts, in millionths; the cut with the
    lowest score counts. Pairs are left out if a longer phrase around them occurs at
    least half as often.

    Returns ``lang``, ``rank`` (from 1, by score, count and phrase), ``phrase``, its count
    ``a``, its halves' counts ``l`` and ``r``, the language's number of words ``n`` and
    ``score``. A null language reads as ``und``, a null text as empty. Repeated rows
    count each time; other columns are ignored. An empty table gives an empty result.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text_col).cast("string").alias("text"))
    words = checkpointed(word_counts(texts))
    phrases = checkpointed(phrase_counts(texts, words, least))
    frequent = words.where(F.col("n") >= least)
    first, second, third = (frequent.select(F.col("code").alias(c), F.col("word").alias(f"{c}_word"), F.col("n").alias(f"{c}_n"))
                            for c in "abc")
    pairs = phrases.where("c = 0")
    longer = phrases.where("c != 0")
    around = (longer.select("a", "b", "n").union(longer.select("b", "c", "n"))
              .groupBy("a", "b").agg(F.max("n").alias("around")))
    two = (pairs.join(around, ["a", "b"], "left").where(f"around IS NULL OR 100 * around < {WITHIN} * n")
           .join(first, "a").join(second, "b")
           .select("a", F.concat_ws(" ", "a_word", "b_word").alias("phrase"), "n", F.col("a_n").alias("l"), F.col("b_n").alias("r"))
           .withColumn("score", _score("n", "l", "r")))
    three = (longer.join(pairs.select("a", "b", F.col("n").alias("ab_n")), ["a", "b"])
             .join(pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("n").alias("bc_n")), ["b", "c"])
             .join(first, "a").join(second, "b").join(third, "c")
             .withColumns({"early": _score("n", "a_n", "bc_n"), "late": _score("n", "ab_n", "c_n")})
             .select("a", F.concat_ws(" ", "a_word", "b_word", "c_word").alias("phrase"), "n",
                     F.expr("IF(early <= late, a_n, ab_n)").alias("l"), F.expr("IF(early <= late, bc_n, c_n)").alias("r"),
                     F.least("early", "late").alias("score")))
    langs = frequent.select(F.col("code").alias("a"), "lang")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    order = [F.desc("score"), F.desc("n"), F.col("phrase")]
    best = two.union(three).join(langs, "a")
    for share in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(_SHARES))], ["lang"]):  # the best of each share first
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*share).orderBy(*order))).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase",
                                            F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score")
