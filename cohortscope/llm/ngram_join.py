"""Joining documents whose sets of word n-grams are nearly equal, exactly.

The join runs over prefix trees. The sets of a group of documents are written in
one order of all n-grams, frequent ones first, and stored in a tree in which common
beginnings are shared. A document walks down the tree carrying its overlap with the
path so far, and leaves out a branch as soon as what remains of both sets cannot
bring the overlap up to the threshold, or all documents below have been joined with
it already.

Which documents meet in a tree follows from a property of nearly equal sets. Cut
the space of n-gram hashes into more parts than two such sets can have differing
n-grams, and they agree wholly in at least one part. Documents that agree in no part
can't be linked; what agreement joins gives the groups. Equal sets are joined
beforehand. No link is lost, and none is assumed: each comes from counted n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components
from .lineage import checkpointed
from .word_hashes import bounded, mixed, word_hashes

WORDS = 4
PERCENT = 85
NGRAMS_PER_BLOCK = 500_000

_STEP = np.uint64(0xD6E8FEB86659FD93)


def ngram_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's n-grams.

    A text of fewer words has its whole sequence as its only one; a text without
    words has none.
    """
    hashes, first = word_hashes(texts)
    grams = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        grams = grams * _STEP + hashes[k:k + len(grams)]
    grams = mixed(grams)
    for start, end in pairwise(first.tolist()):
        if end - start >= words:
            yield np.unique(grams[start:end - words + 1])
        else:
            whole = np.uint64(end - start)
            for h in hashes[start:end]:
                whole = mixed(whole + h * np.ones(1, np.uint64))[0]
            yield np.full(int(end > start), whole)


class Bands:
    """Classes of set sizes, and in how many parts sets of a class are compared.

    Linked sets lie in one class or in neighbouring ones. There are ``spare`` parts
    more than needed, so linked sets agree in more than ``spare`` parts. Each set may
    therefore leave out that many, if all sets leave out first what comes first in
    one order: of the parts on which two sets agree, the last is kept by both. The
    order begins with empty parts; then come those whose content most sets share.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.upto = [0]
        self.parts: list[int] = [0]
        self.spare: list[int] = [0]

    def of(self, size: int) -> int:
        while self.upto[-1] < size:
            upto = max(self.upto[-1] + 1, self.upto[-1] * 100 // self.percent)
            differing = (upto + upto * 100 // self.percent) * (100 - self.percent) // (100 + self.percent)
            self.upto.append(upto)
            self.spare.append(1 + differing // 4)
            self.parts.append(differing + 1 + self.spare[-1] if differing else 0)
        return int(np.searchsorted(self.upto, size))

    def signatures(self, grams: np.ndarray) -> Iterator[tuple[np.ndarray, int, int]]:
        """For comparing with either class: a hash of each part's content, the class, how many may still go."""
        own = self.of(len(grams))
        for band in (own - 1, own):
            if parts := self.parts[band]:  # else only equal sets can be linked
                part = ((grams >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
                starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
                sums, held = np.add.reduceat(mixed(grams), starts), part[starts]
                spare = self.spare[band] - (parts - len(held))
                if spare < 0:
                    empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), held)[self.spare[band]:]
                    sums, held = np.concatenate([sums, 0 * empty]), np.concatenate([held, empty])
                yield mixed(sums + mixed(held + np.uint64(band << 32))), band, max(spare, 0)


class Groups:
    """Which members have been joined, by smallest member."""

    def __init__(self, n: int):
        self.up = list(range(n))

    def of(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = i = self.up[self.up[i]]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = sorted((self.of(i), self.of(j)))
        self.up[j] = i


class Node:
    """A stretch of n-grams that the sets below share."""

    __slots__ = ("branches", "grams", "least", "member", "most", "one_group", "own")

    def __init__(self, grams: np.ndarray, member: int, size: int):
        self.grams, self.member = grams, member
        self.branches: dict[int, Node] = {}
        self.own: int | None = None  # the set that ends here
        self.one_group = True
        self.least = self.most = size


class PrefixTree:
    """Sets as sorted arrays, joined with those stored before at ``percent`` Jaccard or more."""

    def __init__(self, sets: list[np.ndarray], percent: int, grams: int):
        self.sets, self.percent = sets, percent
        self.groups = Groups(len(sets))
        self.top = Node(np.zeros(0, np.int64), 0, len(sets[0]))
        self.has = np.zeros(grams, bool)

    def _enough(self, overlap: int, sizes: int) -> bool:
        return (100 + self.percent) * overlap >= self.percent * sizes

    def add(self, member: int) -> None:
        grams = self.sets[member]
        self.has[grams] = True
        self._search(member, grams)
        self.has[grams] = False
        self._store(member, grams)

    def _joined(self, node: Node, member: int) -> bool:
        """Whether all sets stored below ``node`` are in the member's group."""
        return node.one_group and self.groups.of(node.member) == self.groups.of(member)

    def _search(self, member: int, grams: np.ndarray) -> None:
        way = [(self.top, self._branches(self.top, grams[:1]), 0, 0)]
        while way:
            node, branches, depth, overlap = way[-1]
            branch = None if self._joined(node, member) else next(branches, None)
            if branch is None:
                way.pop()
                continue
            depth += len(branch.grams)
            overlap += int(np.count_nonzero(self.has[branch.grams]))
            past = int(np.searchsorted(grams, branch.grams[-1], "right"))
            most = overlap + min(len(grams) - past, branch.most - depth)
            if self._enough(most, len(grams) + max(branch.least, depth)):
                if branch.own is not None and self._enough(overlap, len(grams) + depth):
                    self.groups.join(branch.own, member)
                way.append((branch, self._branches(branch, grams[past:past + 1]), depth, overlap))

    @staticmethod
    def _branches(node: Node, coming: np.ndarray) -> Iterator[Node]:
        """What follows ``node``, first the branch that begins with the n-gram to come."""
        likely = node.branches.get(int(coming[0])) if len(coming) else None
        if likely:
            yield likely
        for branch in node.branches.values():
            if branch is not likely:
                yield branch

    def _store(self, member: int, grams: np.ndarray) -> None:
        size, at, branches = len(grams), 0, self.top.branches
        self.top.one_group &= self.groups.of(self.top.member) == self.groups.of(member)
        while at < size:
            node = branches.get(int(grams[at]))
            if node is None:
                node = branches[int(grams[at])] = Node(grams[at:], member, size)
                at = size
            else:
                shared = min(len(node.grams), size - at)
                other = np.flatnonzero(node.grams[:shared] != grams[at:at + shared])
                shared = int(other[0]) if len(other) else shared
                if shared < len(node.grams):  # the stretch parts here
                    rest = Node(node.grams[shared:], node.member, node.least)
                    rest.branches, rest.own, rest.most, rest.one_group = (
                        node.branches, node.own, node.most, node.one_group)
                    node.grams, node.own, node.branches = node.grams[:shared], None, {int(rest.grams[0]): rest}
                node.least, node.most = min(node.least, size), max(node.most, size)
                node.one_group &= self.groups.of(node.member) == self.groups.of(member)
                at += shared
            branches = node.branches
        node.own = member


def joined(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set of hashes the first set it is joined with, through others if need be."""
    sizes = [len(s) for s in sets]
    _, rank, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.empty(len(count), np.int64)
    order[np.argsort(-count, kind="stable")] = np.arange(len(count))
    ranked = [np.sort(s) for s in np.split(order[rank], np.cumsum(sizes)[:-1])]
    tree = PrefixTree(ranked, percent, len(count))
    for member in range(len(sets)):
        tree.add(member)
    return [tree.groups.of(i) for i in range(len(sets))]


def _fingerprints(words: int):
    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            rows = [(len(s), s.sum(), mixed(s + _STEP).sum()) for s in ngram_sets(batch["text"], words)]
            size, x, y = (np.array(c, np.uint64).view(np.int64) for c in zip(*rows, strict=True)) if rows else [[]] * 3
            yield pa.record_batch([batch["id"], pa.array(size, pa.int64()), pa.array(x, pa.int64()),
                                   pa.array(y, pa.int64())], ["id", "size", "x", "y"])
    return fingerprints


def _signatures(words: int, percent: int):
    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = Bands(percent)
        for batch in bounded(batches, "text"):
            rows = [(doc, *found) for doc, grams in zip(batch["id"].to_pylist(), ngram_sets(batch["text"], words), strict=True)
                    if len(grams) for found in bands.signatures(grams)]
            if rows:
                ids, found, band, spare = zip(*rows, strict=True)
                sizes = [len(f) for f in found]
                yield pa.record_batch([np.concatenate(found).view(np.int64),
                                       *(np.repeat(np.array(c, np.int64), sizes) for c in (ids, band, spare))],
                                      ["signature", "id", "band", "spare"])
    return signatures


def _sets(words: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            grams = pa.array([s.tobytes() for s in ngram_sets(batch["text"], words)], pa.binary())
            yield pa.record_batch([batch["id"], batch["low"], batch["high"], batch["bundle"], grams],
                                  ["id", "low", "high", "bundle", "grams"])
    return sets


def _links(percent: int):
    def links(bundle: pa.Table) -> pa.Table:
        bundle = bundle.sort_by("id")
        ids = bundle["id"].to_numpy()
        first = joined([np.frombuffer(s.as_buffer(), np.uint64) for s in bundle["grams"]], percent)
        return pa.table({"id": ids, "other": ids[first]}).filter(pa.array(ids != ids[first]))
    return links


def similar_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                      words: int = WORDS, percent: int = PERCENT,
                      block: int = NGRAMS_PER_BLOCK) -> DataFrame:
    """Groups of documents that links of ``percent`` Jaccard similarity or more join.

    A document's set holds its distinct n-grams of ``words`` words; a shorter text
    has its whole word sequence as one. Words end at ASCII white space, and A-Z count
    as a-z. Returns one row per input row: the id, ``n_shingles`` (size of the set)
    and ``component_id`` (smallest id reachable by links, its own included).

    Null and empty texts and texts without words have an empty set and link with
    nothing, as do rows without an id. Rows that repeat an id count as one document.
    An empty table gives an empty result; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    prints = checkpointed(texts.mapInArrow(_fingerprints(words), "id long, size long, x long, y long"))
    same = ["size", "x", "y"]
    distinct = prints.where("id is not null and size > 0").groupBy(*same).agg(F.min("id").alias("first"))

    known = texts.where("id is not null")
    by_signature = Window.partitionBy("signature")
    most_shared_first = Window.partitionBy("id", "band", "spare").orderBy(F.desc("sharing"), "signature")
    stars = (known.mapInArrow(_signatures(words, percent), "signature long, id long, band long, spare long")
             .withColumn("sharing", F.count(F.lit(1)).over(by_signature)).where("sharing > 1")
             .withColumn("place", F.row_number().over(most_shared_first)).where("place > spare")
             .withColumn("other", F.min("id").over(by_signature))
             .where("other < id").select("id", "other").distinct())
    near = connected_components(stars, "id", "other")
    near = near.union(near.select("component", "component").distinct())

    # Documents that may be linked, one of each set; large groups meet block by block.
    members = checkpointed(near.join(distinct, F.col("node") == F.col("first"))
                           .select(F.col("node").alias("id"), "component", "size"))
    groups = (members.groupBy("component").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
              .where("n > 1").select("component", F.ceil(F.col("size") / block).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    meeting = (members.join(groups, "component")
               .select("id", F.col("component").alias("bundle"), own.alias("own"),
                       F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with"), "blocks")
               .where("own != with or blocks = 1")
               .select("id", "bundle", F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high")))
    links = (known.join(meeting, "id").mapInArrow(_sets(words), "id long, low int, high int, bundle long, grams binary")
             .groupBy("bundle", "low", "high").applyInArrow(_links(percent), "id long, other long"))
    found = connected_components(links, "id", "other")
    classes = (distinct.join(found, F.col("first") == F.col("node"), "left")
               .select(*same, F.coalesce("component", "first").alias("component")))
    return (prints.join(classes, same, "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")))
