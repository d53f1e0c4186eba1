"""Repairing damaged conversations with the cheapest edits.

A sound conversation is an optional system turn and then user and assistant turns in
alternation, ending with the assistant. Turns can be kept, given the other role,
deleted, and empty ones inserted, each at a cost. The cheapest edits are found by
depth-first branch and bound: lower bounds of what the remaining turns cost are
worked out from the last turn back, ways that cannot beat the best one known are
cut, and so is a way that reaches a place no cheaper than an earlier one did.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3

#: The last role so far ('' at the start), the roles that may follow, and the one that edits may give.
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
GIVEN = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
COMPLETE = ("", "a")

Turn = tuple[str, str]  # initial of the role; fault: '', blank, duplicate or truncated


@dataclass(frozen=True, slots=True, eq=False)
class Way:
    """The edits up to some place, as the last one and the way before it."""

    before: Way | None
    edit: str
    length: int

    def letters(self) -> str:
        found, way = [], self
        while way.before is not None:
            found.append(way.edit)
            way = way.before
        return "".join(reversed(found))

    def sorts_before(self, other: Way) -> bool:
        """Whether these edits come first in order of letters."""
        a, b = self, other
        while a.length > b.length:
            a = a.before
        while b.length > a.length:
            b = b.before
        if a is b:
            return self.length < other.length
        while a.before is not b.before:
            a, b = a.before, b.before
        return a.edit < b.edit


def _edits(turn: Turn | None, role: str) -> Iterator[tuple[str, int, str, int]]:
    """The edits possible at a turn (None: after the last): edit, cost, role then, turns used up."""
    if turn is not None:
        initial, fault = turn
        yield DELETE, COSTS[DELETE], role, 1
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED_COST if fault == "truncated" else 0
            if initial and initial in FOLLOWING[role]:
                yield KEEP, COSTS[KEEP] + extra, initial, 1
            yield REROLE, COSTS[REROLE] + extra, GIVEN[role], 1
    yield INSERT, COSTS[INSERT], GIVEN[role], 0


def least_costs(turns: Sequence[Turn]) -> list[dict[str, float]]:
    """For each turn (and the end) and each last role, what the rest costs at least."""
    bounds: list[dict[str, float]] = []
    for turn in (None, *reversed(turns)):
        rest = bounds[-1] if bounds else {}
        least = {role: 0 if turn is None and role in COMPLETE else min(
            (cost + rest[then] for _, cost, then, used in _edits(turn, role) if used), default=inf) for role in FOLLOWING}
        for _ in FOLLOWING:  # inserted turns lead from one role to the next
            least = {role: min(cost, COSTS[INSERT] + least[GIVEN[role]]) for role, cost in least.items()}
        bounds.append(least)
    return bounds[::-1]


def cheapest_edits(turns: Sequence[Turn], bounds: Sequence[dict[str, float]] | None = None) -> tuple[int, str]:
    """The least cost of a sound conversation and its edits, the first in order of letters.

    ``bounds`` may be any lower bounds; by default they are those of ``least_costs``.
    """
    bounds = bounds or least_costs(turns)
    best: tuple[float, Way | None] = (inf, None)
    reached: dict[tuple[int, str], tuple[int, Way]] = {}
    stack = [(0, "", 0, Way(None, "", 0))]
    while stack:
        at, role, cost, way = stack.pop()
        if cost + bounds[at][role] > best[0]:
            continue
        known = reached.get((at, role))
        if known and (known[0] < cost or known[0] == cost and not way.sorts_before(known[1])):
            continue
        reached[at, role] = (cost, way)
        if at == len(turns) and role in COMPLETE:
            if cost < best[0] or way.sorts_before(best[1]):
                best = (cost, way)
            continue
        ahead = [(cost + price + bounds[at + used][then], edit, price, then, used)
                 for edit, price, then, used in _edits(turns[at] if at < len(turns) else None, role)]
        for _, edit, price, then, used in sorted(ahead, reverse=True):  # the most promising is taken next
            stack.append((at + used, then, cost + price, Way(way, edit, way.length + 1)))
    return int(best[0]), best[1].letters()


@dataclass
class _Conversation:
    """What is kept of a conversation's turns while they pass."""

    id: int
    turns: list[Turn] = field(default_factory=list)
    seen: set[bytes] = field(default_factory=set)
    numbers: list[int] = field(default_factory=list)  # first, last and how many different ones

    def add(self, number: int | None, role: str, text: str) -> None:
        filled = text.rstrip(SPACE)
        said = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        fault = ("blank" if not filled else "duplicate" if said in self.seen
                 else "" if filled[-1] in SENTENCE_ENDS else "truncated")
        self.seen.add(said)
        self.turns.append((role[:1], fault))
        if number is not None:
            first, last, different = self.numbers or (number, number, 1)
            self.numbers = [first, number, different + (number != last)]

    def summary(self) -> dict[str, object]:
        first, last, different = self.numbers or (0, 0, 1)
        cost, audit = cheapest_edits(self.turns)
        faults = [fault for _, fault in self.turns]
        pairs = zip(self.turns, self.turns[1:], strict=False)
        return {"id": self.id, "gaps": last - first + 1 - different,
                **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
                "illegal": sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in pairs), "cost": cost, "audit": audit}


_SUMMARY = "id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_SUMMARY_TYPES = pa.schema([*((name, pa.int64()) for name in (
    "id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now: _Conversation | None = None
    for batch in batches:
        done = []
        for row in zip(*(batch[c].to_pylist() for c in ("id", "number", "role", "text")), strict=True):
            if now is None or now.id != row[0]:
                if now is not None:
                    done.append(now.summary())
                now = _Conversation(row[0])
            now.add(*row[1:])
        yield pa.RecordBatch.from_pylist(done, _SUMMARY_TYPES)
    if now is not None:
        yield pa.RecordBatch.from_pylist([now.summary()], _SUMMARY_TYPES)


_TURN_TYPES = pa.schema([("id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()),
                         ("role", pa.string()), ("text", pa.string())])


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns after the edits, which come with each conversation's first turn."""
    now, audit, at, place, last = None, "", 0, 0, ""
    done: list[tuple] = []

    def inserted() -> None:
        """Empty turns up to the next edit of another kind."""
        nonlocal at, place, last
        while at < len(audit) and audit[at] == INSERT:
            last = GIVEN[last]
            done.append((now, place, INSERT, ROLES[last], ""))
            at, place = at + 1, place + 1

    for batch in batches:
        for conversation, role, text, edits in zip(*(batch[c].to_pylist() for c in ("id", "role", "text", "audit")), strict=True):
            if conversation != now:
                inserted()
                now, audit, at, place, last = conversation, edits, 0, 0, ""
            inserted()
            edit, at = audit[at], at + 1
            if edit == DELETE:
                continue
            last = GIVEN[last] if edit == REROLE else role[:1]
            done.append((now, place, edit, ROLES[last] if edit == REROLE else role, text))
            place += 1
        yield _turns(done)
        done = []
    inserted()
    yield _turns(done)


def _turns(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(_TURN_TYPES)
    return pa.record_batch([pa.array(c, t.type) for c, t in zip(columns, _TURN_TYPES, strict=True)], schema=_TURN_TYPES)


def _ordered(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Turns by conversation, each whole in one partition."""
    def filled(name: str):
        return F.coalesce(F.col(name).cast("string"), F.lit(" "))

    known = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(turn_col).cast("long").alias("number"),
        filled(role_col).alias("role"), filled(text_col).alias("text"))
    return known.repartition("id")


def _order() -> list[Column]:
    return [F.asc_nulls_first("number"), F.col("role"), F.col("text")]


def find_edits(turns: DataFrame, *, id_col: str = "conv_id", turn_col: str = "turn",
               role_col: str = "role", text_col: str = "text") -> DataFrame:
    """For each conversation its faults, the least cost of mending it, and the edits.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated``
    turns by their first fault, ``illegal`` neighbours whose roles do not follow each
    other. ``audit`` has a letter for each edit in order: K keeps a turn, R gives it the
    other role, D deletes it, I inserts an empty one.

    Turns are taken by number, those without one first, and on ties by role and text,
    so that repeated rows are neighbours. A null role or text reads as one space. Turns
    without a conversation are left out; other columns are ignored. Of each turn only
    its faults are held, so that long texts and conversations take little memory. An
    empty table gives an empty result.
    """
    rows = _ordered(turns, id_col, turn_col, role_col, text_col).sortWithinPartitions("id", *_order())
    return rows.mapInArrow(_summaries, _SUMMARY).withColumnRenamed("id", id_col)


def apply_edits(turns: DataFrame, edits: DataFrame, *, id_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The repaired conversations: ``place`` from 0, the ``edit`` that made the turn, role and text.

    ``edits`` are those that ``find_edits`` gave for the same turns. The turns of one
    conversation come in order and lie in one partition. Conversations of which
    nothing is left have no rows.
    """
    rows = _ordered(turns, id_col, turn_col, role_col, text_col)
    order = Window.partitionBy("id").orderBy(*_order())
    found = edits.select(F.col(id_col).alias("edited"), "audit")
    first = rows.withColumn("nth", F.row_number().over(order)).join(
        found, (F.col("id") == F.col("edited")) & (F.col("nth") == 1), "left")
    done = first.select("id", "role", "text", "audit").mapInArrow(
        _repaired, "id long, place long, edit string, role string, text string")
    return done.select(F.col("id").alias(id_col), "place", "edit", F.col("role").alias(role_col),
                       F.col("text").alias(text_col))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, digest = None, None
    for batch in batches:
        done = []
        for conversation, line in zip(batch["id"].to_pylist(), batch["line"].to_pylist(), strict=True):
            if conversation != now:
                if digest:
                    done.append((now, digest.hexdigest()))
                now, digest = conversation, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(line.encode())
        yield pa.record_batch([pa.array([d[k] for d in done], t) for k, t in enumerate((pa.int64(), pa.string()))],
                              ["id", "digest"])
    if digest:
        yield pa.record_batch([pa.array([now]), pa.array([digest.hexdigest()])], ["id", "digest"])


def conversation_digests(repaired: DataFrame, *, id_col: str = "conv_id", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """The SHA-256 of each conversation that ``apply_edits`` returned, as lines of role and text."""
    line = F.concat(F.col(role_col), F.lit(":"), F.col(text_col))
    return (repaired.select(F.col(id_col).alias("id"), line.alias("line"))
            .mapInArrow(_digests, "id long, digest string").withColumnRenamed("id", id_col))
