"""Conversation repair against trying every way to edit a few made-up turns."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from cohortscope.llm.conversation_repair import (
    FOLLOWING, apply_edits, cheapest_edits, conversation_digests, find_edits,
)

SOUND = re.compile("(s?(ua)+)?")


def every_way(turns, most_inserted=3):
    """The cheapest edits among all with a few insertions: (cost, letters)."""
    found = []
    for edits in itertools.product("DKR", repeat=len(turns)):
        if any(e != "D" and fault in ("blank", "duplicate") for e, (_, fault) in zip(edits, turns, strict=True)):
            continue
        for inserted in range(most_inserted + 1):
            for gaps in itertools.combinations_with_replacement(range(len(turns) + 1), inserted):
                letters, roles, cost = "", [], 3 * inserted
                for at in range(len(turns) + 1):
                    letters += "I" * gaps.count(at)
                    roles += ["ua"] * gaps.count(at)
                    if at == len(turns):
                        break
                    letters += edits[at]
                    initial, fault = turns[at]
                    cost += {"D": 4, "K": 0, "R": 3}[edits[at]] + (3 if fault == "truncated" and edits[at] != "D" else 0)
                    if edits[at] != "D":
                        roles.append("ua" if edits[at] == "R" else initial)
                if any(SOUND.fullmatch("".join(p)) for p in itertools.product(*roles)):
                    found.append((cost, letters))
    return min(found)


def some_turns(draw, size):
    return [(draw.choice("uuuaaasx"), draw.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(size)]


def test_search_finds_the_cheapest_edits():
    draw = random.Random(5)
    for size in (0, 1, 2, 3, 4, 4, 5):
        for _ in range(25):
            turns = some_turns(draw, size)
            assert cheapest_edits(turns) == every_way(turns), turns


def test_any_lower_bounds_lead_to_the_same_edits():
    draw = random.Random(6)
    for _ in range(40):
        turns = some_turns(draw, 8)
        nothing = [dict.fromkeys(FOLLOWING, 0)] * (len(turns) + 1)
        assert cheapest_edits(turns, nothing) == cheapest_edits(turns)


def test_long_conversations():
    cost, audit = cheapest_edits([("u", ""), ("a", ""), ("a", "truncated")] * 20_000)
    assert len(audit.replace("I", "")) == 60_000 and cost == 4 * 20_000


# Made-up chats: one sound, one with most faults, one of which nothing can stay, and odd rows.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
    (2, 5, "assistant", "Well."), (2, 1, "user", "Why?"), (2, 3, "assistant", " \t"), (2, 4, "user", "Go on"),
    (2, 1, "user", "Why?"), (2, None, "user", "First."),
    (3, None, None, None), (None, 1, "user", "Nowhere."),
]


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").repartition(4)


def test_faults_and_edits(turns):
    got = {r["conv_id"]: tuple(r)[1:] for r in find_edits(turns).collect()}
    assert got[1] == (0, 0, 0, 0, 0, 0, "KKK")
    # First. | Why? | Why? (again) | blank | Go on | Well.
    assert got[2] == (1, 1, 1, 1, 2, 3 + 4 + 4 + 3, "KRDDKK")
    assert got[3] == (0, 1, 0, 0, 0, 4, "D")
    assert set(got) == {1, 2, 3}


def test_repaired_turns_and_digests(turns):
    edits = find_edits(turns)
    repaired = apply_edits(turns, edits)
    lines = {}
    for r in repaired.orderBy("conv_id", "place").collect():
        lines.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert lines[1] == ["system:Be kind.", "user:Hi!", "assistant:Hello."]
    assert 3 not in lines
    for chat in lines.values():
        assert SOUND.fullmatch("".join(line[0] for line in chat))
    digests = {r["conv_id"]: r["digest"] for r in conversation_digests(repaired).collect()}
    assert digests == {c: hashlib.sha256("\n".join(chat).encode()).hexdigest() for c, chat in lines.items()}


def test_no_turns(spark, turns):
    nothing = turns.where("conv_id = 99")
    assert find_edits(nothing).count() == 0
    assert apply_edits(nothing, find_edits(nothing)).count() == 0
