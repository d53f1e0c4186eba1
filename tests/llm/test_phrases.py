"""Phrase mining against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cohortscope.llm import phrase_mining
from cohortscope.llm.phrase_mining import mine_phrases, sorted_counts

COLUMNS = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def brute_force(rows, least=10, top=2000):
    counts = defaultdict(Counter)
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            for size in (1, 2, 3):
                counts["und" if lang is None else lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        n = sum(c for p, c in found.items() if len(p) == 1)
        kept = []
        for phrase, a in found.items():
            if len(phrase) == 1 or a < least:
                continue
            cuts = [(10**6 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            if len(phrase) == 2 and any(phrase in (p[:2], p[1:]) and 100 * c >= 50 * a
                                        for p, c in found.items() if len(p) == 3):
                continue
            kept.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -s)
                for i, (s, a, p, left, right) in enumerate(sorted(kept)[:top])]
    return sorted(out)


def mined(spark, rows, **options):
    docs = spark.createDataFrame([(t, g, 1) for t, g in rows], "text string, lang string, phrase int").repartition(3)
    return sorted(tuple(r[c] for c in COLUMNS) for r in mine_phrases(docs, **options).collect())


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of few words, with fixed expressions, odd white space and marks, and missing parts."""
    draw = random.Random(3)
    words = ["red", "Fox", "ran", "über", "hill", "naïve", "x'y", "(z)", "new"]
    made = [("".join(draw.choice(words) + draw.choice([*[" "] * 12, "\t ", ". ", ",", "\n", "\x0b"]) for _ in range(80)),
             draw.choice(["en", "de", None])) for _ in range(90)]
    return [*made, *made[:5], *[("New York City is big", "en")] * 12, ("york new " * 300, "en"), ("same " * 500, ""),
            ("", "en"), (None, "en"), (" \t ", None), ("one\u00a0word one", "de")]


def test_phrases_match_brute_force(spark, rows):
    expected = brute_force(rows)
    assert len(expected) > 50
    assert mined(spark, rows) == expected
    assert mined(spark, rows, least=4, top=7) == brute_force(rows, 4, 7)


def test_no_very_frequent_words_change_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(phrase_mining, "_HOT_WORDS", 1 << 40)
    monkeypatch.setattr(phrase_mining, "_HOT_SHARE", 1)
    assert mined(spark, rows) == brute_force(rows)


def test_no_texts(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(None, None), ("...", "en")]) == []


def test_quicksort_parts_large_inputs(monkeypatch):
    monkeypatch.setattr(phrase_mining, "_PLAIN", 20)
    draw = np.random.default_rng(1)
    words = [draw.zipf(1.5, 5000).astype(np.uint64) % np.uint64(50) for _ in range(3)]
    words[0] += np.uint64(1)
    words[2][words[1] == 0] = 0
    n = draw.integers(1, 4, 5000)
    expected = Counter()
    for a, b, c, k in zip(*words, n, strict=True):
        for phrase in {(a,), (a, b) if b else (a,), (a, b, c) if b and c else (a,)}:
            expected[tuple(map(int, phrase))] += int(k)
    row, size, count = sorted_counts(words, n, (15, 15, 15))
    got = {tuple(int(words[k][r]) for k in range(s)): c for r, s, c in zip(row, size, count, strict=True)}
    assert got == {p: c for p, c in expected.items() if c >= 15}
    assert len(got) == len(row)
