"""Text operators against brute force, round trips and rows worked out by hand."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from cohortscope.llm import byte_pairs
from cohortscope.llm.byte_pairs import PIECES, Encoder, decode_ids, encode_texts, read_ranks
from cohortscope.llm.html_text import extract_text, main_text
from cohortscope.llm.jobs import rank_file
from cohortscope.llm.line_dedup import dedup_lines
from cohortscope.llm.ngram_join import Bands, similar_documents
from cohortscope.llm.substring_dedup import remove_repeats

SCHEMA = "doc_id long, text string, source string, id string, size string, starts string"


def table(spark, rows):
    # Extra columns have names that the operators use themselves.
    return spark.createDataFrame([(i, t, "s", "a", "b", "c") for i, t in rows], SCHEMA)


def test_encoding_is_that_of_the_library_and_decodes_to_the_text(spark):
    ranks = read_ranks(rank_file())
    library = tiktoken.Encoding("own", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    texts = ["", None, "It's <|endoftext|> 12½ \t\n  x ", "a" * 5000, " " * 700 + "=" * 300, "élève 中文😀"]
    texts += ["".join(rng.choice(rng.choice(["ab", "thei ngr", "éà ß", "= \n", "中文a"]))
                      for _ in range(rng.randrange(1, 200))) for _ in range(200)]
    path = rank_file()
    coded = decode_ids(encode_texts(table(spark, enumerate(texts)), path), path)
    got = {r["doc_id"]: r for r in coded.collect()}
    for i, text in enumerate(texts):
        assert got[i]["ids"] == library.encode_ordinary(text or "")
        assert bytes(got[i]["decoded"]) == (text or "").encode()
        assert got[i]["text"] == text
    assert encode_texts(table(spark, []), path).count() == 0


def test_joining_encodings_gives_the_encoding_of_both():
    encoder = Encoder(read_ranks(rank_file()))
    rng = random.Random(6)
    for _ in range(2000):
        data = "".join(rng.choice("thenigar ") for _ in range(rng.randrange(2, 40))).encode()
        cut = rng.randrange(len(data) + 1)
        assert encoder.join(encoder.merged(data[:cut]), encoder.merged(data[cut:])) == encoder.merged(data)


def test_long_unbroken_texts_are_encoded_whole_and_not_kept(monkeypatch):
    monkeypatch.setattr(byte_pairs, "CACHED_CHARS", 1 << 20)
    ranks = read_ranks(rank_file())
    library = tiktoken.Encoding("own", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
    encoder = Encoder(ranks)
    rng = random.Random(8)
    text = "".join(rng.choices("acgtACGT", k=2_000_000))
    assert encoder.encode("a few words").tolist() == library.encode_ordinary("a few words")
    assert encoder.piece.cache_info().currsize == 3
    assert encoder.encode(text).tolist() == library.encode_ordinary(text)
    assert encoder.piece.cache_info().currsize == 0


def lines_removed(rows):
    """Line dedup by its definition, one window at a time."""
    seen, out = set(), {}
    for i, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        lines = (text or "").split("\n")
        filled = [k for k, line in enumerate(lines) if line.strip(" \t\r")]
        gone = set()
        for a in range(len(filled) - 2):
            window = tuple(lines[k] for k in filled[a:a + 3])
            if window in seen:
                gone |= set(range(filled[a], filled[a + 2] + 1))
            seen.add(window)
        out[i] = None if text is None else "\n".join(x for k, x in enumerate(lines) if k not in gone)
    return out


def test_line_dedup_is_that_of_its_definition(spark):
    rng = random.Random(7)
    rows = [(i, "\n".join(rng.choice(["a", "b", "c", "", " ", "d e"]) for _ in range(rng.randrange(12))))
            for i in range(60)]
    rows += [(100, None), (101, ""), (102, "x\ny"), (103, "p\nq\nr"), (104, "p\n\nq\nr\nnew")]
    got = {r["doc_id"]: r["text"] for r in dedup_lines(table(spark, rows)).collect()}
    assert got == lines_removed(rows)
    assert got[103] == "p\nq\nr" and got[104] == "new"


def test_line_dedup_keeps_rows_without_id_and_repeated_rows(spark):
    rows = [(1, "a\nb\nc"), (1, "a\nb\nc"), (None, "a\nb\nc"), (2, "a\nb\nc")]
    got = dedup_lines(table(spark, rows))
    assert sorted(((r["doc_id"] or 0, r["text"], r["lines_removed"]) for r in got.collect())) == [
        (0, "a\nb\nc", 0), (1, "a\nb\nc", 0), (1, "a\nb\nc", 0), (2, "", 3)]
    assert dedup_lines(table(spark, [])).count() == 0


def kept_bytes(rows, length):
    """Substring dedup by its definition."""
    first, out = {}, {}
    texts = {i: (t or "").encode() for i, t in rows if i is not None}
    for i in sorted(texts):
        for a in range(len(texts[i]) - length + 1):
            first.setdefault(texts[i][a:a + length], i)
    for i, data in texts.items():
        gone = set()
        for a in range(len(data) - length + 1):
            if first[data[a:a + length]] < i:
                gone |= set(range(a, a + length))
        out[i] = bytes(b for k, b in enumerate(data) if k not in gone), len(gone)
    return out


@pytest.mark.parametrize("block", [1 << 21, 400])
def test_repeated_strings_are_those_of_the_definition(spark, monkeypatch, block):
    import cohortscope.llm.substring_dedup as module

    rng = random.Random(8)
    passages = ["".join(rng.choice("abcdeé ") for _ in range(rng.randrange(30, 200))) for _ in range(8)]
    rows = [(i, "".join(rng.choice(passages)[rng.randrange(20):rng.randrange(40, 200)] if rng.random() < 0.6
                        else rng.choice("abcdefgh ") * rng.randrange(1, 70) for _ in range(rng.randrange(6))))
            for i in range(80)]
    rows += [(90, None), (91, ""), (92, "z" * 49), (93, "z" * 50), (94, "z" * 500), (None, passages[0])]
    rows += [(95, passages[1]), (96, passages[1])]
    if block != module.BLOCK_BYTES:  # the functions run where the tasks run, so test them here
        run = module._repeats(50)
        monkeypatch.setattr(module, "BLOCK_BYTES", block)
        texts = {i: t.encode() for i, t in rows if i is not None and t}
        import pyarrow as pa
        runs = [(int(h), i, int(f), texts[i][f:f + n + 49]) for i in texts
                for h, f, n in zip(*module.anchored_runs(module.np.frombuffer(texts[i], "u1"), 50))]
        runs.sort(key=lambda r: r[:2])
        batches = [pa.record_batch([pa.array(c) for c in zip(*runs[a:a + 3])], ["anchor", "id", "first", "bytes"])
                   for a in range(0, len(runs), 3)]
        gone = {i: set() for i in texts}
        for found in run(batches):
            for r in found.to_pylist():
                gone[r["id"]] |= set(range(r["start"], r["end"]))
        assert {i: len(g) for i, g in gone.items()} == {i: n for i, (_, n) in kept_bytes(rows, 50).items() if i in texts}
        return
    got = {r["doc_id"]: r for r in remove_repeats(table(spark, rows)).collect()}
    expected = kept_bytes(rows, 50)
    for i, (kept, gone) in expected.items():
        assert bytes(got[i]["kept"]) == kept
        assert sum(s["end"] - s["start"] for s in got[i]["spans"]) == gone
    assert bytes(got[None]["kept"]) == passages[0].encode()
    assert remove_repeats(table(spark, [])).count() == 0


def test_similar_documents_are_those_of_brute_force(spark):
    rng = random.Random(9)
    base = [[rng.choice(["the", "of", "a", *map(str, range(60))]) for _ in range(rng.choice([3, 9, 80, 200]))]
            for _ in range(10)]
    rows = []
    for i in range(90):
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 2, 5])):
            words[rng.randrange(len(words))] = str(rng.randrange(1000))
        rows.append((i, rng.choice([" ", "\n", "  "]).join(words).upper()))
    rows += [(100, None), (101, ""), (102, " \t"), (103, "one Two"), (104, "ONE  two"), (105, "one")]

    def grams(text):
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        return {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()

    sets = {i: grams(t) for i, t in rows}
    group = {i: i for i in sets}
    links = [(i, j) for i in sets for j in sets if j < i and sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    for _ in sets:
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    for block in (500_000, 300):
        got = similar_documents(table(spark, [*rows, (None, "one two")]), block=block).collect()
        assert {r["doc_id"]: r["component_id"] for r in got} == group | {None: None}
        assert {r["doc_id"]: r["n_shingles"] for r in got} == {i: len(s) for i, s in sets.items()} | {None: 1}
    assert similar_documents(table(spark, [])).count() == 0


def test_linked_sets_keep_a_common_signature_whichever_parts_are_shared_most():
    rng = np.random.default_rng(4)
    bands = Bands(80)

    def kept(grams, sharing):
        signatures = set()
        for found, _, spare in bands.signatures(np.sort(grams)):
            signatures |= set(sorted(found.tolist(), key=lambda s: (-(s * sharing % 7), s))[spare:])
        return signatures

    for size in [5, 9, 10, 11, 20, 45, 100, 333, 1000] * 20:
        differing = size * 20 // 180  # on either side, as many as the threshold allows
        grams = rng.integers(0, 1 << 64, size + differing, np.uint64)
        sharing = int(rng.integers(1, 1 << 40))
        assert kept(grams[:size], sharing) & kept(grams[differing:], sharing) or not differing


# Made-up pages.
LONG = "This is one of the paragraphs that the page has to say, and it is long enough to be judged by itself."


def test_page_text_leaves_out_what_is_not_the_article(spark):
    page = f"""<!doctype html><html><head><title>No</title><script>var a = "</p>";</script></head><body>
      <header class="top">{LONG}</header><nav><a href="/">Home</a></nav><div class="cookie notice">{LONG}</div>
      <article><h1>Title &amp; more</h1><p>{LONG}<br>again<p>Short&nbsp;one.<form>{LONG}</form><ul><li>item</ul>
      <div class="ad">{LONG}</div></article><!-- <p>{LONG}</p> --><section id="comments"><p>{LONG}</p></section>
      <footer>&copy; us</footer></body></html>"""
    text = f"Title & more\n\n{LONG} again\n\nShort one.\n\nitem"
    rows = [(1, page), (2, None), (3, ""), (4, "just text"), (5, f"<p>{LONG}<p>ok<a href='x"), (1, page)]
    pages = spark.createDataFrame([(i, "u", h, "old") for i, h in rows], "page_id long, url string, html string, text string")
    got = sorted((r["page_id"], r["text"]) for r in extract_text(pages).collect())
    assert got == [(1, text), (1, text), (2, ""), (3, ""), (4, ""), (5, f"{LONG}\n\nok")]
    assert main_text("<main><p>Short.</main>") == "Short."
    assert extract_text(pages.limit(0)).count() == 0


def test_wrappers_of_the_whole_text_are_no_boilerplate():
    for start, end in [("<div class='has-sidebar'><main>", "</main></div>"), ("<div class='sidebar'><article>", "</article></div>"),
                       ("<div class='elementor-widget-container'>", "</div>"), ("<form id='aspnetForm'><div>", "</div></form>"),
                       ("<article><form>", "</form></article>"), ("<div class='widget'>", "</div>")]:
        page = f"<body>{start}<p>{LONG}<p>{LONG}{end}<div class='comments'><article>{LONG}</article></div><div class='ad'>{LONG}</div>"
        assert main_text(page) == f"{LONG}\n\n{LONG}", start


def test_text_in_any_language_is_found():
    for text in ["Мы вышли из дома рано утром, и на улице ещё не было никого, кроме старого дворника с метлой.",
                 "Wyszliśmy z domu wcześnie rano i na ulicy nie było jeszcze nikogo, tylko stary dozorca z miotłą.",
                 "Lähdimme kotoa varhain aamulla, eikä kadulla näkynyt vielä ketään muuta kuin vanha talonmies luutineen.",
                 "我们一大早就离开了家，街上还没有什么人，只有一位老清洁工拿着扫帚在慢慢地打扫。"]:
        page = f"<body><div><a href='/'>{text}</a></div><div><p>{text}<p>{text}</div><footer>{text}</footer>"
        assert main_text(page) == f"{text}\n\n{text}"


def test_operators_run_over_the_small_tables(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    n = docs.count()
    assert dedup_lines(docs).count() == n
    assert similar_documents(docs).where(F.col("component_id") < F.col("doc_id")).count() > 0


def test_links_and_anchors_within_an_article():
    """Made-up articles whose headings, items or paragraphs are links or hold anchors."""
    rest = f"<p>{LONG}</p>"
    for start, text in [
            ("<h2><a href='#s'>Title</a></h2>", "Title"), ("<h2><a id='s1'>Title</a></h2>", "Title"),
            ("<ul><li><a href='/x'>One thing</a></li><li>Another thing</li></ul>", "One thing\n\nAnother thing"),
            ("<p><a href='/x'>A paragraph that is one link</a></p>", "A paragraph that is one link"),
            ("<a name='top'><p>Hello</p>", "Hello"), ("<a href='/never-closed'><p>Hello</p>", "Hello")]:
        assert main_text(f"<body><article>{start}{rest}</article></body>") == f"{text}\n\n{LONG}", start
    links = "".join(f"<li><a href='/{i}'>Other page {i}</a></li>" for i in range(4))
    assert main_text(f"<body><article>{rest}<ul>{links}</ul>{rest}</article></body>") == f"{LONG}\n\n{LONG}"


def test_the_only_article_counts_wherever_it_stands():
    article = f"<article><h1>Title</h1><p>{LONG}</p><nav>Menu</nav></article>"
    assert main_text(f"<body><div id='related'>{article}</div></body>") == f"Title\n\n{LONG}"
    assert main_text(f"<body><div id='related'>{article}</div><article><p>{LONG}!</p></article></body>") == f"{LONG}!"


def test_time_grows_with_the_page():
    """Open and stray tags by the thousand, as broken templates leave them."""
    def seconds(n):
        start = time.process_time()
        assert main_text("<div>" * n + f"<p>{LONG}</p>" + "</td>" * n) == LONG
        return time.process_time() - start
    seconds(1000)
    assert seconds(64_000) < 12 * seconds(16_000)
