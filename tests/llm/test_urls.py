"""URL rules by hand, and what the trees learn from made-up URLs."""

from __future__ import annotations

import random

from cohortscope.llm.url_filter import judge_urls

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def judged(spark, urls, rules=RULES):
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    return {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, rules).collect()}


def test_longest_rule_counts(spark):
    got = judged(spark, [
        "https://www.Example.ORG/en/12?x=/es/", "http://example.org/en/21#top", "http://notexample.org/es/1",
        "http://a.b.com/de/1", "http://com/fr/", "http://x.org", "http://x.org?y", "no address", None, "", "a://b://c.org/z"])
    assert got[0] == ("www.example.org", "/en/12", "example.org/en/1", "block")
    assert got[1] == ("example.org", "/en/21", "org/", "allow")
    assert got[2] == ("notexample.org", "/es/1", "org/", "allow")
    assert got[3][2:] == ("com/de/", "block")
    assert got[4] == ("com", "/fr/", "com/fr/", "allow")
    assert got[5][:3] == got[6][:3] == ("x.org", "", None)
    assert got[7][:3] == got[8][:3] == got[9][:3] == ("", "", None)
    assert got[10][:3] == ("b:", "//c.org/z", None)
    assert {v[3] for v in got.values()} <= {"allow", "block"}


def test_trees_judge_urls_without_a_rule(spark):
    """Blocked examples have long paths full of digits; so have made-up URLs that no rule knows."""
    draw = random.Random(2)

    def url(host, bad):
        name = "".join(draw.choice("0123456789" if bad else "abcdefgh") for _ in range(30 if bad else 8))
        return f"http://{host}/{name}" + ("?a=1&b=2&c=3" if bad else "")

    rules = {"good.net/": "allow", "bad.net/": "block"}
    known = [url("good.net" if i % 2 else "bad.net", not i % 2) for i in range(400)]
    new = [url(f"h{i}.info", i % 2 == 0) for i in range(100)]
    got = judged(spark, known + new, rules)
    right = sum(got[400 + i][3] == ("block" if i % 2 == 0 else "allow") for i in range(100))
    assert right >= 95
    assert all(got[i][2] for i in range(400))


def test_labels_of_one_kind_or_none(spark):
    assert judged(spark, ["http://a.org/", "http://b.net/"], {"org/": "block"})[1][3] == "block"
    assert judged(spark, ["http://a.org/", "http://b.net/"], {})[1] == ("b.net", "/", None, "allow")
    assert judged(spark, []) == {}
