"""Judging URLs by rules, and where none fits by boosted trees.

A rule names a host and the beginning of a path and says ``allow`` or ``block``. The
URLs that rules decide are the labelled examples from which gradient-boosted trees
learn to judge the others, by what can be read off a URL: its length and depth, the
share of digits, the entropy of its characters, the number of parameters, and how
often examples with the same host suffix, first folder or file ending are blocked.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .lineage import checkpointed

LABELLED_URLS = 20_000
TREES = 15
DEPTH = 4
SEED = 5
_PRIOR_ROWS = 5.0

#: What of a URL has its own share of blocked examples.
_PARTS = ("top", "site", "folder", "ending")
_FEATURES = ("length", "depth", "host_labels", "digits", "entropy", "parameters", *(f"{p}_share" for p in _PARTS))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for a null or one without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url.cast("string"), F.lit(""))
    host = F.translate(F.regexp_extract(text, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(text, pattern, 2)


def fitting_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule for the host or a parent domain whose path begins the URL's path.

    A struct of ``rule`` and ``verdict``; null if none fits. Of equally long rules the
    first in order of letters counts.
    """
    ordered = sorted(rules, key=lambda r: (-len(r), r))
    if not ordered:
        return F.lit(None).cast("struct<rule:string,verdict:string>")
    table = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(rules[r]).alias("verdict"),
                               F.lit(r.partition("/")[0]).alias("host"),
                               F.lit("/" + r.partition("/")[2]).alias("path")) for r in ordered])

    def fits(rule: Column) -> Column:
        under = F.endswith(host, F.concat(F.lit("."), rule["host"]))
        return ((host == rule["host"]) | under) & F.startswith(path, rule["path"])

    return F.get(F.filter(table, fits), 0)


def _entropy(text: Column) -> Column:
    """Bits for each character of a text, by how often each occurs in it."""
    def added(total: Column, char: Column) -> Column:
        share = (F.length(text) - F.length(F.replace(text, char, F.lit("")))) / F.length(text)
        return total - share * F.log2(share)
    return F.aggregate(F.array_distinct(F.split(text, "(?!^)(?!$)")), F.lit(0.0), added)


def _with_features(urls: DataFrame) -> DataFrame:
    """``urls`` (``url``, ``host``, ``path``) with lexical features and the parts that have shares."""
    size = F.greatest(F.length("url"), F.lit(1))
    query = F.regexp_extract("url", r"(?s)\?([^#]*)", 1)
    return urls.withColumns({
        "length": F.length("url").cast("double"),
        "depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"),
        "host_labels": F.size(F.split("host", r"\.")).cast("double"),
        "digits": F.regexp_count("url", F.lit("[0-9]")) / size,
        "entropy": F.when(F.length("url") > 0, _entropy(F.col("url"))).otherwise(0.0),
        "parameters": F.regexp_count(query, F.lit("[^&]+")).cast("double"),
        "top": F.substring_index("host", ".", -1),
        "site": F.substring_index("host", ".", -2),
        "folder": F.regexp_extract("path", "^/([^/]+)/", 1),
        "ending": F.regexp_extract("path", r"\.([A-Za-z0-9]+)$", 1),
    })


def _with_shares(urls: DataFrame, examples: DataFrame) -> DataFrame:
    """``urls`` with the share of blocked examples for each part, drawn towards the share in all.

    The tables of shares have no more rows than there are examples.
    """
    overall = examples.agg(F.avg("blocked")).first()[0] or 0.0
    for part in _PARTS:
        share = (F.sum("blocked") + overall * _PRIOR_ROWS) / (F.count(F.lit(1)) + _PRIOR_ROWS)
        shares = examples.groupBy(part).agg(share.alias(f"{part}_share"))
        urls = urls.join(F.broadcast(shares), part, "left").fillna(overall, [f"{part}_share"])
    return urls


def labelled_urls(urls: DataFrame, rows: int = LABELLED_URLS) -> DataFrame:
    """At most ``rows`` different URLs that a rule decides, drawn by hash, with ``blocked`` 0 or 1."""
    known = urls.where("fit is not null").select(
        "url", "host", "path", (F.col("fit.verdict") == "block").cast("double").alias("blocked")).distinct()
    return _with_features(known.orderBy(F.xxhash64(F.lit(SEED), "url"), "url").limit(rows))


def judge_urls(pages: DataFrame, rules: Mapping[str, str], *, id_col: str = "page_id",
               url_col: str = "url", rows: int = LABELLED_URLS) -> DataFrame:
    """Each page's ``host``, ``path``, the ``rule`` that fits (or null) and its ``verdict``.

    ``rules`` maps rules such as ``example.org/en/`` to ``allow`` or ``block``; it is
    meant for some hundreds of them, since each URL is compared with all. Trees are
    fitted to at most ``rows`` labelled URLs, half of which give the shares and half
    the trees. Where these are all of one kind, URLs without a rule get that verdict;
    without any labelled URL they are allowed.

    A null, empty or unusual URL has an empty host and path, fits no rule and is
    judged like any other. Rows that repeat an id or URL are each judged, and equal
    URLs get equal verdicts. Other columns are ignored, whatever their names. An empty
    table gives an empty result.
    """
    text = F.coalesce(F.col(url_col).cast("string"), F.lit(""))
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("id"), text.alias("url"), host.alias("host"), path.alias("path"))
    urls = urls.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))

    labelled = checkpointed(labelled_urls(urls, rows))
    half = F.pmod(F.xxhash64("url"), F.lit(2))
    counted, taught = labelled.where(half == 0), labelled.where(half == 1)
    kinds = [r[0] for r in taught.select("blocked").distinct().collect()]
    if len(kinds) < 2:
        guess = F.lit("block" if kinds == [1.0] else "allow")
        judged = urls
    else:
        assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
        trees = GBTClassifier(labelCol="blocked", featuresCol="features", maxIter=TREES, maxDepth=DEPTH, seed=SEED)
        examples = checkpointed(assembler.transform(_with_shares(taught, counted)).select("features", "blocked").coalesce(2))
        model = trees.fit(examples)
        judged = model.transform(assembler.transform(_with_shares(_with_features(urls), counted)))
        guess = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return judged.select(F.col("id").alias(id_col), "host", "path", F.col("fit.rule").alias("rule"),
                         F.coalesce("fit.verdict", guess).alias("verdict"))
