"""Multi-parameter jobs equal separate single-parameter runs; nested series unnest exactly."""

from __future__ import annotations

import datetime as dt

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortscope import jobs
from cohortscope.plans import dashboard
from cohortscope.sources.sites import read_site_rows


RUNS = ("run_id long, as_of timestamp_ntz, start_text string, end_text string, site_type string, "
        "offices array<string>")


def _rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_site_type_breakdown_equals_separate_runs(spark, small_dir):
    both = jobs.site_type_breakdown(spark, small_dir).cache()
    for site_type in ("all", "yes", "no"):
        single = jobs.office_summary_dashboard(spark, small_dir, "2024-01-01", site_type)
        assert _rows(both.where(F.col("site_type") == site_type).drop("site_type")) == _rows(single)


def test_quarterly_history_equals_separate_runs_and_shrinks(spark, small_dir):
    history = jobs.quarterly_office_history(spark, small_dir).cache()
    starts = sorted({r.quarter_start for r in history.select("quarter_start").distinct().collect()})
    assert len(starts) == 32
    for q in (starts[0], starts[13], starts[-1]):
        single = jobs.office_summary_report(spark, small_dir, q)
        assert _rows(history.where(F.col("quarter_start") == q).drop("quarter_start")) == _rows(single)
    per = {(r.quarter_start, r.office): r.implementation_sites
           for r in history.where("NOT is_total").collect()}
    for (q, office), n in per.items():
        later = [per[(q2, o)] for (q2, o) in per if o == office and q2 > q]
        assert all(m <= n for m in later)


def test_map_point_series_unnests_to_export_rows(spark, small_dir):
    export = jobs.site_map_export(spark, small_dir)
    series = jobs.map_point_series(spark, small_dir)
    flat = series.select("office", "color", F.explode("points").alias("p")).select(
        "office", "p.latitude", "p.longitude", "p.label", "p.size", "color")
    assert _rows(flat) == _rows(export.select("office", "latitude", "longitude", "label", "size", "color"))
    for r in series.collect():
        assert r.n_points == len(r.points)


def test_map_points_are_in_first_seen_order(spark, small_dir):
    sites = dashboard.filter_sites(read_site_rows(spark, f"{small_dir}/site_rows.parquet"), "2024-01-01")
    first = {(r.office, r.latitude, r.longitude, r.city, r.state): r.fr for r in sites.groupBy(
        "office", "latitude", "longitude", "city", "state").agg(F.min("row_id").alias("fr")).collect()}
    export = {(r.office, r.latitude, r.longitude, r.label): (r.city, r.state)
              for r in jobs.site_map_export(spark, small_dir).collect()}
    for r in jobs.map_point_series(spark, small_dir).collect():
        order = [first[(r.office, p.latitude, p.longitude, *export[(r.office, p.latitude, p.longitude, p.label)])]
                 for p in r.points]
        assert order == sorted(order)


def test_span_series_unnests_and_is_ordered(spark, small_dir):
    spans = jobs.timeline_dashboard(spark, small_dir)
    series = jobs.timeline_span_series(spark, small_dir)
    flat = series.select("office", F.explode("spans").alias("s")).select(
        "office", "s.start_date", "s.duration_ms", "s.label", "s.coach")
    assert _rows(flat) == _rows(spans.select("office", "start_date", "duration_ms", "label", "coach"))
    for r in series.collect():
        starts = [s.start_date for s in r.spans]
        assert starts == sorted(starts) and r.n_spans == len(starts)
