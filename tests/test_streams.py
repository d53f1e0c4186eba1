"""Streams over a landing folder: late and repeated rows, stop and resume."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortscope.plans import dashboard
from cohortscope.sources.sites import read_site_rows
from cohortscope.streaming import site_stream

START = "2024-01-01"


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def landing(spark, small_dir):
    """A landing folder and three deliveries of the small site table.

    Deliveries are cut by row_id, not by load time, so rows land out of
    loaded_at order; the last one repeats a slice of the first (a re-delivered
    workbook).
    """
    rows = read_site_rows(spark, f"{small_dir}/site_rows.parquet")
    folder = tempfile.mkdtemp(prefix="run-")
    parts = [
        rows.where(F.col("row_id") % 3 == 1),
        rows.where(F.col("row_id") % 3 == 2),
        rows.where(F.col("row_id") % 3 == 0).unionByName(rows.where(F.col("row_id") % 7 == 1)),
    ]
    return rows, folder, parts


def _land(parts, folder, i):
    parts[i].coalesce(1).write.mode("overwrite").parquet(f"{folder}/landing/part_{i}")


def test_office_summary_stream_resumes_without_double_counting(spark, landing):
    rows, folder, parts = landing
    base = f"{folder}/state"
    src = f"{folder}/landing"
    _land(parts, folder, 0)
    stream = site_stream.office_summary_stream_state(spark, src, start=START, base_dir=base)
    stream.run_available()
    seen = rows.where(F.col("row_id") % 3 == 1)
    assert _rows(site_stream.office_summary_view(stream)) == _rows(
        dashboard.office_summary(dashboard.select_sites(seen, START)))
    _land(parts, folder, 1)
    _land(parts, folder, 2)
    again = site_stream.office_summary_stream_state(spark, src, start=START, base_dir=base)
    again.run_available()
    again.run_available()
    expect = dashboard.office_summary(dashboard.select_sites(rows, START))
    assert _rows(site_stream.office_summary_view(again)) == _rows(expect)


def test_map_and_completed_streams_match_batch(spark, landing, styles):
    rows, folder, parts = landing
    for i in range(3):
        _land(parts, folder, i)
    src = f"{folder}/landing"
    maps = site_stream.site_map_stream_state(spark, src, start=START, base_dir=f"{folder}/m")
    maps.run_available()
    assert _rows(site_stream.site_map_view(maps, styles)) == _rows(
        dashboard.site_map(dashboard.select_sites(rows, START), styles))
    done = site_stream.completed_cohorts_stream_state(spark, src, start=START,
                                                      base_dir=f"{folder}/c",
                                                      max_files_per_trigger=1)
    done.run_available()
    assert _rows(site_stream.completed_cohorts_view(done)) == _rows(
        dashboard.completed_cohorts(dashboard.select_sites(rows, START)))


def test_stream_before_any_file_is_empty(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    stream = site_stream.office_summary_stream_state(spark, folder, start=START,
                                                     base_dir=f"{folder}/state")
    view = site_stream.office_summary_view(stream).collect()
    assert [(r.office, r.is_total) for r in view] == [("Total", True)]


def test_snapshot_keeps_the_current_table(spark, landing):
    rows, folder, parts = landing
    src = f"{folder}/landing"
    _land(parts, folder, 0)
    _land(parts, folder, 1)
    stream = site_stream.completed_cohorts_stream_state(spark, src, start=START,
                                                        base_dir=f"{folder}/s",
                                                        max_files_per_trigger=1)
    stream.run_available()
    before = _rows(site_stream.completed_cohorts_view(stream))
    assert stream.snapshot() is not None
    assert _rows(site_stream.completed_cohorts_view(stream)) == before
    _land(parts, folder, 2)
    stream.run_available()
    assert _rows(site_stream.completed_cohorts_view(stream)) == _rows(
        dashboard.completed_cohorts(dashboard.select_sites(rows, START)))


def test_batches_take_snapshots_as_they_go(spark, landing, monkeypatch):
    rows, folder, parts = landing
    monkeypatch.setattr(site_stream, "SNAPSHOT_EVERY", 1)
    for i in range(3):
        _land(parts, folder, i)
    stream = site_stream.office_summary_stream_state(spark, f"{folder}/landing", start=START,
                                                     base_dir=f"{folder}/t",
                                                     max_files_per_trigger=1)
    stream.run_available()
    assert stream._latest_snapshot() is not None
    assert _rows(site_stream.office_summary_view(stream)) == _rows(
        dashboard.office_summary(dashboard.select_sites(rows, START)))
