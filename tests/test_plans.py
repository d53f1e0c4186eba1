"""Shapes of the physical plans: pruned scans, no Python on executors, expected joins."""

from __future__ import annotations

import re

import pytest

from cohortscope import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = [
    "load_sites", "prepare_sites", "filter_sites", "site_map_report", "timeline_report",
    "office_summary_report", "completed_cohorts_report", "site_map_dashboard", "timeline_dashboard",
    "office_summary_dashboard", "completed_cohorts_dashboard", "site_map_export", "map_point_series",
    "timeline_span_series", "record_counts", "office_domain", "earliest_start", "export_site_records",
    "report_runs_batch", "site_type_breakdown", "quarterly_office_history", "timeline_per_run",
    "completed_cohorts_per_run", "office_selection_exports", "workbook_ingest",
    "workbook_office_summary", "workbook_site_map", "workbook_timeline_report", "period_labels",
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_runs_on_executors(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_summary_scan_reads_only_needed_columns(spark, small_dir):
    plan = jobs.office_summary_dashboard(spark, small_dir)._jdf.queryExecution().toString()
    scans = re.findall(r"FileScan parquet [^\n]*", plan)
    assert scans
    for scan in scans:
        cols = re.search(r"\[([^\]]*)\]", scan).group(1)
        for unused in ("notes", "source_file", "loaded_at", "city", "likelihood"):
            assert unused not in cols


def test_summary_needs_no_join(spark, small_dir):
    plan = jobs.office_summary_report(spark, small_dir)._jdf.queryExecution().toString()
    assert "Join" not in plan


def test_per_run_join_broadcasts_the_parameters(spark, small_dir):
    plan = jobs.report_runs_batch(spark, small_dir)._jdf.queryExecution().toString()
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", ["completed_cohorts_per_run", "timeline_per_run", "office_selection_exports",
                                  "report_runs_site_map"])
def test_rows_are_not_shuffled_once_per_run(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    keys = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert any("office#" in k for k in keys)
    assert not any("office#" in k and "period_start#" in k for k in keys)
