"""Reports over a written site table equal reports over the landed rows."""

from __future__ import annotations

import tempfile
from collections import Counter

from cohortscope.plans import dashboard, report
from cohortscope.plans.site_table import read_site_table, write_site_table
from cohortscope.sources.sites import read_site_rows
from cohortscope.sources.styles import read_office_styles

START = "2024-01-01"


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_reports_from_the_site_table_match(spark, small_dir):
    raw = read_site_rows(spark, f"{small_dir}/site_rows.parquet")
    styles = read_office_styles(spark, f"{small_dir}/office_styles.parquet")
    path = tempfile.mkdtemp(prefix="run-") + "/sites"
    write_site_table(raw, path)
    rep = read_site_table(spark, path, profile="report", start=START)
    dash = read_site_table(spark, path, profile="dashboard", start=START)
    assert _rows(report.office_summary(rep, unique=True)) == _rows(
        report.office_summary(report.clean_sites(raw, START)))
    assert _rows(report.site_map(rep, styles, unique=True)) == _rows(
        report.site_map(report.clean_sites(raw, START), styles))
    assert _rows(report.completed_cohorts(rep, unique=True)) == _rows(
        report.completed_cohorts(report.clean_sites(raw, START)))
    assert _rows(dashboard.office_summary(dash, unique=True)) == _rows(
        dashboard.office_summary(dashboard.select_sites(raw, START)))
    assert _rows(dashboard.completed_cohorts(dash, unique=True)) == _rows(
        dashboard.completed_cohorts(dashboard.select_sites(raw, START)))
    assert _rows(dash) == _rows(dashboard.filter_sites(raw, START))


def test_period_start_prunes_partitions_and_reaches_the_reader(spark, small_dir):
    raw = read_site_rows(spark, f"{small_dir}/site_rows.parquet")
    path = tempfile.mkdtemp(prefix="run-") + "/sites"
    write_site_table(raw, path)
    plan = read_site_table(spark, path, profile="report", start=START)._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(planned_end_year" in plan
    assert "planned_end_year#" in plan and ">= 2024" in plan
    assert "GreaterThanOrEqual(planned_end,2024-01-01" in plan  # reaches the Parquet reader
