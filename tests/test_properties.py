"""Properties over generated rosters (invented rows with dirty values)."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from conftest import RAW_SCHEMA
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscope.plans import dashboard, report

TEXT_SCHEMA = T.StructType([
    T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.DateType) else f.dataType,
                  f.nullable)
    for f in RAW_SCHEMA.fields
])

offices = st.sampled_from(["BTO", "bto", " BTO", "FEMP", "", "N/A", None, "Total"])
texts = st.sampled_from(["A", "B", "b", None, ""])
dates = st.sampled_from(["1/5/2024", "01/05/2024", "12/31/2023", "6/30/2024", "2/30/2024",
                         "2024-03-01", "pending", "", None, "3/1/2025"])
tracks = st.sampled_from(["Yes", "No", "Dropout", "yes", "Pending", None])
labels = st.sampled_from(["High", "Low", "high", "Unknown", "N/A", None])
coords = st.sampled_from(["30.25", "30.250", "0", "tbd", "1,5", None, "-97.75"])
people = st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.5, 7.0]))

row = st.tuples(offices, texts, texts, dates, dates, dates, dates, tracks, people,
                st.sampled_from(["Yes", "No", None]), labels, texts, texts, texts, coords, coords)

rosters = st.lists(row, min_size=0, max_size=25)

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows, repeat_every=4):
    data = [(i, *r) for i, r in enumerate(rows)]
    data += [d for d in data if d[0] % repeat_every == 0]  # re-delivered rows
    return spark.createDataFrame(data, TEXT_SCHEMA)


def _totals_match(table, participants_exact):
    offices = [r for r in table if not r.is_total]
    total = [r for r in table if r.is_total]
    assert len(total) == 1
    t = total[0]
    for col in ("implementation_sites", "training_sites", "dropout_sites", "recognized_sites"):
        assert getattr(t, col) == sum(getattr(r, col) for r in offices)
    if participants_exact:
        assert abs(t.total_participants - sum(r.total_participants for r in offices)) < 1e-9


@SETTINGS
@given(rows=rosters)
def test_total_row_is_the_sum_of_office_rows(spark, rows):
    raw = _frame(spark, rows)
    _totals_match(dashboard.office_summary(dashboard.select_sites(raw, "2024-01-01")).collect(), True)
    _totals_match(report.office_summary(report.clean_sites(raw, "2024-01-01")).collect(), False)


@SETTINGS
@given(rows=rosters)
def test_later_start_never_adds_rows_and_tracks_split(spark, rows):
    raw = _frame(spark, rows)
    early = dashboard.filter_sites(raw, "2023-06-01").count()
    late = dashboard.filter_sites(raw, "2024-06-01").count()
    assert late <= early
    counts = {r.site_type: r.rows_kept for r in
              dashboard.record_counts(dashboard.dashboard_sites(raw), "2024-01-01").collect()}
    assert counts["yes"] + counts["no"] <= counts["all"]


@SETTINGS
@given(rows=rosters)
def test_breakdown_counts_add_up_to_group_size(spark, rows):
    raw = _frame(spark, rows)
    sites = dashboard.filter_sites(raw, "2024-01-01").where(F.col("actual_end").isNotNull())
    sizes = Counter((r.office, r.cohort_name, r.coach, r.actual_end) for r in sites.collect())
    table = dashboard.completed_cohorts(dashboard.select_sites(raw, "2024-01-01")).collect()
    assert len(table) == len(sizes)
    for r in table:
        parts = r.recognition_status.split(", ")
        assert sum(int(p.split(" ", 1)[0]) for p in parts) == sizes[(r.office, r.cohort_name, r.coach, r.actual_end)]


@SETTINGS
@given(rows=rosters, parts=st.integers(min_value=1, max_value=5))
def test_results_do_not_depend_on_partitioning(spark, rows, parts):
    raw = _frame(spark, rows)
    spread = raw.repartition(parts)
    for build in (lambda df: dashboard.completed_cohorts(dashboard.select_sites(df, "2024-01-01")),
                  lambda df: report.completed_cohorts(report.clean_sites(df, "2024-01-01")),
                  lambda df: report.office_summary(report.clean_sites(df, "2024-01-01"))):
        assert Counter(map(tuple, build(raw).collect())) == Counter(map(tuple, build(spread).collect()))


run_offices = st.one_of(st.none(), st.lists(st.sampled_from(["BTO", "bto", "FEMP", "NOPE", ""]),
                                            max_size=3))
run_bounds = st.sampled_from([(None, None), ("2024-01-01", "2024-03-31"), ("2023-07-01", "2023-09-30"),
                              ("2024-13-01", "2024-03-31"), ("", None), ("2024-06-01", "2024-01-01")])
run_types = st.sampled_from([None, "all", "yes", "no", "YES"])
report_runs = st.lists(st.tuples(run_bounds, run_types, run_offices), min_size=1, max_size=5)

RUN_SCHEMA = ("run_id long, requested_at timestamp_ntz, as_of timestamp_ntz, start_text string, "
              "end_text string, site_type string, offices array<string>")
