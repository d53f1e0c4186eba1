"""Scalar expressions: dates, numbers, quarters, rates, and the two profiles' differences."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortscope.functions import (
    closed_quarter_end, closed_quarter_start, is_missing, iso_day, long_date,
    parse_number, period_key, sheet_date, short_date,
)
from cohortscope.functions.dates import closed_quarter_days
from cohortscope.plans import dashboard, report

START = "2024-01-01"

QUARTER_CASES = [
    ("2025-01-01", "2024-10-01", "2024-12-31"),
    ("2025-03-31", "2024-10-01", "2024-12-31"),
    ("2024-04-01", "2024-01-01", "2024-03-31"),
    ("2025-12-31", "2025-07-01", "2025-09-30"),
]


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_sheet_dates(spark):
    got = one_col(spark, ["1/5/2024", "01/05/2024", "12/31/2024"], sheet_date)
    assert got == [dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 5), dt.datetime(2024, 12, 31)]
    bad = ["2/30/2024", "1/5/24", "2024-01-05", "1/5/2024 x", " 1/5/2024", "TBD", "", None,
           "13/1/2024", "2024-01-05 00:00:00"]
    assert one_col(spark, bad, sheet_date) == [None] * len(bad)


def test_iso_days(spark):
    assert one_col(spark, ["2024-02-29", "2024-13-01", "2023-02-29", "01/05/2024", "", None],
                   iso_day) == [dt.datetime(2024, 2, 29), None, None, None, None, None]


def test_numbers(spark):
    assert one_col(spark, ["1.5", "1e2", "-97.25", "+3", "5.", ".5"], parse_number) == [
        1.5, 100.0, -97.25, 3.0, 5.0, 0.5]
    bad = ["NaN", "1.5d", "12.5d", "1,5", "tbd", "", " 1.5", "Infinity", None]
    assert one_col(spark, bad, parse_number) == [None] * len(bad)


def test_missing_tokens(spark):
    vals = ["", "N/A", "NA", "None", "null", "#N/A", "nan", "NaN", "n/a", None, "x", " ", "na"]
    assert one_col(spark, vals, is_missing) == [True] * 10 + [False] * 3


@pytest.mark.parametrize("as_of,start,end", QUARTER_CASES)
def test_closed_quarter(spark, as_of, start, end):
    df = spark.createDataFrame([(dt.datetime.fromisoformat(as_of + "T13:45:00"),)], "a timestamp_ntz")
    r = df.select(closed_quarter_start("a").alias("s"), closed_quarter_end("a").alias("e")).first()
    assert (r.s, r.e) == (dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(end))


@pytest.mark.parametrize("as_of,start,end", QUARTER_CASES)
def test_closed_quarter_days_agrees_with_the_column_form(as_of, start, end):
    got = closed_quarter_days(dt.date.fromisoformat(as_of))
    assert got == (dt.date.fromisoformat(start), dt.date.fromisoformat(end))


def test_period_labels(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 7, 1), dt.datetime(2025, 9, 30))],
                               "s timestamp_ntz, e timestamp_ntz")
    r = df.select(period_key("s", "e").alias("k"), long_date("s").alias("l"),
                  short_date("s").alias("sh")).first()
    assert (r.k, r.l, r.sh) == ("20250701_to_20250930", "July 01, 2025", "July 1, 2025")


def test_text_dates_and_pending_recognition(spark):
    # A made-up roster row typed as text, the way hand-entered workbooks land.
    raw = spark.createDataFrame(
        [(1, "BTO", "A", "c", "1/5/2023", "3/1/2024", None, "pending", "Yes", 2.5, "Yes", None,
          None, None, "USA", "30.25", "-97.75")],
        "row_id long, office string, cohort_name string, coach string, start_date string, "
        "planned_end string, actual_end string, recognition_date string, implementation string, "
        "participants double, completed string, likelihood string, city string, state string, "
        "country string, latitude string, longitude string")
    rep = report.office_summary(report.clean_sites(raw, START)).where("NOT is_total").first()
    assert rep.recognized_sites == 1 and rep.total_participants == 2
    dash = dashboard.office_summary(dashboard.select_sites(raw, START)).where("NOT is_total").first()
    assert dash.recognized_sites == 0 and dash.total_participants == 2.5
    prepared = report.prepare_sites(raw, START).first()
    assert prepared.has_recognition_entry and prepared.recognition_date is None
    assert (prepared.city, prepared.state) == ("Unknown City", "Unknown State")
    shown = dashboard.filter_sites(raw, START).first()
    assert not shown.has_recognition_entry and shown.city is None


def test_no_rows_gives_total_only(spark, ten):
    empty = ten.where("false")
    rep = report.office_summary(report.clean_sites(empty, START)).collect()
    assert [(r.office, r.is_total, r.implementation_sites, r.recognized_pct) for r in rep] == [
        ("Total", True, 0, "nan%")]
    dash = dashboard.office_summary(dashboard.select_sites(empty, START)).collect()
    assert [(r.office, r.total_participants, r.recognized_pct) for r in dash] == [("Total", 0.0, "0%")]


def test_no_yes_rows(spark, ten):
    no_yes = ten.where("implementation <> 'Yes'")
    rows = {r.office: r for r in report.office_summary(report.clean_sites(no_yes, START)).collect()}
    assert rows["Total"].implementation_sites == 0 and rows["Total"].recognized_pct == "inf%"


def test_missing_actual_end_column(spark, ten):
    without = ten.drop("actual_end")
    assert report.completed_cohorts(report.clean_sites(without, START)).count() == 0
    assert report.prepare_sites(without, START).where("actual_end IS NOT NULL").count() == 0


def test_office_named_total_stays_distinct(spark, ten):
    renamed = ten.withColumn("office", F.when(F.col("office") == "XYZ", "Total").otherwise(F.col("office")))
    rows = report.office_summary(report.clean_sites(renamed, START)).collect()
    flags = sorted((r.office, r.is_total) for r in rows if r.office == "Total")
    assert flags == [("Total", False), ("Total", True)]
    assert rows[-1].is_total


def test_fractional_participants_truncate_after_summing(spark, ten):
    halves = ten.withColumn("participants", F.lit(0.5))
    rows = {(r.office, r.is_total): r.total_participants
            for r in report.office_summary(report.clean_sites(halves, START)).collect()}
    # BTO: four sites of 0.5 = 2.0; FEMP, ITO, XYZ: 0.5 -> 0; total 3.5 + 0.5 (SCEP) is not
    # in the report (no track), so 3.5 -> 3.
    assert rows[("BTO", False)] == 2 and rows[("FEMP", False)] == 0 and rows[("Total", True)] == 3
