"""Worked examples over ten hand-built rows, period start 2024-01-01."""

from __future__ import annotations

import datetime as dt

from conftest import d, rows_by
from pyspark.sql import functions as F

from cohortscope.plans import dashboard, report
from cohortscope.sources.sites import load_sites

START = "2024-01-01"


def ts(text):
    return dt.datetime.fromisoformat(text) if text else None


def test_period_filter_keeps_boundary_and_future_rows(ten):
    kept = sorted(r.row_id for r in report.prepare_sites(ten, START).collect())
    assert kept == [1, 2, 3, 4, 6, 7, 8, 9]
    yes = sorted(r.row_id for r in dashboard.filter_sites(ten, START, "yes").collect())
    no = sorted(r.row_id for r in dashboard.filter_sites(ten, START, "no").collect())
    assert yes == [1, 2, 9] and no == [3, 6, 7]


def test_earliest_start_ignores_the_period(ten):
    row = dashboard.earliest_start(dashboard.dashboard_sites(ten), START).first()
    assert row.earliest_start == ts("2022-01-01") and row.start_text == "2022-01-01"


def test_office_summary_report(ten):
    got = rows_by(report.office_summary(report.clean_sites(ten, START)), "office", "is_total")
    expect = {
        ("BTO", False): (2, 1, 1, 6, 1, "50%"),
        ("FEMP", False): (0, 1, 0, 4, 1, "inf%"),
        ("ITO", False): (0, 1, 0, 5, 0, "nan%"),
        ("XYZ", False): (1, 0, 0, 1, 0, "0%"),
        ("Total", True): (3, 3, 1, 16, 2, "67%"),
    }
    assert set(got) == set(expect)
    for k, v in expect.items():
        r = got[k]
        assert (r["implementation_sites"], r["training_sites"], r["dropout_sites"],
                r["total_participants"], r["recognized_sites"], r["recognized_pct"]) == v


def test_office_summary_dashboard(ten):
    got = rows_by(dashboard.office_summary(dashboard.select_sites(ten, START)), "office", "is_total")
    expect = {
        ("BTO", False): (2, 1, 1, 6.0, 1, "50%"),
        ("FEMP", False): (0, 1, 0, 4.0, 1, "0%"),
        ("ITO", False): (0, 1, 0, 5.0, 0, "0%"),
        ("SCEP", False): (0, 0, 0, 7.0, 1, "0%"),
        ("XYZ", False): (1, 0, 0, 1.0, 0, "0%"),
        ("Total", True): (3, 3, 1, 23.0, 3, "100%"),
    }
    assert set(got) == set(expect)
    for k, v in expect.items():
        r = got[k]
        assert (r["implementation_sites"], r["training_sites"], r["dropout_sites"],
                r["total_participants"], r["recognized_sites"], r["recognized_pct"]) == v


def test_completed_cohorts_both_profiles(ten):
    rep = rows_by(report.completed_cohorts(report.clean_sites(ten, START)),
                  "office", "cohort_name", "coach")
    assert set(rep) == {("FEMP", "C", "c3"), ("BTO", "A", "c1")}
    assert rep[("FEMP", "C", "c3")]["recognition_status"] == ""
    assert rep[("FEMP", "C", "c3")]["completed_sites"] == 1
    assert rep[("BTO", "A", "c1")]["recognition_status"] == "2 High, 1 Low"
    assert rep[("BTO", "A", "c1")]["completed_sites"] == 2

    dash = rows_by(dashboard.completed_cohorts(dashboard.select_sites(ten, START)),
                   "office", "cohort_name", "coach")
    assert set(dash) == {("ITO", "D", None), ("FEMP", "C", "c3"), ("BTO", "A", "c1")}
    assert dash[("ITO", "D", None)]["recognition_status"] == "1 Low"
    assert dash[("ITO", "D", None)]["completed_sites"] == 0
    assert dash[("FEMP", "C", "c3")]["recognition_status"] == "1 Unknown"
    assert dash[("BTO", "A", "c1")]["recognition_status"] == "1 Low, 2 High, 1 Unknown"
    assert dash[("BTO", "A", "c1")]["end_text"] == "2024-02-01"


def test_completed_dashboard_sorted_latest_first(ten):
    ends = [r.actual_end for r in dashboard.completed_cohorts(dashboard.select_sites(ten, START)).collect()]
    assert ends == sorted(ends, reverse=True)


def test_timelines(ten):
    rep = rows_by(report.timeline(report.clean_sites(ten, START)), "office", "cohort_name", "coach")
    assert set(rep) == {("BTO", "A", "c1"), ("FEMP", "C", "c3"), ("SCEP", "E", "c4"), ("XYZ", "F", "c5")}
    assert (rep[("BTO", "A", "c1")]["start_date"], rep[("BTO", "A", "c1")]["planned_end"]) == (
        ts("2023-01-05"), ts("2024-03-01"))
    assert rep[("SCEP", "E", "c4")]["start_date"] is None
    assert rep[("SCEP", "E", "c4")]["start_text"] is None
    assert rep[("BTO", "A", "c1")]["label"] == "BTO: A"

    dash = rows_by(dashboard.timeline(dashboard.select_sites(ten, START)), "office", "cohort_name", "coach")
    assert set(dash) == {("BTO", "A", "c1"), ("FEMP", "C", "c3"), ("ITO", "D", None), ("XYZ", "F", "c5")}
    bto = dash[("BTO", "A", "c1")]
    assert bto["duration_ms"] == int((ts("2024-03-01") - ts("2023-01-05")).total_seconds() * 1000)
    assert (bto["start_text"], bto["end_text"]) == ("2023-01-05", "2024-03-01")


def test_report_timeline_order_puts_missing_starts_last(spark, ten):
    rows = report.timeline(report.clean_sites(ten, START)).collect()
    offices = [r.office for r in rows]
    assert offices == sorted(offices)


def test_site_map_report(ten, styles):
    got = rows_by(report.site_map(report.clean_sites(ten, START), styles),
                  "office", "city", "state", "country", "latitude", "longitude")
    assert got[("BTO", "Austin", "TX", "USA", 30.25, -97.75)]["site_count"] == 2
    assert got[("BTO", "Unknown City", "Unknown State", "USA", 41.5, -87.5)]["site_count"] == 1
    assert got[("FEMP", "Quito", "PI", "ECU", 0.0, -78.5)]["site_count"] == 1
    salem = got[("XYZ", "Salem", "OR", "USA", 45.0, -123.0)]
    assert (salem["color"], salem["layer"], salem["radius"]) == ("gray", "BTO", 6)
    assert len(got) == 5  # row 3 has no country, row 7 no usable latitude


def test_site_map_dashboard_and_export(ten, styles):
    sel = dashboard.select_sites(ten, START)
    dash = rows_by(dashboard.site_map(sel, styles), "office", "city", "state", "country",
                   "latitude", "longitude")
    assert dash[("BTO", "Austin", "TX", "USA", 30.25, -97.75)]["site_count"] == 2
    assert dash[("BTO", "Austin", "TX", None, 30.25, -97.75)]["site_count"] == 1
    assert dash[("BTO", None, None, "USA", 41.5, -87.5)]["site_count"] == 1
    assert not [k for k in dash if k[0] == "FEMP"]  # zero latitude is not plottable
    assert dash[("XYZ", "Salem", "OR", "USA", 45.0, -123.0)]["color"] == "gray"
    assert len(dash) == 5

    exp = rows_by(dashboard.site_map_export(sel, styles), "office", "city", "state",
                  "latitude", "longitude")
    austin = exp[("BTO", "Austin", "TX", 30.25, -97.75)]
    assert (austin["site_count"], austin["size"], austin["label"]) == (3, 14, "Austin, TX (3)")
    assert exp[("BTO", None, None, 41.5, -87.5)]["label"] == "null, null (1)"
    assert len(exp) == 4


def test_office_selection_narrows_map_only(ten, styles):
    sel = dashboard.select_sites(ten, START)
    only_bto = dashboard.site_map(sel, styles, ["BTO", "BTO", "NOPE"]).collect()
    assert {r.office for r in only_bto} == {"BTO"}
    assert dashboard.site_map(sel, styles, []).count() == 0
    assert dashboard.site_map_export(sel, styles, []).count() == 0


def test_record_counts(ten):
    got = {r.site_type: (r.rows_loaded, r.rows_kept)
           for r in dashboard.record_counts(dashboard.dashboard_sites(ten), START).collect()}
    assert got == {"all": (10, 8), "yes": (10, 3), "no": (10, 3)}


def test_repeated_deliveries_count_once(ten, styles):
    twice = ten.unionByName(ten.where(F.col("row_id").isin(1, 2, 6)))
    a = report.office_summary(report.clean_sites(twice, START)).collect()
    b = report.office_summary(report.clean_sites(ten, START)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    c = dashboard.completed_cohorts(dashboard.select_sites(twice, START)).collect()
    e = dashboard.completed_cohorts(dashboard.select_sites(ten, START)).collect()
    assert sorted(map(tuple, c)) == sorted(map(tuple, e))
    assert report.prepare_sites(twice, START).count() == 8


def test_exact_text_of_numbers_dates_and_csv(spark, tmp_path):
    from cohortscope.functions.dates import sheet_date
    from cohortscope.functions.numbers import parse_number
    from cohortscope.sources.sinks import write_csv

    cells = spark.createDataFrame([("30.25\n",), ("30.25",), ("1/1/0000",), ("1/2/2024\n",), ("1/2/2024",)], "c string")
    got = [tuple(r) for r in cells.select(parse_number("c"), sheet_date("c").cast("string")).collect()]
    assert got == [(None, None), (30.25, None), (None, None), (None, None), (None, "2024-01-02 00:00:00")]
    texts = [('say "hi", please',), ("back\\slash",), ('"',), (" a,b ",)]
    write_csv(spark.createDataFrame(texts, "t string"), str(tmp_path / "csv"))
    back = spark.read.option("header", True).option("escape", '"').csv(str(tmp_path / "csv"))
    assert sorted(map(tuple, back.collect())) == sorted(texts)


def test_display_order_and_bars_by_hand(spark):
    from cohortscope.plans import dashboard, report

    # Made-up cohorts.
    done = spark.createDataFrame([("a", "x", "c", d("2024-01-01")), ("B", "x", "c", d("2024-01-01")),
                                  ("a", "x", "c", d("2024-02-01"))],
                                 "office string, cohort_name string, coach string, actual_end date")
    assert [(r.office, r.actual_end.month) for r in report.order_completed_latest_first(done).collect()] == [
        ("a", 2), ("B", 1), ("a", 1)]
    spans = spark.createDataFrame([("A", "n", None, "s", "e"), (None, "m", "k", "s", "e")],
                                  "office string, cohort_name string, coach string, start_text string, end_text string")
    styles = spark.createDataFrame([("A", "#123456")], "office string, color string")
    got = {r.cohort_name: (r.color, r.description) for r in dashboard.timeline_bars(spans, styles).collect()}
    assert got == {"n": ("#123456", "n\nOffice: A\nCoach: null\nStart: s\nEnd: e"),
                   "m": (None, "m\nOffice: null\nCoach: k\nStart: s\nEnd: e")}


def test_missing_starts_come_last_within_an_office(spark):
    from cohortscope.plans import report

    sites = spark.createDataFrame([("A", "late", "c", d("2024-03-01"), d("2024-04-01")), ("A", "none", "c", None, d("2024-04-01")),
                                   ("A", "early", "c", d("2024-01-01"), d("2024-04-01"))],
                                  "office string, cohort_name string, coach string, start_date date, planned_end date")
    assert [r.cohort_name for r in report.timeline(sites).collect()] == ["early", "late", "none"]


def test_load_counts_rows_read_and_sites_kept(ten):
    load = load_sites(ten.union(ten.where("row_id <= 3")))
    assert len(load.sites.collect()) == 10
    assert load.counts() == {"rows_read": 13, "sites_kept": 10}


def test_offices_present_by_hand(spark, ten):
    nameless = ten.where("row_id = 1").withColumns({"row_id": F.lit(11).cast("long"), "office": F.lit(None).cast("string")})
    sites = dashboard.dashboard_sites(ten.union(nameless).union(ten.where("row_id = 6")))
    assert {tuple(r) for r in dashboard.office_domain(sites).collect()} == {
        ("BTO", 5), ("FEMP", 1), ("ITO", 2), ("SCEP", 1), ("XYZ", 1)}


def test_report_tables_come_in_order_of_their_keys(ten, styles):
    """Rows arrive backwards and spread over partitions, so that a lost order shows."""
    sites = report.clean_sites(ten.orderBy(F.desc("row_id")).repartition(5), START)
    places = [(r.office, r.city, r.latitude) for r in report.site_map(sites, styles).collect()]
    assert places == [("BTO", "Austin", 30.25), ("BTO", "Unknown City", 41.5), ("FEMP", "Quito", 0.0),
                      ("SCEP", "Reno", 39.5), ("XYZ", "Salem", 45.0)]
    cohorts = [(r.office, r.cohort_name) for r in report.completed_cohorts(sites).collect()]
    assert cohorts == [("BTO", "A"), ("FEMP", "C")]
