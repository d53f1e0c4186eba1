"""The report over landing workbook refreshes equals the batch report, whatever the order of arrival."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortscope.plans import workbook
from cohortscope.sources.workbooks import ingest_workbook_cells, read_sheet_cells
from cohortscope.streaming import workbook_stream
from cohortscope.streaming.workbook_stream import WorkbookStream, report_tables, workbook_refresh_stream

START = "2024-01-01"


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def cells(spark, data_root):
    return read_sheet_cells(spark, f"{data_root}/sf0.01/sheet_cells.parquet").cache()


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="run-")


def land(cells, folder, name, condition):
    cells.where(condition).coalesce(1).write.parquet(f"{folder}/landing/{name}")


def expected(cells, styles):
    sites = ingest_workbook_cells(cells)
    return {"office_summary": workbook.office_summary(sites, START), "site_map": workbook.site_map(sites, styles, START),
            "cohort_spans": workbook.timeline(sites, START), "completed_cohorts": workbook.completed_cohorts(sites, START)}


@pytest.mark.parametrize("snapshot_every", [1, 20])
def test_pieces_in_any_order(spark, cells, styles, folder, monkeypatch, snapshot_every):
    """The later fetch lands in two pieces with a stop between, then the older one, then cells again."""
    monkeypatch.setattr(workbook_stream, "SNAPSHOT_EVERY", snapshot_every)
    later = F.col("fetch_id").isin(1, 3)
    pieces = [later & (F.col("col") % 2 == 0), later & (F.col("col") % 2 == 1), ~later, later & (F.col("sheet_row") < 20)]
    for n, piece in enumerate(pieces):
        land(cells, folder, n, piece)
        WorkbookStream(spark, f"{folder}/landing", f"{folder}/state").run_available()
        if n == 0:
            seen = report_tables(WorkbookStream(spark, f"{folder}/landing", f"{folder}/state"), styles, START)
            assert rows(seen["office_summary"]) == rows(expected(cells.where(piece), styles)["office_summary"])
    stream = WorkbookStream(spark, f"{folder}/landing", f"{folder}/state")
    assert stream.last_batch() == 3
    assert (stream._snapshot() is not None) == (snapshot_every == 1)
    want = expected(cells, styles)
    for name, table in report_tables(stream, styles, START).items():
        assert rows(table) == rows(want[name]), name


def test_a_refresh_takes_out_what_it_replaces(spark, folder, styles):
    """Made-up sheets: the second fetch drops a cohort's earliest start, the third drops all sites."""
    head = ["Office", "Cohort Name", "Coach", "Start", "Planned End Date", "Implementation"]
    sheets = [[head, ["BTO", "A", "Kim", "1/1/2023", "3/1/2024", "Yes"], ["BTO", "A", "Kim", "2/1/2023", "2/1/2024", "Yes"]],
              [head, ["BTO", "A", "Kim", "2/1/2023", "2/1/2024", "Yes"]], [head]]
    found = []
    for n, sheet in enumerate(sheets):
        landed = [(n, "a", r, c, "s", v) for r, line in enumerate(sheet, 1) for c, v in enumerate(line, 1)]
        landed = spark.createDataFrame(landed, "fetch_id long, file_name string, sheet_row int, col int, cell_type string, text_value string")
        full = landed.selectExpr("fetch_id", "file_name", f"TIMESTAMP_NTZ '2024-01-0{n + 1}' AS fetched_at", "sheet_row", "col",
                                 "cell_type", "text_value", "CAST(NULL AS double) AS number_value", "CAST(NULL AS timestamp_ntz) AS date_value")
        land(full, folder, n, F.lit(True))
        summary = workbook_refresh_stream(spark, f"{folder}/landing", styles, start=START, base_dir=f"{folder}/state")
        spans = spark.read.parquet(f"{folder}/state/tables/{START}/upto={n}/cohort_spans")
        found.append((summary.where("is_total").first()["implementation_sites"], [tuple(r) for r in spans.select("start_text", "end_text").collect()]))
    assert found == [(2, [("2023-01-01", "2024-03-01")]), (1, [("2023-02-01", "2024-02-01")]), (0, [])]


def test_nothing_landed(spark, folder, styles):
    stream = WorkbookStream(spark, tempfile.mkdtemp(prefix="run-"), f"{folder}/state")
    stream.run_available()
    assert [r["office"] for r in report_tables(stream, styles, START)["office_summary"].collect()] == ["Total"]
