"""Changes between fetches of a made-up workbook, and reports restated by them."""

from __future__ import annotations

import datetime as dt

from cohortscope.plans.workbook_history import report_restatements, workbook_changes

CELLS = ("fetch_id long, file_name string, fetched_at timestamp_ntz, sheet_row int, col int, cell_type string, "
         "text_value string, number_value double, date_value timestamp_ntz")
NAN = float("nan")


def cells(spark, fetches):
    """Cells of sheets given as ``(fetch_id, file, day of January, rows)``; None leaves a cell out."""
    rows = []
    for fetch, file, day, sheet in fetches:
        at = dt.datetime(2024, 1, day)
        for r, line in enumerate(sheet, 1):
            for c, value in enumerate(line, 1):
                if isinstance(value, str):
                    rows.append((fetch, file, at, r, c, "s", value, None, None))
                elif isinstance(value, float):
                    rows.append((fetch, file, at, r, c, "n", None, value, None))
                elif value is not None:
                    rows.append((fetch, file, at, r, c, "d", None, None, value))
    return spark.createDataFrame(rows, CELLS).repartition(3)


def test_changes_follow_headers_not_columns(spark):
    day = dt.datetime(2024, 5, 1)
    got = workbook_changes(cells(spark, [
        (7, "a", 1, [["Office", "City"], ["old", "old"]]),  # not one of the two latest
        (5, "a", 2, [["Office", "City", "Size", "City", None], ["BTO", "Reno", NAN, "ignored", "no header"], ["ITO", "1", 1.0, None, None]]),
        (6, "a", 2, [["City", "Size", "Office", "State"], ["Reno", NAN, "BTO", "NV"], [1.0, 2.0, None, day], ["N/A"]]),
        (8, "b", 3, [["Office"], ["only fetch"]]),
    ])).collect()
    assert sorted(tuple(r)[:4] for r in got) == [
        ("a", 2, "State", "added"), ("a", 3, "City", "changed"), ("a", 3, "Office", "removed"), ("a", 3, "Size", "changed"),
        ("a", 3, "State", "added"), ("a", 4, "City", "added")]
    values = {(r["sheet_row"], r["header"]): tuple(r)[4:] for r in got}
    assert values[3, "City"] == ("s", "1", None, None, "n", None, 1.0, None)
    assert values[3, "State"] == (None, None, None, None, "d", None, None, day)
    assert values[3, "Office"] == ("s", "ITO", None, None, None, None, None, None)


def test_restated_reports(spark):
    head = ["Office", "Planned End Date", "Implementation", "Participants", "Date of Recognition"]
    sheets = cells(spark, [
        (1, "a", 5, [head, ["BTO", "3/1/2024", "Yes", 2.0, "pending"], ["BTO", "1/1/2020", "Yes", 9.0]]),
        (2, "a", 15, [head, ["BTO", "3/1/2024", "Yes", 2.0], ["ITO", "3/1/2024", "No", 1.0]]),
        (3, "b", 25, [head, ["BTO", "3/1/2024", "Dropout", 4.5]]),
    ])
    runs = spark.createDataFrame(
        [(day, dt.datetime(2024, 1, day), dt.datetime(2024, 1, 1), "2024-01-01", "2024-03-31", "no", []) for day in (1, 5, 20, 30)]
        + [(99, dt.datetime(2024, 1, 6), dt.datetime(2024, 1, 1), "soon", "2024-03-31", "all", None)],
        "run_id long, requested_at timestamp_ntz, as_of timestamp_ntz, start_text string, end_text string, site_type string, offices array<string>")
    table = report_restatements(sheets, runs)
    figures = ("implementation_sites", "training_sites", "dropout_sites", "total_participants", "recognized_sites", "recognized_pct")
    got = {(r["run_id"], r["office"]): (tuple(r[f"{f}_then"] for f in figures), tuple(r[f"{f}_now"] for f in figures), r["changed"])
           for r in table.collect()}
    nothing = (None,) * 6
    bto, ito, total = (1, 0, 1, 6, 0, "0%"), (0, 1, 0, 1, 0, "nan%"), (1, 1, 1, 7, 0, "0%")
    assert got == {
        (1, "BTO"): (nothing, bto, True), (1, "ITO"): (nothing, ito, True), (1, "Total"): ((0, 0, 0, 0, 0, "nan%"), total, True),
        (5, "BTO"): ((1, 0, 0, 2, 1, "100%"), bto, True), (5, "ITO"): (nothing, ito, True),
        (5, "Total"): ((1, 0, 0, 2, 1, "100%"), total, True),
        (20, "BTO"): ((1, 0, 0, 2, 0, "0%"), bto, True), (20, "ITO"): (ito, ito, False), (20, "Total"): ((1, 1, 0, 3, 0, "0%"), total, True),
        (30, "BTO"): (bto, bto, False), (30, "ITO"): (ito, ito, False), (30, "Total"): (total, total, False)}
