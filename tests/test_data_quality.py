"""Cells that cannot be read and names typed in two ways, over made-up sites."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from compare import duckdb_rows

from cohortscope import jobs
from cohortscope.plans.data_quality import name_variants, unreadable_site_cells
from cohortscope.plans.sql_equivalents import LOADED_SITES
from cohortscope.schema import DATE_COLUMNS


def test_unreadable_cells(spark):
    columns = ("row_id", "source_file", "sheet_row", *DATE_COLUMNS, "latitude", "longitude", "implementation")
    good = (1, "a.xlsx", 2, "1/2/2024", "01/02/2024", None, "", "N/A", "12/31/2024", "0", "-97.25", "Yes")
    bad = (2, "a.xlsx", 3, "2/30/2024", "2024-01-02", "1/2/24", "pending", " ", "1/2/2024 ", "1,5", "tbd", "yes")
    raw = spark.createDataFrame([good, bad, bad], ", ".join(
        f"{c} {'long' if c == 'row_id' else 'int' if c == 'sheet_row' else 'string'}" for c in columns))
    got = [tuple(r) for r in unreadable_site_cells(raw).collect()]
    assert sorted(got) == sorted((2, "a.xlsx", 3, c, text) for c, text in zip(columns[3:], bad[3:], strict=True))


def fold(name):
    return re.sub(r"[ \t\r\n]+", " ", name.lower().strip(" \t\r\n"))


def one_edit(a, b):
    """Whether one added, dropped, replaced or swapped character turns one text into the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) < len(b):
        return any(a == b[:i] + b[i + 1:] for i in range(len(b)))
    differ = [i for i in range(len(a)) if a[i] != b[i]]
    return len(differ) == 1 or (len(differ) == 2 and differ[1] == differ[0] + 1
                                and a[differ[0]:differ[1] + 1] == b[differ[0]:differ[1] + 1][::-1])


def every_pair(counts):
    """Name variants by comparing all pairs of names."""
    found = set()
    names = sorted(counts)
    for i, (column, a) in enumerate(names):
        for other, b in names[i + 1:]:
            x, y = fold(a), fold(b)
            alike = min(len(x), len(y)) >= 8 and re.sub("[^0-9]", "", x) == re.sub("[^0-9]", "", y) and one_edit(x, y)
            if column == other and (x == y or alike):
                more, less = sorted((a, b), key=lambda n: (-counts[column, n], n))
                found.add((column, more, less, counts[column, more], counts[column, less]))
    return found


def test_name_variants_by_hand(spark):
    names = ["BTO", " bto", "ITO", "Fall Group 2023", "Fall Group 2024", "Fall Gruop 2023", "Fall  group 2023", "Fall Group 20233",
             "Winter Group", "Wintre Group", "Winterr Group", "Vinter Group", "Winter Group!?", "aaaaaaaa", "aaaaaaaaa", "",
             "Müller-Süd", "Muller-Süd", "xab-long-name", "xcb-long-name", "xbc-long-name"]
    rows = [(i, name, "A Coach") for i, name in enumerate(names + names[3:6] + ["Vinter Group"])]
    sites = spark.createDataFrame(rows, "row_id long, office string, coach string").selectExpr(
        "row_id", "nullif(office, '') AS office", "CAST(NULL AS string) AS cohort_name", "coach")
    counts = Counter(("office", name) for _, name, _ in rows if name)
    got = [tuple(r) for r in name_variants(sites.union(sites)).collect()]
    assert len(got) == len(set(got))
    assert set(got) == every_pair(counts)
    assert ("office", " bto", "BTO", 1, 1) in got and ("office", "Vinter Group", "Winter Group", 2, 1) in got


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_name_variants_of_all_sites(spark, data_root, folder):
    _, rows = duckdb_rows(f"{data_root}/{folder}", f"SELECT office, cohort_name, coach FROM ({LOADED_SITES})")
    counts = Counter((c, v) for row in rows for c, v in zip(("office", "cohort_name", "coach"), row, strict=True) if v is not None)
    few = {k: n for k, n in counts.items() if k[0] == "office" or folder == "sf0.001"}
    got = {tuple(r) for r in jobs.name_variants(spark, f"{data_root}/{folder}").collect()}
    assert {g for g in got if g[0] == "office" or folder == "sf0.001"} == every_pair(few)
