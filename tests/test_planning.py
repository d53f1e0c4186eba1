"""Planning tables over made-up sites, by hand and against SQL."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from compare import duckdb_rows
from conftest import d

from cohortscope import jobs
from cohortscope.plans import planning
from cohortscope.plans.sql_equivalents import SITE_MAP_TILES

SITES = "row_id long, office string, cohort_name string, coach string, start_date date, planned_end date, recognition_date date"


def day(text):
    return dt.datetime.fromisoformat(text)


def test_cohorts_and_coaches_running(spark):
    sites = spark.createDataFrame([
        (1, "A", "one", "Kim", d("2024-01-01"), d("2024-01-10"), None),
        (2, "A", "one", "Kim", d("2024-01-03"), d("2024-01-08"), None),  # same cohort, inside
        (3, "A", "two", "Kim", d("2024-01-05"), d("2024-01-12"), None),
        (4, "A", "three", None, d("2024-01-11"), d("2024-01-12"), None),  # takes over from cohort one
        (5, "A", "four", "Lee", d("2024-01-20"), d("2024-01-20"), None),
        (6, "A", "five", "Lee", d("2024-02-02"), d("2024-02-01"), None),  # ends before it starts
        (7, None, "six", "Lee", d("2024-01-01"), d("2024-01-01"), None),
        (8, "B", "seven", "Lee", d("2024-01-01"), None, None),
    ], SITES)
    rows = sorted(planning.cohorts_running(sites).collect(), key=lambda r: (r[0] or "", r[1]))
    assert [tuple(r) for r in rows] == [
        (None, day("2024-01-01"), day("2024-01-01"), 1, 1),
        ("A", day("2024-01-01"), day("2024-01-04"), 1, 1),
        ("A", day("2024-01-05"), day("2024-01-12"), 2, 1),
        ("A", day("2024-01-13"), day("2024-01-19"), 0, 0),
        ("A", day("2024-01-20"), day("2024-01-20"), 1, 1),
    ]


def test_recognition_progress_lists_empty_quarters(spark):
    sites = spark.createDataFrame([
        (1, "A", None, None, d("2024-01-01"), None, d("2024-02-01")),
        (1, "A", None, None, d("2024-01-01"), None, d("2024-02-01")),  # delivered again
        (2, "A", None, None, d("2024-03-11"), None, d("2024-03-01")),
        (3, "A", None, None, None, None, d("2024-10-01")),
        (4, "B", None, None, d("2024-12-01"), None, d("2024-12-31")),
        (5, None, None, None, None, None, d("2025-12-31")),
    ], SITES)
    rows = sorted(tuple(r) for r in planning.recognition_progress(sites).collect())
    assert rows == [
        ("A", day("2024-01-01"), 2, 2, 10.5), ("A", day("2024-04-01"), 0, 2, None), ("A", day("2024-07-01"), 0, 2, None),
        ("A", day("2024-10-01"), 1, 3, None), ("B", day("2024-10-01"), 1, 1, 30.0)]


@pytest.fixture(scope="module")
def tiles(spark, small_dir):
    return [r.asDict() for r in jobs.site_map_tiles(spark, small_dir).collect()]


def test_tiles_match_sql(small_dir, tiles):
    columns, rows = duckdb_rows(small_dir, SITE_MAP_TILES)
    keys = ("zoom", "tile_x", "tile_y", "office")
    expected = {tuple(r[k] for k in keys): r for r in (dict(zip(columns, row, strict=True)) for row in rows)}
    assert len(tiles) == len(expected)
    for tile in tiles:
        same = expected[tuple(tile[k] for k in keys)]
        assert (tile["site_count"], tile["color"]) == (same["site_count"], same["color"])
        assert (tile["latitude"], tile["longitude"]) == pytest.approx((same["latitude"], same["longitude"]), abs=1e-9)


def test_each_tile_holds_four_deeper_ones(spark, small_dir, tiles):
    counts, deeper = Counter(), Counter()
    for t in tiles:
        counts[t["zoom"], t["tile_x"], t["tile_y"], t["office"]] += t["site_count"]
        if t["zoom"]:
            deeper[t["zoom"] - 1, t["tile_x"] // 2, t["tile_y"] // 2, t["office"]] += t["site_count"]
    assert deeper == Counter({k: n for k, n in counts.items() if k[0] < 19})
    total = jobs.site_map_dashboard(spark, small_dir).agg({"site_count": "sum"}).first()[0]
    assert sum(n for k, n in counts.items() if k[0] == 0) == total


def test_tiles_at_the_edges_of_the_map(spark):
    points = spark.createDataFrame([("A", "gray", 1, 90.0, 180.0), ("A", "gray", 3, -90.0, -500.0)],
                                   "office string, color string, site_count long, latitude double, longitude double")
    deepest = {(r["tile_x"], r["tile_y"]): r["site_count"] for r in planning.site_map_tiles(points).where("zoom = 19").collect()}
    assert deepest == {(2**19 - 1, 0): 1, (0, 2**19 - 1): 3}
    world = planning.site_map_tiles(points).where("zoom = 0").first()
    assert (world["latitude"], world["longitude"]) == pytest.approx((-planning.MAP_EDGE / 2, -90.0))
