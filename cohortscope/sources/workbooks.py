"""Roster rows straight from landed workbook cells.

``sheet_cells`` holds one row per non-empty cell per fetch of a workbook. Only
the latest fetch of each workbook counts. Row 1 names the columns; columns are
matched by exact header text, so column order may differ between workbooks.

Cells of superseded fetches are dropped first, then the cells of each sheet row are
gathered, and every row gets its workbook's header row, of which there is one for
about as many rows as a sheet has. Typing runs on the gathered rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import sheet_date
from ..functions.numbers import nan_to_null, parse_number
from ..functions.text import is_missing, missing_to_null
from ..schema import DATE_COLUMNS, SITE_HEADERS

SHEET_CELLS = "sheet_cells"
SHEET_CELLS_SCHEMA = ("fetch_id long, file_name string, fetched_at timestamp_ntz, sheet_row int, col int, cell_type string, "
                      "text_value string, number_value double, date_value timestamp_ntz")
NUMBER_COLUMNS = ("participants", "latitude", "longitude")

WORKBOOK_SITE_COLUMNS = (
    "file_name", "sheet_row", "office", "cohort_name", "coach", "start_date",
    "planned_end", "actual_end", "recognition_date", "has_recognition_entry",
    "implementation", "participants", "completed", "likelihood", "city", "state",
    "country", "latitude", "longitude", "last_contact", "anticipated_recognition",
    "notes",
)


def read_sheet_cells(spark: SparkSession, path: str) -> DataFrame:
    """Landed workbook cells, as stored."""
    return spark.read.parquet(path)


def latest_fetches(cells: DataFrame) -> DataFrame:
    """One row per workbook: its latest fetch (ties go to the larger fetch_id)."""
    fetches = cells.select("file_name", "fetch_id", "fetched_at").distinct()
    return fetches.groupBy("file_name").agg(
        F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id"))


def _header_map() -> Column:
    pairs = []
    for header, name in SITE_HEADERS.items():
        pairs += [F.lit(header), F.lit(name)]
    return F.create_map(*pairs)


def _typed_cell(cell: Column, kind: str) -> Column:
    t, text = cell["cell_type"], cell["text_value"]
    if kind == "date":
        return (F.when(t == "d", cell["date_value"].cast("timestamp_ntz"))
                .when(t == "s", sheet_date(text)))
    if kind == "number":
        return (F.when(t == "n", nan_to_null(cell["number_value"]))
                .when(t == "s", parse_number(text)))
    return F.when(t == "s", missing_to_null(text)).when(t == "b", text)


def ingest_workbook_cells(cells: DataFrame) -> DataFrame:
    """One typed site row per (file, sheet row) of each workbook's latest fetch."""
    latest = cells.join(latest_fetches(cells).select("fetch_id"), "fetch_id", "left_semi")
    return fetched_sites(latest).select(*WORKBOOK_SITE_COLUMNS)


def fetched_sites(cells: DataFrame) -> DataFrame:
    """One typed site row per fetch and sheet row, with its ``fetch_id``."""
    cell = F.struct("col", "cell_type", "text_value", "number_value", "date_value")
    rows = (cells.groupBy("fetch_id", "file_name", "sheet_row")
            .agg(F.array_sort(F.collect_list(cell)).alias("cells")))
    heads = F.filter("cells", lambda c: (c["cell_type"] == "s") & c["text_value"].isin(*SITE_HEADERS))
    names = F.map_from_entries(F.transform(heads, lambda c: F.struct(
        c["col"], F.element_at(_header_map(), c["text_value"]))))
    headers = rows.where("sheet_row = 1").select("fetch_id", names.alias("names"))
    body = rows.where("sheet_row > 1").join(headers, "fetch_id", "left")

    def first_filled(name: str) -> Column:
        return F.get(F.filter("cells", lambda c: F.try_element_at("names", c["col"]) == name), 0).alias(name)

    named = body.select("fetch_id", "file_name", F.col("sheet_row").cast("int").alias("sheet_row"),
                        *[first_filled(name) for name in SITE_HEADERS.values()])
    entry = F.col("recognition_date")
    columns = {"has_recognition_entry": entry.isNotNull() & ~F.coalesce(
        (entry["cell_type"] == "s") & is_missing(entry["text_value"]), F.lit(False))}
    for name in SITE_HEADERS.values():
        kind = "date" if name in DATE_COLUMNS else "number" if name in NUMBER_COLUMNS else "text"
        columns[name] = _typed_cell(F.col(name), kind)
    return named.withColumns(columns).select("fetch_id", *WORKBOOK_SITE_COLUMNS)
