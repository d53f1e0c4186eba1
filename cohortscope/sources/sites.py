"""The site table: loading landed roster rows into typed columns.

``site_rows`` holds one row per sheet row as landed. Re-delivered workbooks
repeat rows exactly (same ``row_id``), so every count is taken over distinct
``row_id``. Typing is pure column expressions, so Catalyst prunes unused
columns at the Parquet scan and the whole projection stays in codegen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import sheet_date
from ..functions.numbers import nan_to_null, parse_number
from ..functions.text import is_missing, missing_to_null
from ..schema import (
    DATE_COLUMNS, NUMBER_TEXT_COLUMNS, RAW_SITE_COLUMNS, SITE_COLUMNS, SITE_HEADERS,
    TEXT_COLUMNS, UNKNOWN_CITY, UNKNOWN_STATE,
)

SITE_ROWS = "site_rows"

# Landed roster rows: sheet cells as text, plus where and when each row landed.
LANDED_SITE_ROWS_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("sheet_row", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    *[T.StructField(c, T.DoubleType() if c == "participants" else T.StringType())
      for c in RAW_SITE_COLUMNS],
])


def table_path(data_dir: str, name: str) -> str:
    """Path of one landed table under a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_site_rows(spark: SparkSession, path: str) -> DataFrame:
    """The landed site rows, as stored (text cells, repeats included)."""
    return spark.read.parquet(path)


def read_roster(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A roster in Parquet, CSV (with a header row) or JSON lines, columns named by header.

    Columns may carry the roster's header text (``Cohort Name``, ``Planned End
    Date``, ...) or the library's names; CSV and JSON cells are read as text and
    typed later by name, never by position. A ``row_id`` column is required: it
    is the site's identity and its place in sheet order.
    """
    if fmt == "csv":
        df = (spark.read.option("header", True).option("inferSchema", False)
              .option("multiLine", True).option("escape", '"').csv(path))
    elif fmt == "json":
        df = spark.read.option("primitivesAsString", True).json(path)
    else:
        df = spark.read.format(fmt).load(path)
    df = df.withColumnsRenamed({h: c for h, c in SITE_HEADERS.items() if h in df.columns})
    if "row_id" not in df.columns:
        raise ValueError(f"{path}: a roster needs a row_id column")
    return df.withColumn("row_id", F.col("row_id").cast("long"))


def _date_col(raw: DataFrame, name: str) -> Column:
    if name not in raw.columns:
        return F.lit(None).cast("timestamp_ntz")
    dtype = raw.schema[name].dataType
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.col(name).cast("timestamp_ntz")
    return sheet_date(F.col(name).cast("string"))


def _number_col(raw: DataFrame, name: str) -> Column:
    if name not in raw.columns:
        return F.lit(None).cast("double")
    if isinstance(raw.schema[name].dataType, T.NumericType):
        return nan_to_null(F.col(name).cast("double"))
    return parse_number(F.col(name).cast("string"))


def _text_col(raw: DataFrame, name: str) -> Column:
    if name not in raw.columns:
        return F.lit(None).cast("string")
    return missing_to_null(F.col(name).cast("string"))


def typed_site_columns(raw: DataFrame, *, fill_places: bool = False,
                       recognition: str = "entry") -> list[Column]:
    """Typed site columns over a landed roster frame.

    ``fill_places`` puts placeholders in missing city and state (static report).
    ``recognition`` picks what ``has_recognition_entry`` means: ``"entry"`` -
    the raw cell is not missing, even if it is not a date (static report);
    ``"date"`` - the cell is a sheet date (dashboard). Absent columns read as
    NULL, so rosters without the optional columns load too.
    """
    if recognition not in ("entry", "date"):
        raise ValueError(f"recognition must be 'entry' or 'date', not {recognition!r}")
    cols: dict[str, Column] = {"row_id": F.col("row_id").cast("long")}
    for name in TEXT_COLUMNS:
        cols[name] = _text_col(raw, name)
    for name in DATE_COLUMNS:
        cols[name] = _date_col(raw, name)
    for name in NUMBER_TEXT_COLUMNS:
        cols[name] = _number_col(raw, name)
    cols["participants"] = _number_col(raw, "participants")
    if recognition == "entry":
        if "recognition_date" in raw.columns:
            cols["has_recognition_entry"] = ~is_missing(F.col("recognition_date").cast("string"))
        else:
            cols["has_recognition_entry"] = F.lit(False)
    else:
        cols["has_recognition_entry"] = cols["recognition_date"].isNotNull()
    if fill_places:
        cols["city"] = F.coalesce(cols["city"], F.lit(UNKNOWN_CITY))
        cols["state"] = F.coalesce(cols["state"], F.lit(UNKNOWN_STATE))
    return [cols[name].alias(name) for name in SITE_COLUMNS]


def typed_sites(raw: DataFrame, **kwargs) -> DataFrame:
    """``raw`` with typed site columns; repeated deliveries are still present."""
    return raw.select(*typed_site_columns(raw, **kwargs))


def site_cells(raw: DataFrame) -> DataFrame:
    """Every site once with all its cells: sheet dates as dates, missing cells NULL, other text as typed.

    ``typed_sites`` and the site records both read from it. The cells hold far fewer
    bytes than the records' text, so they are what is shuffled and stored. Each row
    is moved to its ``row_id`` first: few rows repeat, so looking for repeats before
    the shuffle would only fill the memory.
    """
    cells = []
    for name in RAW_SITE_COLUMNS:
        typed = _date_col if name in DATE_COLUMNS else _number_col if name == "participants" else _text_col
        cells.append(typed(raw, name).alias(name))
    return raw.select(F.col("row_id").cast("long").alias("row_id"), *cells).repartition("row_id").distinct()


@dataclass
class SiteLoad:
    """Sites loaded from the landed table, with row counts observed on the way.

    The counts fill in when an action runs over ``sites``; no extra pass.
    """

    sites: DataFrame
    rows_read: Observation
    sites_kept: Observation

    def counts(self) -> dict[str, int]:
        """Rows read and sites kept (call after an action over ``sites``)."""
        return {"rows_read": self.rows_read.get["rows_read"],
                "sites_kept": self.sites_kept.get["sites_kept"]}


def load_sites(raw: DataFrame) -> SiteLoad:
    """Every site once, typed; city and state stay NULL when missing.

    Nothing is filtered here, so repeats are removed on the landed cells
    themselves (they are exact copies) and typing runs after the shuffle,
    spread over its partitions.
    """
    read_obs, kept_obs = Observation("rows_read"), Observation("sites_kept")
    observed = raw.observe(read_obs, F.count(F.lit(1)).alias("rows_read"))
    cells = ["row_id", *[c for c in RAW_SITE_COLUMNS if c in raw.columns and c != "notes"]]
    sites = typed_sites(observed.select(*cells).distinct())
    sites = sites.observe(kept_obs, F.count(F.lit(1)).alias("sites_kept"))
    return SiteLoad(sites, read_obs, kept_obs)
