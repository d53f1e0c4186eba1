from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import types as T


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]")
               .appName("cohortscope-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    sc = session.sparkContext
    if not (sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


RAW_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType(), False),
    T.StructField("office", T.StringType()),
    T.StructField("cohort_name", T.StringType()),
    T.StructField("coach", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("planned_end", T.DateType()),
    T.StructField("actual_end", T.DateType()),
    T.StructField("recognition_date", T.DateType()),
    T.StructField("implementation", T.StringType()),
    T.StructField("participants", T.DoubleType()),
    T.StructField("completed", T.StringType()),
    T.StructField("likelihood", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
])


def d(text: str | None):
    return dt.date.fromisoformat(text) if text else None


# Ten made-up roster rows covering the boundary cases of the period filter,
# NULL keys, zero and junk coordinates, an unknown office and a non-track value.
TEN_ROWS = [
    (1, "BTO", "A", "c1", d("2023-01-10"), d("2024-01-01"), d("2024-02-01"), d("2024-03-01"), "Yes", 3.0, "Yes", "Low", "Austin", "TX", "USA", "30.25", "-97.75"),
    (2, "BTO", "A", "c1", d("2023-01-05"), d("2024-03-01"), d("2024-02-01"), None, "Yes", 2.0, "Yes", "High", "Austin", "TX", "USA", "30.25", "-97.75"),
    (3, "BTO", "A", "c1", d("2023-02-01"), d("2024-02-01"), d("2024-02-01"), None, "No", None, "No", "High", "Austin", "TX", None, "30.25", "-97.75"),
    (4, "BTO", "A", "c1", None, d("2024-02-01"), d("2024-02-01"), None, "Dropout", 1.0, None, None, None, None, "USA", "41.5", "-87.5"),
    (5, "BTO", "B", "c2", d("2022-01-01"), d("2023-12-31"), d("2023-12-31"), d("2024-01-15"), "Yes", 9.0, "Yes", "High", "Boston", "MA", "USA", "42.25", "-71.0"),
    (6, "FEMP", "C", "c3", d("2023-06-01"), d("2024-06-01"), d("2024-06-15"), d("2024-07-01"), "No", 4.0, "Yes", None, "Quito", "PI", "ECU", "0", "-78.5"),
    (7, "ITO", "D", None, d("2023-07-01"), d("2024-07-01"), d("2024-07-01"), None, "No", 5.0, "No", "Low", "Denver", "CO", "USA", "tbd", "-105.0"),
    (8, "SCEP", "E", "c4", None, d("2024-09-01"), None, d("2024-10-01"), "Pending", 7.0, None, None, "Reno", "NV", "USA", "39.5", "-119.75"),
    (9, "XYZ", "F", "c5", d("2030-01-01"), d("2031-01-01"), None, None, "Yes", 1.0, None, None, "Salem", "OR", "USA", "45.0", "-123.0"),
    (10, "ITO", "G", "c6", d("2023-01-01"), None, None, None, "Yes", 8.0, None, None, "Tulsa", "OK", "USA", "36.0", "-96.0"),
]


@pytest.fixture(scope="session")
def ten(spark):
    return spark.createDataFrame(TEN_ROWS, RAW_SCHEMA)


@pytest.fixture(scope="session")
def styles(spark):
    # Made-up display styles for four of the offices.
    return spark.createDataFrame(
        [("BTO", "#111111", "BTO", "B office"), ("FEMP", "#222222", "FEMP", "F office"),
         ("ITO", "#333333", "ITO", "I office"), ("SCEP", "#444444", "SCEP", "S office")],
        "office string, color string, map_layer string, display_name string")


def rows_by(df, *keys):
    """Rows of ``df`` as dicts keyed by the tuple of ``keys``."""
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}
