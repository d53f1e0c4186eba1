"""Static-report tables straight from landed workbook cells.

Workbook rows are already one row per (file_name, sheet_row), so the report
aggregates skip de-duplication and use that pair as the site key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.filters import active_since
from ..schema import UNKNOWN_CITY, UNKNOWN_STATE
from . import report

WORKBOOK_KEY = ("file_name", "sheet_row")


def clean_workbook_sites(ingested: DataFrame, start) -> DataFrame:
    """Workbook sites active since ``start``, places filled as the report does."""
    filled = ingested.withColumns({
        "city": F.coalesce(F.col("city"), F.lit(UNKNOWN_CITY)),
        "state": F.coalesce(F.col("state"), F.lit(UNKNOWN_STATE)),
    })
    return active_since(filled, start)


def office_summary(ingested: DataFrame, start) -> DataFrame:
    """Static-report office summary of workbook sites."""
    return report.office_summary(clean_workbook_sites(ingested, start),
                                 key=WORKBOOK_KEY, unique=True)


def timeline(ingested: DataFrame, start) -> DataFrame:
    """Static-report cohort spans of workbook sites."""
    return report.timeline(clean_workbook_sites(ingested, start))


def site_map(ingested: DataFrame, styles: DataFrame, start) -> DataFrame:
    """Static-report map counts of workbook sites."""
    return report.site_map(clean_workbook_sites(ingested, start), styles,
                           key=WORKBOOK_KEY, unique=True)


def completed_cohorts(ingested: DataFrame, start) -> DataFrame:
    """Static-report finished cohorts of workbook sites."""
    return report.completed_cohorts(clean_workbook_sites(ingested, start), key=WORKBOOK_KEY, unique=True)
