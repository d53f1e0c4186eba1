"""Display text for map points and timeline bars.

Plain text only; NULL parts print as ``null``. Coordinates use a fixed
six-decimal format so small values never print in exponent form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import _col


def cohort_label(office: Column | str, cohort_name: Column | str) -> Column:
    """``office: cohort``; two coaches of one cohort share a label."""
    return F.format_string("%s: %s", _col(office), _col(cohort_name))


def report_point_label() -> Column:
    """Static-report map point: office, place, site count and coordinates."""
    return F.format_string(
        "%s - %s, %s, %s: %d site(s) at (%.6f, %.6f)",
        F.col("office"), F.col("city"), F.col("state"), F.col("country"),
        F.col("site_count"), F.col("latitude"), F.col("longitude"),
    )


def dashboard_point_label() -> Column:
    """Dashboard map point: office, place and site count."""
    return F.format_string(
        "%s - %s, %s, %s: %d site(s)",
        F.col("office"), F.col("city"), F.col("state"), F.col("country"),
        F.col("site_count"),
    )


def export_point_label() -> Column:
    """Map export point: ``city, state (count)``."""
    return F.format_string("%s, %s (%d)", F.col("city"), F.col("state"), F.col("site_count"))


def span_description() -> Column:
    """Timeline bar: cohort, office, coach, start and end, a line each."""
    return F.format_string("%s\nOffice: %s\nCoach: %s\nStart: %s\nEnd: %s", F.col("cohort_name"),
                           F.col("office"), F.col("coach"), F.col("start_text"), F.col("end_text"))


def marker_radius(site_count: Column | str) -> Column:
    """Map marker radius: 5 plus the site count."""
    return F.lit(5) + _col(site_count)


def export_marker_size(site_count: Column | str) -> Column:
    """Exported marker size: 8 plus twice the site count."""
    return F.lit(8) + F.lit(2) * _col(site_count)
