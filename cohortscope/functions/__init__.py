"""Column expressions built only from ``pyspark.sql.functions`` (JVM-side, codegen)."""

from .dates import (
    closed_quarter_end, closed_quarter_start, day_literal, day_text, iso_datetime_text,
    iso_day, long_date, period_key, sheet_date, short_date, span_ms,
)
from .labels import (
    cohort_label, dashboard_point_label, export_marker_size, export_point_label,
    marker_radius, report_point_label,
)
from .numbers import finite_or_null, nan_to_null, parse_number, truncate_to_long
from .text import is_missing, missing_to_null

__all__ = [
    "closed_quarter_end", "closed_quarter_start", "cohort_label", "dashboard_point_label",
    "day_literal", "day_text", "export_marker_size", "export_point_label",
    "finite_or_null", "is_missing", "iso_datetime_text", "iso_day", "long_date",
    "marker_radius", "missing_to_null", "nan_to_null", "parse_number", "period_key",
    "report_point_label", "sheet_date", "short_date", "span_ms",
    "truncate_to_long",
]
