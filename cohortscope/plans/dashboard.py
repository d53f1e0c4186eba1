"""The interactive dashboard: tables for a period start, site type and office set.

Rules of this profile: places stay NULL when missing; only a real sheet date
counts as recognition; a NULL grouping key is a group of its own; map points
without usable coordinates (NULL or zero) are dropped; rates round half up
and read ``0%`` without implementation sites; participant totals keep
fractions. The office selection narrows the map and its export only.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import day_literal, day_text, iso_datetime_text, span_ms
from ..functions.labels import (
    cohort_label, dashboard_point_label, export_marker_size, export_point_label, marker_radius,
    span_description,
)
from ..functions.numbers import finite_or_null
from ..functions.rates import dashboard_rate
from ..operators.aggregates import (
    cohort_spans, completed_cohorts as completed_breakdown, distinct_sites, location_counts,
    office_counts, office_measures, order_summary, with_total_row,
)
from ..operators.filters import (
    active_since, active_since_condition, by_offices, by_site_type, plottable,
)
from ..operators.nesting import nest_ordered
from ..schema import (
    COHORT_KEYS, COMPLETED_KEYS, DATE_COLUMNS, EXPORT_PLACE_KEYS, RAW_SITE_COLUMNS,
    REPORT_PLACE_KEYS, SITE_TYPES, TRACK_IMPLEMENTATION, TRACK_TRAINING, UNKNOWN_LIKELIHOOD,
)
from ..sources.sites import site_cells, typed_sites
from ..sources.styles import with_office_style


def dashboard_sites(raw: DataFrame) -> DataFrame:
    """All typed sites under the dashboard rules; repeats still present."""
    return typed_sites(raw, fill_places=False, recognition="date")


def select_sites(raw: DataFrame, start, site_type: str = "all") -> DataFrame:
    """Dashboard sites active since ``start`` of one site type; repeats still present."""
    return by_site_type(active_since(dashboard_sites(raw), start), site_type)


def filter_sites(raw: DataFrame, start, site_type: str = "all") -> DataFrame:
    """One row per site the dashboard shows for a period start and site type."""
    return select_sites(raw, start, site_type).distinct()


def site_map(selected: DataFrame, styles: DataFrame,
             offices: Iterable[str] | None = None, *, unique: bool = False) -> DataFrame:
    """Site counts per office and place for the map, with radius, colour and label."""
    points = plottable(by_offices(selected, offices))
    counts = location_counts(points, REPORT_PLACE_KEYS, unique=unique)
    return map_columns(with_office_style(counts, styles))


def map_columns(counts: DataFrame, group: Iterable[str] = ()) -> DataFrame:
    """Display columns of map points."""
    return counts.select(
        *group, *REPORT_PLACE_KEYS, "site_count",
        marker_radius("site_count").cast("long").alias("radius"),
        "color", dashboard_point_label().alias("label"))


def timeline(selected: DataFrame) -> DataFrame:
    """Cohort spans with duration; cohorts missing a start or end are dropped."""
    spans = cohort_spans(selected, COHORT_KEYS).dropna(subset=["start_date", "planned_end"])
    return timeline_columns(spans).orderBy(F.asc_nulls_last("office"), "start_date")


def timeline_bars(spans: DataFrame, styles: DataFrame) -> DataFrame:
    """Colour and description of each timeline bar; offices without a style have no colour."""
    colors = styles.select("office", "color")
    return spans.join(colors, "office", "left").select(
        *COHORT_KEYS, "color", span_description().alias("description"))


def timeline_columns(spans: DataFrame, group: Iterable[str] = ()) -> DataFrame:
    """Display columns of cohort spans."""
    return spans.select(
        *group, *COHORT_KEYS, "start_date", "planned_end",
        span_ms("start_date", "planned_end").alias("duration_ms"),
        day_text("start_date").alias("start_text"),
        day_text("planned_end").alias("end_text"),
        cohort_label("office", "cohort_name").alias("label"))


def office_summary(selected: DataFrame, *, unique: bool = False) -> DataFrame:
    """Per-office track counts, participants, recognition and rate, plus a total row."""
    measures = office_measures(selected, recognized=F.col("recognition_date").isNotNull(),
                               unique=unique)
    rows = with_total_row(measures, rate=dashboard_rate, participants=lambda c: c)
    return order_summary(rows, nulls_last=True)


def completed_cohorts(selected: DataFrame, *, unique: bool = False) -> DataFrame:
    """Finished cohorts with completed sites and labels in first-seen order."""
    table = completed_breakdown(selected, order="first_seen",
                                null_label=UNKNOWN_LIKELIHOOD, unique=unique)
    return completed_columns(table).orderBy(F.desc("actual_end"))


def completed_columns(table: DataFrame, group: Iterable[str] = ()) -> DataFrame:
    """Display columns of the finished-cohort table."""
    return table.select(*group, *COMPLETED_KEYS, day_text("actual_end").alias("end_text"),
                        "completed_sites", "recognition_status")


def export_points(selected: DataFrame, styles: DataFrame,
                  offices: Iterable[str] | None = None, *, unique: bool = False) -> DataFrame:
    """Map export points, with the smallest row_id of each point as ``first_row``."""
    points = plottable(by_offices(selected, offices))
    counts = location_counts(points, EXPORT_PLACE_KEYS, unique=unique, first_row=True)
    return export_columns(with_office_style(counts, styles), extra=["first_row"])


def export_columns(counts: DataFrame, group: Iterable[str] = (),
                   extra: Iterable[str] = ()) -> DataFrame:
    """Display columns of map export points."""
    return counts.select(
        *group, *EXPORT_PLACE_KEYS, "site_count",
        export_marker_size("site_count").cast("long").alias("size"),
        "color", export_point_label().alias("label"), *extra)


def site_map_export(selected: DataFrame, styles: DataFrame,
                    offices: Iterable[str] | None = None, *, unique: bool = False) -> DataFrame:
    """Points of the map export: counts per office, city, state and coordinates."""
    return export_points(selected, styles, offices, unique=unique).drop("first_row")


def map_point_series(points: DataFrame) -> DataFrame:
    """Export points nested under each office, in first-seen order."""
    nested = nest_ordered(points, ["office", "color"], ["first_row"],
                          ["latitude", "longitude", "label", "size"], "points")
    return nested.select("office", "color", F.size("points").cast("long").alias("n_points"),
                         "points")


def timeline_span_series(spans: DataFrame) -> DataFrame:
    """Timeline spans nested under each office, in start order."""
    nested = nest_ordered(spans, ["office"], ["start_date"],
                          ["start_date", "duration_ms", "label", "coach"], "spans")
    return nested.select("office", F.size("spans").cast("long").alias("n_spans"), "spans")


def record_counts(sites: DataFrame, start, *, unique: bool = False) -> DataFrame:
    """Sites loaded, and sites kept per site type, in one pass."""
    base = distinct_sites(sites, [active_since_condition(start).alias("_active"),
                                  "implementation"], unique=unique)
    active, impl = F.coalesce(F.col("_active"), F.lit(False)), F.col("implementation")
    one = base.agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count_if(active).alias("all"),
        F.count_if(active & (impl == TRACK_IMPLEMENTATION)).alias("yes"),
        F.count_if(active & (impl == TRACK_TRAINING)).alias("no"),
    )
    per_type = F.explode(F.array(*[
        F.struct(F.lit(t).alias("site_type"), F.col(t).alias("rows_kept")) for t in SITE_TYPES]))
    return one.select("rows_loaded", per_type.alias("k")).select(
        "k.site_type", "rows_loaded", "k.rows_kept")


def office_domain(sites: DataFrame, *, unique: bool = False) -> DataFrame:
    """Offices present in the unfiltered table with their site counts."""
    return office_counts(sites, unique=unique)


def earliest_start(sites: DataFrame, fallback) -> DataFrame:
    """Earliest start over all sites, else ``fallback``; with its day text."""
    earliest = sites.agg(F.coalesce(F.min("start_date"), day_literal(fallback)).alias("earliest_start"))
    return earliest.select("earliest_start", day_text("earliest_start").alias("start_text"))


def site_record_column() -> Column:
    """The cells of a site as one JSON object: ISO dates, numbers, raw text, explicit nulls."""
    members = []
    for name in RAW_SITE_COLUMNS:
        value = F.col(name)
        if name in DATE_COLUMNS:
            value = iso_datetime_text(value)
        elif name == "participants":
            value = finite_or_null(value)
        members.append(value.alias(name))
    return F.to_json(F.struct(*members), {"ignoreNullFields": "false"})


def cell_records(cells: DataFrame) -> DataFrame:
    """One JSON record per row of ``site_cells``."""
    return cells.select("row_id", site_record_column().alias("record"))


def site_records(raw: DataFrame) -> DataFrame:
    """One JSON record per site (repeated deliveries collapse)."""
    return cell_records(site_cells(raw))
