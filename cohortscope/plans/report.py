"""The static report: four tables over the sites active in a period.

Rules of this profile: missing city and state get placeholders; a recognition
entry counts even when it is not a date; rows with a NULL grouping key are
left out of that grouping; rates round half to even and print ``nan%`` /
``inf%`` without implementation sites; participant totals are truncated.

Every function takes a typed site frame and returns a lazy frame. Frames that
may still hold repeated deliveries are de-duplicated inside each aggregate on
just the columns it needs; pass ``unique=True`` when the input is already one
row per site (for instance a checkpointed ``prepare_sites``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import day_text
from ..functions.labels import cohort_label, marker_radius, report_point_label
from ..functions.numbers import truncate_to_long
from ..functions.rates import report_rate
from ..operators.aggregates import (
    SITE_KEY, cohort_spans, completed_cohorts as completed_breakdown, location_counts,
    office_measures, order_summary, with_total_row,
)
from ..operators.filters import active_since, drop_null_keys
from ..schema import COHORT_KEYS, COMPLETED_KEYS, REPORT_PLACE_KEYS
from ..sources.sites import typed_sites
from ..sources.styles import with_office_style

SUMMARY_COLUMNS = (
    "office", "implementation_sites", "training_sites", "dropout_sites",
    "total_participants", "recognized_sites", "recognized_pct", "is_total",
)


def clean_sites(raw: DataFrame, start) -> DataFrame:
    """Typed sites active since ``start``, places filled; repeats still present."""
    return active_since(typed_sites(raw, fill_places=True, recognition="entry"), start)


def prepare_sites(raw: DataFrame, start) -> DataFrame:
    """One row per site active since ``start``, cleaned for the static report."""
    return clean_sites(raw, start).distinct()


def site_map(prepared: DataFrame, styles: DataFrame, *, key: Sequence[str] = SITE_KEY,
             unique: bool = False) -> DataFrame:
    """Site counts per office and place, with marker radius, colour, layer and label."""
    located = drop_null_keys(prepared, ["office", "country", "latitude", "longitude"])
    counts = location_counts(located, REPORT_PLACE_KEYS, key=key, unique=unique)
    styled = with_office_style(counts, styles, layer=True)
    return (styled.select(
        *REPORT_PLACE_KEYS, "site_count",
        marker_radius("site_count").cast("long").alias("radius"),
        "color", "layer", report_point_label().alias("label"))
        .orderBy(*REPORT_PLACE_KEYS))


def timeline(prepared: DataFrame) -> DataFrame:
    """Span of each (office, cohort, coach): earliest start, latest planned end."""
    spans = cohort_spans(drop_null_keys(prepared, COHORT_KEYS), COHORT_KEYS)
    return (spans.select(
        *COHORT_KEYS, "start_date", "planned_end",
        day_text("start_date").alias("start_text"),
        day_text("planned_end").alias("end_text"),
        cohort_label("office", "cohort_name").alias("label"))
        .orderBy("office", F.asc_nulls_last("start_date")))


def office_measures_report(prepared: DataFrame, *, key: Sequence[str] = SITE_KEY,
                           unique: bool = False, group: Sequence[str] = ()) -> DataFrame:
    """Per-office measures of offices with at least one tracked site."""
    measures = office_measures(
        drop_null_keys(prepared, ["office"]), recognized=F.col("has_recognition_entry"),
        key=key, unique=unique, group=[*group, "office"])
    tracked = F.col("implementation_sites") + F.col("training_sites") + F.col("dropout_sites")
    return measures.where(tracked > 0)


def office_summary(prepared: DataFrame, *, key: Sequence[str] = SITE_KEY,
                   unique: bool = False) -> DataFrame:
    """Per-office track counts, participants and recognition, plus a total row."""
    measures = office_measures_report(prepared, key=key, unique=unique)
    rows = with_total_row(measures, rate=report_rate, participants=truncate_to_long)
    return order_summary(rows, nulls_last=False)


def completed_cohorts(prepared: DataFrame, *, key: Sequence[str] = SITE_KEY,
                      unique: bool = False) -> DataFrame:
    """Finished cohorts: completed sites and likelihood labels by count."""
    keyed = drop_null_keys(prepared, COHORT_KEYS)
    table = completed_breakdown(keyed, order="count", null_label=None, key=key, unique=unique)
    return table.orderBy(*COMPLETED_KEYS)


def order_completed_latest_first(table: DataFrame) -> DataFrame:
    """Display order of finished cohorts: latest actual end first."""
    return table.orderBy(F.desc("actual_end"), *COHORT_KEYS)
