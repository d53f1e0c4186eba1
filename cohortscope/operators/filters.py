"""Row filters over typed sites."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import day_literal
from ..schema import SITE_TYPES


def active_since_condition(start) -> Column:
    """Planned end on or after ``start`` (inclusive); NULL planned ends are out.

    There is no upper bound: a period's end date labels outputs only.
    """
    return F.col("planned_end") >= day_literal(start)


def active_since(df: DataFrame, start) -> DataFrame:
    """Sites active since ``start``."""
    return df.where(active_since_condition(start))


def site_type_condition(site_type: str) -> Column:
    """``all`` keeps every row; ``yes`` / ``no`` keep that exact implementation value."""
    if site_type not in SITE_TYPES:
        raise ValueError(f"site_type must be one of {sorted(SITE_TYPES)}, not {site_type!r}")
    value = SITE_TYPES[site_type]
    return F.lit(True) if value is None else (F.col("implementation") == value)


def by_site_type(df: DataFrame, site_type: str = "all") -> DataFrame:
    """Rows of one site type; dropouts show only under ``all``."""
    if SITE_TYPES.get(site_type, "") is None:
        return df
    return df.where(site_type_condition(site_type))


def office_selection_condition(offices: Iterable[str] | None) -> Column:
    """Office in the selection. ``None`` selects every present office (no NULL)."""
    if offices is None:
        return F.col("office").isNotNull()
    chosen = sorted(set(offices))
    if not chosen:
        return F.lit(False)
    return F.col("office").isin(*chosen)


def by_offices(df: DataFrame, offices: Iterable[str] | None = None) -> DataFrame:
    """Rows of the selected offices; an empty selection keeps none."""
    return df.where(office_selection_condition(offices))


def plottable_condition() -> Column:
    """Both coordinates present and non-zero."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return lat.isNotNull() & lon.isNotNull() & (lat != 0) & (lon != 0)


def plottable(df: DataFrame) -> DataFrame:
    """Points that can be drawn on a map."""
    return df.where(plottable_condition())


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Rows whose grouping keys are all present."""
    return df.dropna(subset=list(keys))
