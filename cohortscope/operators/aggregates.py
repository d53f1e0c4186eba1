"""Aggregates over typed sites.

Counts are taken over distinct sites. A re-delivered row repeats exactly, so
projecting the columns an aggregate needs and taking ``distinct`` removes the
repeats with a hash aggregate (partial on the map side, then one shuffle
spread over all columns, so no key is hot). Minimum and maximum need no
de-duplication and skip it. Every aggregate here is a single ``groupBy``;
partial aggregation absorbs hot keys such as a cohort holding a tenth of all
rows before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import (
    COMPLETED_KEYS, COMPLETED_YES, TOTAL_LABEL, TRACK_DROPOUT, TRACK_IMPLEMENTATION,
    TRACK_TRAINING,
)
from .nesting import ordered_list

SITE_KEY = ("row_id",)

MEASURE_COLUMNS = (
    "implementation_sites", "training_sites", "dropout_sites",
    "total_participants", "recognized_sites",
)


def distinct_sites(df: DataFrame, columns: Sequence[str | Column], *,
                   key: Sequence[str] = SITE_KEY, unique: bool = False) -> DataFrame:
    """The needed columns of each site once (``unique`` skips the de-duplication)."""
    projected = df.select(*[F.col(k) for k in key], *columns)
    return projected if unique else projected.distinct()


def location_counts(sites: DataFrame, keys: Sequence[str], *, key: Sequence[str] = SITE_KEY,
                    unique: bool = False, first_row: bool = False) -> DataFrame:
    """Sites per place; ``first_row`` adds the smallest row_id of each place."""
    base = distinct_sites(sites, list(keys), key=key, unique=unique)
    aggs = [F.count(F.lit(1)).alias("site_count")]
    if first_row:
        aggs.append(F.min("row_id").alias("first_row"))
    return base.groupBy(*keys).agg(*aggs)


def cohort_spans(sites: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Earliest start and latest planned end per cohort (NULLs ignored)."""
    return sites.groupBy(*keys).agg(
        F.min("start_date").alias("start_date"), F.max("planned_end").alias("planned_end"))


def office_measures(sites: DataFrame, *, recognized: Column, key: Sequence[str] = SITE_KEY,
                    unique: bool = False, group: Sequence[str] = ("office",)) -> DataFrame:
    """Track counts, participant sum and recognized count per office, one pass."""
    base = distinct_sites(
        sites, [*group, "implementation", "participants", recognized.alias("_recognized")],
        key=key, unique=unique)
    impl = F.col("implementation")
    return base.groupBy(*group).agg(
        F.count_if(impl == TRACK_IMPLEMENTATION).alias("implementation_sites"),
        F.count_if(impl == TRACK_TRAINING).alias("training_sites"),
        F.count_if(impl == TRACK_DROPOUT).alias("dropout_sites"),
        F.coalesce(F.sum("participants"), F.lit(0.0)).alias("total_participants"),
        F.count_if(F.col("_recognized")).alias("recognized_sites"),
    )


def summary_rows(measures: DataFrame, *, rate: Callable[[Column, Column], Column],
                 participants: Callable[[Column], Column],
                 group: Sequence[str] = ()) -> DataFrame:
    """Per-office rows with rate and ``is_total`` false, in summary column order."""
    return measures.select(
        *group, "office",
        F.col("implementation_sites").cast("long").alias("implementation_sites"),
        F.col("training_sites").cast("long").alias("training_sites"),
        F.col("dropout_sites").cast("long").alias("dropout_sites"),
        participants(F.col("total_participants")).alias("total_participants"),
        F.col("recognized_sites").cast("long").alias("recognized_sites"),
        rate(F.col("recognized_sites"), F.col("implementation_sites")).alias("recognized_pct"),
        F.lit(False).alias("is_total"),
    )


def _sum0(name: str, zero) -> Column:
    return F.coalesce(F.sum(name), F.lit(zero)).alias(name)


def total_sums(measures: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Sums of the office measures (per ``group``); zeros over no rows."""
    aggs = [_sum0("implementation_sites", 0), _sum0("training_sites", 0),
            _sum0("dropout_sites", 0), _sum0("total_participants", 0.0),
            _sum0("recognized_sites", 0)]
    if group:
        return measures.groupBy(*group).agg(*aggs)
    return measures.agg(*aggs)


def with_total_row(measures: DataFrame, *, rate: Callable[[Column, Column], Column],
                   participants: Callable[[Column], Column],
                   group: Sequence[str] = (), groups: DataFrame | None = None) -> DataFrame:
    """Office rows plus a ``Total`` row (``is_total`` true) summing them.

    The total's rate is recomputed from the sums. Without ``group`` the total
    exists even over no office rows. With ``group`` (for instance a run id),
    ``groups`` lists every group that must get a total row.
    """
    totals = total_sums(measures, group)
    if group and groups is not None:
        totals = groups.select(*group).join(totals, list(group), "left").select(
            *group, *[F.coalesce(F.col(c), F.lit(0.0 if c == "total_participants" else 0)).alias(c)
                      for c in MEASURE_COLUMNS])
    totals = totals.withColumn("office", F.lit(TOTAL_LABEL))
    rows = summary_rows(measures, rate=rate, participants=participants, group=group)
    total_rows = summary_rows(totals, rate=rate, participants=participants, group=group)
    total_rows = total_rows.withColumn("is_total", F.lit(True))
    return rows.unionByName(total_rows)


def order_summary(df: DataFrame, *, nulls_last: bool = True) -> DataFrame:
    """Offices ascending, total row last."""
    office = F.asc_nulls_last("office") if nulls_last else F.asc("office")
    return df.orderBy(F.col("is_total"), office)


def completed_cohorts(sites: DataFrame, *, order: str, null_label: str | None,
                      keys: Sequence[str] = COMPLETED_KEYS, key: Sequence[str] = SITE_KEY,
                      unique: bool = False, group: Sequence[str] = ()) -> DataFrame:
    """Completed-site count and likelihood breakdown per finished cohort.

    ``order="count"``: labels by count descending, ties by first site (smallest ``key``); NULL
    labels skipped. ``order="first_seen"``: labels by first row. A non-NULL
    ``null_label`` counts NULL likelihoods under that label.
    """
    finished = sites.where(F.col("actual_end").isNotNull())
    label = F.col("likelihood")
    if null_label is not None:
        label = F.coalesce(label, F.lit(null_label))
    base = distinct_sites(
        finished, [*group, *keys, label.alias("label"),
                   (F.col("completed") == COMPLETED_YES).alias("_done")],
        key=key, unique=unique)
    per_label = base.groupBy(*group, *keys, "label").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("_done")).alias("done"),
        F.min(F.struct(*key)).alias("first_row"),
    )
    return breakdown(per_label, order=order, keys=[*group, *keys])


def breakdown(per_label: DataFrame, *, order: str, keys: Sequence[str]) -> DataFrame:
    """Collapse (keys, label, n, done, first_row) rows into status text per key."""
    if order == "count":
        sort = [F.negative(F.col("n")), F.col("first_row")]
    elif order == "first_seen":
        sort = [F.col("first_row")]
    else:
        raise ValueError(f"order must be 'count' or 'first_seen', not {order!r}")
    labelled = per_label.withColumn(
        "_text", F.concat(F.col("n").cast("string"), F.lit(" "), F.col("label")))
    entries = ordered_list(sort, ["_text"], where=F.col("label").isNotNull())
    grouped = labelled.groupBy(*keys).agg(
        F.coalesce(F.sum("done"), F.lit(0)).cast("long").alias("completed_sites"),
        entries.alias("_entries"),
    )
    text = F.array_join(F.transform("_entries", lambda x: x["_text"]), ", ")
    return grouped.select(*keys, "completed_sites", text.alias("recognition_status"))


def office_counts(sites: DataFrame, *, key: Sequence[str] = SITE_KEY,
                  unique: bool = False) -> DataFrame:
    """Sites per non-NULL office."""
    base = distinct_sites(sites, ["office"], key=key, unique=unique)
    return (base.where(F.col("office").isNotNull())
            .groupBy("office").agg(F.count(F.lit(1)).alias("n_sites")))
