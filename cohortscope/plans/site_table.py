"""A de-duplicated, typed site table, written once and read by every report.

Each report over the landed rows removes repeated deliveries with its own
shuffle. When many reports run over the same landing, it is cheaper to pay
that shuffle once: ``write_site_table`` stores every site once, typed, and
partitioned by the year of its planned end. ``read_site_table`` then gives
either profile's typed sites for a period start - the period filter also
prunes whole year partitions, so a recent period reads only recent files -
and the report functions take it with ``unique=True`` (no de-duplication).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import to_day
from ..operators.filters import active_since_condition
from ..schema import SITE_COLUMNS, UNKNOWN_CITY, UNKNOWN_STATE
from ..sources.sites import load_sites

PARTITION = "planned_end_year"


def write_site_table(raw: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes every site once, typed, partitioned by planned-end year."""
    sites = load_sites(raw).sites.withColumn(PARTITION, F.year("planned_end"))
    sites.write.mode(mode).partitionBy(PARTITION).parquet(path)


def read_site_table(spark: SparkSession, path: str, *, profile: str, start=None) -> DataFrame:
    """Typed sites of one profile (``report`` or ``dashboard``), active since ``start``.

    The report profile fills missing places and counts any recognition entry;
    the dashboard profile keeps places NULL and counts only recognition dates.
    """
    sites = spark.read.parquet(path)
    if start is not None:
        cond = active_since_condition(start)
        first_year = F.lit(to_day(start).year)
        sites = sites.where((F.col(PARTITION) >= first_year) & cond)
    if profile == "report":
        sites = sites.withColumns({
            "city": F.coalesce(F.col("city"), F.lit(UNKNOWN_CITY)),
            "state": F.coalesce(F.col("state"), F.lit(UNKNOWN_STATE)),
        })
    elif profile == "dashboard":
        sites = sites.withColumn("has_recognition_entry", F.col("recognition_date").isNotNull())
    else:
        raise ValueError(f"profile must be 'report' or 'dashboard', not {profile!r}")
    return sites.select(*SITE_COLUMNS)

