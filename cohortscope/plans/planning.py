"""Tables for planning: cohorts at work at once, recognition over time, and the map at every zoom level.

They take typed dashboard sites that may still hold repeated deliveries;
``unique=True`` skips de-duplication for a table of one row per site.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.aggregates import cohort_spans, distinct_sites
from ..schema import COHORT_KEYS

DEEPEST_ZOOM = 19
#: Latitude at which the square web map ends.
MAP_EDGE = 85.0511287798


def cohorts_running(sites: DataFrame) -> DataFrame:
    """How many cohorts and coaches each office has at work, for each stretch of days without a change.

    Starts and ends are summed by day before they are put in order, so an office has
    at most one row for each day, however many cohorts it has.
    """
    spans = cohort_spans(sites, COHORT_KEYS).where("start_date <= planned_end")
    changes = F.array(F.struct(F.to_date("start_date").alias("day"), F.lit(1).alias("change")),
                      F.struct(F.date_add(F.to_date("planned_end"), 1).alias("day"), F.lit(-1).alias("change")))
    by_coach = (spans.select("office", "coach", F.explode(changes).alias("c")).select("office", "coach", "c.*")
                .groupBy("office", "coach", "day").agg(F.sum("change").alias("cohorts")))
    of_coach = Window.partitionBy("office", "coach").orderBy("day")
    busy = (F.sum("cohorts").over(of_coach) > 0).cast("int")
    coach_change = F.when(F.col("coach").isNotNull(), F.col("busy") - F.lag("busy", 1, 0).over(of_coach)).otherwise(0)
    by_day = (by_coach.withColumn("busy", busy).withColumn("coaches", coach_change)
              .groupBy("office", "day").agg(F.sum("cohorts").alias("cohorts"), F.sum("coaches").alias("coaches"))
              .where("cohorts != 0 OR coaches != 0"))
    of_office = Window.partitionBy("office").orderBy("day")
    stretches = by_day.select(
        "office", F.col("day").cast("timestamp_ntz").alias("from_day"),
        F.date_sub(F.lead("day").over(of_office), 1).cast("timestamp_ntz").alias("to_day"),
        F.sum("cohorts").over(of_office).alias("running_cohorts"), F.sum("coaches").over(of_office).alias("running_coaches"))
    return stretches.where("to_day IS NOT NULL")


def recognition_progress(sites: DataFrame, *, unique: bool = False) -> DataFrame:
    """Sites recognized per office and quarter, the running total, and the median days it took them.

    Every quarter is listed from an office's first recognition to the last of any office.
    """
    recognized = distinct_sites(sites.where("office IS NOT NULL AND recognition_date IS NOT NULL"),
                                ["office", "start_date", "recognition_date"], unique=unique)
    quarter = F.trunc("recognition_date", "quarter")
    per_quarter = recognized.groupBy("office", quarter.alias("quarter")).agg(
        F.count(F.lit(1)).alias("recognized_sites"),
        F.median(F.datediff("recognition_date", "start_date")).alias("median_days"))
    last = per_quarter.agg(F.max("quarter").alias("last"))
    every = F.sequence("first", "last", F.expr("INTERVAL 3 MONTHS"))
    quarters = (per_quarter.groupBy("office").agg(F.min("quarter").alias("first")).join(F.broadcast(last))
                .select("office", F.explode(every).alias("quarter")))
    so_far = Window.partitionBy("office").orderBy("quarter")
    filled = quarters.join(per_quarter, ["office", "quarter"], "left").fillna(0, ["recognized_sites"])
    return filled.select("office", F.col("quarter").cast("timestamp_ntz").alias("quarter_start"), "recognized_sites",
                         F.sum("recognized_sites").over(so_far).alias("running_total"), "median_days")


def site_map_tiles(points: DataFrame, *, deepest: int = DEEPEST_ZOOM) -> DataFrame:
    """One marker per office and map tile at every zoom level, from the points of ``dashboard.site_map``.

    A tile holds four of the next level, so points are put on the deepest level once
    and summed there; the other levels shift its tile numbers.
    """
    lat = F.greatest(F.least("latitude", F.lit(MAP_EDGE)), F.lit(-MAP_EDGE))
    lon = F.greatest(F.least("longitude", F.lit(180.0)), F.lit(-180.0))
    n = 1 << deepest
    angle = F.radians("lat")
    across = F.floor(n * (F.col("lon") + 180) / 360)
    down = F.floor(n * (1 - F.log(F.tan(angle) + 1 / F.cos(angle)) / math.pi) / 2)

    def on_map(tile):
        return F.greatest(F.least(tile, F.lit(n - 1)), F.lit(0)).cast("int")

    placed = points.select("office", "color", "site_count", lat.alias("lat"), lon.alias("lon"))
    sums = [F.sum("site_count").alias("site_count"), F.sum("lats").alias("lats"), F.sum("lons").alias("lons")]
    tiles = (placed.select("office", "color", "site_count", on_map(across).alias("x"), on_map(down).alias("y"),
                           (F.col("lat") * F.col("site_count")).alias("lats"), (F.col("lon") * F.col("site_count")).alias("lons"))
             .groupBy("x", "y", "office", "color").agg(*sums))
    levels = tiles.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(deepest))))
    return (levels.groupBy("zoom", F.expr(f"shiftright(x, {deepest} - zoom)").alias("tile_x"),
                           F.expr(f"shiftright(y, {deepest} - zoom)").alias("tile_y"), "office", "color").agg(*sums)
            .select("zoom", "tile_x", "tile_y", "office", "site_count", (F.col("lats") / F.col("site_count")).alias("latitude"),
                    (F.col("lons") / F.col("site_count")).alias("longitude"), "color"))
