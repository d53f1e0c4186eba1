"""What refreshes of workbooks changed: in their cells, and in reports made before.

A workbook is fetched again and again; each fetch replaces the one before. These
tables read all fetches instead of the latest alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import truncate_to_long
from ..functions.rates import report_rate
from ..operators.aggregates import MEASURE_COLUMNS, with_total_row
from ..schema import TRACK_DROPOUT, TRACK_IMPLEMENTATION, TRACK_TRAINING
from ..sources.runs import valid_runs
from ..sources.workbooks import fetched_sites

VALUES = {"type": "cell_type", "text": "text_value", "number": "number_value", "date": "date_value"}
FIGURES = (*MEASURE_COLUMNS, "recognized_pct")


def _fetches(cells: DataFrame) -> DataFrame:
    """Every fetch of every workbook, once."""
    return cells.groupBy("file_name", "fetch_id").agg(F.max("fetched_at").alias("fetched_at"))


def workbook_changes(cells: DataFrame) -> DataFrame:
    """Cells that differ between the two latest fetches of each workbook, by row and header.

    Both fetches' cells meet in one grouping by row and header; a column that moved
    keeps its header and so shows no change.
    """
    latest_first = Window.partitionBy("file_name").orderBy(F.desc("fetched_at"), F.desc("fetch_id"))
    nth = _fetches(cells).withColumn("nth", F.row_number().over(latest_first)).where("nth <= 2")
    before = nth.where("nth = 2").select("file_name")
    compared = nth.join(before, "file_name", "left_semi").select("fetch_id", "nth")
    headers = (cells.where("sheet_row = 1 AND cell_type = 's' AND text_value IS NOT NULL")
               .groupBy("fetch_id", F.col("text_value").alias("header")).agg(F.min("col").alias("col"))
               .join(compared, "fetch_id"))
    value = F.struct(*[F.col(c).alias(name) for name, c in VALUES.items()])
    sides = (cells.where("sheet_row > 1").join(headers, ["fetch_id", "col"])
             .groupBy("file_name", F.col("sheet_row").cast("int").alias("sheet_row"), "header")
             .agg(F.max(F.when(F.col("nth") == 2, value)).alias("before"), F.max(F.when(F.col("nth") == 1, value)).alias("after")))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    return sides.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        "file_name", "sheet_row", "header", change.alias("change"),
        *[F.col(side)[name].alias(f"{side}_{name}") for side in ("before", "after") for name in VALUES])


def _in_view(cells: DataFrame, runs: DataFrame) -> DataFrame:
    """For each fetch the first request that saw it, the first that saw a later one, and whether it is the latest.

    Fetches that no request saw and that are not the latest are left out. There are few
    requests; what is looked up among them is done once for each fetch, not each site.
    """
    in_order = Window.partitionBy("file_name").orderBy("fetched_at", "fetch_id")
    requests = runs.agg(F.array_sort(F.collect_set("requested_at")).alias("requests"))
    spans = _fetches(cells).withColumn("replaced_at", F.lead("fetched_at").over(in_order)).join(F.broadcast(requests))

    def first_since(time: str):
        return F.get(F.filter("requests", lambda r: r >= F.col(time)), 0)

    seen = spans.select("fetch_id", first_since("fetched_at").alias("seen_from"), first_since("replaced_at").alias("seen_until"),
                        F.col("replaced_at").isNull().alias("latest"))
    return seen.where(F.col("latest") | ~F.col("seen_from").eqNullSafe(F.col("seen_until")))


def report_restatements(cells: DataFrame, runs: DataFrame) -> DataFrame:
    """The static report's office figures for each valid run: as known at its request, and now.

    Sites are summed by office, by the requests that saw their fetch and by the latest
    period start that they reach, before they meet the runs.
    """
    runs = valid_runs(runs, "requested_at").select("run_id", "requested_at", "period_start")
    view = _in_view(cells, runs)
    starts = runs.agg(F.array_sort(F.collect_set("period_start")).alias("starts"))
    impl = F.col("implementation")
    by_day = (fetched_sites(cells.join(view.select("fetch_id"), "fetch_id", "left_semi"))
              .where("office IS NOT NULL AND planned_end IS NOT NULL").join(view, "fetch_id")
              .groupBy("office", "seen_from", "seen_until", "latest", "planned_end").agg(
                  F.count_if(impl == TRACK_IMPLEMENTATION).alias("implementation_sites"),
                  F.count_if(impl == TRACK_TRAINING).alias("training_sites"),
                  F.count_if(impl == TRACK_DROPOUT).alias("dropout_sites"),
                  F.coalesce(F.sum("participants"), F.lit(0.0)).alias("total_participants"),
                  F.count_if("has_recognition_entry").alias("recognized_sites")))
    reached = F.get(F.reverse(F.filter("starts", lambda s: s <= F.col("planned_end"))), 0)
    sums = [F.sum(c).alias(c) for c in MEASURE_COLUMNS]
    by_start = (by_day.join(F.broadcast(starts)).withColumn("reaches", reached).where("reaches IS NOT NULL")
                .groupBy("office", "seen_from", "seen_until", "latest", "reaches").agg(*sums))
    seen_then = F.expr("requested_at >= seen_from AND (seen_until IS NULL OR requested_at < seen_until)")
    sides = F.array_compact(F.array(F.when(seen_then, "then"), F.when(F.col("latest"), "now")))
    measures = (by_start.join(F.broadcast(runs), F.expr("period_start <= reaches"))
                .withColumn("side", F.explode(sides)).groupBy("run_id", "side", "office").agg(*sums)
                .where("implementation_sites + training_sites + dropout_sites > 0"))
    both = runs.select("run_id", F.explode(F.array(F.lit("then"), F.lit("now"))).alias("side"))
    rows = with_total_row(measures, rate=report_rate, participants=truncate_to_long, group=["run_id", "side"], groups=both)
    figures = F.struct(*FIGURES)
    wide = rows.groupBy("run_id", "office", "is_total").agg(
        *[F.max(F.when(F.col("side") == side, figures)).alias(side) for side in ("then", "now")])
    return wide.select("run_id", "office", "is_total",
                       *[F.col(side)[name].alias(f"{name}_{side}") for name in FIGURES for side in ("then", "now")],
                       (~F.col("then").eqNullSafe(F.col("now"))).alias("changed"))
