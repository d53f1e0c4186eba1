"""The static report's tables kept current while refreshes of workbooks land.

A refresh replaces its whole workbook, may land in pieces, and may land after a later
one. So the stream keeps two tables up to date, both by workbook:

* ``cells``: what has landed, in buckets by workbook;
* ``sites``: the typed sites of each workbook's latest fetch. Every micro-batch works
  out anew the workbooks that it touches, and only those.

Both are written by micro-batch: a repeated batch replaces its own folder, and of a
workbook's sites those of its latest batch count. That takes out whatever a refresh
changed or dropped, minima and maxima included, and makes the order of arrival
irrelevant. Now and then a snapshot of both tables is written, without superseded
fetches, so that later batches and readers need not go back further.

The report's tables are built from ``sites`` by the same functions as the batch report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans import workbook
from ..session import stable_token, work_path
from ..sources.workbooks import SHEET_CELLS_SCHEMA, ingest_workbook_cells, latest_fetches
from .site_stream import child_ids, landed_state, read_site_stream

STATE_VERSION = 1
BUCKETS = 256
SNAPSHOT_EVERY = 20
CELL_KEY = ("fetch_id", "sheet_row", "col")


class WorkbookStream:
    """Current sites of all workbooks whose cells land in a folder (or file)."""

    def __init__(self, spark: SparkSession, source: str, base_dir: str | None = None,
                 max_files_per_trigger: int | None = None):
        self.spark = spark
        self.source = source
        self.max_files_per_trigger = max_files_per_trigger
        self.root = base_dir or work_path(spark, "streams", "workbooks",
                                          stable_token(STATE_VERSION, *landed_state(spark, source)))
        cells = spark.createDataFrame([], SHEET_CELLS_SCHEMA)
        self.schemas = {"cells": cells.schema.add("bucket", T.IntegerType()), "sites": ingest_workbook_cells(cells).schema}

    def run_available(self) -> None:
        """Takes in every landed file not yet seen, then returns."""
        landed = read_site_stream(self.spark, self.source, self.max_files_per_trigger,
                                  self.spark.createDataFrame([], SHEET_CELLS_SCHEMA).schema)
        query = (landed.writeStream.option("checkpointLocation", f"{self.root}/checkpoint")
                 .foreachBatch(self._take_in).trigger(availableNow=True).start())
        query.awaitTermination()

    def _take_in(self, batch: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.xxhash64("file_name"), F.lit(BUCKETS)).cast("int")
        cells = batch.select(*[F.col(f.name).cast(f.dataType) for f in self.schemas["cells"].fields[:-1]], bucket.alias("bucket"))
        cells.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/cells/batch={batch_id}")
        landed = self._read("cells", f"{self.root}/cells/batch={batch_id}")
        touched = landed.select("file_name").distinct()
        buckets = [r[0] for r in landed.select("bucket").distinct().collect()]  # at most BUCKETS
        known = (self._stored("cells", batch_id).where(F.col("bucket").isin(buckets))
                 .join(touched, "file_name", "left_semi").dropDuplicates(CELL_KEY))
        # A workbook without sites keeps a row of its name, which replaces the sites it had.
        sites = touched.join(ingest_workbook_cells(known), "file_name", "left")
        sites.write.mode("overwrite").parquet(f"{self.root}/sites/batch={batch_id}")
        if batch_id - (self._snapshot() or 0) >= SNAPSHOT_EVERY:
            self._write_snapshot(batch_id)

    def _read(self, table: str, path: str) -> DataFrame:
        return self.spark.read.schema(self.schemas[table]).parquet(path)

    def _snapshot(self) -> int | None:
        """The batch up to which the latest whole snapshot goes; its sites are written last."""
        ids = child_ids(self.spark, f"{self.root}/snapshot/sites", "upto", committed=True)
        return ids[-1] if ids else None

    def _stored(self, table: str, upto: int | None = None) -> DataFrame:
        """The latest snapshot of a table and the batches after it, with the ``batch`` each row came with."""
        snapshot = self._snapshot()
        found = self.spark.createDataFrame([], self.schemas[table]).withColumn("batch", F.lit(0))
        if snapshot is not None:
            found = self._read(table, f"{self.root}/snapshot/{table}/upto={snapshot}").withColumn("batch", F.lit(snapshot))
        for batch in child_ids(self.spark, f"{self.root}/{table}", "batch"):
            if (snapshot is None or batch > snapshot) and (upto is None or batch <= upto):
                found = found.union(self._read(table, f"{self.root}/{table}/batch={batch}").withColumn("batch", F.lit(batch)))
        return found

    def _write_snapshot(self, upto: int) -> None:
        cells = self._stored("cells", upto).drop("batch")
        (cells.join(latest_fetches(cells).select("fetch_id"), "fetch_id", "left_semi").select(cells.columns)
         .write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/snapshot/cells/upto={upto}"))
        self.sites(upto).write.mode("overwrite").parquet(f"{self.root}/snapshot/sites/upto={upto}")

    def last_batch(self) -> int | None:
        """The latest batch taken in."""
        ids = child_ids(self.spark, f"{self.root}/sites", "batch", committed=True)
        return ids[-1] if ids else None

    def sites(self, upto: int | None = None) -> DataFrame:
        """The sites of every workbook's latest fetch, typed."""
        rows = self._stored("sites", self.last_batch() if upto is None else upto)
        latest = rows.groupBy("file_name").agg(F.max("batch").alias("batch"))
        return rows.join(latest, ["file_name", "batch"], "left_semi").where("sheet_row IS NOT NULL").select(
            self.schemas["sites"].names)


def report_tables(stream: WorkbookStream, styles: DataFrame, start) -> dict[str, DataFrame]:
    """The static report's tables over the stream's current sites."""
    sites = stream.sites()
    return {"office_summary": workbook.office_summary(sites, start),
            "site_map": workbook.site_map(sites, styles, start),
            "cohort_spans": workbook.timeline(sites, start),
            "completed_cohorts": workbook.completed_cohorts(sites, start)}


def workbook_refresh_stream(spark: SparkSession, source: str, styles: DataFrame, *, start,
                            base_dir: str | None = None) -> DataFrame:
    """Brings the report up to date with landed cells, writes its tables and returns the office summary.

    Tables are written once for each state of the stream, to ``tables/<start>/upto=<batch>``
    under the stream's folder; readers of older ones are not disturbed.
    """
    stream = WorkbookStream(spark, source, base_dir)
    stream.run_available()
    tables = report_tables(stream, styles, start)
    for name, table in tables.items():
        table.write.mode("ignore").parquet(f"{stream.root}/tables/{start}/upto={stream.last_batch()}/{name}")
    return tables["office_summary"]
