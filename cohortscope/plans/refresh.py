"""Whole report runs: one pass over the site table, then every output written.

Both runs read ``site_rows`` once, de-duplicate it, and cut the lineage by
writing that typed copy as a Parquet table under the shared folder named by
``spark.checkpoint.dir``. The tables built afterwards read it back - columnar,
so each reads only the columns it needs - instead of re-scanning the landed
rows, and a lost executor costs a re-read of that table rather than a
recomputation from the source. Every run stages in a folder of its own
and overwrites its outputs, so a re-run after a stop starts clean.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import period_key_text, to_day
from ..operators.filters import active_since, by_site_type
from ..session import work_path
from ..sources.sinks import write_csv, write_json_lines, write_parquet
from ..sources.sites import site_cells
from . import dashboard, report

log = logging.getLogger("cohortscope.refresh")

# The runs replace only the output folders they name themselves (under
# ``out_dir`` or the shared folder), never ``out_dir`` itself.
REPLACE = "overwrite"


def write_records(records: DataFrame, out_dir: str) -> DataFrame:
    """Writes site records as JSON lines under ``out_dir/site_records``."""
    write_json_lines(records, f"{out_dir}/site_records", mode=REPLACE)
    return records


def export_records(raw: DataFrame, out_dir: str) -> DataFrame:
    """Every site as one JSON record, written under ``out_dir``; read from a staged copy of the sites' cells."""
    return write_records(dashboard.cell_records(stage(site_cells(raw))), out_dir)


def stage(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to a folder of this run's own, and read back.

    No later run touches the folder, so frames built on it stay readable.
    """
    path = work_path(df.sparkSession, "staging", uuid.uuid4().hex)
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def static_report(spark: SparkSession, raw: DataFrame, styles: DataFrame, *, start, end,
                  out_dir: str | None = None) -> DataFrame:
    """Builds and writes the four static-report tables; returns the office summary.

    Files, named by period key (``20240101_to_20240331``): ``summary_<key>``
    and ``completed_cohorts_<key>`` as CSV, ``map_points_<key>`` and
    ``timeline_<key>`` as Parquet. The end date names the files and filters
    nothing.
    """
    to_day(start), to_day(end)
    out = out_dir or work_path(spark, "static_report")
    key = period_key_text(start, end)
    read_obs = Observation("static_rows_read")
    observed = raw.observe(read_obs, F.count(F.lit(1)).alias("rows_read"))
    prepared = stage(report.prepare_sites(observed, start))
    log.info("static report %s: %d rows read, %d sites kept by the period",
             key, read_obs.get["rows_read"], prepared.count())
    write_parquet(report.site_map(prepared, styles, unique=True), f"{out}/map_points_{key}",
                  mode=REPLACE)
    write_parquet(report.timeline(prepared), f"{out}/timeline_{key}", mode=REPLACE)
    summary = report.office_summary(prepared, unique=True)
    write_csv(summary, f"{out}/summary_{key}", mode=REPLACE)
    write_csv(report.completed_cohorts(prepared, unique=True), f"{out}/completed_cohorts_{key}",
              mode=REPLACE)
    return summary


def interactive_report(spark: SparkSession, raw: DataFrame, styles: DataFrame, *, start,
                       site_type: str = "all", out_dir: str | None = None) -> DataFrame:
    """Writes the site records and every dashboard table; returns the records.

    Outputs under ``out_dir``: ``site_records`` (JSON lines), ``earliest_start``,
    ``office_domain``, ``record_counts``, ``site_map``, ``timeline``,
    ``office_summary``, ``completed_cohorts`` and ``map_export``.
    """
    to_day(start)
    out = out_dir or work_path(spark, "interactive_report")
    cells = stage(site_cells(raw))
    sites = dashboard.dashboard_sites(cells)
    loaded = sites.count()
    records = write_records(dashboard.cell_records(cells), out)
    selected = by_site_type(active_since(sites, start), site_type)
    log.info("interactive report: %d sites loaded, %d kept since %s (%s)",
             loaded, selected.count(), start, site_type)
    write_csv(dashboard.earliest_start(sites, start), f"{out}/earliest_start", single_file=True,
              mode=REPLACE)
    write_csv(dashboard.office_domain(sites, unique=True), f"{out}/office_domain", mode=REPLACE)
    write_csv(dashboard.record_counts(sites, start, unique=True), f"{out}/record_counts",
              single_file=True, mode=REPLACE)
    write_parquet(dashboard.site_map(selected, styles, unique=True), f"{out}/site_map",
                  mode=REPLACE)
    write_parquet(dashboard.timeline(selected), f"{out}/timeline", mode=REPLACE)
    write_parquet(dashboard.office_summary(selected, unique=True), f"{out}/office_summary",
                  mode=REPLACE)
    write_parquet(dashboard.completed_cohorts(selected, unique=True), f"{out}/completed_cohorts",
                  mode=REPLACE)
    write_parquet(dashboard.site_map_export(selected, styles, unique=True), f"{out}/map_export",
                  mode=REPLACE)
    return records

