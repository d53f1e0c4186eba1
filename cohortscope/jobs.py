"""Jobs over a data folder: each reads the landed tables and returns a lazy frame.

A data folder holds ``site_rows``, ``sheet_cells``, ``office_styles`` and
``report_runs`` as Parquet (``<name>.parquet``, a file or a folder of parts).
Every job is ``job(spark, data_dir, **parameters)``; parameters default to the
standard report period starting 2024-01-01, all site types and all offices.
"""

from __future__ import annotations

import datetime as _dt
import logging
import threading
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from .functions.dates import closed_quarter_days
from .plans import batch, dashboard, data_quality, planning, refresh, report, workbook, workbook_history
from .schema import DEFAULT_END, DEFAULT_START
from .session import stable_token, work_path
from .sources import runs as run_source
from .sources.runs import REPORT_RUNS, read_report_runs
from .sources.sites import SITE_ROWS, load_sites as load_site_table, read_site_rows, table_path
from .sources.styles import OFFICE_STYLES, read_office_styles
from .sources.workbooks import SHEET_CELLS, ingest_workbook_cells, read_sheet_cells
from .streaming import site_stream, workbook_stream

log = logging.getLogger("cohortscope.jobs")


def _sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_site_rows(spark, table_path(data_dir, SITE_ROWS))


def _styles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_office_styles(spark, table_path(data_dir, OFFICE_STYLES))


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_report_runs(spark, table_path(data_dir, REPORT_RUNS))


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sheet_cells(spark, table_path(data_dir, SHEET_CELLS))


# --- loading -----------------------------------------------------------------

def load_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every site once, typed by column name, missing tokens as NULL."""
    load = load_site_table(_sites(spark, data_dir))

    def report_counts() -> None:
        log.info("sites loaded: %(rows_read)d rows read, %(sites_kept)d sites kept", load.counts())

    # The counts are there once the caller has run the load; waiting needs no extra pass.
    threading.Thread(target=report_counts, daemon=True).start()
    return load.sites


def export_site_records(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Every site as one JSON record, written as JSON lines too (to the shared folder by default)."""
    return refresh.export_records(_sites(spark, data_dir), out_dir or work_path(spark, "export", stable_token(data_dir)))


def workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site rows built from the latest fetch of each landed workbook."""
    return ingest_workbook_cells(_cells(spark, data_dir))


# --- static report -----------------------------------------------------------

def prepare_sites(spark: SparkSession, data_dir: str, start=DEFAULT_START) -> DataFrame:
    """Sites active since ``start``, cleaned for the static report."""
    return report.prepare_sites(_sites(spark, data_dir), start)


def site_map_report(spark: SparkSession, data_dir: str, start=DEFAULT_START) -> DataFrame:
    """Static-report map: sites per office and place, radius, colour, layer."""
    return report.site_map(report.clean_sites(_sites(spark, data_dir), start),
                           _styles(spark, data_dir))


def timeline_report(spark: SparkSession, data_dir: str, start=DEFAULT_START) -> DataFrame:
    """Static-report timeline: span of each cohort."""
    return report.timeline(report.clean_sites(_sites(spark, data_dir), start))


def office_summary_report(spark: SparkSession, data_dir: str, start=DEFAULT_START) -> DataFrame:
    """Static-report office summary with a total row."""
    return report.office_summary(report.clean_sites(_sites(spark, data_dir), start))


def completed_cohorts_report(spark: SparkSession, data_dir: str,
                             start=DEFAULT_START) -> DataFrame:
    """Static-report table of finished cohorts."""
    return report.completed_cohorts(report.clean_sites(_sites(spark, data_dir), start))


# --- dashboard ---------------------------------------------------------------

def filter_sites(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                 site_type: str = "all") -> DataFrame:
    """Sites the dashboard shows for a period start and site type."""
    return dashboard.filter_sites(_sites(spark, data_dir), start, site_type)


def site_map_dashboard(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                       site_type: str = "all",
                       offices: Iterable[str] | None = None) -> DataFrame:
    """Dashboard map counts for the selected offices (default: all present)."""
    selected = dashboard.select_sites(_sites(spark, data_dir), start, site_type)
    return dashboard.site_map(selected, _styles(spark, data_dir), offices)


def timeline_dashboard(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                       site_type: str = "all") -> DataFrame:
    """Dashboard timeline: cohort spans with durations."""
    return dashboard.timeline(dashboard.select_sites(_sites(spark, data_dir), start, site_type))


def office_summary_dashboard(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                             site_type: str = "all") -> DataFrame:
    """Dashboard office summary with a total row."""
    return dashboard.office_summary(
        dashboard.select_sites(_sites(spark, data_dir), start, site_type))


def completed_cohorts_dashboard(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                                site_type: str = "all") -> DataFrame:
    """Dashboard table of finished cohorts."""
    return dashboard.completed_cohorts(
        dashboard.select_sites(_sites(spark, data_dir), start, site_type))


def site_map_export(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                    site_type: str = "all",
                    offices: Iterable[str] | None = None) -> DataFrame:
    """Points of the dashboard's map export."""
    selected = dashboard.select_sites(_sites(spark, data_dir), start, site_type)
    return dashboard.site_map_export(selected, _styles(spark, data_dir), offices)


def map_point_series(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                     site_type: str = "all",
                     offices: Iterable[str] | None = None) -> DataFrame:
    """Map export points nested per office in first-seen order."""
    selected = dashboard.select_sites(_sites(spark, data_dir), start, site_type)
    return dashboard.map_point_series(
        dashboard.export_points(selected, _styles(spark, data_dir), offices))


def timeline_span_series(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                         site_type: str = "all") -> DataFrame:
    """Timeline spans nested per office in start order."""
    return dashboard.timeline_span_series(timeline_dashboard(spark, data_dir, start, site_type))


def timeline_bars(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                  site_type: str = "all") -> DataFrame:
    """Colour and description of each cohort's bar on the dashboard timeline."""
    return dashboard.timeline_bars(timeline_dashboard(spark, data_dir, start, site_type), _styles(spark, data_dir))


def record_counts(spark: SparkSession, data_dir: str, start=DEFAULT_START) -> DataFrame:
    """Sites loaded and kept, per site type."""
    return dashboard.record_counts(dashboard.dashboard_sites(_sites(spark, data_dir)), start)


def office_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offices present in the whole table, the dashboard's default selection."""
    return dashboard.office_domain(dashboard.dashboard_sites(_sites(spark, data_dir)))


def earliest_start(spark: SparkSession, data_dir: str, fallback=DEFAULT_START) -> DataFrame:
    """Earliest start over all sites, the date picker's lower bound."""
    return dashboard.earliest_start(dashboard.dashboard_sites(_sites(spark, data_dir)), fallback)


def completed_cohorts_display(spark: SparkSession, data_dir: str, start=DEFAULT_START) -> DataFrame:
    """Finished cohorts of the static report as its table shows them, latest actual end first."""
    return report.order_completed_latest_first(completed_cohorts_report(spark, data_dir, start))


# --- report runs -------------------------------------------------------------

def closed_quarter_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's default period: the closed quarter before its clock."""
    return run_source.closed_quarter_periods(_runs(spark, data_dir))


def parse_run_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's period and site type, with validity."""
    return run_source.parse_run_bounds(_runs(spark, data_dir))


def period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display and file-name labels of each valid run's period."""
    return run_source.period_labels(_runs(spark, data_dir))


def report_runs_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard office summary for every valid report run; skipped runs are written and logged."""
    runs = _runs(spark, data_dir)
    run_source.write_invalid_runs(runs, work_path(spark, "skipped_runs", uuid.uuid4().hex))
    return batch.office_summary_per_run(dashboard.dashboard_sites(_sites(spark, data_dir)), runs)


def completed_cohorts_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard finished-cohort table for every valid report run."""
    return batch.completed_cohorts_per_run(
        dashboard.dashboard_sites(_sites(spark, data_dir)), _runs(spark, data_dir))


def timeline_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard timeline for every valid report run."""
    return batch.timeline_per_run(
        dashboard.dashboard_sites(_sites(spark, data_dir)), _runs(spark, data_dir))


def office_selection_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map export points for every valid report run and its office selection."""
    return batch.export_points_per_run(
        dashboard.dashboard_sites(_sites(spark, data_dir)), _runs(spark, data_dir),
        _styles(spark, data_dir))


def report_runs_site_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard map, with country, for every valid report run and its office selection."""
    return batch.site_map_per_run(
        dashboard.dashboard_sites(_sites(spark, data_dir)), _runs(spark, data_dir),
        _styles(spark, data_dir))


def site_type_breakdown(spark: SparkSession, data_dir: str, start=DEFAULT_START) -> DataFrame:
    """Dashboard office summary for each site type at once."""
    return batch.office_summary_per_site_type(
        dashboard.dashboard_sites(_sites(spark, data_dir)), start)


def quarterly_office_history(spark: SparkSession, data_dir: str,
                             first_quarter: str = "2019-01-01",
                             last_quarter: str = "2026-10-01") -> DataFrame:
    """Static-report office summary for every quarter start in a range."""
    return batch.office_summary_per_quarter(
        report.clean_sites(_sites(spark, data_dir), first_quarter), first_quarter, last_quarter)


# --- planning and data quality -----------------------------------------------

def cohorts_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohorts and coaches that each office has at work at once."""
    return planning.cohorts_running(dashboard.dashboard_sites(_sites(spark, data_dir)))


def recognition_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites recognized per office and quarter, and how long it took them."""
    return planning.recognition_progress(dashboard.dashboard_sites(_sites(spark, data_dir)))


def site_map_tiles(spark: SparkSession, data_dir: str, start=DEFAULT_START, site_type: str = "all",
                   offices: Iterable[str] | None = None) -> DataFrame:
    """The dashboard map with one marker per office and tile, at every zoom level."""
    return planning.site_map_tiles(site_map_dashboard(spark, data_dir, start, site_type, offices))


def unreadable_site_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled cells that the reports cannot read and leave out."""
    return data_quality.unreadable_site_cells(_sites(spark, data_dir))


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Office, cohort and coach names that are probably one name typed in two ways."""
    return data_quality.name_variants(data_quality.named_sites(_sites(spark, data_dir)))


# --- workbooks ---------------------------------------------------------------

def workbook_office_summary(spark: SparkSession, data_dir: str,
                            start=DEFAULT_START) -> DataFrame:
    """Static-report office summary straight from landed workbook cells."""
    return workbook.office_summary(ingest_workbook_cells(_cells(spark, data_dir)), start)


def workbook_timeline_report(spark: SparkSession, data_dir: str,
                             start=DEFAULT_START) -> DataFrame:
    """Static-report cohort timeline straight from landed workbook cells."""
    return workbook.timeline(ingest_workbook_cells(_cells(spark, data_dir)), start)


def workbook_site_map(spark: SparkSession, data_dir: str, start=DEFAULT_START) -> DataFrame:
    """Static-report map counts straight from landed workbook cells."""
    return workbook.site_map(ingest_workbook_cells(_cells(spark, data_dir)),
                             _styles(spark, data_dir), start)


def workbook_completed_cohorts(spark: SparkSession, data_dir: str, start=DEFAULT_START) -> DataFrame:
    """Static-report finished cohorts straight from landed workbook cells."""
    return workbook.completed_cohorts(ingest_workbook_cells(_cells(spark, data_dir)), start)


def workbook_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells that the latest refresh of each workbook added, removed or changed."""
    return workbook_history.workbook_changes(_cells(spark, data_dir))


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Office figures of each report run as known when it was requested, and as known now."""
    return workbook_history.report_restatements(_cells(spark, data_dir), _runs(spark, data_dir))


# --- whole runs --------------------------------------------------------------

def static_report_refresh(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                          end=DEFAULT_END, out_dir: str | None = None,
                          as_of=None) -> DataFrame:
    """Whole static report: four tables written for the period; returns the summary.

    With ``start`` and ``end`` both None the period is the closed calendar
    quarter before ``as_of`` (default: today).
    """
    if start is None and end is None:
        start, end = closed_quarter_days(as_of or _dt.date.today())
    return refresh.static_report(spark, _sites(spark, data_dir), _styles(spark, data_dir),
                                 start=start, end=end,
                                 out_dir=out_dir or work_path(spark, "static_report", stable_token(data_dir)))


def interactive_report_refresh(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                               site_type: str = "all",
                               out_dir: str | None = None) -> DataFrame:
    """Whole dashboard data run: site records plus dashboard tables, written."""
    return refresh.interactive_report(spark, _sites(spark, data_dir), _styles(spark, data_dir),
                                      start=start, site_type=site_type,
                                      out_dir=out_dir or work_path(spark, "interactive_report", stable_token(data_dir)))


# --- streams -----------------------------------------------------------------

def office_summary_stream(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                          site_type: str = "all") -> DataFrame:
    """Dashboard office summary kept current as site rows land."""
    return site_stream.office_summary_stream(
        spark, table_path(data_dir, SITE_ROWS), start=start, site_type=site_type)


def site_map_stream(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                    site_type: str = "all") -> DataFrame:
    """Dashboard map counts kept current as site rows land."""
    return site_stream.site_map_stream(
        spark, table_path(data_dir, SITE_ROWS), _styles(spark, data_dir),
        start=start, site_type=site_type)


def completed_cohorts_stream(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                             site_type: str = "all") -> DataFrame:
    """Dashboard finished-cohort table kept current as site rows land."""
    return site_stream.completed_cohorts_stream(
        spark, table_path(data_dir, SITE_ROWS), start=start, site_type=site_type)


def workbook_refresh_stream(spark: SparkSession, data_dir: str, start=DEFAULT_START) -> DataFrame:
    """Static-report office summary kept current as workbook refreshes land; the other tables are written."""
    return workbook_stream.workbook_refresh_stream(
        spark, table_path(data_dir, SHEET_CELLS), _styles(spark, data_dir), start=start)
