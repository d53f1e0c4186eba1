"""The same tables stated as plain SQL, for cross-checking with another engine.

Each constant is one self-contained statement (DuckDB dialect) over the landed
tables registered as views named ``site_rows``, ``sheet_cells``,
``office_styles`` and ``report_runs``. They state *what* a job returns in
the most direct way - one pass per parameter set, no pre-aggregation - so a
test can compare the Spark plan against them on small data. The typing rules
(missing tokens, sheet dates, plain numbers) are written once below as SQL
fragments and shared by every statement.
"""

from __future__ import annotations

from ..schema import DATE_COLUMNS, MISSING_TOKENS, NUMBER_TEXT_COLUMNS

START = "TIMESTAMP '2024-01-01'"

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _missing(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ({_TOKENS}))"


def _text(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _sheet_date(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({c}, '%m/%d/%Y') AS TIMESTAMP) END")


def _number(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({c} AS DOUBLE) END")


def _iso_day(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS TIMESTAMP) END")


def _typed_sites(recognition: str, fill_places: bool) -> str:
    rec = (f"NOT {_missing('recognition_date')}" if recognition == "entry"
           else f"({_sheet_date('recognition_date')}) IS NOT NULL")
    city, state = _text("city"), _text("state")
    if fill_places:
        city, state = f"coalesce({city}, 'Unknown City')", f"coalesce({state}, 'Unknown State')"
    return f"""SELECT row_id,
  {_text('office')} AS office, {_text('cohort_name')} AS cohort_name, {_text('coach')} AS coach,
  {_sheet_date('start_date')} AS start_date, {_sheet_date('planned_end')} AS planned_end,
  {_sheet_date('actual_end')} AS actual_end, {_sheet_date('recognition_date')} AS recognition_date,
  {rec} AS has_recognition_entry,
  {_text('implementation')} AS implementation,
  CASE WHEN isnan(participants) THEN NULL ELSE participants END AS participants,
  {_text('completed')} AS completed, {_text('likelihood')} AS likelihood,
  {city} AS city, {state} AS state, {_text('country')} AS country,
  {_number('latitude')} AS latitude, {_number('longitude')} AS longitude,
  {_sheet_date('last_contact')} AS last_contact,
  {_sheet_date('anticipated_recognition')} AS anticipated_recognition
FROM site_rows QUALIFY row_number() OVER (PARTITION BY row_id) = 1"""


REPORT_SITES = _typed_sites("entry", True)
DASHBOARD_SITES = _typed_sites("date", False)
LOADED_SITES = _typed_sites("entry", False)


def _site_type_ok(site_type: str) -> str:
    return (f"({site_type} = 'all' OR (implementation = 'Yes' AND {site_type} = 'yes') "
            f"OR (implementation = 'No' AND {site_type} = 'no'))")


def _report_rate(r: str, i: str) -> str:
    return (f"CASE WHEN {i} = 0 AND {r} = 0 THEN 'nan%' WHEN {i} = 0 THEN 'inf%' "
            f"ELSE CAST(CAST(round_even(CAST({r} AS DOUBLE) / {i} * 100, 0) AS BIGINT) AS VARCHAR) || '%' END")


def _dashboard_rate(r: str, i: str) -> str:
    return (f"CASE WHEN {i} = 0 THEN '0%' "
            f"ELSE CAST(CAST(round(CAST({r} AS DOUBLE) / {i} * 100) AS BIGINT) AS VARCHAR) || '%' END")


def _measures(recognized: str = "has_recognition_entry") -> str:
    return f"""CAST(count(*) FILTER (WHERE implementation = 'Yes') AS BIGINT) AS i,
    CAST(count(*) FILTER (WHERE implementation = 'No') AS BIGINT) AS t,
    CAST(count(*) FILTER (WHERE implementation = 'Dropout') AS BIGINT) AS d,
    coalesce(sum(participants), 0) AS p,
    CAST(count(*) FILTER (WHERE {recognized}) AS BIGINT) AS r"""


def _summary_select(src: str, rate, participants: str, group: str = "") -> str:
    g = f"{group}, " if group else ""
    return f"""SELECT {g}office, i AS implementation_sites, t AS training_sites, d AS dropout_sites,
  {participants.format('p')} AS total_participants, r AS recognized_sites,
  {rate('r', 'i')} AS recognized_pct, is_total FROM {src}"""


# --- loading and cleaning ----------------------------------------------------

LOAD_SITES = LOADED_SITES

PREPARE_SITES = f"SELECT * FROM ({REPORT_SITES}) WHERE planned_end >= {START}"

FILTER_SITES = f"""SELECT * REPLACE (recognition_date IS NOT NULL AS has_recognition_entry)
FROM ({DASHBOARD_SITES}) WHERE planned_end >= {START}"""

# --- static report -------------------------------------------------------------

SITE_MAP_REPORT = f"""WITH s AS ({PREPARE_SITES}),
c AS (SELECT office, city, state, country, latitude, longitude, count(*) AS site_count
      FROM s WHERE office IS NOT NULL AND country IS NOT NULL AND latitude IS NOT NULL
        AND longitude IS NOT NULL
      GROUP BY ALL)
SELECT c.office, city, state, country, latitude, longitude, site_count,
  5 + site_count AS radius, coalesce(o.color, 'gray') AS color,
  coalesce(o.map_layer, 'BTO') AS layer,
  printf('%s - %s, %s, %s: %d site(s) at (%.6f, %.6f)', c.office, city, state, country,
         site_count, latitude, longitude) AS label
FROM c LEFT JOIN office_styles o ON o.office = c.office"""

TIMELINE_REPORT = f"""WITH s AS ({PREPARE_SITES})
SELECT office, cohort_name, coach, min(start_date) AS start_date, max(planned_end) AS planned_end,
  strftime(min(start_date), '%Y-%m-%d') AS start_text,
  strftime(max(planned_end), '%Y-%m-%d') AS end_text,
  office || ': ' || cohort_name AS label
FROM s WHERE office IS NOT NULL AND cohort_name IS NOT NULL AND coach IS NOT NULL
GROUP BY office, cohort_name, coach"""


def _office_summary_report(sites: str) -> str:
    return f"""WITH s AS ({sites}),
per AS (SELECT office, {_measures()} FROM s WHERE office IS NOT NULL GROUP BY office),
kept AS (SELECT *, FALSE AS is_total FROM per WHERE i + t + d > 0),
tot AS (SELECT 'Total' AS office, CAST(coalesce(sum(i), 0) AS BIGINT) AS i,
          CAST(coalesce(sum(t), 0) AS BIGINT) AS t, CAST(coalesce(sum(d), 0) AS BIGINT) AS d,
          coalesce(sum(p), 0) AS p, CAST(coalesce(sum(r), 0) AS BIGINT) AS r, TRUE AS is_total
        FROM kept),
u AS (SELECT * FROM kept UNION ALL SELECT * FROM tot)
{_summary_select('u', _report_rate, 'CAST(trunc({}) AS BIGINT)')}"""


OFFICE_SUMMARY_REPORT = _office_summary_report(PREPARE_SITES)

COMPLETED_COHORTS_REPORT = f"""WITH s AS ({PREPARE_SITES}),
f AS (SELECT * FROM s WHERE actual_end IS NOT NULL AND office IS NOT NULL
        AND cohort_name IS NOT NULL AND coach IS NOT NULL),
l AS (SELECT office, cohort_name, coach, actual_end, likelihood, count(*) AS n, min(row_id) AS fr
      FROM f WHERE likelihood IS NOT NULL GROUP BY ALL),
h AS (SELECT office, cohort_name, coach, actual_end,
        string_agg(n || ' ' || likelihood, ', ' ORDER BY n DESC, fr) AS status FROM l GROUP BY ALL),
c AS (SELECT office, cohort_name, coach, actual_end,
        CAST(count(*) FILTER (WHERE completed = 'Yes') AS BIGINT) AS completed_sites
      FROM f GROUP BY ALL)
SELECT c.office, c.cohort_name, c.coach, c.actual_end, completed_sites,
  coalesce(h.status, '') AS recognition_status
FROM c LEFT JOIN h ON h.office = c.office AND h.cohort_name = c.cohort_name
  AND h.coach = c.coach AND h.actual_end = c.actual_end"""

STATIC_REPORT_REFRESH = OFFICE_SUMMARY_REPORT

# --- dashboard -----------------------------------------------------------------

SITE_MAP_DASHBOARD = f"""WITH s AS ({FILTER_SITES}),
c AS (SELECT office, city, state, country, latitude, longitude, count(*) AS site_count
      FROM s WHERE office IS NOT NULL GROUP BY ALL)
SELECT c.office, city, state, country, latitude, longitude, site_count,
  5 + site_count AS radius, coalesce(o.color, 'gray') AS color,
  printf('%s - %s, %s, %s: %d site(s)', c.office, coalesce(city, 'null'),
         coalesce(state, 'null'), coalesce(country, 'null'), site_count) AS label
FROM c LEFT JOIN office_styles o ON o.office = c.office
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND latitude <> 0 AND longitude <> 0"""

TIMELINE_DASHBOARD = f"""WITH s AS ({FILTER_SITES}),
g AS (SELECT office, cohort_name, coach, min(start_date) AS start_date,
        max(planned_end) AS planned_end FROM s GROUP BY ALL)
SELECT office, cohort_name, coach, start_date, planned_end,
  date_diff('millisecond', start_date, planned_end) AS duration_ms,
  strftime(start_date, '%Y-%m-%d') AS start_text, strftime(planned_end, '%Y-%m-%d') AS end_text,
  coalesce(office, 'null') || ': ' || coalesce(cohort_name, 'null') AS label
FROM g WHERE start_date IS NOT NULL AND planned_end IS NOT NULL"""

OFFICE_SUMMARY_DASHBOARD = f"""WITH s AS ({FILTER_SITES}),
per AS (SELECT office, {_measures(recognized='recognition_date IS NOT NULL')}, FALSE AS is_total
        FROM s GROUP BY office),
tot AS (SELECT 'Total' AS office, CAST(coalesce(sum(i), 0) AS BIGINT) AS i,
          CAST(coalesce(sum(t), 0) AS BIGINT) AS t, CAST(coalesce(sum(d), 0) AS BIGINT) AS d,
          coalesce(sum(p), 0) AS p, CAST(coalesce(sum(r), 0) AS BIGINT) AS r, TRUE AS is_total
        FROM per),
u AS (SELECT * FROM per UNION ALL SELECT * FROM tot)
{_summary_select('u', _dashboard_rate, 'CAST({} AS DOUBLE)')}"""

COMPLETED_COHORTS_DASHBOARD = f"""WITH s AS ({FILTER_SITES}),
f AS (SELECT *, coalesce(likelihood, 'Unknown') AS label FROM s WHERE actual_end IS NOT NULL),
l AS (SELECT office, cohort_name, coach, actual_end, label, count(*) AS n, min(row_id) AS fr,
        count(*) FILTER (WHERE completed = 'Yes') AS done
      FROM f GROUP BY ALL)
SELECT office, cohort_name, coach, actual_end, strftime(actual_end, '%Y-%m-%d') AS end_text,
  CAST(sum(done) AS BIGINT) AS completed_sites,
  string_agg(n || ' ' || label, ', ' ORDER BY fr) AS recognition_status
FROM l GROUP BY office, cohort_name, coach, actual_end"""

SITE_MAP_EXPORT = f"""WITH s AS ({FILTER_SITES}),
c AS (SELECT office, city, state, latitude, longitude, count(*) AS site_count
      FROM s WHERE office IS NOT NULL GROUP BY ALL)
SELECT c.office, city, state, latitude, longitude, site_count, 8 + 2 * site_count AS size,
  coalesce(o.color, 'gray') AS color,
  coalesce(city, 'null') || ', ' || coalesce(state, 'null') || ' (' || site_count || ')' AS label
FROM c LEFT JOIN office_styles o ON o.office = c.office
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND latitude <> 0 AND longitude <> 0"""

RECORD_COUNTS = f"""WITH s AS ({DASHBOARD_SITES}),
t AS (SELECT * FROM (VALUES ('all'), ('yes'), ('no')) v(site_type))
SELECT t.site_type, (SELECT CAST(count(*) AS BIGINT) FROM s) AS rows_loaded,
  CAST(count(s.row_id) AS BIGINT) AS rows_kept
FROM t LEFT JOIN s ON s.planned_end >= {START} AND {_site_type_ok('t.site_type')}
GROUP BY t.site_type"""

OFFICE_DOMAIN = f"""SELECT office, CAST(count(*) AS BIGINT) AS n_sites FROM ({DASHBOARD_SITES})
WHERE office IS NOT NULL GROUP BY office"""

EARLIEST_START = f"""SELECT coalesce(min(start_date), {START}) AS earliest_start,
  strftime(coalesce(min(start_date), {START}), '%Y-%m-%d') AS start_text FROM ({DASHBOARD_SITES})"""

OFFICE_SUMMARY_STREAM = OFFICE_SUMMARY_DASHBOARD
SITE_MAP_STREAM = SITE_MAP_DASHBOARD
COMPLETED_COHORTS_STREAM = COMPLETED_COHORTS_DASHBOARD

# --- report runs ---------------------------------------------------------------

CLOSED_QUARTER_PERIODS = """SELECT CAST(run_id AS BIGINT) AS run_id,
  CAST(date_trunc('quarter', as_of) - INTERVAL 3 MONTH AS TIMESTAMP) AS period_start,
  CAST(date_trunc('quarter', as_of) - INTERVAL 1 DAY AS TIMESTAMP) AS period_end
FROM report_runs"""

PARSE_RUN_BOUNDS = f"""WITH b AS (
  SELECT run_id, as_of, start_text IS NULL AND end_text IS NULL AS dflt,
    {_iso_day('start_text')} AS s, {_iso_day('end_text')} AS e,
    CASE WHEN coalesce(site_type, 'all') IN ('all', 'yes', 'no')
         THEN coalesce(site_type, 'all') END AS st
  FROM report_runs),
v AS (SELECT *, dflt OR (s IS NOT NULL AND e IS NOT NULL) AS ok FROM b)
SELECT CAST(run_id AS BIGINT) AS run_id,
  CASE WHEN dflt THEN CAST(date_trunc('quarter', as_of) - INTERVAL 3 MONTH AS TIMESTAMP)
       WHEN ok THEN s END AS period_start,
  CASE WHEN dflt THEN CAST(date_trunc('quarter', as_of) - INTERVAL 1 DAY AS TIMESTAMP)
       WHEN ok THEN e END AS period_end,
  st AS site_type, ok AND st IS NOT NULL AS valid
FROM v"""

PERIOD_LABELS = f"""SELECT run_id,
  strftime(period_start, '%Y%m%d') || '_to_' || strftime(period_end, '%Y%m%d') AS period_key,
  strftime(period_start, '%B %d, %Y') AS start_long, strftime(period_end, '%B %d, %Y') AS end_long,
  strftime(period_start, '%B %-d, %Y') AS start_short, strftime(period_end, '%B %-d, %Y') AS end_short
FROM ({PARSE_RUN_BOUNDS}) WHERE valid"""

_VALID_RUNS = f"""SELECT b.run_id, b.period_start, b.site_type, r.offices
FROM ({PARSE_RUN_BOUNDS}) b JOIN report_runs r ON r.run_id = b.run_id WHERE b.valid"""

REPORT_RUNS_BATCH = f"""WITH s AS ({DASHBOARD_SITES}), runs AS ({_VALID_RUNS}),
j AS (SELECT runs.run_id, s.* FROM runs JOIN s ON s.planned_end >= runs.period_start
        AND {_site_type_ok('runs.site_type')}),
per AS (SELECT run_id, office, {_measures(recognized='recognition_date IS NOT NULL')},
          FALSE AS is_total FROM j GROUP BY run_id, office),
tot AS (SELECT runs.run_id, 'Total' AS office, CAST(coalesce(sum(i), 0) AS BIGINT) AS i,
          CAST(coalesce(sum(t), 0) AS BIGINT) AS t, CAST(coalesce(sum(d), 0) AS BIGINT) AS d,
          coalesce(sum(p), 0) AS p, CAST(coalesce(sum(r), 0) AS BIGINT) AS r, TRUE AS is_total
        FROM runs LEFT JOIN per ON per.run_id = runs.run_id GROUP BY runs.run_id),
u AS (SELECT * FROM per UNION ALL SELECT * FROM tot)
{_summary_select('u', _dashboard_rate, 'CAST({} AS DOUBLE)', 'run_id')}"""

SITE_TYPE_BREAKDOWN = f"""WITH s AS ({FILTER_SITES}),
types AS (SELECT * FROM (VALUES ('all'), ('yes'), ('no')) v(site_type)),
j AS (SELECT types.site_type AS kind, s.* FROM types JOIN s ON {_site_type_ok('types.site_type')}),
per AS (SELECT kind, office, {_measures(recognized='recognition_date IS NOT NULL')},
          FALSE AS is_total FROM j GROUP BY kind, office),
tot AS (SELECT types.site_type AS kind, 'Total' AS office, CAST(coalesce(sum(i), 0) AS BIGINT) AS i,
          CAST(coalesce(sum(t), 0) AS BIGINT) AS t, CAST(coalesce(sum(d), 0) AS BIGINT) AS d,
          coalesce(sum(p), 0) AS p, CAST(coalesce(sum(r), 0) AS BIGINT) AS r, TRUE AS is_total
        FROM types LEFT JOIN per ON per.kind = types.site_type GROUP BY types.site_type),
u AS (SELECT * FROM per UNION ALL SELECT * FROM tot)
{_summary_select('u', _dashboard_rate, 'CAST({} AS DOUBLE)', 'kind AS site_type')}"""

QUARTERLY_OFFICE_HISTORY = f"""WITH s AS ({REPORT_SITES}),
q AS (SELECT CAST(generate_series AS TIMESTAMP) AS quarter_start
      FROM generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2026-10-01', INTERVAL 3 MONTH)),
j AS (SELECT q.quarter_start, s.* FROM q JOIN s ON s.planned_end >= q.quarter_start),
per AS (SELECT quarter_start, office, {_measures()} FROM j WHERE office IS NOT NULL
        GROUP BY quarter_start, office),
kept AS (SELECT *, FALSE AS is_total FROM per WHERE i + t + d > 0),
tot AS (SELECT q.quarter_start, 'Total' AS office, CAST(coalesce(sum(i), 0) AS BIGINT) AS i,
          CAST(coalesce(sum(t), 0) AS BIGINT) AS t, CAST(coalesce(sum(d), 0) AS BIGINT) AS d,
          coalesce(sum(p), 0) AS p, CAST(coalesce(sum(r), 0) AS BIGINT) AS r, TRUE AS is_total
        FROM q LEFT JOIN kept ON kept.quarter_start = q.quarter_start GROUP BY q.quarter_start),
u AS (SELECT * FROM kept UNION ALL SELECT * FROM tot)
{_summary_select('u', _report_rate, 'CAST(trunc({}) AS BIGINT)', 'quarter_start')}"""

TIMELINE_PER_RUN = f"""WITH s AS ({DASHBOARD_SITES}), runs AS ({_VALID_RUNS}),
j AS (SELECT runs.run_id, s.* FROM runs JOIN s ON s.planned_end >= runs.period_start
        AND {_site_type_ok('runs.site_type')}),
g AS (SELECT run_id, office, cohort_name, coach, min(start_date) AS start_date,
        max(planned_end) AS planned_end FROM j GROUP BY ALL)
SELECT run_id, office, cohort_name, coach, start_date, planned_end,
  date_diff('millisecond', start_date, planned_end) AS duration_ms,
  strftime(start_date, '%Y-%m-%d') AS start_text, strftime(planned_end, '%Y-%m-%d') AS end_text,
  coalesce(office, 'null') || ': ' || coalesce(cohort_name, 'null') AS label
FROM g WHERE start_date IS NOT NULL AND planned_end IS NOT NULL"""

COMPLETED_COHORTS_PER_RUN = f"""WITH s AS ({DASHBOARD_SITES}), runs AS ({_VALID_RUNS}),
j AS (SELECT runs.run_id, s.*, coalesce(s.likelihood, 'Unknown') AS label
      FROM runs JOIN s ON s.planned_end >= runs.period_start AND {_site_type_ok('runs.site_type')}
      WHERE s.actual_end IS NOT NULL),
l AS (SELECT run_id, office, cohort_name, coach, actual_end, label, count(*) AS n,
        min(row_id) AS fr, count(*) FILTER (WHERE completed = 'Yes') AS done
      FROM j GROUP BY ALL)
SELECT run_id, office, cohort_name, coach, actual_end, strftime(actual_end, '%Y-%m-%d') AS end_text,
  CAST(sum(done) AS BIGINT) AS completed_sites,
  string_agg(n || ' ' || label, ', ' ORDER BY fr) AS recognition_status
FROM l GROUP BY run_id, office, cohort_name, coach, actual_end"""

OFFICE_SELECTION_EXPORTS = f"""WITH s AS ({DASHBOARD_SITES}), runs AS ({_VALID_RUNS}),
j AS (SELECT runs.run_id, s.* FROM runs JOIN s ON s.planned_end >= runs.period_start
        AND {_site_type_ok('runs.site_type')}
        AND CASE WHEN runs.offices IS NULL THEN s.office IS NOT NULL
                 ELSE coalesce(list_contains(runs.offices, s.office), FALSE) END),
c AS (SELECT run_id, office, city, state, latitude, longitude, count(*) AS site_count
      FROM j GROUP BY ALL)
SELECT run_id, c.office, city, state, latitude, longitude, site_count,
  8 + 2 * site_count AS size, coalesce(o.color, 'gray') AS color,
  coalesce(city, 'null') || ', ' || coalesce(state, 'null') || ' (' || site_count || ')' AS label
FROM c LEFT JOIN office_styles o ON o.office = c.office
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND latitude <> 0 AND longitude <> 0"""

# --- workbooks -------------------------------------------------------------------

_HEADER_CASE = """CASE text_value WHEN 'Office' THEN 'office' WHEN 'Cohort Name' THEN 'cohort_name'
  WHEN 'Coach' THEN 'coach' WHEN 'Start' THEN 'start_date' WHEN 'Planned End Date' THEN 'planned_end'
  WHEN 'Actual End Date' THEN 'actual_end' WHEN 'Date of Recognition' THEN 'recognition_date'
  WHEN 'Implementation' THEN 'implementation' WHEN 'Participants' THEN 'participants'
  WHEN 'Completed' THEN 'completed' WHEN 'Likelihood of Recognition' THEN 'likelihood'
  WHEN 'City' THEN 'city' WHEN 'State' THEN 'state' WHEN 'COUNTRY' THEN 'country'
  WHEN 'Latitude' THEN 'latitude' WHEN 'Longitude' THEN 'longitude'
  WHEN 'Date of last contact?' THEN 'last_contact'
  WHEN 'Anticipated Recognition Date?' THEN 'anticipated_recognition' WHEN 'Notes' THEN 'notes' END"""


def _wb_date(name: str) -> str:
    v = (f"CASE WHEN cell_type = 'd' THEN CAST(date_value AS TIMESTAMP) "
         f"WHEN cell_type = 's' THEN {_sheet_date('text_value')} END")
    return f"max({v}) FILTER (WHERE name = '{name}') AS {name}"


def _wb_number(name: str) -> str:
    v = (f"CASE WHEN cell_type = 'n' AND NOT isnan(number_value) THEN number_value "
         f"WHEN cell_type = 's' THEN {_number('text_value')} END")
    return f"max({v}) FILTER (WHERE name = '{name}') AS {name}"


def _wb_text(name: str) -> str:
    v = f"CASE WHEN cell_type = 's' THEN {_text('text_value')} WHEN cell_type = 'b' THEN text_value END"
    return f"max({v}) FILTER (WHERE name = '{name}') AS {name}"


WORKBOOK_INGEST = f"""WITH f AS (SELECT DISTINCT file_name, fetch_id, fetched_at FROM sheet_cells),
latest AS (SELECT file_name, fetch_id FROM f
           QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY fetched_at DESC, fetch_id DESC) = 1),
cells AS (SELECT c.* FROM sheet_cells c JOIN latest USING (fetch_id)),
hdr AS (SELECT fetch_id, col, {_HEADER_CASE} AS name FROM cells WHERE sheet_row = 1 AND cell_type = 's'),
body AS (SELECT c.*, h.name FROM cells c LEFT JOIN hdr h USING (fetch_id, col) WHERE c.sheet_row > 1)
SELECT latest.file_name, CAST(sheet_row AS INTEGER) AS sheet_row,
  {_wb_text('office')}, {_wb_text('cohort_name')}, {_wb_text('coach')},
  {_wb_date('start_date')}, {_wb_date('planned_end')}, {_wb_date('actual_end')},
  {_wb_date('recognition_date')},
  coalesce(bool_or(NOT (cell_type = 's' AND {_missing('text_value')}))
           FILTER (WHERE name = 'recognition_date'), FALSE) AS has_recognition_entry,
  {_wb_text('implementation')}, {_wb_number('participants')}, {_wb_text('completed')},
  {_wb_text('likelihood')}, {_wb_text('city')}, {_wb_text('state')}, {_wb_text('country')},
  {_wb_number('latitude')}, {_wb_number('longitude')}, {_wb_date('last_contact')},
  {_wb_date('anticipated_recognition')}, {_wb_text('notes')}
FROM body JOIN latest USING (fetch_id) GROUP BY latest.file_name, sheet_row"""

_WORKBOOK_PREPARED = f"""SELECT * REPLACE (coalesce(city, 'Unknown City') AS city,
  coalesce(state, 'Unknown State') AS state)
FROM ({WORKBOOK_INGEST}) WHERE planned_end >= {START}"""

WORKBOOK_OFFICE_SUMMARY = _office_summary_report(_WORKBOOK_PREPARED)

WORKBOOK_TIMELINE_REPORT = TIMELINE_REPORT.replace(f"WITH s AS ({PREPARE_SITES})",
                                                  f"WITH s AS ({_WORKBOOK_PREPARED})")

WORKBOOK_SITE_MAP = SITE_MAP_REPORT.replace(f"WITH s AS ({PREPARE_SITES})",
                                            f"WITH s AS ({_WORKBOOK_PREPARED})")

# --- refreshed workbooks -----------------------------------------------------------

WORKBOOK_CHANGES = """WITH f AS (SELECT DISTINCT file_name, fetch_id, fetched_at FROM sheet_cells),
nth AS (SELECT file_name, fetch_id,
          row_number() OVER (PARTITION BY file_name ORDER BY fetched_at DESC, fetch_id DESC) AS nth FROM f),
hdr AS (SELECT fetch_id, text_value AS header, min(col) AS col FROM sheet_cells
        WHERE sheet_row = 1 AND cell_type = 's' AND text_value IS NOT NULL GROUP BY ALL),
c AS (SELECT n.nth, n.file_name, CAST(c.sheet_row AS INTEGER) AS sheet_row, h.header, c.cell_type,
        c.text_value, c.number_value, CAST(c.date_value AS TIMESTAMP) AS date_value
      FROM sheet_cells c JOIN nth n USING (fetch_id) JOIN hdr h USING (fetch_id, col) WHERE c.sheet_row > 1),
b AS (SELECT * FROM c WHERE nth = 2),
a AS (SELECT * FROM c WHERE nth = 1 AND file_name IN (SELECT file_name FROM nth WHERE nth = 2))
SELECT coalesce(a.file_name, b.file_name) AS file_name, coalesce(a.sheet_row, b.sheet_row) AS sheet_row,
  coalesce(a.header, b.header) AS header,
  CASE WHEN b.file_name IS NULL THEN 'added' WHEN a.file_name IS NULL THEN 'removed' ELSE 'changed' END AS change,
  b.cell_type AS before_type, b.text_value AS before_text, b.number_value AS before_number, b.date_value AS before_date,
  a.cell_type AS after_type, a.text_value AS after_text, a.number_value AS after_number, a.date_value AS after_date
FROM b FULL JOIN a ON a.file_name = b.file_name AND a.sheet_row = b.sheet_row AND a.header = b.header
WHERE a.cell_type IS DISTINCT FROM b.cell_type OR a.text_value IS DISTINCT FROM b.text_value
  OR a.number_value IS DISTINCT FROM b.number_value OR a.date_value IS DISTINCT FROM b.date_value"""

_EVERY_FETCH = (WORKBOOK_INGEST
                .replace("QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY fetched_at DESC, fetch_id DESC) = 1", "")
                .replace("SELECT latest.file_name", "SELECT latest.fetch_id, latest.file_name")
                .replace("GROUP BY latest.file_name", "GROUP BY latest.fetch_id, latest.file_name"))


def _summary_of_runs(fetched: str) -> str:
    """Static-report office summary of each run, over each workbook's latest fetch that meets a condition."""
    return f"""WITH seen AS (SELECT runs.run_id, runs.period_start, f.fetch_id FROM runs
  JOIN (SELECT DISTINCT file_name, fetch_id, fetched_at FROM sheet_cells) f ON {fetched}
  QUALIFY row_number() OVER (PARTITION BY runs.run_id, f.file_name ORDER BY f.fetched_at DESC, f.fetch_id DESC) = 1),
per AS (SELECT seen.run_id, office, {_measures()} FROM seen JOIN sites USING (fetch_id)
        WHERE sites.planned_end >= seen.period_start AND office IS NOT NULL GROUP BY ALL),
kept AS (SELECT *, FALSE AS is_total FROM per WHERE i + t + d > 0),
tot AS (SELECT runs.run_id, 'Total' AS office, CAST(coalesce(sum(i), 0) AS BIGINT) AS i,
          CAST(coalesce(sum(t), 0) AS BIGINT) AS t, CAST(coalesce(sum(d), 0) AS BIGINT) AS d,
          coalesce(sum(p), 0) AS p, CAST(coalesce(sum(r), 0) AS BIGINT) AS r, TRUE AS is_total
        FROM runs LEFT JOIN kept ON kept.run_id = runs.run_id GROUP BY runs.run_id),
u AS (SELECT * FROM kept UNION ALL SELECT * FROM tot)
{_summary_select('u', _report_rate, 'CAST(trunc({}) AS BIGINT)', 'run_id')}"""


_FIGURES = ("implementation_sites", "training_sites", "dropout_sites", "total_participants", "recognized_sites",
            "recognized_pct")

REPORT_RESTATEMENTS = f"""WITH sites AS MATERIALIZED ({_EVERY_FETCH}),
runs AS MATERIALIZED (SELECT v.run_id, v.period_start, r.requested_at FROM ({_VALID_RUNS}) v JOIN report_runs r USING (run_id)),
a AS ({_summary_of_runs('f.fetched_at <= runs.requested_at')}),
b AS ({_summary_of_runs('TRUE')})
SELECT coalesce(a.run_id, b.run_id) AS run_id, coalesce(a.office, b.office) AS office,
  coalesce(a.is_total, b.is_total) AS is_total,
  {", ".join(f"a.{c} AS {c}_then, b.{c} AS {c}_now" for c in _FIGURES)},
  {" OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in _FIGURES)} AS changed
FROM a FULL JOIN b ON a.run_id = b.run_id AND a.office = b.office AND a.is_total = b.is_total"""

# --- planning and data quality ---------------------------------------------------------

UNREADABLE_SITE_CELLS = " UNION ALL ".join(
    f"""SELECT DISTINCT row_id, source_file, CAST(sheet_row AS INTEGER) AS sheet_row, '{c}' AS column_name, {c} AS raw_text
FROM site_rows WHERE NOT {_missing(c)} AND ({readable}) IS NULL"""
    for c, readable in {**{c: _sheet_date(c) for c in DATE_COLUMNS}, **{c: _number(c) for c in NUMBER_TEXT_COLUMNS},
                        "implementation": "CASE WHEN implementation IN ('Yes', 'No', 'Dropout') THEN 1 END"}.items())

COHORTS_RUNNING = f"""WITH spans AS (SELECT office, cohort_name, coach, min(start_date) AS s, max(planned_end) AS e
  FROM ({DASHBOARD_SITES}) GROUP BY ALL HAVING min(start_date) <= max(planned_end)),
offices AS (SELECT office, min(s) AS s, max(e) AS e FROM spans GROUP BY office),
days AS (SELECT office, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS TIMESTAMP) AS day FROM offices),
n AS (SELECT d.office, d.day, count(x.s) AS cohorts, count(DISTINCT x.coach) AS coaches
      FROM days d LEFT JOIN spans x ON x.office IS NOT DISTINCT FROM d.office AND d.day BETWEEN x.s AND x.e GROUP BY ALL),
g AS (SELECT *, day - INTERVAL 1 DAY * row_number() OVER (PARTITION BY office, cohorts, coaches ORDER BY day) AS stretch FROM n)
SELECT office, min(day) AS from_day, max(day) AS to_day, cohorts AS running_cohorts, coaches AS running_coaches
FROM g GROUP BY office, cohorts, coaches, stretch"""

RECOGNITION_PROGRESS = f"""WITH s AS (SELECT *, CAST(date_trunc('quarter', recognition_date) AS TIMESTAMP) AS q
  FROM ({DASHBOARD_SITES}) WHERE office IS NOT NULL AND recognition_date IS NOT NULL),
quarters AS (SELECT office, CAST(unnest(generate_series(min(q), (SELECT max(q) FROM s), INTERVAL 3 MONTH)) AS TIMESTAMP) AS q
             FROM s GROUP BY office)
SELECT quarters.office, quarters.q AS quarter_start, count(s.row_id) AS recognized_sites,
  CAST(sum(count(s.row_id)) OVER (PARTITION BY quarters.office ORDER BY quarters.q) AS BIGINT) AS running_total,
  median(date_diff('day', s.start_date, s.recognition_date)) AS median_days
FROM quarters LEFT JOIN s ON s.office = quarters.office AND s.q = quarters.q GROUP BY quarters.office, quarters.q"""

SITE_MAP_TILES = f"""WITH m AS (SELECT *, least(greatest(latitude, -85.0511287798), 85.0511287798) AS lat,
    least(greatest(longitude, -180), 180) AS lon FROM ({SITE_MAP_DASHBOARD})),
z AS (SELECT CAST(unnest(range(20)) AS INTEGER) AS zoom),
t AS (SELECT *, pow(2, zoom) AS n FROM m, z),
p AS (SELECT *, floor(n * (lon + 180) / 360) AS x,
        floor(n * (1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2) AS y FROM t)
SELECT zoom, CAST(least(greatest(x, 0), n - 1) AS INTEGER) AS tile_x, CAST(least(greatest(y, 0), n - 1) AS INTEGER) AS tile_y,
  office, CAST(sum(site_count) AS BIGINT) AS site_count, sum(lat * site_count) / sum(site_count) AS latitude,
  sum(lon * site_count) / sum(site_count) AS longitude, color
FROM p GROUP BY zoom, tile_x, tile_y, office, color"""

# Job name -> statement, for the jobs whose result a flat SQL statement states.
BY_JOB = {
    "load_sites": LOAD_SITES,
    "prepare_sites": PREPARE_SITES,
    "filter_sites": FILTER_SITES,
    "site_map_report": SITE_MAP_REPORT,
    "timeline_report": TIMELINE_REPORT,
    "office_summary_report": OFFICE_SUMMARY_REPORT,
    "completed_cohorts_report": COMPLETED_COHORTS_REPORT,
    "static_report_refresh": STATIC_REPORT_REFRESH,
    "site_map_dashboard": SITE_MAP_DASHBOARD,
    "timeline_dashboard": TIMELINE_DASHBOARD,
    "office_summary_dashboard": OFFICE_SUMMARY_DASHBOARD,
    "completed_cohorts_dashboard": COMPLETED_COHORTS_DASHBOARD,
    "site_map_export": SITE_MAP_EXPORT,
    "record_counts": RECORD_COUNTS,
    "office_domain": OFFICE_DOMAIN,
    "earliest_start": EARLIEST_START,
    "office_summary_stream": OFFICE_SUMMARY_STREAM,
    "site_map_stream": SITE_MAP_STREAM,
    "completed_cohorts_stream": COMPLETED_COHORTS_STREAM,
    "closed_quarter_periods": CLOSED_QUARTER_PERIODS,
    "parse_run_bounds": PARSE_RUN_BOUNDS,
    "period_labels": PERIOD_LABELS,
    "report_runs_batch": REPORT_RUNS_BATCH,
    "site_type_breakdown": SITE_TYPE_BREAKDOWN,
    "quarterly_office_history": QUARTERLY_OFFICE_HISTORY,
    "timeline_per_run": TIMELINE_PER_RUN,
    "completed_cohorts_per_run": COMPLETED_COHORTS_PER_RUN,
    "office_selection_exports": OFFICE_SELECTION_EXPORTS,
    "workbook_ingest": WORKBOOK_INGEST,
    "workbook_office_summary": WORKBOOK_OFFICE_SUMMARY,
    "workbook_site_map": WORKBOOK_SITE_MAP,
    "workbook_timeline_report": WORKBOOK_TIMELINE_REPORT,
    "workbook_refresh_stream": WORKBOOK_OFFICE_SUMMARY,
    "workbook_changes": WORKBOOK_CHANGES,
    "report_restatements": REPORT_RESTATEMENTS,
    "unreadable_site_cells": UNREADABLE_SITE_CELLS,
    "cohorts_running": COHORTS_RUNNING,
    "recognition_progress": RECOGNITION_PROGRESS,
}
