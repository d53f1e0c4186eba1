"""Column names, header names and value vocabularies of the site table.

A *site* is one row of the programme roster: a place taking part in a
training cohort. Cohorts are keyed by (office, cohort_name, coach).
"""

from __future__ import annotations

# Cell texts that read as missing. These are the tokens a spreadsheet loader
# treats as "no value" by default; comparison is exact (case-sensitive, no
# trimming).
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Roster header text -> column name used throughout the library.
SITE_HEADERS = {
    "Office": "office",
    "Cohort Name": "cohort_name",
    "Coach": "coach",
    "Start": "start_date",
    "Planned End Date": "planned_end",
    "Actual End Date": "actual_end",
    "Date of Recognition": "recognition_date",
    "Implementation": "implementation",
    "Participants": "participants",
    "Completed": "completed",
    "Likelihood of Recognition": "likelihood",
    "City": "city",
    "State": "state",
    "COUNTRY": "country",
    "Latitude": "latitude",
    "Longitude": "longitude",
    "Date of last contact?": "last_contact",
    "Anticipated Recognition Date?": "anticipated_recognition",
    "Notes": "notes",
}

# The six columns that hold calendar dates.
DATE_COLUMNS = (
    "start_date", "planned_end", "actual_end", "recognition_date",
    "last_contact", "anticipated_recognition",
)

# Columns read as numbers from text cells.
NUMBER_TEXT_COLUMNS = ("latitude", "longitude")

# Free-text columns kept as typed (missing tokens become NULL).
TEXT_COLUMNS = (
    "office", "cohort_name", "coach", "implementation", "completed",
    "likelihood", "city", "state", "country",
)

# Raw roster columns in sheet order, as landed in ``site_rows``.
RAW_SITE_COLUMNS = (
    "office", "cohort_name", "coach", "start_date", "planned_end",
    "actual_end", "recognition_date", "implementation", "participants",
    "completed", "likelihood", "city", "state", "country", "latitude",
    "longitude", "last_contact", "anticipated_recognition", "notes",
)

# Typed site columns, in output order.
SITE_COLUMNS = (
    "row_id", "office", "cohort_name", "coach", "start_date", "planned_end",
    "actual_end", "recognition_date", "has_recognition_entry",
    "implementation", "participants", "completed", "likelihood", "city",
    "state", "country", "latitude", "longitude", "last_contact",
    "anticipated_recognition",
)

COHORT_KEYS = ("office", "cohort_name", "coach")
COMPLETED_KEYS = ("office", "cohort_name", "coach", "actual_end")
REPORT_PLACE_KEYS = ("office", "city", "state", "country", "latitude", "longitude")
EXPORT_PLACE_KEYS = ("office", "city", "state", "latitude", "longitude")

# Implementation values (exact) and the track each one stands for.
TRACK_IMPLEMENTATION = "Yes"
TRACK_TRAINING = "No"
TRACK_DROPOUT = "Dropout"
TRACKS = (TRACK_IMPLEMENTATION, TRACK_TRAINING, TRACK_DROPOUT)

# Site-type selector of the dashboard -> the implementation value it keeps.
SITE_TYPES = {"all": None, "yes": TRACK_IMPLEMENTATION, "no": TRACK_TRAINING}

COMPLETED_YES = "Yes"
UNKNOWN_LIKELIHOOD = "Unknown"
UNKNOWN_CITY = "Unknown City"
UNKNOWN_STATE = "Unknown State"

# Display fallbacks for offices without a style row.
FALLBACK_COLOR = "gray"
FALLBACK_LAYER = "BTO"
TOTAL_LABEL = "Total"

# Default report period: the first quarter of 2024.
DEFAULT_START = "2024-01-01"
DEFAULT_END = "2024-03-31"
