"""Date parsing and formatting.

Roster dates are typed by hand as ``M/D/YYYY`` text. Everything is naive
(no time zone): values are ``timestamp_ntz`` at midnight.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import _col

SHEET_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
ISO_DAY_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def sheet_date(c: Column | str) -> Column:
    """``M/D/YYYY`` text naming a real day, as that day at midnight; else NULL."""
    c = _col(c)
    day = F.when(c.rlike(SHEET_DATE_PATTERN), F.try_to_date(c, "M/d/yyyy"))
    return day.cast("timestamp_ntz")


def iso_day(c: Column | str) -> Column:
    """``YYYY-MM-DD`` text naming a real day, at midnight; else NULL."""
    c = _col(c)
    day = F.when(c.rlike(ISO_DAY_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
    return day.cast("timestamp_ntz")


def day_literal(value: str | _dt.date | _dt.datetime) -> Column:
    """A period bound as a ``timestamp_ntz`` literal; a bad bound raises."""
    if isinstance(value, _dt.datetime):
        value = value.date()
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value.isoformat()).cast("date").cast("timestamp_ntz")


def to_day(value: str | _dt.date | _dt.datetime) -> _dt.date:
    """A period bound as a ``datetime.date``; a bad bound raises ``ValueError``."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)


def closed_quarter_start(as_of: Column | str) -> Column:
    """First day of the calendar quarter before the one holding ``as_of``."""
    q = F.trunc(F.to_date(_col(as_of)), "quarter")
    return F.add_months(q, -3).cast("timestamp_ntz")


def closed_quarter_end(as_of: Column | str) -> Column:
    """Last day of the calendar quarter before the one holding ``as_of``."""
    q = F.trunc(F.to_date(_col(as_of)), "quarter")
    return F.date_sub(q, 1).cast("timestamp_ntz")


def day_text(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text; NULL stays NULL."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def iso_datetime_text(c: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` text; NULL stays NULL."""
    return F.date_format(_col(c), "yyyy-MM-dd'T'HH:mm:ss")


def period_key(start: Column | str, end: Column | str) -> Column:
    """File-name key of a period, such as ``20250701_to_20250930``."""
    return F.concat(
        F.date_format(_col(start), "yyyyMMdd"), F.lit("_to_"),
        F.date_format(_col(end), "yyyyMMdd"),
    )


def long_date(c: Column | str) -> Column:
    """``July 01, 2025``: month name, two-digit day, year."""
    return F.date_format(_col(c), "MMMM dd, yyyy")


def short_date(c: Column | str) -> Column:
    """``July 1, 2025``: month name, unpadded day, year."""
    return F.date_format(_col(c), "MMMM d, yyyy")


def span_ms(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in milliseconds; negative when the end comes first."""
    return F.timestamp_diff("MILLISECOND", _col(start), _col(end))


def closed_quarter_days(as_of: _dt.date | _dt.datetime) -> tuple[_dt.date, _dt.date]:
    """The calendar quarter before the one holding ``as_of``: (first day, last day)."""
    day = as_of.date() if isinstance(as_of, _dt.datetime) else as_of
    first_month = 3 * ((day.month - 1) // 3) + 1
    this_quarter = _dt.date(day.year, first_month, 1)
    end = this_quarter - _dt.timedelta(days=1)
    return _dt.date(end.year, end.month - 2, 1), end


def period_key_text(start: str | _dt.date, end: str | _dt.date) -> str:
    """Driver-side file-name key of a period (for naming output files)."""
    s, e = to_day(start), to_day(end)
    return f"{s:%Y%m%d}_to_{e:%Y%m%d}"
