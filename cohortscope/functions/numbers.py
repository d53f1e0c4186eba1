"""Numeric cell helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import _col

# Plain decimal text: optional sign, digits with an optional point and
# fraction (or a bare fraction), optional exponent. Rejects the suffixes and
# words (``1.5d``, ``NaN``, ``Infinity``) that a SQL cast would accept.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

_LONG_LIMIT = 9.2e18


def nan_to_null(c: Column | str) -> Column:
    """A double with NaN read as NULL."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def parse_number(c: Column | str) -> Column:
    """Text read as a double; anything that is not plain decimal text is NULL."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def truncate_to_long(c: Column | str) -> Column:
    """A double truncated toward zero; NULL when it does not fit a long."""
    c = _col(c)
    return F.when(F.abs(c) < F.lit(_LONG_LIMIT), c.cast("long"))


def finite_or_null(c: Column | str) -> Column:
    """A double with NaN and infinities read as NULL (JSON has no such numbers)."""
    c = _col(c)
    return F.when(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), c)
