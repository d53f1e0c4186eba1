"""Text cell helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import MISSING_TOKENS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when the cell is NULL or exactly one of the missing tokens."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def missing_to_null(c: Column | str) -> Column:
    """The cell text, or NULL when it reads as missing. Other text is kept exactly."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)
