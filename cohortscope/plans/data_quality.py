"""What the reports cannot read, and names that were probably typed in two ways.

Both tables let offices correct their sheets: the reports leave such cells out
without a word, and split the counts of one cohort over its spellings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import sheet_date
from ..functions.numbers import parse_number
from ..functions.text import is_missing, missing_to_null
from ..operators.aggregates import distinct_sites
from ..schema import COHORT_KEYS, DATE_COLUMNS, NUMBER_TEXT_COLUMNS, TRACKS

#: Shorter names are too often different ones to be told apart by a single character.
LEAST_LENGTH = 8


def unreadable_site_cells(raw: DataFrame) -> DataFrame:
    """Each filled cell of ``site_rows`` that is no date, number or track where one is expected.

    One scan checks all columns; only failing cells are de-duplicated and shuffled.
    """
    readable = {
        **{name: sheet_date(name).isNotNull() for name in DATE_COLUMNS},
        **{name: parse_number(name).isNotNull() for name in NUMBER_TEXT_COLUMNS},
        "implementation": F.col("implementation").isin(*TRACKS),
    }
    cells = F.array(*[F.when(~is_missing(name) & ~ok, F.struct(F.lit(name).alias("column_name"), F.col(name).alias("raw_text")))
                      for name, ok in readable.items()])
    return (raw.select("row_id", "source_file", "sheet_row", F.explode(F.array_compact(cells)).alias("cell"))
            .select("row_id", "source_file", "sheet_row", "cell.column_name", "cell.raw_text").distinct())


def folded(name: Column | str) -> Column:
    """A name in lower case, without white space at its ends and with single spaces inside."""
    return F.regexp_replace(F.regexp_replace(F.lower(name), r"^[ \t\r\n]+|[ \t\r\n]+\z", ""), r"[ \t\r\n]+", " ")


def _name_counts(sites: DataFrame, unique: bool) -> DataFrame:
    """Sites for each different value of office, cohort and coach."""
    names = distinct_sites(sites, list(COHORT_KEYS), unique=unique)
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in COHORT_KEYS])
    return (names.select(F.explode(cells).alias("cell")).select("cell.*").where("value IS NOT NULL")
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("folded", folded("value")))


def _one_edit_apart(names: DataFrame) -> DataFrame:
    """Pairs of names (``column_name``, ``left``, ``right``) that differ by one character or a swap of neighbours.

    Two such names become equal when a character is dropped from one or from both.
    So every name is listed under itself and under each text that lacks one of its
    characters, and only names under one text are compared. Digits must be the same.
    """
    def without(place: Column) -> Column:
        rest = F.concat(F.substring("folded", F.lit(1), place - 1), F.substring("folded", place + 1, F.length("folded")))
        text = F.when(place == 0, F.col("folded")).otherwise(rest)
        return F.struct(place.alias("place"), F.substring("folded", place, F.lit(1)).alias("dropped"),
                        F.xxhash64(text).alias("x"), F.xxhash64(F.lit(1), text).alias("y"))

    texts = F.transform(F.sequence(F.lit(0), F.length("folded")), without)
    listed = names.select("column_name", "folded", F.regexp_replace("folded", "[^0-9]", "").alias("digits"),
                          F.explode(texts).alias("t")).select("column_name", "folded", "digits", "t.*")
    left, right = (listed.withColumnsRenamed({"folded": side, "place": f"{side}_place", "dropped": f"{side}_dropped"})
                   for side in ("left", "right"))
    swapped = (F.abs(F.col("left_place") - F.col("right_place")) == 1) & (F.col("left_dropped") == F.col("right_dropped"))
    one_edit = F.expr("left_place = 0 OR right_place = 0 OR left_place = right_place") | swapped
    return (left.join(right, ["column_name", "digits", "x", "y"]).where(F.expr("left < right") & one_edit)
            .select("column_name", "left", "right").distinct())


def name_variants(sites: DataFrame, *, least_length: int = LEAST_LENGTH, unique: bool = False) -> DataFrame:
    """Pairs of office, cohort or coach names that probably mean the same, the more frequent one first.

    Names pair if only case or white space tells them apart, or, from ``least_length``
    characters on, one edit besides. Work grows with the number of different names
    and the square of a name's length, which a spreadsheet cell bounds.
    """
    counts = _name_counts(sites, unique)
    forms = counts.select("column_name", "folded").distinct()
    apart = _one_edit_apart(forms.where(F.length("folded") >= least_length))
    same = forms.select("column_name", F.col("folded").alias("left"), F.col("folded").alias("right"))
    one, other = (counts.select("column_name", F.col("folded").alias(side), F.struct((-F.col("n")).alias("n"), "value").alias(f"{side}_name"))
                  for side in ("left", "right"))
    pairs = (same.union(apart).join(one, ["column_name", "left"]).join(other, ["column_name", "right"])
             .where(F.expr("left != right OR left_name < right_name"))
             .select("column_name", F.least("left_name", "right_name").alias("more"), F.greatest("left_name", "right_name").alias("less")))
    return pairs.select("column_name", F.col("more.value").alias("name"), F.col("less.value").alias("other_name"),
                        (-F.col("more.n")).alias("n_sites"), (-F.col("less.n")).alias("other_sites"))


def named_sites(raw: DataFrame) -> DataFrame:
    """Office, cohort and coach of each landed site row, missing cells as NULL."""
    return raw.select("row_id", *[missing_to_null(c).alias(c) for c in COHORT_KEYS])
