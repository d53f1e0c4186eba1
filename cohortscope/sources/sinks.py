"""Writers for report outputs.

Spark's output committer only publishes files when the job commits, so a
stopped run leaves no partial files in the target. By default a writer refuses
a target that already exists; the report runs pass ``mode="overwrite"`` for
the output folders they name themselves, so a re-run replaces its previous
output instead of appending to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_csv(df: DataFrame, path: str, *, single_file: bool = False,
              mode: str = "errorifexists") -> None:
    """CSV with a header row; text is written exactly (no trimming of blanks).

    ``single_file`` is for small, bounded tables only.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode(mode).option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss").csv(path))


def write_json_lines(df: DataFrame, path: str, column: str = "record",
                     mode: str = "errorifexists") -> None:
    """One JSON document per line, taken from a string column, in gzip files.

    Every line repeats the member names, so plain text would take several times the space.
    """
    df.select(column).write.mode(mode).option("compression", "gzip").text(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Parquet table."""
    df.write.mode(mode).parquet(path)
