"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("site_rows", "sheet_cells", "office_styles", "report_runs")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def diff_results(spark_df, data_dir: str, sql: str, limit: int = 5) -> list[str]:
    """Differences between the Spark frame and the SQL result (empty when equal)."""
    s_cols = spark_df.columns
    s_rows = [tuple(_norm(r[c]) for c in s_cols) for r in spark_df.collect()]
    d_cols, d_raw = duckdb_rows(data_dir, sql)
    problems = []
    if [c.lower() for c in d_cols] != [c.lower() for c in s_cols]:
        problems.append(f"columns differ: spark {s_cols} vs sql {d_cols}")
        return problems
    d_rows = [tuple(_norm(v) for v in r) for r in d_raw]
    a, b = Counter(s_rows), Counter(d_rows)
    only_s, only_d = a - b, b - a
    if only_s or only_d:
        problems.append(f"rows: spark {len(s_rows)} vs sql {len(d_rows)}; "
                        f"{sum(only_s.values())} only in spark, {sum(only_d.values())} only in sql")
        for r in list(only_s)[:limit]:
            problems.append(f"  spark only: {r}")
        for r in list(only_d)[:limit]:
            problems.append(f"  sql only:   {r}")
    return problems
