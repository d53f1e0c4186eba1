"""Every job with a SQL statement agrees with DuckDB on the small and the odd tables."""

from __future__ import annotations

import os

import pytest
from compare import diff_results

from cohortscope import jobs
from cohortscope.plans.sql_equivalents import BY_JOB

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_job_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    if not os.path.exists(f"{data_dir}/site_rows.parquet"):
        pytest.skip(f"no {folder} tables")
    problems = diff_results(getattr(jobs, name)(spark, data_dir), data_dir, BY_JOB[name])
    assert not problems, "\n".join(problems)
