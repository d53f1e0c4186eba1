"""cohortscope: training-programme site analytics on Spark.

From a roster of participating sites it cleans dates and coordinates, filters
by period, track and office, and computes site counts by place, cohort
timelines, per-office summaries with totals and recognition rates, and
finished-cohort breakdowns - as lazy DataFrames built from Spark's own
expressions. ``cohortscope.jobs`` holds one job per table; the packages below
hold the pieces they are built from.
"""

__version__ = "0.1.0"
