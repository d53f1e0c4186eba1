"""Cutting long lineages through the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import shared_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the folder that ``spark.checkpoint.dir`` names.

    The copy lies on shared storage, so losing an executor costs a re-read and
    not a recomputation.
    """
    sc = df.sparkSession.sparkContext
    folder = shared_dir(df.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return df.checkpoint()
