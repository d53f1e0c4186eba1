"""Session settings and the shared working folder.

Jobs that cut lineage, keep streaming state or write report files put them
under the folder the cluster names in ``spark.checkpoint.dir``. That folder
must be on shared storage (HDFS, S3, ...) so that any executor, and a
restarted driver, can read what was written.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings this library is tuned for; ``build_session`` applies them and
# ``recommended_conf`` lists them for cluster configs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cohortscope",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings (extra ``conf`` wins)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the SparkContext).

    Raises when nothing is configured: a folder of one machine would be lost with it.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(it holds checkpoints, stream state and report outputs)")
    return path.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A stable sub-folder of the shared folder for this library's outputs."""
    return "/".join([shared_dir(spark), "cohortscope", *parts])


def stable_token(*values: object) -> str:
    """Short, stable hash naming a folder after its inputs (source, parameters)."""
    text = "\x1f".join(repr(v) for v in values)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]
