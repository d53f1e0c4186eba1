"""Dashboard tables kept current while site rows keep landing.

Site rows land as Parquet files in a folder, in any order of ``loaded_at``,
some hundreds of days late, some delivered twice. Each stream:

1. reads the landing folder with the file source (new files per micro-batch),
2. types and filters rows with the same expressions as the batch dashboard,
3. drops repeated ``row_id`` with streaming de-duplication (state holds the
   row ids seen; no watermark, because no row may be dropped for lateness),
4. keeps running aggregates per group in the state store (update mode),
5. writes each micro-batch's changed groups to ``<sink>/batch=<id>``.

A replayed micro-batch overwrites its own folder, so the sink is exactly-once
together with the checkpoint; a stopped stream resumes from the checkpoint
without losing or double counting rows. Reading the current table takes the
latest value of every group over the latest snapshot and the batches after it,
then applies the display rules (totals, rates, labels) in batch - those are
second-level aggregates that a single streaming aggregation cannot carry.
Snapshots (``<root>/snapshot/upto=<id>``) hold the merged table up to a batch,
so reading stays proportional to the groups plus recent changes, not to the
stream's age.

State and sink live under the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.labels import dashboard_point_label, marker_radius
from ..functions.rates import dashboard_rate
from ..operators.aggregates import breakdown, order_summary, with_total_row
from ..operators.filters import active_since_condition, plottable_condition, site_type_condition
from ..plans import dashboard
from ..schema import (
    COMPLETED_KEYS, COMPLETED_YES, REPORT_PLACE_KEYS, TRACK_DROPOUT, TRACK_IMPLEMENTATION,
    TRACK_TRAINING, UNKNOWN_LIKELIHOOD,
)
from ..session import RECOMMENDED_CONF, stable_token, work_path
from ..sources.sites import LANDED_SITE_ROWS_SCHEMA, typed_site_columns
from ..sources.styles import with_office_style


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def landed_state(spark: SparkSession, path: str) -> tuple[str, ...]:
    """What tells one delivery of a single landed file from another that replaces it.

    Files in a landing folder never change once they have landed, so a folder is
    told by its path alone.
    """
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    status = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath)
    return (path,) if status.isDirectory() else (path, str(status.getModificationTime()), str(status.getLen()))


def landed_schema(spark: SparkSession, path: str, recursive: bool,
                  declared: T.StructType = LANDED_SITE_ROWS_SCHEMA) -> T.StructType:
    """Schema of the landed files; the ``declared`` one before any file lands."""
    try:
        return (spark.read.option("recursiveFileLookup", str(recursive).lower())
                .parquet(path).schema)
    except Exception as exc:
        if "UNABLE_TO_INFER_SCHEMA" not in str(exc) and "PATH_NOT_FOUND" not in str(exc):
            raise
        return declared


def read_site_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                     declared: T.StructType = LANDED_SITE_ROWS_SCHEMA) -> DataFrame:
    """Landed rows as a stream, site rows unless another schema is ``declared``.

    ``path`` is a landing folder (deliveries may sit in sub-folders) or one file.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        schema = landed_schema(spark, path, True, declared)
        return reader.schema(schema).option("recursiveFileLookup", "true").parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    schema = landed_schema(spark, path, False, declared)
    return reader.schema(schema).option("pathGlobFilter", name).parquet(folder or ".")


# Version of the state and sink layout; a new layout starts from fresh folders
# instead of resuming state it cannot read.
STATE_VERSION = 2

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

# Committed batches after the latest snapshot that trigger a new snapshot.
SNAPSHOT_EVERY = 50


def child_ids(spark: SparkSession, folder: str, prefix: str,
               committed: bool = False) -> list[int]:
    """Ids ``N`` of the ``<prefix>=N`` sub-folders (with ``_SUCCESS`` when ``committed``)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith(prefix + "=")):
            continue
        if committed and not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


class SiteStream:
    """One running aggregate over landed site rows, with its state and sink."""

    def __init__(self, spark: SparkSession, name: str, source: str, params: Sequence[object],
                 keys: Sequence[str], schema: T.StructType,
                 build: Callable[[DataFrame], DataFrame], base_dir: str | None = None,
                 max_files_per_trigger: int | None = None):
        self.spark = spark
        self.name = name
        self.source = source
        self.keys = list(keys)
        self.schema = schema
        self.build = build
        self.max_files_per_trigger = max_files_per_trigger
        root = base_dir or work_path(spark, "streams", name,
                                     stable_token(STATE_VERSION, *landed_state(spark, source), *params))
        self.checkpoint = f"{root}/checkpoint"
        self.sink = f"{root}/sink"

    def start(self, *, available_now: bool = True, processing_time: str | None = None):
        """Starts the stream; ``available_now`` processes what has landed, then stops."""
        self.spark.conf.set(STATE_STORE, RECOMMENDED_CONF[STATE_STORE])  # keeps the ids seen out of memory
        rows = read_site_stream(self.spark, self.source, self.max_files_per_trigger)
        aggregated = self.build(rows)
        sink = self.sink
        stream = self

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")
            if batch_id > 0 and batch_id % SNAPSHOT_EVERY == 0:
                stream.snapshot()

        writer = (aggregated.writeStream.outputMode("update")
                  .option("checkpointLocation", self.checkpoint)
                  .foreachBatch(write_batch))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def run_available(self) -> None:
        """Processes every landed file not yet seen, then returns."""
        query = self.start(available_now=True)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        snap = self._latest_snapshot()
        pending = [i for i in child_ids(self.spark, self.sink, "batch", committed=True)
                   if snap is None or i > snap]
        if len(pending) >= SNAPSHOT_EVERY:
            self.snapshot()

    @property
    def snapshots(self) -> str:
        return self.sink.rsplit("/", 1)[0] + "/snapshot"

    def _latest_snapshot(self) -> int | None:
        ids = child_ids(self.spark, self.snapshots, "upto", committed=True)
        return ids[-1] if ids else None

    def _with_batch(self) -> T.StructType:
        return T.StructType([*self.schema.fields, T.StructField("batch", T.LongType())])

    def _written(self) -> DataFrame:
        snap = self._latest_snapshot()
        parts = []
        if snap is not None:
            parts.append(self.spark.read.schema(self.schema)
                         .parquet(f"{self.snapshots}/upto={snap}")
                         .withColumn("batch", F.lit(snap).cast("long")))
        ids = [i for i in child_ids(self.spark, self.sink, "batch", committed=True)
               if snap is None or i > snap]
        if ids:
            parts.append(self.spark.read.schema(self._with_batch()).option("basePath", self.sink)
                         .parquet(*[f"{self.sink}/batch={i}" for i in ids]))
        if not parts:
            return self.spark.createDataFrame([], self._with_batch())
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def current(self) -> DataFrame:
        """Latest value of every group over the latest snapshot and later batches."""
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        latest = self._written().groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
        return latest.select(*self.keys, *[F.col("_v")[c].alias(c) for c in values])

    def snapshot(self) -> int | None:
        """Writes the merged table up to the last committed batch; returns that batch id.

        Only batches whose folder is committed count, so a snapshot taken while
        the stream runs never skips a batch still being written.
        """
        committed = child_ids(self.spark, self.sink, "batch", committed=True)
        started = child_ids(self.spark, self.sink, "batch")
        upto = None
        for i in started:
            if i not in committed:
                break
            upto = i
        if upto is None or upto == self._latest_snapshot():
            return upto
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        merged = self._written().where(F.col("batch") <= upto).groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
        table = merged.select(*self.keys, *[F.col("_v")[c].alias(c) for c in values])
        table.write.mode("overwrite").parquet(f"{self.snapshots}/upto={upto}")
        return upto


def _typed_active(rows: DataFrame, start, site_type: str) -> DataFrame:
    typed = rows.select(*typed_site_columns(rows, recognition="date"))
    return typed.where(active_since_condition(start) & site_type_condition(site_type))


_SUMMARY_STATE = T.StructType([
    T.StructField("office", T.StringType()),
    T.StructField("implementation_sites", T.LongType()),
    T.StructField("training_sites", T.LongType()),
    T.StructField("dropout_sites", T.LongType()),
    T.StructField("total_participants", T.DoubleType()),
    T.StructField("recognized_sites", T.LongType()),
])


def office_summary_stream_state(spark: SparkSession, source: str, *, start, site_type: str = "all",
                                base_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> SiteStream:
    """The stream behind the live office summary."""
    def build(rows: DataFrame) -> DataFrame:
        sites = (_typed_active(rows, start, site_type)
                 .select("row_id", "office", "implementation", "participants",
                         F.col("recognition_date").isNotNull().alias("_recognized"))
                 .dropDuplicates(["row_id"]))
        impl = F.col("implementation")
        return sites.groupBy("office").agg(
            F.count_if(impl == TRACK_IMPLEMENTATION).alias("implementation_sites"),
            F.count_if(impl == TRACK_TRAINING).alias("training_sites"),
            F.count_if(impl == TRACK_DROPOUT).alias("dropout_sites"),
            F.coalesce(F.sum("participants"), F.lit(0.0)).alias("total_participants"),
            F.count_if(F.col("_recognized")).alias("recognized_sites"))

    return SiteStream(spark, "office_summary", source, [start, site_type], ["office"],
                      _SUMMARY_STATE, build, base_dir, max_files_per_trigger)


def office_summary_view(stream: SiteStream) -> DataFrame:
    """The live office summary: office rows plus the total row."""
    rows = with_total_row(stream.current(), rate=dashboard_rate, participants=lambda c: c)
    return order_summary(rows, nulls_last=True)


_PLACE_STATE = T.StructType([
    T.StructField("office", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("site_count", T.LongType()),
])


def site_map_stream_state(spark: SparkSession, source: str, *, start, site_type: str = "all",
                          base_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> SiteStream:
    """The stream behind the live dashboard map (all present offices selected)."""
    def build(rows: DataFrame) -> DataFrame:
        sites = (_typed_active(rows, start, site_type)
                 .where(F.col("office").isNotNull() & plottable_condition())
                 .select("row_id", *REPORT_PLACE_KEYS)
                 .dropDuplicates(["row_id"]))
        return sites.groupBy(*REPORT_PLACE_KEYS).agg(F.count(F.lit(1)).alias("site_count"))

    return SiteStream(spark, "site_map", source, [start, site_type], REPORT_PLACE_KEYS,
                      _PLACE_STATE, build, base_dir, max_files_per_trigger)


def site_map_view(stream: SiteStream, styles: DataFrame) -> DataFrame:
    """The live dashboard map with radius, colour and label."""
    styled = with_office_style(stream.current(), styles)
    return styled.select(*REPORT_PLACE_KEYS, "site_count",
                         marker_radius("site_count").cast("long").alias("radius"),
                         "color", dashboard_point_label().alias("label"))


_COMPLETED_STATE = T.StructType([
    T.StructField("office", T.StringType()),
    T.StructField("cohort_name", T.StringType()),
    T.StructField("coach", T.StringType()),
    T.StructField("actual_end", T.TimestampNTZType()),
    T.StructField("label", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("done", T.LongType()),
    T.StructField("first_row", T.LongType()),
])


def completed_cohorts_stream_state(spark: SparkSession, source: str, *, start,
                                   site_type: str = "all", base_dir: str | None = None,
                                   max_files_per_trigger: int | None = None) -> SiteStream:
    """The stream behind the live finished-cohort table."""
    def build(rows: DataFrame) -> DataFrame:
        label = F.coalesce(F.col("likelihood"), F.lit(UNKNOWN_LIKELIHOOD))
        sites = (_typed_active(rows, start, site_type)
                 .where(F.col("actual_end").isNotNull())
                 .select("row_id", *COMPLETED_KEYS, label.alias("label"),
                         (F.col("completed") == COMPLETED_YES).alias("_done"))
                 .dropDuplicates(["row_id"]))
        return sites.groupBy(*COMPLETED_KEYS, "label").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("_done")).alias("done"),
            F.min("row_id").alias("first_row"))

    return SiteStream(spark, "completed_cohorts", source, [start, site_type],
                      [*COMPLETED_KEYS, "label"], _COMPLETED_STATE, build, base_dir,
                      max_files_per_trigger)


def completed_cohorts_view(stream: SiteStream) -> DataFrame:
    """The live finished-cohort table, labels in first-seen (row_id) order."""
    table = breakdown(stream.current(), order="first_seen", keys=list(COMPLETED_KEYS))
    return dashboard.completed_columns(table).orderBy(F.desc("actual_end"))


def office_summary_stream(spark: SparkSession, source: str, *, start, site_type: str = "all",
                          base_dir: str | None = None) -> DataFrame:
    """Brings the live office summary up to date with landed rows and returns it."""
    stream = office_summary_stream_state(spark, source, start=start, site_type=site_type,
                                         base_dir=base_dir)
    stream.run_available()
    return office_summary_view(stream)


def site_map_stream(spark: SparkSession, source: str, styles: DataFrame, *, start,
                    site_type: str = "all", base_dir: str | None = None) -> DataFrame:
    """Brings the live dashboard map up to date with landed rows and returns it."""
    stream = site_map_stream_state(spark, source, start=start, site_type=site_type,
                                   base_dir=base_dir)
    stream.run_available()
    return site_map_view(stream, styles)


def completed_cohorts_stream(spark: SparkSession, source: str, *, start,
                             site_type: str = "all", base_dir: str | None = None) -> DataFrame:
    """Brings the live finished-cohort table up to date with landed rows and returns it."""
    stream = completed_cohorts_stream_state(spark, source, start=start, site_type=site_type,
                                            base_dir=base_dir)
    stream.run_available()
    return completed_cohorts_view(stream)


__all__ = [
    "SiteStream", "completed_cohorts_stream", "completed_cohorts_stream_state",
    "completed_cohorts_view", "office_summary_stream", "office_summary_stream_state",
    "office_summary_view", "read_site_stream", "site_map_stream", "site_map_stream_state",
    "site_map_view",
]
