"""Writers: table replace and upsert, run history, report export.

All writes go through Spark's DataFrame writers, so a lost executor only
re-runs its tasks and the output committer keeps half-written files out of
the table.  Working folders live under the session's checkpoint folder (the
shared folder a cluster names in ``spark.checkpoint.dir``), one fresh
sub-folder per run.
"""

from __future__ import annotations

import datetime as dt
import re
import tempfile
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailcount.functions.time import month_start, ntz_literal
from trailcount.schema import HISTORY_SCHEMA, STORE_NAMES, STORE_SCHEMA, history_ddl, store_ddl

MONTH_COL = "activity_month"
# Version of a row loaded from landed files: when its line landed, and where.
# Rows loaded from the feed or copied in carry NULLs here.
VERSION_COLUMNS = [("_landed_at", "timestamp_ntz"), ("_file_name", "string"), ("_line_no", "int")]
VERSION_NAMES = [n for n, _ in VERSION_COLUMNS]
STORE_FILE_SCHEMA = T.StructType(
    list(STORE_SCHEMA.fields)
    + [T.StructField(n, T.TimestampNTZType() if t == "timestamp_ntz" else T.StringType() if t == "string"
                     else T.IntegerType()) for n, t in VERSION_COLUMNS]
    + [T.StructField(MONTH_COL, T.DateType())])
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MERGE_NOTE = "staging string, months array<date>"


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; every working folder goes below it.

    A session that runs in one process and names none gets a temporary one.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.match(r"local(\[|$)", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="trailcount-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared root for one run."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (staging), through Hadoop's FileSystem."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def write_counted(df: DataFrame, writer_fn) -> int:
    """Run a write and return the number of rows it wrote (observed during the write)."""
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    writer_fn(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get["rows"])


def replace_table(df: DataFrame, path: str, fmt: str = "parquet",
                  partition_by: list[str] | None = None) -> int:
    """Replace the content at ``path`` with ``df`` and return the row count.

    No index or extra column is written.  Reading and overwriting the same
    path in one job is refused by Spark, so callers must not pass a DataFrame
    that reads ``path``.
    """
    def write(d: DataFrame) -> None:
        w = d.write.mode("overwrite").option("partitionOverwriteMode", "static").format(fmt)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.save(path)
    return write_counted(df, write)


def replace_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> int:
    """Replace a database table with ``df`` (truncate keeps the table definition)."""
    return write_counted(df, lambda d: d.write.mode("overwrite").option("truncate", "true")
                         .jdbc(url, table, properties=dict(properties or {})))


def with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH_COL, month_start(F.col("start_date")))


def by_month(rows: DataFrame) -> DataFrame:
    """Rows brought together by month, so each task writes few partition files. Spark
    splits a month that is too large for one task."""
    return rows.hint("rebalance", MONTH_COL)


def rewrite_partitioned(activities: DataFrame, path: str) -> int:
    """Write the store partitioned by activity_month (NULL start dates get their
    own partition)."""
    rows = with_month(activities.select(*STORE_NAMES))
    return replace_table(by_month(rows), path, partition_by=[MONTH_COL])


def rewrite_partitioned_versioned(rows: DataFrame, path: str) -> int:
    """As rewrite_partitioned, keeping the version columns when present."""
    have = set(rows.columns)
    cols = STORE_NAMES + [F.col(n) if n in have else F.lit(None).cast(t).alias(n) for n, t in VERSION_COLUMNS]
    out = with_month(rows.select(*cols))
    return replace_table(by_month(out), path, partition_by=[MONTH_COL])


@dataclass
class IdIndex:
    """Which months hold an activity: (activity_id, activity_month, store_rows), as Parquet files in buckets.

    Ids rise with time, so ``2 ** NEAR_BITS`` neighbouring ones share a bucket: the new activities of a week touch few
    buckets, while all buckets stay about equal in size. A lookup reads the buckets of its ids, and
    a merge replaces them.
    """

    spark: SparkSession
    path: str
    buckets: int = 64

    NEAR_BITS: ClassVar[int] = 20

    def read(self) -> DataFrame:
        return self._table(self.path).select("activity_id", MONTH_COL, "store_rows")

    def build(self, store: DataFrame) -> None:
        """Replace the index with one counted from the store's rows."""
        self.note_rebuild(True)
        counts = store.groupBy("activity_id", MONTH_COL).agg(F.count("*").alias("store_rows"))
        replace_table(self._by_bucket(counts), self.path, partition_by=["bucket"])
        self.note_rebuild(False)

    def months_of(self, ids: DataFrame) -> DataFrame:
        """The months of the given ids, each as often as they occur."""
        held = self._table(self.path).where(F.col("bucket").isin(self._buckets_of(ids)))
        return held.join(ids, "activity_id", "left_semi").select(MONTH_COL)

    def stage(self, batch: DataFrame, folder: str) -> None:
        """Write to ``folder`` what the touched buckets hold once the batch (id and month of each row) has
        replaced all stored rows with its ids."""
        others = self._table(self.path).where(F.col("bucket").isin(self._buckets_of(batch))).drop("bucket").join(
            batch, "activity_id", "left_anti")
        new = batch.groupBy("activity_id", MONTH_COL).agg(F.count("*").alias("store_rows"))
        replace_table(self._by_bucket(others.unionByName(new)), folder, partition_by=["bucket"])

    def put_in_place(self, folder: str) -> None:
        """Replace the staged buckets; doing so again changes nothing."""
        (self._table(folder).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(self.path))

    def note_rebuild(self, needed: bool) -> None:
        """Note beside the index whether the store is being replaced, which leaves the index behind."""
        note = self.spark.createDataFrame([(needed,)], "needed boolean")
        note.coalesce(1).write.mode("overwrite").parquet(self._note_path)

    def needs_rebuild(self) -> bool:
        """Whether the index was never built, or a replaced store was not counted to the end."""
        if not path_exists(self.spark, f"{self._note_path}/_SUCCESS"):
            return True
        return self.spark.read.parquet(self._note_path).first().needed

    @property
    def _note_path(self) -> str:
        return f"{self.path}-rebuild"

    def _table(self, path: str) -> DataFrame:
        return self.spark.read.schema(f"activity_id bigint, store_rows bigint, {MONTH_COL} date, bucket int").parquet(path)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(F.shiftright("activity_id", self.NEAR_BITS)), F.lit(self.buckets)).cast("int")

    def _buckets_of(self, ids: DataFrame) -> list[int]:
        return [r[0] for r in ids.select(self._bucket()).distinct().collect()]

    def _by_bucket(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", self._bucket()).hint("rebalance", "bucket")


@dataclass
class StoreTable:
    """The activity store as Parquet files partitioned by activity_month.

    One writer at a time. A merge that stops half-way is finished by the next one, or by
    ``finish_merge``; until then some of its months may lack rows.

    With an ``index``, merges look up which months hold their ids instead of reading every month.
    It then changes with every write to the store.
    """

    spark: SparkSession
    path: str
    index: IdIndex | None = None

    def read(self) -> DataFrame:
        """Store rows with the optional version columns (NULL where a row was not
        loaded by the landed-file stream) and the month partition column.  A store
        that was never written has no rows."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], STORE_FILE_SCHEMA)
        return self.spark.read.schema(STORE_FILE_SCHEMA).parquet(self.path)

    def read_rows(self) -> DataFrame:
        return self.read().select(*STORE_NAMES)

    def replace(self, batch: DataFrame) -> int:
        """Replace the whole store with the batch; returns rows written."""
        if self.index is None:
            return rewrite_partitioned(batch, self.path)
        self.index.note_rebuild(True)
        written = rewrite_partitioned(batch, self.path)
        self.index.build(self.read())
        return written

    def upsert(self, batch: DataFrame, key: str = "activity_id", staging: str | None = None,
               keep_version: bool = False) -> int:
        """Merge a batch holding one row per key: stored rows with a batch key are
        replaced (all their repeats), other rows stay.  Only the months touched
        by the batch are rewritten; running the same merge again changes nothing.
        Returns the number of rows now held by the touched months."""
        return self.merge(batch, key, staging, keep_version).rows_written

    def merge(self, batch: DataFrame, key: str = "activity_id", staging: str | None = None,
              keep_version: bool = False, then: Callable[[list], None] | None = None,
              held_months: DataFrame | None = None) -> "MergeResult":
        """The upsert, also telling which months it rewrote.

        Touched months are the batch's months and the months that hold its
        keys (an edit can move a record to another month).  A caller that has
        already looked up the latter gives them as ``held_months``, which saves
        a search of the store.  The merged months are written to a staging
        folder first, which cuts the lineage from the store, and then overwrite
        their partitions.

        ``then`` is called with the touched months once they are in place, for
        work that must follow every merge.  A note in the store names the
        staging folder until ``then`` has returned; see finish_merge.
        """
        spark = self.spark
        self.finish_merge(then)
        staging = staging or new_run_folder(spark, "upsert-staging")
        cols = STORE_NAMES + (VERSION_NAMES if keep_version else [])
        batch = with_month(batch.select(*cols))
        if not keep_version:
            batch = batch.select(*STORE_NAMES, *[F.lit(None).cast(t).alias(n) for n, t in VERSION_COLUMNS], MONTH_COL)
        stored = self.read()
        keys = batch.select(key)
        if held_months is not None:
            hit_months = held_months
        elif self.index:
            hit_months = self.index.months_of(keys)
        else:
            hit_months = stored.select(key, MONTH_COL).join(keys, key, "left_semi").select(MONTH_COL)
        # One row per calendar month at most: bounded by the calendar, not the data.
        touched = [r[0] for r in hit_months.union(batch.select(MONTH_COL)).distinct().collect()]
        kept = stored.where(F.col(MONTH_COL).isin([m for m in touched if m is not None])
                            | (F.col(MONTH_COL).isNull() if None in touched else F.lit(False)))
        merged = kept.join(keys, key, "left_anti").select(*STORE_NAMES, *VERSION_NAMES, MONTH_COL).unionByName(batch)
        written = replace_table(by_month(merged), staging, partition_by=[MONTH_COL])
        if self.index:
            self.index.stage(batch.select(key, MONTH_COL), self._staged_index(staging))
        self._note_merge(staging, touched)
        self._put_in_place(staging, touched)
        if then:
            then(touched)
        self._note_merge(None, [])
        remove_own_folder(spark, staging)
        return MergeResult(written, touched)

    def finish_merge(self, then: Callable[[list], None] | None = None) -> list:
        """Finish a merge that stopped after its months were staged, and return those months.

        The staged months hold all their rows, so putting them in place again gives the
        result of an undisturbed merge.  The staging folder of the stopped run is left as it is.
        """
        if self.index and self.index.needs_rebuild():
            self.index.build(self.read())
        if not path_exists(self.spark, self._note_path):
            return []
        note = self.spark.read.schema(_MERGE_NOTE).parquet(self._note_path).where("staging IS NOT NULL").first()
        if note is None:
            return []
        self._put_in_place(note.staging, note.months)
        if then:
            then(note.months)
        self._note_merge(None, [])
        return note.months

    # Spark's readers pass over folders whose names start with an underscore.
    @property
    def _note_path(self) -> str:
        return f"{self.path}/_merge/note"

    @staticmethod
    def _staged_index(staging: str) -> str:
        return f"{staging}/_index"

    def _note_merge(self, staging: str | None, months: list) -> None:
        """Replace the note.  No merge is open while it is missing: an earlier one is complete
        and the next one has not touched the store yet."""
        note = self.spark.createDataFrame([(staging, months)], _MERGE_NOTE)
        note.coalesce(1).write.mode("overwrite").parquet(self._note_path)

    def _put_in_place(self, staging: str, months: list) -> None:
        """Replace the given months by the staged ones; a month without staged rows becomes empty."""
        staged = self.spark.read.schema(STORE_FILE_SCHEMA).parquet(staging)
        present = {r[0] for r in staged.select(MONTH_COL).distinct().collect()}
        (staged.write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(MONTH_COL).parquet(self.path))
        empty = self.spark.createDataFrame([], T.StructType(STORE_FILE_SCHEMA.fields[:-1]))
        for month in set(months) - present:
            name = _DEFAULT_PARTITION if month is None else month.isoformat()
            empty.write.mode("overwrite").parquet(f"{self.path}/{MONTH_COL}={name}")
        if self.index:
            self.index.put_in_place(self._staged_index(staging))


@dataclass
class MergeResult:
    """Rows now held by the months an upsert rewrote, and those months (a NULL
    month holds rows without a start time)."""

    rows_written: int
    months: list


@dataclass
class HistoryTable:
    """The run history: (run_id, updated_datetime), appended once per load."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        return self.spark.read.schema(HISTORY_SCHEMA).parquet(self.path)

    def watermark(self) -> DataFrame:
        """One row: the latest run time, NULL when the history is empty."""
        return watermark_of(self.read())

    def append(self, run_at: dt.datetime) -> None:
        """Add the next run id with the run time in whole seconds."""
        append_run(self.read(), run_at).write.mode("append").parquet(self.path)

    def create(self) -> None:
        """Start an empty history; an existing one is left alone and is an error."""
        if path_exists(self.spark, self.path):
            raise FileExistsError(self.path)
        self.spark.createDataFrame([], HISTORY_SCHEMA).write.mode("overwrite").parquet(self.path)


def watermark_of(history: DataFrame) -> DataFrame:
    """Latest updated_datetime in the history (whatever run_id holds it); NULL if empty."""
    return history.agg(F.max("updated_datetime").alias("watermark"))


def append_run(history: DataFrame, run_at: dt.datetime) -> DataFrame:
    """The one new history row: largest run_id + 1 (1 when empty), run_at truncated
    to whole seconds."""
    stamp = run_at.replace(microsecond=0)
    return history.agg(F.max("run_id").alias("m")).select(
        (F.coalesce(F.col("m"), F.lit(0)) + 1).cast("int").alias("run_id"),
        ntz_literal(stamp).alias("updated_datetime"))


def create_tables(spark: SparkSession, store: str, history: str, location: str) -> None:
    """Declare the activity store (partitioned by activity_month) and the run
    history as Parquet catalog tables whose files live under ``location``."""
    spark.sql(store_ddl(store, location=f"{location}/activities"))
    spark.sql(history_ddl(history, location=f"{location}/load_history"))


def insert_store_rows(activities: DataFrame, store: str) -> int:
    """Append store rows to a catalog table declared by create_tables; the month
    partition of each row is derived from its start_date."""
    rows = with_month(activities.select(*STORE_NAMES))
    return write_counted(by_month(rows), lambda d: d.write.insertInto(store))


def export_csv(df: DataFrame, path: str, single_file: bool = True) -> int:
    """Write a report as CSV with a header line; NULL is an empty field.

    Period reports hold one row per period, so ``single_file`` (one task, one
    file for the dashboard) is safe for them; pass False for large outputs.
    """
    def write(d: DataFrame) -> None:
        (d.coalesce(1) if single_file else d).write.mode("overwrite").option("header", True).csv(path)
    return write_counted(df, write)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.option("header", True).schema(schema).csv(path)
