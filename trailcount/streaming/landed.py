"""Streams over landed lines.

Each stream takes the lines as a streaming DataFrame with file_name, line_no (from 1),
landed_at and record (the line's text).  They come from a folder of Parquet files with
these columns (``landed_table_stream``), or from a folder of JSON-lines text files
(``landed_lines_stream`` reads each file whole so that its lines keep their numbers, which
suits upload files of up to some hundred MB).

The file source records every file it has handed out in its checkpoint, so a
file is processed once, and a restart resumes after the last committed micro-batch.

Every sink is written per micro-batch id with overwrite, so a micro-batch
that is replayed after a failure replaces its own output instead of adding
to it.  A store merge that stopped half-way is finished first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trailcount.functions.time import seconds_between
from trailcount.operators.parse import parse_activities
from trailcount.plans.reports import report_monthly
from trailcount.plans.batches import cleaned_landed, latest_landed_copies, parsed_landed, with_reason
from trailcount.sinks import (
    MONTH_COL, VERSION_NAMES, StoreTable, new_run_folder, path_exists, remove_own_folder,
)
from trailcount.sources.landed import bad_lines, decoded_lines, landed_objects
from trailcount.schema import REPORT_NAMES, REPORT_SCHEMA, STORE_NAMES

_EPOCH = "1970-01-01 00:00:00"
LATE_AFTER_SECONDS = 7 * 86400
LINE_SCHEMA = "file_name string, line_no int, landed_at timestamp_ntz, record string"


def landed_table_stream(spark: SparkSession, landing_dir: str, *,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming lines from Parquet files that hold them as rows."""
    reader = spark.readStream.schema(LINE_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def landed_lines_stream(spark: SparkSession, landing_dir: str, *, name_depth: int = 3,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming lines of JSON-lines text files: file_name (the last ``name_depth``
    path segments), line_no from 1, landed_at (file modification time, UTC,
    whole seconds) and record (the line's text)."""
    reader = (spark.readStream.format("text").option("wholetext", True)
              .option("recursiveFileLookup", True)
              # Files are taken however old their modification time is.
              .option("maxFileAge", "36500d"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(landing_dir).select(
        "value", F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("mtime"))
    name = F.regexp_extract("path", "((?:[^/]+/){%d}[^/]+)$" % (name_depth - 1), 1)
    landed_at = F.timestamp_add("SECOND", F.unix_seconds("mtime"), F.lit(_EPOCH).cast("timestamp_ntz"))
    # A final newline ends the last line; it does not start another one.
    body = F.regexp_replace("value", r"\n\z", "")
    lines = files.select(name.alias("file_name"), landed_at.alias("landed_at"),
                         F.posexplode(F.split(body, "\n")).alias("pos0", "record"))
    return lines.select("file_name", (F.col("pos0") + 1).cast("int").alias("line_no"), "landed_at", "record")


def _run(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
         available_now: bool = True, output_mode: str = "append") -> StreamingQuery:
    w = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode).foreachBatch(handler)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def parse_landed_stream(lines: DataFrame, raw_path: str, quarantine_path: str, checkpoint: str) -> StreamingQuery:
    """Parse each landed line into the raw table; empty or invalid lines go to
    the quarantine with their text."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        parsed = parse_activities(landed_objects(batch, dedupe=False), keys=("file_name", "line_no"),
                                  extra=("landed_at",))
        parsed.write.mode("overwrite").parquet(f"{raw_path}/batch={batch_id}")
        bad_lines(batch, dedupe=False).write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        batch.unpersist()

    return _run(lines, checkpoint, handle)


def upsert_newer(store: StoreTable, quarantine_path: str, batch: DataFrame, batch_id: int,
                 then: Callable[[list], None] | None = None) -> list:
    """Upsert a micro-batch of landed lines into the store; returns the months
    the upsert rewrote (empty when nothing was newer).  ``then`` is called with them
    before the merge counts as complete, also for a merge that an earlier run left open.

    A micro-batch keeps the latest usable line per id; it replaces the stored
    copy only when it is newer than the version the store already holds (rows
    not loaded from landed files count as oldest), so the end result does not
    depend on how files fall into micro-batches.  Rejected lines (not an
    object, no usable id, no start date) go to the quarantine.
    """
    spark = store.spark
    store.finish_merge(then)
    # Decoding costs most, and the quarantine, the ids and the newest copies are all read from it.
    batch = decoded_lines(batch, dedupe=False).persist()
    try:
        # Filled in a pass of its own: both halves of the quarantine read it at once, and each would decode the lines.
        batch.count()
        parsed = with_reason(parsed_landed_micro(batch))
        rejected = parsed.where(F.col("reject").isNotNull()).select(
            "file_name", "line_no", F.col("reject").alias("reason"))
        not_objects = bad_lines(batch, dedupe=False).select("file_name", "line_no",
                                                            F.lit("not_object").alias("reason"))
        rejected.unionByName(not_objects).write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        latest = latest_landed_copies(cleaned_landed(parsed.drop("reject")))
        versioned = latest.select(*STORE_NAMES, F.col("landed_at").alias("_landed_at"),
                                  F.col("file_name").alias("_file_name"), F.col("line_no").alias("_line_no"))
        # In structs, since a set of plain months would leave out NULL.
        held = (store.read().select("activity_id", F.struct(*VERSION_NAMES).alias("held"), F.struct(MONTH_COL).alias("month"))
                .join(versioned.select("activity_id"), "activity_id", "left_semi")
                .groupBy("activity_id").agg(F.max("held").alias("held"), F.collect_set("month").alias("held_months")))
        newer = versioned.join(held, "activity_id", "left").where(
            F.col("held").isNull() | F.col("held")["_landed_at"].isNull()
            | (F.struct(*VERSION_NAMES) > F.col("held"))).drop("held")
        # Written once: the merge reads it several times.
        newer_path = new_run_folder(spark, "newer-versions")
        newer.write.parquet(newer_path)
        newer = spark.read.schema(newer.schema).parquet(newer_path)
        months = [] if newer.isEmpty() else store.merge(
            newer, keep_version=True, then=then, held_months=newer.select(F.inline("held_months"))).months
        remove_own_folder(spark, newer_path)
        return months
    finally:
        batch.unpersist()


def upsert_micro_batch(store: StoreTable, quarantine_path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler: upsert a micro-batch of landed lines into the store
    (see upsert_newer)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_newer(store, quarantine_path, batch, batch_id)

    return handle


def store_upsert_stream(lines: DataFrame, store: StoreTable, quarantine_path: str, checkpoint: str) -> StreamingQuery:
    """Upsert each micro-batch of landed lines into the store by activity_id."""
    return _run(lines, checkpoint, upsert_micro_batch(store, quarantine_path))


def refresh_report_months(latest: StoreTable, months: list, report_path: str, as_of) -> None:
    """Recompute the monthly report rows of the given months from ``latest`` and
    replace only their partitions of the report table (partitioned by
    activity_period).  A month that no longer has a report row loses its
    partition.  The read of ``latest`` is pruned to those months."""
    spark = latest.spark
    dated = sorted(m for m in months if m is not None)
    if not dated:
        return
    rows = latest.read().where(F.col(MONTH_COL).isin(dated)).select(*STORE_NAMES)
    # A row a month at most, kept so that asking for its months does not aggregate the activities again.
    report = report_monthly(rows, as_of).persist()
    (report.repartition("activity_period").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("activity_period").parquet(report_path))
    written = {r[0] for r in read_report(spark, report_path).where(
        F.col("activity_period").isin([m.strftime("%Y-%m") for m in dated])).select("activity_period")
        .distinct().collect()}
    fresh = {r[0] for r in report.select("activity_period").collect()}
    report.unpersist()
    empty = spark.createDataFrame([], T.StructType([f for f in REPORT_SCHEMA.fields if f.name != "activity_period"]))
    for label in written - fresh:
        empty.write.mode("overwrite").parquet(f"{report_path}/activity_period={label}")


def read_report(spark: SparkSession, report_path: str) -> DataFrame:
    """The report table written by report_monthly_stream, columns in report order."""
    if not path_exists(spark, report_path):
        return spark.createDataFrame([], REPORT_SCHEMA)
    return spark.read.schema(REPORT_SCHEMA).parquet(report_path).select(*REPORT_NAMES)


def report_micro_batch(latest: StoreTable, report_path: str, quarantine_path: str,
                       as_of) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler: upsert a micro-batch into ``latest`` and refresh the report's
    touched months as part of that merge, so that a replay makes up for what is missing."""

    def refresh(months: list) -> None:
        refresh_report_months(latest, months, report_path, as_of)

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_newer(latest, quarantine_path, batch, batch_id, then=refresh)

    return handle


def report_monthly_stream(lines: DataFrame, latest: StoreTable, report_path: str, quarantine_path: str,
                          checkpoint: str, as_of) -> StreamingQuery:
    """Monthly report kept current over landed lines, each activity counted once
    in its latest version.

    ``latest`` is the stream's state: one row per activity, its newest landed
    version, kept by the same upsert as the store stream.  After each
    micro-batch only the months that upsert rewrote are recomputed, and only
    their partitions of the report table are replaced, so the work per
    micro-batch follows the months it touches, not the whole history.
    """
    return _run(lines, checkpoint, report_micro_batch(latest, report_path, quarantine_path, as_of))


def parsed_landed_micro(batch: DataFrame) -> DataFrame:
    """parse_activities rows of one micro-batch (a file's lines are already unique)."""
    return parse_activities(landed_objects(batch, dedupe=False), keys=("file_name", "line_no"),
                            extra=("landed_at",), with_flags=True)


def late_arrivals_stream(lines: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Per landing day: usable lines, lines landed more than 7 days after the
    activity started, and the largest lag in days.  A streaming aggregation
    whose per-day state lives in the checkpoint; each micro-batch rewrites the
    (one row per day) result."""
    parsed = with_reason(parse_activities(landed_objects(lines, dedupe=False), keys=("file_name", "line_no"),
                                          extra=("landed_at",), with_flags=True))
    ok = parsed.where(F.col("reject").isNull()).select(
        F.col("landed_at").cast("date").alias("landing_day"),
        seconds_between(F.col("start_date"), F.col("landed_at")).alias("lag"))
    daily = ok.groupBy("landing_day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("lag") > LATE_AFTER_SECONDS).alias("late_records"),
        (F.max("lag") / 86400.0).alias("max_lag_days"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    return _run(daily, checkpoint, handle, output_mode="complete")


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All micro-batch outputs written under ``path`` (without the batch column)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    return df.drop("batch") if "batch" in df.columns else df
