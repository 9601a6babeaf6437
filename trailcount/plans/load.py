"""The weekly load: read the watermark, take what is new, reject bad records,
clean, write the store, then record the run.

Order of writes: data first, history last.  A failure between the two leaves
the watermark where it was, so the next run rebuilds the same batch; the
upsert is idempotent, so replaying it gives the same store.  A load that stops
while it writes the store is finished by the next one before that reads anything.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailcount.functions.time import ntz_literal
from trailcount.operators.clean import clean_activities
from trailcount.operators.filters import after_watermark, with_take_while_flag
from trailcount.operators.quality import unusable_values
from trailcount.plans.batches import FEED_CONTEXT, FEED_KEYS, latest_feed_copies, parsed_feed, with_reason
from trailcount.schema import STORE_NAMES
from trailcount.sinks import (
    HistoryTable, StoreTable, new_run_folder, path_exists, remove_own_folder, shared_root,
)


class StrictLoadError(ValueError):
    """Strict mode found values that lenient cleaning would silently change."""


@dataclass
class LoadResult:
    watermark: dt.datetime | None
    batch_rows: int
    rows_written: int
    rejected: dict[str, int] = field(default_factory=dict)
    history_written: bool = False
    quarantine_path: str | None = None


def with_new_flag(parsed: DataFrame, watermark: dt.datetime | None, rule: str = "after",
                  lookback: dt.timedelta = dt.timedelta(0)) -> DataFrame:
    """Adds ``_new``, whether the record is newer than the watermark: 'after' compares each
    record's start time; 'take_while' stops each pull at its first record at or before it."""
    wm = ntz_literal(watermark)
    if rule == "after":
        return parsed.withColumn("_new", after_watermark(F.col("start_date"), wm, lookback))
    if rule == "take_while":
        return with_take_while_flag(parsed, wm, "_new")
    raise ValueError(f"unknown rule {rule!r}")


def feed_load_records(pages: DataFrame, watermark: dt.datetime | None, *, rule: str = "after",
                      lookback: dt.timedelta = dt.timedelta(0)) -> DataFrame:
    """One pass over the feed: every rejected record, and every usable record the
    rule takes, cleaned, with ``reason`` ('no_id', 'no_date', or NULL for a
    record to load) and the raw id text as ``raw_id``."""
    parsed = with_reason(parsed_feed(pages))
    if rule == "take_while":
        # The stop rule reads its rows twice, which must not parse them twice.
        shared_root(pages.sparkSession)  # names the checkpoint folder of a local session
        parsed = parsed.checkpoint()
    parsed = with_new_flag(parsed, watermark, rule, lookback)
    keep = parsed.where(F.col("reject").isNotNull() | F.col("_new"))
    keep = keep.withColumnsRenamed({"reject": "reason"}).withColumn("raw_id", F.col("id"))
    return clean_activities(keep, keys=FEED_KEYS, extra=(*FEED_CONTEXT, "record_athlete_id", "reason", "raw_id"))


def split_load_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(batch, rejected) of feed_load_records rows: one current copy per id of the
    records to load, and the rejected records."""
    batch = latest_feed_copies(records.where(F.col("reason").isNull()).drop("reason", "raw_id"))
    rejected = records.where(F.col("reason").isNotNull()).select(
        *FEED_KEYS, "session_id", "page", "reason", F.col("raw_id").alias("id"))
    return batch.select(*STORE_NAMES), rejected


def incremental_load(spark: SparkSession, pages: DataFrame, store: StoreTable, history: HistoryTable,
                     run_at: dt.datetime, *, mode: str = "upsert", rule: str = "after",
                     lookback: dt.timedelta = dt.timedelta(0), strict: bool = False,
                     work: str | None = None) -> LoadResult:
    """Run one load of a feed into the store.

    ``mode`` 'upsert' merges by activity_id; 'replace' replaces the store with
    the batch (earlier rows are erased, as a plain table overwrite does).  An
    empty batch writes nothing, not even a history row.  Rejected records are
    written to a quarantine folder and counted by reason.

    The feed is parsed once: rejected and chosen records are written together
    to a work table, partitioned by kind, and the quarantine and the batch are
    read from their own partitions of it.
    """
    work = work or new_run_folder(spark, "load")
    store.finish_merge()
    wm_row = history.watermark().first()
    watermark = wm_row["watermark"] if wm_row else None
    if strict:
        bad = unusable_values(parsed_feed(pages))
        if not bad.isEmpty():
            raise StrictLoadError(f"{bad.count()} unusable values; first: {bad.first()}")
    records_path = f"{work}/records"
    records = feed_load_records(pages, watermark, rule=rule, lookback=lookback)
    (records.withColumn("kind", F.when(F.col("reason").isNull(), "load").otherwise("rejected"))
     .write.mode("overwrite").partitionBy("kind").parquet(records_path))
    staged_records = spark.read.schema(
        T.StructType(records.schema.fields + [T.StructField("kind", T.StringType())])).parquet(records_path)
    batch, _ = split_load_records(staged_records.where(F.col("kind") == "load").drop("kind"))
    _, rejected = split_load_records(staged_records.where(F.col("kind") == "rejected").drop("kind"))
    quarantine = f"{work}/quarantine"
    rejected.write.mode("overwrite").parquet(quarantine)
    counts = {r["reason"]: r["n"] for r in spark.read.parquet(quarantine).groupBy("reason")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    # Materialise the batch once: it feeds the emptiness check and the write.
    batch_path = f"{work}/batch"
    batch.write.mode("overwrite").parquet(batch_path)
    staged = spark.read.parquet(batch_path)
    n = staged.count()
    result = LoadResult(watermark, n, 0, counts, False, quarantine)
    if n == 0:
        remove_own_folder(spark, records_path)
        return result
    if mode == "upsert":
        result.rows_written = store.upsert(staged, staging=f"{work}/staging")
    elif mode == "replace":
        result.rows_written = store.replace(staged)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    history.append(run_at)
    result.history_written = True
    remove_own_folder(spark, batch_path)
    remove_own_folder(spark, records_path)
    return result


def initial_backfill(spark: SparkSession, pages: DataFrame, store: StoreTable, history: HistoryTable,
                     run_at: dt.datetime, work: str | None = None) -> LoadResult:
    """First run: create an empty history, load every valid record into a new
    store, then write run 1.  A retry goes on with the empty history that a failed
    first run left."""
    if not path_exists(spark, history.path) or not history.read().isEmpty():
        history.create()
    return incremental_load(spark, pages, store, history, run_at, mode="replace", work=work)
