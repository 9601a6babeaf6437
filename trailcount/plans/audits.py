"""Audits of the feed and the store: sessions, key drift, late uploads,
store-versus-feed differences and duplicate ids."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailcount.functions.numbers import text_to_long
from trailcount.functions.time import ntz_literal, parse_start_date
from trailcount.operators.parse import key_text, top_level_entries
from trailcount.plans.batches import parsed_feed, parsed_landed, with_reason
from trailcount.schema import READ_KEYS, STORE_NAMES
from trailcount.sinks import shared_root
from trailcount.sources.feed import distinct_pages, elements_of, feed_records, is_object


def raw_key_inventory(pages: DataFrame) -> DataFrame:
    """How often each top-level key occurs in feed records and how often it is
    null, and whether the loader reads it."""
    entries = top_level_entries(feed_records(pages))
    return entries.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("records_with_key"),
        F.count_if(F.col("is_null")).alias("null_count"),
    ).select("key_name", "records_with_key", "null_count",
             F.col("key_name").isin(READ_KEYS).alias("read_by_loader"))


def order_breaks(dated: DataFrame, pages_per_chunk: int = 1024) -> DataFrame:
    """Per session: adjacent pairs of dated records, in (page, pos0, fetch_id)
    order, where the later record starts after the earlier one.

    A window over a whole session would sort a hot session in one task.
    Instead, pages are cut into chunks of ``pages_per_chunk`` consecutive
    pages, so a window group holds at most that many pages of records.  Pairs
    within a chunk are compared there.  Each chunk with dated records then
    becomes one row (its first and last start time, by grouped min_by and
    max_by), and a second window compares each chunk's first record with the
    last record of the session's previous dated chunk.  That window sees one
    row per chunk, a thousandth of the session's pages.
    """
    order = ["page", "pos0", "fetch_id"]
    chunked = dated.withColumn("chunk", F.floor((F.col("page") - 1) / pages_per_chunk))
    w = Window.partitionBy("session_id", "chunk").orderBy(*order)
    inner = chunked.select("session_id", "chunk", *order, "sd",
                           (F.col("sd") > F.lag("sd").over(w)).alias("brk"))
    key = F.struct(*[F.col(c) for c in order])
    chunks = inner.groupBy("session_id", "chunk").agg(
        F.count_if(F.col("brk")).alias("inner_breaks"),
        F.min_by("sd", key).alias("first_sd"),
        F.max_by("sd", key).alias("last_sd"))
    w2 = Window.partitionBy("session_id").orderBy("chunk")
    edges = chunks.select("session_id", "inner_breaks",
                          (F.col("first_sd") > F.lag("last_sd").over(w2)).alias("edge_break"))
    return edges.groupBy("session_id").agg(
        (F.sum("inner_breaks") + F.count_if(F.col("edge_break"))).cast("long").alias("order_breaks"))


def feed_session_audit(pages: DataFrame, pages_per_chunk: int = 1024) -> DataFrame:
    """Per pull session: page rows, failures, unreadable bodies, records, distinct
    ids, whether the feed's end was reached, the last page, and how many
    adjacent record pairs break newest-first order (see order_breaks).

    Bodies are parsed once, into a narrow table of one row per page with its
    element count and each element's (id, start time).  That table is
    checkpointed, so the three aggregations below read it instead of parsing
    the bodies again.
    """
    shared_root(pages.sparkSession)  # names the checkpoint folder of a local session

    def element_fields(e):
        return F.struct(F.when(is_object(e), text_to_long(key_text(e, "id"))).alias("rid"),
                        F.when(is_object(e), parse_start_date(key_text(e, "start_date"))).alias("sd"))

    parsed = distinct_pages(pages).select(
        "session_id", "athlete_id", "page", "fetch_id", "http_status",
        F.when(F.col("http_status") == 200, elements_of(F.col("body"))).alias("elements"))
    rows = parsed.select(
        "session_id", "athlete_id", "page", "fetch_id", "http_status",
        F.size("elements").alias("n_elements"),
        F.transform("elements", element_fields).alias("elements")).checkpoint(eager=True)
    readable = F.col("elements").isNotNull()
    per_page = rows.groupBy("session_id").agg(
        F.first("athlete_id").alias("athlete_id"),
        F.count(F.lit(1)).alias("page_rows"),
        F.count_if(F.col("http_status") != 200).alias("failed_rows"),
        F.count_if((F.col("http_status") == 200) & ~readable).alias("bad_bodies"),
        F.sum(F.when(readable, F.col("n_elements"))).cast("long").alias("records"),
        F.coalesce(F.max(readable & (F.col("n_elements") == 0)), F.lit(False)).alias("ended"),
        F.max("page").alias("max_page"),
    )
    recs = rows.where(readable).select(
        "session_id", "page", "fetch_id", F.posexplode("elements").alias("pos0", "e")).select(
        "session_id", "page", "fetch_id", "pos0", F.col("e.rid").alias("rid"), F.col("e.sd").alias("sd"))
    ids = recs.groupBy("session_id").agg(F.count_distinct("rid").alias("distinct_ids"))
    breaks = order_breaks(recs.where(F.col("sd").isNotNull()), pages_per_chunk)
    out = per_page.join(ids, "session_id", "left").join(breaks, "session_id", "left")
    return out.select(
        "session_id", "athlete_id", "page_rows", "failed_rows", "bad_bodies",
        F.coalesce("records", F.lit(0).cast("long")).alias("records"),
        F.coalesce("distinct_ids", F.lit(0).cast("long")).alias("distinct_ids"),
        "ended", "max_page",
        F.coalesce("order_breaks", F.lit(0).cast("long")).alias("order_breaks"))


def late_upload_audit(pages: DataFrame, lines: DataFrame, activities: DataFrame,
                      watermark: dt.datetime | None) -> DataFrame:
    """Activities the strict watermark rule never loads: usable feed or landed
    copies starting at or before the watermark whose id the store lacks."""
    wm = ntz_literal(watermark)

    def usable(parsed: DataFrame, source: str) -> DataFrame:
        ok = with_reason(parsed).where(F.col("reject").isNull())
        return ok.select(text_to_long(F.col("id")).alias("activity_id"), "start_date",
                         F.lit(source).alias("src"))

    # Repeated pages change no minimum or maximum, so their bodies are not shuffled to remove them.
    cands = usable(parsed_feed(pages, dedupe=False), "feed").unionByName(usable(parsed_landed(lines), "landed"))
    old = cands.where(F.col("start_date") <= wm)
    missing = old.join(activities.select("activity_id"), "activity_id", "left_anti")
    return missing.groupBy("activity_id").agg(
        F.min("start_date").alias("start_date"),
        F.max((F.col("src") == "feed").cast("int")).alias("f"),
        F.max((F.col("src") == "landed").cast("int")).alias("l"),
    ).select("activity_id", "start_date",
             F.when((F.col("f") == 1) & (F.col("l") == 1), "both").when(F.col("f") == 1, "feed")
             .otherwise("landed").alias("source"))


def store_feed_diff(feed_rows: DataFrame, activities: DataFrame) -> DataFrame:
    """Per activity_id on either side: 'feed_only', 'store_only', 'same' (some
    stored row equals the feed row in all 25 columns) or 'changed', with the
    stored row count and both kudos counts.

    No join: both sides are tagged and unioned, then grouped twice.  The first
    grouping, on the id and all 25 columns (NULL equal to NULL), collapses
    exact repeats and puts a stored row and an equal feed row in one group; the
    second, on the id alone, sees only distinct versions.  Both are ordinary
    aggregates combined map-side, so an id repeated many times on either side
    costs one row per task in each shuffle.
    """
    f = feed_rows.select(*STORE_NAMES, F.lit(0).alias("s"), F.lit(1).alias("f"))
    s = activities.select(*STORE_NAMES, F.lit(1).alias("s"), F.lit(0).alias("f"))
    versions = f.unionByName(s).groupBy(*STORE_NAMES).agg(
        F.sum("s").alias("s"), F.max("f").alias("f"))
    agg = versions.groupBy("activity_id").agg(
        F.sum("s").alias("store_rows"),
        F.max("f").alias("in_feed"),
        F.max((F.col("s") > 0) & (F.col("f") == 1)).alias("same"),
        F.max(F.when(F.col("f") == 1, F.col("kudos_count"))).alias("feed_kudos"),
        F.max(F.when(F.col("s") > 0, F.col("kudos_count"))).alias("store_kudos"))
    status = (F.when(F.col("store_rows") == 0, "feed_only").when(F.col("in_feed") == 0, "store_only")
              .when(F.col("same"), "same").otherwise("changed"))
    return agg.select("activity_id", status.alias("status"), F.col("store_rows").cast("long").alias("store_rows"),
                      "feed_kudos", "store_kudos")


def store_duplicate_ids(activities: DataFrame) -> DataFrame:
    """Ids held by more than one stored row: how many rows, how many distinct
    versions (all 25 columns, NULL equal to NULL), and whether they are exact
    repeats."""
    versions = activities.groupBy(*STORE_NAMES).agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy("activity_id").agg(F.sum("n").alias("rows"),
                                                 F.count(F.lit(1)).alias("distinct_versions"))
    return per_id.where(F.col("rows") > 1).select(
        "activity_id", "rows", "distinct_versions", (F.col("distinct_versions") == 1).alias("exact_repeat"))
