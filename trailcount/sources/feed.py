"""Paged feed responses -> one row per activity record.

A feed page row holds one HTTP response: a JSON array of activity records,
newest first, or an error body.  Landings can repeat a whole row (same
fetch_id), so rows are first reduced to one per fetch_id; this is the only
shuffle, keyed on a unique request id, so it cannot be skewed by a hot
account.  Parsing is row-local after that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailcount.functions.json_text import (
    is_valid_json, keep_repeated_keys, mark_numbers, parse_array_elements, unmark_json,
)

PAGE_COLUMNS = ["fetch_id", "session_id", "athlete_id", "page", "fetched_at"]
OK_STATUS = 200


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per fetch_id (repeated landings of a response are copies)."""
    return keep_repeated_keys(pages).dropDuplicates(["fetch_id"])


def spread(pages: DataFrame) -> DataFrame:
    """``pages`` dealt out to all cores if their scan would leave most of them idle.

    Parsing costs far more than moving a small table. A scan with more tasks is left as it is.
    """
    cores = pages.sparkSession.sparkContext.defaultParallelism
    few = not pages.isStreaming and 2 * pages.rdd.getNumPartitions() <= cores
    return pages.repartition(cores) if few else pages


def elements_of(body: Column) -> Column:
    """ARRAY<VARIANT> of the body's elements with numbers marked; NULL when the
    body is not a JSON array."""
    return parse_array_elements(mark_numbers(body))


def is_object(v: Column) -> Column:
    return F.schema_of_variant(v).startswith("OBJECT")


def feed_records(pages: DataFrame, *, dedupe: bool = True) -> DataFrame:
    """Records of the readable pages: status 200 bodies that are JSON arrays.

    Columns: fetch_id, session_id, athlete_id, page, pos (1-based position in
    the array), fetched_at, record (VARIANT with numbers marked).  Elements
    that are not objects are skipped but keep their position count.  Empty
    arrays (end of feed) give no rows.
    """
    rows = distinct_pages(pages) if dedupe else spread(keep_repeated_keys(pages))
    exploded = (
        rows.where(F.col("http_status") == OK_STATUS)
        .select(*PAGE_COLUMNS, F.posexplode(elements_of(F.col("body"))).alias("pos0", "record"))
    )
    return exploded.where(is_object(F.col("record"))).select(
        *PAGE_COLUMNS[:4], (F.col("pos0") + 1).cast("int").alias("pos"), "fetched_at", "record"
    )


def record_json(record: Column) -> Column:
    """A record variant back as JSON text, with numbers bare again."""
    return unmark_json(F.to_json(record))


def paged_feed(pages: DataFrame) -> DataFrame:
    """One row per feed record with its session, page and position, the record
    as JSON text."""
    return feed_records(pages).select(
        "fetch_id", "session_id", "athlete_id", "page", "pos", "fetched_at",
        record_json(F.col("record")).alias("record"),
    )


def page_problem(status: Column, body: Column, elements: Column) -> Column:
    """Why a page yields no records: 'status', 'null_body', 'bad_json',
    'not_array'; NULL for a readable array (empty or not).  ``elements`` is elements_of(body)."""
    return (
        F.when(status != OK_STATUS, F.lit("status"))
        .when(body.isNull(), F.lit("null_body"))
        .when(elements.isNotNull(), F.lit(None).cast("string"))
        .when(~is_valid_json(mark_numbers(body)), F.lit("bad_json"))
        .otherwise(F.lit("not_array"))
    )
