"""Load batches: the records of a feed or of landed lines, rejected, cleaned and
reduced to one current copy per activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcount.operators.clean import clean_activities, reject_reason
from trailcount.operators.dedupe import feed_copy_order, landed_copy_order, latest_by
from trailcount.operators.parse import parse_activities
from trailcount.schema import STORE_NAMES
from trailcount.sources.feed import feed_records
from trailcount.sources.landed import landed_objects

FEED_KEYS = ("fetch_id", "pos")
FEED_CONTEXT = ("session_id", "athlete_id", "page", "fetched_at")
LINE_KEYS = ("file_name", "line_no")


def parsed_feed(pages: DataFrame, *, dedupe: bool = True) -> DataFrame:
    """parse_activities rows of a feed with page context and load flags."""
    return parse_activities(feed_records(pages, dedupe=dedupe), keys=FEED_KEYS, extra=FEED_CONTEXT, with_flags=True)


def parsed_landed(lines: DataFrame, *, dedupe: bool = True) -> DataFrame:
    """parse_activities rows of landed lines that are JSON objects."""
    return parse_activities(landed_objects(lines, dedupe=dedupe), keys=LINE_KEYS, extra=("landed_at",), with_flags=True)


def with_reason(parsed: DataFrame) -> DataFrame:
    """Adds ``reject``: 'no_id' or 'no_date' for unusable records, else NULL."""
    return parsed.withColumn("reject", reject_reason(parsed))


def cleaned_feed(parsed: DataFrame) -> DataFrame:
    """Usable feed records cleaned into store rows, with their page context."""
    good = with_reason(parsed).where(F.col("reject").isNull())
    return clean_activities(good, keys=FEED_KEYS, extra=(*FEED_CONTEXT, "record_athlete_id"))


def latest_feed_copies(cleaned: DataFrame) -> DataFrame:
    """One row per activity_id: the copy from the latest fetch, then the lowest
    page, lowest position, highest fetch_id."""
    return latest_by(cleaned, "activity_id", feed_copy_order())


def dedupe_feed(pages: DataFrame) -> DataFrame:
    """One current record per activity from the whole feed, with the session,
    the record's athlete and the fetch time of the chosen copy.

    Repeated pages need no removal first, which would shuffle their bodies: of their
    records one copy stays in any case.
    """
    rows = latest_feed_copies(cleaned_feed(parsed_feed(pages, dedupe=False)))
    return rows.select("session_id", F.col("record_athlete_id").alias("athlete_id"), "fetched_at", *STORE_NAMES)


def cleaned_landed(parsed: DataFrame) -> DataFrame:
    good = with_reason(parsed).where(F.col("reject").isNull())
    return clean_activities(good, keys=LINE_KEYS, extra=("landed_at", "record_athlete_id"))


def latest_landed_copies(cleaned: DataFrame, with_versions: bool = False) -> DataFrame:
    """One row per activity_id: the line with the latest landed_at, then greatest
    file_name, then greatest line_no.  ``with_versions`` adds how many usable
    lines held the id and when the first and last of them landed."""
    extra = []
    if with_versions:
        extra = [F.count(F.lit(1)).alias("versions"), F.min("landed_at").alias("first_landed_at"),
                 F.max("landed_at").alias("last_landed_at")]
    return latest_by(cleaned, "activity_id", landed_copy_order(), extra)


def landed_batch(lines: DataFrame) -> DataFrame:
    """Store rows for an upsert from landed lines: one current copy per activity."""
    return latest_landed_copies(cleaned_landed(parsed_landed(lines))).select(*STORE_NAMES)
