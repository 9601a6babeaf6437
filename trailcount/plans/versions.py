"""What all known copies of an activity tell together: its history, the copy that the
store should hold, and whether its athlete has deleted it since.

A copy is a usable record of the feed, timed by its page, or of a landed line, timed by its file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailcount.functions.json_text import is_marked, keep_repeated_keys
from trailcount.functions.numbers import is_integer_id_text, text_to_long
from trailcount.operators.dedupe import latest_by
from trailcount.operators.parse import athlete_id, key_text, raw_value
from trailcount.plans.batches import cleaned_feed, cleaned_landed, parsed_feed, parsed_landed
from trailcount.schema import STORE_NAMES
from trailcount.sinks import shared_root
from trailcount.sources.feed import OK_STATUS, elements_of, is_object
from trailcount.sources.landed import landed_objects


def known_copies(pages: DataFrame, lines: DataFrame) -> DataFrame:
    """Every copy as a store row, with ``seen_at`` and ``place``.

    Of copies seen at one time the one with the greatest ``place`` counts: the feed before landed lines, then
    the lowest page, lowest position and highest fetch_id, or the greatest file name and line number.
    Pages and lines that landed twice stay twice, as that changes no choice.
    """
    place = {"from_feed": "boolean", "page": "int", "pos": "int", "fetch_id": "bigint", "file_name": "string",
             "line_no": "int"}

    def copies(rows: DataFrame, seen_at: str, known: dict[str, Column]) -> DataFrame:
        fields = [known.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in place.items()]
        return rows.select(F.col(seen_at).alias("seen_at"), F.struct(*fields).alias("place"), *STORE_NAMES)

    feed = copies(cleaned_feed(parsed_feed(pages, dedupe=False)), "fetched_at", {
        "from_feed": F.lit(True), "page": -F.col("page"), "pos": -F.col("pos"), "fetch_id": F.col("fetch_id")})
    landed = copies(cleaned_landed(parsed_landed(lines, dedupe=False)), "landed_at", {
        "from_feed": F.lit(False), "file_name": F.col("file_name"), "line_no": F.col("line_no")})
    return feed.unionByName(landed)


def activity_history(pages: DataFrame, lines: DataFrame) -> DataFrame:
    """Each activity's versions in the order they were seen, with the time span in which each was current.

    Neighbouring copies equal in all store columns are one version. ``valid_to`` is NULL for the current one.
    """
    seen = latest_by(known_copies(pages, lines), ["activity_id", "seen_at"], [F.col("place")]).drop("place")
    row = F.struct(*STORE_NAMES[1:])

    def changes(rows: DataFrame, *group: str | Column) -> DataFrame:
        before = F.lag(row).over(Window.partitionBy(*group).orderBy("seen_at"))
        return rows.withColumn("repeats", row.eqNullSafe(before)).where(~F.col("repeats")).drop("repeats")

    # Repeats go day by day first, so the window over a whole activity sees few rows even if it is fetched all the time.
    versions = changes(changes(seen, "activity_id", F.to_date("seen_at")), "activity_id")
    in_order = Window.partitionBy("activity_id").orderBy("seen_at")
    return versions.select(
        "activity_id", F.row_number().over(in_order).alias("version"), F.col("seen_at").alias("valid_from"),
        F.lead("seen_at").over(in_order).alias("valid_to"), *STORE_NAMES[1:])


def repaired_store(pages: DataFrame, lines: DataFrame, activities: DataFrame) -> DataFrame:
    """One store row for each activity that is stored or known from a copy: its latest copy.

    An activity without copies keeps its stored row with the most kudos, as stale ones have fewer. Ties go to
    the greatest row by the columns in order. No row mixes values of several copies.
    """
    copies = known_copies(pages, lines)
    # NULL sorts lowest, so stored rows lose to any copy.
    unseen = [F.lit(None).cast(copies.schema[c].dataType).alias(c) for c in ("seen_at", "place")]
    ranked = F.struct("seen_at", "place", "kudos_count", F.struct(*STORE_NAMES).alias("row"))
    return copies.unionByName(activities.select(*unseen, *STORE_NAMES)).groupBy("activity_id").agg(
        F.max(ranked).alias("best")).select("best.row.*")


def usable_id(record: Column) -> Column:
    """A record's id if it is an object whose id is an integer or digit string, else NULL."""
    text = key_text(record, "id")
    return F.when(is_object(record) & is_integer_id_text(text, is_marked(raw_value(record, "id"))), text_to_long(text))


def complete_pulls(pulled: DataFrame) -> DataFrame:
    """(athlete_id, checked_at) of the pulls that read a feed to its end, with every record usable.

    ``pulled`` has a row for each response, with the ``ids`` of its records; NULL if it is not a list.
    """
    ids = F.col("ids")
    by_page = pulled.groupBy("session_id", "athlete_id", "page").agg(
        F.max(ids.isNotNull()).alias("is_read"), F.max(ids.isNotNull() & (F.size(ids) == 0)).alias("is_end"),
        F.max(F.coalesce(F.exists(ids, lambda i: i.isNull()), F.lit(False))).alias("has_unusable"),
        F.min("fetched_at").alias("fetched_at"))
    ends = by_page.where("is_end").groupBy("session_id").agg(F.min("page").alias("end"))
    pulls = by_page.join(ends, "session_id").groupBy("session_id", "athlete_id", "end").agg(
        F.count_if(F.col("is_read") & F.col("page").between(1, F.col("end"))).alias("n_read"),
        F.max("has_unusable").alias("has_unusable"), F.min("fetched_at").alias("checked_at"))
    return pulls.where((F.col("n_read") == F.col("end")) & ~F.col("has_unusable")).select("athlete_id", "checked_at")


def deleted_at_source(pages: DataFrame, lines: DataFrame, activities: DataFrame) -> DataFrame:
    """Activities last seen before their athlete's latest complete pull, which no longer held them.

    Athletes without a complete pull give no rows. ``in_store`` tells whether the store still has the activity.
    """
    shared_root(pages.sparkSession)  # names the checkpoint folder of a local session
    pulled = keep_repeated_keys(pages).select("session_id", "athlete_id", "page", "fetched_at", F.when(
        F.col("http_status") == OK_STATUS, F.transform(elements_of(F.col("body")), usable_id)).alias("ids")).checkpoint()
    record = F.col("record")
    landed = landed_objects(lines, dedupe=False).select(
        athlete_id(record).alias("athlete_id"), F.col("landed_at").alias("seen_at"), usable_id(record).alias("activity_id"))
    sightings = pulled.select("athlete_id", F.col("fetched_at").alias("seen_at"), F.explode("ids").alias("activity_id"))
    last = sightings.unionByName(landed).where("activity_id IS NOT NULL AND athlete_id IS NOT NULL").groupBy(
        "athlete_id", "activity_id").agg(F.max("seen_at").alias("last_seen"))
    checked = complete_pulls(pulled).groupBy("athlete_id").agg(F.max("checked_at").alias("checked_at"))
    stored = activities.select("activity_id").distinct().withColumn("stored", F.lit(True))
    return last.join(checked, "athlete_id").where(F.col("last_seen") < F.col("checked_at")).join(
        stored, "activity_id", "left").select(
        "athlete_id", "activity_id", "last_seen", "checked_at", F.col("stored").isNotNull().alias("in_store"))
