"""Erase everything held about athletes who ask for it: feed pages, landed lines and stored activities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailcount.functions.json_text import is_marked, keep_repeated_keys
from trailcount.functions.numbers import is_integer_id_text, text_to_long
from trailcount.operators.parse import athlete_id, key_text, raw_value
from trailcount.sources.feed import feed_records
from trailcount.sources.landed import landed_objects, line_variant

_OWNED = "athlete_id bigint, activity_id bigint"


def _activity_id(record: Column) -> Column:
    text = key_text(record, "id")
    is_number = F.coalesce(is_marked(raw_value(record, "id")), F.lit(False))
    return F.when(is_integer_id_text(text, is_number), text_to_long(text))


def line_athlete(text: Column) -> Column:
    """The athlete a landed line names; NULL if it is unreadable or names none."""
    return athlete_id(line_variant(text))


def erase_athletes(requests: DataFrame, pages: DataFrame, lines: DataFrame, store: DataFrame, found: str,
                   target: str) -> DataFrame:
    """Write the three tables without the data of the athletes in ``requests`` (column athlete_id), and return what went.

    The tables go to ``target`` as feed_pages, landed_records and activities, for the caller to put in place of the
    old ones, and the report to erased: for each athlete the number of page_rows, landed_rows and store_rows, 0
    included. A stored activity names no athlete: the raw data do. Which activities are theirs is therefore noted in
    the table ``found`` before anything else is written. Give the same ``found`` to a retry, with a new ``target``: it
    then finds the stored rows even if the raw data have gone already.

    Rows that name no athlete stay, unreadable lines among them. An activity found with two athletes counts for both.
    """
    spark = store.sparkSession
    asked = requests.select(F.col("athlete_id").cast("long").alias("athlete_id")).where("athlete_id IS NOT NULL").distinct()
    record = F.col("record")
    owned = feed_records(pages, dedupe=False).select("athlete_id", _activity_id(record).alias("activity_id")).unionByName(
        landed_objects(lines, dedupe=False).select(athlete_id(record).alias("athlete_id"), _activity_id(record).alias("activity_id")))
    owned.where("activity_id IS NOT NULL").join(asked, "athlete_id", "left_semi").distinct().write.mode("append").parquet(found)
    owned = spark.read.schema(_OWNED).parquet(found).join(asked, "athlete_id", "left_semi").distinct()

    named = keep_repeated_keys(lines).select(F.struct("*").alias("line"), line_athlete(F.col("record")).alias("athlete_id"))
    # Activities are counted by id first: one may be stored very often, and belong to several athletes.
    stored = store.groupBy("activity_id").agg(F.count("*").alias("n")).join(owned, "activity_id").groupBy("athlete_id").agg(
        F.sum("n").alias("store_rows"))
    counts = [pages.groupBy("athlete_id").agg(F.count("*").alias("page_rows")),
              named.groupBy("athlete_id").agg(F.count("*").alias("landed_rows")), stored]
    report = asked
    for count in counts:
        report = report.join(count, "athlete_id", "left")
    report.fillna(0).write.parquet(f"{target}/erased")

    pages.join(asked, "athlete_id", "left_anti").select(*pages.columns).write.parquet(f"{target}/feed_pages")
    named.join(asked, "athlete_id", "left_anti").select("line.*").write.parquet(f"{target}/landed_records")
    store.join(owned, "activity_id", "left_anti").select(*store.columns).write.parquet(f"{target}/activities")
    return spark.read.schema("athlete_id bigint, page_rows bigint, landed_rows bigint, store_rows bigint").parquet(
        f"{target}/erased")
