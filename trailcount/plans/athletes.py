"""What an athlete's activities tell in the order they took place: personal records,
training load, fitness, and workouts recorded twice.

The input has one row per activity, with its ``athlete_id``; rows without one are left out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailcount.functions.text import type_key
from trailcount.functions.time import ntz_literal, seconds_between
from trailcount.operators.filters import is_report_type
from trailcount.sinks import shared_root

_BLOCK_DAYS = 256
MEASURES = ["distance", "moving_time", "total_elevation_gain", "average_speed"]


def _kept(rows: DataFrame) -> DataFrame:
    """Rows saved in the checkpoint folder, for plans that read them twice."""
    shared_root(rows.sparkSession)  # names the checkpoint folder of a local session
    return rows.checkpoint()


def with_best_before(rows: DataFrame, keys: list[str], value: Column) -> DataFrame:
    """``rows`` with ``before``: the greatest ``value`` among the earlier rows with the same keys, else NULL.

    Rows are ordered by start_date, then activity_id. A window over all rows of a very busy athlete would
    run in one task, so windows over rows hold one day each; another one, with a row for
    each day, carries the greatest value of the days before.
    """
    rows = rows.withColumn("day", F.to_date("start_date"))
    earlier = (Window.unboundedPreceding, -1)
    days = rows.groupBy(*keys, "day").agg(F.max(value).alias("best")).select(*keys, "day", F.max("best").over(
        Window.partitionBy(*keys).orderBy("day").rowsBetween(*earlier)).alias("days_before"))
    same_day = Window.partitionBy(*keys, "day").orderBy("start_date", "activity_id").rowsBetween(*earlier)
    return rows.withColumn("this_day", F.max(value).over(same_day)).join(days, [*keys, "day"]).withColumn(
        "before", F.greatest("days_before", "this_day")).drop("day", "days_before", "this_day")


def personal_records(activities: DataFrame) -> DataFrame:
    """Runs and rides that beat everything their athlete had done before in that sport, by measure.

    Only values above 0 count, and equalling a record is none. ``previous_value`` is NULL for a first record.
    """
    keys = ["athlete_id", "sport", "measure"]
    values = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES))
    rows = activities.where(F.col("athlete_id").isNotNull() & is_report_type(F.col("type"))).select(
        "activity_id", "athlete_id", type_key(F.col("type")).alias("sport"), "start_date", F.inline(values)).where("value > 0")
    records = with_best_before(_kept(rows), keys, F.col("value")).where("before IS NULL OR value > before")
    after = F.lead("value").over(Window.partitionBy(*keys).orderBy("value"))
    return records.select("activity_id", "measure", "athlete_id", "sport", "start_date", "value",
                          F.col("before").alias("previous_value"), after.isNull().alias("is_current"))


def training_load(activities: DataFrame) -> DataFrame:
    """Each athlete's effort by day, over 7 and over 28 days, and the ratio of the 7 days to the average week.

    Effort is the suffer score. Days without an activity have no row, but they take up
    their place in the 7 and 28 days.
    """
    days = activities.where("athlete_id IS NOT NULL").groupBy(
        "athlete_id", F.to_date("start_date").alias("day")).agg(F.sum("suffer_score").alias("day_load"))

    def load(n_days: int) -> Column:
        return F.sum("day_load").over(
            Window.partitionBy("athlete_id").orderBy(F.unix_date("day")).rangeBetween(1 - n_days, 0))

    return days.select("athlete_id", "day", "day_load", load(7).alias("load_7d"), load(28).alias("load_28d")).withColumn(
        "load_ratio", F.when(F.col("load_28d") != 0, F.col("load_7d") / (F.col("load_28d") / 4)))


def fitness_curve(activities: DataFrame, as_of: dt.date) -> DataFrame:
    """Each athlete's fitness and fatigue on every day from the first activity to ``as_of``: effort that fades slowly and quickly.

    Each day moves fitness by 1/42 of the way towards the day's effort, and fatigue by 1/7. So an effort of n days
    ago counts with (1 - 1/42)^n / 42. Only days with an activity are added up; rest days follow from the last one.
    """
    day_no = F.unix_date("day")
    days = activities.where(F.col("athlete_id").isNotNull() & (F.to_date("start_date") <= F.lit(as_of))).groupBy(
        "athlete_id", F.to_date("start_date").alias("day")).agg(F.sum("suffer_score").alias("day_load")).withColumn(
        "block", F.floor(day_no / _BLOCK_DAYS))
    days = _kept(days)
    fading = {"fitness": 42, "fatigue": 7}
    # Sums within a block are weighted by powers of the days since its start, which would overflow over many years.
    # What earlier blocks leave is added from one sum for each of them.
    since = day_no - F.col("block") * _BLOCK_DAYS
    blocks = days.groupBy("athlete_id", "block").agg(*(
        F.sum(F.col("day_load") / n * F.pow(F.lit(1 - 1 / n), _BLOCK_DAYS - since)).alias(name) for name, n in fading.items()))
    earlier = Window.partitionBy("athlete_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("athlete_id", "block", F.collect_list(F.struct("block", *fading)).over(earlier).alias("earlier"))

    def now(name: str, n: int) -> Column:
        keep = F.lit(1 - 1 / n)
        own = F.sum(F.col("day_load") / n * F.pow(keep, -since)).over(
            Window.partitionBy("athlete_id", "block").orderBy("day")) * F.pow(keep, since)
        return own + F.aggregate("earlier", F.lit(0.0), lambda total, b: total + b[name] * F.pow(
            keep, day_no - (b["block"] + 1) * _BLOCK_DAYS))

    following = F.lead("day").over(Window.partitionBy("athlete_id").orderBy("day"))
    known = days.join(blocks, ["athlete_id", "block"]).select(
        "athlete_id", "day", "day_load", *(now(name, n).alias(name) for name, n in fading.items()),
        F.coalesce(F.date_diff(following, "day"), F.date_diff(F.lit(as_of), "day") + 1).alias("n_days"))
    every = known.select("*", F.explode(F.sequence(F.lit(0), F.col("n_days") - 1)).alias("rest"))
    return every.select("athlete_id", F.date_add("day", F.col("rest")).alias("day"),
                        F.when(F.col("rest") == 0, F.col("day_load")).otherwise(0).alias("day_load"),
                        *((F.col(name) * F.pow(F.lit(1 - 1 / n), "rest")).alias(name) for name, n in fading.items()))


def overlapping_recordings(activities: DataFrame) -> DataFrame:
    """Activities that start while an earlier one of the same athlete still runs.

    ``overlaps_id`` is the earlier activity that ends last, on a tie the first of them, and
    ``overlap_seconds`` the time during which both run.
    """
    start = seconds_between(ntz_literal("1970-01-01 00:00:00"), F.col("start_date"))
    rows = activities.where("athlete_id IS NOT NULL AND elapsed_time > 0").select(
        "activity_id", "athlete_id", "start_date", "elapsed_time", start.alias("start"))
    # The greatest of these ends last; on a tie it has the earliest start, then the smallest id.
    recording = F.struct((F.col("start") + F.col("elapsed_time")).alias("end"), (-F.col("start")).alias("minus_start"),
                         F.bitwise_not("activity_id").alias("not_id"), "elapsed_time")
    both = with_best_before(_kept(rows), ["athlete_id"], recording).where(F.col("start") < F.col("before.end"))
    left_of_earlier = F.col("before.elapsed_time") - (F.col("start") + F.col("before.minus_start"))
    return both.select("activity_id", "athlete_id", "start_date", F.bitwise_not("before.not_id").alias("overlaps_id"),
                       F.least("elapsed_time", left_of_earlier).alias("overlap_seconds"))
