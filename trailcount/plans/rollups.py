"""Active athletes and typical distances over any range of months, from stored summaries.

Athletes who train every month must count once in a year, so monthly numbers cannot be added up. Each month keeps
sketches instead, which merge: one of its athletes, one of its distances.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcount.functions.time import month_start

#: Sizes of the sketches: counts of athletes are about 0.8 percent off, ranks of distances about 0.4.
ATHLETE_BITS, DISTANCE_ITEMS = 14, 800
WINDOWS = (1, 3, 12)
_SUMMARY = "month date, activities long, athletes binary, distances binary"


def summarised(activities: DataFrame) -> DataFrame:
    """One summary for each month of start_date; activities without an athlete or a start are left out."""
    known = activities.where("athlete_id IS NOT NULL AND start_date IS NOT NULL")
    return known.groupBy(month_start(F.col("start_date")).alias("month")).agg(
        F.count("*").alias("activities"), F.hll_sketch_agg("athlete_id", ATHLETE_BITS).alias("athletes"),
        F.kll_sketch_agg_double(F.col("distance").cast("double"), DISTANCE_ITEMS).alias("distances"))


def merged(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(
        F.sum("activities").alias("activities"), F.hll_union_agg("athletes").alias("athletes"),
        F.kll_merge_agg_double("distances", DISTANCE_ITEMS).alias("distances"))


@dataclass(frozen=True)
class MonthlySummaries:
    """Summaries stored below ``path``: one for each month, and those of each batch, from which the months are merged."""

    spark: SparkSession
    path: str

    def add(self, batch: str, activities: DataFrame) -> None:
        """Count the activities of a batch. Adding it again, also after a stop half-way, replaces its own share.

        An activity belongs to one batch, and a batch's name always stands for the same activities.
        """
        def replace(rows: DataFrame, name: str, key: str) -> None:
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(key).parquet(f"{self.path}/{name}")

        replace(summarised(activities).withColumn("batch", F.lit(batch)).coalesce(1), "batches", "batch")
        batches = self.spark.read.schema(f"{_SUMMARY}, batch string").parquet(f"{self.path}/batches")
        touched = batches.where(F.col("batch") == batch).select("month")
        replace(merged(batches.join(touched, "month", "left_semi"), "month"), "months", "month")

    def read(self) -> DataFrame:
        return self.spark.read.schema(_SUMMARY).parquet(f"{self.path}/months")

    def over(self, ranges: DataFrame) -> DataFrame:
        """``ranges`` with the activities, athletes and distances from month ``first`` to month ``last``.

        Both are first days of months. A range without activities has no row.
        """
        every = F.explode(F.sequence("first", "last", F.make_ym_interval(F.lit(0), F.lit(1))))
        found = merged(ranges.withColumn("month", every).join(self.read(), "month"), *ranges.columns)
        measured = F.kll_sketch_get_n_double("distances") > 0
        return found.select(
            *ranges.columns, "activities", F.hll_sketch_estimate("athletes").cast("double").alias("athletes"),
            *(F.when(measured, F.kll_sketch_get_quantile_double("distances", F.lit(p))).alias(name)
              for name, p in (("distance_p50", 0.5), ("distance_p90", 0.9))))

    def by_window(self, windows: tuple[int, ...] = WINDOWS) -> DataFrame:
        """For each month with activities, the windows of so many months that end with it."""
        ranges = self.read().select(F.explode(F.array(*map(F.lit, windows))).alias("window_months"), F.col("month").alias("last"))
        first = F.add_months("last", 1 - F.col("window_months"))
        return self.over(ranges.withColumn("first", first)).withColumnRenamed("last", "month").drop("first").select(
            "month", "window_months", "activities", "athletes", "distance_p50", "distance_p90")
