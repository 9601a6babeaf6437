"""Monthly and yearly activity reports.

Plan shape: scan only the seven columns a report needs, filter to runs and
rides (the start-date bounds of the monthly calendar are pushed to the Parquet
scan), partially aggregate per task, shuffle one row per period and task,
finish the aggregate, and format.  The calendar is applied as a range filter,
which is what the inner join to a contiguous month calendar amounts to; the
dense report left-joins the (at most one row per month) aggregate onto the
generated calendar.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcount.functions.text import type_key
from trailcount.functions.time import as_datetime, month_start, period_label, year_start
from trailcount.operators.filters import is_report_type
from trailcount.schema import CALENDAR_START, REPORT_NAMES, RUN_TYPE

REPORT_INPUT = ["type", "start_date", "distance", "moving_time", "total_elevation_gain",
                "athlete_count", "kudos_count"]
MONTHLY_VIEW = "monthly_activity_report"
YEARLY_VIEW = "yearly_activity_report"


def _int_avg(x: str) -> Column:
    """Mean of an integer column truncated toward zero, as the database's AVG of a
    BIGINT does (3 and 4 give 3)."""
    s, n = F.sum(x), F.count(x)
    return F.when(n > 0, F.expr(f"sum({x}) div count({x})"))


def _report_aggs(exact_avg: bool) -> list[Column]:
    t = type_key(F.col("type"))
    is_run = t == RUN_TYPE
    if exact_avg:
        avgs = [F.round(F.avg("athlete_count"), 1), F.round(F.avg("kudos_count"), 1)]
    else:
        avgs = [_int_avg("athlete_count"), _int_avg("kudos_count")]
    return [
        F.count(F.lit(1)).alias("activity_count"),
        F.count_if(is_run).alias("run_count"),
        F.count_if(~is_run).alias("ride_count"),
        F.round(F.coalesce(F.sum(F.when(is_run, F.col("distance"))) / 1000, F.lit(0.0)), 1).alias("total_km_ran"),
        F.round(F.coalesce(F.sum(F.when(~is_run, F.col("distance"))) / 1000, F.lit(0.0)), 1).alias("total_km_rode"),
        F.round(F.sum("moving_time") / 3600, 1).alias("total_time_hours"),
        F.round(F.sum("total_elevation_gain"), 1).alias("total_elevation_gain_meters"),
        F.sum("athlete_count").alias("total_people_exercised_with"),
        avgs[0].alias("avg_people_exercised_with"),
        avgs[1].alias("avg_kudos"),
        F.round(F.coalesce(F.stddev_samp("kudos_count"), F.lit(0.0)), 1).alias("std_kudos"),
    ]


def calendar_end(as_of: dt.date | dt.datetime | str | None, months_after: int = 1) -> dt.date:
    """First day of the month ``months_after`` months after as_of's month; today's (UTC) without ``as_of``."""
    d = (as_datetime(as_of) if as_of else dt.datetime.now(dt.timezone.utc)).date().replace(day=1)
    m = d.month - 1 + months_after
    return d.replace(year=d.year + m // 12, month=m % 12 + 1)


def month_calendar(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One row per first-of-month date from start to end inclusive."""
    return spark.range(1).select(F.explode(F.sequence(
        F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"), F.expr("interval 1 month"))).alias("period"))


def period_report(activities: DataFrame, grain: str = "month", *, keys: Sequence[str] = (),
                  start: str | dt.date | None = None, end: str | dt.date | None = None,
                  exact_avg: bool = False) -> DataFrame:
    """Report rows per (keys, period) holding a run or ride.

    ``grain`` is 'month' or 'year'.  ``start``/``end`` bound the periods
    (inclusive first-of-month dates); rows outside, and rows without a start
    time, drop out when bounds are given.  Repeated rows count each time.
    """
    period = month_start(F.col("start_date")) if grain == "month" else year_start(F.col("start_date"))
    rows = activities.select(*keys, *REPORT_INPUT).where(is_report_type(F.col("type")))
    if start is not None:
        rows = rows.where(F.col("start_date") >= F.lit(str(start)).cast("timestamp_ntz"))
    if end is not None:
        next_start = calendar_end(end, 1)
        rows = rows.where(F.col("start_date") < F.lit(str(next_start)).cast("timestamp_ntz"))
    agg = rows.groupBy(*keys, period.alias("period")).agg(*_report_aggs(exact_avg))
    tag = "Monthly" if grain == "month" else "Yearly"
    return agg.select(*keys, period_label(F.col("period"), grain).alias("activity_period"),
                      *REPORT_NAMES[1:-1], F.lit(tag).alias("period_type"))


def report_monthly(activities: DataFrame, as_of: str | dt.date | dt.datetime | None = None, *,
                   keys: Sequence[str] = (), start: str = CALENDAR_START, exact_avg: bool = False) -> DataFrame:
    """Monthly report over the calendar from ``start`` to the month after as_of's."""
    return period_report(activities, "month", keys=keys, start=start, end=calendar_end(as_of, 1),
                         exact_avg=exact_avg)


def report_yearly(activities: DataFrame, *, keys: Sequence[str] = (), exact_avg: bool = False) -> DataFrame:
    """Yearly report over all rows; a NULL start time forms its own NULL period."""
    return period_report(activities, "year", keys=keys, exact_avg=exact_avg)


def report_monthly_dense(activities: DataFrame, as_of: str | dt.date | dt.datetime | None = None, *,
                         start: str = CALENDAR_START) -> DataFrame:
    """Monthly report with a row for every month from ``start`` to as_of's month.

    A month without runs or rides has zero counts, 0.0 distances and
    deviation, and NULL for the sums and averages of an empty set.
    """
    spark = activities.sparkSession
    end = calendar_end(as_of, 0)
    agg = period_report(activities, "month", start=start, end=end)
    cal = month_calendar(spark, start, end).select(period_label(F.col("period"), "month").alias("activity_period"))
    # The aggregate holds at most one row per calendar month, so it is bounded
    # by the calendar length and safe to broadcast.
    joined = cal.join(F.broadcast(agg), "activity_period", "left")
    zero = {"activity_count": 0, "run_count": 0, "ride_count": 0,
            "total_km_ran": 0.0, "total_km_rode": 0.0, "std_kudos": 0.0}
    cols = []
    for name in REPORT_NAMES:
        if name in zero:
            cols.append(F.coalesce(F.col(name), F.lit(zero[name])).alias(name))
        elif name == "period_type":
            cols.append(F.lit("Monthly").alias(name))
        else:
            cols.append(F.col(name))
    return joined.select(*cols)


_VIEW_SQL = """
CREATE OR REPLACE TEMPORARY VIEW {name} AS
SELECT date_format(start_date, '{label}') AS activity_period,
       count(*) AS activity_count,
       count_if(sport = 'RUN') AS run_count,
       count_if(sport <> 'RUN') AS ride_count,
       round(coalesce(sum(distance) FILTER (WHERE sport = 'RUN') / 1000, 0), 1) AS total_km_ran,
       round(coalesce(sum(distance) FILTER (WHERE sport <> 'RUN') / 1000, 0), 1) AS total_km_rode,
       round(sum(moving_time) / 3600, 1) AS total_time_hours,
       round(sum(total_elevation_gain), 1) AS total_elevation_gain_meters,
       sum(athlete_count) AS total_people_exercised_with,
       sum(athlete_count) DIV count(athlete_count) AS avg_people_exercised_with,
       sum(kudos_count) DIV count(kudos_count) AS avg_kudos,
       round(coalesce(stddev_samp(kudos_count), 0), 1) AS std_kudos,
       '{tag}' AS period_type
FROM (SELECT *, upper(rtrim(type)) AS sport FROM {source})
WHERE sport IN ('RUN', 'RIDE', 'VIRTUALRIDE'){bounds}
GROUP BY 1
"""


def create_views(spark: SparkSession, source: str, as_of: str | dt.date | dt.datetime | None = None,
                 monthly: str = MONTHLY_VIEW, yearly: str = YEARLY_VIEW) -> tuple[str, str]:
    """Register both reports as temporary views over ``source`` and return their names.

    ``source`` is a table name or a path in the form parquet.`path`. The views are
    SQL text, so they show the table as it is when queried, rows added later
    included. Without ``as_of`` the calendar follows the current date.
    """
    today = "current_date()" if as_of is None else f"DATE '{as_datetime(as_of).date()}'"
    bounds = (f" AND start_date >= TIMESTAMP_NTZ '{CALENDAR_START}'"
              f" AND start_date < trunc(add_months({today}, 2), 'MM')")
    spark.sql(_VIEW_SQL.format(name=monthly, label="yyyy-MM", tag="Monthly", source=source, bounds=bounds))
    spark.sql(_VIEW_SQL.format(name=yearly, label="yyyy", tag="Yearly", source=source, bounds=""))
    return monthly, yearly
