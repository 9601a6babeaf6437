"""Refreshing only the touched months of the stream-maintained monthly report."""

import datetime as dt

from pyspark.sql import functions as F

from trailcount.plans.reports import report_monthly
from trailcount.schema import STORE_NAMES, STORE_SCHEMA
from trailcount.sinks import StoreTable, new_run_folder
from trailcount.streaming import landed
from trailcount.streaming.landed import read_report, refresh_report_months

AS_OF = dt.date(2026, 12, 31)


def activity(spark, aid, kind, start, kudos=1):
    """One made-up store row: an activity of ``kind`` starting at ``start``."""
    values = {n: None for n in STORE_NAMES}
    values.update(activity_id=aid, name="made up", distance=5000.0, moving_time=1800.0, elapsed_time=1900.0,
                  total_elevation_gain=12.5, type=kind, workout_type="", location_country="",
                  achievement_count=0, kudos_count=kudos, comment_count=0, athlete_count=1, photo_count=0,
                  average_speed=10.0, max_speed=20.0, average_cadence=0.0, average_temp=0.0,
                  average_heartrate=0.0, max_heartrate=0, suffer_score=0, start_date=start, timezone="",
                  lat=0.0, lng=0.0)
    return spark.createDataFrame([tuple(values[n] for n in STORE_NAMES)], STORE_SCHEMA)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_only_touched_months_change(spark):
    root = new_run_folder(spark, "report-refresh")
    latest, report = StoreTable(spark, f"{root}/latest"), f"{root}/report"
    first = (activity(spark, 1, "Run", dt.datetime(2024, 3, 5, 7))
             .unionByName(activity(spark, 2, "ride ", dt.datetime(2024, 4, 1, 0)))
             .unionByName(activity(spark, 3, "Swim", dt.datetime(2024, 5, 9, 9)))
             .unionByName(activity(spark, 4, "Run", None)))
    latest.replace(first)
    refresh_report_months(latest, [dt.date(2024, 3, 1), dt.date(2024, 4, 1), dt.date(2024, 5, 1), None],
                          report, AS_OF)
    assert rows(read_report(spark, report)) == rows(report_monthly(latest.read_rows(), AS_OF))
    assert {r[0] for r in read_report(spark, report).select("activity_period").collect()} == {"2024-03", "2024-04"}

    # Activity 1 is edited and moves from March to June: March loses its only row.
    months = latest.merge(activity(spark, 1, "Run", dt.datetime(2024, 6, 2, 6), kudos=9)).months
    assert set(months) == {dt.date(2024, 3, 1), dt.date(2024, 6, 1)}
    refresh_report_months(latest, months, report, AS_OF)
    got = read_report(spark, report)
    assert rows(got) == rows(report_monthly(latest.read_rows(), AS_OF))
    assert {r[0] for r in got.select("activity_period").collect()} == {"2024-04", "2024-06"}
    assert got.where(F.col("activity_period") == "2024-06").first()["avg_kudos"] == 9


def test_months_are_computed_once(spark, monkeypatch):
    root = new_run_folder(spark, "report-refresh-once")
    latest, computed = StoreTable(spark, f"{root}/latest"), spark.sparkContext.accumulator(0)
    latest.replace(activity(spark, 1, "Run", dt.datetime(2024, 3, 5, 7))
                   .unionByName(activity(spark, 2, "Ride", dt.datetime(2024, 4, 1))))

    def count(_):
        computed.add(1)
        return True

    counted = F.udf(count, "boolean").asNondeterministic()
    monkeypatch.setattr(landed, "report_monthly", lambda *a: report_monthly(*a).where(counted("activity_period")))
    refresh_report_months(latest, [dt.date(2024, 3, 1), dt.date(2024, 4, 1), dt.date(2024, 5, 1)], f"{root}/report", AS_OF)
    assert computed.value == 2
    assert rows(read_report(spark, f"{root}/report")) == rows(report_monthly(latest.read_rows(), AS_OF))


def test_nothing_touched_writes_nothing(spark):
    root = new_run_folder(spark, "report-refresh-empty")
    latest = StoreTable(spark, f"{root}/latest")
    latest.replace(activity(spark, 7, "Run", dt.datetime(2024, 3, 5, 7)))
    refresh_report_months(latest, [], f"{root}/report", AS_OF)
    refresh_report_months(latest, [None], f"{root}/report", AS_OF)
    assert read_report(spark, f"{root}/report").count() == 0
