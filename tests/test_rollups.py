"""Stored monthly summaries against exact counts. Small tables are made up for the test."""

import datetime as dt
import random

from trailcount import jobs
from trailcount.plans.batches import dedupe_feed
from trailcount.plans.rollups import MonthlySummaries


def month_number(day):
    return day.year * 12 + day.month


def check_windows(got, rows):
    """``rows`` are (athlete_id, start_date, distance)."""
    rows = [(a, month_number(s), d) for a, s, d in rows if a is not None and s is not None]
    assert {(month_number(r.month), r.window_months) for r in got} == {(m, n) for _, m, _ in rows for n in (1, 3, 12)}
    for r in got:
        last = month_number(r.month)
        window = [(a, d) for a, m, d in rows if last - r.window_months < m <= last]
        athletes = len({a for a, _ in window})
        assert r.month.day == 1 and r.activities == len(window)
        assert abs(r.athletes - athletes) <= 0.05 * athletes
        distances = [d for _, d in window if d is not None]
        for p, value in ((0.5, r.distance_p50), (0.9, r.distance_p90)):
            if not distances:
                assert value is None
                continue
            assert sum(d < value for d in distances) <= (p + 0.02) * len(distances)
            assert sum(d <= value for d in distances) >= (p - 0.02) * len(distances)


def test_batches_add_up_and_repeats_change_nothing(spark, tmp_path):
    rng = random.Random(3)
    rows = [(rng.randrange(2500), dt.datetime(2024, 1, 1) + dt.timedelta(days=rng.randrange(420)), float(rng.choice([0, 5000, rng.random() * 9e4])))
            for _ in range(12_000)]
    rows += [(None, dt.datetime(2024, 5, 1), 1.0), (7, None, 1.0), (8, dt.datetime(2019, 12, 31, 23, 59, 59), None)]
    parts = [rows[:9000], rows[9000:]]
    tables = [spark.createDataFrame(p, "athlete_id long, start_date timestamp_ntz, distance double") for p in parts]
    summaries = MonthlySummaries(spark, f"{tmp_path}/summaries")
    summaries.add("2024-01-01", tables[0])
    summaries.add("b/2", tables[1])
    check_windows(summaries.by_window().collect(), rows)
    before = {r.month: (r.activities, r.athletes) for r in summaries.read().collect()}
    assert len(before) == summaries.read().count()
    summaries.add("2024-01-01", tables[0])
    summaries.add("none", tables[0].limit(0))
    assert {r.month: (r.activities, r.athletes) for r in summaries.read().collect()} == before
    check_windows(summaries.by_window().collect(), rows)


def test_feed_windows(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = dedupe_feed(jobs.pages(spark, folder)).select("athlete_id", "start_date", "distance").collect()
    check_windows(jobs.active_athletes_rollup(spark, folder).collect(), rows)
