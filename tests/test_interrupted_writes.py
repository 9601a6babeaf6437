"""Loads and micro-batches that stop half-way and run again. All rows are made up for the test."""

import datetime as dt
import json

import pytest
from pyspark.sql import Row

from trailcount.plans.load import incremental_load, initial_backfill
from trailcount.plans.reports import report_monthly
from trailcount.sinks import HistoryTable, StoreTable, new_run_folder
from trailcount.streaming import landed

AS_OF = dt.date(2026, 12, 31)
RUN_AT = dt.datetime(2027, 1, 1, 6)


class Stopped(Exception):
    pass


def record(aid, month, kudos=1):
    return {"id": aid, "type": "Run", "distance": 1000.0, "kudos_count": kudos, "start_date": f"2026-{month:02}-03T04:05:06Z"}


def pages(spark, *records):
    return spark.createDataFrame([Row(fetch_id=1, session_id=1, athlete_id=1, page=1, fetched_at=dt.datetime(2026, 12, 20),
                                      http_status=200, body=json.dumps(records))])


def lines(spark, landed_at, *records):
    return spark.createDataFrame([(f"{landed_at:%Y%m%d}.json", i, landed_at, json.dumps(r)) for i, r in enumerate(records, 1)],
                                 landed.LINE_SCHEMA)


def rows(df):
    return sorted(map(str, df.collect()))


def held(store):
    return sorted((r.activity_id, r.start_date.month, r.kudos_count) for r in store.read_rows().collect())


def stop_while_months_are_swapped(store, staging, months):
    """Empties one month of the store, as a writer does before it puts the new files there."""
    schema = store.read().drop("activity_month").schema
    store.spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{store.path}/activity_month=2026-03-01")
    raise Stopped


def loaded(spark):
    root = new_run_folder(spark, "interrupted")
    store, history = StoreTable(spark, f"{root}/store"), HistoryTable(spark, f"{root}/history")
    initial_backfill(spark, pages(spark, record(1, 3), record(2, 3), record(3, 5)), store, history, dt.datetime(2026, 1, 1))
    return store, history


@pytest.mark.parametrize("place", ["swap", "history"])
def test_a_stopped_load_gives_the_same_store_when_run_again(spark, monkeypatch, place):
    store, history = loaded(spark)
    feed = pages(spark, record(1, 6, kudos=7), record(4, 3))
    with monkeypatch.context() as patch:
        if place == "swap":
            patch.setattr(StoreTable, "_put_in_place", stop_while_months_are_swapped)
        else:
            patch.setattr(HistoryTable, "append", lambda *_: (_ for _ in ()).throw(Stopped()))
        with pytest.raises(Stopped):
            incremental_load(spark, feed, store, history, RUN_AT)
    if place == "swap":
        assert 2 not in {a for a, _, _ in held(store)}
    assert history.read().count() == 1
    assert incremental_load(spark, feed, store, history, RUN_AT).history_written
    assert held(store) == [(1, 6, 7), (2, 3, 1), (3, 5, 1), (4, 3, 1)]
    assert history.read().count() == 2


def test_a_stopped_load_is_finished_even_if_the_next_feed_is_empty(spark, monkeypatch):
    store, history = loaded(spark)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(StoreTable, "_put_in_place", stop_while_months_are_swapped)
        incremental_load(spark, pages(spark, record(4, 3)), store, history, RUN_AT)
    assert incremental_load(spark, pages(spark), store, history, RUN_AT).batch_rows == 0
    assert held(store) == [(1, 3, 1), (2, 3, 1), (3, 5, 1), (4, 3, 1)]


@pytest.mark.parametrize("place", ["swap", "report"])
def test_a_replayed_micro_batch_completes_store_and_report(spark, monkeypatch, place):
    root = new_run_folder(spark, "replayed")
    latest, report = StoreTable(spark, f"{root}/latest"), f"{root}/report"
    handle = landed.report_micro_batch(latest, report, f"{root}/quarantine", AS_OF)
    handle(lines(spark, dt.datetime(2026, 6, 1), record(1, 3), record(2, 3), record(3, 5)), 0)
    # Activity 3 moves from May, which is then empty, to June.
    second = lines(spark, dt.datetime(2026, 7, 1), record(3, 6, kudos=7), record(4, 3))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        if place == "swap":
            patch.setattr(StoreTable, "_put_in_place", stop_while_months_are_swapped)
        else:
            patch.setattr(landed, "refresh_report_months", lambda *_: (_ for _ in ()).throw(Stopped()))
        handle(second, 1)
    handle(second, 1)
    assert held(latest) == [(1, 3, 1), (2, 3, 1), (3, 6, 7), (4, 3, 1)]
    got = landed.read_report(spark, report)
    assert rows(got) == rows(report_monthly(latest.read_rows(), AS_OF))
    assert sorted((r.activity_period, r.activity_count) for r in got.collect()) == [("2026-03", 3), ("2026-06", 1)]


def test_a_first_load_can_be_repeated_and_may_find_nothing(spark, monkeypatch):
    root = new_run_folder(spark, "first-load")
    store, history = StoreTable(spark, f"{root}/store"), HistoryTable(spark, f"{root}/history")
    assert not initial_backfill(spark, pages(spark), store, history, RUN_AT).history_written
    assert store.read_rows().count() == history.read().count() == 0
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(HistoryTable, "append", lambda *_: (_ for _ in ()).throw(Stopped()))
        initial_backfill(spark, pages(spark, record(1, 3)), store, history, RUN_AT)
    initial_backfill(spark, pages(spark, record(1, 3)), store, history, RUN_AT)
    assert held(store) == [(1, 3, 1)] and history.read().count() == 1
    with pytest.raises(FileExistsError):
        initial_backfill(spark, pages(spark, record(1, 3)), store, history, RUN_AT)
