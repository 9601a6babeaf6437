"""What a micro-batch of landed lines reads and leaves behind. All lines are made up for the test, broken ones included."""

import datetime as dt
import json

from tests.test_id_index import rows
from trailcount.sinks import StoreTable, new_run_folder
from trailcount.streaming import landed

DAY = dt.datetime(2026, 6, 1)


def record(aid, month=3, kudos=1):
    return json.dumps({"id": aid, "type": "Run", "kudos_count": kudos, "start_date": f"2026-{month:02}-03T04:05:06Z"})


def lines(spark, *texts, day=DAY):
    return spark.createDataFrame([(f"{day:%Y%m%d}.json", i, day, t) for i, t in enumerate(texts, 1)], landed.LINE_SCHEMA)


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def held(store):
    return sorted((r.activity_id, r.start_date.month, r.kudos_count) for r in store.read_rows().collect())


def test_lines_are_decoded_once(spark, monkeypatch):
    root = new_run_folder(spark, "decoded-once")
    plans = []
    for name in ("bad_lines", "parsed_landed_micro"):
        def seen(*args, inner=getattr(landed, name), **more):
            found = inner(*args, **more)
            plans.append(plan(found))
            return found
        monkeypatch.setattr(landed, name, seen)
    landed.upsert_newer(StoreTable(spark, f"{root}/store"), f"{root}/quarantine", lines(spark, record(1), "{"), 0)
    assert len(plans) == 2
    for text in plans:
        above, kept, below = text.partition("InMemoryRelation")
        assert kept and "regexp_extract_all" in below and "regexp_extract_all" not in above


def test_versions_and_months_are_looked_up_together(spark, monkeypatch):
    root = new_run_folder(spark, "looked-up-together")
    store = StoreTable(spark, f"{root}/store")
    store.replace(rows(spark, (1, 1), (1, 1), (1, 2), (1, None), (2, 2), (3, 5)))
    searched, inner = [], StoreTable.merge

    def merge(*args, held_months, **more):
        searched.extend(f for f in held_months.inputFiles() if "/store/" in f)
        return inner(*args, held_months=held_months, **more)

    monkeypatch.setattr(StoreTable, "merge", merge)
    months = landed.upsert_newer(store, f"{root}/quarantine", lines(spark, record(1, 6), record(4, 7)), 0)
    assert not searched
    assert sorted(m.month if m else 0 for m in months) == [0, 1, 2, 6, 7]
    assert held(store) == [(1, 6, 1), (2, 2, 0), (3, 5, 0), (4, 7, 1)]


def test_odd_lines_are_told_apart(spark):
    root = new_run_folder(spark, "odd-lines")
    store = StoreTable(spark, f"{root}/store")
    texts = [record(1), None, "", "{", "[1]", "null", "7", '{"id": null}', '{"id": 2}', record("3"), record(1, kudos=5),
             record(4) + " {}", '{"id": 5, "id": 6, "start_date": "2026-04-03T04:05:06Z"}']
    landed.upsert_newer(store, f"{root}/quarantine", lines(spark, *texts), 0)
    assert held(store) == [(1, 3, 5), (3, 3, 1), (6, 4, 0)]
    reasons = {r.line_no: r.reason for r in spark.read.parquet(f"{root}/quarantine").collect()}
    assert reasons == {**dict.fromkeys([2, 3, 4, 5, 6, 7, 12], "not_object"), 8: "no_id", 9: "no_date"}
