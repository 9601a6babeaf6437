"""Loads, watermark filters, dedupe and audits checked against a plain-Python
reading of the same tables."""

import datetime as dt
import math
from collections import Counter

import pandas as pd
import pytest

from tests import plain_feed as R
from trailcount import jobs
from trailcount.plans import audits
from trailcount.plans.load import incremental_load
from trailcount.sinks import HistoryTable, StoreTable, new_run_folder


def py(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "item"):
        return py(v.item())
    return v


def table_rows(d, name):
    df = pd.read_parquet(f"{d}/{name}.parquet")
    return [{k: py(v) for k, v in r.items()} for r in df.to_dict("records")]


def norm(t):
    return tuple(py(x) for x in t)


def bag(rows):
    return Counter(norm(r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, data_dir):
    d = f"{data_dir}/{request.param}"
    pages = table_rows(d, "feed_pages")
    return {
        "dir": d,
        "pages": pages,
        "usable": list(R.usable_feed(pages)),
        "store": table_rows(d, "activities"),
        "lines": table_rows(d, "landed_records"),
        "watermark": max(r["updated_datetime"] for r in table_rows(d, "load_history")),
    }


def spark_store(df):
    return bag(tuple(r) for r in df.collect())


def expected_store(data, batch):
    ids = set(batch)
    kept = [R.store_tuple(r) for r in data["store"] if r["activity_id"] not in ids]
    return bag(kept + [R.store_tuple(v[3]) for v in batch.values()])


def test_dedupe_feed_records(spark, data):
    best = R.latest_feed(data["usable"])
    got = {r["activity_id"]: r for r in jobs.dedupe_feed_records(spark, data["dir"]).collect()}
    assert set(got) == set(best)
    for k, (p, pos, rec, row) in best.items():
        athlete = rec.get("athlete", {}).get("id") if isinstance(rec.get("athlete"), dict) else None
        assert got[k]["session_id"] == p["session_id"] and got[k]["fetched_at"] == p["fetched_at"]
        assert got[k]["athlete_id"] == (int(athlete) if athlete is not None else None)
        assert norm(tuple(got[k][c] for c in R.STORE_COLUMNS)) == norm(R.store_tuple(row))


def test_filter_after_watermark(spark, data):
    w = data["watermark"]
    want = {(p["fetch_id"], pos) for p, pos, rec in R.feed_records(data["pages"])
            if (sd := R.parse(rec)["start_date"]) is not None and sd > w}
    got = {(r["fetch_id"], r["pos"]) for r in jobs.filter_after_watermark_job(spark, data["dir"]).collect()}
    assert got == want


def take_while(pages, w):
    by_session = {}
    for p, pos, rec in R.feed_records(pages):
        sd = R.parse(rec)["start_date"]
        if sd is not None:
            by_session.setdefault(p["session_id"], []).append(((p["page"], pos, p["fetch_id"]), sd))
    kept = set()
    for recs in by_session.values():
        for (page, pos, fetch_id), sd in sorted(recs):
            if sd <= w:
                break
            kept.add((fetch_id, pos))
    return kept


def test_filter_take_while(spark, data):
    got = {(r["fetch_id"], r["pos"]) for r in jobs.filter_take_while_job(spark, data["dir"]).collect()}
    assert got == take_while(data["pages"], data["watermark"])


def test_incremental_load(spark, data):
    w = data["watermark"]
    batch = R.latest_feed(c for c in data["usable"] if c[3]["start_date"] > w)
    assert spark_store(jobs.incremental_load_job(spark, data["dir"])) == expected_store(data, batch)


def test_incremental_load_lookback(spark, data):
    w = data["watermark"] - dt.timedelta(days=7)
    batch = R.latest_feed(c for c in data["usable"] if c[3]["start_date"] > w)
    assert spark_store(jobs.incremental_load_lookback(spark, data["dir"])) == expected_store(data, batch)


def test_incremental_load_take_while(spark, data):
    kept = take_while(data["pages"], data["watermark"])
    batch = R.latest_feed(c for c in data["usable"] if (c[0]["fetch_id"], c[1]) in kept)
    assert spark_store(jobs.incremental_load_take_while(spark, data["dir"])) == expected_store(data, batch)


def test_incremental_load_replace(spark, data):
    w = data["watermark"]
    batch = R.latest_feed(c for c in data["usable"] if c[3]["start_date"] > w)
    want = bag(R.store_tuple(v[3]) for v in batch.values())
    assert spark_store(jobs.incremental_load_replace(spark, data["dir"])) == want


def test_initial_backfill(spark, data):
    batch = R.latest_feed(data["usable"])
    want = bag(R.store_tuple(v[3]) for v in batch.values())
    assert spark_store(jobs.initial_backfill_job(spark, data["dir"])) == want


def test_load_retry_and_empty_batch(spark, data):
    """A second run of the same load changes nothing; a run with nothing new
    writes no history row."""
    d = data["dir"]
    root = new_run_folder(spark, "load-law")
    store, hist = StoreTable(spark, f"{root}/activities"), HistoryTable(spark, f"{root}/history")
    store.replace(jobs.activities(spark, d))
    jobs.history(spark, d).write.parquet(hist.path)
    run_at = dt.datetime(2027, 1, 1, 6, 0, 0)
    first = incremental_load(spark, jobs.pages(spark, d), store, hist, run_at)
    after_first = spark_store(store.read_rows())
    assert first.history_written and hist.read().count() == 509
    assert sum(first.rejected.values()) > 0
    # The history now says run_at; nothing in the feed starts after it.
    second = incremental_load(spark, jobs.pages(spark, d), store, hist, run_at)
    assert second.batch_rows == 0 and not second.history_written
    assert hist.read().count() == 509
    assert spark_store(store.read_rows()) == after_first


def test_upsert_is_idempotent(spark, data):
    d = data["dir"]
    best = {}
    for ln, rec, row in R.landed_lines(data["lines"]):
        k = row["activity_id"]
        order = (ln["landed_at"], ln["file_name"], ln["line_no"])
        if k not in best or order > best[k][0]:
            best[k] = (order, row)
    ids = set(best)
    want = bag([R.store_tuple(r) for r in data["store"] if r["activity_id"] not in ids]
               + [R.store_tuple(v[1]) for v in best.values()])
    assert spark_store(jobs.sink_table_upsert(spark, d)) == want
    root = new_run_folder(spark, "upsert-law")
    store = StoreTable(spark, f"{root}/activities")
    store.replace(jobs.activities(spark, d))
    from trailcount.plans.batches import landed_batch
    batch_path = f"{root}/batch"
    landed_batch(jobs.lines(spark, d)).write.parquet(batch_path)
    store.upsert(spark.read.parquet(batch_path))
    once = spark_store(store.read_rows())
    store.upsert(spark.read.parquet(batch_path))
    assert spark_store(store.read_rows()) == once == want


def test_latest_activity_version(spark, data):
    seen = {}
    for ln, rec, row in R.landed_lines(data["lines"]):
        seen.setdefault(row["activity_id"], []).append(((ln["landed_at"], ln["file_name"], ln["line_no"]), row))
    got = {r["activity_id"]: r for r in jobs.latest_activity_version(spark, data["dir"]).collect()}
    assert set(got) == set(seen)
    for k, versions in seen.items():
        order, row = max(versions, key=lambda v: v[0])
        assert got[k]["versions"] == len(versions)
        assert got[k]["first_landed_at"] == min(v[0][0] for v in versions)
        assert norm(tuple(got[k][c] for c in R.STORE_COLUMNS)) == norm(R.store_tuple(row))


def test_late_upload_audit(spark, data):
    w = data["watermark"]
    stored = {r["activity_id"] for r in data["store"]}
    found = {}
    copies = [(row, "feed") for _, _, _, row in data["usable"]] + \
             [(row, "landed") for _, _, row in R.landed_lines(data["lines"])]
    for row, src in copies:
        if row["start_date"] <= w and row["activity_id"] not in stored:
            sd, srcs = found.get(row["activity_id"], (row["start_date"], set()))
            found[row["activity_id"]] = (min(sd, row["start_date"]), srcs | {src})
    got = {r["activity_id"]: (r["start_date"], r["source"]) for r in jobs.late_upload_audit(spark, data["dir"]).collect()}
    want = {k: (sd, "both" if len(s) == 2 else next(iter(s))) for k, (sd, s) in found.items()}
    assert got == want


def test_store_feed_diff(spark, data):
    feed = {k: v[3] for k, v in R.latest_feed(data["usable"]).items()}
    store = {}
    for r in data["store"]:
        store.setdefault(r["activity_id"], []).append(r)
    got = {r["activity_id"]: r.asDict() for r in jobs.store_feed_diff(spark, data["dir"]).collect()}
    assert set(got) == set(feed) | set(store)
    for k, g in got.items():
        rows = store.get(k, [])
        assert g["store_rows"] == len(rows)
        assert g["store_kudos"] == (max(r["kudos_count"] for r in rows) if rows else None)
        if k not in feed:
            assert g["status"] == "store_only" and g["feed_kudos"] is None
            continue
        assert g["feed_kudos"] == feed[k]["kudos_count"]
        if not rows:
            assert g["status"] == "feed_only"
        else:
            same = any(norm(R.store_tuple(r)) == norm(R.store_tuple(feed[k])) for r in rows)
            assert g["status"] == ("same" if same else "changed"), k


def test_raw_key_inventory(spark, data):
    have, nulls = Counter(), Counter()
    for _, _, rec in R.feed_records(data["pages"]):
        for k, v in rec.items():
            have[k] += 1
            nulls[k] += v is None
    got = {r["key_name"]: (r["records_with_key"], r["null_count"], r["read_by_loader"])
           for r in jobs.raw_key_inventory(spark, data["dir"]).collect()}
    read = set(R.SCALAR_KEYS) | {"start_date", "timezone", "start_latlng"}
    assert got == {k: (n, nulls[k], k in read) for k, n in have.items()}


def test_quarantine_bad_records(spark, data):
    want = Counter()
    seen = set()
    for p in data["pages"]:
        if p["fetch_id"] in seen:
            continue
        seen.add(p["fetch_id"])
        if p["http_status"] != 200:
            want["status"] += 1
            continue
        if p["body"] is None:
            want["null_body"] += 1
            continue
        try:
            arr = R.loads(p["body"])
        except ValueError:
            want["bad_json"] += 1
            continue
        if not isinstance(arr, list):
            want["not_array"] += 1
            continue
        for e in arr:
            if not isinstance(e, dict):
                want["not_object"] += 1
            elif not R.usable(e, {"start_date": True}):
                want["no_id"] += 1
            elif R.parse(e)["start_date"] is None:
                want["no_date"] += 1
    got = jobs.quarantine_counts(jobs.quarantine_bad_records(spark, data["dir"]))
    assert got == {k: v for k, v in want.items() if v}


def test_validate_raw_records(spark, data):
    want = set()
    for p, pos, rec in R.feed_records(data["pages"]):
        for k in ["id"] + R.DOUBLE_FIELDS + R.LONG_FIELDS:
            t = R.value_text(rec.get(k))
            if t is not None and R.to_double(t) is None:
                want.add((p["fetch_id"], pos, k, t))
        t = R.value_text(rec.get("start_date"))
        if t is not None and not R.START_DATE.fullmatch(t):
            want.add((p["fetch_id"], pos, "start_date", t))
    got = {tuple(r) for r in jobs.validate_raw_records(spark, data["dir"]).collect()}
    assert got == want


def test_feed_session_audit(spark, data):
    got = {r["session_id"]: r.asDict() for r in jobs.feed_session_audit(spark, data["dir"]).collect()}
    sessions = {}
    seen = set()
    for p in data["pages"]:
        if p["fetch_id"] in seen:
            continue
        seen.add(p["fetch_id"])
        s = sessions.setdefault(p["session_id"], Counter())
        s["page_rows"] += 1
        s["max_page"] = max(s["max_page"], p["page"])
        if p["http_status"] != 200:
            s["failed_rows"] += 1
            continue
        try:
            arr = R.loads(p["body"]) if p["body"] is not None else None
        except ValueError:
            arr = None
        if not isinstance(arr, list):
            s["bad_bodies"] += 1
            continue
        s["records"] += len(arr)
        s["ended"] |= len(arr) == 0
    assert set(got) == set(sessions)
    ids, breaks = session_ids_and_breaks(data["pages"])
    for k, s in sessions.items():
        for f in ("page_rows", "failed_rows", "bad_bodies", "records", "max_page"):
            assert got[k][f] == s[f], (k, f)
        assert got[k]["ended"] == bool(s["ended"])
        assert got[k]["distinct_ids"] == ids.get(k, 0), k
        assert got[k]["order_breaks"] == breaks.get(k, 0), k


def session_ids_and_breaks(pages):
    """Per session: distinct parsed ids, and adjacent dated records in (page,
    position, fetch_id) order where the later one starts after the earlier."""
    seen, elems = set(), {}
    for p in sorted(pages, key=lambda r: r["fetch_id"]):
        if p["fetch_id"] in seen:
            continue
        seen.add(p["fetch_id"])
        if p["http_status"] != 200 or p["body"] is None:
            continue
        try:
            arr = R.loads(p["body"])
        except ValueError:
            continue
        if not isinstance(arr, list):
            continue
        for i, e in enumerate(arr):
            rid = sd = None
            if isinstance(e, dict):
                rid = R.to_long(R.value_text(e.get("id")))
                sd = R.parse_start_date(R.value_text(e.get("start_date")))
            elems.setdefault(p["session_id"], []).append(((p["page"], i, p["fetch_id"]), rid, sd))
    ids, breaks = {}, {}
    for k, es in elems.items():
        ids[k] = len({rid for _, rid, _ in es if rid is not None})
        dated = [sd for _, _, sd in sorted(es, key=lambda x: x[0]) if sd is not None]
        breaks[k] = sum(b > a for a, b in zip(dated, dated[1:]))
    return ids, breaks


@pytest.mark.parametrize("pages_per_chunk", [1, 2, 3])
def test_order_breaks_across_page_chunks(spark, data, pages_per_chunk):
    """Small chunks put chunk edges between most pages; the count must not change."""
    pages = spark.read.parquet(f"{data['dir']}/feed_pages.parquet")
    got = {r["session_id"]: r["order_breaks"]
           for r in audits.feed_session_audit(pages, pages_per_chunk=pages_per_chunk).collect()}
    _, breaks = session_ids_and_breaks(data["pages"])
    assert got == {k: breaks.get(k, 0) for k in got}
