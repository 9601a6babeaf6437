"""Feed parsing and cleaning checked record by record against a plain-Python
reading of the same pages (tests/plain_feed.py)."""

import math

import pandas as pd
import pytest

from tests import plain_feed as R
from trailcount import jobs

DATASETS = ["sf0.01", "odd"]


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b or abs(a - b) <= 1e-9 * max(1.0, abs(a))
    if hasattr(a, "to_pydatetime"):
        a = a.to_pydatetime()
    return a == b


def page_rows(d):
    return pd.read_parquet(f"{d}/feed_pages.parquet").to_dict("records")


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request, data_dir):
    d = f"{data_dir}/{request.param}"
    records = {(p["fetch_id"], pos): rec for p, pos, rec in R.feed_records(page_rows(d))}
    return d, records


def by_key(df):
    return {(r["fetch_id"], r["pos"]): r.asDict() for r in df.collect()}


def test_paged_feed_records(spark, dataset):
    d, records = dataset
    got = by_key(jobs.source_paged_feed(spark, d))
    assert set(got) == set(records)
    for k, row in got.items():
        assert R.loads(row["record"]) == records[k]


def test_parse_activities(spark, dataset):
    d, records = dataset
    got = by_key(jobs.parse_activities_job(spark, d))
    assert set(got) == set(records)
    for k, rec in records.items():
        want = R.parse(rec)
        for name, value in want.items():
            assert same(got[k][name], value), (k, name, got[k][name], value)


def test_clean_activities(spark, dataset):
    d, records = dataset
    got = by_key(jobs.clean_activities(spark, d))
    assert set(got) == set(records)
    for k, rec in records.items():
        want = R.clean(R.parse(rec))
        for name, value in want.items():
            assert same(got[k][name], value), (k, name, got[k][name], value)


def test_split_latlng(spark, dataset):
    d, records = dataset
    got = by_key(jobs.fn_split_latlng(spark, d))
    for k, rec in records.items():
        n, lat, lng = R.latlng(rec)
        assert (got[k]["n_items"], got[k]["lat"], got[k]["lng"]) == (n, lat, lng) or (
            same(got[k]["lat"], lat) and same(got[k]["lng"], lng) and got[k]["n_items"] == n)


def test_coerce_numeric(spark, dataset):
    d, records = dataset
    got = by_key(jobs.clean_coerce_numeric(spark, d))
    for k, rec in records.items():
        assert got[k]["activity_id"] == R.to_long(R.value_text(rec.get("id")))
        for name in R.DOUBLE_FIELDS:
            assert same(got[k][name], R.to_double(R.value_text(rec.get(name)))), (k, name)
        for name in R.LONG_FIELDS:
            assert got[k][name] == R.to_long(R.value_text(rec.get(name))), (k, name)


def test_blank_numeric(spark, dataset):
    d, records = dataset
    got = by_key(jobs.clean_blank_numeric(spark, d))
    for k, rec in records.items():
        for name in R.DOUBLE_FIELDS + R.LONG_FIELDS:
            text = R.value_text(rec.get(name))
            assert got[k][name] == ("0" if text == "" else text), (k, name)


def test_strip_timezone_and_dates(spark, dataset):
    d, records = dataset
    tz = by_key(jobs.fn_strip_timezone(spark, d))
    dates = by_key(jobs.fn_parse_timestamp(spark, d))
    for k, rec in records.items():
        raw_tz = R.value_text(rec.get("timezone"))
        assert (k in tz) == (raw_tz is not None)
        if raw_tz is not None:
            assert tz[k]["raw"] == raw_tz and tz[k]["timezone"] == R.strip_timezone(raw_tz)
        raw_sd = R.value_text(rec.get("start_date"))
        assert (k in dates) == (raw_sd is not None)
        if raw_sd is not None:
            assert dates[k]["start_date"] == R.parse_start_date(raw_sd), (k, raw_sd)
