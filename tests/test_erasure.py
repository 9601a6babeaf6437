"""Erasing athletes, against a plain-Python reading of the same tables."""

import re
from collections import Counter

import pytest

from tests import plain_feed as R
from tests.test_loads_and_audits import table_rows
from trailcount import jobs
from trailcount.plans.erasure import erase_athletes


def activity_id(record):
    raw = record.get("id")
    pattern = r"-?[0-9]+" if isinstance(raw, R.Num) else r"[0-9]+"
    return R.to_long(raw.lstrip("0") or "0") if isinstance(raw, str) and re.fullmatch(pattern, raw) else None


def line_record(line):
    try:
        record = R.loads(line["record"])
    except (TypeError, ValueError):
        return None
    return record if isinstance(record, dict) else None


def line_athlete(record):
    athlete = (record or {}).get("athlete")
    return R.to_long(R.value_text(athlete.get("id"))) if isinstance(athlete, dict) else None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_erasure_and_its_retry(spark, data_dir, tmp_path, folder):
    d = f"{data_dir}/{folder}"
    pages, lines, store = (table_rows(d, t) for t in ("feed_pages", "landed_records", "activities"))
    records = [line_record(line) for line in lines]
    by_page, by_line = Counter(p["athlete_id"] for p in pages), Counter(map(line_athlete, records))
    asked = {a for a in {*by_page, *by_line} if a is not None and a % 3 == 0} | {-5}
    owned = {(p["athlete_id"], activity_id(r)) for p, _, r in R.feed_records(pages)}
    owned |= {(line_athlete(r), activity_id(r)) for r in records if r}
    owned = {(a, i) for a, i in owned if a in asked and i is not None}
    stored = Counter(r["activity_id"] for r in store)
    want = {a: (by_page[a], by_line[a], sum(stored[i] for b, i in owned if a == b)) for a in asked}
    gone = {i for _, i in owned}

    requests = spark.createDataFrame([(a,) for a in [*asked, None, -5]], "athlete_id long")
    tables = [jobs.pages(spark, d), jobs.lines(spark, d), jobs.activities(spark, d)]
    found = str(tmp_path / "found")

    def erase(name, *tables):
        report = erase_athletes(requests, *tables, found, str(tmp_path / name))
        kept = [spark.read.parquet(str(tmp_path / name / t)) for t in ("feed_pages", "landed_records", "activities")]
        return {r[0]: tuple(r[1:]) for r in report.collect()}, kept

    report, kept = erase("first", *tables)
    assert report == want and sum(n for *_, n in want.values()) > 0
    assert [t.columns for t in kept] == [t.columns for t in tables]
    assert kept[0].count() == sum(n for a, n in by_page.items() if a not in asked)
    assert kept[1].count() == sum(n for a, n in by_line.items() if a not in asked)
    left = Counter(r[0] for r in kept[2].select("activity_id").collect())
    assert left == Counter({i: n for i, n in stored.items() if i not in gone})

    # Stopped after the raw data were replaced: the store is still cleared.
    report, again = erase("retry", kept[0], kept[1], tables[2])
    assert report == {a: (0, 0, n) for a, (_, _, n) in want.items()}
    assert again[2].count() == kept[2].count()
    assert set(erase("third", *kept)[0].values()) == {(0, 0, 0)}
