"""Field selection, casts, fills and per-athlete reports against a plain-Python reading of the tables."""

import math
from collections import defaultdict

import pandas as pd
import pytest

from tests import plain_feed as R
from trailcount import jobs
from trailcount.operators.clean import SchemaMismatch, cast_to_schema


def rows_of(d, name):
    return pd.read_parquet(f"{d}/{name}.parquet").to_dict("records")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_dir):
    d = f"{data_dir}/{request.param}"
    pages = rows_of(d, "feed_pages")
    return d, pages, {(p["fetch_id"], pos): rec for p, pos, rec in R.feed_records(pages)}


def comparable(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def assert_rows(df, want):
    """``df`` has exactly the keys of ``want``, each once, with these values in this column order."""
    rows = df.collect()
    got = {tuple(r)[:2]: {k: comparable(v) for k, v in list(r.asDict().items())[2:]} for r in rows}
    assert len(rows) == len(got) == len(want)
    for key, fields in want.items():
        assert list(got[key].items()) == [(k, comparable(v)) for k, v in fields.items()], key


def raw_double(text):
    """A number as written, with NaN kept and infinite or unreadable text missing."""
    return float("nan") if text == "NaN" else R.to_double(text)


def texts(rec, keys):
    return {k: R.value_text(rec.get(k)) for k in keys}


def test_selected_and_renamed_fields(spark, dataset):
    d, _, records = dataset
    want = {k: texts(rec, R.SCALAR_KEYS) for k, rec in records.items()}
    assert_rows(jobs.project_fields_job(spark, d), want)
    assert_rows(jobs.rename_columns(spark, d), {
        k: {"activity_id" if n == "id" else n: v for n, v in row.items()} for k, row in want.items()})


def test_landed_lines_read_with_the_raw_schema(spark, dataset):
    d, _, _ = dataset
    want = {}
    for line in rows_of(d, "landed_records"):
        try:
            rec = R.loads(line["record"])
        except (ValueError, TypeError):
            continue
        if isinstance(rec, dict):
            want[line["file_name"], line["line_no"]] = (
                texts(rec, [*R.SCALAR_KEYS, "start_date", "timezone"]), isinstance(rec.get("start_latlng"), list))
    rows = jobs.source_json_records(spark, d).collect()
    assert len(rows) == len(want)
    for r in rows:
        fields, has_position = want[r.file_name, r.line_no]
        assert {k: r[k] for k in fields} == fields and (r.start_latlng is not None) == has_position


def test_casts_without_filling(spark, dataset):
    d, _, records = dataset
    want = {}
    for k, rec in records.items():
        parsed = R.parse(rec)
        row = {"activity_id": R.to_long(parsed["id"])}
        for name in R.STORE_COLUMNS[1:]:
            convert = R.to_double if name in R.DOUBLE_FIELDS else R.to_long if name in R.LONG_FIELDS else lambda v: v
            row[name] = convert(parsed[name])
        want[k] = row
    assert_rows(jobs.cast_to_schema(spark, d), want)


def test_numbers_and_texts_filled(spark, dataset):
    d, _, records = dataset
    doubles = {k: {n: raw_double(v) for n, v in texts(rec, R.DOUBLE_FIELDS).items()} for k, rec in records.items()}
    assert_rows(jobs.clean_non_finite(spark, d), doubles)
    assert_rows(jobs.clean_fill_numeric(spark, d), {
        k: {**{n: 0.0 if v is None or math.isnan(v) else v for n, v in doubles[k].items()},
            **{n: R.to_long(v) or 0 for n, v in texts(rec, ["id", *R.LONG_FIELDS]).items()}}
        for k, rec in records.items()})
    assert_rows(jobs.clean_fill_string(spark, d), {
        k: {n: R.parse(rec)[n] or "" for n in R.TEXT_FIELDS} for k, rec in records.items()})


def test_reports_by_athlete(spark, dataset):
    d, pages, _ = dataset
    months, years = defaultdict(list), defaultdict(list)
    for _, _, rec, row in R.latest_feed(R.usable_feed(pages)).values():
        kind = row["type"].rstrip(" ").upper()
        if kind not in ("RUN", "RIDE", "VIRTUALRIDE"):
            continue
        athlete = rec.get("athlete")
        athlete = R.to_long(athlete.get("id")) if isinstance(athlete, dict) else None
        start = row["start_date"]
        years[athlete, f"{start:%Y}"].append((kind, row))
        if "2015-06" <= f"{start:%Y-%m}" <= "2027-01":
            months[athlete, f"{start:%Y-%m}"].append((kind, row))
    for job, groups in ((jobs.report_monthly_by_athlete, months), (jobs.report_yearly_by_athlete, years)):
        got = {(r.athlete_id, r.activity_period): (r.activity_count, r.run_count, r.ride_count,
                                                   r.total_people_exercised_with, r.avg_kudos)
               for r in job(spark, d).collect()}
        assert got == {k: (len(v), sum(t == "RUN" for t, _ in v), sum(t != "RUN" for t, _ in v),
                           sum(r["athlete_count"] for _, r in v), int(sum(r["kudos_count"] for _, r in v) / len(v)))
                       for k, v in groups.items()}


def test_strict_casts_and_wrong_columns_fail(spark, dataset):
    parsed = jobs.parsed(spark, dataset[0])
    with pytest.raises(SchemaMismatch):
        cast_to_schema(parsed.drop("name"))
    with pytest.raises(SchemaMismatch):
        cast_to_schema(parsed.withColumn("surprise", parsed["name"]))
    with pytest.raises(Exception, match="strict cast"):
        cast_to_schema(parsed, strict=True).write.format("noop").mode("overwrite").save()
