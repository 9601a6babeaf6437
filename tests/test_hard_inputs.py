"""Inputs that once lost records or changed values. All rows are made up for the test."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from trailcount.functions.numbers import is_integer_id_text, text_to_double, text_to_long
from trailcount.functions.text import strip_timezone
from trailcount.functions.time import parse_start_date
from trailcount.operators.parse import flatten_leaves
from trailcount.operators.quality import quarantine_pages
from trailcount.plans.reports import create_views, report_monthly, report_yearly
from trailcount.schema import STORE_NAMES, STORE_SCHEMA
from trailcount.sinks import HistoryTable, new_run_folder, rewrite_partitioned
from trailcount.sources.feed import feed_records, record_json
from trailcount.sources.landed import bad_lines, landed_objects
from trailcount.streaming.landed import landed_lines_stream

DATE = '"start_date":"2026-01-02T03:04:05Z"'


def pages_of(spark, *bodies):
    return spark.createDataFrame([
        Row(fetch_id=i, session_id=1, athlete_id=1, page=i, fetched_at=dt.datetime(2026, 12, 20), http_status=200, body=b)
        for i, b in enumerate(bodies, 1)])


def test_the_last_value_of_a_repeated_key_counts(spark):
    pages = pages_of(spark, '[{"id":1,"id":2,%s},{"id":3,"x":12.50,%s}]' % (DATE, DATE))
    records = feed_records(pages).select("pos", record_json(F.col("record")).alias("r")).collect()
    assert [(r.pos, json.loads(r.r)["id"]) for r in sorted(records)] == [(1, 2), (2, 3)] and "12.50" in max(records).r
    assert quarantine_pages(pages).count() == 0
    lines = spark.createDataFrame([("f", 1, None, '{"id":1,"a":{"b":1,"b":2},"id":7}')],
                                  "file_name string, line_no int, landed_at timestamp, record string")
    assert bad_lines(lines).count() == 0
    leaves = {(r.path, r.value) for r in flatten_leaves(landed_objects(lines)).collect()}
    assert leaves == {("id", "7"), ("a.b", "2")}


@pytest.mark.parametrize("tail", [
    " trailing", "]", "}", ",", '"', " {}", ',"value":{"id":7}', ',"end":1}', ',1]', ',"1"]', ',{"id":7}', '],[{"id":7}'])
def test_text_after_the_value_makes_it_invalid(spark, tail):
    pages = pages_of(spark, '[{"id":4,%s}]' % DATE + tail, '[{"id":5,%s}] \n' % DATE)
    assert [r.fetch_id for r in feed_records(pages).collect()] == [2]
    assert [(r.fetch_id, r.reason) for r in quarantine_pages(pages).collect()] == [(1, "bad_json")]
    lines = spark.createDataFrame([("f", 1, dt.datetime(2026, 1, 1), '{"id":9}' + tail), ("f", 2, None, '{"id":8} ')],
                                  "file_name string, line_no int, landed_at timestamp, record string")
    assert [r.line_no for r in landed_objects(lines).collect()] == [2]
    assert [r.line_no for r in bad_lines(lines).collect()] == [1]


def test_patterns_cover_the_whole_text(spark):
    t = F.col("t")
    rows = spark.createDataFrame([("42\n",), ("2026-01-02T03:04:05Z\n",), ("(GMT\n+1) Europe/Rome",),
                                  ("19999999999999e-13",), ("9.2e18",)], "t string")
    got = rows.select(text_to_double(t), is_integer_id_text(t, F.lit(False)), parse_start_date(t), text_to_long(t),
                      strip_timezone(t)).collect()
    assert tuple(got[0][:2]) == (None, False) and got[1][2] is None
    assert got[2][4] == "Europe/Rome"
    assert (got[3][3], got[4][3]) == (1, 9_200_000_000_000_000_000)


def test_integers_with_an_exponent_are_cut_not_rounded(spark):
    texts = ["1.9999999999999999999e0", "-1.99999999999999999999E0", "0.00123e5", "12e-1", "1e18", "1e19", "1e999", "0e999999999999",
             "5e-999999999999", "9223372036854775807.9e0", "9223372036854775808e0", "0.000000000000000000000000000001e31", "-7e0"]
    want = [1, -1, 123, 1, 10**18, None, None, 0, 0, 2**63 - 1, None, 10, -7]
    rows = spark.createDataFrame([*enumerate(texts)], "i int, t string").select("i", text_to_long(F.col("t")).alias("n"))
    assert [r.n for r in sorted(rows.collect())] == want


def store_rows(spark, n, first=0):
    values = {"activity_id": F.col("id") + first, "type": F.lit("Run"), "distance": F.lit(1500.0),
              "start_date": F.lit("2026-01-05 08:00:00")}
    return spark.range(n).select(*(values.get(f.name, F.lit(0)).cast(f.dataType).alias(f.name)
                                   for f in STORE_SCHEMA.fields)).select(*STORE_NAMES)


def test_reports_by_hand_and_views_that_follow_the_table(spark):
    path = new_run_folder(spark, "live")
    store_rows(spark, 3).write.parquet(path)
    monthly, yearly = create_views(spark, f"parquet.`{path}`", "2026-02-01", "m_view", "y_view")
    want = {"activity_count": 3, "run_count": 3, "ride_count": 0, "total_km_ran": 4.5, "total_km_rode": 0.0,
            "total_time_hours": 0.0, "avg_kudos": 0, "std_kudos": 0.0}
    for name, report, label in ((monthly, report_monthly(spark.read.parquet(path), "2026-02-01"), "2026-01"),
                                (yearly, report_yearly(spark.read.parquet(path)), "2026")):
        row = report.first().asDict()
        assert row["activity_period"] == label and want.items() <= row.items()
        assert spark.table(name).first().asDict() == row
    store_rows(spark, 2, 3).write.mode("append").parquet(path)
    assert [spark.sql(f"SELECT * FROM {v}").first().activity_count for v in (monthly, yearly)] == [5, 5]


def test_a_large_month_is_written_by_several_tasks(spark):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "2k")
    try:
        path = new_run_folder(spark, "one-month")
        rewrite_partitioned(store_rows(spark, 20_000).repartition(8), path)
    finally:
        spark.conf.unset(size)
    assert spark.read.parquet(path).select(F.input_file_name()).distinct().count() > 1


def test_an_existing_history_is_not_overwritten(spark):
    history = HistoryTable(spark, new_run_folder(spark, "history"))
    history.create()
    with pytest.raises(FileExistsError):
        history.create()


def test_files_with_old_dates_are_read(spark, tmp_path):
    for name, age in (("new.json", 0), ("old.json", 60 * 86400)):
        (tmp_path / name).write_text('{"id":1}\n\n')
        stamp = dt.datetime(2026, 1, 1).timestamp() - age
        os.utime(tmp_path / name, (stamp, stamp))
    out = str(tmp_path / "out")
    for _ in range(2):
        stream = landed_lines_stream(spark, str(tmp_path), name_depth=1, max_files_per_trigger=1)
        stream.writeStream.option("checkpointLocation", f"{out}/c").trigger(availableNow=True).format("parquet").option(
            "path", f"{out}/t").start().awaitTermination()
    assert spark.read.parquet(f"{out}/t").where("file_name like '%.json'").count() == 4
