"""Alerts for stalled pulls against a plain reading of the same pages."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests import plain_feed
from trailcount import jobs
from trailcount.streaming import pulls


def plain_stalled(pages, watermark):
    last, finished = {}, set()
    for p in pages:
        place = (p.fetched_at, p.page, p.fetch_id, p.athlete_id, p.http_status)
        last[p.session_id] = max(last.get(p.session_id, place), place)
        if p.http_status == 200 and p.body is not None and p.body.strip() == "[]":
            finished.add(p.session_id)
    for p, _, record in plain_feed.feed_records(pages):
        start = plain_feed.parse_start_date(plain_feed.value_text(record.get("start_date")))
        if watermark and start and start <= watermark:
            finished.add(p.session_id)
    latest = max((place[0] for place in last.values()), default=None)
    return {(s, athlete, page, at, status) for s, (at, page, _, athlete, status) in last.items()
            if s not in finished and latest - at > dt.timedelta(hours=1)}


def run(spark, folder, root, schema, watermark):
    stream = spark.readStream.schema(schema).parquet(folder)
    pulls.stalled_pulls_stream(stream, f"{root}/open", f"{root}/alerts", f"{root}/checkpoint", watermark).awaitTermination()
    return {tuple(r) for r in pulls.stalled_pulls(spark, f"{root}/open").collect()}


@pytest.mark.parametrize("order", ["fetched_at", "hash"])
def test_alerts_do_not_depend_on_order_or_restarts(spark, data_dir, tmp_path, order):
    pages = jobs.pages(spark, f"{data_dir}/sf0.001")
    watermark = jobs.watermark_value(spark, f"{data_dir}/sf0.001")
    by = F.col("fetched_at") if order == "fetched_at" else F.xxhash64("fetch_id")
    thirds = pages.withColumn("part", F.ntile(3).over(Window.orderBy(by))).collect()
    so_far = []
    for part in (1, 2, 3):
        rows = [r for r in thirds if r.part == part]
        so_far += rows
        spark.createDataFrame([r[:-1] for r in rows], pages.schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/pages")
        assert run(spark, f"{tmp_path}/pages", tmp_path, pages.schema, watermark) == plain_stalled(so_far, watermark)
    # The alerts, replayed in order, leave the same pulls.
    standing = {}
    for r in spark.read.parquet(f"{tmp_path}/alerts").orderBy("batch", F.desc("withdrawn")).collect():
        standing.pop(r.session_id, None)
        if not r.withdrawn:
            standing[r.session_id] = (r.session_id, r.athlete_id, r.page, r.fetched_at, r.http_status)
    assert set(standing.values()) == plain_stalled(so_far, watermark)


def test_whole_feed(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    want = plain_stalled(jobs.pages(spark, folder).collect(), jobs.watermark_value(spark, folder))
    assert {tuple(r) for r in jobs.stream_stalled_pulls(spark, folder).collect()} == want and want
