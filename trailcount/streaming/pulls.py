"""Alerts for pulls that fall silent before the end of their feed, so that they can be started again.

A pull ends with an empty page, or with a record that an earlier load has seen. One that has done neither is
stalled once others have gone on for an hour after its last page. Pages may arrive late and in any order, so an alert is
withdrawn when its pull goes on or turns out finished.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trailcount.functions.json_text import keep_repeated_keys
from trailcount.functions.time import ntz_literal, parse_start_date
from trailcount.operators.parse import key_text
from trailcount.sinks import path_exists
from trailcount.sources.feed import OK_STATUS, elements_of, is_object

SILENCE = dt.timedelta(hours=1)
_LAST_PAGE = ["fetched_at", "page", "fetch_id", "athlete_id", "http_status"]
_PULLS = ("session_id long, finished boolean, fetched_at timestamp_ntz, page int, fetch_id long, athlete_id long, "
          "http_status int, batch long")
ALERTS = "session_id long, athlete_id long, page int, fetched_at timestamp_ntz, http_status int, withdrawn boolean"


def pull_states(pages: DataFrame, watermark: dt.datetime | None) -> DataFrame:
    """Each pull's last page and whether it is finished. Repeated pages change neither."""
    elements = elements_of(F.col("body"))
    seen = F.exists(elements, lambda r: is_object(r) & (parse_start_date(key_text(r, "start_date")) <= ntz_literal(watermark)))
    ends = (F.col("http_status") == OK_STATUS) & ((F.size(elements) == 0) | seen)
    return keep_repeated_keys(pages).groupBy("session_id").agg(
        F.coalesce(F.bool_or(ends), F.lit(False)).alias("finished"), F.max(F.struct(*_LAST_PAGE)).alias("last")).select(
        "session_id", "finished", "last.*")


def _stalled(pulls: DataFrame, latest: dt.datetime | None) -> DataFrame:
    return pulls.where(~F.col("finished") & (F.col("fetched_at") < ntz_literal(latest and latest - SILENCE)))


def _latest(pulls: DataFrame) -> dt.datetime | None:
    return pulls.agg(F.max("fetched_at")).first()[0]


def _slot(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """The open pulls as they were after a micro-batch. Two folders take turns, so a replay finds the state before it."""
    folder = f"{path}/{batch_id % 2}"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], _PULLS)
    return spark.read.schema(_PULLS).parquet(folder)


def stalled_pulls_stream(pages: DataFrame, open_path: str, alerts_path: str, checkpoint: str,
                         watermark: dt.datetime | None) -> StreamingQuery:
    """Write the alerts raised and withdrawn by each micro-batch of feed pages to ``alerts_path``.

    ``open_path`` keeps the unfinished pulls and the latest one, which tells the time. ``watermark`` is that of the loads.
    """

    def handle(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        changed = changed.withColumn("batch", F.lit(batch_id).cast("long")).persist()
        before = _slot(spark, open_path, batch_id - 1)
        was = _latest(before)
        latest = max(filter(None, [was, _latest(changed)]), default=None)
        pulls = before.join(changed, "session_id", "left_anti").withColumn("batch", F.lit(batch_id).cast("long")).unionByName(changed)
        pulls.where(~F.col("finished") | (F.col("fetched_at") == ntz_literal(latest))).write.mode("overwrite").parquet(
            f"{open_path}/{batch_id % 2}")
        changed.unpersist()
        alerts, old = _stalled(_slot(spark, open_path, batch_id), latest), _stalled(before, was)
        raised = alerts.join(old, ["session_id", "fetch_id"], "left_anti").withColumn("withdrawn", F.lit(False))
        withdrawn = old.join(alerts, "session_id", "left_anti").withColumn("withdrawn", F.lit(True))
        columns = [c.split()[0] for c in ALERTS.split(", ")]
        raised.unionByName(withdrawn).select(*columns).write.mode("overwrite").parquet(f"{alerts_path}/batch={batch_id}")

    return (pull_states(pages, watermark).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(handle).trigger(availableNow=True).start())


def stalled_pulls(spark: SparkSession, open_path: str) -> DataFrame:
    """The pulls that are stalled now, each with its last page."""
    both = _slot(spark, open_path, 0).unionByName(_slot(spark, open_path, 1))
    newest = both.agg(F.max("batch")).first()[0]
    pulls = both.where(F.col("batch") == newest)
    return _stalled(pulls, _latest(pulls)).select("session_id", "athlete_id", "page", "fetched_at", "http_status")
