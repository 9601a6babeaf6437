"""Data for a map of activities: where they start, and the routes they took."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcount.functions.geo import has_position
from trailcount.functions.json_text import value_text
from trailcount.functions.text import type_key
from trailcount.operators.clean import clean_activities
from trailcount.operators.dedupe import feed_copy_order, latest_by
from trailcount.operators.parse import parse_activities
from trailcount.plans.batches import FEED_KEYS, with_reason
from trailcount.sources.feed import feed_records

CELLS_PER_DEGREE = 64
UNITS_PER_DEGREE = 100_000
#: A character that no route has, or a value of more than 12 characters.
_UNREADABLE_RE = r"[^?-~]|[_-~]{12}[?-~]"
_ROUTES_AT_ONCE = 500


def start_heatmap(activities: DataFrame) -> DataFrame:
    """Activities, kilometres and latest start by map cell and sport.

    Cells measure 1/64 degree; a point on an edge belongs to the cell north or east of it. Rows
    without a valid position (0, 0 means none) are left out, and repeated rows count each time.
    """
    lat, lng = F.col("lat"), F.col("lng")
    placed = activities.where(has_position(lat, lng))
    cells = placed.groupBy(
        F.floor(lat * CELLS_PER_DEGREE).cast("int").alias("cell_y"),
        F.floor(lng * CELLS_PER_DEGREE).cast("int").alias("cell_x"), type_key(F.col("type")).alias("sport")).agg(
        F.count("*").alias("activity_count"), (F.sum("distance") / 1000).alias("total_km"),
        F.max("start_date").alias("last_start"))
    return cells.select("cell_y", "cell_x", "sport", ((F.col("cell_y") + 0.5) / CELLS_PER_DEGREE).alias("centre_lat"),
                        ((F.col("cell_x") + 0.5) / CELLS_PER_DEGREE).alias("centre_lng"), "activity_count", "total_km",
                        "last_start")


def current_routes(pages: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """(activity_id, route, readable): the encoded route in each activity's current feed record, if it has one.

    ``also`` names columns of the store to add.
    """
    route = value_text(F.try_variant_get("record", "$.map.summary_polyline", "string"))
    order = ["fetched_at", "page"]
    parsed = parse_activities(feed_records(pages, dedupe=False).withColumn("route", route), keys=FEED_KEYS,
                              extra=(*order, "route"), with_flags=True)
    usable = clean_activities(with_reason(parsed).where("reject IS NULL"), keys=FEED_KEYS, extra=(*order, "route"))
    latest = latest_by(usable.select("activity_id", "route", *also, *order, *FEED_KEYS), "activity_id", feed_copy_order())
    return latest.where("route != ''").select(
        "activity_id", "route", *also, (~F.col("route").rlike(_UNREADABLE_RE)).alias("readable"))


def decode_route(route: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Latitudes and longitudes of an encoded route, in degrees; an incomplete last point is dropped.

    A character holds five bits of a value, the lowest first, and whether the value goes on. Values
    are changes from the point before, alternately of latitude and longitude, their sign in the lowest bit.
    """
    groups = np.frombuffer(route, np.uint8).astype(np.int64) - 63
    ends = np.flatnonzero(groups < 32) + 1
    ends = ends[:len(ends) // 2 * 2]
    if not len(ends):
        return np.empty(0), np.empty(0)
    starts = np.concatenate([[0], ends[:-1]])
    place = np.arange(ends[-1]) - np.repeat(starts, ends - starts)
    values = np.add.reduceat((groups[:ends[-1]] & 31) << (5 * place), starts)
    steps = (values >> 1) ^ -(values & 1)
    return np.cumsum(steps[::2]) / UNITS_PER_DEGREE, np.cumsum(steps[1::2]) / UNITS_PER_DEGREE


def route_points(routes: DataFrame) -> DataFrame:
    """One row for each point of readable routes, numbered from 1; ``on_map`` tells valid coordinates."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROUTES_AT_ONCE):
                some = batch.slice(at, _ROUTES_AT_ONCE)
                lat, lng = zip(*(decode_route(r.encode()) for r in some.column("route").to_pylist()), strict=True)
                doubles = pa.list_(pa.float64())
                yield pa.RecordBatch.from_arrays([some.column("activity_id"), pa.array(lat, doubles), pa.array(lng, doubles)],
                                                 names=["activity_id", "lat", "lng"])

    points = routes.select("activity_id", "route").mapInArrow(
        decode, "activity_id bigint, lat array<double>, lng array<double>").select(
        "activity_id", F.posexplode(F.arrays_zip("lat", "lng")).alias("at", "point"))
    lat, lng = F.col("point.lat"), F.col("point.lng")
    return points.select("activity_id", (F.col("at") + 1).alias("point_no"), lat.alias("lat"), lng.alias("lng"),
                         (lat.between(-90, 90) & lng.between(-180, 180)).alias("on_map"))
