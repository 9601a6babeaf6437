"""Activities that belong together: workouts that people did in company, and activities on one route.

Both are joins by nearness. One side goes to the grid cell it lies in, the other one to every cell that its surroundings
touch; cells are several times as wide as these, so that most rows touch one or two. Rows
that share a cell are then compared exactly, so no pair is lost and none is found twice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailcount.functions.geo import EARTH_METRES, has_position, metres_between
from trailcount.functions.time import ntz_literal, seconds_between
from trailcount.sinks import shared_root

WORKOUT_METRES, WORKOUT_SECONDS = 200, 15 * 60
ROUTE_METRES = 40
METRES_PER_DEGREE = 111_320
#: Rows of a cell that one task compares with their surroundings.
CELL_ROWS = 10_000
_CELL_WIDTHS = 5
_POLAR_LAT = 80
_PAIRS_AT_ONCE = 500


def _cells(low: Column, high: Column, width: float) -> Column:
    return F.sequence(F.floor(low / width), F.floor(high / width))


def near_pairs(starts: DataFrame, metres: float, seconds: int, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Pairs (a, b, seconds_apart, metres_apart) of rows that start near each other in place and time, both limits included.

    ``starts`` has activity_id, athlete_id, start_date, lat and lng with valid positions; a has the smaller id. The cells of a
    crowded place, as a race's start, are split into parts of about ``cell_rows`` rows.
    """
    reach = math.degrees(metres / EARTH_METRES) * (1 + 1e-9)
    around = max(1, int(360 / (_CELL_WIDTHS * reach)))
    width, period = 360 / around, _CELL_WIDTHS * max(1, seconds)
    shared_root(starts.sparkSession)  # names the checkpoint folder of a local session
    row = F.struct("activity_id", "athlete_id", "time", "lat", "lng")
    rows = starts.withColumn("time", seconds_between(ntz_literal("1970-01-01 00:00:00"), F.col("start_date"))).select(
        row.alias("row")).checkpoint()
    lat, lng, time = F.col("row.lat"), F.col("row.lng"), F.col("row.time")
    own = rows.select(F.col("row").alias("a"), F.floor(time / period).alias("t"), F.floor(lat / width).alias("y"),
                      F.pmod(F.floor(lng / width), F.lit(around)).alias("x"))
    # Meridians close up towards the poles, where the surroundings reach all of them.
    slope = F.sin(F.radians(F.lit(reach))) / F.cos(F.radians(lat))
    east = F.when((F.cos(F.radians(lat)) > 0) & (slope < 1), F.degrees(F.asin(slope)) * (1 + 1e-9)).otherwise(180.0)
    near = (rows.withColumn("t", F.explode(_cells(time - seconds, time + seconds, period)))
            .withColumn("y", F.explode(_cells(lat - reach, lat + reach, width)))
            .withColumn("x", F.explode(F.array_distinct(F.transform(
                _cells(lng - east, lng + east, width), lambda x: F.pmod(x, F.lit(around))))))
            .withColumnRenamed("row", "b"))
    cell = ["t", "y", "x"]
    crowded = own.groupBy(*cell).agg(F.ceil(F.count("*") / cell_rows).alias("parts")).where("parts > 1")
    parts = F.coalesce("parts", F.lit(1))
    own = own.join(crowded, cell, "left").select("a", *cell, F.pmod(F.xxhash64("a"), parts).alias("part"))
    near = near.join(crowded, cell, "left").select("b", *cell, F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    apart = metres_between(F.col("a.lat"), F.col("a.lng"), F.col("b.lat"), F.col("b.lng"))
    pairs = own.join(near, [*cell, "part"]).where("a.activity_id < b.activity_id").select(
        "a", "b", F.abs(F.col("a.time") - F.col("b.time")).alias("seconds_apart"), apart.alias("metres_apart"))
    return pairs.where((F.col("seconds_apart") <= seconds) & (F.col("metres_apart") <= metres))


def shared_workouts(activities: DataFrame, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Pairs of activities of different athletes that start within 15 minutes and 200 m of each other.

    ``activities`` has one row for each activity. Those without an athlete or a position are left out.
    """
    placed = activities.where(F.col("athlete_id").isNotNull() & has_position(F.col("lat"), F.col("lng")))
    pairs = near_pairs(placed, WORKOUT_METRES, WORKOUT_SECONDS, cell_rows).where("a.athlete_id != b.athlete_id")
    return pairs.select("a.activity_id", F.col("b.activity_id").alias("other_id"), "a.athlete_id",
                        F.col("b.athlete_id").alias("other_athlete_id"), "seconds_apart", "metres_apart")


def line_points(lat: pa.ListArray, lng: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many points each line has, and the coordinates of all lines, one line after the other. A null line has no points."""
    sizes, others = (c.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) for c in (lat, lng))
    if (sizes != others).any():
        raise ValueError("a line needs as many latitudes as longitudes")
    return sizes, *(c.flatten().to_numpy(zero_copy_only=False).astype(float) for c in (lat, lng))


def metres_east(lat: np.ndarray) -> np.ndarray:
    """Metres in a degree of longitude at each latitude."""
    return METRES_PER_DEGREE * np.array([math.cos(math.radians(v)) for v in lat.tolist()])


def frechet_within(sizes: np.ndarray, x: np.ndarray, y: np.ndarray, other_sizes: np.ndarray, other_x: np.ndarray,
                   other_y: np.ndarray, limit: float) -> np.ndarray:
    """Discrete Fréchet distance of each line of points and its other line; infinite if it is over ``limit``.

    The points of one line follow those of the line before. All pairs are walked at once: round k has the
    places (i, k - i) on both lines, and only those that can be reached within the limit.
    """
    found = np.full(len(sizes), np.inf)
    # A cell for each point of the first lines, with an unreachable one around each line.
    cells = len(x) + len(sizes) + 1
    pair = np.append(np.repeat(np.arange(len(sizes)), sizes + 1), len(sizes) - 1)
    place = np.append(np.arange(cells - 1) - np.repeat(np.cumsum(sizes + 1) - sizes, sizes + 1), -1)
    point, other_start = np.arange(cells) - pair - 1, (np.cumsum(other_sizes) - other_sizes)[pair]
    other_size, rounds = other_sizes[pair], (sizes + other_sizes - 2)[pair]
    # The least distance that brings both walks to a cell, in the last round and the one before.
    last, before = np.full(cells, np.inf), np.full(cells, np.inf)
    chosen = np.empty(cells, np.int64)
    here, near, older, k = np.flatnonzero((place == 0) & (other_size > 0)), np.empty(0, np.int64), np.empty(0, np.int64), 0
    while len(here) or len(near):
        at, other = point[here], other_start[here] + k - place[here]
        apart = np.hypot(x[at] - other_x[other], y[at] - other_y[other])
        if k:
            apart = np.maximum(apart, np.minimum(np.minimum(last[here], last[here - 1]), before[here - 1]))
        reached = apart <= limit
        here, apart = here[reached], apart[reached]
        done = rounds[here] == k
        found[pair[here[done]]] = apart[done]
        before[older] = np.inf
        before[here] = apart
        last, before, near, older = before, last, here, near
        k += 1
        here = np.concatenate([near, near + 1, older + 1])
        chosen[here] = np.arange(len(here))
        here = here[chosen[here] == np.arange(len(here))]
        here = here[(place[here] >= 0) & (k - place[here] < other_size[here])]
    return found


def frechet_metres(x: np.ndarray, y: np.ndarray, other_x: np.ndarray, other_y: np.ndarray) -> float:
    """Discrete Fréchet distance of two lines of points, however long."""
    return float(frechet_within(np.array([len(x)]), x, y, np.array([len(other_x)]), other_x, other_y, np.inf)[0])


def _marks(lat: Column, lng: Column) -> list[tuple[Column, bool]]:
    """What two routes near each other have near each other too: start, end and outermost points. True for longitudes."""
    return [(F.get(lat, 0), False), (F.element_at(lat, -1), False), (F.array_max(lat), False), (F.array_min(lat), False),
            (F.get(lng, 0), True), (F.element_at(lng, -1), True), (F.array_max(lng), True), (F.array_min(lng), True)]


def same_routes(routes: DataFrame, known: DataFrame, metres: float = ROUTE_METRES) -> DataFrame:
    """(activity_id, route_id, distance_m): every activity with the known routes that it follows.

    ``routes`` has activity_id, ``known`` route_id, both with the points as arrays ``lat`` and ``lng``, one point at least. An activity follows
    a route if their discrete Fréchet distance is at most ``metres``: two walkers, one on each, can
    get from start to end without ever being farther apart. Distances are flat, measured at the activity's start.

    Such routes start, end and turn back near each other, in all eight directions. These eight marks make up the cells in which
    routes meet, so no match is lost, and loops from one doorstep only meet if they reach equally far.
    """
    reach = metres / METRES_PER_DEGREE * (1 + 1e-9)
    width = 2 * _CELL_WIDTHS * reach
    polar = F.lit(1 << 40).cast("long")
    marks = _marks(F.col("lat"), F.col("lng"))
    start_lat = F.abs(F.get("lat", F.lit(0)))
    # Towards the poles a few metres span many longitudes: there, routes meet by latitude alone.
    own = known.select("route_id", *(
        (F.when(start_lat > _POLAR_LAT, polar).otherwise(F.floor(v / width)) if is_lng else F.floor(v / width)).alias(f"m{i}")
        for i, (v, is_lng) in enumerate(marks)))
    near = routes.select("activity_id", start_lat.alias("start_lat"), *(v.alias(f"v{i}") for i, (v, _) in enumerate(marks)))
    east = reach / F.cos(F.radians(F.least("start_lat", F.lit(_POLAR_LAT + 1.0))))
    for i, (_, is_lng) in enumerate(marks):
        value = F.col(f"v{i}")
        cells = _cells(value - reach, value + reach, width)
        if is_lng:
            cells = F.concat(F.when(F.col("start_lat") - reach <= _POLAR_LAT, _cells(value - east, value + east, width)).otherwise(
                F.lit([]).cast("array<long>")), F.when(F.col("start_lat") + reach > _POLAR_LAT, F.array(polar)).otherwise(
                F.lit([]).cast("array<long>")))
        near = near.withColumn(f"m{i}", F.explode(cells))
    pairs = near.join(own, [f"m{i}" for i in range(len(marks))]).select("activity_id", "route_id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _PAIRS_AT_ONCE):
                some = batch.slice(at, _PAIRS_AT_ONCE)
                sizes, lat, lng = line_points(some.column("lat"), some.column("lng"))
                known_sizes, known_lat, known_lng = line_points(some.column("known_lat"), some.column("known_lng"))
                first = np.cumsum(sizes) - sizes
                own, other = np.repeat(first, sizes), np.repeat(first, known_sizes)
                east = metres_east(lat[first])
                apart = frechet_within(
                    sizes, (lng - lng[own]) * np.repeat(east, sizes), (lat - lat[own]) * METRES_PER_DEGREE,
                    known_sizes, (known_lng - lng[other]) * np.repeat(east, known_sizes),
                    (known_lat - lat[other]) * METRES_PER_DEGREE, metres)
                yield pa.RecordBatch.from_arrays([some.column("activity_id"), some.column("route_id"), pa.array(apart, pa.float64())],
                                                 names=["activity_id", "route_id", "distance_m"])

    points = pairs.join(routes.select("activity_id", "lat", "lng"), "activity_id").join(
        known.select("route_id", F.col("lat").alias("known_lat"), F.col("lng").alias("known_lng")), "route_id")
    return points.mapInArrow(compare, "activity_id bigint, route_id bigint, distance_m double").where(
        F.col("distance_m") <= metres)
