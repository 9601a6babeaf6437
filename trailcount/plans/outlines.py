"""Routes with fewer points, for drawing them on a map."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcount.plans.together import METRES_PER_DEGREE, line_points, metres_east

OUTLINE_METRES = 20
_ROUTES_AT_ONCE = 500
#: Points for which possible segments are held at once.
_BLOCK = 4096


def _turn(angle: np.ndarray) -> np.ndarray:
    """Angles brought into the half turn to either side."""
    return (angle + math.pi) % (2 * math.pi) - math.pi


def _look(views: np.ndarray, at: np.ndarray, ahead: np.ndarray, away: np.ndarray, half: np.ndarray, reach: float) -> np.ndarray:
    """Whether each view ``at`` is open in direction ``ahead``; the point seen there then narrows it.

    A view is a first direction and the range open to either side of it.
    """
    first, low, high = views[:, at]
    unlimited, far = np.isnan(first), away > reach
    side = _turn(ahead - first)
    clear = unlimited | ((away > 0) & (low <= side) & (side <= high))
    side[unlimited] = 0
    views[0, at] = np.where(far & unlimited, ahead, first)
    views[1, at] = np.where(far, np.maximum(low, side - half), low)
    views[2, at] = np.where(far, np.minimum(high, side + half), high)
    return clear


def _views(n: int) -> np.ndarray:
    return np.repeat([[np.nan], [-np.inf], [np.inf]], n, axis=1)


def outlines(x: np.ndarray, y: np.ndarray, sizes: np.ndarray, reach: float) -> list[list[int]]:
    """For each line, places of the fewest points, its ends included, that leave every other one within ``reach`` of the new line.

    The lines' points follow each other in ``x`` and ``y``; ``sizes`` tells how many each line has.

    A point lies near the segment between two others if it lies near the ray from either one towards the other. Seen
    from one end, each point passed allows a range of directions, and the ranges passed so far are kept as
    one. Once that is empty, no longer segment starts there. Pairs of points are looked at by their
    distance along the line, for all lines at once.
    """
    n = len(x)
    ends = np.cumsum(sizes)
    start, end = np.repeat(ends - sizes, sizes), np.repeat(ends, sizes)
    kept, before = np.where(np.arange(n) == start, 0, n), np.zeros(n, np.int64)
    onward = _views(n)
    waiting = np.empty(0, np.int64)  # earlier points from which longer segments may still start
    for block in range(0, n, _BLOCK):
        stop = min(n, block + _BLOCK)
        back = _views(stop - block)
        sources = np.concatenate([waiting, np.arange(block, stop)])
        targets = np.arange(block, stop)
        lowest, inner, k = sources[0], [], 0
        waiting = []
        while True:
            k += 1
            is_open = (onward[1, sources] <= onward[2, sources]) & (sources + k < end[sources])
            beyond = sources + k >= stop
            waiting.append(sources[is_open & beyond])
            sources = sources[is_open & ~beyond]
            if not len(sources):
                break
            targets = targets[(back[1, targets - block] <= back[2, targets - block])
                              & (targets - k >= np.maximum(start[targets], sources[0]))]
            wanted = np.zeros(stop - lowest, bool)
            wanted[sources[sources + k >= block] - lowest] = True
            wanted[targets - k - lowest] = True
            i = np.flatnonzero(wanted) + lowest
            j = i + k
            across, up = x[j] - x[i], y[j] - y[i]
            away, ahead = np.hypot(across, up), np.arctan2(up, across)
            half = np.arcsin(reach / np.maximum(away, reach))
            clear = _look(onward, i, ahead, away, half, reach) & _look(back, j - block, ahead, away, half, reach)
            i, j = i[clear], j[clear]
            known = i < block
            i_known, j_known = i[known], j[known]
            better = kept[i_known] < kept[j_known]
            kept[j_known[better]], before[j_known[better]] = kept[i_known[better]] + 1, i_known[better]
            inner.append((j[~known] - block) * _BLOCK + i[~known] - block)
        waiting = np.sort(np.concatenate(waiting))
        # Segments within the block, by their end: all that lead to a point come before those that start there.
        steps = np.sort(np.concatenate([*inner, np.empty(0, np.int64)]))
        least, last = kept[block:stop].tolist(), before[block:stop].tolist()
        for at in range(0, len(steps), 100_000):
            to, source = np.divmod(steps[at:at + 100_000], _BLOCK)
            for j, i in zip(to.tolist(), source.tolist()):
                if least[i] + 1 < least[j]:
                    least[j], last[j] = least[i] + 1, i + block
        kept[block:stop], before[block:stop] = least, last
    lines = []
    for low, high in zip((ends - sizes).tolist(), ends.tolist()):
        place, places = high - 1, []
        while place > low:
            places.append(place - low)
            place = int(before[place])
        lines.append([0, *places[::-1]] if high > low else [])
    return lines


def outline(x: np.ndarray, y: np.ndarray, reach: float) -> np.ndarray:
    """The places that ``outlines`` keeps of a single line."""
    return np.array(outlines(x, y, np.array([len(x)]), reach)[0], np.int64)


def route_outlines(routes: DataFrame, metres: float = OUTLINE_METRES) -> DataFrame:
    """Each route's outline: as few of its points as possible, none of the others over ``metres`` away from the line drawn.

    ``routes`` has activity_id and the points as arrays ``lat`` and ``lng``. Returns how many ``points`` there are,
    how many the outline keeps (``outline_points``) and these in order, with their number in the
    route from 1. Distances are flat, measured at the start. A route without points has an empty outline.
    """
    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROUTES_AT_ONCE):
                some = batch.slice(at, _ROUTES_AT_ONCE)
                sizes, lat, lng = line_points(some.column("lat"), some.column("lng"))
                some_points = sizes[sizes > 0]
                starts = np.cumsum(some_points) - some_points
                first, east = (np.repeat(v, some_points) for v in (starts, metres_east(lat[starts])))
                places = outlines((lng - lng[first]) * east, (lat - lat[first]) * METRES_PER_DEGREE, sizes, metres)
                yield pa.RecordBatch.from_arrays(
                    [*some.columns, pa.array(places, pa.list_(pa.int32()))], names=[*some.schema.names, "places"])

    found = routes.select("activity_id", "lat", "lng").mapInArrow(
        shorten, "activity_id bigint, lat array<double>, lng array<double>, places array<int>")
    point = F.transform("places", lambda at: F.struct(
        (at + 1).alias("point_no"), F.get("lat", at).alias("lat"), F.get("lng", at).alias("lng")))
    return found.select("activity_id", F.coalesce(F.array_size("lat"), F.lit(0)).alias("points"),
                        F.size("places").alias("outline_points"), point.alias("outline"))
