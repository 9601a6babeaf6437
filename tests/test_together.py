"""Workouts in company and activities on one route, against comparing all pairs. All rows are made up for the test."""

import datetime as dt
import math
import random
import time

import numpy as np
import pytest

from trailcount.plans import together

START = dt.datetime(2026, 5, 1)


def metres(a, b):
    lat, lng, lat2, lng2 = map(math.radians, (*a, *b))
    x = [(math.cos(p) * math.cos(q), math.cos(p) * math.sin(q), math.sin(p)) for p, q in ((lat, lng), (lat2, lng2))]
    return 2 * 6_371_000 * math.asin(min(1, math.dist(*x) / 2))


@pytest.mark.parametrize("cell_rows", [10_000, 20])
def test_shared_workouts_against_all_pairs(spark, cell_rows):
    rng = random.Random(6)
    places = [(48.1, 11.5, 0.004), (0.0009, 0.0009, 0.004), (-17.0, 180.0, 0.003), (89.9995, 20.0, 180.0), (90.0, 0.0, 0.0), (-90.0, 50.0, 9.0)]
    rows = []
    for i in range(400):
        lat, lng, spread = rng.choice(places)
        lng += rng.uniform(-spread, spread)
        rows.append((i, rng.choice([1, 2, 3, 4, None]), START + dt.timedelta(seconds=rng.randrange(3 * 3600)),
                     max(-90.0, min(90.0, lat + rng.uniform(-0.002, 0.002))), (lng + 180) % 360 - 180))
    rows += [(1000, 1, START, 10.0, 10.0), (1001, 2, START + dt.timedelta(minutes=15), 10.0, 10.0),
             (1002, 3, START + dt.timedelta(seconds=901), 10.0, 10.0), (1003, 4, START, 0.0, 0.0), (1004, 5, START, 0.0, 0.0)]
    want = {}
    for a in rows:
        for b in rows:
            seconds, apart = abs((a[2] - b[2]).total_seconds()), metres(a[3:], b[3:])
            if a[0] < b[0] and None not in (a[1], b[1]) and a[1] != b[1] and seconds <= 900 and apart <= 200 and any(a[3:]) and any(b[3:]):
                want[a[0], b[0]] = (a[1], b[1], seconds, apart)
    table = spark.createDataFrame(rows, "activity_id long, athlete_id long, start_date timestamp_ntz, lat double, lng double")
    got = together.shared_workouts(table, cell_rows).collect()
    assert len(got) == len(want) > 300 and (1000, 1001) in want
    for r in got:
        first, second, seconds, apart = want[r.activity_id, r.other_id]
        assert (r.athlete_id, r.other_athlete_id, r.seconds_apart) == (first, second, seconds)
        assert math.isclose(r.metres_apart, apart, abs_tol=1e-3)
    assert together.shared_workouts(table.limit(0)).count() == 0


def plain_frechet(a, b):
    table = {}
    for i, p in enumerate(a):
        for j, q in enumerate(b):
            before = [table[k] for k in ((i - 1, j), (i, j - 1), (i - 1, j - 1)) if k in table]
            table[i, j] = max(math.dist(p, q), min(before, default=0))
    return table[len(a) - 1, len(b) - 1]


def test_frechet_distance_of_short_lines():
    rng = np.random.default_rng(1)
    for n, m in [(1, 1), (1, 4), (5, 1), (2, 2), (2, 7), (6, 3), (9, 9)]:
        a, b = rng.normal(size=(n, 2)), rng.normal(size=(m, 2))
        assert math.isclose(together.frechet_metres(*a.T, *b.T), plain_frechet(a, b))


def test_frechet_distances_of_many_pairs():
    rng = np.random.default_rng(2)
    lines = [rng.normal(0, 12, (n, 2)).cumsum(0) for n in rng.integers(1, 15, 200)]
    others = [np.repeat(line, rng.integers(1, 3), axis=0)[:20] + rng.normal(0, 12, 2) for line in lines]
    a, b = ((np.array([len(line) for line in x]), *np.concatenate(x).T) for x in (lines, others))
    want = [plain_frechet(line, other) for line, other in zip(lines, others)]
    assert np.allclose(together.frechet_within(*a, *b, np.inf), want)
    got = together.frechet_within(*a, *b, 20)
    assert np.allclose(got, [w if w <= 20 else np.inf for w in want]) and 20 < np.isfinite(got).sum() < 180


def test_many_long_routes_are_compared_quickly():
    steps = np.random.default_rng(7).uniform(-35, 35, (300, 300, 2)).cumsum(1)
    x, y = steps.reshape(-1, 2).T
    sizes = np.full(300, 300)
    begin = time.process_time()
    assert np.allclose(together.frechet_within(sizes, x, y, sizes, x + 3, y + 4, 40), 5)
    assert time.process_time() - begin < 1.5


def test_same_routes_against_all_pairs(spark):
    rng = np.random.default_rng(5)
    lines = []
    for i in range(60):
        lat, lng = [(50.0, 7.0), (79.9999, 7.0), (85.0, 179.99), (-33.0, 151.0)][i % 4]
        steps = rng.normal(0, 3e-4, (rng.integers(1, 30), 2)).cumsum(0) if i % 5 or not lines else lines[-5] - lines[-5][0] + 5e-5
        lines.append(steps + [lat, lng] if i % 5 or i == 0 else steps + lines[-5][0])
    known = [line + rng.normal(0, 8e-5, line.shape) for line in lines]
    want = {}
    for i, a in enumerate(lines):
        scale = [111_320, 111_320 * math.cos(math.radians(a[0][0]))]
        for j, b in enumerate(known):
            apart = plain_frechet(a * scale, b * scale)
            if apart <= 40:
                want[i, j] = apart
    routes, others = (spark.createDataFrame([(i, line[:, 0].tolist(), line[:, 1].tolist()) for i, line in enumerate(x)],
                                            f"{name} long, lat array<double>, lng array<double>")
                      for x, name in ((lines, "activity_id"), (known, "route_id")))
    got = {(r.activity_id, r.route_id): r.distance_m for r in together.same_routes(routes, others).collect()}
    assert got.keys() == want.keys() and len(want) > 40
    assert all(math.isclose(got[k], want[k], abs_tol=1e-5) for k in want)
