"""Route outlines against trying every segment. All routes are made up for the test."""

import math
import time

import numpy as np

from trailcount.plans import outlines as plan
from trailcount.plans.outlines import outline, outlines, route_outlines


def from_segment(p, a, b):
    length = ((b - a) ** 2).sum()
    along = min(1, max(0, ((p - a) * (b - a)).sum() / length)) if length else 0
    return math.dist(p, a + along * (b - a))


def fewest_points(line, reach):
    least = [1]
    for j in range(1, len(line)):
        least.append(1 + min(least[i] for i in range(j) if all(
            from_segment(p, line[i], line[j]) <= reach for p in line[i + 1:j])))
    return least[-1]


def test_outline_is_the_shortest_within_reach():
    rng = np.random.default_rng(3)
    shorter = 0
    for trial in range(300):
        n, step = rng.integers(1, 16), rng.choice([3, 10, 40])
        line = rng.normal(0, step, (n, 2)).cumsum(0)
        if trial % 3 == 0:
            line = np.concatenate([line, line[::-1]])  # there and back again
        if trial % 4 == 0:
            line = np.repeat(line, 2, axis=0)
        kept = outline(*line.T, 20)
        assert kept[0] == 0 and kept[-1] == len(line) - 1 and (np.diff(kept) > 0).all()
        for i, j in zip(kept, kept[1:]):
            assert all(from_segment(p, line[i], line[j]) <= 20 + 1e-6 for p in line[i:j])
        assert len(kept) == fewest_points(line, 20 + 1e-9)
        shorter += len(kept) < len(line)
    assert shorter > 200


def test_lines_together_keep_what_each_keeps_alone(monkeypatch):
    rng = np.random.default_rng(4)
    lines = [rng.normal(0, rng.choice([1, 5, 25]), (n, 2)).cumsum(0) for n in rng.integers(0, 40, 80)]
    lines[3] = np.zeros((30, 2))  # standing still
    lines[5] = np.arange(60)[:, None] * [7.0, 1.0]
    sizes = np.array([len(line) for line in lines])
    alone = [outline(*line.T, 20).tolist() for line in lines]
    for block in (1, 7, 64, 4096):
        monkeypatch.setattr(plan, "_BLOCK", block)
        assert outlines(*np.concatenate(lines).T, sizes, 20) == alone
    for line, kept in zip(lines, alone):
        assert len(kept) == (fewest_points(line, 20 + 1e-9) if len(line) else 0)


def test_many_routes_take_microseconds_a_point():
    steps = np.random.default_rng(6).uniform(-35, 35, (300, 300, 2))
    x, y = steps.cumsum(1).reshape(-1, 2).T
    begin = time.process_time()
    assert len(outlines(x, y, np.full(300, 300), 20)) == 300
    assert time.process_time() - begin < 4


def test_outlines_of_a_table(spark):
    straight = [60 + i / 10_000 for i in range(50)]
    routes = spark.createDataFrame([(1, straight, [5.0] * 50), (2, [1.0], [2.0]), (3, [], []), (4, None, None)],
                                   "activity_id long, lat array<double>, lng array<double>")
    got = {r.activity_id: r for r in route_outlines(routes).collect()}
    assert [(got[i].points, got[i].outline_points) for i in (1, 2, 3, 4)] == [(50, 2), (1, 1), (0, 0), (0, 0)]
    assert [tuple(p) for p in got[1].outline] == [(1, 60.0, 5.0), (50, straight[-1], 5.0)]
    assert route_outlines(routes.limit(0)).count() == 0
