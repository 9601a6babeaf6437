"""Records, training load, double recordings, histories, store repair, deletions and routes
against a plain-Python reading of the tables."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pytest

from tests import plain_feed as R
from tests.test_loads_and_audits import norm, table_rows
from trailcount import jobs
from trailcount.plans import athletes, maps

EPOCH = dt.datetime(1970, 1, 1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, data_dir):
    d = f"{data_dir}/{request.param}"
    pages, lines = table_rows(d, "feed_pages"), table_rows(d, "landed_records")
    usable = list(R.usable_feed(pages))
    by_athlete = defaultdict(list)
    for _, _, rec, row in R.latest_feed(usable).values():
        athlete = rec.get("athlete")
        athlete = R.to_long(athlete.get("id")) if isinstance(athlete, dict) else None
        if athlete is not None:
            by_athlete[athlete].append(row)
    for rows in by_athlete.values():
        rows.sort(key=lambda r: (r["start_date"], r["activity_id"]))
    return {"dir": d, "pages": pages, "lines": lines, "usable": usable, "by_athlete": by_athlete,
            "store": table_rows(d, "activities"), "copies": copies(usable, lines)}


def copies(usable, lines):
    """(time, place, store row) of every copy; of copies seen at one time the greatest place counts."""
    return [*((p["fetched_at"], (1, -p["page"], -pos, p["fetch_id"]), row) for p, pos, _, row in usable),
            *((ln["landed_at"], (0, ln["file_name"], ln["line_no"]), row) for ln, _, row in R.landed_lines(lines))]


def bag(rows):
    return Counter(norm(tuple(r)) for r in rows)


def test_personal_records(spark, data):
    want = []
    for athlete, rows in data["by_athlete"].items():
        for measure in athletes.MEASURES:
            best = {}
            for row in rows:
                sport, value = row["type"].rstrip(" ").upper(), row[measure]
                if sport in ("RUN", "RIDE", "VIRTUALRIDE") and value > max(0, best[sport][5] if sport in best else 0):
                    before = best.get(sport)
                    if before:
                        want.append((*before, False))
                    best[sport] = (row["activity_id"], measure, athlete, sport, row["start_date"], value,
                                   before and before[5])
            want += [(*r, True) for r in best.values()]
    assert bag(jobs.personal_records(spark, data["dir"]).collect()) == bag(want)


def test_training_load(spark, data):
    want = []
    for athlete, rows in data["by_athlete"].items():
        effort = Counter()
        for row in rows:
            effort[row["start_date"].date()] += row["suffer_score"]
        for day in effort:
            week, month = (sum(effort.get(day - dt.timedelta(i), 0) for i in range(n)) for n in (7, 28))
            want.append((athlete, day, effort[day], week, month, week / (month / 4) if month else None))
    assert bag(jobs.training_load(spark, data["dir"]).collect()) == bag(want)


def test_fitness_curve(spark, data):
    want = {}
    for athlete, rows in data["by_athlete"].items():
        effort = Counter()
        for row in rows:
            effort[row["start_date"].date()] += row["suffer_score"]
        day, fitness, fatigue = min(effort), 0.0, 0.0
        while day <= jobs.AS_OF:
            fitness += (effort[day] - fitness) / 42
            fatigue += (effort[day] - fatigue) / 7
            want[athlete, day] = effort[day], fitness, fatigue
            day += dt.timedelta(1)
    got = jobs.fitness_curve(spark, data["dir"]).toPandas()
    assert len(got) == len(want)
    for r in got.itertuples():
        load, *curve = want[r.athlete_id, r.day]
        assert r.day_load == load and all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for a, b in zip((r.fitness, r.fatigue), curve))


def test_fitness_over_many_years(spark):
    rows = [(1, "1700-03-01", 900), (2, "1999-12-31", 50), (3, "2026-12-01", 70), (4, "2026-12-01", 7), (5, "2027-01-01", 1)]
    table = spark.createDataFrame(rows, "activity_id long, day string, suffer_score long").selectExpr(
        "activity_id", "7L AS athlete_id", "CAST(day AS timestamp_ntz) AS start_date", "suffer_score")
    got = {r.day: r for r in athletes.fitness_curve(table, dt.date(2026, 12, 31)).where("day > '2026-11-30'").collect()}
    assert len(got) == 31 and got[dt.date(2026, 12, 1)].day_load == 77
    assert math.isclose(got[dt.date(2026, 12, 31)].fatigue, 11 * (6 / 7) ** 30)


def test_overlapping_recordings(spark, data):
    want = {}
    for athlete, rows in data["by_athlete"].items():
        last = None
        for row in rows:
            if row["elapsed_time"] <= 0:
                continue
            start = (row["start_date"] - EPOCH).total_seconds()
            end = start + row["elapsed_time"]
            if last and start < last[0]:
                want[row["activity_id"]] = (athlete, last[1], min(end, last[0]) - start)
            if last is None or end > last[0]:
                last = (end, row["activity_id"])
    got = jobs.overlapping_recordings(spark, data["dir"]).collect()
    assert len(got) == len(want)
    for r in got:
        athlete, other, seconds = want[r.activity_id]
        assert (r.athlete_id, r.overlaps_id) == (athlete, other)
        assert math.isclose(r.overlap_seconds, seconds, abs_tol=1e-5)


def test_overlaps_across_midnight_and_ties(spark):
    rows = [(1, "2026-01-01 23:00:00", 90_000.0), (2, "2026-01-01 23:30:00", 88_200.0), (3, "2026-01-03 00:00:00", 60.0),
            (4, "2026-01-02 12:00:00", 600.0), (5, "2026-01-02 23:59:59", 60.0)]
    table = spark.createDataFrame(rows, "activity_id long, start string, elapsed_time double")
    table = table.selectExpr("activity_id", "7L AS athlete_id", "CAST(start AS timestamp_ntz) AS start_date", "elapsed_time")
    got = {r.activity_id: (r.overlaps_id, r.overlap_seconds) for r in athletes.overlapping_recordings(table).collect()}
    assert got == {2: (1, 88_200.0), 4: (1, 600.0), 5: (1, 1.0), 3: (5, 59.0)}


def test_activity_history(spark, data):
    seen = defaultdict(dict)
    for time, place, row in data["copies"]:
        held = seen[row["activity_id"]].get(time)
        if held is None or place > held[0]:
            seen[row["activity_id"]][time] = (place, norm(R.store_tuple(row)))
    want = []
    for key, times in seen.items():
        versions = []
        for time in sorted(times):
            if not versions or versions[-1][1] != times[time][1]:
                versions.append((time, times[time][1]))
        for i, (time, row) in enumerate(versions):
            want.append((key, i + 1, time, versions[i + 1][0] if i + 1 < len(versions) else None, *row[1:]))
    assert bag(jobs.activity_history(spark, data["dir"]).collect()) == bag(want)


def test_store_repair(spark, data):
    def rank(row):
        return row["kudos_count"], [(v is not None, v.encode() if isinstance(v, str) else v) for v in R.store_tuple(row)]

    want = {}
    for row in data["store"]:
        if row["activity_id"] not in want or rank(row) > rank(want[row["activity_id"]]):
            want[row["activity_id"]] = row
    latest = {}
    for time, place, row in data["copies"]:
        key = row["activity_id"]
        if key not in latest or (time, place) > latest[key][0]:
            latest[key] = ((time, place), row)
    want.update((k, row) for k, (_, row) in latest.items())
    got = jobs.store_repair(spark, data["dir"]).collect()
    assert bag(got) == bag(R.store_tuple(r) for r in want.values())


def usable_id(rec):
    known = isinstance(rec, dict) and R.usable(rec, {"start_date": EPOCH})
    return R.to_long(str(rec["id"])) if known else None


def test_deleted_at_source(spark, data):
    seen, pulls = {}, defaultdict(list)
    for p in data["pages"]:
        try:
            records = R.loads(p["body"]) if p["http_status"] == 200 else None
        except (ValueError, TypeError):
            records = None
        ids = [usable_id(r) for r in records] if isinstance(records, list) else None
        pulls[p["session_id"]].append((p, ids))
        for i in ids or []:
            seen[p["athlete_id"], i] = max(p["fetched_at"], seen.get((p["athlete_id"], i), EPOCH))
    for ln in data["lines"]:
        try:
            rec = R.loads(ln["record"])
            athlete = R.to_long(R.value_text(rec["athlete"]["id"]))
        except (ValueError, TypeError, KeyError):
            continue
        key = athlete, usable_id(rec)
        seen[key] = max(ln["landed_at"], seen.get(key, EPOCH))
    checked = {}
    for rows in pulls.values():
        read = {p["page"] for p, ids in rows if ids is not None}
        ends = [p["page"] for p, ids in rows if ids == []]
        if any(set(range(1, e + 1)) <= read for e in ends) and not any(None in (ids or []) for _, ids in rows):
            athlete = rows[0][0]["athlete_id"]
            checked[athlete] = max(min(p["fetched_at"] for p, _ in rows), checked.get(athlete, EPOCH))
    stored = {r["activity_id"] for r in data["store"]}
    want = [(a, i, last, checked[a], i in stored) for (a, i), last in seen.items()
            if a is not None and i is not None and a in checked and last < checked[a]]
    assert bag(jobs.deleted_at_source(spark, data["dir"]).collect()) == bag(want)


def points_of(route):
    """Points of an encoded route, character by character."""
    values, value, shift = [], 0, 0
    for c in route:
        value |= (ord(c) - 63) % 32 << shift
        shift += 5
        if ord(c) - 63 < 32:
            values.append(-(value + 1) // 2 if value % 2 else value // 2)
            value, shift = 0, 0
    lat, lng, points = 0, 0, []
    for a, b in zip(values[::2], values[1::2]):
        lat, lng = lat + a, lng + b
        points.append((float(lat) / 100_000, float(lng) / 100_000))
    return points


def test_route_points(spark, data):
    want = []
    for key, (_, _, rec, _) in R.latest_feed(data["usable"]).items():
        route = rec["map"].get("summary_polyline") if isinstance(rec.get("map"), dict) else None
        if route and all(63 <= ord(c) <= 126 for c in route) and not re.search("[_-~]{12}.", route):
            want += [(key, i, lat, lng, abs(lat) <= 90 and abs(lng) <= 180)
                     for i, (lat, lng) in enumerate(points_of(route), 1)]
    assert bag(jobs.map_route_points(spark, data["dir"]).collect()) == bag(want)


def test_known_and_cut_routes():
    route = b"_p~iF~ps|U_ulLnnqC_mqNvxq`@"
    lat, lng = maps.decode_route(route)
    assert lat.tolist() == [38.5, 40.7, 43.252] and lng.tolist() == [-120.2, -120.95, -126.453]
    assert len(maps.decode_route(route[:-1])[0]) == 2
    assert len(maps.decode_route(b"__")[0]) == 0


def test_unreadable_routes_are_told_apart(spark):
    # Made-up feed records with one route each.
    routes = ["_p~iF~ps|U", "a b", "_" * 12 + "?", "_" * 11 + "??", "é?", ""]
    bodies = [f'[{{"id":{i},"start_date":"2026-01-01T00:00:00Z","map":{{"summary_polyline":"{r}"}}}}]'
              for i, r in enumerate(routes)]
    pages = spark.createDataFrame(list(enumerate(bodies)), "fetch_id long, body string").selectExpr(
        "fetch_id", "1L AS session_id", "1L AS athlete_id", "1 AS page", "TIMESTAMP_NTZ'2026-02-01' AS fetched_at",
        "200 AS http_status", "body")
    got = {r.activity_id: r.readable for r in maps.current_routes(pages).collect()}
    assert got == {0: True, 1: False, 2: False, 3: True, 4: False}
