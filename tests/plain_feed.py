"""A plain-Python reading of feed pages, record by record, to test the Spark
jobs against.  It uses the json module with hooks that keep every number's
text as written."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal, InvalidOperation

JSON_NUMBER = re.compile(r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?")
START_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z")
BRACKETED = re.compile(r"[(\[].*?[)\]]")

SCALAR_KEYS = ["id", "name", "distance", "moving_time", "elapsed_time", "total_elevation_gain",
               "type", "workout_type", "location_country", "achievement_count", "kudos_count",
               "comment_count", "athlete_count", "photo_count", "average_speed", "max_speed",
               "average_cadence", "average_temp", "average_heartrate", "max_heartrate", "suffer_score"]
DOUBLE_FIELDS = ["distance", "moving_time", "elapsed_time", "total_elevation_gain", "average_speed",
                 "max_speed", "average_cadence", "average_temp", "average_heartrate"]
LONG_FIELDS = ["achievement_count", "kudos_count", "comment_count", "athlete_count", "photo_count",
               "max_heartrate", "suffer_score"]
TEXT_FIELDS = ["name", "type", "workout_type", "location_country", "timezone"]


class Num(str):
    """A bare JSON number (or NaN / Infinity), kept as its text."""


def loads(text: str):
    return json.loads(text, parse_float=Num, parse_int=Num, parse_constant=Num)


def value_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return str(v)
    return json.dumps(v)


def feed_records(pages):
    """(page row, pos, record dict) for every object element of a readable page."""
    seen = set()
    for p in sorted(pages, key=lambda r: r["fetch_id"]):
        if p["fetch_id"] in seen:
            continue
        seen.add(p["fetch_id"])
        if p["http_status"] != 200 or p["body"] is None:
            continue
        try:
            arr = loads(p["body"])
        except ValueError:
            continue
        if not isinstance(arr, list):
            continue
        for i, e in enumerate(arr, 1):
            if isinstance(e, dict):
                yield p, i, e


def parse_start_date(text):
    if text is None or not START_DATE.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return None


def strip_timezone(text):
    return None if text is None else BRACKETED.sub("", text)[1:]


def latlng(rec):
    v = rec.get("start_latlng")
    if not isinstance(v, list):
        return None, None, None
    if len(v) == 2 and all(isinstance(x, Num) for x in v):
        return len(v), float(v[0]), float(v[1])
    return len(v), None, None


def parse(rec) -> dict:
    out = {k: value_text(rec.get(k)) for k in SCALAR_KEYS}
    out["start_date"] = parse_start_date(value_text(rec.get("start_date")))
    out["timezone"] = strip_timezone(value_text(rec.get("timezone")))
    _, out["lat"], out["lng"] = latlng(rec)
    return out


def to_double(text):
    if text is None or not JSON_NUMBER.fullmatch(text):
        return None
    x = float(text)
    return x if x not in (float("inf"), float("-inf")) else None


def to_long(text):
    if text is None or not JSON_NUMBER.fullmatch(text):
        return None
    try:
        n = int(Decimal(text))
    except (InvalidOperation, OverflowError):
        return None
    return n if -(1 << 63) <= n < (1 << 63) else None


def clean(parsed: dict) -> dict:
    out = {"activity_id": to_long(parsed["id"]) or 0}
    for k in DOUBLE_FIELDS:
        v = to_double(parsed[k]) or 0.0
        out[k] = v * 3.6 if k in ("average_speed", "max_speed") else v
    for k in LONG_FIELDS:
        out[k] = to_long(parsed[k]) or 0
    for k in TEXT_FIELDS:
        out[k] = parsed[k] if parsed[k] is not None else ""
    out["start_date"] = parsed["start_date"]
    for k in ("lat", "lng"):
        v = parsed[k]
        out[k] = 0.0 if v is None or v != v or v in (float("inf"), float("-inf")) else v
    return out


def usable(rec, parsed) -> bool:
    raw = rec.get("id")
    if isinstance(raw, Num):
        ok = re.fullmatch(r"-?[0-9]+", raw) is not None
    elif isinstance(raw, str) and not isinstance(raw, bool):
        ok = re.fullmatch(r"[0-9]+", raw) is not None
    else:
        ok = False
    return ok and parsed["start_date"] is not None


STORE_COLUMNS = ["activity_id", "name", "distance", "moving_time", "elapsed_time", "total_elevation_gain",
                 "type", "workout_type", "location_country", "achievement_count", "kudos_count",
                 "comment_count", "athlete_count", "photo_count", "average_speed", "max_speed",
                 "average_cadence", "average_temp", "average_heartrate", "max_heartrate", "suffer_score",
                 "start_date", "timezone", "lat", "lng"]


def usable_feed(pages):
    """(page row, pos, record, cleaned row) of every usable feed record."""
    for p, pos, rec in feed_records(pages):
        parsed = parse(rec)
        if usable(rec, parsed):
            yield p, pos, rec, clean(parsed)


def feed_order(p, pos):
    """Copy preference: latest fetch, then lowest page, lowest position, highest fetch id."""
    return (p["fetched_at"], -p["page"], -pos, p["fetch_id"])


def latest_feed(copies):
    best = {}
    for p, pos, rec, row in copies:
        k = row["activity_id"]
        if k not in best or feed_order(p, pos) > feed_order(best[k][0], best[k][1]):
            best[k] = (p, pos, rec, row)
    return best


def landed_lines(lines):
    """(line row, record, cleaned row) of usable landed lines, each (file, line) once."""
    seen = set()
    for ln in lines:
        k = (ln["file_name"], ln["line_no"])
        if k in seen:
            continue
        seen.add(k)
        try:
            rec = loads(ln["record"])
        except ValueError:
            continue
        if not isinstance(rec, dict):
            continue
        parsed = parse(rec)
        if usable(rec, parsed):
            yield ln, rec, clean(parsed)


def store_tuple(row: dict) -> tuple:
    return tuple(row[c] for c in STORE_COLUMNS)
