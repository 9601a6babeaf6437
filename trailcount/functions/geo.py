"""Positions: a JSON array of two numbers split into lat and lng, and distances between them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailcount.functions.json_text import is_marked, value_text


def latlng_items(latlng: Column) -> Column:
    """Number of items when the parsed start_latlng (ARRAY<STRING> of marked
    values) is an array, else NULL."""
    return F.when(latlng.isNotNull(), F.size(latlng).cast("int"))


def _item(latlng: Column, i: int) -> Column:
    return F.get(latlng, i)


def split_latlng(latlng: Column) -> tuple[Column, Column]:
    """(lat, lng) as DOUBLE when the array has exactly two number items, else NULLs."""
    a, b = _item(latlng, 0), _item(latlng, 1)
    ok = (F.size(latlng) == 2) & F.coalesce(is_marked(a) & is_marked(b), F.lit(False))
    lat = F.when(ok, value_text(a).try_cast("double"))
    lng = F.when(ok, value_text(b).try_cast("double"))
    return lat, lng


EARTH_METRES = 6_371_000


def has_position(lat: Column, lng: Column) -> Column:
    """Whether stored coordinates are a place on earth; 0, 0 means none."""
    return lat.between(-90, 90) & lng.between(-180, 180) & ((lat != 0) | (lng != 0))


def metres_between(lat: Column, lng: Column, other_lat: Column, other_lng: Column) -> Column:
    """Great-circle distance of two positions in degrees."""
    north, east = F.radians(other_lat - lat) / 2, F.radians(other_lng - lng) / 2
    half = F.pow(F.sin(north), 2) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.pow(F.sin(east), 2)
    return 2 * EARTH_METRES * F.asin(F.sqrt(F.least(half, F.lit(1.0))))
