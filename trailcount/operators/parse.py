"""Decode activity records (VARIANT with marked numbers) into loader fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailcount.functions.geo import latlng_items, split_latlng
from trailcount.functions.json_text import is_marked, unmark_json, value_text
from trailcount.functions.numbers import text_to_long
from trailcount.functions.text import strip_timezone
from trailcount.functions.time import parse_start_date
from trailcount.schema import READ_KEYS, SCALAR_KEYS


def raw_value(record: Column, key: str) -> Column:
    """A key's parsed value as STRING (numbers still marked); NULL when absent or null."""
    return F.try_variant_get(record, f"$.{key}", "string")


def key_text(record: Column, key: str) -> Column:
    """A key's JSON value as written: strings without quotes, numbers as their
    text, objects and arrays as JSON text; NULL when absent or null."""
    return value_text(raw_value(record, key))


def latlng_array(record: Column) -> Column:
    """start_latlng as ARRAY<STRING> of marked items; NULL when not an array."""
    return F.try_variant_get(record, "$.start_latlng", "array<string>")


def athlete_id(record: Column) -> Column:
    """The nested athlete.id as a 64-bit integer; NULL when absent."""
    return text_to_long(value_text(F.try_variant_get(record, "$.athlete.id", "string")))


def project_fields(records: DataFrame, keys: Sequence[str] = ("fetch_id", "pos"),
                   fields: Sequence[str] = tuple(SCALAR_KEYS)) -> DataFrame:
    """The text of the scalar keys of each record; an absent key gives NULL."""
    rec = F.col("record")
    return records.select(*keys, *[key_text(rec, k).alias(k) for k in fields])


def parse_activities(records: DataFrame, keys: Sequence[str] = ("fetch_id", "pos"),
                     extra: Sequence[str] = (), with_flags: bool = False) -> DataFrame:
    """Raw records -> the loader's 25 fields, NULLs kept.

    Scalars keep their text; start_date is parsed from the fixed UTC format;
    timezone is stripped of bracketed parts and its first character; lat/lng
    come from a start_latlng of exactly two numbers.  ``with_flags`` adds
    ``id_is_number`` (the id was a bare JSON number, not a string) and
    ``record_athlete_id`` (the nested athlete.id), which the load steps need.
    """
    rec = F.col("record")
    latlng = latlng_array(rec)
    lat, lng = split_latlng(latlng)
    cols = [*keys, *extra, *[key_text(rec, k).alias(k) for k in SCALAR_KEYS],
            parse_start_date(key_text(rec, "start_date")).alias("start_date"),
            strip_timezone(key_text(rec, "timezone")).alias("timezone"),
            lat.alias("lat"), lng.alias("lng")]
    if with_flags:
        cols += [F.coalesce(is_marked(raw_value(rec, "id")), F.lit(False)).alias("id_is_number"),
                 athlete_id(rec).alias("record_athlete_id")]
    return records.select(*cols)


def read_schema_fields(records: DataFrame, keys: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """Records with the raw read schema: the 23 read keys as text, start_latlng as
    ARRAY<DOUBLE> (NULL when absent, null or not an array), athlete_id exact."""
    rec = F.col("record")
    latlng = latlng_array(rec)
    as_doubles = F.transform(latlng, lambda x: value_text(x).try_cast("double"))
    text_keys = [k for k in READ_KEYS if k != "start_latlng"]
    return records.select(*keys, *[key_text(rec, k).alias(k) for k in text_keys],
                          as_doubles.alias("start_latlng"), athlete_id(rec).alias("athlete_id"))


def latlng_parts(records: DataFrame, keys: Sequence[str] = ("fetch_id", "pos")) -> DataFrame:
    """n_items, lat and lng of each record's start position."""
    latlng = latlng_array(F.col("record"))
    lat, lng = split_latlng(latlng)
    return records.select(*keys, latlng_items(latlng).alias("n_items"), lat.alias("lat"), lng.alias("lng"))


def top_level_entries(records: DataFrame, keys: Sequence[str] = ("fetch_id", "pos")) -> DataFrame:
    """One row per record and top-level key: key_name and whether the value is JSON null."""
    entries = F.try_variant_get(F.col("record"), "$", "map<string,variant>")
    return records.select(*keys, F.explode(entries).alias("key_name", "value")).select(
        *keys, "key_name", F.is_variant_null("value").alias("is_null"))


def nesting_depth(record: Column) -> Column:
    """How many levels of braces a record has, those in arrays included."""
    tokens = F.regexp_extract_all(F.to_json(record), F.lit(r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[{}]'), 0)
    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("most"))

    def step(state: Column, token: Column) -> Column:
        now = state["now"] + F.when(token == "{", 1).when(token == "}", -1).otherwise(0)
        return F.struct(now.alias("now"), F.greatest(state["most"], now).alias("most"))

    return F.aggregate(tokens, start, step)["most"]


def flatten_leaves(records: DataFrame, keys: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """One row per leaf: path (keys joined by '.') and value (JSON text as written,
    strings unquoted, arrays as JSON, JSON null as NULL).

    Nested objects are expanded level by level in one pipeline of explodes: at
    each level an object becomes its entries and any other value passes
    through as itself, so every step stays row-local.  A first pass over the
    records finds the deepest nesting, which is the number of levels.  An empty
    nested object has no leaves.
    """
    def entries(v):
        return F.try_variant_get(v, "$", "map<string,variant>")

    rows = records.select(*keys, F.explode(entries(F.col("record"))).alias("path", "value"))
    depth = records.agg(F.max(nesting_depth(F.col("record")))).first()[0] or 0
    for _ in range(depth - 1):
        v, path = F.col("value"), F.col("path")
        children = F.transform(F.map_entries(entries(v)), lambda e: F.struct(
            F.concat_ws(".", path, e["key"]).alias("path"), e["value"].alias("value")))
        itself = F.array(F.struct(path.alias("path"), v.alias("value")))
        rows = rows.select(*keys, F.explode(F.coalesce(children, itself)).alias("n")).select(
            *keys, F.col("n.path").alias("path"), F.col("n.value").alias("value"))
    v = F.col("value")
    text = F.when(~F.is_variant_null(v), value_text(F.try_variant_get(v, "$", "string")))
    return rows.select(*keys, "path", text.alias("value"))


__all__ = ["raw_value", "key_text", "project_fields", "parse_activities", "read_schema_fields",
           "latlng_parts", "top_level_entries", "flatten_leaves", "unmark_json"]
