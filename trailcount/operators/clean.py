"""Cleaning parsed records into typed store rows.

Each rule is one Column expression; ``clean_activities`` applies them all in
a single ``select``, so the whole step is one codegen stage.  Apply it once
only: it converts speeds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcount.functions.numbers import (
    blank_to_zero, drop_non_finite, fill_zero, is_integer_id_text, speed_kmh,
    text_to_double, text_to_double_raw, text_to_long,
)
from trailcount.functions.text import fill_empty
from trailcount.schema import (
    DOUBLE_KEYS, LONG_KEYS, NUMBER_KEYS, SPEED_KEYS, STORE_NAMES, STORE_TYPES, TEXT_KEYS,
    store_name,
)

KEYS = ("fetch_id", "pos")
PARSED_FIELDS = ["id", "name", "distance", "moving_time", "elapsed_time", "total_elevation_gain",
                 "type", "workout_type", "location_country", "achievement_count", "kudos_count",
                 "comment_count", "athlete_count", "photo_count", "average_speed", "max_speed",
                 "average_cadence", "average_temp", "average_heartrate", "max_heartrate",
                 "suffer_score", "start_date", "timezone", "lat", "lng"]


class SchemaMismatch(ValueError):
    """The input does not have exactly the loader's fields."""


def clean_non_finite(parsed: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Floating-point fields read as DOUBLE; +inf and -inf become NULL, NaN stays."""
    return parsed.select(*keys, *[drop_non_finite(text_to_double_raw(F.col(k))).alias(k) for k in DOUBLE_KEYS])


def clean_fill_numeric(parsed: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """All 17 numeric fields with NULL and NaN replaced by 0."""
    doubles = [fill_zero(drop_non_finite(text_to_double_raw(F.col(k))), True).alias(k) for k in DOUBLE_KEYS]
    longs = [fill_zero(text_to_long(F.col(k)), False).alias(k) for k in ["id", *LONG_KEYS]]
    return parsed.select(*keys, *doubles, *longs)


def clean_blank_numeric(parsed: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """The 16 number keys as text, with '' replaced by '0'."""
    return parsed.select(*keys, *[blank_to_zero(F.col(k)).alias(k) for k in NUMBER_KEYS])


def clean_coerce_numeric(parsed: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """id and the 16 number keys read as their store type; junk gives NULL."""
    cols = [text_to_long(F.col("id")).alias("activity_id")]
    for k in NUMBER_KEYS:
        conv = text_to_double if k in DOUBLE_KEYS else text_to_long
        cols.append(conv(F.col(k)).alias(k))
    return parsed.select(*keys, *cols)


def clean_fill_string(parsed: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """The five text fields with NULL replaced by ''."""
    return parsed.select(*keys, *[fill_empty(F.col(k)).alias(k) for k in TEXT_KEYS])


def _check_fields(parsed: DataFrame, keys: Sequence[str]) -> None:
    have = [c for c in parsed.columns if c not in keys]
    missing = [c for c in PARSED_FIELDS if c not in have]
    unknown = [c for c in have if c not in PARSED_FIELDS]
    if missing or unknown:
        raise SchemaMismatch(f"missing columns {missing}, unknown columns {unknown}")


def cast_to_schema(parsed: DataFrame, keys: Sequence[str] = KEYS, strict: bool = False) -> DataFrame:
    """Cast the 25 fields to the store types, without filling or unit changes.

    Integers drop the fraction toward zero; text that is not a finite number
    gives NULL, or with ``strict=True`` fails the job.  An input missing a
    field or holding an unknown one is an error.
    """
    _check_fields(parsed, keys)
    cols = []
    for raw in PARSED_FIELDS:
        name = store_name(raw)
        t = STORE_TYPES[name].simpleString()
        c = F.col(raw)
        if raw in ("start_date", "lat", "lng") or t == "string":
            cols.append(c.alias(name))
            continue
        value = text_to_long(c) if t == "bigint" else text_to_double(c)
        if strict:
            value = F.when(c.isNull() | value.isNotNull(), value).otherwise(
                F.raise_error(F.concat(F.lit(f"strict cast: bad value for {raw}: "), c)).cast(t))
        cols.append(value.alias(name))
    return parsed.select(*keys, *cols)


def clean_activities(parsed: DataFrame, keys: Sequence[str] = KEYS, extra: Sequence[str] = ()) -> DataFrame:
    """Parsed records -> typed store rows, one per input row.

    Numbers: finite JSON-number text gives its value (integers truncated,
    64-bit exact), anything else 0; speeds are then converted to km/h.  Text:
    NULL gives ''.  start_date is kept as it is, NULL included.
    """
    cols = {}
    for raw in PARSED_FIELDS:
        name = store_name(raw)
        c = F.col(raw)
        t = STORE_TYPES[name].simpleString()
        if raw == "start_date":
            cols[name] = c
        elif raw in ("lat", "lng"):
            cols[name] = fill_zero(drop_non_finite(c), True)
        elif t == "string":
            cols[name] = fill_empty(c)
        elif t == "bigint":
            cols[name] = fill_zero(text_to_long(c), False)
        else:
            v = fill_zero(text_to_double(c), True)
            cols[name] = speed_kmh(v) if raw in SPEED_KEYS else v
    return parsed.select(*keys, *[cols[n].alias(n) for n in STORE_NAMES], *extra)


def usable(parsed: DataFrame) -> "F.Column":
    """A parsed record can be loaded when its id is an integer or digit string and
    its start_date parsed.  Needs the ``id_is_number`` flag of parse_activities."""
    return F.coalesce(is_integer_id_text(F.col("id"), F.col("id_is_number")), F.lit(False)) & \
        F.col("start_date").isNotNull()


def reject_reason(parsed: DataFrame) -> "F.Column":
    ok_id = F.coalesce(is_integer_id_text(F.col("id"), F.col("id_is_number")), F.lit(False))
    return F.when(~ok_id, F.lit("no_id")).when(F.col("start_date").isNull(), F.lit("no_date"))
