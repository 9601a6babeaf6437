"""Number rules of the loader, as Column expressions.

Text is read as a number only when it is in JSON number syntax; an integer
column drops the fraction toward zero and keeps all 64 bits (no detour
through DOUBLE, which would corrupt ids above 2^53).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailcount.functions.json_text import JSON_NUMBER_RE, is_json_number_text


def text_to_double_raw(text: Column) -> Column:
    """Text as a DOUBLE where numbers beyond the range are infinite and the words
    NaN, Infinity and -Infinity are those values; any other text gives NULL."""
    return (
        F.when(is_json_number_text(text), text.try_cast("double"))
        .when(text == "NaN", F.lit(float("nan")))
        .when(text == "Infinity", F.lit(float("inf")))
        .when(text == "-Infinity", F.lit(float("-inf")))
    )


def is_finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def drop_non_finite(x: Column) -> Column:
    """+inf and -inf become NULL; NaN stays."""
    return F.when(F.abs(x) != F.lit(float("inf")), x)


def text_to_double(text: Column) -> Column:
    """Finite JSON number text as DOUBLE; anything else NULL."""
    d = F.when(is_json_number_text(text), text.try_cast("double"))
    return F.when(is_finite(d), d)


def text_to_long(text: Column) -> Column:
    """Finite JSON number text as BIGINT, fraction dropped toward zero, exact to
    64 bits; anything else (or a value outside BIGINT) NULL."""
    plain = F.regexp_extract(text, r"^-?[0-9]+", 0).try_cast("bigint")
    # Rare and long: within transform() it stays out of the generated code, which has to fit for all fields of a record.
    shifted = F.get(F.transform(F.array(text), _shifted), 0)
    return F.when(is_json_number_text(text), F.when(text.rlike("[eE]"), shifted).otherwise(plain))


def _shifted(text: Column) -> Column:
    """A number with an exponent as BIGINT: its digits are cut or filled up as text, so nothing is rounded."""
    before, after = (F.regexp_extract(text, r"^-?([0-9]+)(?:\.([0-9]+))?", i) for i in (1, 2))
    digits = F.concat(before, after)
    exponent = F.regexp_extract(text, r"[eE](.*)$", 1).try_cast("int")
    length = F.length(before) + exponent
    # More than 19 zeros behind the digits leave BIGINT's range.
    whole = F.when(length <= F.length(digits) + 19, F.rpad(F.substr(digits, F.lit(1), length), length, F.lit("0")))
    no_digits = digits.rlike(r"^0+\z") | (length <= 0) | (exponent.isNull() & text.rlike("[eE]-"))
    return F.when(no_digits, F.lit(0).cast("bigint")).otherwise(
        F.concat(F.when(text.startswith("-"), "-").otherwise(""), whole).try_cast("bigint"))


def fill_zero(x: Column, is_double: bool) -> Column:
    """NULL (and NaN for doubles) become 0."""
    if is_double:
        return F.coalesce(F.nanvl(x, F.lit(0.0)), F.lit(0.0))
    return F.coalesce(x, F.lit(0).cast("bigint"))


def blank_to_zero(text: Column) -> Column:
    """'' becomes '0'; all other text and NULL unchanged."""
    return F.when(text == "", F.lit("0")).otherwise(text)


def speed_kmh(x: Column) -> Column:
    from trailcount.schema import KMH_PER_MS
    return x * F.lit(KMH_PER_MS)


def is_integer_id_text(text: Column, was_number: Column) -> Column:
    """An id is usable when it is a JSON integer or a string of digits."""
    return F.when(was_number, text.rlike(r"^-?[0-9]+\z")).otherwise(text.rlike(r"^[0-9]+\z"))


__all__ = [
    "JSON_NUMBER_RE", "text_to_double_raw", "is_finite", "drop_non_finite",
    "text_to_double", "text_to_long", "fill_zero", "blank_to_zero", "speed_kmh",
    "is_integer_id_text",
]
