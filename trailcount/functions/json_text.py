"""Read JSON values as the text they were written with, on the JVM.

Spark's JSON reader hands back a non-string value of a STRING field by
re-serialising it, which changes its text: ``12.50`` becomes ``12.5``, a
bare ``NaN`` becomes the quoted word ``"NaN"`` and ``1e999`` becomes
``"Infinity"``.  The loader's rules depend on the text as written, so before
parsing, every bare number token (including ``NaN`` and ``Infinity``) is
wrapped in a JSON string that starts with a marker character.  After parsing:

* a value starting with the marker was a bare number; its text follows it;
* any other value was a JSON string (or a re-serialised object or array).

Marking is string-aware: the text is split into string literals and the runs
between them, and only the runs are rewritten, so digits inside names are
never touched.  Everything here is built-in SQL expressions (regular
expressions and higher-order functions), so it stays inside whole-stage code
generation and needs no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARK = "\u0001"

# A string literal (possibly cut short at the end of the text), or a run of
# characters that holds no quote.  The unrolled loop keeps Java's regex
# engine from recursing once per character on long strings.
_TOKEN_RE = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"?|[^"]++'
# A bare JSON number, or one of the non-finite words Spark's reader accepts.
_NUMBER_RE = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|NaN|-?Infinity"
# Re-serialised JSON holds the marker as the escape \u0001.
_MARKED_IN_JSON_RE = r'"\\u0001([^"\\]*)"'
# JSON number syntax for a whole text.
JSON_NUMBER_RE = r"^-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"
NON_FINITE_WORDS = ["NaN", "Infinity", "-Infinity"]


def mark_numbers(text: Column) -> Column:
    """Wrap every bare number token of JSON ``text`` in a marked string."""
    tokens = F.regexp_extract_all(text, F.lit(_TOKEN_RE), 0)
    rewritten = F.transform(
        tokens,
        lambda t: F.when(t.startswith('"'), t).otherwise(
            F.regexp_replace(t, F.lit(_NUMBER_RE), F.lit('"\\\\u0001$0"'))
        ),
    )
    return F.when(text.isNotNull(), F.array_join(rewritten, ""))


def unmark_json(text: Column) -> Column:
    """Turn marked strings inside re-serialised JSON text back into bare numbers."""
    return F.regexp_replace(text, F.lit(_MARKED_IN_JSON_RE), F.lit("$1"))


def is_marked(value: Column) -> Column:
    """True when a parsed value was a bare JSON number."""
    return value.startswith(MARK)


def value_text(value: Column) -> Column:
    """The text of a parsed value as written: numbers without the marker,
    strings as decoded, objects and arrays as JSON text."""
    return F.when(is_marked(value), F.substr(value, F.lit(2))).otherwise(unmark_json(value))


def keep_repeated_keys(df: DataFrame) -> DataFrame:
    """``df``, with its session set to read an object that repeats a key. The last value counts, as in most JSON readers."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    return df


def parse_json_value(marked: Column) -> Column:
    """VARIANT of a marked text that is one JSON value and nothing else; otherwise NULL.

    Spark's readers ignore what follows a JSON value, so the text is read as the first item of an array with a bare
    number as its second one. A marked text holds no bare number, so whatever it adds or closes, no other text
    leaves that number in second place.
    """
    whole = F.try_parse_json(F.concat(F.lit("["), marked, F.lit(",1]")))
    ends_well = F.schema_of_variant(F.try_variant_get(whole, "$[1]", "variant")) == "BIGINT"
    return F.when(ends_well, F.try_variant_get(whole, "$[0]", "variant"))


def parse_array_elements(marked: Column) -> Column:
    """ARRAY<VARIANT> of the elements of a marked JSON array, NULL if the text is not one."""
    return F.try_variant_get(parse_json_value(marked), "$", "array<variant>")


def is_valid_json(marked: Column) -> Column:
    """True when marked text is one valid JSON value."""
    return parse_json_value(marked).isNotNull()


def is_json_number_text(text: Column) -> Column:
    """True when text is in JSON number syntax (finite or not)."""
    return text.rlike(JSON_NUMBER_RE)
