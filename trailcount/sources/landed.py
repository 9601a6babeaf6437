"""Landed JSON-lines records -> one row per usable line.

A landed line table has one row per line of a landed file.  A file landed
twice under the same name repeats its rows exactly, so lines are reduced to
one per (file_name, line_no).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailcount.functions.json_text import keep_repeated_keys, mark_numbers, parse_json_value
from trailcount.sources.feed import is_object

LINE_KEYS = ["file_name", "line_no"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    return lines.dropDuplicates(LINE_KEYS)


def line_variant(text: Column) -> Column:
    """The line as a VARIANT with numbers marked; NULL when it is not valid JSON."""
    return parse_json_value(mark_numbers(text))


def decoded_lines(lines: DataFrame, *, dedupe: bool = True) -> DataFrame:
    """Lines with ``record`` as a VARIANT (NULL when it is not valid JSON), ``is_object``, and the ``text`` of lines that
    are no JSON object.

    Both landed_objects and bad_lines also take such lines, so a caller that needs both can persist them and
    decode each line once.
    """
    if isinstance(lines.schema["record"].dataType, T.VariantType):
        return lines
    rows = keep_repeated_keys(distinct_lines(lines) if dedupe else lines).withColumnRenamed("record", "text")
    # explode() keeps the parse from being repeated for every field read from it.
    parsed = rows.select("*", F.explode(F.array(line_variant(F.col("text")))).alias("record"))
    return parsed.withColumn("is_object", F.coalesce(is_object(F.col("record")), F.lit(False))).withColumn(
        "text", F.when(~F.col("is_object"), F.col("text")))


def landed_objects(lines: DataFrame, *, dedupe: bool = True) -> DataFrame:
    """Lines that are JSON objects: file_name, line_no, landed_at, record (VARIANT)."""
    return decoded_lines(lines, dedupe=dedupe).where("is_object").select("file_name", "line_no", "landed_at", "record")


def bad_lines(lines: DataFrame, *, dedupe: bool = True) -> DataFrame:
    """Lines that are empty or not a JSON object, with their text."""
    return decoded_lines(lines, dedupe=dedupe).where("NOT is_object").select("file_name", "line_no", "text")
