"""Removal of line passages that occurred before, with built-in functions only.

Every three consecutive lines form a window, and windows overlap. A window's 128-bit hash is
looked up over all documents; each occurrence but the first (by id, then position) marks its three
lines, and the marked lines of a document are taken out together. The first copy of any line is
never marked: a window that covers it and occurred earlier would hold an earlier copy.

Windows without any visible character do not count, so blank lines stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcount.llm.tables import KeyFilter, join_counted, row_name, saved

WINDOW_LINES = 3


def repeated_lines(docs: DataFrame, row_id: str = "doc_id", text: str = "text",
                   window: int = WINDOW_LINES) -> DataFrame:
    """(doc, lines): for each document with repeated windows, the indexes of the lines they cover, from 0."""
    # explode() keeps the split from being evaluated anew for every window.
    lines = docs.select(row_name(row_id, text).alias("doc"), F.explode(F.array(F.split(text, "\n"))).alias("lines"))
    # exploding the list of windows here, before hashing, keeps each task's memory to one document.
    starts = F.sequence(F.lit(0), F.size("lines") - window)
    held = F.transform(starts, lambda i: F.slice(F.col("lines"), i + 1, window))
    windows = lines.where(F.size("lines") >= window).select("doc", F.posexplode(held).alias("at", "w")).where(
        F.exists("w", lambda line: F.length(F.trim(line)) > 0)).select(
        "doc", "at", F.xxhash64("w").alias("h1"), F.xxhash64(F.lit(1), "w").alias("h2"))
    windows = saved(windows, "line-windows")
    place = F.struct("doc", "at")
    first = saved(windows.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.max(place).alias("last"),
                                                  F.count("*").alias("n")).where("first != last").drop("last"),
                  "repeated-windows")
    later = join_counted(windows, first, ["h1", "h2"], windows.count()).where(place != F.col("first"))
    return later.groupBy("doc").agg(F.collect_set("at").alias("starts")).select(
        "doc", F.array_distinct(F.flatten(F.transform(
            "starts", lambda at: F.sequence(at, at + window - 1)))).alias("lines"))


def without_repeated_lines(docs: DataFrame, row_id: str = "doc_id", text: str = "text",
                           window: int = WINDOW_LINES) -> DataFrame:
    """(row, text, n_removed): each row of ``docs`` whole, its text without repeated lines, and their number.

    Null texts stay null, and texts with fewer than three lines stay as they are. Repeated rows
    are one document and get one result. A text may end up empty.
    """
    marked = saved(repeated_lines(docs, row_id, text, window), "repeated-lines")
    rows = docs.select(F.struct("*").alias("row"), row_name(row_id, text).alias("doc"), F.col(text).alias("text"))
    some, others = KeyFilter(marked, "doc").split(rows, F.col("doc"))
    joined = some.join(marked.withColumnRenamed("lines", "gone"), "doc", "left").select(
        "row", "text", "gone", F.explode_outer(F.array(F.split("text", "\n"))).alias("lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    cut = joined.select("row", "text", "gone", "lines", F.explode(F.array(kept)).alias("kept"))
    rest = F.array_join(F.transform("kept", lambda i: F.get("lines", i)), "\n")
    return cut.select("row", F.when(F.col("gone").isNull(), F.col("text")).otherwise(rest).alias("text"),
                      F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed")).unionByName(
        others.select("row", "text", F.lit(0).alias("n_removed")))
