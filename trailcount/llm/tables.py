"""Working tables, texts in Arrow batches, and a semi-join filter of fixed size."""

from __future__ import annotations

from collections.abc import Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailcount.sinks import new_run_folder, remove_own_folder

_SLOTS = 1 << 25
_SLOTS_PER_MAP = 32768


_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the session's shared checkpoint folder and read it back.

    What follows starts from these files, so a lost executor costs its own tasks only.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables from ``saved`` that nothing will read again."""
    for table in tables:
        remove_own_folder(table.sparkSession, _folders.pop(table))


def utf8_texts(column: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """A string column's values as UTF-8 bytes; null gives an empty text."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    for chunk in chunks:
        binary = pa.large_binary() if pa.types.is_large_string(chunk.type) else pa.binary()
        for value in chunk.cast(binary):
            yield value.as_py() or b""


def text_parts(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Batches cut into parts with at most ``max_bytes`` of text, or one row if it has more."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(at, end - at)
            at = end


def row_name(row_id: str, text: str) -> Column:
    """A document's identity: its id and text. Rows equal in both are one document, written
    several times; equal or missing ids with different texts are different documents."""
    return F.struct(F.col(row_id).alias("id"), F.xxhash64(F.col(text)).alias("text"))


def join_counted(rows: DataFrame, keys: DataFrame, on: list[str], n_rows: int) -> DataFrame:
    """Inner join with a table of distinct keys whose column ``n`` says how many of ``rows`` each one has.

    Keys that hold over a thousandth of the rows, so fewer than a thousand keys, are broadcast:
    their rows stay where they are instead of meeting in one task.
    """
    often = keys.where(F.col("n") > n_rows / 1000)
    seldom = keys.where(F.col("n") <= n_rows / 1000)
    others = rows.join(F.broadcast(often.select(*on)), on, "left_anti")
    return rows.join(F.broadcast(often), on).unionByName(others.join(seldom, on))


class KeyFilter:
    """A bit map of 4 MB at most that says which rows can have a partner in a table of keys.

    Joins that need few of the texts split the texts by it first, so that the others are
    not shuffled. It may let rows through that have no partner, never the reverse.
    """

    def __init__(self, keys: DataFrame, key: str):
        slot = self._slot(F.col(key))
        maps = keys.select(slot.alias("s")).groupBy(
            F.floor(F.col("s") / _SLOTS_PER_MAP).cast("int").alias("_map")).agg(
            F.bitmap_construct_agg(F.col("s") % _SLOTS_PER_MAP).alias("_bits"))
        self._maps = saved(maps, "key-filter")

    @staticmethod
    def _slot(key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(_SLOTS))

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Rows that may have a partner, and rows that surely have none."""
        slot = self._slot(key)
        place = slot % _SLOTS_PER_MAP
        byte = F.conv(F.hex(F.substring(F.col("_bits"), (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        marked = df.withColumn("_map", F.floor(slot / _SLOTS_PER_MAP).cast("int")).join(
            F.broadcast(self._maps), "_map", "left")
        hit = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
        return marked.where(hit).drop("_map", "_bits"), marked.where(~hit).drop("_map", "_bits")
