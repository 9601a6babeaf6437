"""What the vector searches share: usable rows, blocks of queries, and the best hits so far."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from trailcount.sinks import new_run_folder

QUERY_BLOCK = 4096
_BLOCK_SCORES = 2_000_000


def usable(df: DataFrame, row_id: str, vector: str, nonzero: bool) -> DataFrame:
    """(id, v) of the rows whose vectors can be compared, components as doubles.

    Rows drop out if the id or vector is null, a component is null or not finite, the length differs from
    the most common one, or (``nonzero``) every component is 0.
    """
    v = F.col("v")
    good = F.col("id").isNotNull() & v.isNotNull() & (F.size(v) > 0) & F.forall(
        v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    if nonzero:
        good = good & F.exists(v, lambda x: x != 0)
    rows = df.select(F.col(row_id).alias("id"), F.col(vector).cast("array<double>").alias("v")).where(good)
    size = rows.agg(F.mode(F.size("v"))).first()[0]
    return rows.where(F.size("v") == (size or 0))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column whose lists have one length, as a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.empty((0, 0))


class Best:
    """The ``k`` best hits of each query so far: smallest key first, then smallest id."""

    def __init__(self, n_queries: int, k: int):
        self.k = k
        self.query, self.id = np.empty(0, np.int64), np.empty(0, np.int64)
        self.key = np.empty(0)
        #: A new hit needs a key no larger than this.
        self.limit = np.full(n_queries, np.inf)

    def add(self, query: np.ndarray, ids: np.ndarray, key: np.ndarray) -> None:
        query, ids, key = (np.concatenate(x) for x in ((self.query, query), (self.id, ids), (self.key, key)))
        order = np.lexsort((ids, key, query))
        query, ids, key = query[order], ids[order], key[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.limit[query[rank == self.k - 1]] = key[rank == self.k - 1]
        kept = rank < self.k
        self.query, self.id, self.key = query[kept], ids[kept], key[kept]


def parts_of(batches: Iterator[pa.RecordBatch], n_queries: int) -> Iterator[pa.RecordBatch]:
    """Batches cut so that rows times queries stay within a fixed number of scores."""
    step = max(1, _BLOCK_SCORES // max(1, n_queries))
    for batch in batches:
        for at in range(0, batch.num_rows, step):
            yield batch.slice(at, step)


def search_in_blocks(rows: DataFrame, is_query: str, k: int,
                     search: Callable[[np.ndarray, np.ndarray, np.ndarray], DataFrame], order: Column) -> DataFrame:
    """The ``k`` best of every query over all rows, as (query_id, rank, id, score).

    ``rows`` have an id, a vector ``v`` and a number ``row`` of their own, since ids may repeat. The queries are
    taken in blocks of about ``QUERY_BLOCK``; ``search`` gets the rows, ids and vectors of a block and returns the best
    hits of each task, as (query_row, query_id, id, score). Each block's result is written before the next one
    starts, so neither the plan nor the work lost with an executor grows with the number of queries.
    """
    queries = rows.where(is_query)
    n_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    folder = new_run_folder(rows.sparkSession, "search-hits")
    by_query = W.partitionBy("query_row").orderBy(order, "id")
    for block in range(n_blocks):
        table = queries.where(F.pmod(F.xxhash64("row"), F.lit(n_blocks)) == block).select("row", "id", "v").toArrow()
        hits = search(table["row"].to_numpy(), table["id"].to_numpy().astype(np.int64), matrix(table["v"].combine_chunks()))
        best = hits.withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k)
        best.select("query_id", "rank", "id", "score").write.parquet(f"{folder}/{block}")
    return rows.sparkSession.read.schema(best.select("query_id", "rank", "id", "score").schema).parquet(f"{folder}/*")
