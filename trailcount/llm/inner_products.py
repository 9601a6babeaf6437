"""Exact top-k search by integer inner product.

Vectors are read by descending length, so good scores turn up early and the bound |q| |v| soon
rules out what follows. For the rest, vectors and queries are rotated to the principal axes of all
vectors (a singular value decomposition): the first axes hold most of each product. Their partial sum
plus the product of the remaining lengths (Cauchy-Schwarz) bounds the score from above; only rows whose bound
reaches the k-th best score so far are multiplied out, in integers.

The longest vectors are searched first, on their own. Their k-th best scores are the starting
limits of every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcount.llm.tables import saved
from trailcount.llm.vectors import Best, matrix, parts_of, search_in_blocks, usable

SCALE = 256
FIRST_ROWS = 4096


def principal_axes(rows: DataFrame) -> np.ndarray:
    """The right singular vectors of the matrix of all rows, by falling singular value."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                v = matrix(batch.column("v"))
                total = v.T @ v if total is None else total + v.T @ v
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())],
                                             names=["i", "product"])

    cells = rows.select("v").mapInArrow(products, "i long, product double").groupBy("i").agg(
        F.sum("product").alias("product")).toPandas().sort_values("i")["product"].to_numpy()
    n = int(np.sqrt(len(cells)))
    return np.linalg.eigh(cells.reshape(n, n))[1][:, ::-1]


def top_products(vectors: DataFrame, is_query: str, k: int = 5, row_id: str = "vec_id",
                 vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """The ``k`` other rows with the highest inner product for each query row.

    Each component x counts as the integer floor(``scale`` x). ``is_query`` is a condition on ``id``. Returns
    query_id, rank from 1, the row's id and ``score``; ties go to the smaller id. Rows whose vector is
    null or has null or non-finite components take no part; zero vectors do. Scores must stay below 2^53.
    """
    rows = usable(vectors, row_id, vector, nonzero=False).select(
        "id", F.transform("v", lambda x: F.floor(x * scale).cast("double")).alias("v"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    rows = saved(rows.withColumn("length", length).orderBy(F.desc("length")).withColumn(
        "row", F.monotonically_increasing_id()), "by-length")
    axes = principal_axes(rows)
    n_first = max(1, len(axes) // 4)
    spark = vectors.sparkSession
    longest = rows.orderBy(F.desc("length"), "id").limit(FIRST_ROWS).select("row", "id", "v").toArrow()
    longest_rows, longest_ids = longest["row"].to_numpy(), longest["id"].to_numpy()
    longest_vectors = matrix(longest["v"].combine_chunks())

    def search(query_rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray) -> DataFrame:
        first = Best(len(query_ids), k)
        for at in range(0, len(query_ids), 256):
            scores = queries[at:at + 256] @ longest_vectors.T
            query, row = np.nonzero(query_rows[at:at + 256, None] != longest_rows)
            first.add(query + at, longest_ids[row], -scores[query, row])
        shared = spark.sparkContext.broadcast((query_rows, query_ids, queries, first.limit))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows_q, ids, q, limit = shared.value
            if not len(ids):
                return
            turned = q @ axes
            length_q = np.linalg.norm(q, axis=1)
            rest_q = np.linalg.norm(turned[:, n_first:], axis=1)
            best = Best(len(ids), k)
            best.limit = limit.copy()
            for batch in parts_of(batches, len(ids)):
                own, row_ids, v, length_v = (batch.column("row").to_numpy(), batch.column("id").to_numpy(),
                                             matrix(batch.column("v")), batch.column("length").to_numpy())
                # A limit is a negated score; the half makes up for rounding.
                open_ = np.flatnonzero(length_q * length_v.max() + 0.5 >= -best.limit)
                if not len(open_):
                    continue
                turned_v = v @ axes
                bound = turned[open_, :n_first] @ turned_v[:, :n_first].T
                bound += rest_q[open_, None] * np.linalg.norm(turned_v[:, n_first:], axis=1) + 0.5
                query, row = np.nonzero((bound >= -best.limit[open_, None]) & (rows_q[open_, None] != own))
                query = open_[query]
                score = np.empty(len(row))
                for at in range(0, len(row), 100_000):
                    some = slice(at, at + 100_000)
                    score[some] = np.einsum("ij,ij->i", q[query[some]], v[row[some]])
                good = -score <= best.limit[query]
                held = best.limit.copy()
                best.add(query[good], row_ids[row[good]], -score[good])
                best.limit = np.minimum(best.limit, held)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows_q[best.query]), pa.array(ids[best.query]), pa.array(best.id),
                 pa.array((-best.key).astype(np.int64))], names=["query_row", "query_id", "id", "score"])

        return rows.mapInArrow(scan, "query_row long, query_id long, id long, score long")

    found = search_in_blocks(rows, is_query, k, search, F.desc("score"))
    return found.select("query_id", "rank", F.col("id").alias(row_id), "score")
