"""Approximate nearest neighbours with randomly rotated one-bit codes.

The index keeps one bit for each dimension of every vector: the signs after
subtracting the mean of all vectors and a random rotation. With two correction scalars, the distance
to the mean and how well the signs match the direction, the bits give an estimate of the inner product
with any query and a bound on its error. Only vectors whose smallest possible
distance by that bound could still be among the best are compared with the query itself.

The bound holds with high probability, not always, so a neighbour can be missed; its width sets the recall.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcount.llm.tables import saved
from trailcount.llm.vectors import Best, matrix, parts_of, search_in_blocks, usable

ERROR_WIDTH = 3.0
SEED = 7


def random_rotation(n: int, seed: int = SEED) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((n, n)))
    return q * np.sign(np.diag(r))


def one_bit_codes(vectors: np.ndarray, mean: np.ndarray, rotation: np.ndarray) -> tuple[np.ndarray, ...]:
    """Packed signs, distance to the mean, and inner product of the signs' unit vector with the direction."""
    turned = (vectors - mean) @ rotation
    radius = np.linalg.norm(turned, axis=1)
    match = np.abs(turned).sum(1) / np.where(radius > 0, radius, 1) / np.sqrt(len(mean))
    return np.packbits(turned > 0, axis=1), radius, np.where(radius > 0, match, 1.0)


def mean_vector(rows: DataFrame) -> np.ndarray:
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                total = matrix(batch.column("v")).sum(0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(total))), pa.array(total), pa.array(np.full(len(total), batch.num_rows))],
                    names=["i", "total", "n"])

    means = rows.select("v").mapInArrow(sums, "i long, total double, n long").groupBy("i").agg(
        (F.sum("total") / F.sum("n")).alias("mean")).toPandas()
    return means.sort_values("i")["mean"].to_numpy()


def build_index(vectors: DataFrame, row_id: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """The codes of all usable rows, as (id, v, code, radius, match, row), and the mean vector."""
    rows = usable(vectors, row_id, vector, nonzero=True)
    mean = mean_vector(rows)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotation = random_rotation(len(mean))
        for batch in batches:
            if batch.num_rows:
                code, radius, match = one_bit_codes(matrix(batch.column("v")), mean, rotation)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("v"), pa.array([c.tobytes() for c in code], pa.binary()),
                     pa.array(radius), pa.array(match)], names=["id", "v", "code", "radius", "match"])

    schema = f"id {rows.schema['id'].dataType.simpleString()}, v array<double>, code binary, radius double, match double"
    coded = rows.mapInArrow(encode, schema).withColumn("row", F.monotonically_increasing_id())
    return saved(coded, "one-bit-codes"), mean


def nearest(vectors: DataFrame, is_query: str, k: int = 10, row_id: str = "vec_id", vector: str = "embedding",
            error_width: float = ERROR_WIDTH) -> DataFrame:
    """The ``k`` nearest other rows of each query row, by Euclidean distance.

    ``is_query`` is a condition on ``id``. Returns query_id, rank from 1, the neighbour's id and ``score``, the
    distance between the original vectors in double precision; ties go to the smaller id. Rows without a usable
    vector (null, zero, null or non-finite components) take no part. Rows with one id are searched, and found, each.
    """
    index, mean = build_index(vectors, row_id, vector)
    spark = vectors.sparkSession

    def search(query_rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray) -> DataFrame:
        shared = spark.sparkContext.broadcast((query_rows, query_ids, queries))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows, ids, q = shared.value
            if not len(ids):
                return
            n = len(mean)
            turned = (q - mean) @ random_rotation(n)
            radius_q = np.linalg.norm(turned, axis=1)
            best = Best(len(ids), k)
            for batch in parts_of(batches, len(ids)):
                own, row_ids, v = batch.column("row").to_numpy(), batch.column("id").to_numpy(), matrix(batch.column("v"))
                radius, match = batch.column("radius").to_numpy(), batch.column("match").to_numpy()
                bits = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(len(own), -1)
                signs = np.unpackbits(bits, axis=1, count=n) * (2 / np.sqrt(n)) - 1 / np.sqrt(n)
                estimate = (turned @ signs.T) / match * radius
                error = error_width * np.sqrt(np.maximum(0, 1 - match**2)) / match / np.sqrt(max(1, n - 1))
                error = radius_q[:, None] * (radius * error) + 1e-9
                middle = radius_q[:, None] ** 2 + radius**2 - 2 * estimate
                at_most = middle + 2 * error
                at_most[rows[:, None] == own] = np.inf
                limit = best.limit**2
                if len(own) > k:
                    limit = np.minimum(limit, np.partition(at_most, k - 1, axis=1)[:, k - 1])
                query, row = np.nonzero((middle - 2 * error <= limit[:, None] * (1 + 1e-12)) & (rows[:, None] != own))
                distance = np.empty(len(row))
                for at in range(0, len(row), 100_000):
                    some = slice(at, at + 100_000)
                    distance[some] = np.sqrt(((q[query[some]] - v[row[some]]) ** 2).sum(1))
                best.add(query, row_ids[row], distance)
            yield pa.RecordBatch.from_arrays([pa.array(rows[best.query]), pa.array(ids[best.query]), pa.array(best.id), pa.array(best.key)],
                                             names=["query_row", "query_id", "id", "score"])

        return index.mapInArrow(scan, "query_row long, query_id long, id long, score double")

    found = search_in_blocks(index, is_query, k, search, F.col("score"))
    return found.select("query_id", "rank", F.col("id").alias(row_id), "score")
