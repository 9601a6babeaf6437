"""Keep one row per key, chosen by an ordering, with a grouped max_by.

``max_by`` is an ordinary aggregate, so Spark combines rows map-side before
the shuffle: a key repeated thousands of times (a hot account pulled over and
over) costs one row per key per task in the exchange, not all its copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, key: str | Sequence[str], order: Sequence[Column],
              extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (compared left to right).

    Column order of ``df`` is kept; ``extra_aggs`` are added after it.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in cols])
    picked = df.groupBy(*keys).agg(F.max_by(row, F.struct(*order)).alias("_row"), *extra_aggs)
    extra_names = [c for c in picked.columns if c not in keys and c != "_row"]
    out = picked.select(*keys, *[F.col("_row")[c].alias(c) for c in cols], *extra_names)
    return out.select(*[c for c in df.columns], *extra_names)


def feed_copy_order() -> list[Column]:
    """Feed copy chosen for an id: latest fetched_at, then lowest page, lowest pos,
    highest fetch_id."""
    return [F.col("fetched_at"), -F.col("page"), -F.col("pos"), F.col("fetch_id")]


def landed_copy_order() -> list[Column]:
    """Landed copy chosen for an id: latest landed_at, greatest file_name, greatest line_no."""
    return [F.col("landed_at"), F.col("file_name"), F.col("line_no")]
