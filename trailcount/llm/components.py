"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcount.llm.tables import saved


def _to_smallest(links: DataFrame, upward: bool) -> DataFrame:
    """Link every node's larger (``upward``) or smaller neighbours to its smallest neighbour.

    ``links`` holds each link once, as (a, b) with a > b.
    """
    if upward:
        near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links
    least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = near.join(least, "a")
    if upward:
        new = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        new = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    return new.where(F.col("a") > F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: (node, component), where the component is its smallest node.

    ``links`` has two columns of one orderable type; their order, repeats and links of a node to
    itself do not matter. Nodes without a link are absent. Each pass links neighbours to
    ever smaller nodes until every node hangs on the smallest one of its component, which takes a
    number of passes that grows with the logarithm of the nodes. A node with very
    many links is only summed and joined, so Spark can split its rows.
    """
    a, b = (F.col(c) for c in links.columns)
    stars = saved(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                  .where(F.col("a") > F.col("b")).distinct(), "components")
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            roots = stars.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
        before = state
        stars = saved(_to_smallest(_to_smallest(stars, upward=True), upward=False), "components")
