"""Merkle manifest of a dataset: one hash for all rows, and a short proof for each of them.

Every row becomes a leaf, a SHA-256 of its columns. The leaves of one group (a source) form a tree in
the order of their ids, and the groups' roots form another one on top, so a group can be
replaced or checked on its own. Whoever holds a row, its proof and the root can tell whether the
row is the one that the manifest was made from, without any other row.

One level of a tree is a slot pivot: a parent's ``FANOUT`` children lie in as many slots, and one conditional
aggregate for each slot spreads them into columns. All columns joined and hashed give the parent; the
columns before and after a child's own slot are its siblings. Rows are dealt out in blocks of
``FANOUT`` ^ ``LEVELS`` neighbours, so a shuffle serves ``LEVELS`` levels and no task
ever holds more of a group than some blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from trailcount.llm.tables import join_counted, saved

FANOUT = 3
LEVELS = 6
DOCUMENT_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def leaf_hash(columns: list[str]) -> Column:
    """SHA-256 of a row's columns: length in bytes, a colon and the value as text; ``-`` for a null."""
    values = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values)), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def path_hash(path: Column) -> Column:
    """SHA-256 of all siblings on a path, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def with_places(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their place ``at`` in their ``tree``, from 0, and the tree's number of nodes ``n``.

    Rows are sorted as a whole and numbered within each task; the tasks' counts for each tree, a few rows,
    then give every task its first place. So a tree of any size needs no task of its own.
    """
    part = F.shiftright("line", 33)
    lined = saved(nodes.orderBy("tree", *order).withColumn("line", F.monotonically_increasing_id()), "sorted-nodes")
    tree = W.partitionBy("tree")
    before = F.sum("held").over(tree.orderBy("part").rowsBetween(W.unboundedPreceding, -1))
    runs = lined.groupBy("tree", part.alias("part")).agg(F.min("line").alias("first"), F.count("*").alias("held")).select(
        "tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("held").over(tree).alias("n"))
    return lined.withColumn("part", part).join(runs, ["tree", "part"]).withColumn(
        "at", F.col("line") + F.col("shift")).drop("line", "part", "shift")


def with_paths(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, at, n, hash and any others) with their tree's ``root`` and their ``path`` to it.

    A path has one step for each level, with the siblings ``left`` and ``right`` of the node as joined hashes.
    """
    most = nodes.agg(F.max("n")).first()[0] or 1
    rows = nodes.withColumns({"block": F.floor(F.col("at") / FANOUT ** LEVELS), "place": F.col("at"),
                              "width": F.col("n"), "root": F.col("hash"),
                              "path": F.lit([]).cast("array<struct<left:string,right:string>>")})
    rows = rows.repartition("tree", "block")
    width = most
    for _ in range(LEVELS):
        if width == 1:
            break
        width = -(-width // FANOUT)
        family = W.partitionBy("tree", "block", "parent")
        slots = [f"slot{k}" for k in range(FANOUT)]
        own = F.col("place") % FANOUT
        rows = rows.withColumn("parent", F.floor(F.col("place") / FANOUT)).withColumns(
            {s: F.max(F.when(own == k, F.col("root"))).over(family) for k, s in enumerate(slots)})
        open_ = F.col("width") > 1
        step = F.struct(F.concat_ws("", *(F.when(own > k, F.col(s)) for k, s in enumerate(slots))).alias("left"),
                        F.concat_ws("", *(F.when(own < k, F.col(s)) for k, s in enumerate(slots))).alias("right"))
        rows = rows.withColumns({
            "path": F.when(open_, F.array_append("path", step)).otherwise(F.col("path")),
            "root": F.when(open_, F.sha2(F.concat_ws("", *slots), 256)).otherwise(F.col("root")),
            "width": F.ceil(F.col("width") / FANOUT), "place": F.col("parent")}).drop("parent", *slots)
    if width == 1:
        return rows.drop("block", "place", "width")
    rows = saved(rows, "tree-blocks")
    tops = rows.groupBy("tree", "block").agg(F.first("root").alias("hash"), F.first("width").alias("n"))
    tops = with_paths(tops.withColumnRenamed("block", "at"))
    return rows.drop("root", "place", "width").withColumnRenamed("path", "below").join(
        tops.select("tree", F.col("at").alias("block"), "root", F.col("path").alias("above")), ["tree", "block"]).withColumn(
        "path", F.concat("below", "above")).drop("block", "below", "above")


def manifest(rows: DataFrame, columns: list[str], row_id: str = "doc_id", group: str = "source",
             received: dict[str, str] | None = None) -> DataFrame:
    """One row for each row: its id, ``leaf``, ``subroot`` (its group's root), ``root`` (of all), ``path``, ``received_leaf``.

    Leaves are in the order of their ids, missing ones first, then of their hashes, so repeated ids and rows
    have one order too. Groups are in the order of their names' bytes, the missing one first. ``path`` leads from the
    leaf to the root; ``folded(leaf, path)`` gives the root again.

    ``received`` names columns that hold another copy's values, as after a transfer: {column: its copy}.
    ``received_leaf`` is the hash of the row with those values; without them it equals ``leaf``.
    """
    other = received or {}
    name = F.col(group).cast("string")
    leaves = saved(rows.select(
        F.col(row_id).alias("id"), F.coalesce(F.concat(F.lit("="), name), F.lit("")).alias("tree"),
        leaf_hash(columns).alias("hash"), leaf_hash([other.get(c, c) for c in columns]).alias("received_leaf")), "leaves")
    own = saved(with_paths(with_places(leaves, ["id", "hash"])), "leaf-paths")
    groups = own.groupBy("tree").agg(F.first("root").alias("hash"), F.count("*").alias("rows"))
    above = with_paths(with_places(groups.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "hash", "rows"),
                                   ["group"]))
    above = saved(above.select(F.col("group").alias("tree"), F.col("rows").alias("n"), F.col("root").alias("whole"),
                               F.col("path").alias("above")), "group-paths")
    found = join_counted(own.drop("n"), above, ["tree"], own.count())
    return found.select(F.col("id").alias(row_id), F.col("hash").alias("leaf"), F.col("root").alias("subroot"),
                        F.col("whole").alias("root"), F.concat("path", "above").alias("path"), "received_leaf")


def verify_received(rows: DataFrame, received: dict[str, str], columns: list[str] = DOCUMENT_COLUMNS,
                    row_id: str = "doc_id", group: str = "source") -> DataFrame:
    """Check received rows against the manifest of the original ones.

    Columns: the id, ``leaf``, ``subroot``, ``root`` and ``proof_sha256`` of the original row, ``folded_root``
    (where the received row leads with the original siblings), and ``verified``: whether that is the root.
    """
    found = manifest(rows, columns, row_id, group, received)
    return found.select(row_id, "leaf", "subroot", "root", path_hash(F.col("path")).alias("proof_sha256"),
                        folded(F.col("received_leaf"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
