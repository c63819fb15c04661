"""Merkle manifest of a dataset: one digest that stands for all rows, and a proof for each of them.

Rows are the leaves of one tree per branch (a language, a source), and the branches' roots are the
leaves of the tree above them. With its proof, the digests of the siblings on its way up, a row can be
checked against the root alone, without any other row.

Trees are built in blocks of neighbouring leaves. Inside a block, a node is kept in the row of its
first leaf, so its siblings lie a fixed number of rows away: per level, lag and lead columns fetch
them, masked by the node's slot and by how long its run of siblings is, and the first child of each
run hashes the parent. The tops of the blocks are the leaves of the next tier. No task sees more than
some blocks, however large a branch is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veriyol.operators.common import global_rank
from veriyol.session import materialize

# Leaves of a block at most.
BLOCK_LEAVES = 1024


def leaf_digest(values: list[Column]) -> Column:
    """SHA-256 (lower-case hex) of the values in order: ``-`` for null, else the number of UTF-8
    bytes, a colon and the value, so no two rows of values are written alike."""
    written = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
        for v in written]).cast("binary"), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` and the siblings of its ``path`` lead to."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(
        F.concat(level["before"], node, level["after"]).cast("binary"), 256))


def proof(path: Column) -> Column:
    """All siblings of a ``path``, level by level and from left to right, as one text."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), "")


def _climb(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """``nodes`` with the siblings of every level of their block, in the first row of each node, and in
    ``node`` of the block's first row its top. A node that is alone on its level is not hashed."""
    in_block = Window.partitionBy("tree", "block").orderBy("position")
    for level in range(levels):
        stride = fanout ** level
        number, count = F.expr(f"position div {stride}"), F.ceil(F.col("size") / stride)
        slot = number % fanout
        run = F.least(F.lit(fanout), count - number + slot)
        before = [F.when(slot >= n, F.lag("node", n * stride).over(in_block)) for n in range(fanout - 1, 0, -1)]
        after = [F.when(slot + n < run, F.lead("node", n * stride).over(in_block)) for n in range(1, fanout)]
        nodes = nodes.withColumn(f"level{level}", F.when(
            (F.col("position") % stride == 0) & (count > 1),
            F.struct(F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after"))))
        parent = F.sha2(F.concat("node", f"level{level}.after").cast("binary"), 256)
        nodes = nodes.withColumn("node", F.when(count == 1, F.col("node")).when(slot == 0, parent))
    return nodes


def _grow(nodes: DataFrame, fanout: int, most: int) -> tuple[DataFrame, DataFrame]:
    """Paths of all ``nodes`` (``tree``, ``position``, ``size``, ``node`` and others), and the ``root`` of
    every tree. ``most`` is the size of the largest tree."""
    levels = 1
    while fanout ** (levels + 1) <= BLOCK_LEAVES:
        levels += 1
    width = fanout ** levels
    climbed = materialize(_climb(nodes.withColumn("block", F.expr(f"position div {width}")), fanout, levels))
    so_far = (Window.partitionBy("tree", "block").orderBy("position")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    path = F.array_compact(F.array(*[F.last(f"level{n}", True).over(so_far) for n in range(levels)]))
    placed = climbed.withColumn("path", path).drop("node", *[f"level{n}" for n in range(levels)])
    tops = climbed.where(f"position % {width} = 0").select(
        "tree", F.col("block").alias("position"), F.ceil(F.col("size") / width).alias("size"), "node")
    if most <= width:
        return placed, tops.select("tree", F.col("node").alias("root"))
    above, roots = _grow(tops, fanout, -(-most // width))
    above = above.select("tree", F.col("position").alias("block"), F.col("path").alias("rest"))
    joined = placed.join(above, ["tree", "block"]).withColumn("path", F.concat("path", "rest"))
    return joined.drop("rest"), roots


def grow_trees(leaves: DataFrame, order: list[str], fanout: int = 2) -> tuple[DataFrame, DataFrame]:
    """One tree per value of ``tree`` over the rows of ``leaves``, whose digest is ``node``.

    Returns ``leaves`` with ``path`` (``before`` and ``after``, the joined digests of the siblings on either
    side, per level) instead of ``node``, and a table of ``tree`` and ``root``. Leaves stand in ``order``;
    every ``fanout`` consecutive nodes, or what is left at the end, become one until one remains.
    """
    if fanout < 2:
        raise ValueError("fanout must be at least 2")
    ranked = global_rank(leaves, order, "position", ["tree"]).withColumn("position", F.col("position") - 1)
    sizes = materialize(ranked.groupBy("tree").agg((F.max("position") + 1).alias("size")))
    most = sizes.agg(F.max("size")).first()[0] or 0
    rows, roots = _grow(ranked.join(sizes, "tree"), fanout, most)
    return rows.drop("position", "size", "block"), roots


def build_manifest(rows: DataFrame, key: str, branch: str, leaf: str, fanout: int = 2) -> DataFrame:
    """``rows`` with ``subroot`` (of their branch), ``root`` (of all) and ``path``, for ``fold`` and ``proof``.

    ``leaf`` is the column of each row's digest. Leaves of a branch ascend by ``key`` (nulls first), then by
    digest, so repeated keys and rows have a place too and the root does not depend on how rows are
    stored. Branches are ordered by their text, byte by byte; null is a branch of its own and comes first.
    An empty table gives an empty result.
    """
    # Null and every text get a name that sorts as they do.
    name = F.coalesce(F.concat(F.lit(":"), F.col(branch).cast("string")), F.lit("-"))
    leaves = materialize(rows.select(F.struct("*").alias("row"), name.alias("tree"),
                                     F.col(key).alias("key"), F.col(leaf).alias("node")))
    placed, subroots = grow_trees(leaves.withColumn("digest", F.col("node")), ["key", "digest"], fanout)
    subroots = materialize(subroots)
    above, root = grow_trees(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("branch"),
                                             F.col("root").alias("subroot"), F.col("root").alias("node")),
                             ["branch"], fanout)
    branches = materialize(above.join(root, "tree").select(
        F.col("branch").alias("tree"), "subroot", "root", F.col("path").alias("rest")))
    return placed.join(branches, "tree").select(
        "row.*", "subroot", "root", F.concat("path", "rest").alias("path"))
