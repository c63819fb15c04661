"""Connected components of a link table, by alternating stars.

Every round replaces links by links to the smallest neighbour ("Connected Components in MapReduce
and Beyond", Kiveris et al., 2014), until each component is a star around its smallest node. A
node's links are never gathered: its smallest neighbour is a partial aggregate, which is joined
back, so a node with very many links is split like any skewed join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veriyol.session import materialize


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("m"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = _smallest_neighbour(both).select("a", F.least("a", "m").alias("m"))
    return (both.where(F.col("b") > F.col("a")).join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    least = _smallest_neighbour(links)
    moved = (links.join(least, "a").where(F.col("b") != F.col("m"))
             .select(F.col("b").alias("a"), F.col("m").alias("b")))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every node that is not a root.

    ``links`` has two integer columns ``a`` and ``b``; direction, repeats and links of a node to
    itself do not matter. Links with a null end are ignored.
    """
    stars = materialize(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct())
    before, state = None, _state(stars)
    while state != before:
        stars = materialize(_small_star(_large_star(stars)))
        before, state = state, _state(stars)
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
