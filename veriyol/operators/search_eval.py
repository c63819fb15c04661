"""Comparisons between rankings of the same requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_rankings(queries: DataFrame, a: DataFrame, b: DataFrame) -> DataFrame:
    """Per request: sizes of rankings ``a`` and ``b`` (query_id, rank, id), the ids they share,
    and the number of leading ranks that hold the same id in both."""
    n_a = a.groupBy("query_id").agg(F.count(F.lit(1)).alias("n_a"))
    n_b = b.groupBy("query_id").agg(F.count(F.lit(1)).alias("n_b"))
    overlap = (a.select("query_id", "id").join(b.select("query_id", "id"), ["query_id", "id"])
               .groupBy("query_id").agg(F.count(F.lit(1)).alias("overlap")))
    ra = a.select("query_id", "rank", F.col("id").alias("id_a"))
    rb = b.select("query_id", "rank", F.col("id").alias("id_b"))
    first_diff = (ra.join(rb, ["query_id", "rank"], "full_outer")
                  .where(~F.col("id_a").eqNullSafe(F.col("id_b")))
                  .groupBy("query_id").agg(F.min("rank").alias("first_diff")))
    out = (queries.join(n_a, "query_id", "left").join(n_b, "query_id", "left")
           .join(overlap, "query_id", "left").join(first_diff, "query_id", "left"))
    na = F.coalesce("n_a", F.lit(0))
    nb = F.coalesce("n_b", F.lit(0))
    return out.select(
        "query_id", na.cast("int").alias("n_a"), nb.cast("int").alias("n_b"),
        F.coalesce("overlap", F.lit(0)).cast("int").alias("overlap"),
        F.coalesce(F.col("first_diff") - 1, F.least(na, nb)).cast("int").alias("common_prefix"))


def fetch_neighbor_vectors(results: DataFrame, vectors: DataFrame, vector_col: str
                           ) -> DataFrame:
    """(query_id, rank, id, vector) for the items of a search result."""
    return results.select("query_id", "rank", "id").join(
        vectors.select("id", F.col(vector_col).alias("vector")), "id").select(
        "query_id", "rank", "id", "vector")


def label_neighborhood(neighbors: DataFrame, queries: DataFrame, query_vector_col: str
                       ) -> DataFrame:
    """Each request with its neighbours, tagged 'query' (id null) or 'sim':
    (query_id, id, role, vector)."""
    q = queries.select("query_id", F.lit(None).cast("long").alias("id"),
                       F.lit("query").alias("role"), F.col(query_vector_col).alias("vector"))
    n = neighbors.select("query_id", "id", F.lit("sim").alias("role"), "vector")
    return q.unionByName(n)
