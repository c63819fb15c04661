"""Element-wise arithmetic on long vectors stored one element per row (idx, values...)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_vectors(pairs: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(idx, c) with c = a + b rounded to a 32-bit float, as adding two float arrays gives."""
    return pairs.select("idx", (F.col(a) + F.col(b)).cast("float").alias("c"))


def vector_total(added: DataFrame, col: str = "c") -> DataFrame:
    """One row (n, total): the element count and the sum in double precision (partial sums per
    task, then one merge), never accumulated in 32-bit floats."""
    return added.agg(F.count(F.lit(1)).alias("n"),
                     F.sum(F.col(col).cast("double")).alias("total"))
