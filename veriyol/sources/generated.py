"""Seeded tables generated inside Spark, for benchmarks and for trying jobs without data.

Values come from a hash of the seed and the row (and position), so a table is the same for a
given seed whatever the partitioning, unlike ``rand(seed)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _unit(seed: int, *parts) -> F.Column:
    """A number in [0, 1) from a 64-bit hash of the seed and ``parts``."""
    h = F.xxhash64(F.lit(seed), *parts)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def generate_binary_vectors(spark: SparkSession, n: int, dim: int, seed: int) -> DataFrame:
    """(id, bits): ``n`` vectors of ``dim`` independent uniform 0/1 values."""
    return spark.range(n).select(
        "id", F.transform(F.sequence(F.lit(0), F.lit(dim - 1)),
                          lambda i: (_unit(seed, F.col("id"), i) < 0.5).cast("int"))
        .alias("bits"))


def generate_float_columns(spark: SparkSession, n: int, seed: int,
                           high: float = 2.0 ** 31) -> DataFrame:
    """(idx, a, b): ``n`` rows of two non-negative whole numbers below ``high`` as floats."""
    return spark.range(n).select(
        F.col("id").alias("idx"),
        F.floor(_unit(seed, F.col("id"), F.lit(0)) * high).cast("float").alias("a"),
        F.floor(_unit(seed, F.col("id"), F.lit(1)) * high).cast("float").alias("b"))
