"""Two-dimensional maps of vectors on the corpus's two main axes.

The axes are the two leading principal directions of the centred corpus, fitted with MLlib's
``PCA`` (a distributed covariance of a few dozen columns); the corpus mean comes from one
aggregation. Both are a few hundred numbers, so they are kept as model parameters and every
vector is projected with plain column expressions.
"""

from __future__ import annotations

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Axes:
    def __init__(self, mean: list[float], axis1: list[float], axis2: list[float]):
        self.mean, self.axis1, self.axis2 = mean, axis1, axis2

    def coordinate(self, vector: str | Column, which: int) -> Column:
        v = F.col(vector) if isinstance(vector, str) else vector
        axis = self.axis1 if which == 1 else self.axis2
        terms = F.zip_with(v, F.array(*[F.lit(m) for m in self.mean]), lambda x, m: x - m)
        weighted = F.zip_with(terms, F.array(*[F.lit(a) for a in axis]), lambda d, a: d * a)
        return F.aggregate(weighted, F.lit(0.0), lambda acc, t: acc + t)

    def to_frame(self, spark) -> DataFrame:
        rows = [(i, self.mean[i], self.axis1[i], self.axis2[i]) for i in range(len(self.mean))]
        return spark.createDataFrame(rows, "position int, mean double, axis1 double, "
                                           "axis2 double")


def fit_axes(corpus: DataFrame, vector: str, dim: int) -> Axes:
    """Corpus mean and the two leading principal directions (largest variance first)."""
    vec = corpus.select(array_to_vector(F.col(vector)).alias("features"))
    model = PCA(k=2, inputCol="features", outputCol="pca").fit(vec)
    pc = model.pc.toArray()
    mean_row = corpus.agg(*[F.avg(F.col(vector)[i]).alias(f"m{i}") for i in range(dim)]).first()
    mean = [float(mean_row[f"m{i}"]) for i in range(dim)]
    return Axes(mean, [float(x) for x in pc[:, 0]], [float(x) for x in pc[:, 1]])


def project(df: DataFrame, axes: Axes, vector: str) -> DataFrame:
    return df.withColumn("x", axes.coordinate(vector, 1)).withColumn(
        "y", axes.coordinate(vector, 2))
