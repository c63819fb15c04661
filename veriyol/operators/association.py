"""Pearson's chi-square test of independence between many features and a few labels at once."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def chi_square_tail(statistic, dof):
    """Probability that a chi-square variable with ``dof`` degrees of freedom exceeds ``statistic``.

    The upper incomplete gamma function, by its series below the mean and by its continued fraction
    (Lentz's method) above it. Null without degrees of freedom.
    """
    if not dof or statistic is None:
        return None
    a, x = dof / 2, statistic / 2
    if x <= 0:
        return 1.0
    scale = math.exp(a * math.log(x) - x - math.lgamma(a))
    if x < a + 1:
        term = total = 1 / a
        n = a
        while term > total * 1e-15:
            n += 1
            term *= x / n
            total += term
        return max(0.0, 1 - scale * total)
    b = x + 1 - a
    c, d = 1e300, 1 / b
    fraction, i, step = d, 0, 0.0
    while abs(step - 1) > 1e-14:
        i += 1
        factor = i * (a - i)
        b += 2
        d = 1 / (b + factor * d)
        c = b + factor / c
        step = c * d
        fraction *= step
    return min(1.0, scale * fraction)


def associations(rows: DataFrame, labels: dict[str, Column], features: list[str]) -> DataFrame:
    """One row per label and feature, over the rows where both are known: ``n``, numbers of distinct
    values, the chi-square ``statistic`` with its ``dof`` and ``p_value``, and Cramér's V.

    Every feature is counted by value and labels in one pass, with partial counts in each task. Pairs of
    values that never meet need no rows: the statistic equals n · (sum of o²/(r·c) − 1) over the pairs
    that do, for pair count o, feature value's count r and label value's count c.
    """
    def named(columns: dict[str, Column], name: str, value: str) -> Column:
        return F.explode(F.array(*[F.struct(F.lit(n).alias(name), c.alias(value))
                                   for n, c in columns.items()]))

    counted = (rows.select(*[c.alias(f"label_{n}") for n, c in labels.items()],
                           named({f: F.col(f) for f in features}, "feature", "value").alias("f"))
               .where("f.value IS NOT NULL")
               .groupBy("f.feature", "f.value", *[f"label_{n}" for n in labels])
               .agg(F.count(F.lit(1)).alias("o")))
    pairs = (counted.select("feature", "value", "o", named(
        {n: F.col(f"label_{n}") for n in labels}, "label", "label_value").alias("l"))
        .where("l.label_value IS NOT NULL")
        .groupBy("l.label", "feature", "value", "l.label_value").agg(F.sum("o").alias("o")))
    by_label = pairs.groupBy("label", "feature", "label_value").agg(F.sum("o").alias("c"))
    by_value = (pairs.join(by_label, ["label", "feature", "label_value"])
                .groupBy("label", "feature", "value")
                .agg(F.sum("o").alias("r"), F.sum(F.col("o") * F.col("o") / F.col("c")).alias("q")))
    sums = by_value.groupBy("label", "feature").agg(
        F.sum("r").alias("n"), F.count(F.lit(1)).alias("feature_values"),
        F.sum(F.col("q") / F.col("r")).alias("s"))
    sizes = by_label.groupBy("label", "feature").agg(F.count(F.lit(1)).alias("label_values"))

    every = rows.sparkSession.createDataFrame([(n, f) for n in labels for f in features],
                                              "label string, feature string")
    known = (every.join(sums, ["label", "feature"], "left").join(sizes, ["label", "feature"], "left")
             .fillna(0, ["n", "feature_values", "label_values"]))
    smaller = F.least("feature_values", "label_values") - 1
    varied = smaller > 0
    tested = known.withColumn(
        "dof", F.when(varied, (F.col("feature_values") - 1) * (F.col("label_values") - 1)).otherwise(0)
    ).withColumn("statistic", F.when(varied, F.greatest(F.col("n") * (F.col("s") - 1), F.lit(0.0)))
                 .otherwise(0.0))
    return tested.select("label", "feature", "n", "feature_values", "label_values", "statistic",
                         F.col("dof").cast("long"),
                         F.udf(chi_square_tail, "double")("statistic", "dof").alias("p_value"),
                         F.when(varied, F.sqrt(F.col("statistic") / (F.col("n") * smaller)))
                         .alias("cramers_v"))
