"""Categorical classifiers, their evaluation, and penalised trend lines.

Splits. ``hash_split`` assigns train/validation/test from a salted MD5 of a key: the split is
reproducible, independent of partitioning and of every value other than the key.

Naive Bayes. A multinomial model over one-hot category indicators (smoothing 1):
``prior(c) = (n_c + 1) / (N + C)`` and ``theta(c, j) = (n_cj + 1) / (m_c + D)``. Categories are
numbered over all rows, most frequent first, ties by text; each feature's last category and
null set no indicator. Training is a handful of aggregations: class counts, and per feature the
counts of (value, class) pairs that occur. Rows are scored once per distinct combination of feature
values (far fewer than rows), against the classes those values occur with and the best of the
others, and the scores are joined back to the rows. Classes and evidence stay distributed however
many there are; only a few scalars reach the driver.

Trend lines. The penalised least-squares line on one feature has a closed form in the
population moments (elastic net with standardised features, as MLlib fits it):
``slope = sign(c)·max(|c|/sx − λα, 0) / (sx·(1 + λ(1 − α)/sy))`` and
``intercept = mean(y) − slope·mean(x)``; ``α = 0`` is the ridge (Gaussian GLM) case. The moments
come from one Spark aggregation over the training rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veriyol.operators.common import global_rank
from veriyol.session import materialize

SPLITS = (("train", 0.7), ("validation", 0.1), ("test", 0.2))
# Scores are compared after rounding, so that mathematically equal scores tie exactly.
SCORE_DECIMALS = 9


# Splits hash the key with MD5 and compare its first 15 hex digits (a 60-bit integer) with
# integer thresholds, so any engine with MD5 can reproduce the split exactly.
SPLIT_DIGITS = 15


def split_thresholds(splits=SPLITS) -> list[tuple[str, int]]:
    """(name, exclusive upper bound of the 60-bit hash) for every split but the last."""
    out, edge = [], 0.0
    for name, weight in splits[:-1]:
        edge += weight
        out.append((name, int(edge * 16 ** SPLIT_DIGITS)))
    return out


def hash_split(key: Column, salt: str, splits=SPLITS) -> Column:
    """'train', 'validation' or 'test' from the MD5 of ``salt:key``, in proportion to
    ``splits``: reproducible, and independent of partitioning and of every other value."""
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string")))
    h = F.conv(F.substring(digest, 1, SPLIT_DIGITS), 16, 10).cast("long")
    out = None
    for name, bound in split_thresholds(splits):
        cond = h < F.lit(bound)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit(splits[-1][0]))


# Naive Bayes ------------------------------------------------------------------------------

@dataclass
class NaiveBayesModel:
    features: list[str]
    classes: DataFrame      # (class, size, log_prior, log_denominator): log(prior) and
                            # log(m_c + D); ``size`` counts the class's rows of every split
    evidence: DataFrame     # (feature, value, class, gain, known): log(n_cj + 1) of every class that
                            # a value occurs with, and one row without a class per value, whose
                            # ``known`` is 1. A feature's last category is left out
    categories: DataFrame   # (value, n, feature): category counts of every feature


def _indicator(feature: str, last) -> Column:
    c = F.col(feature)
    return c.isNotNull() if last is None else (c.isNotNull() & (c != F.lit(last)))


def fit_naive_bayes(rows: DataFrame, label_col: str, features: list[str],
                    split_col: str = "split") -> NaiveBayesModel:
    """Fit on rows whose ``split_col`` is 'train'; categories are numbered over all rows."""
    train = rows.where(F.col(split_col) == "train")

    # Category counts of every feature in one table (feature, value, n), and each feature's
    # last category - the rarest, ties by the larger text, i.e. the maximum of (-n, value) - in
    # one pass.
    categories = None
    for f in features:
        counts = (rows.where(F.col(f).isNotNull()).groupBy(F.col(f).alias("value"))
                  .agg(F.count(F.lit(1)).alias("n")).withColumn("feature", F.lit(f)))
        categories = counts if categories is None else categories.unionByName(counts)
    tails = categories.groupBy("feature").agg(
        F.max(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v"))).alias("last"),
        F.count(F.lit(1)).alias("k")).collect()
    last_category = dict.fromkeys(features) | {r["feature"]: r["last"]["v"] for r in tails}
    n_indicators = sum(r["k"] - 1 for r in tails)

    ind_count = sum(F.when(_indicator(f, last_category[f]), 1).otherwise(0) for f in features)
    in_train = F.col(split_col) == "train"
    sizes = materialize(
        rows.where(F.col(label_col).isNotNull()).groupBy(F.col(label_col).alias("class"))
        .agg(F.count(F.lit(1)).alias("size"), F.count_if(in_train).alias("n_c"),
             F.sum(F.when(in_train, ind_count).otherwise(0)).alias("m_c")).where("n_c > 0"))
    total = sizes.agg(F.sum("n_c").alias("rows"), F.count(F.lit(1)).alias("classes")).first()
    weight = F.col("m_c") + F.lit(n_indicators)
    classes = sizes.select(
        "class", "size",
        (F.log(F.col("n_c") + 1.0) - F.lit(math.log((total["rows"] or 0) + total["classes"] or 1)))
        .alias("log_prior"),
        F.when(weight > 0, F.log(weight.cast("double"))).otherwise(0.0).alias("log_denominator"))

    evidence = None
    for f in features:
        seen = rows.where(_indicator(f, last_category[f])).select(F.col(f).alias("value"))
        pairs = (train.where(_indicator(f, last_category[f]) & F.col(label_col).isNotNull())
                 .groupBy(F.col(f).alias("value"), F.col(label_col).alias("class"))
                 .agg(F.log1p(F.count(F.lit(1)).cast("double")).alias("gain"))
                 .withColumn("known", F.lit(0)))
        marks = seen.distinct().select("value", F.lit(None).cast("string").alias("class"),
                                       F.lit(0.0).alias("gain"), F.lit(1).alias("known"))
        part = pairs.unionByName(marks).withColumn("feature", F.lit(f))
        evidence = part if evidence is None else evidence.unionByName(part)
    return NaiveBayesModel(features, classes, materialize(evidence), categories)


def _class_scores(model: NaiveBayesModel, rows: DataFrame) -> DataFrame:
    """Per distinct combination of feature values (``combo``): one row for every class that one of its
    values occurs with, and one without a class. ``known`` counts the values that the model knows;
    ``base`` is the class's score without their evidence, ``score`` with it."""
    combo = F.struct(*[F.col(f) for f in model.features])
    # The entry without a feature keeps combinations of which the model knows no value.
    entries = F.array(F.struct(F.lit("").alias("feature"), F.lit("").alias("value")),
                      *[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"))
                        for f in model.features])
    values = (rows.select(*model.features).distinct()
              .select(combo.alias("combo"), F.explode(entries).alias("e")).select("combo", "e.*"))
    met = (values.join(model.evidence, ["feature", "value"], "left")
           .where("feature = '' or known is not null")
           .groupBy("combo", "class").agg(F.coalesce(F.sum("gain"), F.lit(0.0)).alias("gain"),
                                          F.coalesce(F.sum("known"), F.lit(0)).alias("known"))
           .withColumn("known", F.max("known").over(Window.partitionBy("combo"))))
    base = F.col("log_prior") - F.col("known") * F.col("log_denominator")
    return met.join(model.classes, "class", "left").select(
        "combo", "known", "class", "size", F.round(base, SCORE_DECIMALS).alias("base"),
        F.round(base + F.col("gain"), SCORE_DECIMALS).alias("score"))


def _base_scores(model: NaiveBayesModel) -> DataFrame:
    """``base`` of every class for each number of ``known`` values."""
    known = F.explode(F.expr(f"sequence(0L, {len(model.features)}L)"))
    return model.classes.select("*", known.alias("known")).withColumn(
        "base", F.round(F.col("log_prior") - F.col("known") * F.col("log_denominator"), SCORE_DECIMALS))


def score_combinations(model: NaiveBayesModel, rows: DataFrame) -> DataFrame:
    """Per distinct feature combination: the predicted class (ties to the more frequent class, then by
    text) and its posterior probability. A value that the model does not know sets no indicator.

    Evidence only raises a score, so the best class is either one that a value occurs with or the
    best by its base score, which is the same for all combinations with as many known values.
    """
    def first(score: str) -> Column:
        return F.min(F.when(F.col("class").isNotNull(), F.struct(
            (-F.col(score)).alias("less"), (-F.col("size")).alias("rarity"), "class")))

    bases = _base_scores(model)
    tops = bases.groupBy("known").agg(F.max("base").alias("top"))
    ground = F.broadcast(bases.join(F.broadcast(tops), "known").groupBy("known", "top").agg(
        first("base").alias("ground"), F.sum(F.exp(F.col("base") - F.col("top"))).alias("all")))
    raised = F.exp(F.col("score") - F.col("top")) - F.exp(F.col("base") - F.col("top"))
    best = F.least("ground", "met")
    return (_class_scores(model, rows).join(ground, "known", "left").groupBy("combo").agg(
        first("score").alias("met"), F.first("ground").alias("ground"), F.first("top").alias("top"),
        F.first("all").alias("all"), F.coalesce(F.sum(raised), F.lit(0.0)).alias("raised"))
        .select("combo.*", best["class"].alias("predicted"),
                (F.exp(-best["less"] - F.col("top")) / (F.col("all") + F.col("raised"))).alias("probability")))


def _combo_join(rows: DataFrame, combos: DataFrame, features: list[str]) -> DataFrame:
    renamed = combos.select(*[F.col(f).alias(f"_k{i}") for i, f in enumerate(features)],
                            *[c for c in combos.columns if c not in features])
    cond = [F.col(f).eqNullSafe(F.col(f"_k{i}")) for i, f in enumerate(features)]
    joined = rows.join(renamed, cond)
    return joined.drop(*[f"_k{i}" for i in range(len(features))])


def predict(model: NaiveBayesModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``predicted`` and ``probability``."""
    return _combo_join(rows, score_combinations(model, rows), model.features)


def top_k_hits(model: NaiveBayesModel, rows: DataFrame, label_col: str, split_col: str,
               max_k: int) -> DataFrame:
    """(split, k, hits, total) for k = 1..max_k. The true class's rank counts classes with a
    higher score, and equal scores of rarer classes (ties by the larger text); a class never seen
    in training always misses. Rows are counted per (split, combination, label) first.

    A class that is ahead by its base score is ahead by its score too, so the ``max_k`` classes with
    the best base scores and those that a value occurs with decide every rank up to ``max_k``.
    """
    def place(score: str) -> Column:
        return F.struct(F.col(score).alias("score"), (-F.col("size")).alias("rarity"), "class")

    scored = _class_scores(model, rows)
    combos = scored.where("class is null").select("combo", "known")
    leaders = _base_scores(model).withColumn("turn", F.row_number().over(
        Window.partitionBy("known").orderBy(place("base").desc()))).where(F.col("turn") <= max_k)
    rivals = (scored.where("size is not null").select("combo", place("score").alias("rival"))
              .unionByName(combos.join(F.broadcast(leaders), "known").select("combo", place("base").alias("rival")))
              .groupBy("combo", F.col("rival.class").alias("class")).agg(F.max("rival").alias("rival"))
              .withColumn("turn", F.row_number().over(Window.partitionBy("combo").orderBy(F.desc("rival"))))
              .where(F.col("turn") <= max_k).select("combo", F.col("class").alias("_class"), "turn"))
    counted = rows.groupBy(split_col, label_col, F.struct(*model.features).alias("combo")).agg(
        F.count(F.lit(1)).alias("w"))
    ranked = counted.join(rivals.withColumnRenamed("combo", "_combo"),
                          F.col("combo").eqNullSafe(F.col("_combo")) & (F.col(label_col) == F.col("_class")), "left")
    aggs = [F.sum(F.when(F.col("turn") <= k, F.col("w")).otherwise(0)).alias(f"h{k}")
            for k in range(1, max_k + 1)]
    per_split = ranked.groupBy(split_col).agg(F.sum("w").alias("total"), *aggs)
    ks = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"h{k}").alias("hits"))
                             for k in range(1, max_k + 1)]))
    return per_split.select(F.col(split_col).alias("split"), "total", ks.alias("x")).select(
        "split", F.col("x.k").alias("k"), F.col("x.hits").cast("long").alias("hits"),
        F.col("total").cast("long").alias("total"))


def save_model(model: NaiveBayesModel, path: str) -> None:
    """Store the class table, the category numbering of every feature and the evidence."""
    model.classes.write.parquet(f"{path}/classes")
    numbered = global_rank(model.categories, [F.desc("n"), F.asc("value")], "index",
                           group=["feature"])
    numbered.withColumn("index", F.col("index") - 1).write.parquet(f"{path}/categories")
    model.evidence.write.parquet(f"{path}/evidence")


def load_model(spark: SparkSession, path: str, features: list[str]) -> NaiveBayesModel:
    """The model over ``features`` that ``save_model`` stored at ``path``, ready to score other rows."""
    return NaiveBayesModel(features, *[spark.read.parquet(f"{path}/{part}")
                                       for part in ("classes", "evidence", "categories")])


# Trend lines ------------------------------------------------------------------------------

def penalised_slope(c: Column, sx: Column, sy: Column, reg: float = 0.3,
                    mix: float = 0.8) -> Column:
    """Slope of the elastic-net line, from the covariance and both standard deviations."""
    shrunk = F.greatest(F.abs(c) / sx - F.lit(reg * mix), F.lit(0.0))
    return F.when((sx == 0) | (sy == 0), F.lit(0.0)).otherwise(
        F.signum(c) * shrunk / (sx * (F.lit(1.0) + F.lit(reg * (1 - mix)) / sy)))


def penalised_line(x: Column, y: Column, train: Column, reg: float = 0.3,
                   mix: float = 0.8) -> tuple[Column, Column]:
    """(intercept, slope) of the elastic-net line of ``y`` on ``x`` over the rows where ``train``
    holds, as window expressions over the whole series."""
    whole = Window.partitionBy()
    tx, ty = F.when(train, x), F.when(train, y)
    c = F.covar_pop(tx, ty).over(whole)
    sx = F.stddev_pop(tx).over(whole)
    sy = F.stddev_pop(ty).over(whole)
    mx, my = F.avg(tx).over(whole), F.avg(ty).over(whole)
    slope = penalised_slope(c, sx, sy, reg, mix)
    return my - slope * mx, slope


def trend_predictions(series: DataFrame, x: str, y: str, salt: str, reg: float = 0.3,
                      mix: float = 0.8) -> DataFrame:
    """The series with ``split`` (by a hash of ``x``) and the prediction of the line fitted on
    the training rows.

    The series has one row per value of ``x`` (one per year), so the moments are window
    aggregates over the whole series, computed in the same job as the predictions."""
    split = series.withColumn("split", hash_split(F.col(x), salt))
    intercept, slope = penalised_line(F.col(x).cast("double"), F.col(y).cast("double"),
                                      F.col("split") == "train", reg, mix)
    return split.withColumn("prediction", intercept + slope * F.col(x))
