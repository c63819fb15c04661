"""Classifier and trend-line jobs over the register.

Every job keeps exact repeated rows once and splits rows (or years) 70/10/20 with a salted hash,
so the same inputs always give the same split and the same model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veriyol.functions import register as R
from veriyol.operators import models as M
from veriyol.operators.association import associations
from veriyol.operators import population as P
from veriyol.operators.common import top_k
from veriyol.plans.inputs import register_rows
from veriyol.session import input_signature, job_folder, materialize, run_folder, write_once
from veriyol.sources import read_table, table_path
from veriyol.sources.register import parse_register_lines

ROW_SALT = "register-split"
YEAR_SALT = "year-split"


def _register(spark: SparkSession, data_dir: str) -> DataFrame:
    return register_rows(spark, data_dir)


def _with_split(df: DataFrame) -> DataFrame:
    return df.withColumn("split", M.hash_split(F.col("uid"), ROW_SALT))


def _materialized(df: DataFrame) -> DataFrame:
    """Fitting runs several jobs over the same rows; the narrow, split-tagged rows are written
    once, so the register is de-duplicated only once and later jobs read a small table."""
    return materialize(df)


def _city_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _materialized(_with_split(_register(spark, data_dir).select(
        "uid", "address_city", "address_district", "address_neighborhood")))


def _city_model(rows: DataFrame) -> M.NaiveBayesModel:
    return M.fit_naive_bayes(rows, "address_city", ["address_district", "address_neighborhood"])


def city_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes prediction of the city from district and neighbourhood, for every row."""
    rows = _city_rows(spark, data_dir)
    model = _city_model(rows)
    M.save_model(model, run_folder(spark, "city_classifier"))
    pred = M.predict(model, rows)
    return pred.select("uid", "split", F.col("address_city").alias("city"),
                       F.col("predicted").alias("predicted_city"), "probability")


def city_classifier_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation top-1 and test top-1..5 accuracy of the city classifier."""
    rows = _city_rows(spark, data_dir)
    model = _city_model(rows)
    hits = M.top_k_hits(model, rows.where(F.col("split") != "train"), "address_city", "split", 5)
    kept = hits.where((F.col("split") == "test") | (F.col("k") == 1))
    return kept.select("split", F.col("k").cast("int"), "hits", "total",
                       (F.col("hits") / F.col("total")).alias("accuracy"))


def _gender_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = _register(spark, data_dir)
    g = R.gender_code()
    kept = reg.where(g.isin(R.MALE, R.FEMALE)).select("uid", g.alias("gender"), "first")
    return _materialized(_with_split(kept))


def _gender_model(rows: DataFrame) -> M.NaiveBayesModel:
    return M.fit_naive_bayes(rows, "gender", ["first"])


def gender_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes prediction of gender from the given name, for every row with E or K."""
    rows = _gender_rows(spark, data_dir)
    model = _gender_model(rows)
    M.save_model(model, run_folder(spark, "gender_classifier"))
    pred = M.predict(model, rows)
    return pred.select("uid", "split", "gender", F.col("predicted").alias("predicted_gender"),
                       "probability")


def gender_classifier_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation and test accuracy of the gender classifier."""
    rows = _gender_rows(spark, data_dir)
    pred = M.predict(_gender_model(rows), rows.where(F.col("split") != "train"))
    agg = pred.groupBy("split").agg(
        F.count_if(F.col("predicted") == F.col("gender")).alias("hits"),
        F.count(F.lit(1)).alias("total"))
    return agg.select("split", "hits", "total",
                      (F.col("hits") / F.col("total")).alias("accuracy"))


def gender_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered records with a missing or invalid gender filled in from the given name.

    The model is fitted on the whole register once and stored; every later run reads it back.
    """
    def fit(target: str) -> None:
        rows = _gender_rows(spark, data_dir).withColumn("split", F.lit("train"))
        M.save_model(_gender_model(rows), target)

    key = input_signature(spark, [table_path(data_dir, "citizens")])
    stored = write_once(spark, f"{job_folder(spark, 'gender_model')}/{key}", fit)
    code = R.gender_code()
    lines = parse_register_lines(read_table(spark, data_dir, "dump_lines", ["file_name", "line_no", "line"]))
    scored = M.predict(M.load_model(spark, stored, ["first"]), lines.select(
        "file_name", "line_no", "uid", "first",
        F.when(code.isin(R.MALE, R.FEMALE), code).alias("gender")))
    return scored.select("file_name", "line_no", "uid", "first", "gender",
                         F.col("predicted").alias("predicted_gender"), "probability",
                         F.coalesce("gender", "predicted").alias("completed_gender"))


CLASSIFIER_FEATURES = ["first", "last", "mother_first", "father_first", "birth_city",
                       "registration_city", "registration_district", "address_district",
                       "address_neighborhood"]


def feature_label_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each register field depends on gender and on the city of residence."""
    code = R.gender_code()
    labels = {"gender": F.when(code.isin(R.MALE, R.FEMALE), code), "address_city": F.col("address_city")}
    return associations(_register(spark, data_dir), labels, CLASSIFIER_FEATURES)


def surname_baseline_accuracy(spark: SparkSession, data_dir: str, max_k: int = 5) -> DataFrame:
    """Top-k accuracy of guessing the k commonest training surnames for every test row."""
    rows = _with_split(_register(spark, data_dir).select("uid", "last"))
    counts = (rows.where((F.col("split") == "train") & F.col("last").isNotNull())
              .groupBy("last").agg(F.count(F.lit(1)).alias("n")))
    ranked = top_k(counts, max_k, [F.desc("n"), F.asc("last")], rank_col="r")
    test = rows.where(F.col("split") == "test").join(
        F.broadcast(ranked.select("last", "r")), "last", "left")
    agg = test.agg(F.count(F.lit(1)).alias("total"),
                   *[F.count_if(F.col("r") <= k).alias(f"h{k}") for k in range(1, max_k + 1)])
    ks = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"h{k}").alias("hits"))
                             for k in range(1, max_k + 1)]))
    return agg.select("total", ks.alias("x")).select(
        F.col("x.k").cast("int").alias("k"), F.col("x.hits").cast("long").alias("hits"),
        F.col("total").cast("long"),
        (F.col("x.hits") / F.col("total")).alias("accuracy"))


def _trend(series: DataFrame, mix: float) -> DataFrame:
    out = M.trend_predictions(series, "year", "n", YEAR_SALT, reg=0.3, mix=mix)
    return out.select(F.col("year").cast("int"), F.col("n").cast("long"), "split", "prediction")


def birth_trend_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net line of yearly birth counts (from 1920) on the year."""
    return _trend(P.births_per_year(_register(spark, data_dir), 1920), 0.8)


def birth_trend_glm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge (Gaussian GLM with L2 penalty) line of yearly birth counts on the year."""
    return _trend(P.births_per_year(_register(spark, data_dir), 1920), 0.0)


def migration_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net line of the central district of the largest city's yearly arrivals plus
    departures, by birth year."""
    reg = _register(spark, data_dir)
    city = P.most_populous_city(reg)
    movers = P.place_migrants(reg, city, "MERKEZ")
    return _trend(P.births_per_year(movers, 1920), 0.8)
