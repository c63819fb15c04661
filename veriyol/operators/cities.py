"""Comparisons of cities: their households, their surnames, and the size of their birth cohorts.

They expect a register in which exact repeated rows occur once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veriyol.functions import register as R
from veriyol.session import materialize

HOME = ["address_city", "address_district", "address_neighborhood", "street_address", "door_number"]


def household_profile(df: DataFrame, elderly_from: int = 65) -> DataFrame:
    """Households of every city: people with the same full address. Who lacks a part of it is a resident,
    but belongs to no household.

    Addresses are counted first, so a city with a large share of all people is never in one task."""
    homes = df.select(*HOME, (R.age() >= elderly_from).alias("elderly")).groupBy(*HOME).agg(
        F.count(F.lit(1)).alias("people"), F.count_if("elderly").alias("elderly"))
    known = F.lit(True)
    for part in HOME:
        known = known & F.col(part).isNotNull()
    people = F.when(known, F.col("people"))
    return homes.groupBy(F.col("address_city").alias("city")).agg(
        F.sum("people").alias("residents"), F.coalesce(F.sum(people), F.lit(0)).alias("housed"),
        F.count(people).alias("households"),
        F.try_divide(F.sum(people).cast("double"), F.count(people)).alias("avg_size"),
        F.count_if(people == 1).alias("one_person"), F.coalesce(F.max(people), F.lit(0)).alias("largest"),
        F.count_if((people == 1) & (F.col("elderly") == 1)).alias("elderly_alone"))


def surname_similarity(df: DataFrame) -> DataFrame:
    """How alike the surnames of every two cities are, and how many people moved between them.

    People are counted per city and surname before cities meet, so a surname gives one row for each city
    that has it, however common it is."""
    counts = df.where(F.col("last").isNotNull()).groupBy(F.col("address_city").alias("city"), "last").agg(
        F.count(F.lit(1)).alias("n"))
    counts = materialize(counts)
    cities = materialize(counts.groupBy("city").agg(
        F.sum("n").alias("named"), F.sum(F.col("n").cast("double") * F.col("n")).alias("squares")))
    a, b = counts.toDF("city_a", "last", "n_a"), counts.toDF("city_b", "last", "n_b")
    together = a.join(b, "last").where("city_a < city_b").groupBy("city_a", "city_b").agg(
        F.count(F.lit(1)).alias("shared_surnames"),
        F.sum(F.col("n_a").cast("double") * F.col("n_b")).alias("products"))
    movers = (df.where("registration_city != address_city")
              .groupBy(F.least("registration_city", "address_city").alias("city_a"),
                       F.greatest("registration_city", "address_city").alias("city_b"))
              .agg(F.count(F.lit(1)).alias("movers")))
    pairs = cities.toDF("city_a", "named_a", "squares_a").join(
        cities.toDF("city_b", "named_b", "squares_b"), F.col("city_a") < F.col("city_b"))
    products = F.coalesce("products", F.lit(0.0))
    return (pairs.join(together, ["city_a", "city_b"], "left").join(movers, ["city_a", "city_b"], "left")
            .select("city_a", "city_b", F.coalesce("shared_surnames", F.lit(0)).alias("shared_surnames"),
                    (products / F.col("named_a") / F.col("named_b")).alias("isonymy"),
                    F.least(F.lit(1.0), products / F.sqrt("squares_a") / F.sqrt("squares_b")).alias("similarity"),
                    F.coalesce("movers", F.lit(0)).alias("movers")))


def fit_count_model(counts: DataFrame, group: str, features: list[Column], n: str = "n",
                    tolerance: float = 1e-11, steps: int = 60) -> DataFrame:
    """``counts`` with ``expected``: the mean of a Poisson model with a level for every ``group`` and a log-linear
    effect of each of ``features``, fitted by maximum likelihood.

    For given effects, the best level of a group follows from its sums alone. So Newton's method needs only
    the effects on the driver, and one aggregation a step, however many groups there are. Effects that the
    data cannot tell apart get the smallest of the equally good values.
    """
    names = [f"_x{i}" for i in range(len(features))]
    rows = materialize(counts.withColumns(dict(zip(names, [f.cast("double") for f in features], strict=True))))
    total, size = F.col("_total"), len(names)
    effects = np.zeros(size)

    def weight() -> Column:
        return F.exp(sum((F.lit(float(e)) * F.col(x) for e, x in zip(effects, names, strict=True)), F.lit(0.0)))

    corners = [(i, j) for i in range(size) for j in range(i, size)]
    for _ in range(steps):
        by_group = rows.withColumn("_w", weight()).groupBy(group).agg(
            F.sum(n).alias("_total"), F.sum("_w").alias("_s"),
            *[F.sum(F.col(n) * F.col(x)).alias(f"_n{x}") for x in names],
            *[F.sum(F.col("_w") * F.col(x)).alias(f"_s{x}") for x in names],
            *[F.sum(F.col("_w") * F.col(names[i]) * F.col(names[j])).alias(f"_s{i}_{j}") for i, j in corners])
        mean = {x: F.col(f"_s{x}") / F.col("_s") for x in names}
        sums = by_group.agg(
            *[F.sum(F.col(f"_n{x}") - total * mean[x]) for x in names],
            *[F.sum(total * (F.col(f"_s{i}_{j}") / F.col("_s") - mean[names[i]] * mean[names[j]]))
              for i, j in corners]).first()
        if sums is None or sums[0] is None:
            break
        curve = np.zeros((size, size))
        for (i, j), value in zip(corners, sums[size:], strict=True):
            curve[i, j] = curve[j, i] = value
        step = np.clip(np.linalg.pinv(curve, rcond=1e-10, hermitian=True) @ np.array(sums[:size]), -3, 3)
        effects = effects + step
        if np.abs(step).max() <= tolerance * (1 + np.abs(effects).max()):
            break
    levels = rows.withColumn("_w", weight()).groupBy(group).agg((F.sum(n) / F.sum("_w")).alias("_level"))
    return (rows.join(levels, group).withColumn("expected", F.col("_level") * weight())
            .drop("_level", *names))


def birth_cohort_model(df: DataFrame, first: int = 1920, last: int = 2009) -> DataFrame:
    """Size of every birth cohort (city, gender, year) and what a count model expects: a level for each city,
    an effect of gender, and a curve over the years."""
    year = F.split("date_of_birth", "/", -1)
    year = F.when((F.size(year) == 3) & F.get(year, 2).rlike(r"\A[0-9]+\z"), F.get(year, 2).try_cast("int"))
    cohorts = (df.select(F.col("address_city").alias("city"), R.gender_code().alias("gender"), year.alias("year"))
               .where(F.col("gender").isin(R.MALE, R.FEMALE) & F.col("year").between(first, last))
               .groupBy("city", "gender", "year").agg(F.count(F.lit(1)).alias("n")))
    # Years around 0 keep the curve's two terms apart.
    scaled = (F.col("year") - (first + last) / 2) / ((last - first) / 2)
    fitted = fit_count_model(cohorts, "city", [F.col("gender") == R.FEMALE, scaled, scaled * scaled])
    return fitted.select("city", "gender", "year", "n", "expected", (F.col("n") / F.col("expected")).alias("ratio"))
