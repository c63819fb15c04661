import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from veriyol.operators.cities import fit_count_model
from veriyol.plans import population as plans
from veriyol.plans import population_sql as sql

JOBS = [
    "gender_counts", "age_histogram", "birth_months_by_gender", "city_population",
    "sex_ratio_by_city", "average_age_by_city", "aging_cities", "migration_counts",
    "register_profile", "birth_date_frequencies", "top_birth_dates", "largest_cities",
    "city_profile", "population_density", "migration_flows", "birth_parts", "cohort_filter",
    "place_migrants", "largest_city_residents", "births_per_year", "top_birth_months_per_city",
    "top_surnames_per_city", "surname_ranking_by_gender", "eldest_person", "name_characters",
    "top_name_characters", "most_populous_streets", "top_elderly_share_cities",
    "sex_ratio_extremes", "city_flows_by_cohort",
    "migration_by_place", "household_profile", "city_surname_similarity",
]


@pytest.mark.parametrize("job", JOBS)
def test_matches_expected_sql(spark, medium_dir, job):
    assert_same_rows(getattr(plans, job)(spark, medium_dir), getattr(sql, job.upper()),
                     medium_dir)


def test_migration_of_one_place_is_its_row_among_all(spark, small_dir):
    every = plans.migration_by_place(spark, small_dir)
    place = every.orderBy("residents", ascending=False).first()
    assert plans.migration_by_place(spark, small_dir, place.city, place.district).collect() == [place]


def test_birth_cohort_model_against_reweighted_least_squares(spark, medium_dir):
    found = plans.birth_cohort_model(spark, medium_dir).toPandas()
    year = (found.year - 1964.5) / 44.5
    levels = [(found.city == c).astype(float) for c in sorted(set(found.city))]
    x = np.column_stack([*levels, found.gender == "K", year, year ** 2]).astype(float)
    effects = np.append(np.full(len(levels), np.log(found.n.mean())), [0.0, 0.0, 0.0])
    for _ in range(40):
        mean = np.exp(x @ effects)
        effects += np.linalg.pinv(x.T @ (x * mean[:, None])) @ (x.T @ (found.n - mean))
    assert np.allclose(found.expected, np.exp(x @ effects), rtol=1e-8)
    assert np.allclose(found.ratio, found.n / found.expected)
    for group in ("city", "gender"):
        sums = found.groupby(group)[["n", "expected"]].sum()
        assert np.allclose(sums.n, sums.expected)


def test_count_model_with_effects_that_cannot_be_told_apart(spark):
    rows = spark.createDataFrame([("a", 1, 3), ("a", 1, 5), ("b", 1, 2)], "g string, x int, n int")
    found = fit_count_model(rows, "g", [F.col("x"), 2 * F.col("x")]).collect()
    assert sorted((r.g, r.n, round(r.expected, 9)) for r in found) == [("a", 3, 4), ("a", 5, 4), ("b", 2, 2)]
    assert fit_count_model(rows.where("false"), "g", [F.col("x")]).count() == 0
