"""Register statistics jobs.

Each job reads the register stored under ``data_dir``, keeps exact repeated rows once, and
returns its statistic. Only the columns a job needs survive after the distinct step, so the
aggregations downstream move narrow rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veriyol.operators import cities as C
from veriyol.operators import population as P
from veriyol.plans.inputs import register_rows
from veriyol.sources import read_table


def _register(spark: SparkSession, data_dir: str) -> DataFrame:
    return register_rows(spark, data_dir)


def gender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Men and women in the register."""
    return P.gender_counts(_register(spark, data_dir))


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """People in six age bins with upper bounds 18, 28, 38, 48, 59 and an open last bin."""
    return P.age_histogram(_register(spark, data_dir))


def birth_months_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Births per calendar month, for men and for women."""
    return P.birth_months_by_gender(_register(spark, data_dir))


def city_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residents per city."""
    return P.city_population(_register(spark, data_dir))


def sex_ratio_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Men per woman in each city."""
    return P.sex_ratio_by_city(_register(spark, data_dir))


def average_age_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean age of each city's residents."""
    return P.average_age_by_city(_register(spark, data_dir))


def aging_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities whose elderly shares pass the ageing thresholds."""
    return P.aging_cities(_register(spark, data_dir))


def migration_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population and people living outside their city or district of origin."""
    return P.migration_counts(_register(spark, data_dir))


def register_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the register."""
    return P.register_profile(_register(spark, data_dir))


def birth_date_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per birth date text."""
    return P.birth_date_frequencies(_register(spark, data_dir))


def top_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten commonest birth date texts."""
    return P.top_birth_dates(_register(spark, data_dir), 10)


def largest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most populous cities."""
    return P.largest_cities(_register(spark, data_dir), 10)


def city_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """All city statistics with density from the city areas."""
    areas = read_table(spark, data_dir, "city_areas", ["city", "area_km2"])
    return P.city_profile(_register(spark, data_dir), areas)


def population_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residents per square kilometre for cities with a known area."""
    areas = read_table(spark, data_dir, "city_areas", ["city", "area_km2"])
    return P.population_density(_register(spark, data_dir), areas)


def migration_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """People per origin city and residence city, among those who moved."""
    return P.migration_flows(_register(spark, data_dir))


def birth_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Birth day, month, year and age of every record."""
    return P.birth_parts(_register(spark, data_dir))


def cohort_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Men aged 18 to 59."""
    return P.cohort_filter(_register(spark, data_dir), gender="E", min_age=18, age_below=60)


def place_migrants(spark: SparkSession, data_dir: str, city: str | None = None,
                   district: str = "MERKEZ") -> DataFrame:
    """Arrivals to and departures from one district, by default the central one of ``city``, which
    is the largest city unless given."""
    reg = _register(spark, data_dir)
    return P.place_migrants(reg, city or P.most_populous_city(reg), district)


def largest_city_residents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of residents of the ten most populous cities."""
    return P.largest_city_residents(_register(spark, data_dir), 10)


def births_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Birth cohort sizes from 1920 on."""
    return P.births_per_year(_register(spark, data_dir), 1920)


def top_birth_months_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two commonest birth months in each of the ten largest cities."""
    return P.top_birth_months_per_city(_register(spark, data_dir), 10, 2)


def top_surnames_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three commonest surnames in each of the ten largest cities."""
    return P.top_surnames_per_city(_register(spark, data_dir), 10, 3)


def surname_ranking_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surname frequencies ranked for men and for women."""
    return P.surname_ranking_by_gender(_register(spark, data_dir))


def eldest_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eldest plausible man."""
    return P.eldest_person(_register(spark, data_dir))


def top_name_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The commonest character of given names and surnames."""
    return P.top_name_characters(_register(spark, data_dir), 1)


def name_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every character of every person's given name and surname."""
    return P.name_characters(_register(spark, data_dir))


def most_populous_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """All full street addresses ranked by residents."""
    return P.most_populous_streets(_register(spark, data_dir))


def top_elderly_share_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten cities with the largest share aged 60 or more."""
    return P.top_elderly_share_cities(_register(spark, data_dir), 60, 10)


def sex_ratio_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five lowest and five highest sex ratios."""
    return P.sex_ratio_extremes(_register(spark, data_dir), 5)


def city_flows_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin-to-residence city flows per ten-year birth cohort."""
    return P.migration_flows_by_cohort(_register(spark, data_dir), 10)


def migration_by_place(spark: SparkSession, data_dir: str, city: str | None = None,
                       district: str | None = None) -> DataFrame:
    """Residents, arrivals, departures and the trend of movers by birth year, for every place or for
    those that ``city`` and ``district`` name."""
    return P.migration_by_place(_register(spark, data_dir), city, district)


def household_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and size of each city's households, and how many elderly people live alone."""
    return C.household_profile(_register(spark, data_dir))


def city_surname_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likeness of the surnames of every two cities, next to the people who moved between them."""
    return C.surname_similarity(_register(spark, data_dir))


def birth_cohort_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every city's birth cohorts by gender, against what a count model expects."""
    return C.birth_cohort_model(_register(spark, data_dir))
