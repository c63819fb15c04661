"""Population statistics over the register.

Every function takes a register DataFrame (the dumped columns) and returns a DataFrame. None of
them collects data to the driver, and each computes its counts in one aggregation: conditional
counts (``count_if``/``sum(when)``) share one scan and one shuffle instead of one job per figure.

They expect a register in which exact repeated rows occur once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veriyol.functions import register as R
from veriyol.session import materialize
from veriyol.operators.common import global_rank, top_k, top_k_per_group
from veriyol.operators.models import penalised_slope

CITY = "address_city"
AGE_BIN_UPPER_BOUNDS = (18, 28, 38, 48, 59)


def derived(df: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns plus the gender code ``g``, ``birth_month``, ``birth_year`` and ``age``,
    each computed once per row so that aggregates referring to them several times do not
    re-evaluate the date parsing."""
    year = R.birth_year()
    return df.select(*keep, R.gender_code().alias("g"), R.birth_month().alias("birth_month"),
                     year.alias("birth_year"), R.age_from_year(year).alias("age"))


def _male():
    return F.col("g") == F.lit(R.MALE)


def _female():
    return F.col("g") == F.lit(R.FEMALE)


def with_birth_parts(df: DataFrame) -> DataFrame:
    """Adds ``birth_day``, ``birth_month``, ``birth_year`` and ``age`` from ``date_of_birth``."""
    return (df.withColumn("birth_day", R.birth_day())
            .withColumn("birth_month", R.birth_month())
            .withColumn("birth_year", R.birth_year())
            .withColumn("age", R.age_from_year(F.col("birth_year"))))


def birth_parts(df: DataFrame) -> DataFrame:
    """Day, month, year and age of every record, partial dates kept as far as they go."""
    return with_birth_parts(df).select("uid", "date_of_birth", "birth_day", "birth_month",
                                       "birth_year", "age")


def gender_counts(df: DataFrame) -> DataFrame:
    return derived(df).agg(F.count_if(_male()).alias("male"),
                           F.count_if(_female()).alias("female"))


def age_histogram(df: DataFrame, upper=AGE_BIN_UPPER_BOUNDS) -> DataFrame:
    """People per age bin; bin i holds ages up to ``upper[i]``, the last bin is open.

    One aggregate with a conditional count per bin, unpivoted, so every bin has a row even when
    it is empty.
    """
    age = F.col("age")
    bounds = [None, *upper]
    counts = []
    for i in range(len(upper) + 1):
        cond = age.isNotNull()
        if bounds[i] is not None:
            cond = cond & (age > bounds[i])
        if i < len(upper):
            cond = cond & (age <= upper[i])
        counts.append(F.count_if(cond).alias(f"b{i}"))
    row = derived(df).agg(*counts)
    pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("bin"), F.col(f"b{i}").alias("n"))
                                for i in range(len(upper) + 1)]))
    return row.select(pairs.alias("p")).select("p.bin", "p.n")


def birth_months_by_gender(df: DataFrame) -> DataFrame:
    return (derived(df).where(F.col("g").isin(R.MALE, R.FEMALE))
            .groupBy(F.col("g").alias("gender"), "birth_month")
            .agg(F.count(F.lit(1)).alias("n")))


def city_population(df: DataFrame) -> DataFrame:
    return df.groupBy(F.col(CITY).alias("city")).agg(F.count(F.lit(1)).alias("n"))


def _city_stats(df: DataFrame) -> DataFrame:
    """Everything per city that the city statistics need, in one aggregation."""
    age = F.col("age")
    return derived(df, CITY).groupBy(F.col(CITY).alias("city")).agg(
        F.count(F.lit(1)).alias("population"),
        F.count_if(_male()).alias("male"),
        F.count_if(_female()).alias("female"),
        F.avg(age).alias("avg_age"),
        F.count(age).alias("n_aged"),
        F.count_if(age >= 60).alias("n_60"),
        F.count_if(age >= 65).alias("n_65"),
    )


def _ratio(num, den):
    return F.try_divide(num.cast("double"), den.cast("double"))


def sex_ratio_by_city(df: DataFrame) -> DataFrame:
    s = _city_stats(df)
    return s.select("city", "male", "female",
                    _ratio(F.col("male"), F.col("female")).alias("ratio"))


def average_age_by_city(df: DataFrame) -> DataFrame:
    return _city_stats(df).select("city", "avg_age", "n_aged")


def _aging(s: DataFrame, share_60: float = 0.10, share_65: float = 0.07) -> DataFrame:
    return (s.withColumn("share_60", _ratio(F.col("n_60"), F.col("population")))
            .withColumn("share_65", _ratio(F.col("n_65"), F.col("population")))
            .withColumn("is_aging", (F.col("share_60") > share_60)
                        | (F.col("share_65") > share_65)))


def aging_cities(df: DataFrame, share_60: float = 0.10, share_65: float = 0.07) -> DataFrame:
    """Cities whose share aged 60+ exceeds ``share_60`` or whose share aged 65+ exceeds
    ``share_65`` (both strict); ages that cannot be read count in the denominator only."""
    return _aging(_city_stats(df), share_60, share_65).select(
        "city", "share_60", "share_65", "is_aging")


def _migrant_counts():
    return [F.count_if(~F.col("registration_city").eqNullSafe(F.col("address_city")))
            .alias("city_migrants"),
            F.count_if(~F.col("registration_district").eqNullSafe(F.col("address_district")))
            .alias("district_migrants")]


def migration_counts(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("population"), *_migrant_counts())


def register_profile(df: DataFrame) -> DataFrame:
    places = ["registration_city", "address_city", "registration_district", "address_district"]
    return derived(df, *places).agg(
        F.count(F.lit(1)).alias("population"),
        F.count_if(_male()).alias("male"),
        F.count_if(_female()).alias("female"),
        *_migrant_counts(),
        F.count_if(F.col("birth_year").isNull()).alias("no_birth_year"))


def birth_date_frequencies(df: DataFrame) -> DataFrame:
    return df.groupBy("date_of_birth").agg(F.count(F.lit(1)).alias("n"))


def top_birth_dates(df: DataFrame, k: int = 10) -> DataFrame:
    freq = birth_date_frequencies(df.where(F.col("date_of_birth").isNotNull()))
    return top_k(freq, k, [F.desc("n"), F.asc("date_of_birth")]).select(
        F.col("rank").cast("int"), "date_of_birth", "n")


def largest_cities(df: DataFrame, k: int = 10) -> DataFrame:
    return top_k(city_population(df), k, [F.desc("n"), F.asc("city")]).select(
        F.col("rank").cast("int"), "city", "n")


def city_profile(df: DataFrame, areas: DataFrame) -> DataFrame:
    """Population, sexes, mean age, elderly shares, ageing flag and density of every city."""
    s = _aging(_city_stats(df))
    a = areas.select(F.col("city"), F.col("area_km2").cast("int").alias("area"))
    joined = s.join(a, "city", "left")
    return joined.select(
        "city", "population", "male", "female",
        _ratio(F.col("male"), F.col("female")).alias("ratio"),
        "avg_age", "share_60", "share_65", "is_aging", "area",
        _ratio(F.col("population"), F.col("area")).alias("density"))


def population_density(df: DataFrame, areas: DataFrame) -> DataFrame:
    a = areas.select("city", F.col("area_km2").cast("int").alias("area"))
    joined = city_population(df).join(a, "city")
    return joined.select("city", F.col("n").alias("population"), "area",
                         _ratio(F.col("n"), F.col("area")).alias("density"))


def migration_flows(df: DataFrame) -> DataFrame:
    moved = df.where(~F.col("registration_city").eqNullSafe(F.col(CITY)))
    return moved.groupBy(F.col("registration_city").alias("origin_city"),
                         F.col(CITY).alias("city")).agg(F.count(F.lit(1)).alias("n"))


def cohort_filter(df: DataFrame, gender: str | None = None, min_age: int | None = None,
                  age_below: int | None = None) -> DataFrame:
    """Rows of one gender within [min_age, age_below); unset tests are skipped."""
    out = df.withColumn("age", R.age())
    if gender is not None:
        out = out.where(R.gender_code() == F.lit(gender))
    if min_age is not None:
        out = out.where(F.col("age") >= min_age)
    if age_below is not None:
        out = out.where(F.col("age") < age_below)
    return out


def most_populous_city(df: DataFrame) -> str | None:
    """Name of the city with most rows (ties: smaller text); a single scalar parameter."""
    row = largest_cities(df, 1).first()
    return None if row is None else row["city"]


def place_migrants(df: DataFrame, city: str, district: str) -> DataFrame:
    """People for whom exactly one of origin and address is (city, district)."""
    origin = ((F.col("registration_city") == F.lit(city))
              & (F.col("registration_district") == F.lit(district)))
    address = (F.col(CITY) == F.lit(city)) & (F.col("address_district") == F.lit(district))
    origin = F.coalesce(origin, F.lit(False))
    address = F.coalesce(address, F.lit(False))
    return (df.where(origin != address)
            .select("uid", "registration_city", "registration_district", CITY,
                    "address_district", "date_of_birth",
                    F.when(address, F.lit("arrival")).otherwise(F.lit("departure"))
                    .alias("direction")))


def largest_city_residents(df: DataFrame, n: int = 10) -> DataFrame:
    """Rows living in the ``n`` most populous cities; the city list is bounded by ``n``."""
    top = largest_cities(df, n).select(F.col("city").alias(CITY))
    return df.join(F.broadcast(top), CITY, "left_semi").select(*df.columns)


def births_per_year(df: DataFrame, min_year: int = 1920) -> DataFrame:
    year = R.birth_year()
    return (df.where(year >= min_year).groupBy(year.alias("year"))
            .agg(F.count(F.lit(1)).alias("n")))


def _top_values_in_largest_cities(counts: DataFrame, value: str, cities: int, k: int,
                                  order) -> DataFrame:
    """Given (city, value, n) counts over all rows (null values included), the top ``k`` values
    of each of the ``cities`` largest cities. City sizes are the sums of the same counts, which
    are stored once, so the register is read and de-duplicated once."""
    counts = materialize(counts)
    totals = counts.groupBy("city").agg(F.sum("n").alias("n"))
    top = top_k(totals, cities, [F.desc("n"), F.asc("city")]).select("city")
    chosen = counts.join(F.broadcast(top), "city", "left_semi").where(F.col(value).isNotNull())
    return top_k_per_group(chosen, ["city"], k, order)


def top_birth_months_per_city(df: DataFrame, cities: int = 10, k: int = 2) -> DataFrame:
    counts = (derived(df, CITY).groupBy(F.col(CITY).alias("city"), "birth_month")
              .agg(F.count(F.lit(1)).alias("n")))
    ranked = _top_values_in_largest_cities(counts, "birth_month", cities, k,
                                           [F.desc("n"), F.asc("birth_month")])
    return ranked.select("city", F.col("rank").cast("int"), "birth_month", "n")


def surname_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per key and normalised surname.

    Counting by the raw text first shrinks the table to distinct spellings per key; only those
    go through normalisation, and the counts are summed again by the normalised form.
    """
    present = df.where(F.length(R.trim_white_space("last")) > 0)
    raw = present.groupBy(*keys, "last").agg(F.count(F.lit(1)).alias("n"))
    normalized = raw.withColumn("last_name", R.nfc(R.trim_white_space("last")))
    return normalized.groupBy(*keys, "last_name").agg(F.sum("n").alias("n"))


def top_surnames_per_city(df: DataFrame, cities: int = 10, k: int = 3) -> DataFrame:
    raw = materialize(df.groupBy(F.col(CITY).alias("city"), "last")
                      .agg(F.count(F.lit(1)).alias("n")))
    totals = raw.groupBy("city").agg(F.sum("n").alias("n"))
    top = top_k(totals, cities, [F.desc("n"), F.asc("city")]).select("city")
    chosen = raw.join(F.broadcast(top), "city", "left_semi")
    present = chosen.where(F.length(R.trim_white_space("last")) > 0)
    normalized = (present.withColumn("last_name", R.nfc(R.trim_white_space("last")))
                  .groupBy("city", "last_name").agg(F.sum("n").alias("n")))
    ranked = top_k_per_group(normalized, ["city"], k, [F.desc("n"), F.asc("last_name")])
    return ranked.select("city", F.col("rank").cast("int"), "last_name", "n")


def surname_ranking_by_gender(df: DataFrame) -> DataFrame:
    g = R.gender_code()
    kept = df.where(g.isin(R.MALE, R.FEMALE)).withColumn("gender", g)
    counts = surname_counts(kept, ["gender"])
    ranked = global_rank(counts, [F.desc("n"), F.asc("last_name")], group=["gender"])
    return ranked.select("gender", F.col("rank").cast("long"), "last_name", "n")


def eldest_person(df: DataFrame, gender: str = R.MALE, age_below: int = 150) -> DataFrame:
    """The person of ``gender`` with the earliest birth year among those younger than
    ``age_below``; ties by uid, then by the row's other columns."""
    year = R.birth_year()
    cand = (df.where(R.gender_code() == F.lit(gender))
            .withColumn("birth_year", year)
            .withColumn("age", R.age_from_year(F.col("birth_year")))
            .where(F.col("age") < age_below))
    others = [F.asc_nulls_first(c) for c in df.columns if c != "uid"]
    head = cand.orderBy(F.asc("birth_year"), F.asc("uid"), *others).limit(1)
    return head.select("uid", "first", "last", "birth_year", "age")


_CODE_POINT = "(?s)."


def name_characters(df: DataFrame) -> DataFrame:
    """One row per code point of given name followed by surname, numbered from 1."""
    text = F.concat(F.coalesce(F.col("first"), F.lit("")), F.coalesce(F.col("last"), F.lit("")))
    chars = F.regexp_extract_all(text, F.lit(_CODE_POINT), 0)
    return (df.select("uid", F.posexplode(chars).alias("pos", "ch"))
            .select("uid", (F.col("pos") + 1).cast("int").alias("position"), "ch"))


def top_name_characters(df: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` commonest code points over given names and surnames.

    Names repeat heavily, so rows are first counted per distinct name (given names and surnames
    in one column); only distinct names are cut into characters, each weighted by its count.
    """
    names = df.select(F.explode(F.array(F.col("first"), F.col("last"))).alias("name"))
    per_name = (names.where(F.col("name").isNotNull()).groupBy("name")
                .agg(F.count(F.lit(1)).alias("w")))
    chars = per_name.select(F.explode(F.regexp_extract_all(
        F.col("name"), F.lit(_CODE_POINT), 0)).alias("ch"), "w")
    counts = chars.groupBy("ch").agg(F.sum("w").alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("ch")).limit(k)


def most_populous_streets(df: DataFrame) -> DataFrame:
    """Every full street address ranked by residents, ties by the address columns, nulls last."""
    counts = df.groupBy(F.col(CITY).alias("city"),
                        F.col("address_district").alias("district"),
                        F.col("address_neighborhood").alias("neighborhood"),
                        F.col("street_address").alias("street")).agg(
        F.count(F.lit(1)).alias("n"))
    order = [F.desc("n")] + [F.asc_nulls_last(c) for c in
                             ("city", "district", "neighborhood", "street")]
    ranked = global_rank(counts, order)
    return ranked.select("city", "district", "neighborhood", "street", "n",
                         F.col("rank").cast("long"))


def top_elderly_share_cities(df: DataFrame, min_age: int = 60, k: int = 10) -> DataFrame:
    shares = derived(df, CITY).groupBy(F.col(CITY).alias("city")).agg(
        _ratio(F.count_if(F.col("age") >= min_age), F.count(F.lit(1))).alias("share"))
    return top_k(shares, k, [F.desc("share"), F.asc("city")]).select(
        F.col("rank").cast("int"), "city", "share")


def sex_ratio_extremes(df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` lowest and ``k`` highest men-per-woman ratios; cities without women left out."""
    ratios = sex_ratio_by_city(df).where(F.col("ratio").isNotNull()).select("city", "ratio")
    low = top_k(ratios, k, [F.asc("ratio"), F.asc("city")]).withColumn("side", F.lit("lowest"))
    high = top_k(ratios, k, [F.desc("ratio"), F.asc("city")]).withColumn("side",
                                                                         F.lit("highest"))
    return low.unionByName(high).select("side", F.col("rank").cast("int"), "city", "ratio")


def migration_flows_by_cohort(df: DataFrame, width: int = 10) -> DataFrame:
    """Origin-to-residence city flows per birth cohort of ``width`` years (cohort = first year
    of the span, null when the birth year cannot be read); rows that did not move are absent."""
    moved = derived(df, "registration_city", CITY).where(
        ~F.col("registration_city").eqNullSafe(F.col(CITY)))
    cohort = (F.floor(F.col("birth_year") / width) * width).cast("int")
    return moved.groupBy(cohort.alias("cohort"), F.col("registration_city").alias("origin_city"),
                         F.col(CITY).alias("city")).agg(F.count(F.lit(1)).alias("n"))


def migration_by_place(df: DataFrame, city: str | None = None,
                       district: str | None = None) -> DataFrame:
    """Residents, arrivals, departures, net gain and trend of movers for every (city, district).

    ``trend`` is the slope of the penalised line of arrivals plus departures on birth year, from 1920
    on; it is null with fewer than two years. ``city`` and ``district`` keep the places of that name.
    """
    origin = F.struct(F.col("registration_city").alias("city"),
                      F.col("registration_district").alias("district"))
    home = F.struct(F.col(CITY).alias("city"), F.col("address_district").alias("district"))
    moved = ~origin.eqNullSafe(home)
    events = df.select(R.birth_year().alias("year"), F.explode(F.array(
        F.struct(home.alias("place"), F.lit(1).alias("lives"), moved.cast("int").alias("arrives"),
                 F.lit(0).alias("leaves")),
        F.struct(origin.alias("place"), F.lit(0).alias("lives"), F.lit(0).alias("arrives"),
                 moved.cast("int").alias("leaves")))).alias("e")).select("year", "e.*")
    events = events.select("*", "place.*").where("city IS NOT NULL AND district IS NOT NULL")
    for name, wanted in (("city", city), ("district", district)):
        if wanted is not None:
            events = events.where(F.col(name) == wanted)
    yearly = events.groupBy("city", "district", "year").agg(
        F.sum("lives").alias("lives"), F.sum("arrives").alias("arrives"), F.sum("leaves").alias("leaves"))
    movers = F.col("arrives") + F.col("leaves")
    counted = (F.col("year") >= 1920) & (movers > 0)
    x, y = F.when(counted, F.col("year")).cast("double"), F.when(counted, movers).cast("double")
    places = yearly.groupBy("city", "district").agg(
        F.sum("lives").alias("residents"), F.sum("arrives").alias("arrivals"),
        F.sum("leaves").alias("departures"), F.count(x).alias("years"), F.covar_pop(x, y).alias("c"),
        F.stddev_pop(x).alias("sx"), F.stddev_pop(y).alias("sy"))
    return places.select("city", "district", "residents", "arrivals", "departures",
                         (F.col("arrivals") - F.col("departures")).alias("net"),
                         F.when(F.col("years") >= 2, penalised_slope(F.col("c"), F.col("sx"), F.col("sy")))
                         .alias("trend"))
