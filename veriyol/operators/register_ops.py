"""Register maintenance: merging delivered changes, data-quality counts and duplicate uids.

Copies and conflicting versions can only occur among rows whose uid appears more than once.
Those rows are found with a narrow count per uid (map-side partial counts), and only they are
grouped on every column ("content groups": distinct rows with their number of copies). Per-field counts of the
quality report need no grouping at all: one aggregation over the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veriyol.functions import register as R
from veriyol.sources.tables import REGISTER_COLUMNS

STRING_COLUMNS = [c for c in REGISTER_COLUMNS if c != "uid"]
CHANGE_ORDER = ("extracted_at", "delivered_at", "file_name", "line_no")


def content_groups(register: DataFrame) -> DataFrame:
    """Distinct rows with ``copies``, their number of occurrences."""
    return register.groupBy(*REGISTER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def rows_of_repeated_uids(register: DataFrame) -> DataFrame:
    """The rows whose uid occurs at least twice."""
    repeated = (register.groupBy("uid").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") >= 2).select("uid"))
    return register.join(repeated, "uid", "left_semi")


def latest_versions(*registers: DataFrame) -> DataFrame:
    """One row per uid of all ``registers``, with the columns of ``CHANGE_ORDER``: the version with the
    latest (extracted_at, delivered_at, file_name, line_no). Rows without these columns rank below
    every change.

    The choice is a ``max`` over a struct, an aggregate that is commutative and idempotent:
    the result does not depend on the order in which change files arrive or are applied,
    applying a file twice changes nothing, and a late file never replaces a newer extract.
    """
    fields = [c for c in REGISTER_COLUMNS if c != "uid"]
    every = None
    for rows in registers:
        cols = [F.col(c) if c in rows.columns else F.lit(None).cast(t).alias(c)
                for c, t in zip(CHANGE_ORDER, ("timestamp", "timestamp", "string", "long"))]
        part = rows.select(*REGISTER_COLUMNS, *cols)
        every = part if every is None else every.unionByName(part)
    latest = every.groupBy("uid").agg(F.max(F.struct(*CHANGE_ORDER, *fields)).alias("v"))
    return latest.select("uid", *[F.col(f"v.{c}").alias(c) for c in (*fields, *CHANGE_ORDER)])


def merge_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """``current`` with ``changes`` applied: the latest version of every uid and its ``extracted_at``."""
    return latest_versions(current, changes).select(*REGISTER_COLUMNS, "extracted_at")


def duplicate_uids(register: DataFrame) -> DataFrame:
    """Uids occurring in two or more rows, with rows and distinct versions."""
    groups = content_groups(rows_of_repeated_uids(register))
    per_uid = groups.groupBy("uid").agg(F.sum("copies").alias("n_rows"),
                                        F.count(F.lit(1)).alias("n_versions"))
    return per_uid.where(F.col("n_rows") >= 2).select(
        "uid", F.col("n_rows").cast("long"), F.col("n_versions").cast("long"))


def _date_conditions() -> list[tuple[str, str, Column]]:
    dob = F.col("date_of_birth")
    parts = F.split(dob, "/", -1)
    third = F.get(parts, 2)
    year = F.when((F.size(parts) == 3) & third.rlike(r"\A[0-9]+\z"), third.try_cast("long"))
    return [
        ("date_of_birth", "bad_date", dob.isNotNull() & ~dob.rlike(r"\A[^/]*/[^/]*/[0-9]{4}\z")),
        ("date_of_birth", "no_month", dob.isNotNull() & (F.size(parts) >= 2)
         & (F.get(parts, 1) == F.lit(""))),
        ("date_of_birth", "age_150_plus", F.coalesce(year.between(1, 1859), F.lit(False))),
    ]


def quality_report(register: DataFrame) -> DataFrame:
    """(field, problem, n) for every problem that affects at least one row."""
    checks: list[tuple[str, str, Column]] = []
    for c in REGISTER_COLUMNS:
        checks.append((c, "null", F.col(c).isNull()))
    for c in STRING_COLUMNS:
        checks.append((c, "padded", F.col(c) != R.trim_white_space(c)))
    checks.append(("gender", "bad_gender",
                   F.col("gender").isNotNull() & ~F.col("gender").isin("E", "K")))
    checks.extend(_date_conditions())
    row = register.agg(*[F.count_if(cond).alias(f"c{i}")
                         for i, (_, _, cond) in enumerate(checks)])
    entries = [F.struct(F.lit(f).alias("field"), F.lit(p).alias("problem"),
                        F.col(f"c{i}").cast("long").alias("n"))
               for i, (f, p, _) in enumerate(checks)]
    simple = row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")

    groups = content_groups(rows_of_repeated_uids(register))
    per_uid = groups.groupBy("uid").agg(F.sum("copies").alias("rows"),
                                        F.count(F.lit(1)).alias("versions"),
                                        F.sum(F.col("copies") - 1).alias("extra"))
    repeats = per_uid.agg(
        F.coalesce(F.sum("extra"), F.lit(0)).cast("long").alias("repeated"),
        F.coalesce(F.sum(F.when(F.col("versions") >= 2, F.col("rows")).otherwise(0)),
                   F.lit(0)).cast("long").alias("conflicting"))
    duplicates = repeats.select(F.explode(F.array(
        F.struct(F.lit("*").alias("field"), F.lit("repeated_row").alias("problem"),
                 F.col("repeated").alias("n")),
        F.struct(F.lit("uid").alias("field"), F.lit("conflicting_uid").alias("problem"),
                 F.col("conflicting").alias("n")))).alias("e")).select("e.*")

    # Only values with characters outside ASCII can fail form C; they are counted per distinct
    # value first, so the Python normaliser sees each distinct value once.
    values = register.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in STRING_COLUMNS]))
        .alias("e")).select("e.field", "e.value")
    non_ascii = (values.where(F.col("value").rlike("[^\\x00-\\x7F]"))
                 .groupBy("field", "value").agg(F.count(F.lit(1)).alias("copies")))
    not_nfc = (non_ascii.withColumn("nfc", R.nfc("value"))
               .where(F.col("nfc") != F.col("value"))
               .groupBy("field").agg(F.sum("copies").alias("n"))
               .select("field", F.lit("not_nfc").alias("problem"), "n"))

    out = simple.unionByName(duplicates).unionByName(not_nfc)
    return out.where(F.col("n") > 0).select("field", "problem", F.col("n").cast("long"))


def change_history(register: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each uid that has delivered changes: its distinct register rows
    (``file_name`` null) and each delivered record line, numbered from 1 per uid in the order
    (extracted_at, delivered_at, file_name, line_no, fields), nulls first."""
    changed = changes.select("uid").distinct()
    base = (register.join(changed, "uid", "left_semi").distinct()
            .select(*REGISTER_COLUMNS,
                    *[F.lit(None).cast(t).alias(c) for c, t in
                      zip(CHANGE_ORDER, ("timestamp", "timestamp", "string", "long"))]))
    lines = changes.select(*REGISTER_COLUMNS, *CHANGE_ORDER)
    versions = base.unionByName(lines)
    order = [F.col(c).asc_nulls_first() for c in CHANGE_ORDER] + \
        [F.col(c).asc_nulls_first() for c in REGISTER_COLUMNS if c != "uid"]
    ranked = versions.withColumn("version", F.row_number().over(
        Window.partitionBy("uid").orderBy(*order)))
    return ranked.select("uid", F.col("version").cast("long"), "extracted_at", "delivered_at",
                         "file_name", "line_no",
                         *[c for c in REGISTER_COLUMNS if c != "uid"])


def population_accounts(register: DataFrame, changes: DataFrame) -> DataFrame:
    """(month, city, opening, added, arrivals, departures, closing) for every city and month from the
    first to the last extract in ``changes``.

    A person starts in the smallest ``address_city`` of their register rows, and each change that names
    a city puts them there, in ``CHANGE_ORDER``, whatever the order of delivery.
    """
    start = register.groupBy("uid").agg(F.min("address_city").alias("city"))
    named = changes.where("address_city IS NOT NULL")
    steps = start.select("uid", "city", *[F.lit(None).cast(changes.schema[c].dataType).alias(c)
                                          for c in CHANGE_ORDER]).unionByName(
        named.select("uid", F.col("address_city").alias("city"), *CHANGE_ORDER))
    in_order = Window.partitionBy("uid").orderBy(*[F.col(c).asc_nulls_first() for c in CHANGE_ORDER])
    month = F.trunc(F.col("extracted_at").cast("date"), "month")
    moves = (steps.withColumn("before", F.lag("city").over(in_order))
             .where("before IS NULL OR before != city").withColumn("month", month))
    entry = (F.when(F.col("month").isNull(), "initial").when(F.col("before").isNull(), "added")
             .otherwise("arrivals"))
    flows = (moves.select("month", F.explode(F.array(
        F.struct("city", entry.alias("kind")),
        F.struct(F.col("before").alias("city"), F.lit("departures").alias("kind")))).alias("e"))
        .select("month", "e.*").where("city IS NOT NULL").groupBy("month", "city")
        .agg(*[F.count_if(F.col("kind") == k).alias(k)
               for k in ("initial", "added", "arrivals", "departures")]))

    months = changes.agg(F.explode(F.sequence(F.min(month), F.max(month), F.expr("INTERVAL 1 MONTH")))
                         .alias("month"))
    cities = (register.select(F.col("address_city").alias("city"))
              .union(named.select("address_city")).distinct())
    initial = flows.where("month IS NULL").select("city", "initial")
    monthly = (cities.crossJoin(months).join(initial, "city", "left")
               .join(flows.drop("initial"), ["month", "city"], "left")
               .fillna(0, ["initial", "added", "arrivals", "departures"]))
    so_far = Window.partitionBy("city").orderBy("month")
    change = F.col("added") + F.col("arrivals") - F.col("departures")
    closing = F.col("initial") + F.sum(change).over(so_far)
    return (monthly.withColumn("closing", closing).withColumn("opening", F.col("closing") - change)
            .select("month", "city", "opening", "added", "arrivals", "departures", "closing"))
