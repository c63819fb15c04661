"""Operators over recursive file listings (``host``, ``path``, ``is_dir``, ``size_bytes``,
``modified_at``, ``listed_at``, ...), one row per entry, paths absolute and '/'-separated.

Listings can deliver an entry twice; rows equal in (host, listed_at, path) are copies, so
``distinct_entries`` drops copies on those three columns only, which shuffles narrow keys
instead of whole rows. Sizes are summed with partial aggregation, so a host or directory that
holds a large share of all entries is pre-summed inside every map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veriyol.operators.common import top_k_per_group


def distinct_entries(listing: DataFrame) -> DataFrame:
    return listing.dropDuplicates(["host", "listed_at", "path"])


def components(path: str | Column = "path") -> Column:
    """Non-empty components of an absolute path."""
    p = F.col(path) if isinstance(path, str) else path
    return F.filter(F.split(p, "/", -1), lambda x: x != F.lit(""))


def file_name(path: str | Column = "path") -> Column:
    """The part of the path after its last '/'."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, "([^/]*)$", 1)


def parent_dir(path: str | Column = "path") -> Column:
    """The path without its last component ('/' for entries directly under the root)."""
    p = F.col(path) if isinstance(path, str) else path
    parent = F.regexp_extract(p, "^(.*)/[^/]*$", 1)
    return F.when(parent == F.lit(""), F.lit("/")).otherwise(parent)


def filter_names(listing: DataFrame, pattern: str = ".txt") -> DataFrame:
    """Non-directory entries whose name matches the regular expression ``pattern`` anywhere."""
    entries = distinct_entries(listing).where(~F.col("is_dir"))
    named = entries.select("host", "path", file_name().alias("name"))
    return named.where(F.col("name").rlike(pattern)).dropDuplicates(["host", "path"])


def recent_entries(listing: DataFrame, days: int = 10) -> DataFrame:
    """Entries modified later than ``days`` × 24 hours before their listing was taken."""
    cutoff = F.col("listed_at") - F.make_dt_interval(F.lit(days))
    return (distinct_entries(listing).where(F.col("modified_at") > cutoff)
            .select("host", "path", "is_dir", "modified_at"))


def size_by_prefix(listing: DataFrame, depth: int = 1) -> DataFrame:
    """Recursive size of '/' and of every directory of 1 to ``depth`` components.

    An entry adds its size to '/', to the directories above it, listed themselves or not, and to its own
    path if it is a directory. A file is never a prefix."""
    parts = components()
    deepest = F.least(F.lit(depth), F.size(parts) - (~F.col("is_dir")).cast("int"))
    above = F.when(deepest >= 1, F.transform(
        F.sequence(F.lit(1), F.greatest(deepest, F.lit(1))),
        lambda n: F.concat(F.lit("/"), F.array_join(F.slice(parts, F.lit(1), n), "/"))))
    targets = F.concat(F.array(F.lit("/")), F.coalesce(above, F.array().cast("array<string>")))
    exploded = distinct_entries(listing).select(
        "host", "size_bytes", F.explode(targets).alias("prefix"))
    return exploded.groupBy("host", "prefix").agg(F.sum("size_bytes").cast("long").alias("size"))


def suffix_size_total(listing: DataFrame, directory: str = "/etc",
                      suffix: str = ".conf") -> DataFrame:
    """Per host: files directly inside ``directory`` whose name ends with ``suffix``
    (case-sensitive), their number and total size; hosts without any get 0 and 0."""
    entries = distinct_entries(listing)
    hit = (~F.col("is_dir")) & (parent_dir() == F.lit(directory)) & \
        file_name().endswith(F.lit(suffix))
    return entries.groupBy("host").agg(
        F.count_if(hit).alias("n_files"),
        F.coalesce(F.sum(F.when(hit, F.col("size_bytes"))), F.lit(0)).cast("long")
        .alias("total_bytes"))


def largest_entries(listing: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest top-level entries of each host by recursive size, ties by name."""
    top = F.get(components(), 0)
    sizes = (distinct_entries(listing).select("host", top.alias("entry"), "size_bytes")
             .where(F.col("entry").isNotNull())
             .groupBy("host", "entry").agg(F.sum("size_bytes").cast("long").alias("size")))
    ranked = top_k_per_group(sizes, ["host"], k, [F.desc("size"), F.asc("entry")])
    return ranked.select("host", F.col("rank").cast("int"), "entry", "size")
