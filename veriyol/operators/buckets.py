"""A register kept in buckets by uid, so that a delivery rewrites only the buckets it changes.

Rows lie in ``rows/<write>/bucket=<n>``. A version is a small table that names, for every bucket, the
write that holds it. A merge writes the changed buckets anew and then a version that points to them;
nothing is overwritten or deleted, so readers keep the version they began with, and a merge that was
interrupted leaves no trace in the register. One merge may run at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veriyol.operators.register_ops import STRING_COLUMNS, latest_versions
from veriyol.session import path_exists, subfolders

SCHEMA = ", ".join(["uid long", *[f"`{c}` string" for c in STRING_COLUMNS], "extracted_at timestamp",
                    "delivered_at timestamp", "file_name string", "line_no long"])


def _with_bucket(rows: DataFrame, buckets: int) -> DataFrame:
    return rows.withColumn("bucket", F.pmod(F.xxhash64("uid"), F.lit(buckets)).cast("int"))


def _versions(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(v) for v in subfolders(spark, f"{path}/versions"))


def _current(spark: SparkSession, path: str) -> dict[int, str | None]:
    """The write that holds each bucket in the newest complete version; None for empty buckets."""
    version = next(v for v in reversed(_versions(spark, path))
                   if path_exists(spark, f"{path}/versions/{v}/_SUCCESS"))
    return {r["bucket"]: r["held_by"] for r in spark.read.parquet(f"{path}/versions/{version}").collect()}


def _commit(rows: DataFrame, path: str, held: dict[int, str | None]) -> int:
    """Write ``rows`` by bucket, then a version in which they replace their buckets in ``held``."""
    spark, write = rows.sparkSession, uuid.uuid4().hex
    rows.repartition("bucket").write.partitionBy("bucket").parquet(f"{path}/rows/{write}")
    written = [int(name.partition("=")[2]) for name in subfolders(spark, f"{path}/rows/{write}")
               if name.startswith("bucket=")]
    version = max(_versions(spark, path), default=0) + 1
    spark.createDataFrame(list((held | dict.fromkeys(written, write)).items()), "bucket int, held_by string").coalesce(
        1).write.parquet(f"{path}/versions/{version}")
    return len(written)


def _read(spark: SparkSession, path: str, held: dict[int, str | None]) -> DataFrame:
    """The rows of the buckets in ``held``."""
    folders = [f"{path}/rows/{write}/bucket={bucket}" for bucket, write in held.items() if write]
    return spark.read.schema(SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], SCHEMA)


def store_buckets(register: DataFrame, path: str, buckets: int = 64) -> None:
    """Store ``register`` at ``path``, a new folder, with one row per uid.

    A merge rewrites whole buckets, each in one task: choose ``buckets`` so that one is a few hundred
    megabytes.
    """
    _commit(_with_bucket(latest_versions(register), buckets), path, dict.fromkeys(range(buckets)))


def merge_into_buckets(changes: DataFrame, path: str) -> int:
    """Apply delivered ``changes`` to the register at ``path``; returns how many buckets were written.

    Each uid keeps its latest extract, so deliveries may come late, twice or in any order. Only buckets
    with a delivered uid are read.
    """
    spark = changes.sparkSession
    held = _current(spark, path)
    delivered = _with_bucket(changes, len(held))
    touched = [r["bucket"] for r in delivered.select("bucket").distinct().collect()]
    if not touched:
        return 0
    merged = latest_versions(_read(spark, path, {b: held[b] for b in touched}), changes)
    return _commit(_with_bucket(merged, len(held)), path, held)


def read_buckets(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of the register at ``path``, with the origin of every delivered row."""
    return _read(spark, path, _current(spark, path))
