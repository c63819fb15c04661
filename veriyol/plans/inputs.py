"""Inputs shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veriyol.session import input_signature, job_folder, write_once
from veriyol.sources import read_register, table_path


def register_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register with exact repeated rows kept once.

    Every statistic counts copies once, so the register is de-duplicated a single time and stored
    for all jobs over the same files. Each job then reads just the columns that it needs, and no
    longer shuffles whole rows.
    """
    key = input_signature(spark, [table_path(data_dir, "citizens")])
    stored = write_once(
        spark, f"{job_folder(spark, 'distinct_register')}/{key}",
        lambda target: read_register(spark, data_dir).distinct().write.parquet(target))
    return spark.read.parquet(stored)
