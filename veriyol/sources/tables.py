"""Readers for the stored Parquet tables.

Every job reads through ``read_table`` so that a column list reaches the Parquet scan as its
read schema: Catalyst prunes the remaining columns, and filters written after the read are
pushed into the scan by the optimizer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Field order of one register record (positions 0-16 of a delivery line).
REGISTER_COLUMNS = (
    "uid", "national_id", "first", "last", "mother_first", "father_first", "gender",
    "birth_city", "date_of_birth", "registration_city", "registration_district",
    "address_city", "address_district", "address_neighborhood", "street_address",
    "door_number", "misc",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read table ``name`` stored under ``data_dir``, optionally keeping only ``columns``."""
    df = spark.read.parquet(table_path(data_dir, name))
    if columns:
        df = df.select(*columns)
    return df


def read_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register as dumped, every row, in its field order."""
    return read_table(spark, data_dir, "citizens", REGISTER_COLUMNS)

