"""Parsing raw register delivery lines into typed records.

A delivery line is the 17 register fields joined by tabs. One trailing carriage return is
removed, fields are cut at tabs, and:

* a header line (field 0 exactly ``uid``) is dropped;
* a record line has a field 0 of 1 to 18 ASCII digits; missing trailing fields and empty
  fields are null, fields after the 17th are ignored, everything else is kept as written;
* every other line (blank, junk, a non-numeric uid) goes to quarantine with its position.

Parsing is a projection and a filter on each line, so it runs in the scan's tasks with no
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veriyol.sources.text_files import read_numbered_lines
from veriyol.sources.tables import REGISTER_COLUMNS

HEADER_TOKEN = "uid"
# \z is the very end; $ would also match before a final line terminator.
UID_PATTERN = r"\A[0-9]{1,18}\z"


def _classified(lines: DataFrame) -> DataFrame:
    clean = F.regexp_replace("line", r"\r\z", "")
    return (lines.withColumn("_fields", F.split(clean, "\t", -1))
            .withColumn("_kind",
                        F.when(F.get("_fields", 0) == F.lit(HEADER_TOKEN), F.lit("header"))
                        .when(F.get("_fields", 0).rlike(UID_PATTERN), F.lit("record"))
                        .otherwise(F.lit("quarantine"))))


def _typed(records: DataFrame, keep: list[str]) -> DataFrame:
    fields = [F.nullif(F.get("_fields", i), F.lit("")).alias(name)
              for i, name in enumerate(REGISTER_COLUMNS) if i > 0]
    return records.select(*keep, F.get("_fields", 0).cast("long").alias("uid"), *fields)


def parse_register_lines(lines: DataFrame,
                         keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Typed record rows: the ``keep`` columns, ``uid`` and fields 1-16."""
    c = _classified(lines)
    return _typed(c.where(F.col("_kind") == "record"), list(keep))


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither headers nor records, with where they came from."""
    c = _classified(lines)
    return c.where(F.col("_kind") == "quarantine").select("file_name", "line_no", "line")


def line_kinds(lines: DataFrame) -> DataFrame:
    """Lines per kind (header, record, quarantine); the kinds partition the input."""
    return _classified(lines).groupBy("_kind").agg(F.count(F.lit(1)).alias("n")) \
        .withColumnRenamed("_kind", "kind")


def per_file_line_kinds(lines: DataFrame) -> DataFrame:
    """(file_name, extracted_at, kind, n): lines of each delivery file per kind."""
    return (_classified(lines).groupBy("file_name", "extracted_at", "_kind")
            .agg(F.count(F.lit(1)).alias("n")).withColumnRenamed("_kind", "kind"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """``lines`` with ``kind`` ('header', 'record' or 'rejected') and the ``uid`` of records."""
    c = _classified(lines)
    kind = F.when(F.col("_kind") == "quarantine", F.lit("rejected")).otherwise(F.col("_kind"))
    uid = F.when(F.col("_kind") == "record", F.get("_fields", 0).try_cast("long"))
    return c.select(*lines.columns, kind.alias("kind"), uid.alias("uid"))


def read_register_text(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(records, quarantine) from raw tab-separated dump files at ``path``.

    Each text line is classified and typed by the rules above; ``file_name`` is the path of its file and
    ``line_no`` its number there.
    """
    lines = read_numbered_lines(spark, path).withColumnRenamed("file", "file_name")
    return parse_register_lines(lines), quarantined_lines(lines)


def read_register_tsv(spark, path: str, schema: str | None = None) -> DataFrame:
    """A tab-separated register file with a header line, read as strings by default."""
    reader = spark.read.option("sep", "\t").option("header", True)
    if schema:
        reader = reader.schema(schema)
    return reader.csv(path)
