"""Tables as tab-separated text files with a header line, read back exactly as they were.

Line feeds, carriage returns, tabs, backslashes and NUL signs inside a value are written as a backslash and
a letter, so every line of a file is a row and large files can be read in splits. Null is an empty
field; empty text is written the same way, so it comes back as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Signs that would end a field or a line, and the letters that stand for them after a backslash.
ESCAPES = {"\t": "t", "\n": "n", "\r": "r", "\0": "0"}


def _escaped(value: Column) -> Column:
    text = F.replace(value, F.lit("\\"), F.lit("\\\\"))
    for sign, letter in ESCAPES.items():
        text = F.replace(text, F.lit(sign), F.lit("\\" + letter))
    return text


def _plain(field: Column) -> Column:
    """The value of a written field. Pairs of backslashes are set apart first, as they never overlap with
    other escapes when read from the left."""
    def signs(part: Column) -> Column:
        for sign, letter in ESCAPES.items():
            part = F.replace(part, F.lit("\\" + letter), F.lit(sign))
        return part

    text = F.array_join(F.transform(F.split(field, r"\\\\", -1), signs), "\\")
    return F.when(field.contains("\\"), text).when(field != "", field)


def write_tsv(df: DataFrame, path: str) -> None:
    """Write ``df`` to the new folder ``path``; every file opens with the column names."""
    header = "\t".join(df.columns)
    fields = [F.coalesce(_escaped(F.col(f"`{c}`").cast("string")), F.lit("")) for c in df.columns]
    # A file is a task's rows, so each task needs its header: it is written with the first row.
    first = F.monotonically_increasing_id() == F.shiftleft(F.spark_partition_id().cast("long"), 33)
    line = F.concat_ws("\t", *fields)
    df.select(F.when(first, F.concat(F.lit(header + "\n"), line)).otherwise(line).alias("line")).write.text(path)


def read_tsv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all files under ``path``, with the columns and types of ``schema``, in its order.

    A line whose first field is the name of the first column is a header wherever it stands, so files that
    were joined end to end read like separate ones. Missing fields at the end of a line are null.
    """
    columns = spark.createDataFrame([], schema).schema
    fields = F.split("value", "\t", -1)
    lines = spark.read.option("lineSep", "\n").text(path).where(F.get(fields, 0) != columns[0].name)
    return lines.select(*[_plain(F.get(fields, i)).cast(c.dataType).alias(c.name)
                          for i, c in enumerate(columns)])
