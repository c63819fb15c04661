"""Categories of table columns, numbered once, and indicator features made from them.

The numbering is a table like any other: it is stored, read back, and applied to rows that arrive later
without being fitted again, so a model always sees the same positions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veriyol.operators.common import global_rank


def number_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column``, ``value``, ``number`` (from 0, most frequent first, ties by text) and ``position`` of every
    distinct value of ``columns``.

    Positions count through the columns in the order given. The last value of a column has none: it is
    what is left when no indicator of the column is set. Null is not a value.
    """
    counts = reduce(DataFrame.unionByName, [
        df.where(F.col(c).isNotNull()).groupBy(F.col(c).cast("string").alias("value")).count()
        .select(F.lit(i).alias("place"), F.lit(c).alias("column"), "value", "count")
        for i, c in enumerate(columns)])
    numbered = global_rank(counts, [F.desc("count"), "value"], "number", ["place"]).withColumn(
        "number", F.col("number") - 1)
    # One row per column, so these sizes are few.
    sizes = dict(numbered.groupBy("place").agg(F.max("number")).collect())
    before, start = F.lit(0), 0
    last = F.lit(False)
    for place in range(len(columns)):
        before = F.when(F.col("place") == place, F.lit(start)).otherwise(before)
        last = last | ((F.col("place") == place) & (F.col("number") == sizes.get(place, -1)))
        start += sizes.get(place, 0)
    return numbered.select("column", "value", "number", F.when(~last, before + F.col("number")).cast("int")
                           .alias("position"))


def encode_categories(df: DataFrame, numbering: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with ``size`` (the number of positions), ``positions`` (those that the row's values set, ascending)
    and ``unseen`` (the columns whose value is not in the numbering).

    A column's last value, null and unseen values set no position. Each column is looked up on its own, so
    a row never leaves its line of work to be put together again.
    """
    size = numbering.agg(F.count("position")).first()[0]
    for i, column in enumerate(columns):
        known = numbering.where(F.col("column") == column).select(
            F.col("value").alias(f"_v{i}"), F.col("position").alias(f"_p{i}"))
        df = df.join(known, F.col(column).cast("string") == F.col(f"_v{i}"), "left")
    unseen = [F.when(F.col(c).isNotNull() & F.col(f"_v{i}").isNull(), F.lit(c)) for i, c in enumerate(columns)]
    return df.withColumns({
        "size": F.lit(size).cast("int"),
        "positions": F.array_compact(F.array(*[F.col(f"_p{i}") for i in range(len(columns))])),
        "unseen": F.array_compact(F.array(*unseen))}).drop(
        *[f"_{kind}{i}" for i in range(len(columns)) for kind in "vp"])
