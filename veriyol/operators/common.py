"""Building blocks shared by the jobs: ranking, top-k and running totals.

Design rules the helpers enforce:

* Global top-k uses ``orderBy(...).limit(k)``, which Catalyst runs as a per-partition top-k
  followed by a merge of at most ``k`` rows per partition (``TakeOrderedAndProject``); the rank
  column is added afterwards, to those ``k`` rows only.
* Top-k per group uses ``row_number`` over a partitioned window with a ``<= k`` filter, which
  Catalyst turns into a ``WindowGroupLimit`` that trims each group before the final window.
* A full ranking of a large table never goes through a window without a partition (which
  would put every row in one task): ``global_rank`` sorts with a range shuffle, checkpoints the
  sorted table, and numbers rows with per-partition offsets.
* Joins carry no broadcast hints unless a side has a fixed bound: Spark broadcasts a side when its
  measured size is small, and adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veriyol.session import checkpoint_dir


def order_columns(spec: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in spec]


def top_k(df: DataFrame, k: int, order: Sequence[str | Column], rank_col: str = "rank",
          rank_first: bool = True) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` (which must break every tie), numbered from 1."""
    ordered = order_columns(order)
    head = df.orderBy(*ordered).limit(k)
    ranked = head.withColumn(rank_col, F.row_number().over(Window.orderBy(*ordered)))
    if rank_first:
        ranked = ranked.select(rank_col, *[c for c in head.columns])
    return ranked


def top_k_per_group(df: DataFrame, group: Sequence[str], k: int,
                    order: Sequence[str | Column], rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k inside each group of ``group`` by ``order`` (ties must be broken)."""
    w = Window.partitionBy(*group).orderBy(*order_columns(order))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def global_rank(df: DataFrame, order: Sequence[str | Column], rank_col: str = "rank",
                group: Sequence[str] = ()) -> DataFrame:
    """Number rows 1, 2, ... in ``order`` across the whole table, or inside each ``group``.

    ``order`` must break every tie. The table is range-partitioned and sorted by a distributed
    sort, checkpointed so that every later read sees the same partitions, and each row's rank is
    its partition's offset (from a table of one row per partition) plus its place inside the
    partition. With ``group``, the groups lead the sort and each rank is reduced by the number
    of rows of earlier groups.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    lead = [F.col(g).asc_nulls_last() for g in group]
    ordered = df.orderBy(*lead, *order_columns(order)).checkpoint(eager=True)
    numbered = (ordered
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_pos", F.monotonically_increasing_id()
                            - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).cast("long")).drop("_n")
    ranked = (numbered.join(F.broadcast(offsets), "_part")
              .withColumn(rank_col, F.col("_offset") + F.col("_pos") + 1))
    if group:
        keys = [f"_g{i}" for i in range(len(group))]
        starts = ranked.groupBy(*[F.col(g).alias(k) for g, k in zip(group, keys)]).agg(
            F.min(rank_col).alias("_start"))
        cond = [F.col(g).eqNullSafe(F.col(k)) for g, k in zip(group, keys)]
        ranked = (ranked.join(starts, cond)
                  .withColumn(rank_col, F.col(rank_col) - F.col("_start") + 1)
                  .drop("_start", *keys))
    return ranked.drop("_part", "_pos", "_offset")


def running_total(df: DataFrame, group: Sequence[str], order: Sequence[str | Column],
                  value: str, out: str) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over the rows before each row in ``order`` inside
    its ``group`` (0 for the first row).

    A window partitioned by ``group`` would put a group that holds a large share of the rows
    into one task. Instead the rows are range-partitioned and sorted by (group, order) and
    checkpointed, so a large group spans many partitions; each row's total is the sum of its
    group's rows in earlier partitions (from a small table of per-partition subtotals) plus
    the running sum inside its own partition.
    """
    checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*[F.col(g).asc_nulls_last() for g in group],
                         *order_columns(order)).checkpoint(eager=True)
    parts = ordered.withColumn("_part", F.spark_partition_id())
    subtotals = parts.groupBy("_part", *group).agg(F.sum(value).alias("_sub"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = subtotals.select("_part", *group, F.coalesce(F.sum("_sub").over(before), F.lit(0))
                               .alias("_offset"))
    inside = Window.partitionBy("_part", *group).orderBy(*order_columns(order)).rowsBetween(
        Window.unboundedPreceding, -1)
    local = parts.withColumn("_local", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    keys = ["_part", *group]
    renamed = offsets.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "_offset")
    cond = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    joined = local.join(renamed, cond)
    return (joined.withColumn(out, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_part", "_local", "_offset", *[f"_k{i}" for i in range(len(keys))]))
