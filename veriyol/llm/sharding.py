"""Sharding by jump consistent hashing.

A document's shard depends on its key and the number of shards alone, so no ring or assignment
table is kept, and going from n to n+1 shards moves about 1/(n+1) of the documents, all of them
into the new shard (Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm", 2014).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veriyol.session import materialize

JUMP_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard (0 to ``shards`` - 1) of each unsigned 64-bit key."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    jumping = np.arange(len(state))
    while len(jumping):
        state[jumping] = state[jumping] * JUMP_MULTIPLIER + np.uint64(1)
        draw = ((state[jumping] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        landing = ((shard[jumping] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        inside = landing < shards
        jumping = jumping[inside]
        shard[jumping] = landing[inside]
    return shard.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """Shard of ``key`` (any type; equal keys share a shard, and null is a key like any other)."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    @F.pandas_udf("int")
    def jump(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy().view(np.uint64), shards))

    return jump(F.xxhash64(key))


def shard_documents(documents: DataFrame, shards: int = 8, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Put every row of ``documents`` into a shard and number the rows of each shard from 0.

    Returns ``key``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``, ``law`` (always
    ``key``: the key and the shard count decide), ``shard``, ``slot`` (gapless within the shard)
    and ``grown_shard`` (the shard if there were one more). Null texts count as empty; repeated
    rows and null keys are placed like others, one slot each. An empty table gives an empty result.

    The slots need no task that sees a whole shard: rows are counted per scan task and shard, the
    counts are summed into offsets, and rows are numbered inside their (scan task, shard) only.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    placed = materialize(documents.select(
        F.col(key),
        (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.spark_partition_id().alias("_part"),
    ).withColumns({"shard": shard_of(F.col(key), shards),
                   "grown_shard": shard_of(F.col(key), shards + 1)}))
    earlier = (Window.partitionBy("shard").orderBy("_part")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (placed.groupBy("_part", "shard").agg(F.count(F.lit(1)).alias("_rows"))
               .select("_part", "shard", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))
                       .alias("_offset")))
    inside = Window.partitionBy("_part", "shard").orderBy(key, "text_crc32", "size")
    numbered = placed.withColumn("_place", F.row_number().over(inside) - 1)
    return numbered.join(offsets, ["_part", "shard"]).select(
        key, "size", "text_crc32", F.lit("key").alias("law"), "shard",
        (F.col("_offset") + F.col("_place")).cast("long").alias("slot"), "grown_shard")
