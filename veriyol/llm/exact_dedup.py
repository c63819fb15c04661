"""Exact duplicates, found with counting quotient filters and verified on the texts themselves.

A counting quotient filter stores a fingerprint as a quotient (its place) and a remainder (kept in
sorted runs, with a count), after Pandey et al., "A General-Purpose Counting Filter" (2017). Here
all 64 bits of a fingerprint are kept, so filters built per partition merge without loss: equal
fingerprints meet in the merged run and their counts add up. Only texts whose fingerprint has a
count above one are compared, byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veriyol.llm.text import ASCII_SPACE
from veriyol.session import materialize

# Places per filter, and the number of fingerprints a merged filter is meant to hold.
QUOTIENT_BITS = 12
FILTER_ROWS = 1 << 16


def pack_filter(fingerprints: np.ndarray, counts: np.ndarray, remainder_bits: int) -> dict:
    """Filter of sorted distinct ``fingerprints``: which quotients occur, where each quotient's run
    of remainders ends, the remainders, and their counts."""
    quotient = (fingerprints >> np.uint64(remainder_bits)) & np.uint64((1 << QUOTIENT_BITS) - 1)
    occupied = np.zeros(1 << QUOTIENT_BITS, bool)
    occupied[quotient.astype(np.int64)] = True
    run_end = np.append(quotient[1:] != quotient[:-1], True)
    remainder = fingerprints & np.uint64((1 << remainder_bits) - 1)
    return {"occupied": np.packbits(occupied).tobytes(), "run_end": np.packbits(run_end).tobytes(),
            "remainders": remainder.tobytes(), "counts": counts.astype(np.int64).tobytes()}


def unpack_filter(row: dict, remainder_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints (without the bits above the quotient) and counts of one filter."""
    remainder = np.frombuffer(row["remainders"], np.uint64)
    ends = np.flatnonzero(
        np.unpackbits(np.frombuffer(row["run_end"], np.uint8), count=len(remainder)))
    quotient = np.flatnonzero(np.unpackbits(np.frombuffer(row["occupied"], np.uint8)))
    places = np.repeat(quotient.astype(np.uint64), np.diff(ends, prepend=-1))
    return (places << np.uint64(remainder_bits)) | remainder, np.frombuffer(row["counts"], np.int64)


def merge_filters(rows: list[dict], remainder_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge filters by their sorted remainders; counts of equal fingerprints add up."""
    parts = [unpack_filter(r, remainder_bits) for r in rows]
    merged, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return merged, np.bincount(place, np.concatenate([p[1] for p in parts])).astype(np.int64)


def repeated_fingerprints(signed: DataFrame, rows: int) -> DataFrame:
    """``fingerprint`` values that occur more than once in ``signed``, which has ``rows`` rows.

    Each task builds filters over its own rows, one per block of the fingerprint space; the blocks
    are merged in parallel. Blocks grow in number with the rows, so a merged filter stays small,
    and copies only raise a count, so no group of copies makes a block large.
    """
    block_bits = max(0, (rows // FILTER_ROWS).bit_length())
    remainder_bits = 64 - block_bits - QUOTIENT_BITS
    above = np.uint64(remainder_bits + QUOTIENT_BITS)
    columns = ["occupied", "run_end", "remainders", "counts"]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b.column(0).to_numpy(zero_copy_only=False).view(np.uint64) for b in batches]
        if not held:
            return
        values, counts = np.unique(np.concatenate(held), return_counts=True)
        block = (values >> above).astype(np.int64) if block_bits else np.zeros(len(values), int)
        starts = np.flatnonzero(np.diff(block, prepend=-1))
        out = [{"block": int(block[a])} | pack_filter(values[a:b], counts[a:b], remainder_bits)
               for a, b in zip(starts, np.append(starts[1:], len(values)), strict=True)]
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema(
                [("block", pa.int64()), *[(c, pa.binary()) for c in columns]]))

    def merge(filters: pd.DataFrame) -> pd.DataFrame:
        values, counts = merge_filters(filters[columns].to_dict("records"), remainder_bits)
        if block_bits:
            values |= np.uint64(int(filters["block"].iloc[0])) << above
        return pd.DataFrame({"fingerprint": values[counts > 1].view(np.int64)})

    filters = signed.select("fingerprint").mapInArrow(
        build, "block long, occupied binary, run_end binary, remainders binary, counts binary")
    return filters.groupBy("block").applyInPandas(merge, "fingerprint long")


def exact_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group of equal texts, and the row that stays, for every row of ``documents``.

    Texts are equal when they are identical without ASCII white space; null counts as empty. Of
    equal texts, the row with the most code points stays, then the smallest ``key`` (nulls last).
    Returns ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the text without
    white space). Repeated rows are returned as often as they occur and share ``kept``.

    Texts are only moved for fingerprints that repeat: the join with the (few) repeated
    fingerprints comes first, and copies are counted inside each task before the shuffle.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    squeezed = F.translate(body, ASCII_SPACE, "")
    signed = materialize(documents.select(
        F.col(key), F.length(body).alias("points"), F.xxhash64(squeezed).alias("fingerprint"),
        F.sha2(squeezed.cast("binary"), 256).alias("text_sha256")))
    repeated = materialize(repeated_fingerprints(signed, signed.count()))

    suspects = documents.select(F.col(key), F.length(body).alias("points"),
                                squeezed.alias("squeezed")).withColumn(
        "fingerprint", F.xxhash64("squeezed")).join(repeated, "fingerprint")
    by_length = suspects.groupBy("squeezed", "points").agg(
        F.min(key).alias("id"), F.count(F.lit(1)).alias("rows"))
    groups = by_length.groupBy("squeezed").agg(
        F.max_by("id", "points").alias("keep_id"), F.sum("rows").alias("group_size")).select(
        F.sha2(F.col("squeezed").cast("binary"), 256).alias("text_sha256"), "keep_id",
        "group_size").where("group_size > 1")

    alone = F.col("group_size").isNull()
    return signed.join(groups, "text_sha256", "left").select(
        key, F.when(alone, F.col(key)).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | F.col(key).eqNullSafe(F.col("keep_id"))).alias("kept"), "text_sha256")
