"""Near-duplicate documents by SimHash, with meet-in-the-middle ball hashing.

Two 64-bit fingerprints that differ in at most r bits share a value within r/2 bits of both. So
every distinct fingerprint emits all values within half the radius, and fingerprints that meet at
a value are compared. A value can only be met by fingerprints within half the radius of it, so the
size of such a group has a fixed bound, whatever the data.
"""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from veriyol.operators.components import connected_components
from veriyol.llm.text import text_function
from veriyol.session import materialize

HASH_SEED = 42
# Shingle hashes whose bits are added up at once, which bounds the memory of a very long text.
HASHES_AT_ONCE = 1 << 16
SPACE = re.compile("[\x20\x09-\x0d]+")
LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})


def simhash(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of the text's word shingles (repeats count), as an unsigned integer.

    A text with fewer words than ``shingle`` is one shingle; one without words gives 0.
    """
    words = [w for w in SPACE.split((text or "").translate(LOWER)) if w]
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    set_bits = np.zeros(64, np.int64)
    for start in range(0, count, HASHES_AT_ONCE):
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(" ".join(words[i:i + shingle]), HASH_SEED)
             for i in range(start, min(count, start + HASHES_AT_ONCE))), np.uint64)
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_bits * 2 > count).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle: int = 3, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the SimHash as a signed long) of every row.

    ``key`` is an integer column, or a struct, which is kept as it is.
    """

    def prepare():
        return lambda text: int(np.uint64(simhash(text, shingle)).astype(np.int64))

    sign = text_function(prepare, "long", pa.int64())
    struct = isinstance(documents.schema[key].dataType, StructType)
    doc_id = F.col(key) if struct else F.col(key).cast("long")
    return documents.select(doc_id.alias("doc_id"), sign(text).alias("fingerprint"))


def ball(radius: int) -> list[int]:
    """All 64-bit masks, as signed integers, with up to ``radius`` set bits."""
    masks = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def linked_fingerprints(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect exactly the fingerprints connected by pairs differing in at
    most ``max_bits`` bits.

    At each shared value, the smallest fingerprint within ``max_bits // 2`` of it becomes the centre
    and is linked with every fingerprint within the rest of the radius, instead of all pairs. These
    are looked up as the values around the shared one, so the variants are shuffled once. Each such
    pair is near, which the bit count verifies, and every near pair meets at some value where one of
    the two could be the centre.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2

    def around(rows: DataFrame, kept: str, value: str, radius: int, name: str) -> DataFrame:
        masks = F.array(*[F.lit(m).cast("long") for m in ball(radius)])
        return rows.select(kept, value, F.explode(masks).alias("mask")).select(
            F.col(kept), F.col(value).bitwiseXOR(F.col("mask")).alias(name))

    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = distinct.select("fingerprint").repartition(tasks, "fingerprint")
    centres = (around(spread.withColumn("own", F.col("fingerprint")), "own", "fingerprint", near, "variant")
               .groupBy("variant").agg(F.min("own").alias("a"), F.max("own").alias("z")))
    if near == far:
        centres = centres.where("a != z")
    members = around(centres, "a", "variant", far, "fingerprint")
    return (members.join(distinct, "fingerprint").select("a", F.col("fingerprint").alias("b"))
            .where("a != b")
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).distinct())


def near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = 2,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``documents``.

    Returns ``doc_id``, ``fingerprint`` (16 lower-case hex digits) and ``component_id``, the
    smallest id reachable over fingerprints that differ in at most ``max_bits`` bits. Null and
    empty texts have fingerprint zero and are linked like any other; repeated rows are returned as
    often as they occur; rows with a null id form groups but never name one, unless all are null.

    Copies share a fingerprint, and only distinct fingerprints are linked, so a group of copies of
    any size costs one fingerprint.
    """
    signed = materialize(fingerprints(documents, shingle, key, text))
    distinct = materialize(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    members = connected_components(linked_fingerprints(distinct, max_bits))
    rooted = distinct.join(members, distinct.fingerprint == members.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = rooted.join(named, "root").select("fingerprint", "component_id")
    return signed.join(component, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")
