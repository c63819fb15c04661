"""Banded locality-sensitive hashing: index building, candidate search and exact search.

An item's signature is ``n_hashes`` values from a seeded hash family; the signature is cut into
``bands`` bands of ``n_hashes / bands`` values, and an item is a candidate for a query when all
values of at least one band agree. Families:

* ``jaccard``   – min-hash (Broder 1997): the first set member met in a random order.
* ``hamming``   – bit sampling (Indyk and Motwani 1998): the bit at a random position.
* ``cosine``    – random hyperplanes (Charikar 2002): 1 when the dot product is > 0.
* ``euclidean`` – p-stable projections (Datar et al. 2004): floor((g·x + b) / w).
* ``custom``    – any NumPy signature function supplied by the caller.

Plan shape. Hash parameters are a few kilobytes, drawn on the driver from the seed and shipped
inside the signing function. Signing runs over Arrow batches with NumPy (one small matrix
product per batch). An index keeps value and signature of an item in one row. Exact search, and hashed
search under the four built-in distances, compare blocks of requests with blocks of items
(``block_search``) and merge each task's ``k`` best per request; pairs never become rows. With a
caller's own distance, requests and items are joined by band.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veriyol.functions import vectors as V
from veriyol.operators.block_search import _np_distances, nearest_items
from veriyol.operators.common import top_k_per_group
from veriyol.session import materialize

FAMILIES = ("jaccard", "hamming", "cosine", "euclidean")
DEFAULT_SEED = 20240101


@dataclass(frozen=True)
class HashFamily:
    """Seeded hash family with its band shape. ``params`` are derived from the seed."""

    name: str
    dim: int
    n_hashes: int = 120
    bands: int = 24
    seed: int = DEFAULT_SEED
    width: float = 4.0
    params: dict = field(default_factory=dict, compare=False, repr=False)

    @property
    def rows(self) -> int:
        return self.n_hashes // self.bands

    def to_json(self) -> str:
        d = asdict(self)
        d["params"] = {k: np.asarray(v).tolist() for k, v in self.params.items()}
        return json.dumps(d)

    @staticmethod
    def from_json(text: str) -> "HashFamily":
        d = json.loads(text)
        d["params"] = {k: np.asarray(v) for k, v in d["params"].items()}
        return HashFamily(**d)


def make_family(name: str, dim: int, n_hashes: int = 120, bands: int = 24,
                seed: int = DEFAULT_SEED, width: float = 4.0) -> HashFamily:
    """Draw the parameters of family ``name`` from ``seed``."""
    if n_hashes % bands:
        raise ValueError(f"{bands} bands do not divide {n_hashes} hash values")
    code = FAMILIES.index(name) if name in FAMILIES else len(FAMILIES)
    rng = np.random.default_rng([seed, code])
    if name == "jaccard":
        perms = np.stack([rng.permutation(dim) for _ in range(n_hashes)])
        params = {"perms": perms}
    elif name == "hamming":
        params = {"positions": rng.integers(0, dim, n_hashes)}
    elif name == "cosine":
        params = {"planes": rng.standard_normal((n_hashes, dim))}
    elif name == "euclidean":
        params = {"planes": rng.standard_normal((n_hashes, dim)),
                  "offsets": rng.uniform(0.0, width, n_hashes)}
    else:
        raise ValueError(f"unknown family {name!r}")
    return HashFamily(name, dim, n_hashes, bands, seed, width, params)


def _row_dots(x: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """x @ planes.T computed with the same summation for every row, so equal vectors always
    get bit-identical results wherever they are signed."""
    return np.einsum("ij,kj->ik", x, planes, optimize=False)


def signer(family: HashFamily) -> Callable[[np.ndarray], np.ndarray]:
    """NumPy function from an (n × dim) matrix to an (n × n_hashes) int64 signature matrix."""
    p = family.params
    if family.name == "jaccard":
        perms = np.asarray(p["perms"])
        # The smallest type that holds all places in an order, and a larger value for what is no member.
        place = np.min_scalar_type(family.dim)
        ranks = np.argsort(perms, axis=1).astype(place)

        def sign(x):
            absent = np.where(x.T.astype(bool), 0, np.iinfo(place).max).astype(place)
            out = np.empty((x.shape[0], perms.shape[0]), dtype=np.int64)
            for h in range(perms.shape[0]):
                first = (absent | ranks[h][:, None]).min(axis=0)
                out[:, h] = perms[h][np.minimum(first, family.dim - 1)]
            return out
        return sign
    if family.name == "hamming":
        positions = np.asarray(p["positions"])
        return lambda x: x[:, positions].astype(np.int64)
    if family.name == "cosine":
        planes = np.asarray(p["planes"])
        return lambda x: (_row_dots(x, planes) > 0).astype(np.int64)
    if family.name == "euclidean":
        planes, offsets = np.asarray(p["planes"]), np.asarray(p["offsets"])
        return lambda x: np.floor((_row_dots(x, planes) + offsets) / family.width).astype(
            np.int64)
    raise ValueError(f"family {family.name!r} has no built-in signer")


def signature_column(col: str | Column, sign: Callable[[np.ndarray], np.ndarray],
                     dtype=np.float64) -> Column:
    """Arrow-batched signature of an array column."""

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def _sig(values: pd.Series) -> pd.Series:
        if len(values) == 0:
            return pd.Series([], dtype=object)
        x = np.stack([np.asarray(v, dtype=dtype) for v in values])
        return pd.Series(list(sign(x)))

    # Marked nondeterministic so that filters on the signature never make Spark compute it twice.
    return _sig.asNondeterministic()(F.col(col) if isinstance(col, str) else col)


def band_column(sig: str | Column, bands: int, rows: int) -> Column:
    """Array of ``bands`` slices of ``rows`` values each."""
    s = F.col(sig) if isinstance(sig, str) else sig
    return F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                       lambda b: F.slice(s, b * rows + 1, F.lit(rows)))


def banded(df: DataFrame, key: str, sig_col: str, bands: int, rows: int) -> DataFrame:
    """(key, band, bucket) rows, one per band."""
    return df.select(key, F.posexplode(band_column(sig_col, bands, rows)).alias("band", "bucket"))


def indexable(family: HashFamily, df: DataFrame, value_col: str) -> DataFrame:
    """Rows the family can index: all-zero vectors have no min-hash and no direction."""
    if family.name in ("jaccard", "cosine"):
        return df.where(~V.is_zero_vector(value_col))
    return df


def _signed(family: HashFamily, df: DataFrame, keep: list[str], sign_col: str,
            sign: Callable | None) -> DataFrame:
    """The columns ``keep`` and the ``signature`` of every row that the family can hash."""
    dtype = np.int64 if family.name in ("jaccard", "hamming") else np.float64
    fn = sign or signer(family)
    return indexable(family, df, sign_col).select(
        *keep, signature_column(sign_col, fn, dtype).alias("signature"))


def sign_items(family: HashFamily, df: DataFrame, key: str, value_col: str,
               sign: Callable | None = None) -> DataFrame:
    return _signed(family, df, [key], value_col, sign)


def build_index(family: HashFamily, corpus: DataFrame, value_col: str, key: str = "id",
                sign: Callable | None = None) -> DataFrame:
    """(family, id, band, bucket) for every indexable corpus row."""
    signed = sign_items(family, corpus, key, value_col, sign)
    return banded(signed, key, "signature", family.bands, family.rows).select(
        F.lit(family.name).alias("family"), F.col(key).alias("id"), "band", "bucket")


def item_table(family: HashFamily, corpus: DataFrame, value_col: str, sign_col: str,
               sign: Callable | None = None) -> DataFrame:
    """(id, value, signature) for every indexable corpus row: the stored form of an index."""
    return _signed(family, corpus.withColumn("value", F.col(value_col)), ["id", "value"], sign_col, sign)


def index_rows(family: HashFamily, items: DataFrame) -> DataFrame:
    """(family, id, band, bucket), one row for every band of every item of an ``item_table``."""
    return banded(items, "id", "signature", family.bands, family.rows).select(
        F.lit(family.name).alias("family"), "id", "band", "bucket")


def _band_keys(rows: int, bands: int) -> Column:
    """One hash for every band of ``signature``, different for equal values in different bands."""
    return F.transform(band_column("signature", bands, rows), lambda bucket, band: F.xxhash64(band, bucket))


def rank_results(scored: DataFrame, max_k: int) -> DataFrame:
    """Keep each query's ``k`` nearest by (distance, id), numbered from 1. Rows without an id are left out."""
    ranked = top_k_per_group(scored.where("id IS NOT NULL"), ["query_id"], max(int(max_k), 1),
                             [F.asc("distance"), F.asc("id")])
    return ranked.where(F.col("rank") <= F.col("k")).withColumn("rank",
                                                                F.col("rank").cast("int"))


def max_k(queries: DataFrame) -> int:
    row = queries.agg(F.max("k").alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


DistanceFn = Callable[[Column, Column], Column]


def distance_for(family_name: str) -> tuple[str, DistanceFn]:
    """The value column and the exact distance used to rank a family's candidates."""
    if family_name == "jaccard":
        return "packed", V.jaccard_distance_packed
    if family_name == "hamming":
        return "packed", V.hamming_distance_packed
    if family_name == "cosine":
        return "vector", V.cosine_distance
    if family_name == "euclidean":
        return "vector", V.euclidean_distance
    raise ValueError(family_name)


def scored_candidates(items: DataFrame, requests: DataFrame, bands: int, rows: int,
                      distance: DistanceFn) -> DataFrame:
    """(query_id, k, id, distance, band_hits) for every item that shares a whole band with a request.

    ``items`` is an ``item_table``; ``requests`` has the same columns with ``query_id`` and ``k`` in
    place of ``id``. Only ids and one number per band meet in the join, so requests can be as many as items:
    a pair's shared bands are counted, and both values are fetched once for each pair. A bucket that holds a
    large share of the items is split like any skewed join key. The requests are stored first, so that Spark
    knows their size and broadcasts them if they are small.
    """
    cosine = distance is V.cosine_distance
    norm = V.norm("value") if cosine else F.lit(None)
    keys = _band_keys(rows, bands)
    asked = materialize(requests.select("query_id", "k", F.col("value").alias("q_value"),
                                        norm.alias("q_norm"), keys.alias("keys")))
    pairs = (items.select("id", F.explode(keys).alias("band_key"))
             .join(asked.select("query_id", F.explode("keys").alias("band_key")), "band_key")
             .groupBy("id", "query_id").agg(F.count(F.lit(1)).alias("band_hits")))
    pairs = (pairs.join(items.select("id", "value", norm.alias("norm")), "id")
             .join(asked.drop("keys"), "query_id"))
    d = (V.cosine_distance_from_norms("q_value", "value", "q_norm", "norm") if cosine
         else distance(F.col("q_value"), F.col("value")))
    return pairs.select("query_id", "k", "id", d.alias("distance"), "band_hits")


def nearest_candidates(name: str, items: DataFrame, requests: DataFrame, bands: int, rows: int) -> DataFrame:
    """``nearest_items`` among those that share a whole band with a request, by the distance of family ``name``.

    ``items`` and ``requests`` are as for ``scored_candidates``. Common band shapes make a large part of the
    corpus candidates, so these meet in blocks instead of in a join with a row for each pair and band."""
    keys = _band_keys(rows, bands).alias("keys")
    return nearest_items(name, items.select("id", "value", keys), requests.select("query_id", "k", "value", keys))


def request_table(family: HashFamily, queries: DataFrame, value_col: str, sign_col: str,
                  sign: Callable | None = None) -> DataFrame:
    """(query_id, k, value, signature) for every request that the family can hash."""
    return _signed(family, queries.withColumn("value", F.col(value_col)), ["query_id", "k", "value"],
                   sign_col, sign)


def lsh_search(family: HashFamily, corpus: DataFrame, queries: DataFrame,
               items: DataFrame | None = None, sign: Callable | None = None,
               distance: DistanceFn | None = None, value_col: str | None = None,
               sign_col: str | None = None) -> DataFrame:
    """(query_id, rank, id, distance, band_hits): each query's ``k`` nearest candidates.

    ``items`` is a stored ``item_table`` of the corpus; without it the corpus is signed here.
    ``sign_col`` is the column the family hashes (the 0/1 array for binary families) and
    ``value_col`` the one the distance reads (the packed mask for binary families).
    """
    default_value, default_distance = (distance_for(family.name) if family.name in FAMILIES
                                       else (value_col, distance))
    value_col = value_col or default_value
    distance = distance or default_distance
    sign_col = sign_col or sign_column(family.name, value_col)
    if items is None:
        items = item_table(family, corpus, value_col, sign_col, sign)
    requests = request_table(family, queries, value_col, sign_col, sign)
    if distance is default_distance and family.name in FAMILIES:
        scored = nearest_candidates(family.name, items, requests, family.bands, family.rows)
    else:
        scored = scored_candidates(items, requests, family.bands, family.rows, distance)
    return rank_results(scored, max_k(queries)).select(
        "query_id", "rank", "id", "distance", "band_hits")


def sign_column(family_name: str, value_col: str = "vector") -> str:
    """The column that a family hashes."""
    return "bits" if family_name in ("jaccard", "hamming") else value_col


# Exact search -------------------------------------------------------------------------------

def exact_search(metric: str, corpus: DataFrame, queries: DataFrame) -> DataFrame:
    """(query_id, rank, id, distance): each query's ``k`` nearest corpus items by ``metric``.

    Blocks of requests meet blocks of items, as in ``block_search``.
    """
    value_col, _ = distance_for(metric)
    if metric in ("jaccard", "cosine"):
        zero = (F.col("packed") == 0) if value_col == "packed" else V.is_zero_vector("vector")
        corpus = corpus.where(~zero)
        queries = queries.where(~zero)
    found = nearest_items(metric, corpus.select("id", F.col(value_col).alias("value")),
                          queries.select("query_id", "k", F.col(value_col).alias("value")))
    return rank_results(found, max_k(queries)).select("query_id", "rank", "id", "distance")


def save_family(spark: SparkSession, family: HashFamily, path: str) -> None:
    """Store the family's parameters, seed, band shape and width next to its index."""
    spark.createDataFrame([(family.name, family.to_json())], "family string, spec string") \
        .coalesce(1).write.json(path)


def load_family(spark: SparkSession, path: str) -> HashFamily:
    row = spark.read.json(path).first()
    return HashFamily.from_json(row["spec"])
