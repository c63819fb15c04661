"""Similarity search jobs over the binary corpus, the image features and the search requests.

All hashed searches use 120 seeded hash values in 24 bands of 5. Indexes written by
``lsh_index_build`` and ``lsh_index_append`` live in a stable folder per input table set, with
the family's parameters stored beside each index, so later runs and the streaming search reuse
exactly the same hash draw.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veriyol.operators import lsh as H
from veriyol.operators import pivots
from veriyol.operators.lsh_store import (append_in_batches, build_and_store, index_path,
                                         load_family_or_none, read_index)
from veriyol.operators.multi_probe import probing_search
from veriyol.operators.near_duplicates import near_duplicates
from veriyol.operators.pivots import radius_search
from veriyol.operators.projection import fit_axes, project
from veriyol.operators.search_eval import (compare_rankings, fetch_neighbor_vectors,
                                           label_neighborhood)
from veriyol.session import (completed_attempt, input_signature, job_folder, materialize,
                             run_folder)
from veriyol.sources import vectors as SV
from veriyol.sources.tables import table_path

BIT_FAMILIES = ("jaccard", "hamming")
FEATURE_FAMILIES = ("cosine", "euclidean")


def family(name: str) -> H.HashFamily:
    dim = SV.BIT_DIM if name in BIT_FAMILIES else SV.FEATURE_DIM
    return H.make_family(name, dim, n_hashes=120, bands=24, seed=H.DEFAULT_SEED, width=4.0)


def corpus_for(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return (SV.bit_corpus(spark, data_dir) if name in BIT_FAMILIES
            else SV.feature_corpus(spark, data_dir))


def queries_for(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return (SV.bit_queries(spark, data_dir) if name in BIT_FAMILIES
            else SV.feature_queries(spark, data_dir))


def sign_column_for(name: str) -> str:
    return "bits" if name in BIT_FAMILIES else "vector"


def stored_index(spark: SparkSession, data_dir: str, name: str):
    """(family, items) stored by ``lsh_index_build`` for the current content of the corpora,
    or None when no completed build exists."""
    done = completed_attempt(spark, _index_root(spark, data_dir))
    if done is None:
        return None
    fam = load_family_or_none(spark, done, name)
    return None if fam is None else (fam, spark.read.parquet(index_path(done, name)))


def _search(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A hashed search; a stored index of the same corpora is reused with its stored hash
    parameters, otherwise the index is built on the fly from the seeded family."""
    stored = stored_index(spark, data_dir, name)
    fam, items = stored if stored else (family(name), None)
    return H.lsh_search(fam, corpus_for(spark, data_dir, name),
                        queries_for(spark, data_dir, name), items=items).select(
        "query_id", "rank", "id", "distance")


def jaccard_lsh_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """k nearest binary vectors by Jaccard distance among min-hash candidates."""
    return _search(spark, data_dir, "jaccard")


def hamming_lsh_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """k nearest binary vectors by Hamming distance among bit-sampling candidates."""
    return _search(spark, data_dir, "hamming")


def cosine_lsh_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """k nearest image vectors by cosine distance among random-hyperplane candidates."""
    return _search(spark, data_dir, "cosine")


def euclidean_lsh_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """k nearest image vectors by Euclidean distance among p-stable projection candidates."""
    return _search(spark, data_dir, "euclidean")


def exact_knn_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact k nearest neighbours of every request under all four distances."""
    parts = []
    for name in ("jaccard", "hamming", "cosine", "euclidean"):
        res = H.exact_search(name, corpus_for(spark, data_dir, name),
                             queries_for(spark, data_dir, name))
        parts.append(res.select(F.lit(name).alias("metric"), "query_id", "rank", "id",
                                "distance"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lsh_recall_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distance and request: share of the exact top-k the hashed search returns, the
    number of candidates it scored, and the size of the valid corpus."""
    parts = []
    for name in ("jaccard", "hamming", "cosine", "euclidean"):
        fam = family(name)
        corpus = corpus_for(spark, data_dir, name)
        queries = queries_for(spark, data_dir, name)
        indexed = H.indexable(fam, corpus, sign_column_for(name))
        value_col, _ = H.distance_for(name)
        scored = materialize(H.nearest_candidates(
            name, H.item_table(fam, corpus, value_col, sign_column_for(name)),
            H.request_table(fam, queries, value_col, sign_column_for(name)), fam.bands, fam.rows))
        found = H.rank_results(scored, H.max_k(queries)).select("query_id", "id")
        exact = H.exact_search(name, corpus, queries).select("query_id", "id")
        answered = H.indexable(fam, queries, sign_column_for(name)).select("query_id")
        n_cands = scored.groupBy("query_id").agg(F.sum("scored").alias("candidates"))
        n_exact = exact.groupBy("query_id").agg(F.count(F.lit(1)).alias("n_exact"))
        hits = (found.join(exact, ["query_id", "id"])
                .groupBy("query_id").agg(F.count(F.lit(1)).alias("hits")))
        corpus_size = indexed.count()
        per_query = (answered.join(n_cands, "query_id", "left")
                     .join(n_exact, "query_id", "left").join(hits, "query_id", "left")
                     .withColumn("corpus_size", F.lit(corpus_size)))
        parts.append(per_query.select(
            F.lit(name).alias("metric"), "query_id",
            F.when(F.coalesce("n_exact", F.lit(0)) == 0, F.lit(1.0))
            .otherwise(F.coalesce("hits", F.lit(0)) / F.col("n_exact")).alias("recall"),
            F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
            F.col("corpus_size").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compare_retrievals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of the exact Jaccard and Hamming rankings of every binary request."""
    corpus = SV.bit_corpus(spark, data_dir)
    queries = SV.bit_queries(spark, data_dir)
    a = H.exact_search("jaccard", corpus, queries)
    b = H.exact_search("hamming", corpus, queries)
    return compare_rankings(queries.select("query_id"), a, b)


def minhash_similarity_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Jaccard similarity of each binary request to its exact nearest items, next to the
    share of 120 min-hash values on which both agree."""
    fam = family("jaccard")
    corpus = SV.bit_corpus(spark, data_dir)
    queries = SV.bit_queries(spark, data_dir)
    pairs = H.exact_search("jaccard", corpus, queries).select("query_id", "id")
    qsig = (H.sign_items(fam, queries, "query_id", "bits").withColumnRenamed("signature", "qs")
            .join(queries.select("query_id", F.col("packed").alias("qp")), "query_id"))
    needed = corpus.join(pairs.select("id").distinct(), "id", "left_semi")
    isig = (H.sign_items(fam, needed, "id", "bits").withColumnRenamed("signature", "is_")
            .join(needed.select("id", F.col("packed").alias("ip")), "id"))
    joined = pairs.join(qsig, "query_id").join(isig, "id")
    agree = F.size(F.filter(F.zip_with("qs", "is_", lambda x, y: x == y), lambda t: t))
    inter = F.bit_count(F.col("qp").bitwiseAND(F.col("ip"))).cast("double")
    union = F.bit_count(F.col("qp").bitwiseOR(F.col("ip"))).cast("double")
    return joined.select("query_id", "id", (inter / union).alias("jaccard"),
                         (agree / F.lit(fam.n_hashes)).alias("estimate"))


def _index_root(spark: SparkSession, data_dir: str) -> str:
    sig = input_signature(spark, [table_path(data_dir, t)
                                  for t in ("bit_vectors", "image_features")])
    return f"{job_folder(spark, 'lsh_index')}/{sig}"


def lsh_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the four indexes with their parameters; return the index rows."""
    names = ("jaccard", "hamming", "cosine", "euclidean")
    root = build_and_store(spark, _index_root(spark, data_dir),
                           {n: (family(n), corpus_for(spark, data_dir, n), sign_column_for(n))
                            for n in names},
                           SV.invalid_vectors(spark, data_dir))
    return read_index(spark, root, names)


def lsh_index_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add corpus rows in arrival order, batch by batch, to stored indexes."""
    root = f"{job_folder(spark, 'lsh_index_append')}/" + \
        hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return append_in_batches(spark, root,
                             {n: (family(n), corpus_for(spark, data_dir, n), sign_column_for(n))
                              for n in ("jaccard", "hamming", "cosine", "euclidean")},
                             n_batches=3)



# Buckets looked up in every band. Measured with 120 values in 24 bands: a mean recall of at least 0.91
# (jaccard) and 0.94 (euclidean), comparing a request with under half of the corpus.
PROBES = {"jaccard": 24, "euclidean": 90}


def high_recall_search(spark: SparkSession, data_dir: str, probes: dict[str, int] | None = None) -> DataFrame:
    """k nearest items by Jaccard and by Euclidean distance, also from buckets next to the request's own, and
    with how many items each request was compared. ``probes`` buckets of every band are looked up."""
    parts = []
    for name, count in (probes or PROBES).items():
        if stored_index(spark, data_dir, name) is None:
            lsh_index_build(spark, data_dir)
        fam, items = stored_index(spark, data_dir, name)
        found = probing_search(fam, items, queries_for(spark, data_dir, name), count)
        parts.append(found.select(F.lit(name).alias("metric"), "*"))
    return reduce(DataFrame.unionByName, parts)


# Radius of each distance within which a corpus item counts as found.
RADII = {"jaccard": 0.21, "hamming": 4.0, "cosine": 0.02, "euclidean": 2.0}


def similarity_radius_search(spark: SparkSession, data_dir: str, radii: dict[str, float] | None = None) -> DataFrame:
    """Every corpus item within the radius of each request, under each distance of ``radii``."""
    return reduce(DataFrame.unionByName, [
        radius_search(name, corpus_for(spark, data_dir, name), queries_for(spark, data_dir, name), radius)
        .select(F.lit(name).alias("metric"), "*") for name, radius in (radii or RADII).items()])


def near_duplicate_groups(spark: SparkSession, data_dir: str, threshold: float = 0.001) -> DataFrame:
    """Images connected by cosine distances of at most ``threshold``, with their group and its size."""
    return pivots.near_duplicate_groups(SV.feature_corpus(spark, data_dir), threshold).withColumnRenamed(
        "id", "image_id")


# User-supplied families -------------------------------------------------------------------

def manhattan_family(dim: int, n_hashes: int = 120, bands: int = 24,
                     seed: int = H.DEFAULT_SEED, width: float = 8.0) -> H.HashFamily:
    """A family supplied from outside the built-in four: 1-stable (Cauchy) projections,
    floor((c·x + b) / w), whose collision probability falls with Manhattan distance."""
    rng = np.random.default_rng([seed, 101])
    params = {"planes": rng.standard_cauchy((n_hashes, dim)),
              "offsets": rng.uniform(0.0, width, n_hashes)}
    return H.HashFamily("manhattan", dim, n_hashes, bands, seed, width, params)


def manhattan_signer(fam: H.HashFamily):
    planes, offsets = fam.params["planes"], fam.params["offsets"]

    def sign(x: np.ndarray) -> np.ndarray:
        dots = np.einsum("ij,kj->ik", x, planes, optimize=False)
        return np.floor((dots + offsets) / fam.width).astype(np.int64)
    return sign


def manhattan_distance(a, b):
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.abs(x - y)), F.lit(0.0),
                       lambda acc, v: acc + v)


def custom_family_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Banded search with a caller-supplied signature function and distance: here Cauchy
    projections and Manhattan distance over the image features."""
    fam = manhattan_family(SV.FEATURE_DIM)
    res = H.lsh_search(fam, SV.feature_corpus(spark, data_dir),
                       SV.feature_queries(spark, data_dir), sign=manhattan_signer(fam),
                       distance=manhattan_distance, value_col="vector", sign_col="vector")
    return res.select("query_id", "rank", "id", "distance", "band_hits")


def near_duplicate_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each image's nearest other image when it is within cosine distance 0.001.

    Eight bands of 15 hash values have small buckets, and miss a pair at that distance once in 500,000."""
    wide = H.make_family("cosine", SV.FEATURE_DIM, n_hashes=120, bands=8)
    return near_duplicates(SV.feature_corpus(spark, data_dir), wide, 0.001)


def neighborhood_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary requests and their Jaccard neighbours on the corpus's two principal axes."""
    corpus = SV.bit_corpus(spark, data_dir)
    as_double = corpus.select("id", F.col("bits").cast("array<double>").alias("v"))
    axes = fit_axes(as_double, "v", SV.BIT_DIM)
    axes.to_frame(spark).write.parquet(run_folder(spark, "neighborhood_projection"))
    queries = SV.bit_queries(spark, data_dir).withColumn("v", F.col("bits").cast("array<double>"))
    found = H.lsh_search(family("jaccard"), corpus, queries)
    neighbors = fetch_neighbor_vectors(found, as_double, "v")
    labelled = label_neighborhood(neighbors, queries, "v")
    return project(labelled, axes, "vector").select("query_id", "role", "id", "x", "y")


def invalid_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus rows that can never be indexed (null, wrong length, bad values), with the reason."""
    return SV.invalid_vectors(spark, data_dir)


BAND_SHAPES = ((40, 3), (24, 5), (15, 8))
# Number of bands per distance: more where 24 bands miss neighbours, fewer where they score most of
# the corpus.
CHOSEN_BANDS = {"jaccard": 40, "hamming": 15, "cosine": 15, "euclidean": 40}


def lsh_search_with_shape(spark: SparkSession, data_dir: str,
                          bands: dict[str, int] | None = None) -> DataFrame:
    """Hashed search under each distance, with 120 hash values cut into ``bands[distance]`` bands.

    Distances that ``bands`` leaves out use ``CHOSEN_BANDS``. A number of bands that does not divide
    the hash values evenly is refused with a ``ValueError``.
    """
    parts = []
    for name, count in (CHOSEN_BANDS | (bands or {})).items():
        dim = SV.BIT_DIM if name in BIT_FAMILIES else SV.FEATURE_DIM
        fam = H.make_family(name, dim, bands=count)
        found = H.lsh_search(fam, corpus_for(spark, data_dir, name),
                             queries_for(spark, data_dir, name))
        parts.append(found.select(F.lit(name).alias("metric"), "query_id", "rank", "id", "distance",
                                  F.lit(fam.bands).alias("bands"), F.lit(fam.rows).alias("band_size")))
    return reduce(DataFrame.unionByName, parts)


def lsh_band_shape_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean recall of the exact top-k and mean share of the corpus scored, per distance and
    band shape, for the same 120 hash values cut into 40x3, 24x5 and 15x8 bands.

    Signatures are computed once per family and stored; each shape only re-cuts them."""
    rows_out = []
    for name in ("jaccard", "hamming", "cosine", "euclidean"):
        fam = family(name)
        corpus = corpus_for(spark, data_dir, name)
        queries = H.indexable(fam, queries_for(spark, data_dir, name), sign_column_for(name))
        value_col, _ = H.distance_for(name)
        items = materialize(H.item_table(fam, corpus, value_col, sign_column_for(name)))
        requests = materialize(H.request_table(fam, queries, value_col, sign_column_for(name)))
        exact = materialize(H.exact_search(name, corpus, queries).select("query_id", "id"))
        n_exact = exact.groupBy("query_id").agg(F.count(F.lit(1)).alias("n_exact"))
        corpus_size, top = items.count(), H.max_k(requests)
        for bands, rows in BAND_SHAPES:
            scored = materialize(H.nearest_candidates(name, items, requests, bands, rows))
            found = H.rank_results(scored, top).select("query_id", "id")
            hits = (found.join(exact, ["query_id", "id"]).groupBy("query_id")
                    .agg(F.count(F.lit(1)).alias("hits")))
            n_cands = scored.groupBy("query_id").agg(F.sum("scored").alias("candidates"))
            per_query = (queries.select("query_id").join(n_exact, "query_id", "left")
                         .join(hits, "query_id", "left").join(n_cands, "query_id", "left"))
            summary = per_query.agg(
                F.count(F.lit(1)).alias("queries"),
                F.avg(F.when(F.coalesce("n_exact", F.lit(0)) == 0, F.lit(1.0))
                      .otherwise(F.coalesce("hits", F.lit(0)) / F.col("n_exact")))
                .alias("recall"),
                F.avg(F.coalesce("candidates", F.lit(0)) / F.lit(max(corpus_size, 1)))
                .alias("candidate_share"))
            rows_out.append(summary.select(
                F.lit(name).alias("metric"), F.lit(bands).alias("bands"),
                F.lit(rows).alias("rows"), F.col("queries").cast("long"), "recall",
                "candidate_share"))
    out = rows_out[0]
    for r in rows_out[1:]:
        out = out.unionByName(r)
    return out
