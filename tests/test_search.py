import numpy as np
import pandas as pd
import pytest

from oracle import assert_same_rows, duckdb_frame
from veriyol.plans import search as plans
from veriyol.plans import search_sql as sql
from veriyol.plans.search_sql import VECTOR_INPUTS


def test_exact_knn_matches_brute_force_sql(spark, medium_dir):
    assert_same_rows(plans.exact_knn_search(spark, medium_dir), sql.EXACT_KNN_SEARCH,
                     medium_dir, rel=1e-7)


@pytest.mark.parametrize("metric", ["jaccard", "hamming", "cosine", "euclidean"])
def test_hashed_search_only_omits(spark, medium_dir, metric):
    """Every returned item carries its exact distance, ranks follow (distance, id) among the
    returned items, and each request equal to a corpus item finds it (distance 0)."""
    got = getattr(plans, f"{metric}_lsh_search")(spark, medium_dir).toPandas()
    exact = duckdb_frame(VECTOR_INPUTS + f"SELECT query_id, id, distance, k FROM d "
                         f"WHERE metric = '{metric}'", medium_dir)
    merged = got.merge(exact, on=["query_id", "id"], suffixes=("", "_exact"))
    assert len(merged) == len(got)
    assert (abs(merged["distance"] - merged["distance_exact"]) < 1e-9).all()
    for qid, grp in got.groupby("query_id"):
        grp = grp.sort_values("rank")
        assert list(grp["rank"]) == list(range(1, len(grp) + 1))
        ordered = grp.sort_values(["distance", "id"])
        assert list(ordered["id"]) == list(grp["id"])
        assert len(grp) <= int(exact[exact.query_id == qid]["k"].iloc[0])
    zero_hits = exact[exact.distance.abs() < 1e-12][["query_id", "id"]]
    found = set(map(tuple, got[["query_id", "id"]].to_numpy()))
    best_zero = zero_hits.sort_values("id").groupby("query_id").head(1)
    for qid, iid in best_zero.to_numpy():
        assert (qid, iid) in found


def test_compare_retrievals_laws(spark, medium_dir):
    df = plans.compare_retrievals(spark, medium_dir).toPandas()
    assert (df.overlap <= df[["n_a", "n_b"]].min(axis=1)).all()
    assert (df.common_prefix <= df.overlap).all()


def test_minhash_estimate_is_close(spark, medium_dir):
    df = plans.minhash_similarity_estimate(spark, medium_dir).toPandas()
    err = (df.estimate - df.jaccard).abs()
    assert err.mean() <= 0.05 and err.max() <= 0.3


def test_append_in_batches_equals_single_build(spark, medium_dir):
    built = plans.lsh_index_build(spark, medium_dir)
    appended = plans.lsh_index_append(spark, medium_dir)
    cols = ["family", "id", "band", "bucket"]
    a = built.select(*cols).exceptAll(appended.select(*cols)).count()
    b = appended.select(*cols).exceptAll(built.select(*cols)).count()
    assert a == 0 and b == 0
    again = plans.lsh_index_append(spark, medium_dir)
    assert again.count() == appended.count()


def test_recall_is_that_of_the_search_against_brute_force(spark, medium_dir):
    df = plans.lsh_recall_evaluation(spark, medium_dir).toPandas()
    assert set(df.metric) == {"jaccard", "hamming", "cosine", "euclidean"}
    assert (df.candidates <= df.corpus_size).all()
    exact = duckdb_frame(VECTOR_INPUTS + "SELECT metric, query_id, id FROM r WHERE rank <= k", medium_dir)
    for metric, rows in df.groupby("metric"):
        found = getattr(plans, f"{metric}_lsh_search")(spark, medium_dir).toPandas()
        nearest = exact[exact.metric == metric]
        hits = nearest.merge(found, on=["query_id", "id"]).groupby("query_id").size()
        want = hits.reindex(rows.query_id, fill_value=0) / nearest.groupby("query_id").size().reindex(
            rows.query_id)
        assert np.allclose(rows.recall, want.fillna(1.0))


@pytest.mark.parametrize("metric", ["hamming", "cosine"])
def test_exact_search_does_not_depend_on_blocks(spark, small_dir, metric):
    corpus = plans.corpus_for(spark, small_dir, metric)
    queries = plans.queries_for(spark, small_dir, metric)
    whole = plans.H.exact_search(metric, corpus.coalesce(1), queries.coalesce(1)).toPandas()
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
        blocks = plans.H.exact_search(metric, corpus.repartition(3), queries.repartition(2)).toPandas()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    order = ["query_id", "rank"]
    pd.testing.assert_frame_equal(whole.sort_values(order).reset_index(drop=True),
                                  blocks.sort_values(order).reset_index(drop=True))


def test_neighborhood_projection_uses_principal_axes(spark, medium_dir):
    got = plans.neighborhood_projection(spark, medium_dir).toPandas()
    bits = duckdb_frame(VECTOR_INPUTS + "SELECT id, bits FROM bc", medium_dir)
    x = np.stack(bits.bits.to_numpy()).astype(float)
    mean = x.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov((x - mean).T))
    axes = vecs[:, np.argsort(vals)[::-1][:2]]
    queries = duckdb_frame(VECTOR_INPUTS + "SELECT query_id, bits FROM bq", medium_dir)
    q = got[got.role == "query"].merge(queries, on="query_id")
    want = (np.stack(q.bits.to_numpy()).astype(float) - mean) @ axes
    for j, col in enumerate(["x", "y"]):
        sign = np.sign(np.dot(want[:, j], q[col]))
        assert np.allclose(q[col].to_numpy(), sign * want[:, j], atol=1e-6)
    sims = got[got.role == "sim"]
    by_id = dict(zip(bits.id, map(tuple, np.stack(bits.bits.to_numpy()))))
    assert sims.id.map(lambda i: i in by_id).all()


def test_near_duplicates_are_within_threshold(spark, medium_dir):
    got = plans.near_duplicate_images(spark, medium_dir).toPandas()
    assert (got.distance <= 0.001).all()
    assert (got.image_id != got.nearest_id).all()
    assert got.image_id.is_unique
    copies = duckdb_frame(VECTOR_INPUTS + """
        SELECT a.id FROM fc a JOIN fc b ON a.vec = b.vec AND a.id <> b.id
        WHERE list_inner_product(a.vec, a.vec) > 0""", medium_dir)
    assert set(copies.id) <= set(got.image_id)


def test_custom_family_search_ranks_by_its_distance(spark, medium_dir):
    got = plans.custom_family_search(spark, medium_dir).toPandas()
    vectors = duckdb_frame(VECTOR_INPUTS + "SELECT id, vec AS item FROM fc", medium_dir)
    asked = duckdb_frame(VECTOR_INPUTS + "SELECT query_id, vec AS request FROM fq", medium_dir)
    pairs = got.merge(vectors, on="id").merge(asked, on="query_id")
    assert len(got) > 0 and len(pairs) == len(got)
    assert np.allclose(pairs.distance, [np.abs(a - b).sum() for a, b in zip(pairs.item, pairs.request)])
    for _, grp in got.groupby("query_id"):
        grp = grp.sort_values("rank")
        assert list(grp.sort_values(["distance", "id"]).id) == list(grp.id)


@pytest.mark.parametrize("job", ["compare_retrievals", "invalid_vectors"])
def test_more_jobs_match_expected_sql(spark, medium_dir, job):
    assert_same_rows(getattr(plans, job)(spark, medium_dir), getattr(sql, job.upper()),
                     medium_dir)


def test_band_shape_sweep_is_monotone(spark, small_dir):
    df = plans.lsh_band_shape_sweep(spark, small_dir).toPandas()
    for _, grp in df.groupby("metric"):
        grp = grp.sort_values("rows")
        assert list(grp.rows) == [3, 5, 8]
        assert grp.candidate_share.is_monotonic_decreasing
        assert ((grp.recall >= 0) & (grp.recall <= 1)).all()


def test_searches_reuse_a_stored_index_with_the_same_results(spark, medium_dir):
    fresh = plans.cosine_lsh_search(spark, medium_dir)
    plans.lsh_index_build(spark, medium_dir)
    assert plans.stored_index(spark, medium_dir, "cosine") is not None
    reused = plans.cosine_lsh_search(spark, medium_dir)
    assert fresh.exceptAll(reused).count() == 0 and reused.exceptAll(fresh).count() == 0


def test_search_takes_the_band_shape_per_distance(spark, small_dir):
    got = plans.lsh_search_with_shape(spark, small_dir, {"cosine": 24})
    shapes = {(r.metric, r.bands, r.band_size) for r in
              got.select("metric", "bands", "band_size").distinct().collect()}
    assert shapes == {("jaccard", 40, 3), ("hamming", 15, 8), ("cosine", 24, 5), ("euclidean", 40, 3)}
    same = got.where("metric = 'cosine'").select("query_id", "rank", "id", "distance")
    plain = plans.cosine_lsh_search(spark, small_dir)
    assert same.exceptAll(plain).count() == 0 and plain.exceptAll(same).count() == 0
    with pytest.raises(ValueError):
        plans.lsh_search_with_shape(spark, small_dir, {"jaccard": 7})
