"""Search by blocks against all pairs, on made-up vectors."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from veriyol.operators import block_search as B
from veriyol.operators import lsh as H
from veriyol.session import materialize


@pytest.mark.parametrize("metric", ["jaccard", "hamming", "cosine", "euclidean"])
def test_only_items_out_of_reach_are_ruled_out(metric):
    rng = np.random.default_rng(4)
    x = rng.integers(1, 2 ** 20, 300) if metric in ("jaccard", "hamming") else rng.normal(size=(300, 16))
    x[200:] = x[:100]
    distance = np.stack([B._np_distances(metric, x, v) for v in x[:50]])
    for reach in np.quantile(distance, [0.01, 0.2, 0.7], axis=1):
        kept = B.within(metric, *B.coordinates(metric, x), *B.coordinates(metric, x[:50]), reach)
        assert kept[distance <= reach[:, None]].all()
        assert kept.mean() < (distance <= reach[:, None]).mean() + 0.02
    assert B.within(metric, *B.coordinates(metric, x), *B.coordinates(metric, x[:50]), np.inf).all()


@pytest.mark.parametrize(("name", "many"), [("jaccard", 1), ("hamming", 99), ("cosine", 1), ("euclidean", 99)])
def test_candidates_share_a_band_and_never_become_rows(spark, monkeypatch, name, many):
    """3,000 made-up items, a third of them copies: few rows leave a task however many are candidates."""
    monkeypatch.setattr(B, "MANY_REQUESTS", many)
    rng = np.random.default_rng(5)
    bits = name in ("jaccard", "hamming")
    x = rng.integers(0, 2, (3000, 12)) if bits else np.abs(rng.normal(size=(3000, 12)))
    x[:, 3], x[::3] = 1, x[0]
    family = H.make_family(name, 12, n_hashes=12, bands=4)
    kind = "array<int>" if bits else "array<double>"
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], f"id long, vector {kind}").repartition(3)
    value = "packed" if bits else "vector"
    rows = rows.withColumn("packed", H.V.pack_bits("vector"))
    items = H.item_table(family, rows, value, "vector")
    queries = rows.where("id < 40").select(F.col("id").alias("query_id"), F.lit(7).alias("k"), "vector", "packed")
    requests = H.request_table(family, queries, value, "vector")
    found = H.nearest_candidates(name, items, requests, family.bands, family.rows)
    assert found.count() <= 40 * 7 * items.rdd.getNumPartitions()
    pairs = H.scored_candidates(items, requests, family.bands, family.rows, H.distance_for(name)[1])
    assert ({tuple(r) for r in found.groupBy("query_id").agg(F.sum("scored")).collect()}
            == {tuple(r) for r in pairs.groupBy("query_id").count().collect()})
    got, want = ({(r.query_id, r["rank"]): r for r in H.rank_results(df, 7).collect()} for df in (found, pairs))
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert abs(got[key].distance - row.distance) < 1e-9
        assert name in ("cosine", "euclidean") or (got[key].id, got[key].band_hits) == (row.id, row.band_hits)


def test_results_to_merge_do_not_grow_with_tasks(spark, monkeypatch):
    """Groups of requests share the tasks, so a request has results from few of them."""
    monkeypatch.setattr(B, "MANY_REQUESTS", 10)
    items = spark.range(4000).repartition(8).select("id", (F.col("id") % 50 + 1).alias("value"))
    requests = spark.range(40).select(F.col("id").alias("query_id"), F.lit(7).alias("k"), (F.col("id") + 1).alias("value"))
    found = B.nearest_items("hamming", items, requests)
    assert 40 * 7 <= found.count() <= 40 * 7 * 2
    ranked = H.rank_results(found, 7).where("query_id = 3").orderBy("rank").collect()
    assert [(r.id, r.distance) for r in ranked] == [(3 + 50 * i, 0.0) for i in range(7)]


def test_items_are_candidates_of_all_who_ask_for_a_bucket():
    """An item is looked up once for each of its own buckets, also where requests ask for many more."""
    rng = np.random.default_rng(6)
    asked, keys = rng.integers(0, 4000, (77, 90)), rng.integers(0, 5000, (300, 4))
    askers = B._Buckets(asked).askers(keys)
    expected = np.array([[bool(np.isin(item, request).any()) for request in asked] for item in keys])
    assert (np.unpackbits(askers, axis=1, count=77).view(bool) == expected).all()


def test_products_of_a_block_take_little_memory():
    """2,000,000 pairs of made-up values: the answers are kept for all, the products only for a few items."""
    rng = np.random.default_rng(7)
    x, y = (B.coordinates("jaccard", rng.integers(1, 2 ** 48, n)) for n in (4096, 512))
    tracemalloc.start()
    near = B.within("jaccard", *x, *y, np.full(512, 0.4))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert near.shape == (512, 4096)
    assert peak < 6_000_000


def test_stored_tables_are_compact(spark):
    stored = materialize(spark.range(1000))
    assert stored.count() == 1000
    assert all(name.endswith(".zstd.parquet") for name in stored.inputFiles())
