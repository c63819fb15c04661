"""Radius search and near-duplicate groups against all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from veriyol.operators import lsh as H
from veriyol.operators import overlapping_cells, pivots
from veriyol.operators.components import connected_components
from veriyol.plans import search


def values_of(rows, name):
    value_col, _ = H.distance_for(name)
    frame = rows.toPandas()
    frame = frame[[bool(np.any(v)) for v in frame[value_col]]] if name in ("jaccard", "cosine") else frame
    return frame, np.array(frame[value_col].tolist())


def test_radius_search_misses_nothing(spark, medium_dir):
    found = search.similarity_radius_search(spark, medium_dir).toPandas()
    for name, radius in search.RADII.items():
        items, x = values_of(search.corpus_for(spark, medium_dir, name), name)
        queries, q = values_of(search.queries_for(spark, medium_dir, name), name)
        expected = {}
        for query, value in zip(queries.query_id, q, strict=True):
            distance = H._np_distances(name, x, value)
            near = distance <= radius
            expected |= {(query, i): d for i, d in zip(items.id[near], distance[near], strict=True)}
        rows = found[found.metric == name]
        assert len(rows) == len(expected)
        assert all(abs(expected[r.query_id, r.id] - r.distance) < 1e-9 for r in rows.itertuples())


def test_bounds_rule_out_most_blocks(spark, medium_dir, monkeypatch):
    monkeypatch.setattr(pivots, "BLOCK_ROWS", 50)
    corpus, queries = (f(spark, medium_dir, "euclidean") for f in (search.corpus_for, search.queries_for))
    chosen = pivots.choose_pivots("euclidean", corpus, "vector")
    items = pivots.pack_blocks("euclidean", corpus, "id", "vector", chosen)
    asked = pivots.pack_blocks("euclidean", queries, "query_id", "vector", chosen)
    assert pivots.near_blocks(items, asked, 2.0).count() < 0.5 * items.count() * asked.count()


@pytest.mark.parametrize("block_rows", [3, 1000])
def test_groups_connect_what_all_pairs_connect(spark, monkeypatch, block_rows):
    monkeypatch.setattr(pivots, "BLOCK_ROWS", block_rows)
    # Directions a little apart, so chains of links reach further than one link; and copies of one vector.
    angles = np.concatenate([np.arange(0, 0.4, 0.04), [0.8, 0.83, 1.2], np.full(20, 1.5)])
    rows = [(100 - i, [float(np.cos(a)) * (i + 1), float(np.sin(a)) * (i + 1)]) for i, a in enumerate(angles)]
    corpus = spark.createDataFrame([*rows, (500, [0.0, 0.0])], "id long, vector array<double>").repartition(4)
    found = {r.id: (r.group_id, r.group_size) for r in pivots.near_duplicate_groups(corpus, 0.001).collect()}
    expected = {100 - i: (91, 10) for i in range(10)} | {90: (89, 2), 89: (89, 2)}
    assert found == expected | {100 - i: (68, 20) for i in range(13, 33)}
    assert pivots.near_duplicate_groups(corpus.where("false")).count() == 0


def test_components(spark):
    links = [(1, 2), (3, 2), (5, 4), (7, 7), (9, 8), (8, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(2, 1), (3, 1), (8, 1), (9, 1), (5, 4)}


def test_cells_keep_close_pairs_together_and_compare_few(spark):
    """8,000 made-up directions, half of them next to another one: every such pair shares a cell."""
    rng = np.random.default_rng(8)
    x = rng.normal(size=(4000, 16))
    x = np.concatenate([x, x + 0.004 * rng.normal(size=x.shape)])
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, vector array<double>")
    sample, reach = overlapping_cells.sample_directions(rows, len(x)), 0.03
    cells = overlapping_cells.deal(rows, overlapping_cells.grow(sample, reach, 500), reach).groupBy("cell").agg(
        F.flatten(F.collect_list(F.array("ids"))).alias("ids")).collect()
    members = [set(np.frombuffer(b"".join(c.ids), np.int64).tolist()) for c in cells]
    units = overlapping_cells.unit_vectors(x)
    near = np.flatnonzero(np.linalg.norm(units[:4000] - units[4000:], axis=1) <= reach)
    assert len(near) > 3000 and all(any(i in m and i + 4000 in m for m in members) for i in near.tolist())
    assert sum(len(m) ** 2 for m in members) < 0.2 * len(x) ** 2


def test_a_dense_group_is_dealt_to_blocks(spark, monkeypatch):
    """3,000 made-up near copies of one vector, which no cut separates, are one group."""
    monkeypatch.setattr(pivots, "BLOCK_ROWS", 100)
    x = 1 + 0.001 * np.random.default_rng(9).normal(size=(3000, 8))
    corpus = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, vector array<double>")
    found = pivots.near_duplicate_groups(corpus.repartition(3), 0.001)
    assert {tuple(r) for r in found.collect()} == {(i, 0, 3000) for i in range(3000)}


def test_blocks_are_compared_at_once(spark, monkeypatch):
    """A block of 300 made-up requests meets a block of items once, not in many small parts."""
    class Blocks:
        def __init__(self, pairs):
            self.pairs = pairs.toPandas()

        def mapInPandas(self, compare, schema):
            return len(self.pairs), list(compare(iter([self.pairs])))

    find = pivots.near_blocks
    monkeypatch.setattr(pivots, "near_blocks", lambda *args: Blocks(find(*args)))
    rows = spark.range(300).select("id", F.lit(5).cast("long").alias("packed")).coalesce(1)
    requests = rows.withColumnRenamed("id", "query_id")
    pairs, parts = pivots.radius_search("hamming", rows.where("id = 7"), requests, 1.0)
    assert sum(map(len, parts)) == 300
    assert len(parts) <= pairs < 5
