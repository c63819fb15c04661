"""The Merkle manifest against trees built one node at a time."""

import hashlib

import pytest
from pyspark.sql import functions as F

from veriyol.llm import manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def grow(nodes, fanout):
    """The siblings of every leaf, level by level, and the root."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            slot = place % fanout
            run = nodes[place - slot:place - slot + fanout]
            paths[leaf].append(("".join(run[:slot]), "".join(run[slot + 1:])))
            at[leaf] = place // fanout
        nodes = [digest("".join(nodes[i:i + fanout])) for i in range(0, len(nodes), fanout)]
    return paths, nodes[0]


@pytest.mark.parametrize(("fanout", "branches"), [
    (2, {"a": 2500, "b": 1, None: 3, "": 2, "é": 1025}), (3, {"b": 10, "a": 800}), (2, {"a": 1})])
def test_roots_and_paths_against_brute_force(spark, fanout, branches):
    # The extra columns bear names that the operator uses inside.
    rows = [(i, b, digest(f"{b}{i}"), "x", 0) for b, n in branches.items() for i in range(n)]
    documents = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, tree string, block int")
    found = manifest.build_manifest(documents.repartition(7), "doc_id", "lang", "leaf", fanout).withColumn(
        "folded", manifest.fold(F.col("leaf"), F.col("path"))).collect()
    names = sorted(branches, key=lambda b: (b is not None, (b or "").encode()))
    trees = {b: grow([digest(f"{b}{i}") for i in range(branches[b])], fanout) for b in names}
    above, root = grow([trees[b][1] for b in names], fanout)
    above = dict(zip(names, above, strict=True))
    assert len(found) == len(rows)
    for r in found:
        assert (r.root, r.folded, r.subroot, r.tree) == (root, root, trees[r.lang][1], "x")
        assert [tuple(level) for level in r.path] == trees[r.lang][0][r.doc_id] + above[r.lang]


def test_repeated_rows_null_keys_and_empty_tables(spark):
    rows = [(1, None, "aa"), (1, None, "aa"), (None, None, "bb"), (None, None, "cc")]
    documents = spark.createDataFrame(rows, "doc_id long, lang string, leaf string")
    roots = {r.root for n in (1, 4) for r in
             manifest.build_manifest(documents.repartition(n), "doc_id", "lang", "leaf").collect()}
    assert roots == {digest(digest("bbcc") + digest("aaaa"))}
    assert manifest.build_manifest(documents.where("false"), "doc_id", "lang", "leaf").count() == 0


def test_leaf_digest_tells_nulls_and_borders_apart(spark):
    rows = [(None, "ab"), ("-", "ab"), ("", "ab"), ("a", "b"), ("ab", ""), ("ß", None)]
    found = spark.createDataFrame(rows, "a string, b string").select(
        manifest.leaf_digest([F.col("a"), F.col("b")])).collect()
    assert [r[0] for r in found] == [digest(t) for t in
                                     ("-2:ab", "1:-2:ab", "0:2:ab", "1:a1:b", "2:ab0:", "2:ß-")]
