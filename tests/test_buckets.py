"""The register in buckets and the class evidence of the classifiers, on rows made up for the tests."""

import datetime as dt
import itertools
import math
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from veriyol.operators import models as M
from veriyol.operators.buckets import merge_into_buckets, read_buckets, store_buckets
from veriyol.sources.tables import REGISTER_COLUMNS

DAY = dt.datetime(2024, 5, 1)


def register(spark, named):
    rows = spark.createDataFrame(named, "uid long, first string")
    return rows.select(*[F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c)
                         for c in REGISTER_COLUMNS])


def delivery(spark, named, day, file_name):
    return register(spark, named).select(
        "*", F.lit(DAY + dt.timedelta(day)).alias("extracted_at"), F.lit(DAY).alias("delivered_at"),
        F.lit(file_name).alias("file_name"), F.lit(1).cast("long").alias("line_no"))


def names(spark, path):
    return {r["uid"]: r["first"] for r in read_buckets(spark, path).collect()}


def test_a_delivery_rewrites_only_its_buckets(spark, tmp_path):
    path = str(tmp_path / "register")
    store_buckets(register(spark, [(i, "old") for i in range(100)] + [(5, "old")]), path, buckets=8)
    before = read_buckets(spark, path)
    assert merge_into_buckets(delivery(spark, [(5, "new")], 2, "b"), path) == 1
    assert merge_into_buckets(delivery(spark, [(5, "late"), (200, "added")], 1, "a"), path) <= 2
    assert merge_into_buckets(delivery(spark, [(5, "new")], 2, "b"), path) == 1
    assert merge_into_buckets(delivery(spark, [(5, "new")], 2, "b").where("false"), path) == 0
    # A version whose merge was interrupted has no success mark.
    (tmp_path / "register" / "versions" / "99").mkdir()
    assert names(spark, path) == {i: "old" for i in range(100)} | {5: "new", 200: "added"}
    assert {r["first"] for r in before.collect()} == {"old"} and before.count() == 100


def test_an_empty_register_in_buckets_takes_deliveries(spark, tmp_path):
    path = str(tmp_path / "register")
    store_buckets(register(spark, [(1, "x")]).where("false"), path, buckets=4)
    assert names(spark, path) == {}
    merge_into_buckets(delivery(spark, [(1, "x"), (None, "unnamed")], 1, "a"), path)
    assert names(spark, path) == {1: "x", None: "unnamed"}


@pytest.fixture(scope="module")
def labelled():
    colours, shapes, labels = ["red", "blue", "green", None], ["round", "flat", None], "abcdefghij"
    rows = [(i, colours[i * i % 7 % 4], shapes[i * 5 % 11 % 3], labels[(i * i + i // 3) % 23 % 10],
             "test" if i % 4 == 0 else "train") for i in range(160)]
    return pd.DataFrame([*rows, (160, "red", "flat", "unseen", "test")],
                        columns=["uid", "colour", "shape", "label", "split"])


def test_class_evidence_gives_the_scores_of_all_classes(spark, labelled):
    features, train = ["colour", "shape"], labelled[labelled.split == "train"]
    last = {f: min(Counter(labelled[f].dropna()).items(), key=lambda e: (e[1], [-ord(c) for c in e[0]]))[0]
            for f in features}
    marks = {f: [v for v in labelled[f].dropna().unique() if v != last[f]] for f in features}
    classes, size = sorted(train.label.unique()), Counter(labelled.label)
    indicators = sum(map(len, marks.values()))

    def score(values, label):
        rows = train[train.label == label]
        below = sum(rows[f].isin(marks[f]).sum() for f in features) + indicators
        known = [(f, v) for f, v in zip(features, values, strict=True) if v in marks[f]]
        return round(math.log((len(rows) + 1) / (len(train) + len(classes)))
                     + sum(math.log(((rows[f] == v).sum() + 1) / below) for f, v in known), 9)

    rows = spark.createDataFrame(labelled.astype(object).where(labelled.notna(), None).values.tolist(),
                                 "uid long, colour string, shape string, label string, split string")
    model = M.fit_naive_bayes(rows, "label", features)
    wanted = list(itertools.product(["red", "blue", "green", "new", None], ["round", "flat", None]))
    found = M.predict(model, spark.createDataFrame(wanted, "colour string, shape string")).collect()
    assert len(found) == len(wanted)
    for r in found:
        scores = {c: score((r.colour, r.shape), c) for c in classes}
        best = min(classes, key=lambda c: (-scores[c], -size[c], c))
        assert r.predicted == best
        assert r.probability == pytest.approx(1 / sum(math.exp(s - scores[best]) for s in scores.values()), abs=1e-7)

    hits = Counter()
    for r in labelled[labelled.split == "test"].itertuples():
        scores = {c: (score((r.colour, r.shape), c), -size[c], c) for c in classes}
        if r.label in scores:
            rank = sum(s >= scores[r.label] for s in scores.values())
            hits.update(k for k in range(1, 6) if rank <= k)
    top = M.top_k_hits(model, rows.where("split = 'test'"), "label", "split", 5).collect()
    assert {r.k: r.hits for r in top} == {k: hits[k] for k in range(1, 6)}
