"""Hashed search in neighbouring buckets against exact search."""

import numpy as np
import pytest

from veriyol.operators import lsh as H
from veriyol.plans import search


def test_few_neighbours_are_missed(spark, medium_dir):
    found = search.high_recall_search(spark, medium_dir).toPandas()
    for name in search.PROBES:
        corpus, queries = search.corpus_for(spark, medium_dir, name), search.queries_for(spark, medium_dir, name)
        exact = H.exact_search(name, corpus, queries).toPandas()
        rows = found[found.metric == name]
        # Items as near as the last exact one may stand in for it.
        last, wanted = exact.groupby("query_id").distance.max(), exact.groupby("query_id").size()
        hits = (rows.distance <= rows.query_id.map(last) + 1e-9).groupby(rows.query_id).sum()
        assert (hits.reindex(wanted.index).fillna(0) / wanted).mean() >= 0.9
        assert rows.groupby("query_id").scored.first().mean() <= corpus.count() / 2
        assert (rows.groupby("query_id")["rank"].max() == rows.groupby("query_id").size()).all()
        both = rows.merge(exact, on=["query_id", "id"])
        assert np.allclose(both.distance_x, both.distance_y)
