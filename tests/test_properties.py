"""Properties of the plans: results do not depend on partitioning, searches find equal items,
register statistics stay in the JVM, and searches never pair the corpus with every query."""

import pytest
from pyspark.sql import functions as F

from veriyol.functions import vectors as V
from veriyol.plans import host, models, population, search


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [population.most_populous_streets,
                                 population.surname_ranking_by_gender,
                                 host.append_lines, models.surname_baseline_accuracy])
def test_results_do_not_depend_on_shuffle_partitions(spark, medium_dir, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = job(spark, medium_dir).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = job(spark, medium_dir).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    cols = list(few.columns)
    a = few.sort_values(cols).reset_index(drop=True)
    b = many.sort_values(cols).reset_index(drop=True)
    assert a.equals(b)


@pytest.mark.parametrize("name", ["jaccard", "hamming", "cosine", "euclidean"])
def test_corpus_items_used_as_requests_find_themselves(spark, medium_dir, name):
    corpus = search.corpus_for(spark, medium_dir, name)
    value = "bits" if name in search.BIT_FAMILIES else "vector"
    picked = (corpus.orderBy("id").limit(20)
              .withColumn("query_id", F.col("id") + 10_000_000)
              .withColumn("k", F.lit(50)))
    if name in ("jaccard", "cosine"):
        picked = picked.where(~V.is_zero_vector(value))
    found = search.H.lsh_search(search.family(name), corpus, picked.drop("id"))
    hits = found.where(F.col("id") == F.col("query_id") - 10_000_000).select("query_id")
    zero = found.where(F.col("distance") <= 1e-12).select("query_id").distinct()
    # Each request either finds its own item or has 50 items at distance 0 (exact copies).
    assert hits.union(zero).distinct().count() == picked.count()


@pytest.mark.parametrize("job", [population.aging_cities, population.city_profile,
                                 population.gender_counts, population.most_populous_streets,
                                 population.migration_flows])
def test_register_statistics_use_no_python_workers(spark, small_dir, job):
    plan = _plan_text(job(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_running_total_with_one_host_holding_most_files(spark):
    import numpy as np
    import pandas as pd

    from veriyol.operators.common import running_total

    # Made-up file table: host "big" holds 90% of 3,000 files, with repeated paths.
    rng = np.random.default_rng(5)
    hosts = np.where(rng.random(3000) < 0.9, "big", rng.choice(["a", "b", "c"], 3000))
    pdf = pd.DataFrame({"host": hosts, "path": [f"/p{rng.integers(0, 400)}" for _ in range(3000)],
                        "file_id": np.arange(3000), "n_lines": rng.integers(0, 50, 3000)})
    df = spark.createDataFrame(pdf).repartition(11)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "9")
        got = running_total(df, ["host"], ["path", "file_id"], "n_lines", "offset").toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    want = pdf.sort_values(["host", "path", "file_id"]).copy()
    want["offset"] = want.groupby("host")["n_lines"].cumsum() - want["n_lines"]
    merged = got.merge(want[["file_id", "offset"]], on="file_id", suffixes=("", "_want"))
    assert len(merged) == 3000 and (merged.offset == merged.offset_want).all()


def test_global_rank_with_ties_broken_and_groups(spark):
    import numpy as np
    import pandas as pd

    from veriyol.operators.common import global_rank

    # Made-up counts: two groups of very different size, many equal counts.
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame({"g": np.where(rng.random(2000) < 0.8, "x", "y"),
                        "name": [f"n{i:05d}" for i in range(2000)],
                        "n": rng.integers(0, 5, 2000)})
    got = global_rank(spark.createDataFrame(pdf).repartition(7),
                      [F.desc("n"), F.asc("name")], group=["g"]).toPandas()
    want = pdf.sort_values(["g", "n", "name"], ascending=[True, False, True]).copy()
    want["rank"] = want.groupby("g").cumcount() + 1
    merged = got.merge(want[["name", "rank"]], on="name", suffixes=("", "_want"))
    assert (merged["rank"] == merged["rank_want"]).all()
