import math

import pytest

import numpy as np
import pandas as pd

from pyspark.sql import functions as F

from oracle import duckdb_frame
from veriyol.operators.association import associations, chi_square_tail
from veriyol.plans import models as plans

DISTINCT_REGISTER = "SELECT DISTINCT * FROM citizens"


def _naive_bayes(rows: pd.DataFrame, label: str, features: list[str]) -> pd.DataFrame:
    """Closed-form multinomial naive Bayes with smoothing 1, scored row by row."""
    last = {}
    n_ind = 0
    for f in features:
        counts = rows[f].dropna().value_counts()
        order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
        last[f] = order[-1][0] if order else None
        n_ind += max(len(order) - 1, 0)
    label_order = sorted(rows[label].value_counts().items(), key=lambda kv: (-kv[1], kv[0]))
    train = rows[rows.split == "train"]
    seen = set(train[label])
    classes = [c for c, _ in label_order if c in seen]
    n_total = len(train)
    prior = {c: math.log((train[label] == c).sum() + 1) - math.log(n_total + len(classes))
             for c in classes}

    def indicators(r):
        return [(f, r[f]) for f in features if r[f] is not None and not pd.isna(r[f])
                and r[f] != last[f]]

    counts, m = {}, {c: 0 for c in classes}
    for _, r in train.iterrows():
        for tok in indicators(r):
            counts[(r[label], tok)] = counts.get((r[label], tok), 0) + 1
            m[r[label]] += 1
    preds, probs = [], []
    for _, r in rows.iterrows():
        toks = indicators(r)
        s = np.array([prior[c] + sum(math.log(counts.get((c, t), 0) + 1) - math.log(m[c] + n_ind)
                                     for t in toks) for c in classes])
        s = np.round(s, 9)
        best = int(np.argmax(s))
        preds.append(classes[best])
        probs.append(1.0 / np.exp(s - s[best]).sum())
    out = rows.copy()
    out["pred"] = preds
    out["prob"] = probs
    return out


def test_city_classifier_matches_closed_form(spark, small_dir):
    got = plans.city_classifier(spark, small_dir).toPandas()
    reg = duckdb_frame(DISTINCT_REGISTER, small_dir)
    rows = reg[["uid", "address_city", "address_district", "address_neighborhood"]].copy()
    rows = rows.astype(object).where(rows.notna(), None)
    rows["split"] = rows["uid"].map(dict(zip(got.uid, got.split)))
    want = _naive_bayes(rows, "address_city", ["address_district", "address_neighborhood"])
    g = sorted(zip(got.uid, got.city, got.predicted_city, got.probability.round(9)))
    w = sorted(zip(want.uid, want.address_city, want.pred, want.prob.round(9)))
    assert g == w


def test_gender_classifier_matches_closed_form(spark, small_dir):
    got = plans.gender_classifier(spark, small_dir).toPandas()
    reg = duckdb_frame("SELECT uid, upper(trim(gender)) AS gender, first FROM (" +
                       DISTINCT_REGISTER + ") WHERE upper(trim(gender)) IN ('E', 'K')", small_dir)
    rows = reg.astype(object).where(reg.notna(), None)
    rows["split"] = rows["uid"].map(dict(zip(got.uid, got.split)))
    want = _naive_bayes(rows, "gender", ["first"])
    g = sorted(zip(got.uid, got.gender, got.predicted_gender, got.probability.round(9)))
    w = sorted(zip(want.uid, want.gender, want.pred, want.prob.round(9)))
    assert g == w


def test_split_proportions_and_evaluation_laws(spark, medium_dir):
    ev = plans.city_classifier_evaluation(spark, medium_dir).toPandas()
    test = ev[ev.split == "test"].sort_values("k")
    assert list(test.k) == [1, 2, 3, 4, 5]
    assert test.accuracy.is_monotonic_increasing
    total = duckdb_frame("SELECT count(*) AS n FROM (" + DISTINCT_REGISTER + ")",
                         medium_dir).n[0]
    assert abs(test.total.iloc[0] / total - 0.2) < 0.02
    assert abs(ev[ev.split == "validation"].total.iloc[0] / total - 0.1) < 0.02


def test_trend_lines_match_closed_form(spark, medium_dir):
    for job, mix in ((plans.birth_trend_elastic_net, 0.8), (plans.birth_trend_glm, 0.0)):
        got = job(spark, medium_dir).toPandas()
        train = got[got.split == "train"]
        x, y = train.year.astype(float), train.n.astype(float)
        c = ((x - x.mean()) * (y - y.mean())).mean()
        sx, sy = x.std(ddof=0), y.std(ddof=0)
        slope = math.copysign(1, c) * max(abs(c) / sx - 0.3 * mix, 0) / (
            sx * (1 + 0.3 * (1 - mix) / sy))
        intercept = y.mean() - slope * x.mean()
        expected = intercept + slope * got.year
        assert np.allclose(got.prediction, expected, rtol=1e-6)


def test_surname_baseline_hits_do_not_fall(spark, medium_dir):
    df = plans.surname_baseline_accuracy(spark, medium_dir).toPandas().sort_values("k")
    assert list(df.k) == [1, 2, 3, 4, 5]
    assert df.hits.is_monotonic_increasing


@pytest.mark.parametrize("job", ["birth_trend_elastic_net", "birth_trend_glm", "migration_trend",
                                 "surname_baseline_accuracy", "gender_classifier",
                                 "gender_classifier_evaluation", "city_classifier",
                                 "city_classifier_evaluation"])
def test_matches_expected_sql(spark, medium_dir, job):
    from oracle import assert_same_rows
    from veriyol.plans import models_sql

    assert_same_rows(getattr(plans, job)(spark, medium_dir), getattr(models_sql, job.upper()),
                     medium_dir, rel=1e-7)


def test_gender_completion_matches_closed_form(spark, small_dir):
    """Names that the register lacks, and null, leave the prior alone to decide."""
    got = plans.gender_completion(spark, small_dir).toPandas()
    reg = duckdb_frame("SELECT upper(trim(gender)) AS gender, first FROM (" + DISTINCT_REGISTER +
                       ") WHERE upper(trim(gender)) IN ('E', 'K')", small_dir)
    rows = reg.astype(object).where(reg.notna(), None)
    rows["split"] = "train"
    known = _naive_bayes(rows, "gender", ["first"]).drop_duplicates("first").set_index("first")
    share = (rows.gender.value_counts() + 1) / (len(rows) + 2)
    for r in got.itertuples():
        if isinstance(r.first, str) and r.first in known.index:
            want = known.pred[r.first], known.prob[r.first]
        else:
            want = share.idxmax(), share.max()
        assert r.predicted_gender == want[0] and math.isclose(r.probability, want[1], rel_tol=1e-7)
        assert r.completed_gender == (r.gender if isinstance(r.gender, str) else r.predicted_gender)


def test_feature_label_association_matches_a_full_table(spark, small_dir):
    got = plans.feature_label_association(spark, small_dir).toPandas().set_index(["label", "feature"])
    assert len(got) == 18
    reg = duckdb_frame(DISTINCT_REGISTER, small_dir)
    for feature in ("first", "birth_city"):
        observed = pd.crosstab(reg[feature], reg["address_city"]).to_numpy()
        expected = np.outer(observed.sum(1), observed.sum(0)) / observed.sum()
        row = got.loc[("address_city", feature)]
        assert math.isclose(row.statistic, ((observed - expected) ** 2 / expected).sum(), rel_tol=1e-9)
        assert row.dof == (observed.shape[0] - 1) * (observed.shape[1] - 1)


def test_chi_square_tail_has_the_known_values():
    assert math.isclose(chi_square_tail(3.841458820694124, 1), 0.05, rel_tol=1e-9)
    assert math.isclose(chi_square_tail(18.307038053275146, 10), 0.05, rel_tol=1e-9)
    for x in (0.5, 3.0, 40.0):
        assert math.isclose(chi_square_tail(x, 2), math.exp(-x / 2), rel_tol=1e-9)
    # Far from few degrees of freedom the variable is nearly normal.
    assert abs(chi_square_tail(1e8, 100_000_000) - 0.5) < 1e-4
    assert chi_square_tail(0.0, 0) is None and chi_square_tail(0.0, 3) == 1.0


def test_association_with_a_constant_or_missing_feature(spark):
    rows = spark.createDataFrame([("a", "x", None), ("b", "x", None)], "y string, same string, none string")
    got = {r.feature: r for r in associations(rows, {"y": F.col("y")}, ["same", "none"]).collect()}
    assert (got["same"].n, got["same"].feature_values, got["same"].dof, got["same"].statistic) == (2, 1, 0, 0)
    assert got["none"].n == 0 and got["none"].p_value is None and got["none"].cramers_v is None
