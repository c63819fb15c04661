"""Document quality by hierarchical empirical Bayes.

A small classifier looks at the form of a text: symbols, capitals, table bars, repeated words. Its
evidence is combined with how good the document's host, and the part of the host it lies in, are on
the whole. These rates are posterior means: a host is drawn towards the global rate and a part
towards its host, the more so the fewer documents it has and the less hosts differ.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veriyol.llm.text import text_function
from veriyol.llm.toxicity import labelled_sample
from veriyol.session import materialize

FEATURES = ["bias", "marked_words", "capital_words", "bars", "repeated_words", "digit_words",
            "short_words", "long_words", "distinct_words", "sentence_ends", "lower_lines", "length"]
SPACE = re.compile(r"\s+")
MARKED = re.compile(r"[^\w\s.,;:'’\"()-]")


def features(text: str | None) -> np.ndarray:
    """Shares of words and lines that show each trait; all but the first are 0 for an empty text."""
    found = [w for w in SPACE.split(text or "") if w]
    if not found:
        return np.array([1.0] + [0.0] * (len(FEATURES) - 1))
    n = len(found)
    lines = [line for line in text.split("\n") if line.strip()]
    distinct = set(found)
    marked = {w for w in distinct if MARKED.search(w)}
    return np.array([
        1.0,
        sum(w in marked for w in found) / n,
        sum(len(w) > 1 and w.isupper() for w in found) / n,
        found.count("|") / n,
        sum(a == b for a, b in zip(found, found[1:])) / n,
        sum(w[0].isdigit() for w in found) / n,
        sum(len(w) < 3 for w in found) / n,
        sum(len(w) > 12 for w in found) / n,
        len(distinct) / n,
        sum(w[-1] in ".!?" for w in found) / n,
        sum(line.lstrip()[:1].islower() for line in lines) / max(1, len(lines)),
        np.log1p(n) / 10,
    ])


def fit_classifier(documents: DataFrame, labels: DataFrame, sample_rows: int = 10_000) -> np.ndarray:
    """Logistic weights of the features, from up to ``sample_rows`` documents of each label.

    ``labels`` has ``doc_id`` and ``label`` (1 is good). The two labels are weighted to their shares
    among all labelled documents. Without both labels every document gets the same evidence.
    """
    read = text_function(lambda: lambda text: features(text).tolist(), "array<double>",
                         pa.list_(pa.float64()))
    rows = labelled_sample(documents, labels, sample_rows).select("label", read("text").alias("x")) \
        .collect()
    weights = np.zeros(len(FEATURES))
    label = np.array([r.label for r in rows])
    if len(set(label.tolist())) < 2:
        return weights
    totals = {r.label: r["count"] for r in labels.where("label is not null").groupBy("label").count().collect()}
    share = np.where(label == 1, totals[1] / (label == 1).sum(), totals[0] / (label == 0).sum())
    share = share / share.mean()
    x = np.array([r.x for r in rows])
    for _ in range(30):
        guess = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (share * (label - guess)) - 0.1 * weights
        curve = (x * (share * guess * (1 - guess))[:, None]).T @ x + 0.1 * np.eye(len(weights))
        weights = weights + np.clip(np.linalg.solve(curve, slope), -5, 5)
    return weights


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _shrunk(total: str, rows: str, towards: Column, strength: float) -> Column:
    """Rate of the other documents of a site, as if ``strength`` more of them had the rate ``towards``."""
    return (F.col(total) - F.col("evidence") + strength * towards) / (F.col(rows) - 1 + strength)


def score_quality(documents: DataFrame, weights: np.ndarray, host: Column, path: Column,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``evidence``, ``host_rate``, ``path_rate`` and ``score`` (0 to 1) of every row.

    ``evidence`` is the classifier's view of the text alone. ``host`` says where a document is from
    and ``path`` which part of it; null is a host or part of its own. Null texts count as empty.
    Sites are summed up inside each task before the shuffle, so a host with a third of all rows is
    a few partial sums. How strongly sites are drawn to the rate above follows from how much hosts
    differ beyond what chance explains (the method of moments). A document's own evidence does not count
    in the rates of its site.
    """
    def prepare():
        return lambda text: float(1 / (1 + np.exp(-np.clip(features(text) @ weights, -12, 12))))

    judge = text_function(prepare, "double", pa.float64())
    judged = materialize(documents.select(
        F.col(key).alias("key"), F.coalesce(host.cast("string"), F.lit("")).alias("host"),
        F.coalesce(path.cast("string"), F.lit("")).alias("path"), judge(text).alias("evidence")))

    paths = judged.groupBy("host", "path").agg(
        F.sum("evidence").alias("path_sum"), F.count(F.lit(1)).alias("path_rows"),
        F.sum(F.col("evidence") ** 2).alias("path_squares"))
    hosts = paths.groupBy("host").agg(
        F.sum("path_sum").alias("host_sum"), F.sum("path_rows").alias("host_rows"),
        F.sum("path_squares").alias("host_squares"))
    rate = F.col("host_sum") / F.col("host_rows")
    overall, spread, chance, inside, spare, everywhere = hosts.agg(
        F.sum("host_sum") / F.sum("host_rows"), F.var_samp(rate), F.avg(1 / F.col("host_rows")),
        F.sum(F.col("host_squares") - F.col("host_sum") * rate), F.sum(F.col("host_rows") - 1),
        F.sum("host_squares") / F.sum("host_rows")).first()
    overall = 0.5 if overall is None else overall
    # Variance of documents within a host; of all documents where no host has two.
    within = inside / spare if spare else (everywhere or 0.0) - overall ** 2
    between = max((spread or 0.0) - within * (chance or 0.0), 1e-9)
    strength = min(1e6, max(1.0, within / between))
    sites = paths.join(hosts, "host").select("host", "path", "host_sum", "host_rows", "path_sum", "path_rows")
    judged = (judged.join(sites, ["host", "path"])
              .withColumn("host_rate", _shrunk("host_sum", "host_rows", F.lit(overall), strength))
              .withColumn("path_rate", _shrunk("path_sum", "path_rows", F.col("host_rate"), strength)))
    shift = _logit(F.col("path_rate")) - _logit(F.lit(overall))
    return judged.select(
        F.col("key").alias(key), "evidence", "host_rate", "path_rate",
        (1 / (1 + F.exp(-(_logit(F.col("evidence")) + shift)))).alias("score"))
