"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent character n-grams by rank. A document goes to the
language whose profile is nearest to the ranks of its own n-grams, by the sum of out-of-place
distances (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veriyol.llm.text import text_function

UNDETERMINED = "und"
# Characters of a text that are counted at once, which bounds the memory of a very long one.
CHARS_AT_ONCE = 1 << 20


# One bit per code point: whether it is a letter.
LETTERS = np.packbits([chr(c).isalpha() for c in range(sys.maxunicode + 1)])


def count_ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 1- to 3-grams of the lower-cased words of ``text``, and their counts.

    A word is a run of letters with a blank on each side; an n-gram packs its code points into one
    integer. Without a letter there are none.
    """
    text = text or ""
    keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for start in range(0, len(text), CHARS_AT_ONCE):
        part = f" {text[start:start + CHARS_AT_ONCE].lower()} "
        points = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        points[(LETTERS[points >> 3] >> (7 - (points & 7)) & 1) == 0] = 32
        points = points[np.append(True, (points[1:] != 32) | (points[:-1] != 32))]
        pairs = points[:-1] | points[1:] << 21
        grams = np.concatenate([points[points != 32], pairs, pairs[:-1] | points[2:] << 42])
        part_keys, part_counts = np.unique(grams, return_counts=True)
        if len(points) > 1:
            if len(keys):
                keys, place = np.unique(np.concatenate([keys, part_keys]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([counts, part_counts])).astype(np.int64)
            else:
                keys, counts = part_keys, part_counts
    return keys, counts


class Profiles:
    """Ranks of the most frequent n-grams of each language."""

    def __init__(self, ranked: dict[str, list[int]]):
        self.languages = sorted(ranked)
        self.size = max(map(len, ranked.values()), default=0)
        self.keys = np.unique(np.array([k for v in ranked.values() for k in v], np.int64))
        self.ranks = np.full((len(self.keys) + 1, len(self.languages)), -1, np.int64)
        for column, language in enumerate(self.languages):
            listed = np.array(ranked[language], np.int64)
            self.ranks[np.searchsorted(self.keys, listed), column] = np.arange(len(listed))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how much nearer it is than the next (0 to 1)."""
        keys, counts = count_ngrams(text)
        if not len(keys) or not self.languages:
            return UNDETERMINED, 0.0
        top = np.lexsort((keys, -counts))[:self.size]
        place = np.searchsorted(self.keys, keys[top])
        known = (place < len(self.keys)) & (self.keys[np.minimum(place, len(self.keys) - 1)]
                                            == keys[top])
        ranks = self.ranks[np.where(known, place, len(self.keys))]
        apart = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(top))[:, None]))
        distance = apart.sum(axis=0) / (self.size * len(top))
        order = np.argsort(distance, kind="stable")
        if len(order) == 1:
            return self.languages[0], float(1 - min(distance[0], 1))
        best, second = distance[order[:2]]
        return self.languages[order[0]], float(second / (best + second)) if second else 0.5


def fit_profiles(labelled: DataFrame, size: int = 1_000, sample_rows: int = 3_000) -> Profiles:
    """Profiles of up to ``size`` n-grams from ``labelled`` (``doc_id``, ``text``, ``lang``).

    About ``sample_rows`` documents of each language are read, chosen by a hash of the id; rows
    without a language are left out.
    """
    labelled = labelled.where("lang is not null")
    share = labelled.groupBy("lang").agg(
        F.least(F.lit(1.0), sample_rows / F.count(F.lit(1))).alias("share"))
    chosen = labelled.join(F.broadcast(share), "lang").where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.col("share") * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, text in zip(batch.column(0), batch.column(1), strict=True):
                keys, counts = count_ngrams(text.as_py())
                yield pa.record_batch([pa.array([language.as_py()] * len(keys), pa.string()),
                                       pa.array(keys), pa.array(counts)],
                                      names=["lang", "gram", "n"])

    grams = (chosen.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    ranked: dict[str, list[int]] = {}
    for row in grams.withColumn("place", place).where(F.col("place") <= size).orderBy(
            "lang", "place").collect():
        ranked.setdefault(row.lang, []).append(row.gram)
    return Profiles(ranked)


def identify_language(text: Column, profiles: Profiles) -> Column:
    """``lang_pred`` and ``score`` (0 to 1) of each whole text, as a struct.

    A null text or one without a letter is ``und`` with score 0, as is every text if there are no
    profiles.
    """
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    def prepare():
        return lambda text: dict(zip(("lang_pred", "score"), profiles.predict(text), strict=True))

    return text_function(prepare, "lang_pred string, score double", kind)(text)
