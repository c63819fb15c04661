"""Tokenizer alignment against groups and links made one token at a time."""

import hashlib
import os
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import pytest

from veriyol.llm import alignment, jobs

# Odd texts made up for the test.
TEXTS = [None, "", " ", "hello world", "hello hello world", "ça été où ß Σ", "中文 😀 it's 12 + 3!!", "a  b\n\n\td",
         "aaaa " * 50, "acgtgcatcgatcg" * 2000, "<|endoftext|> <s>", "ﬁ ① \u0000 \r\n"]


@pytest.fixture(scope="module")
def aligner():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return alignment.Aligner(
        alignment.byte_level_encoder((folder / "byte_bpe_50k.tiktoken").read_bytes()),
        alignment.piece_encoder((folder / "piece_bpe_32k.model").read_bytes()))


def groups_of(aligner, text):
    """Left and right ids between each two common ends."""
    left, right = (ids[0] for ids in aligner.encode([text]))
    ends = [list(accumulate(len(e.pieces[i]) for i in ids))
            for e, ids in ((aligner.left, left), (aligner.right, right))]
    groups, a, b = [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        c, d = ends[0].index(end, a) + 1, ends[1].index(end, b) + 1
        groups.append((left[a:c], right[b:d]))
        a, b = c, d
    return groups


def test_job_against_brute_force(spark, aligner, tmp_path, monkeypatch):
    spark.createDataFrame([(i % 11, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_links int") \
        .repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    groups = [groups_of(aligner, t) for t in TEXTS]
    links = [Counter((a, b) for left, right in g for a in left for b in right) for g in groups]
    count = Counter(pair for found in links for pair in found)
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    expected = []
    for i, (g, found) in enumerate(zip(groups, links, strict=True)):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        expected.append((i % 11, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g),
                         sum(found.values()), sum(n for p, n in found.items() if count[p] == best[p[0]]),
                         sum(n * count[p] for p, n in found.items()),
                         hashlib.sha256(text.encode()).hexdigest() if text else ""))
    # With few pairs held by the tasks, most are looked up in the join.
    for held in (alignment.PAIRS_HELD, 20, 0):
        monkeypatch.setattr(alignment, "PAIRS_HELD", held)
        assert sorted(map(tuple, jobs.document_alignment(spark, str(tmp_path)).collect())) == sorted(expected)


def test_texts_that_do_not_come_back_have_no_tokens(aligner):
    # The piece vocabulary writes a space as this sign.
    found = aligner.align(["a▁b", "a b", None])
    assert [n > 0 for n in found["n_left"].tolist()] == [False, True, False]
    assert found["groups"].to_pylist()[::2] == ["", ""]


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.document_alignment(spark, str(tmp_path)).count() == 0
