"""Personal data against the plain patterns, and disguises made up for the test."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from veriyol.llm import jobs, personal_data

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([ -]?[0-9])+",
            "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


def holds(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "card":
        total = sum(int(d) if n % 2 == 0 else sum(map(int, str(2 * int(d)))) for n, d in enumerate(digits[::-1]))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return {"email": True, "ip": all(int(p or 0) <= 255 for p in text.split(".")) if kind == "ip" else None,
            "phone": 9 <= len(digits) <= 15}[kind]


def plain_spans(text):
    return [(kind, *m.span()) for kind, pattern in PATTERNS.items()
            for m in re.finditer(pattern, text or "") if holds(kind, m[0])]


def test_plain_spans_against_the_patterns():
    # Invented signs in random order.
    rng = np.random.default_rng(4)
    for length in rng.integers(0, 45, 20_000):
        text = "".join(rng.choice(list("ab0129.@_%+- ()-"), length))
        assert personal_data.find_plain(text) == plain_spans(text)


# Invented people, hosts and numbers.
@pytest.mark.parametrize(("text", "kind", "span", "value"), [
    ("to ann.lee [at] example [dot] com now", "email", "ann.lee [at] example [dot] com", "ann.lee@example.com"),
    ("to ann dot lee at mail dot example dot org.", "email", "ann dot lee at mail dot example dot org",
     "ann.lee@mail.example.org"),
    ("😀 аnn＠exаmple.com!", "email", "аnn＠exаmple.com", "ann@example.com"),
    ("a​nn@example.com", "email", "a​nn@example.com", "ann@example.com"),
    ("ann&#64;example&#46;com", "email", "ann&#64;example&#46;com", "ann@example.com"),
    ("ping 192[.]168[.]1[.]10", "ip", "192[.]168[.]1[.]10", "192.168.1.10"),
    ("one nine two dot one six eight dot one dot one", "ip",
     "one nine two dot one six eight dot one dot one", "192.168.1.1"),
    ("is ４１１１ １１１１ １１１１ １１１１.", "card", "４１１１ １１１１ １１１１ １１１１", "4111 1111 1111 1111"),
    ("is 4O12-8888-8888-1881", "card", "4O12-8888-8888-1881", "4012-8888-8888-1881"),
    ("call plus one five five five oh one nine nine two two two", "phone",
     "plus one five five five oh one nine nine two two two", "+15550199222"),
    ("au +33 1 23 45 67 89", "phone", "+33 1 23 45 67 89",
     "+33 1 23 45 67 89")])
def test_disguises_map_back_to_the_source(text, kind, span, value):
    found = [s for s in personal_data.find_personal_data(text) if s["disguised"]]
    assert [(s["kind"], text[s["start"]:s["end"]], s["value"]) for s in found] == [(kind, span, value)]


@pytest.mark.parametrize("text", [
    None, "", "look at that dot on the wall", "find us at example.com", "meet at noon. dot com was a bubble",
    "one or two of three", "2 plus 2", "à 3 m² près, au point où", "see [at] once", "ça été où ß Σ İ"])
def test_other_texts_have_none(text):
    assert personal_data.find_personal_data(text) == []


def test_long_texts_take_linear_time():
    for part in ("a", "1.", " ", "one ", "a@", "a dot ", "x at ", "( ", "1 dot ", "中"):
        personal_data.find_personal_data(part * 30_000)


def test_masking(spark):
    texts = [None, "", "a@b.c, +1 (017) 555-7713 and a [at] b.c"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(
        personal_data.mask_personal_data(F.col("text"))).collect()
    assert [r[0] for r in rows] == [None, "", "<email>, <phone> and <email>"]


def test_job_against_the_patterns(spark, tmp_path):
    texts = [None, "", "a@b.c +1 (017) 555-7713, 1.2.3.4, 4111 1111 1111 1111, x [at] y.z", "a@b.c " * 5000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in jobs.document_personal_data(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        spans = plain_spans(text)
        assert [rows[i][f"n_{k}"] for k in PATTERNS] == [sum(s[0] == k for s in spans) for k in PATTERNS]
        listed = [":".join(map(str, s)) for s in spans]
        disguised = f"email:{text.index('x [at]')}:{len(text)}" if i == 2 else ""
        assert [s for s in rows[i].spans.split(",") if s != disguised] == listed
