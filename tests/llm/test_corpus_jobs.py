"""The corpus jobs' own columns against brute force, over small stored tables with null and repeated ids."""

import hashlib
import re
from collections import Counter

import pytest
import xxhash

from veriyol.llm import jobs, toxicity

PASSAGE = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
# Documents made up for the tests: passages whole and split, under ids that are null or repeat.
DOCUMENTS = [
    (1, f"Before it. {PASSAGE} after"), (5, "alpha beta gamma delta epsilon"), (5, "x x x x x zeta eta theta iota kappa"),
    (None, PASSAGE.upper()), (None, "nothing here"), (7, None), (8, ""), (9, "same text"), (9, "same text"),
    (10, "sametext"), (11, "The MIT License, or the GNU\nGeneral  Public License; cc by, CC BY 4.0"),
    (12, "short item"), (13, "a b c d e f g"), (14, "a b c d e f g"), (15, "ça été là 中文 b c"),
]
BENCHMARK = [(3, PASSAGE), (20, "short item"), (100, PASSAGE + " nu"), (4, None), (6, "...")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(DOCUMENTS, "doc_id long, text string").coalesce(2).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(BENCHMARK, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def plain_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def places(words, sought):
    return [i for i in range(len(words) - len(sought) + 1) if words[i:i + len(sought)] == sought]


def test_contamination_columns_of_every_stored_row(spark, folder):
    def expected(doc_id, text):
        words, hit, items = plain_words(text), set(), set()
        for item, passage in BENCHMARK:
            sought = plain_words(passage)
            length = min(10, len(sought))
            for i in range(len(sought) - length + 1 if length else 0):
                for at in places(words, sought[i:i + length]):
                    hit.update(range(at, at + length))
                    items.add(str(item))
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        return doc_id, len(words), len(hit), len(items), digest, bool(hit)

    found = Counter(map(tuple, jobs.document_contamination(spark, folder).collect()))
    assert found == Counter(expected(*d) for d in DOCUMENTS)


def test_one_row_of_each_group_of_equal_texts_stays(spark, folder):
    rows = jobs.document_copies(spark, folder).collect()
    assert len(rows) == len(DOCUMENTS)
    kept = Counter(r.text_sha256 for r in rows if r.kept)
    assert set(kept.values()) == {1} and set(kept) == {r.text_sha256 for r in rows}
    same = [r for r in rows if r.doc_id in (9, 10)]
    assert {(r.keep_id, r.group_size) for r in same} == {(9, 3)} and sum(r.kept for r in same) == 1


def test_license_places_and_labels(spark, folder):
    def expected(doc_id, text):
        words = plain_words(text)
        starts = {p: places(words, p.split()) for p in PHRASES}
        every = [i for at in starts.values() for i in at]
        labels = sorted({PHRASES[p] for p, at in starts.items() if at})
        return (doc_id, len(words), len(every), min(every, default=None), max(every, default=None), ",".join(labels))

    found = jobs.document_licenses(spark, folder).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels").collect()
    assert Counter(map(tuple, found)) == Counter(expected(*d) for d in DOCUMENTS)


def test_fingerprint_bits(spark, folder):
    def expected(doc_id, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64(r.encode(), seed=42).intdigest() for r in runs]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        return doc_id, f"{bits:016x}"

    found = jobs.document_near_copies(spark, folder).select("doc_id", "fingerprint").collect()
    assert Counter(map(tuple, found)) == Counter(expected(*d) for d in DOCUMENTS)


@pytest.mark.parametrize("text", [
    "The word idiot has five letters.", "Stupid mistake, the printer is broken.", "idiot. moron. stupid. loser. trash."])
def test_insults_aimed_at_nobody_are_not_toxic_by_themselves(text):
    assert toxicity.Grammar().score(text) < 0.5 < toxicity.Grammar().score("You are an idiot.")
