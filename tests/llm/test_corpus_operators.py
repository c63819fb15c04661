"""The corpus operators against brute force, round trips and held-out labels, on small rows."""

import hashlib
import os
import re
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
import tiktoken
import tokenizers
from pyspark.sql import functions as F

from veriyol.llm import (bpe, decontamination, exact_dedup, jobs, language_id, license_scan,
                         near_dedup, quality, sharding, token_files, toxicity)
from veriyol.operators import components

# Odd texts made up for the tests: null, empty, blank, repeated, accented, long.
TEXTS = [None, "", " \t\n", "one", "one ", "o ne", "The MIT License, the mit license.", "ça été où ß Σ",
         "a b c d e f g h i j k l", "A B C D E F G H I J K L", "it's 12 + 3!! 中文 😀", "word " * 20_000,
         "End. end.. 'tis! 7%, x_. ?! İ. 'İ. a.b. e\u0301. <|endoftext|>. it's. Don't!"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    # Columns whose names the operators use inside must not get in their way.
    return spark.createDataFrame(rows, "doc_id long, text string, size string").repartition(3)


@pytest.fixture(scope="module")
def empty(documents):
    return documents.where("false")


def tokenizer(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


def test_shards_are_gapless_and_grow_into_the_new_one_only(documents, empty, spark):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    rows = sharding.shard_documents(many.unionByName(many.limit(10)), 5).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 5)
    assert all(sorted(s) == list(range(len(s))) and 450 < len(s) < 750 for s in slots.values())
    assert {r.doc_id: r["size"] for r in sharding.shard_documents(documents).collect()} == {
        i: len((t or "").encode()) + 1 for i, t in enumerate(TEXTS)}
    assert sharding.shard_documents(empty).count() == 0


def test_jump_hash_matches_its_definition():
    def jump(key, shards):
        b, j = -1, 0
        while j < shards:
            b, key = j, (key * 2862933555777941757 + 1) % (1 << 64)
            j = int((b + 1) * (float(1 << 31) / float((key >> 33) + 1)))
        return b

    keys = np.random.default_rng(1).integers(0, 1 << 63, 500).astype(np.uint64)
    assert sharding.jump_hash(keys, 17).tolist() == [jump(int(k), 17) for k in keys]


def test_token_files_round_trip(documents, empty, spark, tmp_path):
    path = tokenizer("word_bpe_49k.json")
    rows = documents.unionByName(documents.where("doc_id = 3").withColumn("doc_id", F.lit(None).cast("long")))
    token_files.write_token_files(rows, f"{tmp_path}/ids", path.read_text(encoding="utf-8"))
    read = {r.key: r for r in token_files.read_token_files(spark, f"{tmp_path}/ids").collect()}
    plain = tokenizers.Tokenizer.from_file(str(path))
    plain.encode_special_tokens = True
    start = len(plain.encode("one", add_special_tokens=False).ids) + 1  # of the row without a key
    for i, text in enumerate(TEXTS):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert np.frombuffer(read[i].ids, "<u4").tolist() == ids
        assert read[i].start == start
        start += len(ids)
    token_files.write_token_files(empty, f"{tmp_path}/none", path.read_text(encoding="utf-8"))
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_token_files_with_repeated_and_null_keys(spark, tmp_path):
    texts = ["one", "two three", None, "one", "four five six"]
    rows = [(7, texts[0]), (7, texts[1]), (None, texts[2]), (None, texts[3]), (9, texts[4])]
    path = tokenizer("word_bpe_49k.json")
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string").repartition(3),
                                  f"{tmp_path}/ids", path.read_text(encoding="utf-8"))
    plain = tokenizers.Tokenizer.from_file(str(path))
    expected = [(k, [*plain.encode(t or "", add_special_tokens=False).ids, 1]) for k, t in rows]
    read = sorted(token_files.read_token_files(spark, f"{tmp_path}/ids").collect(), key=lambda r: r.start)
    assert sorted(((r.key, np.frombuffer(r.ids, "<u4").tolist()) for r in read), key=str) == sorted(expected, key=str)
    assert [r.start for r in read] == np.cumsum([0, *(len(r.ids) // 4 for r in read)])[:-1].tolist()
    found = token_files.fetch_documents(spark, f"{tmp_path}/ids", [9, 8, 100]).collect()
    assert [(r.key, np.frombuffer(r.ids, "<u4").tolist()) for r in found] == expected[4:]


def test_keyed_access_reads_the_blocks_that_can_hold_the_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 50)
    monkeypatch.setattr(token_files, "ENCODED_AT_ONCE", 10)
    documents = spark.range(1000).selectExpr("id * 3 as doc_id", "'a b c d' as text")
    token_files.write_token_files(documents, f"{tmp_path}/ids",
                                  tokenizer("word_bpe_49k.json").read_text(encoding="utf-8"))
    blocks = spark.read.parquet(f"{tmp_path}/ids")
    assert blocks.count() > 50 and blocks.where("first_key <= 300 and last_key >= 300").count() == 1
    assert [r.key for r in token_files.fetch_documents(spark, f"{tmp_path}/ids", [300, 301]).collect()] == [300]


def test_index_rejects_unknown_keys():
    keys = list(range(0, 4000, 2))
    block = token_files.pack_block(0, 0, 0, keys, [np.uint32(k).tobytes() for k in keys])
    offset, length = token_files.look_up(block, np.array(keys))
    assert offset.tolist() == list(range(2000)) and set(length.tolist()) == {1}
    assert (token_files.look_up(block, np.arange(1, 4000, 2))[0] >= 0).sum() <= 1


def test_quotient_filters_merge_without_loss():
    rng = np.random.default_rng(3)
    parts = [rng.choice(np.arange(900, dtype=np.uint64) << np.uint64(41), 700) for _ in range(3)]
    packed = [exact_dedup.pack_filter(*np.unique(p, return_counts=True), 52) for p in parts]
    values, counts = exact_dedup.merge_filters(packed, 52)
    expected = np.unique(np.concatenate(parts), return_counts=True)
    assert (values == expected[0]).all() and (counts == expected[1]).all()


def test_exact_duplicates(documents, empty):
    groups = defaultdict(list)
    for i, t in enumerate(TEXTS):
        groups[re.sub("[ \t-\r]", "", t or "")].append((-len(t or ""), i))
    rows = exact_dedup.exact_duplicates(documents).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        squeezed = re.sub("[ \t-\r]", "", TEXTS[r.doc_id] or "")
        keep = min(groups[squeezed])[1]
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(groups[squeezed]), keep == r.doc_id)
        assert r.text_sha256 == hashlib.sha256(squeezed.encode()).hexdigest()
    assert exact_dedup.exact_duplicates(empty).count() == 0


@pytest.mark.parametrize("max_bits", [1, 2])
def test_linked_fingerprints_connect_what_all_pairs_connect(spark, max_bits):
    rng = np.random.default_rng(5)
    values = {int(rng.integers(-(1 << 62), 1 << 62))for _ in range(15)}
    for v in list(values) * 4:
        values.add(v ^ (1 << int(rng.integers(0, 60))) ^ (1 << int(rng.integers(0, 60))))
    root = {v: v for v in values}
    for _ in values:
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= max_bits:
                    root[a] = root[b] = min(root[a], root[b])
    distinct = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = near_dedup.linked_fingerprints(distinct, max_bits)
    found = {r.node: r.root for r in components.connected_components(links).collect()}
    assert {v: found.get(v, v) for v in values} == root


def test_near_duplicates_of_odd_texts(documents, empty):
    rows = {r.doc_id: r for r in near_dedup.near_duplicates(documents).collect()}
    assert [rows[i].component_id for i in (0, 1, 2)] == [0, 0, 0] and rows[2].fingerprint == "0" * 16
    assert rows[9].component_id == 8 and rows[4].component_id == 3
    assert near_dedup.near_duplicates(empty).count() == 0


def test_licenses():
    found = license_scan.scan_text("Under the GNU  General Public License v3 or CC-BY-SA. GNU Lesser "
                                   "General Public License; gnu general-public\nlicense")
    assert (found["n_base"], found["first_word"], found["base_labels"]) == (3, 2, "cc-by,gpl")
    assert found["labels"] == "cc-by,cc-by-sa,gpl,lgpl"
    assert license_scan.scan_text(None)["labels"] == "" and license_scan.scan_text("x")["score"] == 0
    assert len(license_scan.RULES) > 200


@pytest.mark.parametrize(("text", "label"), [
    ("Creative Commons Attribution License", "cc-by"), ("all rights reserved", "all-rights-reserved"),
    ("General Public License", "gpl"), ("Free Documentation License", "gfdl"),
    ("placed in the public domain", "public-domain"),
    ("Python Software Foundation License", "python"), ("European Union Public License", "eupl"),
    ("Common Development and Distribution License", "cddl"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy", "mit"),
    ("Permission to use, copy, modify, and distribute this software for any purpose", "isc"),
    ("Redistribution and use in source and binary forms, with or without modification", "bsd"),
    ("free and unencumbered software released into the public domain", "unlicense")])
def test_licenses_are_found_across_line_breaks(text, label):
    for gap in (" ", "\n", "  ", "\r\n\t"):
        assert license_scan.scan_text(text.replace(" ", gap))["labels"] == label


def test_every_license_signature_is_found():
    for rule in license_scan.RULES:
        for gap in (" ", "\n", "\r\n * "):
            text = rule.signature.replace(" ", gap)
            stated = f"spdx-license-identifier: {text}" if rule.kind == "short" else text
            assert [label for *_, label, _ in license_scan.detect(stated)] == [rule.label], stated


@pytest.mark.parametrize(("text", "labels"), [
    ("SPDX-License-Identifier: MIT", "mit"), ("SPDX-License-Identifier: ISC", "isc"),
    ("SPDX-License-Identifier: (MIT OR Zlib) AND MPL-2.0", "mit,mpl,zlib"), ("EPL-2.0", "epl"),
    ("SPDX-License-Identifier: Unlicense", "unlicense"), ("Licensed under MIT", "mit"),
    ('"license": "BSD"', "bsd"), ("Released under the terms of the Apache Licence, v2", "apache"),
    ("He teaches at MIT. Ein Haus mit Garten. xmit license", "")])
def test_licenses_by_id_and_short_name(text, labels):
    assert license_scan.scan_text(text)["labels"] == labels


def test_grammar_reads_clauses():
    # Clauses made up for the test.
    assert toxicity.read_clause(["person", "", "plain"]).count("aimed") == 1
    assert "denied" in toxicity.read_clause(["person", "not", "", "plain"])
    assert "quoted" in toxicity.read_clause(["said", "", "", "plain"])
    assert "threat" in toxicity.read_clause(["will", "harm", "person"])
    grammar = toxicity.Grammar()
    assert grammar.score("You are an idiot.") > 0.5 > grammar.score("You are not an idiot.")
    assert grammar.score(None) < 0.5


def test_benchmark_windows_against_brute_force(documents, empty, spark):
    benchmark = spark.createDataFrame(
        [(1, "b c d e f g h i j k l"), (2, "one"), (3, None), (4, "..."), (5, "mit license")],
        "item_id long, text string")
    found = {r.doc_id: (r.n_hit, r["items"]) for r in
             decontamination.contamination(documents, benchmark).collect()}
    assert found == {3: (1, ["2"]), 4: (1, ["2"]), 6: (4, ["5"]), 8: (11, ["1"]), 9: (11, ["1"])}
    assert decontamination.contamination(empty, benchmark).count() == 0
    assert decontamination.contamination(documents, benchmark.where("false")).count() == 0


def test_proximity_matches_allow_moved_and_missing_words(spark):
    documents = spark.createDataFrame([(1, "q a b x c d e"), (2, "a b c"), (3, "e d c b a")],
                                      "doc_id long, text string")
    windows = decontamination.benchmark_windows(
        spark.createDataFrame([(1, "a b c d e")], "item_id long, text string"), 5)
    assert decontamination.find_windows(documents, windows).count() == 0
    near = decontamination.find_windows(documents, windows, slack=1, least_share=0.8)
    assert {r.doc_id for r in near.collect()} == {1}


@pytest.mark.parametrize(("slack", "least_share"), [(0, 1.0), (0, 0.8), (1, 1.0), (1, 0.6), (2, 0.8)])
def test_proximity_matches_against_brute_force(spark, slack, least_share):
    rng = np.random.default_rng(7)
    passages = ["a b c d e", "a a b x y", "rare b c d e", "b"]
    texts = ["b c d e", "a b c d", "other b c d e", "rare b c d", "a b other d e", "c a b e d",
             *(" ".join(rng.choice(list("abcdexy"), 12)) for _ in range(25))]
    windows = decontamination.benchmark_windows(
        spark.createDataFrame(list(enumerate(passages)), "item_id long, text string"), 5)
    terms = {r.window: r.terms for r in windows.collect()}
    expected = {}
    for i, words in enumerate(t.split() for t in texts):
        for window, wanted in terms.items():
            for start in range(-9, 15):
                off = [min((abs(at - start - n) for at, w in enumerate(words) if w == word), default=99)
                       for n, word in enumerate(wanted)]
                near = [o for o in off if o <= slack]
                if len(near) >= max(1, round(len(wanted) * least_share)):
                    expected[i, window, start] = (len(near), -sum(near))
    best = {(i, w, s, found[0]) for (i, w, s), found in expected.items()
            if all(expected.get((i, w, s + n), found) <= found for n in range(-slack, slack + 1))}
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = decontamination.find_windows(documents, windows, slack, least_share).collect()
    assert len(rows) == len(best)
    assert {(r.doc_id, r.window, r.start, r.found) for r in rows} == best


def test_decontamination_runs_without_python(documents, spark):
    benchmark = spark.createDataFrame([(1, "one")], "item_id long, text string")
    plan = decontamination.contamination(documents, benchmark)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_byte_tokens_match_the_library_and_decode(documents, spark):
    lines = tokenizer("byte_bpe_multi_50k.tiktoken").read_bytes()
    ranks = bpe.parse_ranks(lines)
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    shared = spark.sparkContext.broadcast(lines)
    rows = documents.select("doc_id", bpe.encode(F.col("text"), shared).alias("ids")).select(
        "doc_id", "ids", bpe.decode(F.col("ids"), shared).alias("decoded")).collect()
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(TEXTS[r.doc_id] or "")
        assert r.decoded == (TEXTS[r.doc_id] or "").encode()


def test_long_words_match_the_library():
    ranks = bpe.parse_ranks(tokenizer("byte_bpe_multi_50k.tiktoken").read_bytes())
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec, rng = bpe.Codec(ranks), np.random.default_rng(6)
    # Made-up runs of letters without a break.
    for letters, size in (("ab", 500), ("a", 777), ("theéin", 3000), ("中文語", 900), ("acgt", 300_000)):
        text = "".join(rng.choice(list(letters), size))
        assert codec.encode(text) == library.encode_ordinary(text)


def test_held_out_accuracy(spark, medium_dir):
    known = spark.read.parquet(f"{medium_dir}/documents.parquet").join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id", "left")
    for job, right, least in [(jobs.document_languages, "lang_pred = lang", 0.97),
                              (jobs.document_toxicity, "predicted = toxic", 0.95),
                              (jobs.document_quality, "predicted = quality", 0.95)]:
        rows = job(spark, medium_dir).where("held_out").join(known.drop("quality_"), "doc_id")
        share = rows.select(F.avg(F.expr(right).cast("int"))).first()[0]
        assert share >= least, job.__name__


def test_small_sites_are_drawn_to_the_rate_of_all(spark):
    # Made-up texts, half of them noise; the weights look at marked words alone.
    weights = np.zeros(len(quality.FEATURES))
    weights[:2] = 2.0, -8.0
    rows = [(i, "fine words" if i % 2 else "#a #b", f"small{i}") for i in range(40)]
    rows += [(100 + i, "fine words", "good") for i in range(200)] + [(400 + i, "#a #b", "bad") for i in range(200)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")

    def rates(df):
        return {r.doc_id: r.host_rate for r in quality.score_quality(df, weights, F.col("source"), F.lit("")).collect()}

    alone = rates(documents.where("doc_id < 100"))
    assert max(alone.values()) - min(alone.values()) < 0.01
    found = rates(documents)
    assert found[100] > 0.8 and found[400] < 0.1 and abs(found[0] - found[1]) < 1e-9
    assert quality.score_quality(documents.where("false"), weights, F.col("source"), F.lit("")).count() == 0


def test_undetermined_language():
    profiles = language_id.Profiles({"en": language_id.count_ngrams("the cat")[0].tolist()})
    assert [profiles.predict(t)[0] for t in (None, "", "12 !", "the")] == ["und", "und", "und", "en"]
    assert len(quality.features(None)) == len(quality.FEATURES)


def test_pipeline_stages_keep_the_columns(spark, small_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    assert corpus_pipeline.run(spark, small_dir).where("not exact").count() == 0


def test_pipeline_stages_tell_rows_with_null_or_repeated_ids_apart(spark, tmp_path):
    import corpus_pipeline

    passage = "a b c d e f g h i j"
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")

    def kept(stage, rows):
        path = f"{tmp_path}/{stage.__name__}"
        spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(path)
        docs = stage(spark, spark.read.parquet(path), str(tmp_path))
        return sorted(docs.collect(), key=str)

    rows = [(1, "same text here"), (1, "same text here"), (None, "same text here"), (2, "other words"),
            (2, "same text here"), (None, "third one"), (None, "third one")]
    once = sorted([(1, "same text here"), (2, "other words"), (None, "third one")], key=str)
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies):
        assert sorted(map(tuple, kept(stage, rows)), key=str) == once
    path = f"{tmp_path}/named"
    spark.createDataFrame([(1, "a", 7), (1, "a", 7)], "doc_id long, text string, row_number int").write.parquet(path)
    docs = corpus_pipeline.drop_copies(spark, spark.read.parquet(path), str(tmp_path))
    assert [r.asDict() for r in docs.collect()] == [{"doc_id": 1, "text": "a", "row_number": 7}]
    rows = [(None, passage), (3, passage), (3, "clean"), (None, "clean too")]
    assert {r.text for r in kept(corpus_pipeline.drop_benchmark_leaks, rows)} == {"clean", "clean too"}
