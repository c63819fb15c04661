"""Hand-built inputs for the rules that are easy to get wrong. All rows are made up for the
tests; names, places and dates are invented."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from veriyol.functions import vectors as V
from veriyol.operators import lines as L
from veriyol.operators import listings
from veriyol.operators import lsh as H
from veriyol.operators import population as P
from veriyol.sources.tables import REGISTER_COLUMNS


def register(spark, rows):
    """Register rows from dicts; unspecified fields are null."""
    full = [tuple(r.get(c) for c in REGISTER_COLUMNS) for r in rows]
    schema = ", ".join(f"{c} {'bigint' if c == 'uid' else 'string'}" for c in REGISTER_COLUMNS)
    return spark.createDataFrame(full, schema)


def test_birth_parts_keep_partial_dates(spark):
    df = register(spark, [
        {"uid": 1, "date_of_birth": "5/3/2009"}, {"uid": 2, "date_of_birth": "//1950"},
        {"uid": 3, "date_of_birth": "junk"}, {"uid": 4, "date_of_birth": "05/03/1971"},
        {"uid": 5, "date_of_birth": "31/2/1990"}, {"uid": 6, "date_of_birth": "00/00/0000"},
        {"uid": 7, "date_of_birth": "1970-05-04"}, {"uid": 8, "date_of_birth": " 5/3/1971"},
        {"uid": 9}])
    got = {r["uid"]: (r["birth_day"], r["birth_month"], r["birth_year"], r["age"])
           for r in P.birth_parts(df).collect()}
    assert got[1] == (5, 3, 2009, 1)
    assert got[2] == (None, None, 1950, 60)
    assert got[3] == (None, None, None, None)
    assert got[4] == (5, 3, 1971, 39)
    assert got[5] == (31, 2, 1990, 20)
    assert got[6] == (None, None, None, None)
    assert got[7] == (None, None, None, None)
    assert got[8] == (None, 3, 1971, 39)
    assert got[9] == (None, None, None, None)


def test_age_bins_close_on_their_upper_bound(spark):
    ages = [18, 19, 28, 29, 48, 49, 59, 60]
    df = register(spark, [{"uid": i, "date_of_birth": f"1/1/{2010 - a}"}
                          for i, a in enumerate(ages)])
    got = {r["bin"]: r["n"] for r in P.age_histogram(df).collect()}
    assert got == {0: 1, 1: 2, 2: 1, 3: 1, 4: 2, 5: 1}


def test_ageing_thresholds_are_strict_and_ratios_need_women(spark):
    rows = []
    for i in range(100):
        age = 70 if i < 7 else (62 if i < 10 else 30)
        rows.append({"uid": i, "address_city": "A", "gender": "E" if i % 2 else "K",
                     "date_of_birth": f"1/1/{2010 - age}"})
    rows += [{"uid": 1000, "address_city": "B", "gender": "E", "date_of_birth": "1/1/1990"},
             {"uid": 1001, "address_city": "C", "gender": "k ", "date_of_birth": "1/1/1990"}]
    df = register(spark, rows)
    aging = {r["city"]: r["is_aging"] for r in P.aging_cities(df).collect()}
    assert aging["A"] is False
    ratio = {r["city"]: r["ratio"] for r in P.sex_ratio_by_city(df).collect()}
    assert ratio["B"] is None and ratio["C"] == 0.0


def test_eldest_ignores_ages_of_150_and_more(spark):
    df = register(spark, [{"uid": 1, "gender": "E", "date_of_birth": "1/1/1860"},
                          {"uid": 2, "gender": "E", "date_of_birth": "1/1/1861"},
                          {"uid": 3, "gender": "K", "date_of_birth": "1/1/1900"}])
    row = P.eldest_person(df).collect()
    assert [(r["uid"], r["age"]) for r in row] == [(2, 149)]


def test_district_migration_compares_names_only(spark):
    df = register(spark, [{"uid": 1, "registration_city": "X", "registration_district": "CENTRE",
                           "address_city": "Y", "address_district": "CENTRE"}])
    row = P.migration_counts(df).first()
    assert (row["city_migrants"], row["district_migrants"]) == (1, 0)


def test_place_migrants_exclude_rows_at_the_place_on_both_sides(spark):
    df = register(spark, [
        {"uid": 1, "registration_city": "X", "registration_district": "M",
         "address_city": "X", "address_district": "M"},
        {"uid": 2, "registration_city": "Y", "registration_district": "M",
         "address_city": "X", "address_district": "M"},
        {"uid": 3, "registration_city": "X", "registration_district": "M",
         "address_city": "Z", "address_district": None}])
    got = {r["uid"]: r["direction"] for r in P.place_migrants(df, "X", "M").collect()}
    assert got == {2: "arrival", 3: "departure"}


def test_name_characters_count_code_points(spark):
    df = register(spark, [{"uid": 1, "first": "ANA", "last": "AK"}])
    top = P.top_name_characters(df, 1).first()
    assert (top["ch"], top["n"]) == ("A", 3)
    decomposed = register(spark, [{"uid": 2, "first": "Ş", "last": None}])
    chars = [r["ch"] for r in P.name_characters(decomposed).orderBy("position").collect()]
    assert chars == ["S", "̧"]


def test_distances_on_small_vectors(spark):
    df = spark.createDataFrame([([1, 1, 0, 0], [1, 0, 1, 0])], "a array<int>, b array<int>")
    row = df.select(
        V.jaccard_distance_packed(V.pack_bits("a"), V.pack_bits("b")).alias("j"),
        V.hamming_distance_packed(V.pack_bits("a"), V.pack_bits("b")).alias("h"),
        V.cosine_distance(V.to_double_array("a"), V.to_double_array("b")).alias("c"),
        V.euclidean_distance(V.to_double_array("a"), V.to_double_array("b")).alias("e"),
    ).first()
    assert math.isclose(row["j"], 2 / 3)
    assert row["h"] == 2.0
    assert math.isclose(row["c"], 0.5)
    assert math.isclose(row["e"], math.sqrt(2))


def test_bands_must_divide_the_signature():
    with pytest.raises(ValueError):
        H.make_family("cosine", 4, n_hashes=120, bands=7)


def test_zero_vectors_are_not_indexed_and_few_candidates_give_few_rows(spark):
    corpus = spark.createDataFrame(
        [(1, [0, 0, 0, 0]), (2, [1, 1, 0, 0]), (3, [1, 1, 0, 0]), (4, [1, 1, 1, 0])],
        "id long, bits array<int>").withColumn("packed", V.pack_bits("bits"))
    fam = H.make_family("jaccard", 4, n_hashes=8, bands=4, seed=3)
    ids = {r["id"] for r in H.build_index(fam, corpus, "bits").collect()}
    assert 1 not in ids
    queries = spark.createDataFrame([(10, 50, [1, 1, 0, 0])],
                                    "query_id long, k int, bits array<int>") \
        .withColumn("packed", V.pack_bits("bits"))
    got = H.lsh_search(fam, corpus, queries).orderBy("rank").collect()
    assert len(got) <= 3
    assert [r["id"] for r in got][:2] == [2, 3]
    assert all(r["distance"] >= 0 for r in got)


def test_identical_vectors_always_share_buckets(spark):
    rng = np.random.default_rng(1)
    v = rng.random(64).tolist()
    corpus = spark.createDataFrame([(1, v), (2, v)], "id long, vector array<double>")
    for name in ("cosine", "euclidean"):
        fam = H.make_family(name, 64)
        rows = H.build_index(fam, corpus, "vector").collect()
        by_id = {}
        for r in rows:
            by_id.setdefault(r["id"], {})[r["band"]] = tuple(r["bucket"])
        assert by_id[1] == by_id[2] and len(by_id[1]) == 24


def test_grep_context_lists_each_line_once(spark):
    files = spark.createDataFrame([(1, "a\nurl b\nurl c\nd\ne\n")], "file_id long, content string")
    got = [(r["line_no"], r["is_match"]) for r in
           L.grep_context(files, "url", 1).orderBy("line_no").collect()]
    assert got == [(1, False), (2, True), (3, True), (4, False)]


def test_slice_of_a_short_file_and_line_rules(spark):
    files = spark.createDataFrame(
        [(1, "\n".join(f"l{i}" for i in range(1, 8))), (2, ""), (3, "x\r\ny\n"), (4, "\n")],
        "file_id long, content string")
    got = [(r["file_id"], r["line_no"]) for r in
           L.slice_lines(files, 6, 10).orderBy("file_id", "line_no").collect()]
    assert got == [(1, 6), (1, 7)]
    numbered = {(r["file_id"], r["line_no"]): r["line"] for r in L.number_lines(files).collect()}
    assert (2, 1) not in numbered
    assert numbered[(3, 1)] == "x\r" and numbered[(3, 2)] == "y"
    assert numbered[(4, 1)] == ""


def test_project_fields_pads_missing_fields(spark):
    files = spark.createDataFrame([(1, "head\n  a \t b c\n\nsolo\n")],
                                  "file_id long, content string")
    got = [r["projected"] for r in L.project_fields(files).orderBy("line_no").collect()]
    assert got == ["a\tb", "\t", "solo\t"]


def test_lowercase_touches_ascii_only(spark):
    files = spark.createDataFrame([(1, "ABC İ Σ ǅ ß\r\n")], "file_id long, content string")
    row = L.lowercase_ascii(files).first()
    assert row["content"] == "abc İ Σ ǅ ß\r\n"


def test_top_k_accuracy_ranks_ties_to_the_rarer_class(spark):
    from veriyol.operators import models as M

    rows = spark.createDataFrame(
        [(1, "a", "x", "train"), (2, "a", "x", "train"), (3, "b", "x", "train"),
         (4, "b", "y", "train"), (5, "a", "y", "test")],
        "uid long, label string, f string, split string")
    model = M.fit_naive_bayes(rows, "label", ["f"])
    hits = {r["k"]: r["hits"] for r in
            M.top_k_hits(model, rows.where(F.col("split") == "test"), "label", "split", 2)
            .collect()}
    assert hits[2] == 1


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_stored_register_is_the_distinct_register(spark, data_root, data):
    from veriyol.plans.inputs import register_rows
    from veriyol.sources import read_register

    stored = register_rows(spark, f"{data_root}/{data}")
    plain = read_register(spark, f"{data_root}/{data}").distinct()
    assert stored.exceptAll(plain).count() == 0
    assert plain.exceptAll(stored).count() == 0
    assert register_rows(spark, f"{data_root}/{data}").inputFiles() == stored.inputFiles()


def test_a_statistic_reads_only_its_columns(spark, small_dir):
    from veriyol.plans import population

    plan = population.gender_counts(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<gender:string>" in plan
    assert "hashpartitioning" not in plan


def test_only_the_very_end_of_a_line_is_its_end(spark):
    from veriyol.functions import register as R
    from veriyol.operators import lines as L
    from veriyol.sources.register import parse_register_lines, quarantined_lines

    # Lines made up for the test: only one trailing carriage return is removed.
    lines = spark.createDataFrame([("f", 1, "12\tx\r\r"), ("f", 2, "12\r\r"), ("f", 3, "13\r")],
                                  "file_name string, line_no long, line string")
    assert {(r.uid, r.national_id) for r in parse_register_lines(lines).collect()} == {
        (12, "x\r"), (13, None)}
    assert [r.line_no for r in quarantined_lines(lines).collect()] == [2]
    dates = spark.createDataFrame([("5/3/1990\r",), ("5/3/1990",)], "date_of_birth string")
    assert [r[0] for r in dates.select(R.birth_year()).collect()] == [None, 1990]
    files = spark.createDataFrame([(1, "head\na b \r\na \r")], "file_id long, content string")
    assert [r.projected for r in L.project_fields(files).orderBy("line_no").collect()] == [
        "a\tb", "a\t\r"]


def test_text_jobs_append_files_that_read_back(spark, small_dir):
    from veriyol.plans import host
    from veriyol.session import input_folder

    rows = host.number_lines(spark, small_dir)
    folder = input_folder(spark, "number_lines", small_dir)
    first = spark.read.text(folder).count()
    assert first % rows.count() == 0
    host.number_lines(spark, small_dir)
    assert spark.read.text(folder).count() == first + rows.count()
    one = rows.first().file_id
    written = [r.value for r in spark.read.text(f"{folder}/file_id={one}").collect()]
    expected = [r.numbered for r in rows.where(f"file_id = {one}").orderBy("line_no").collect()]
    assert written[:len(expected)] == expected


def test_generated_tables_do_not_depend_on_partitioning(spark):
    from veriyol.sources.generated import generate_binary_vectors, generate_float_columns

    a = generate_binary_vectors(spark, 200, 48, 4).repartition(7)
    b = generate_binary_vectors(spark, 200, 48, 4).coalesce(1)
    assert a.exceptAll(b).count() == 0
    bits = [x for r in a.collect() for x in r["bits"]]
    assert set(bits) == {0, 1} and 0.4 < sum(bits) / len(bits) < 0.6
    f = generate_float_columns(spark, 100, 0).collect()
    assert all(r["a"] >= 0 and r["a"] == int(r["a"]) for r in f)


def test_raw_dump_text_is_parsed_like_delivery_lines(spark, tmp_path):
    from veriyol.sources.register import read_register_text

    # A made-up two-line dump file: a header and one record.
    header = "\t".join(REGISTER_COLUMNS)
    record = "\t".join(["12", "n", "AYSE", "KAYA"] + [""] * 13)
    path = tmp_path / "dump.tsv"
    path.write_text(header + "\n" + record + "\n#####\n")
    records, quarantine = read_register_text(spark, str(path))
    rows = records.collect()
    assert [(r["uid"], r["first"], r["misc"]) for r in rows] == [(12, "AYSE", None)]
    assert [r["line"] for r in quarantine.collect()] == ["#####"]


def test_write_lines_appends_and_round_trips(spark, tmp_path):
    files = spark.createDataFrame([(1, "a\nb\n")], "file_id long, content string")
    numbered = L.number_lines(files)
    out = str(tmp_path / "lines")
    L.write_lines(numbered, "numbered", out, mode="append")
    L.write_lines(numbered, "numbered", out, mode="append")
    back = sorted(r["value"] for r in spark.read.text(out).collect())
    assert back == sorted(["     1\ta", "     2\tb"] * 2)


def test_register_tsv_with_header_reads_strings(spark, tmp_path):
    from veriyol.sources.register import read_register_tsv

    # A made-up TSV register file with a header line.
    path = tmp_path / "register.tsv"
    path.write_text("uid\tfirst\tgender\n7\tAYSE\tK\n8\t\tE\n")
    rows = read_register_tsv(spark, str(path)).orderBy("uid").collect()
    assert [(r["uid"], r["first"], r["gender"]) for r in rows] == [("7", "AYSE", "K"),
                                                                   ("8", None, "E")]


def test_build_session_reuses_the_active_session(spark):
    from veriyol.session import build_session

    assert build_session() is spark


def test_catalogue_lists_every_job_and_the_runner_writes_results(spark, small_dir, tmp_path):
    from veriyol.__main__ import main
    from veriyol.jobs import catalogue

    names = catalogue()
    assert {"aging_cities", "cosine_lsh_search", "login_alert_stream",
            "register_delta_upsert"} <= set(names)
    assert len(names) >= 75
    out = str(tmp_path / "aging")
    assert main(["aging_cities", small_dir, out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_runner_passes_job_parameters(spark, small_dir, tmp_path):
    from veriyol.__main__ import main

    out = str(tmp_path / "migrants")
    assert main(["place_migrants", small_dir, out, "--params", '{"city": "NO SUCH CITY"}']) == 0
    assert spark.read.parquet(out).count() == 0


def test_directory_sizes_count_directories_only(spark):
    rows = [("/etc", True, 4), ("/etc/a.conf", False, 10), ("/etc/x/y", False, 100), ("/vmlinuz", False, 1000),
            ("/var/log/b/c", False, 7), ("/var/log/b", True, 1), ("/var/log/b", True, 1)]
    listing = spark.createDataFrame([("h", "2026-01-01", *r) for r in rows],
                                    "host string, listed_at string, path string, is_dir boolean, size_bytes long")
    found = [{r.prefix: r["size"] for r in listings.size_by_prefix(listing, depth).collect()} for depth in (1, 2, 3)]
    assert found[0] == {"/": 1122, "/etc": 114, "/var": 8}
    assert found[1] == found[0] | {"/etc/x": 100, "/var/log": 8}
    assert found[2] == found[1] | {"/var/log/b": 8}
