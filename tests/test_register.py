import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, duckdb_frame
from veriyol.operators import register_ops as O
from veriyol.plans import register as plans
from veriyol.plans import register_sql as sql
from veriyol.sources.register import line_kinds, parse_register_lines, quarantined_lines
from veriyol.sources.tables import REGISTER_COLUMNS


@pytest.mark.parametrize("job", ["register_ingest", "register_delta_upsert", "register_bucket_merge",
                                 "city_population_accounts", "duplicate_citizens", "vector_add_and_sum",
                                 "register_line_kinds", "register_change_history", "register_tsv_exchange",
                                 "register_feature_encoding"])
def test_matches_expected_sql(spark, medium_dir, job):
    assert_same_rows(getattr(plans, job)(spark, medium_dir), getattr(sql, job.upper()),
                     medium_dir)


def test_parser_edge_cases(spark):
    # Delivery lines made up for the test: a header, a short row, a quoted surname, a
    # trailing carriage return, an 18th field, junk and a blank line.
    full = ["7", "n", "ANA", '"KAYA', "m", "f", "K", "b", "5/3/2009", "rc", "rd", "ac", "ad",
            "an", "st", "1", "x"]
    lines = [
        ("f1", 1, "\t".join(REGISTER_COLUMNS)),
        ("f1", 2, "\t".join(full) + "\r"),
        ("f1", 3, "8\tn2\tALI"),
        ("f1", 4, "\t".join(full + ["extra"])),
        ("f1", 5, "#####"),
        ("f1", 6, ""),
        ("f1", 7, "uid;first;last"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    rec = {r["line_no"]: r for r in parse_register_lines(df).collect()}
    assert set(rec) == {2, 3, 4}
    assert rec[2]["misc"] == "x" and rec[2]["last"] == '"KAYA'
    assert rec[3]["first"] == "ALI" and rec[3]["gender"] is None
    assert rec[4]["misc"] == "x"
    assert {r["line_no"] for r in quarantined_lines(df).collect()} == {5, 6, 7}
    kinds = {r["kind"]: r["n"] for r in line_kinds(df).collect()}
    assert kinds == {"header": 1, "record": 3, "quarantine": 3}


def test_merge_is_order_independent_and_idempotent(spark, medium_dir):
    base = spark.read.parquet(f"{medium_dir}/citizens.parquet").distinct()
    lines = spark.read.parquet(f"{medium_dir}/dump_lines.parquet")
    changes = parse_register_lines(lines, ("file_name", "line_no", "extracted_at",
                                           "delivered_at"))
    once = O.merge_changes(base, changes)
    files = [r[0] for r in changes.select("file_name").distinct().orderBy(F.desc("file_name"))
             .collect()]
    step = base
    for name in files:  # apply files one by one, in reverse name order
        step = O.merge_changes(step, changes.where(F.col("file_name") == name)).checkpoint()
    twice = O.merge_changes(once, changes)
    cols = once.columns
    assert once.select(*cols).exceptAll(step.select(*cols)).count() == 0
    assert once.select(*cols).exceptAll(twice.select(*cols)).count() == 0
    assert once.count() == once.select("uid").distinct().count()


def test_quality_report_counts(spark, medium_dir):
    got = {(r["field"], r["problem"]): r["n"]
           for r in plans.register_quality_report(spark, medium_dir).collect()}
    want = duckdb_frame("""
      SELECT count(*) FILTER (WHERE gender IS NULL) AS gender_null,
             count(*) FILTER (WHERE last <> trim(last)) AS last_padded,
             count(*) FILTER (WHERE last <> nfc_normalize(last)) AS last_nfc,
             count(*) FILTER (WHERE gender NOT IN ('E', 'K')) AS bad_gender,
             count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM citizens)) AS repeated
      FROM citizens""", medium_dir).iloc[0]
    assert got.get(("gender", "null"), 0) == want.gender_null
    assert got.get(("last", "padded"), 0) == want.last_padded
    assert got.get(("last", "not_nfc"), 0) == want.last_nfc
    assert got.get(("gender", "bad_gender"), 0) == want.bad_gender
    assert got.get(("*", "repeated_row"), 0) == want.repeated
    assert all(n > 0 for n in got.values())


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_quality_report_matches_expected_sql(spark, data_root, data):
    folder = f"{data_root}/{data}"
    assert_same_rows(plans.register_quality_report(spark, folder),
                     sql.REGISTER_QUALITY_REPORT, folder)
