from pyspark.sql import functions as F

from veriyol.operators import logins as LG
from veriyol.sources.register import parse_register_lines
from veriyol.streaming import jobs as J


def _deliver(spark, src, name, dest, part):
    """Copy the ``part``-th third of table ``name`` into ``dest`` as a new file."""
    df = spark.read.parquet(f"{src}/{name}.parquet")
    key = F.abs(F.xxhash64(*df.columns)) % 3
    df.where(key == part).coalesce(1).write.mode("overwrite").parquet(
        f"{dest}/_stage{part}")
    import glob
    import shutil
    for i, f in enumerate(sorted(glob.glob(f"{dest}/_stage{part}/*.parquet"))):
        shutil.copy(f, f"{dest}/{name}.parquet.{part}{i}")


def test_login_alerts_survive_restart_and_late_rows(spark, medium_dir, tmp_path):
    dest = str(tmp_path / "arrivals")
    import os
    os.makedirs(dest)
    _deliver(spark, medium_dir, "logins", dest, 0)
    _deliver(spark, medium_dir, "logins", dest, 1)
    first = J.login_alert_stream(spark, dest)
    assert first.count() > 0
    _deliver(spark, medium_dir, "logins", dest, 2)
    _deliver(spark, medium_dir, "logins", dest, 1)  # a repeated delivery counts once
    final = J.login_alert_stream(spark, dest)
    want = LG.login_alert(spark.read.parquet(f"{medium_dir}/logins.parquet"))
    cols = want.columns
    assert final.select(*cols).exceptAll(want).count() == 0
    assert want.exceptAll(final.select(*cols)).count() == 0


def test_register_stream_equals_batch_parse(spark, medium_dir, tmp_path):
    dest = str(tmp_path / "lines")
    import os
    os.makedirs(dest)
    for part in range(2):
        _deliver(spark, medium_dir, "dump_lines", dest, part)
    J.register_stream_ingest(spark, dest)
    _deliver(spark, medium_dir, "dump_lines", dest, 2)
    got = J.register_stream_ingest(spark, dest)
    want = parse_register_lines(spark.read.parquet(f"{medium_dir}/dump_lines.parquet"))
    assert got.select(*want.columns).exceptAll(want).count() == 0
    assert want.exceptAll(got.select(*want.columns)).count() == 0


def test_streaming_search_answers_each_request_once(spark, medium_dir, tmp_path):
    import glob
    import os
    import shutil

    from veriyol.plans import search

    dest = str(tmp_path / "requests")
    os.makedirs(dest)
    for name in ("bit_vectors", "image_features"):
        for f in glob.glob(f"{medium_dir}/{name}.parquet"):
            shutil.copy(f, dest)
    _deliver(spark, medium_dir, "search_queries", dest, 0)
    J.streaming_similarity_search(spark, dest)
    _deliver(spark, medium_dir, "search_queries", dest, 1)
    _deliver(spark, medium_dir, "search_queries", dest, 0)  # retried requests arrive again
    _deliver(spark, medium_dir, "search_queries", dest, 2)
    got = J.streaming_similarity_search(spark, dest)
    want = (search.jaccard_lsh_search(spark, medium_dir).withColumn("space", F.lit("bits"))
            .unionByName(search.cosine_lsh_search(spark, medium_dir)
                         .withColumn("space", F.lit("features"))))
    cols = ["space", "query_id", "rank", "id", "distance"]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(got.select(*cols)).count() == 0


def test_write_once_jobs_return_unchanged_tables(spark, medium_dir):
    from veriyol.plans import register

    first = register.register_ingest(spark, medium_dir)
    second = register.register_ingest(spark, medium_dir)
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    files_first = sorted(first.inputFiles())
    assert files_first == sorted(second.inputFiles())


def test_stream_reads_a_table_stored_as_a_folder(spark, medium_dir, tmp_path):
    from veriyol.operators import logins as LG

    dest = str(tmp_path / "folder_tables")
    spark.read.parquet(f"{medium_dir}/logins.parquet").repartition(3).write.parquet(
        f"{dest}/logins.parquet")
    got = J.login_alert_stream(spark, dest)
    want = LG.login_alert(spark.read.parquet(f"{medium_dir}/logins.parquet"))
    assert got.select(*want.columns).exceptAll(want).count() == 0
    assert want.exceptAll(got.select(*want.columns)).count() == 0


def test_a_delivery_with_an_old_timestamp_is_not_skipped(spark, medium_dir, tmp_path):
    import glob
    import os

    from veriyol.sources.register import parse_register_lines

    dest = str(tmp_path / "old_files")
    os.makedirs(dest)
    _deliver(spark, medium_dir, "dump_lines", dest, 0)
    J.register_stream_ingest(spark, dest)
    _deliver(spark, medium_dir, "dump_lines", dest, 1)
    _deliver(spark, medium_dir, "dump_lines", dest, 2)
    for f in glob.glob(f"{dest}/dump_lines.parquet.1*"):
        os.utime(f, (0, 0))  # made to look delivered long ago
    got = J.register_stream_ingest(spark, dest)
    want = parse_register_lines(spark.read.parquet(f"{medium_dir}/dump_lines.parquet"))
    assert got.select(*want.columns).exceptAll(want).count() == 0
    assert want.exceptAll(got.select(*want.columns)).count() == 0


def test_a_replayed_batch_is_stored_once(spark, tmp_path):
    from veriyol.streaming.common import store_batch, stored_batches

    rows = spark.range(5)
    for _ in range(2):  # the second time stands for a batch whose commit was lost
        store_batch(rows, str(tmp_path), "numbers", 0)
    rows.write.parquet(f"{tmp_path}/numbers/batch-1/attempt-broken")  # written, never completed
    stored = stored_batches(spark, str(tmp_path), "numbers")
    assert sorted((r.id, r.batch_id) for r in stored.collect()) == [(i, 0) for i in range(5)]
