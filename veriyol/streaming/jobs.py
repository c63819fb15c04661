"""Structured Streaming jobs: login alerts, register ingestion and similarity search.

Each job reads its table as a file stream, keeps its progress in a checkpoint folder that
survives restarts, and returns the current result table once everything available has been
processed. None of them uses a watermark: late rows are always applied, so state (distinct
session pairs, answered query ids) is kept for the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veriyol.operators import logins as LG
from veriyol.operators import lsh as H
from veriyol.operators.lsh_store import build_and_store, index_path, load_family_or_none
from veriyol.plans.search import corpus_for, family, sign_column_for
from veriyol.sources import vectors as SV
from veriyol.sources.register import parse_register_lines, quarantined_lines
from veriyol.streaming.common import (run_available, store_batch, stored_batches, stream_folder,
                                      stream_table)

SNAPSHOT = ["host", "snapshot_at"]


def latest_per_key(df: DataFrame, keys: list[str], order_col: str = "batch_id") -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.desc(order_col))
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def login_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login alerts kept current as snapshot rows arrive, late and repeated rows included.

    The state store keeps the distinct users and sessions of every snapshot, so a micro-batch adds its own
    rows to them and never reads what earlier batches stored. Its updated snapshots are appended to a log,
    whose current state is the latest row of each snapshot.
    """
    # The name says what the checkpoint holds, so progress of a different kind is never resumed.
    folder = stream_folder(spark, "login_alert_state", data_dir)
    snapshots = LG.alerts_from_sets(stream_table(spark, data_dir, "logins"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        store_batch(batch, folder, "alerts", batch_id)

    run_available(snapshots, handler=handle, checkpoint=f"{folder}/checkpoint", mode="update")
    log = stored_batches(spark, folder, "alerts")
    if log is None:
        return spark.createDataFrame(
            [], "host string, snapshot_at timestamp, n_users bigint, alert boolean, "
                "sessions array<string>")
    return latest_per_key(log, SNAPSHOT).select(*SNAPSHOT, "n_users", "alert", "sessions")


def register_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register delivery lines parsed as they arrive; non-record lines go to quarantine."""
    folder = stream_folder(spark, "register_stream_ingest", data_dir)
    stream = stream_table(spark, data_dir, "dump_lines")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        store_batch(parse_register_lines(batch), folder, "register", batch_id)
        store_batch(quarantined_lines(batch), folder, "quarantine", batch_id)
        batch.unpersist()

    run_available(stream, handle, f"{folder}/checkpoint")
    register = stored_batches(spark, folder, "register")
    if register is None:
        return parse_register_lines(spark.read.parquet(f"{data_dir}/dump_lines.parquet")
                                    .limit(0))
    return register.drop("batch_id")


SEARCH_SPACES = (("bits", "jaccard"), ("features", "cosine"))


def streaming_similarity_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer search requests as they arrive: binary ones by Jaccard, float ones by cosine,
    against indexes built once and stored with their hash parameters.

    Retried requests are answered once: the stream drops repeated query ids with Spark's
    streaming de-duplication before any search runs.
    """
    folder = stream_folder(spark, "streaming_similarity_search", data_dir)
    names = [name for _, name in SEARCH_SPACES]
    index_root = build_and_store(spark, f"{folder}/index",
                                 {n: (family(n), corpus_for(spark, data_dir, n),
                                      sign_column_for(n)) for n in names})
    families = {n: load_family_or_none(spark, index_root, n) for n in names}

    stream = stream_table(spark, data_dir, "search_queries").dropDuplicates(["query_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        parts = []
        for space, name in SEARCH_SPACES:
            queries = (SV.bits_requests(batch) if space == "bits"
                       else SV.feature_requests(batch))
            res = H.lsh_search(families[name], None, queries,
                               items=spark.read.parquet(index_path(index_root, name)))
            parts.append(res.select(F.lit(space).alias("space"), "query_id", "rank", "id",
                                    "distance"))
        store_batch(parts[0].unionByName(parts[1]), folder, "answers", batch_id)
        batch.unpersist()

    run_available(stream, handle, f"{folder}/checkpoint")
    answers = stored_batches(spark, folder, "answers")
    if answers is None:
        return spark.createDataFrame(
            [], "space string, query_id long, rank int, id long, distance double")
    return answers.drop("batch_id")
