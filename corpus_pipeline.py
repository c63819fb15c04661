"""Clean a text corpus in five stages, each of which works on all that the one before it kept.

A stage is a function of ``(spark, docs, data_dir)``: ``docs`` are the documents so far and
``data_dir`` holds the other stored tables. ``run`` writes the result of every stage as Parquet and
reads it back for the next one, so a lost executor never costs more than the stage at hand.

Ids may be null or repeat, so stages that compare documents tell rows apart by their place in the
stored files; ``docs`` must therefore be read from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veriyol.llm import bpe, decontamination, exact_dedup, jobs, near_dedup, toxicity
from veriyol.llm.rows import number_rows
from veriyol.session import materialize
from veriyol.sources import read_table


def without_rows(numbered: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of ``numbered`` whose ``_stored_row`` is not in ``dropped``."""
    return numbered.drop("_stored_key").join(dropped, "_stored_row", "left_anti").drop("_stored_row")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is under one half."""
    grammar = toxicity.fit_grammar(docs, jobs.toxicity_labels(spark, data_dir))
    return docs.where(toxicity.toxicity(F.col("text"), grammar) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of equal texts."""
    numbered = number_rows(docs)
    copies = exact_dedup.exact_duplicates(numbered, key="_stored_key").where("not kept")
    return without_rows(numbered, copies.select("_stored_key._stored_row"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of every near-duplicate group."""
    numbered = number_rows(docs)
    copies = (near_dedup.near_duplicates(numbered, shingle=3, max_bits=2, key="_stored_key")
              .where("doc_id != component_id"))
    return without_rows(numbered, copies.select("doc_id._stored_row"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of ten words from the benchmark."""
    numbered = number_rows(docs)
    leaks = decontamination.contamination(
        numbered.select(F.col("_stored_row").alias("doc_id"), "text"),
        read_table(spark, data_dir, "benchmark"))
    return without_rows(numbered, leaks.select(F.col("doc_id").alias("_stored_row")))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document; ``exact`` says that they decode to its text."""
    ranks = spark.sparkContext.broadcast(
        jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken").read_bytes())
    body = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select("doc_id", "text", bpe.encode(F.col("text"), ranks).alias("ids")).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
        (bpe.decode(F.col("ids"), ranks) == body).alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return what the last one gives."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
