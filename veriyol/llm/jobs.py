"""The corpus jobs: each applies one operator to the stored tables with production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veriyol.llm import (alignment, bpe, decontamination, exact_dedup, language_id, license_scan,
                         manifest, near_dedup, personal_data, quality, sharding, token_files, toxicity)
from veriyol.llm.rows import number_rows
from veriyol.llm.text import fold, words
from veriyol.session import materialize, run_folder
from veriyol.sources import read_table


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """A tokenizer file, read on the driver; ``folder`` defaults to the one TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards, and where each would be with nine."""
    return sharding.shard_documents(read_table(spark, data_dir, "documents"), shards=8)


def document_token_ids(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Place, number and checksum of every document's ids, as read back from the token files."""
    path = run_folder(spark, "token_files")
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), path,
        tokenizer_file("word_bpe_49k.json", folder).read_text(encoding="utf-8"))
    return token_files.read_token_files(spark, path).select(
        F.col("key").alias("doc_id"), "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of every document, and which of them stays: exactly one row of each
    group, also where ids are null or repeat."""
    numbered = number_rows(read_table(spark, data_dir, "documents"))
    return exact_dedup.exact_duplicates(numbered, key="_stored_key").select(
        "_stored_key.doc_id", F.col("keep_id.doc_id").alias("keep_id"), "group_size", "kept", "text_sha256")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that every document names."""
    return (read_table(spark, data_dir, "documents")
            .select("doc_id", license_scan.scan_licenses(F.col("text")).alias("found"))
            .select("doc_id", "found.*").drop("detections"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, max_bits=2)


def toxicity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity labels of the documents that may be learned from (four of five)."""
    return (read_table(spark, data_dir, "labels").where(fold(F.col("doc_id"), 5) != 0)
            .select("doc_id", F.col("toxic").alias("label")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fifth."""
    documents = read_table(spark, data_dir, "documents")
    grammar = toxicity.fit_grammar(documents, toxicity_labels(spark, data_dir))
    return (documents.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"),
                             toxicity.toxicity(F.col("text"), grammar).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in benchmark passages of ten words or more.

    Each stored row is searched by itself, so a passage is never put together from rows that share an
    id, and rows without an id are searched too.
    """
    documents = number_rows(read_table(spark, data_dir, "documents"))
    found = decontamination.contamination(
        documents.select(F.col("_stored_row").alias("doc_id"), "text"),
        read_table(spark, data_dir, "benchmark")).withColumnRenamed("doc_id", "_stored_row")
    counted = documents.select(
        "_stored_row", "doc_id", F.coalesce(F.size(words(F.col("text"))), F.lit(0)).cast("long").alias("n_words"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return counted.join(found, "_stored_row", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the two thirds that are not held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    profiles = language_id.fit_profiles(documents.where(~held_out).select("doc_id", "text", "lang"))
    return documents.select(
        "doc_id", held_out.alias("held_out"),
        language_id.identify_language(F.col("text"), profiles).alias("found")).select(
        "doc_id", "held_out", "found.*")


def document_byte_tokens(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Checksums of every document's byte-level BPE ids, and of the text decoded from them."""
    ranks = spark.sparkContext.broadcast(
        tokenizer_file("byte_bpe_multi_50k.tiktoken", folder).read_bytes())
    return (read_table(spark, data_dir, "documents")
            .select("doc_id", bpe.encode(F.col("text"), ranks).alias("ids"))
            .select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"),
                    F.sha2(bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: its own evidence, its source, and its language in that source."""
    documents = read_table(spark, data_dir, "documents")
    labels = (read_table(spark, data_dir, "labels").where(fold(F.col("doc_id"), 5) != 0)
              .select("doc_id", F.col("quality").alias("label")))
    weights = quality.fit_classifier(documents, labels)
    return (quality.score_quality(documents, weights, F.col("source"), F.col("lang"))
            .withColumn("held_out", fold(F.col("doc_id"), 5) == 0)
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle leaf, roots and proof of every document, and whether the proof still holds after the
    ``n_chars`` of about one document in seven was changed."""
    documents = read_table(spark, data_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.lit(False))
    n_chars = F.when(changed, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    leaf = manifest.leaf_digest([F.col(f) for f in fields])
    found = manifest.leaf_digest([n_chars if f == "n_chars" else F.col(f) for f in fields])
    rows = documents.select("doc_id", "lang", leaf.alias("leaf"), found.alias("found"))
    return (manifest.build_manifest(rows, "doc_id", "lang", "leaf")
            .withColumn("folded_root", manifest.fold(F.col("found"), F.col("path")))
            .select("doc_id", "leaf", "subroot", "root",
                    F.sha2(manifest.proof(F.col("path")).cast("binary"), 256).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))


def document_alignment(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary match in every document, and how common the
    linked pairs of ids are in all documents."""
    ranks, model = (spark.sparkContext.broadcast(tokenizer_file(name, folder).read_bytes())
                    for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    aligned = materialize(alignment.align_documents(
        read_table(spark, data_dir, "documents"), lambda: alignment.byte_level_encoder(ranks.value),
        lambda: alignment.piece_encoder(model.value)))
    counts = alignment.pair_counts(aligned, len(alignment.piece_encoder(model.value).pieces))
    return alignment.score_links(aligned, counts).withColumnsRenamed({"n_left": "n_a", "n_right": "n_b"}).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and checksum of the plain spans, and all spans."""
    found = read_table(spark, data_dir, "documents").select(
        "doc_id", personal_data.personal_data(F.col("text")).alias("found"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    plain = F.filter("found", lambda s: ~s["disguised"])

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(written(plain).cast("binary"), 256).alias("base_sha256"),
                        written(F.col("found")).alias("spans"))
