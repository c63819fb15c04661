"""Register ingestion and maintenance jobs.

``register_ingest`` and ``register_delta_upsert`` write their tables to a stable folder per input
set with overwrite semantics, so running them again on the same files leaves the tables as they
were.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from veriyol.operators import register_ops as O
from veriyol.operators.buckets import merge_into_buckets, read_buckets, store_buckets
from veriyol.operators.encoding import encode_categories, number_categories
from veriyol.operators.vectors import add_vectors, vector_total
from veriyol.plans.inputs import register_rows
from veriyol.session import input_signature, job_folder, run_folder, write_once
from veriyol.sources import read_register, read_table, table_path
from veriyol.sources.register import (classify_lines, parse_register_lines, per_file_line_kinds,
                                      quarantined_lines)
from veriyol.sources.tables import REGISTER_COLUMNS
from veriyol.sources.text_files import read_numbered_lines
from veriyol.sources.tsv import read_tsv, write_tsv

LINE_COLUMNS = ["file_name", "extracted_at", "delivered_at", "line_no", "line"]


def _folder(spark: SparkSession, job: str, data_dir: str, tables: list[str]) -> str:
    """Output folder of ``job`` for the current content of ``tables``."""
    sig = input_signature(spark, [table_path(data_dir, t) for t in tables])
    return f"{job_folder(spark, job)}/{sig}"


def register_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed register rows from the delivery lines; other lines are kept in quarantine.

    Both tables are written once per input content; running again on the same files returns
    the stored tables unchanged."""
    lines = read_table(spark, data_dir, "dump_lines", LINE_COLUMNS)

    def write(target: str) -> None:
        parse_register_lines(lines).write.parquet(f"{target}/register")
        quarantined_lines(lines).write.parquet(f"{target}/quarantine")

    done = write_once(spark, _folder(spark, "register_ingest", data_dir, ["dump_lines"]), write)
    return spark.read.parquet(f"{done}/register")


def load_register_files(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the raw delivery files under ``path``, one file in each folder ``file_name=...``:
    its number, first byte, kind, and the uid of records.

    The records are stored as a typed table and the rejected lines in quarantine, both with the place that
    they come from, once for the same files."""
    lines = read_numbered_lines(spark, path, ("file_name",))

    def write(target: str) -> None:
        parse_register_lines(lines).write.parquet(f"{target}/register")
        quarantined_lines(lines).write.parquet(f"{target}/quarantine")

    write_once(spark, f"{job_folder(spark, 'register_files')}/{input_signature(spark, [path])}", write)
    return classify_lines(lines).select("file_name", "line_no", "start_byte", "kind", "uid")


def register_delta_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register with every delivered change applied: each uid holds its latest extract."""
    # Copies in the register collapse in the merge's per-uid maximum; no separate distinct.
    base = read_register(spark, data_dir)
    lines = read_table(spark, data_dir, "dump_lines", LINE_COLUMNS)
    changes = parse_register_lines(lines, ("file_name", "line_no", "extracted_at",
                                           "delivered_at"))
    merged = O.merge_changes(base, changes)
    folder = _folder(spark, "register_delta_upsert", data_dir, ["citizens", "dump_lines"])
    done = write_once(spark, folder, lambda target: merged.write.parquet(f"{target}/register"))
    return spark.read.parquet(f"{done}/register")


def register_bucket_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register with every delivered change applied, kept in buckets by uid: only buckets with a
    delivered uid are read and written again."""
    def apply(target: str) -> None:
        store_buckets(read_register(spark, data_dir), f"{target}/register")
        merge_into_buckets(parse_register_lines(
            read_table(spark, data_dir, "dump_lines", LINE_COLUMNS),
            ("file_name", "line_no", "extracted_at", "delivered_at")), f"{target}/register")

    folder = _folder(spark, "register_bucket_merge", data_dir, ["citizens", "dump_lines"])
    done = write_once(spark, folder, apply)
    return read_buckets(spark, f"{done}/register").select(*REGISTER_COLUMNS, "extracted_at")


def register_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows affected by each kind of data-quality problem, per field."""
    return O.quality_report(read_register(spark, data_dir))


def duplicate_citizens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uids in more than one row, with rows and distinct versions."""
    return O.duplicate_uids(read_register(spark, data_dir))


def vector_add_and_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element-wise a + b in 32-bit floats, written as (idx, c), and its total in double."""
    pairs = read_table(spark, data_dir, "vector_pairs", ["idx", "a", "b"])
    added = add_vectors(pairs)
    added.write.parquet(run_folder(spark, "vector_add_and_sum"))
    return vector_total(added)


def register_line_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per delivery file and kind (header, record, quarantine), with the file's extract
    time; the kinds of a file add up to its lines."""
    lines = read_table(spark, data_dir, "dump_lines", LINE_COLUMNS)
    return per_file_line_kinds(lines)


def register_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each uid that delivered files changed, in extract order: the register
    rows first, then each delivered record line."""
    lines = read_table(spark, data_dir, "dump_lines", LINE_COLUMNS)
    changes = parse_register_lines(lines, ("file_name", "line_no", "extracted_at",
                                           "delivered_at"))
    return O.change_history(read_register(spark, data_dir), changes)


def city_population_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly opening count, additions, arrivals, departures and closing count of every city."""
    lines = read_table(spark, data_dir, "dump_lines", LINE_COLUMNS)
    return O.population_accounts(read_register(spark, data_dir),
                                 parse_register_lines(lines, O.CHANGE_ORDER))


def register_tsv_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register exported as tab-separated files with a header line, as read back from them."""
    register = read_register(spark, data_dir)
    path = run_folder(spark, "register_tsv")
    write_tsv(register, path)
    return read_tsv(spark, path, ", ".join(f"`{c}` {kind}" for c, kind in register.dtypes))


def register_feature_encoding(
        spark: SparkSession, data_dir: str,
        columns: Sequence[str] = ("address_district", "address_neighborhood", "first")) -> DataFrame:
    """Indicator features of every delivered record, by the categories of the register.

    The numbering of the register's categories is stored once for the same register and columns, and
    delivered records never change it."""
    tag = hashlib.sha1("\n".join(columns).encode()).hexdigest()[:12]
    folder = _folder(spark, "category_numbering", data_dir, ["citizens"]) + f"-{tag}"
    stored = write_once(spark, folder, lambda target: number_categories(
        register_rows(spark, data_dir), columns).write.parquet(f"{target}/numbering"))
    records = parse_register_lines(read_table(spark, data_dir, "dump_lines", LINE_COLUMNS))
    encoded = encode_categories(records.select("file_name", "line_no", "uid", *columns),
                                spark.read.parquet(f"{stored}/numbering"), columns)
    return encoded.select("file_name", "line_no", "uid", "size", "positions", "unseen")
