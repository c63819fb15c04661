"""Jobs over host data: text files, file listings and login snapshots.

Jobs whose purpose is to produce files (numbered listings, combined documents, lower-cased
copies) append to a folder of their own for each input below the session's output root, and return
the same rows as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veriyol.operators import lines as L
from veriyol.operators import listings as FL
from veriyol.operators import logins as LG
from veriyol.session import input_folder
from veriyol.sources import read_table

TEXT_COLUMNS = ["file_id", "host", "path", "content"]
LISTING_COLUMNS = ["host", "path", "is_dir", "size_bytes", "modified_at", "listed_at"]


def _text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_files", TEXT_COLUMNS)


def _listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_listing", LISTING_COLUMNS)


def number_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered listing of every text file, also written as text, one folder per file."""
    numbered = L.number_lines(_text_files(spark, data_dir))
    L.write_text_per_key(numbered, "file_id", ["line_no"], "numbered",
                         input_folder(spark, "number_lines", data_dir), together=True)
    return numbered


def append_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each host's files appended into one document, also written as text per host."""
    combined = L.append_lines(_text_files(spark, data_dir))
    L.write_text_per_key(combined, "host", ["position"], "line",
                         input_folder(spark, "append_lines", data_dir))
    return combined


def slice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines 6 to 10 of every text file."""
    return L.slice_lines(_text_files(spark, data_dir), 6, 10)


def grep_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines containing 'url' with one line of context on each side."""
    return L.grep_context(_text_files(spark, data_dir), "url", 1)


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """First two whitespace-separated fields of every line after each file's first line."""
    return L.project_fields(_text_files(spark, data_dir), (1, 2), 1)


def lowercase_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """ASCII-lower-cased copy of every text file, also written as text, one folder per file."""
    lowered = L.lowercase_ascii(_text_files(spark, data_dir))
    one_file = F.regexp_replace("content", r"\n\z", "").alias("content")
    lowered.select("file_id", one_file).write.mode("append").partitionBy("file_id").text(
        input_folder(spark, "lowercase_text", data_dir))
    return lowered


def filter_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed file names matching the pattern '.txt'."""
    return FL.filter_names(_listing(spark, data_dir), ".txt")


def recent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries modified within the ten days before their listing."""
    return FL.recent_entries(_listing(spark, data_dir), 10)


def size_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursive size of every top-level directory and of each host."""
    return FL.size_by_prefix(_listing(spark, data_dir), 1)


def conf_size_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and total size of the '.conf' files directly inside /etc, per host."""
    return FL.suffix_size_total(_listing(spark, data_dir), "/etc", ".conf")


def largest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three largest top-level entries of each host."""
    return FL.largest_entries(_listing(spark, data_dir), 3)


def login_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots with more than three distinct users alert; others list their sessions."""
    logins = read_table(spark, data_dir, "logins", ["host", "snapshot_at", "user_name",
                                                    "terminal"])
    return LG.login_alert(logins, 3)
