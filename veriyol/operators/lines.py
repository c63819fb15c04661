"""Line operators over text files stored one file per row (``file_id``, ``host``, ``path``,
``content``).

A file's lines are the pieces of its content between '\\n' characters: a '\\r' stays part of its
line, a final '\\n' adds no line, and empty content has none. All of a file's lines live in its
own row, so numbering, slicing and context search work on the split array inside that row with
Spark's array functions: none of them needs a shuffle or a window. Only the per-host operators
(``append_lines``) shuffle, and then only one small row per file.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veriyol.operators.common import running_total

# The 26 ASCII capitals and their lower-case forms, the only letters ``lowercase_ascii`` maps.
ASCII_UPPER = string.ascii_uppercase
ASCII_LOWER = string.ascii_lowercase


def line_array(content: str | Column = "content") -> Column:
    """The lines of ``content`` as an array, by the rules above."""
    c = F.col(content) if isinstance(content, str) else content
    body = F.when(c.endswith(F.lit("\n")), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)
    return F.when(c == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(body, "\n", -1))


def number_lines(files: DataFrame) -> DataFrame:
    """One row per line: ``file_id``, ``line_no`` from 1, the line, and the numbered form
    (number right-aligned in six characters, a tab, the line)."""
    exploded = files.select("file_id", F.posexplode(line_array()).alias("pos", "line"))
    return exploded.select(
        "file_id", (F.col("pos") + 1).cast("int").alias("line_no"), "line",
        F.format_string("%6d\t%s", F.col("pos") + 1, F.col("line")).alias("numbered"))


def slice_lines(files: DataFrame, first: int = 6, last: int = 10) -> DataFrame:
    """Lines ``first`` to ``last`` (inclusive) of every file; shorter files give what they have.

    The range is cut from the array before exploding, so only the wanted lines become rows.
    """
    part = F.slice(line_array(), first, last - first + 1)
    return files.select("file_id", F.posexplode(part).alias("pos", "line")).select(
        "file_id", (F.col("pos") + first).cast("int").alias("line_no"), "line")


def near_flags(hits: Column, context: int) -> Column:
    """For a boolean array, true where some element within ``context`` positions is true.

    Each shift is a slice padded with false, OR-ed element by element; no per-position
    sub-arrays are built."""
    n = F.size(hits)
    flags = hits
    for d in range(1, context + 1):
        pad = F.array_repeat(F.lit(False), d)
        rest = F.greatest(n - d, F.lit(0))
        before = F.concat(pad, F.slice(hits, F.lit(1), rest))
        after = F.concat(F.slice(hits, F.lit(d + 1), rest), pad)
        flags = F.zip_with(flags, before, lambda a, b: a | b)
        flags = F.zip_with(flags, after, lambda a, b: a | b)
    return F.slice(flags, F.lit(1), n)


def grep_context(files: DataFrame, needle: str = "url", context: int = 1) -> DataFrame:
    """Lines containing ``needle`` (case-sensitive) and the ``context`` lines around each match,
    each line once, with ``is_match``. Files without a match are dropped before any line is
    exploded."""
    with_hits = (files.select("file_id", line_array().alias("lines"))
                 .withColumn("hits", F.transform("lines", lambda x: F.contains(x, F.lit(needle))))
                 .where(F.array_contains("hits", True)))
    zipped = with_hits.select("file_id", F.posexplode(F.arrays_zip(
        F.col("lines").alias("line"), F.col("hits").alias("is_match"),
        near_flags(F.col("hits"), context).alias("near"))).alias("pos", "z"))
    return zipped.where(F.col("z.near")).select(
        "file_id", (F.col("pos") + 1).cast("int").alias("line_no"),
        F.col("z.line").alias("line"), F.col("z.is_match").alias("is_match"))


def project_fields(files: DataFrame, fields=(1, 2), skip: int = 1) -> DataFrame:
    """For every line after the first ``skip`` lines: the chosen whitespace-separated fields
    (runs of spaces and tabs, ends ignored) joined by tabs; a missing field is empty."""
    exploded = files.select("file_id", F.posexplode(line_array()).alias("pos", "line")).where(
        F.col("pos") >= skip)
    cut = F.split(F.regexp_replace("line", r"\A[ \t]+|[ \t]+\z", ""), r"[ \t]+", -1)
    picked = [F.coalesce(F.get(cut, f - 1), F.lit("")) for f in fields]
    return exploded.select("file_id", (F.col("pos") + 1).cast("int").alias("line_no"),
                           F.concat_ws("\t", *picked).alias("projected"))


def lowercase_ascii(files: DataFrame) -> DataFrame:
    """Content with A-Z replaced by a-z; every other character unchanged."""
    return files.select("file_id", F.translate("content", ASCII_UPPER, ASCII_LOWER)
                        .alias("content"))


def append_lines(files: DataFrame) -> DataFrame:
    """Each host's files appended in order of path then file_id: one row per line with its
    position in the host's combined document, counted from 1 without gaps.

    Offsets are running totals of line counts over one narrow row per file (host, path,
    file_id, line count), computed without putting a large host into one task; the file
    contents never travel through that computation. Each file then explodes its own lines with
    its offset added.
    """
    counts = files.select("host", "path", "file_id", F.size(line_array()).alias("n_lines"))
    offsets = running_total(counts, ["host"], ["path", "file_id"], "n_lines", "offset").select(
        "file_id", "offset")
    joined = files.select("file_id", "host", line_array().alias("lines")).join(offsets,
                                                                                "file_id")
    exploded = joined.select("host", "file_id", "offset",
                             F.posexplode("lines").alias("pos", "line"))
    return exploded.select("host", (F.col("offset") + F.col("pos") + 1).alias("position"),
                           "file_id", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def write_text_per_key(df: DataFrame, key: str, order: list[str], value: str, path: str,
                       mode: str = "append", together: bool = False) -> None:
    """Write ``value`` as text lines, one folder per ``key``, in ``order`` inside each folder.

    The rows are split by ranges of ``key`` and ``order``, so a large key is written by many tasks,
    and its files follow each other by name. ``together`` says that the rows of a key already lie
    in one task, in which case nothing is shuffled.
    """
    rest = [c for c in order if c != key]
    rows = df.select(key, *rest, value)
    rows = rows if together else rows.repartitionByRange(key, *rest)
    (rows.sortWithinPartitions(key, *rest).select(key, value)
     .write.mode(mode).partitionBy(key).text(path))


def write_lines(df: DataFrame, column: str, path: str, mode: str = "append") -> None:
    """Write one text line per row from ``column``; ``mode`` 'append' adds to what is there."""
    df.select(column).write.mode(mode).text(path)
