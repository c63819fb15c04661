"""Text files read with the exact number and byte position of every line.

Large files are cut into splits that tasks read on their own, so no task knows how many lines come before
its first one. Lines are therefore counted per split first, the counts become offsets, and the lines are then
numbered inside their split as they are read. The text itself is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Bytes of a mark at the start of a file that says how the text is encoded; Spark leaves it out.
ORDER_MARK = 3


def _number_in_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to every line how many lines and bytes of its split come before it."""
    split, lines, size = None, 0, 0
    for batch in batches:
        rows = len(batch)
        if not rows:
            continue
        start = batch.column("split").to_numpy()
        file = batch.column("file").dictionary_encode().indices.to_numpy()
        new = np.flatnonzero((np.diff(start) != 0) | (np.diff(file) != 0)) + 1
        first = np.concatenate([[0], new])
        name = (batch.column("file")[0].as_py(), int(start[0]))
        if name != split:
            lines = size = 0
        length = batch.column("length").to_numpy()
        before = np.cumsum(length) - length
        run = np.repeat(np.arange(len(first)), np.diff(np.append(first, rows)))
        at, offset = np.arange(rows) - first[run], before - before[first[run]]
        at[run == 0] += lines
        offset[run == 0] += size
        yield batch.append_column("at", pa.array(at)).append_column("offset", pa.array(offset))
        split = batch.column("file")[rows - 1].as_py(), int(start[-1])
        lines, size = int(at[-1]) + 1, int(offset[-1] + length[-1])


def read_numbered_lines(spark: SparkSession, path: str, folders: tuple[str, ...] = ()) -> DataFrame:
    """``file`` (its path), ``line_no`` (from 1), ``start_byte`` (bytes of the file before the line) and
    ``line`` of every line under ``path``, and the text columns ``folders`` that its folders are named after.

    Only a line feed ends a line; a carriage return is part of it. Blank lines count. The result does not
    depend on how files are cut into splits. Of compressed files, positions are those in the text.
    """
    schema = ", ".join(["value string", *(f"`{name}` string" for name in folders)])
    text = spark.read.schema(schema).option("lineSep", "\n").text(path).select(
        *folders, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("split"), F.col("value").alias("line"),
        (F.octet_length("value") + 1).cast("long").alias("length"))
    of_file = Window.partitionBy("file")
    earlier = of_file.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (text.groupBy("file", "file_size", "split")
              .agg(F.count(F.lit(1)).alias("lines"), F.sum("length").alias("size"))
              .select("file", "split", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("lines_before"),
                      F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("bytes_before"),
                      (F.sum("size").over(of_file) < F.col("file_size")).alias("marked")))
    plain = ", ".join(["`file` string", "file_size long", "split long", "line string", "length long"])
    numbered = text.mapInArrow(_number_in_split, ", ".join(
        [*(f"`{name}` string" for name in folders), plain, "at long, offset long"]))
    line_no = F.col("lines_before") + F.col("at") + 1
    mark = F.when(F.col("marked") & (line_no > 1) & ~F.col("file").rlike(r"\.(gz|bz2|zst|lz4|snappy|deflate)$"),
                  ORDER_MARK).otherwise(0)
    return numbered.join(splits, ["file", "split"]).select(
        *folders, "file", line_no.cast("long").alias("line_no"),
        (F.col("bytes_before") + F.col("offset") + mark).cast("long").alias("start_byte"), "line")
