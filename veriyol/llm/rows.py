"""Numbers for stored rows, so that rows are told apart where ids are null or repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veriyol.session import materialize

# Bits of a row number that count the rows of one file.
FILE_ROW_BITS = 40


def number_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_stored_row``, unique and the same each time the stored rows are read, and
    ``_stored_key``, which orders rows by id (nulls last), then by that number."""
    files = materialize(docs.select(F.col("_metadata.file_path").alias("_stored_file")).distinct()
                        .withColumn("_file_number", F.row_number().over(Window.orderBy("_stored_file"))))
    placed = docs.select("*", F.col("_metadata.file_path").alias("_stored_file"),
                         F.col("_metadata.row_index").alias("_stored_index"))
    number = F.shiftleft(F.col("_file_number").cast("long"), FILE_ROW_BITS) + F.col("_stored_index")
    return (placed.join(F.broadcast(files), "_stored_file").withColumn("_stored_row", number)
            .withColumn("_stored_key", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_stored_row"))
            .select(*docs.columns, "_stored_row", "_stored_key"))
