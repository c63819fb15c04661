"""Shared pieces of the streaming jobs.

Every streaming job writes through ``foreachBatch``, into folders named by batch id. A batch is
committed in the checkpoint only after its writes finish. One that was interrupted is run again
from the same offsets: what it had completed is found and kept, anything half-written is left out
by ``stored_batches``, and the rest is written. So every row is stored exactly once, without ever
deleting output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veriyol.session import completed_attempt, input_folder, is_directory, subfolders, write_once
from veriyol.sources.tables import table_path


# Files up to this much older than the newest file seen are still read.
LATE_FILE_AGE = "36500d"


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` stored under ``data_dir``, oldest first.

    A table stored as a folder is streamed from that folder; a table stored as files named
    ``<name>.parquet...`` directly in ``data_dir`` is streamed from those files."""
    folder = table_path(data_dir, name)
    if is_directory(spark, folder):
        schema = spark.read.parquet(folder).schema
        reader, source = spark.readStream.schema(schema), folder
    else:
        pattern = f"{name}.parquet*"
        schema = spark.read.option("pathGlobFilter", pattern).parquet(data_dir).schema
        reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
        source = data_dir
    # A late delivery can carry an old modification time; the source must not skip it as too
    # old (the default is 7 days older than the newest file seen).
    reader = reader.option("maxFileAge", LATE_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def stream_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """Stable folder of one streaming job over one input set: checkpoint and outputs."""
    return input_folder(spark, job, data_dir)


def store_batch(df: DataFrame, folder: str, table: str, batch_id: int) -> None:
    """Store the rows of one batch, unless an earlier run of the batch completed them."""
    write_once(df.sparkSession, f"{folder}/{table}/batch-{batch_id}",
               lambda target: df.write.parquet(target))


def stored_batches(spark: SparkSession, folder: str, table: str) -> DataFrame | None:
    """The completed batches of ``table``, with their ``batch_id``; None when there are none."""
    done = {int(name.removeprefix("batch-")): completed_attempt(spark, f"{folder}/{table}/{name}")
            for name in subfolders(spark, f"{folder}/{table}")}
    parts = [path for path in done.values() if path]
    if not parts:
        return None
    number = F.regexp_extract(F.input_file_name(), r"/batch-([0-9]+)/", 1).cast("long")
    return spark.read.parquet(*parts).withColumn("batch_id", number)


def run_available(stream: DataFrame, handler, checkpoint: str, mode: str = "append") -> None:
    """Process everything that has arrived, in micro-batches, then stop. In ``mode`` "update", batches hold the
    groups of an aggregation that changed."""
    query = (stream.writeStream.foreachBatch(handler).outputMode(mode)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
