"""Vector corpora and search requests, validated and typed.

* Binary corpus: ``bit_vectors`` rows whose ``bits`` hold exactly 48 values of 0 or 1.
* Float corpus: ``image_features`` rows with exactly 64 values, one row per ``image_id``
  (repeated deliveries are equal copies), cast to double.
* Requests: ``search_queries`` rows, one per ``query_id`` (retries are equal copies), split by
  ``space``; ``k`` is ``top_k`` or 50 when it is null.

Rows that fail validation are not dropped silently: ``invalid_vectors`` lists them with the
reason, so a job can report them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veriyol.functions import vectors as V
from veriyol.sources.tables import read_table

BIT_DIM = 48
FEATURE_DIM = 64
DEFAULT_K = 50


def bit_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, bits, packed, added_at) for valid binary vectors.

    The rows are so compact that one file split holds a great many. Comparing them with requests costs
    far more than moving them once, so they are spread evenly over the tasks."""
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    raw = read_table(spark, data_dir, "bit_vectors", ["vector_id", "bits", "added_at"])
    return (raw.where(V.is_binary_vector("bits", BIT_DIM)).repartition(tasks, "vector_id")
            .select(F.col("vector_id").alias("id"), "bits",
                    V.pack_bits("bits").alias("packed"), "added_at"))


def feature_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, vector array<double>, added_at) for valid float vectors, once per image."""
    raw = read_table(spark, data_dir, "image_features", ["image_id", "features", "added_at"])
    # Rows sharing an image_id are whole copies, so a distinct over the read columns keeps one
    # row per image; unlike a de-duplication on the id alone it runs as a hash aggregate. Its only
    # shuffle is the one by id: with a given number of partitions, adaptive execution does not merge
    # them, and the costly comparisons that follow keep all cores busy.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (raw.where(V.is_float_vector("features", FEATURE_DIM))
            .repartition(tasks, "image_id").distinct()
            .select(F.col("image_id").alias("id"),
                    V.to_double_array("features").alias("vector"), "added_at"))


def invalid_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus rows that can never be indexed, with the corpus name and the reason."""
    bits = read_table(spark, data_dir, "bit_vectors", ["vector_id", "bits"])
    feats = read_table(spark, data_dir, "image_features", ["image_id", "features"])
    bad_bits = bits.where(~V.is_binary_vector("bits", BIT_DIM)).select(
        F.lit("bit_vectors").alias("corpus"), F.col("vector_id").alias("id"),
        F.when(F.col("bits").isNull(), "null vector")
        .when(F.size("bits") != BIT_DIM, F.format_string("length %d", F.size("bits")))
        .otherwise("value other than 0 or 1").alias("reason"))
    bad_feats = feats.where(~V.is_float_vector("features", FEATURE_DIM)).select(
        F.lit("image_features").alias("corpus"), F.col("image_id").alias("id"),
        F.when(F.col("features").isNull(), "null vector")
        .when(F.size("features") != FEATURE_DIM, F.format_string("length %d",
                                                                 F.size("features")))
        .otherwise("null value").alias("reason"))
    return bad_bits.unionByName(bad_feats).distinct()


def requests(raw: DataFrame) -> DataFrame:
    """Search requests once per query id: retries are whole copies, so a distinct over the
    read columns keeps one row per query id."""
    return raw.distinct()


def bits_requests(raw: DataFrame) -> DataFrame:
    """(query_id, k, bits, packed, received_at) for valid binary requests of ``raw``."""
    return (requests(raw).where((F.col("space") == "bits") & V.is_binary_vector("bits", BIT_DIM))
            .select("query_id", F.coalesce("top_k", F.lit(DEFAULT_K)).alias("k"), "bits",
                    V.pack_bits("bits").alias("packed"), "received_at"))


def feature_requests(raw: DataFrame) -> DataFrame:
    """(query_id, k, vector array<double>, received_at) for valid float requests of ``raw``."""
    return (requests(raw)
            .where((F.col("space") == "features") & V.is_float_vector("features", FEATURE_DIM))
            .select("query_id", F.coalesce("top_k", F.lit(DEFAULT_K)).alias("k"),
                    V.to_double_array("features").alias("vector"), "received_at"))


def _raw_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_queries",
                      ["query_id", "space", "top_k", "bits", "features", "received_at"])


def bit_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid binary requests of the stored request table."""
    return bits_requests(_raw_requests(spark, data_dir))


def feature_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid float requests of the stored request table."""
    return feature_requests(_raw_requests(spark, data_dir))
