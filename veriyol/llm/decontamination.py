"""Benchmark passages in training documents, through a distributed positional inverted index.

The index lists where each word of the benchmark stands in the documents. A window of benchmark
words is looked up from its rarest word: each posting of it gives a place where the window would
start. The next rarest words thin these places out by their own, offset-adjusted postings, and only
then are the postings of the other, commoner words looked at, in the documents that are left. If
words may be missing, as many more of the rarest words are looked up, so that one must be present.
Everything is a DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veriyol.llm.text import words
from veriyol.session import materialize

PLACE = ["doc_id", "window", "start"]
# Words that a place must have among the rarest of its window before the others are looked at.
LEAD_WORDS = 2
# Numbers that document ids are hashed to when the index is cut down to the documents with places.
ID_BUCKETS = 1 << 20


def benchmark_windows(benchmark: DataFrame, length: int = 10) -> DataFrame:
    """``item_id``, ``window``, ``size`` and ``terms`` of every run of ``length`` words of an item.

    A shorter item is one window; items without words (or null) have none. Equal windows of several
    items share one ``window``, a number made from their words.
    """
    runs = F.expr(f"transform(sequence(1, greatest(1, size(w) - {length - 1})), "
                  f"i -> slice(w, i, {length}))")
    return (benchmark.select("item_id", words(F.col("text")).alias("w")).where("size(w) > 0")
            .select("item_id", F.explode(runs).alias("terms")).distinct()
            .select("item_id", F.xxhash64("terms").alias("window"), F.size("terms").alias("size"),
                    "terms"))


def positional_index(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings ``term``, ``doc_id``, ``position`` (from 0) of the words listed in ``terms``, stored
    once. Documents are read where they lie."""
    placed = documents.select("doc_id", F.posexplode(words(F.col("text"))).alias("position", "term"))
    return materialize(placed.join(terms, "term").select("term", "doc_id", "position"))


def _words_found(places: DataFrame, sought: DataFrame, index: DataFrame, slack: int) -> DataFrame:
    """How many of the ``sought`` words stand within ``slack`` of where each place expects them
    (``found``), and how far off they are in total (``moved``)."""
    expected = places.select(PLACE).join(sought.select("window", "term", "offset"), "window")
    shift = F.explode(F.sequence(F.lit(-slack), F.lit(slack))) if slack else F.lit(0)
    expected = expected.withColumn("shift", shift).withColumn(
        "position", F.col("start") + F.col("offset") + F.col("shift"))
    return (expected.join(index, ["term", "doc_id", "position"])
            .groupBy(*PLACE, "offset").agg(F.min(F.abs("shift")).alias("shift"))
            .groupBy(PLACE).agg(F.count(F.lit(1)).alias("found"), F.sum("shift").alias("moved")))


def _postings_near(index: DataFrame, places: DataFrame) -> DataFrame:
    """The postings of all documents in ``places``, and a few others whose ids hash alike.

    The hash numbers are broadcast: there are at most ``ID_BUCKETS`` of them, however many documents
    there are. This only saves shuffling postings that no place needs.
    """
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BUCKETS)).alias("bucket")
    wanted = F.broadcast(places.select(bucket).distinct())
    return index.select("*", bucket).join(wanted, "bucket", "left_semi").drop("bucket")


def find_windows(documents: DataFrame, windows: DataFrame, slack: int = 0,
                 least_share: float = 1.0) -> DataFrame:
    """``doc_id``, ``window``, ``start`` (word position), ``size`` and ``found`` (words found) for
    every place where one of ``windows`` occurs.

    By default these are exact phrases. With ``slack``, words may stand up to so many positions off
    their places, and with ``least_share`` below 1 any words of that share are enough: proximity
    matches. One gives way to a better one (more words, then less moved) up to ``slack`` positions
    away, and ``start`` is negative where the missing words would stand before the document. Null
    texts have no words, and documents with a null id are not searched; repeated rows give each match
    once.
    """
    placed = (windows.select("window", "size", "terms").distinct()
              .select("window", "size", F.posexplode("terms").alias("offset", "term")))
    index = positional_index(documents.where("doc_id is not null"), placed.select("term").distinct())
    counts = index.groupBy("term").agg(F.count(F.lit(1)).alias("postings"))
    of_window = Window.partitionBy("window")
    sought = materialize(
        placed.join(counts, "term")
        .withColumn("turn", F.row_number().over(of_window.orderBy("postings", "offset")))
        .withColumn("present", F.count(F.lit(1)).over(of_window))
        .withColumn("needed", F.greatest(F.lit(1), F.ceil(F.round(F.col("size") * least_share, 9))))
        .withColumn("spare", F.col("present") - F.col("needed")).where("spare >= 0")
        .select("window", "size", "term", "offset", "turn", "needed", "spare"))
    # Without spare words or slack, the rarest word is known to stand at each place it gives.
    known = ((F.col("spare") == 0) & F.lit(slack == 0)).cast("int")
    limits = sought.where("turn = 1").select("window", "size", "needed", known.alias("known"))

    # All but the ``spare`` words of a window that occur at all must be present, so one of the
    # ``spare + 1`` rarest is at every match, and ``LEAD_WORDS`` of the ``spare + LEAD_WORDS`` rarest.
    lead = materialize(sought.where(F.col("turn") <= F.col("spare") + LEAD_WORDS))
    start = F.col("position") - F.col("offset")
    places = (lead.where("turn <= spare + 1").join(index, "term")
              .select("doc_id", "window", "size", "needed", (F.explode(F.sequence(
                  start - slack, start + slack)) if slack else start).alias("start"))
              .where(F.col("start") >= F.col("needed") - F.col("size") - slack)
              .select(PLACE).distinct())
    wanted = lead.where(F.col("turn") > known)
    thinned = _words_found(places, wanted, index.join(
        wanted.select("term").distinct(), "term", "left_semi"), slack)
    if slack or least_share < 1:
        thinned = thinned.join(limits, "window").where(
            F.col("found") + F.col("known") >= F.least(F.lit(LEAD_WORDS), "needed"))
    complete = places.join(limits.where("known = 1 and needed = 1").select("window"), "window", "left_semi")
    places = materialize(thinned.select(*PLACE, "found", "moved").unionByName(
        complete.select(*PLACE, F.lit(0).cast("long").alias("found"), F.lit(0).cast("long").alias("moved"))))

    rest = _words_found(places, sought.where(F.col("turn") > F.col("spare") + LEAD_WORDS),
                        _postings_near(index, places), slack).select(
        *PLACE, F.col("found").alias("more"), F.col("moved").alias("more_moved"))
    matches = (places.join(rest, PLACE, "left").join(limits, "window")
               .withColumn("found", F.col("found") + F.col("known") + F.coalesce("more", F.lit(0)))
               .where("found >= needed"))
    if slack:
        around = Window.partitionBy("doc_id", "window").orderBy("start").rangeBetween(-slack, slack)
        rank = F.struct("found", -(F.col("moved") + F.coalesce("more_moved", F.lit(0))))
        matches = (matches.withColumn("rank", rank).withColumn("best", F.max("rank").over(around))
                   .where("rank = best"))
    return matches.select(*PLACE, "size", "found")


def contamination(documents: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """``doc_id``, ``n_hit`` and ``items`` of every document that holds a benchmark window.

    ``n_hit`` counts the words inside any occurrence of a window of ``length`` words, each once;
    ``items`` are the ids of the items concerned, as sorted strings. Documents without a window are
    left out, as are those with a null id.
    """
    windows = materialize(benchmark_windows(benchmark, length))
    matches = materialize(find_windows(documents, windows))
    covered = (matches.select("doc_id", F.explode(F.expr("sequence(start, start + size - 1)"))
                              .alias("position")).distinct()
               .groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_hit")))
    items = (matches.select("doc_id", "window").distinct()
             .join(windows.select("window", F.col("item_id").cast("string")), "window")
             .groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("items")))
    return covered.join(items, "doc_id")
