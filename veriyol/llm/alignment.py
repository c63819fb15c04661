"""Alignment of two tokenizers over one corpus: which tokens of one stand for which of the other.

Both encode the same bytes, so the places where a token of either ends cut a text into groups that hold
the same bytes on both sides. Tokens of a group are linked, and a pair of ids is the more telling the more
documents link it.

The work on tokens is done in Arrow: lists of ids are flattened with their parent indices, cumulative
sums by document give every token's end, a hash join on document and end finds the common ends, another one
on groups finds the links, and partial document counts are grouped before Spark adds them up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veriyol.llm.bpe import SPLIT_PATTERN, parse_ranks
from veriyol.session import materialize

# Bytes of text aligned at once, unless one text is longer.
BYTES_AT_ONCE = 1 << 20
# Pairs of ids, the commonest ones, whose counts every task holds. Others are looked up in a join.
PAIRS_HELD = 1 << 20
# Distinct pairs that a task counts before it hands them on.
PAIRS_COUNTED = 1 << 20
# A document's number in a batch and a byte offset in it make one key.
OFFSET_BITS = 40

DOCUMENT_FIELDS = {"n_left": pa.int64(), "n_right": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(),
                   "groups_sha256": pa.string(), "pairs": pa.list_(pa.int64()), "times": pa.list_(pa.int64())}


@dataclass
class Encoder:
    """``encode`` gives the ids of each text, ``pieces`` the bytes that every id stands for."""

    encode: Callable[[list[str]], list]
    pieces: list[bytes]


def byte_level_encoder(rank_lines: bytes, pattern: str = SPLIT_PATTERN) -> Encoder:
    """Byte-level BPE by a rank file, over the text with a space before it."""
    ranks = parse_ranks(rank_lines)
    encoding = tiktoken.Encoding("alignment", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece
    return Encoder(lambda texts: [encoding.encode_ordinary(" " + t) for t in texts], pieces)


def piece_encoder(model: bytes) -> Encoder:
    """A model of pieces that puts a space before the text itself."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [processor.id_to_piece(i) for i in range(processor.vocab_size())]
    pieces = [bytes([int(name[3:5], 16)]) if processor.is_byte(i) else name.replace("▁", " ").encode()
              for i, name in enumerate(names)]
    return Encoder(lambda texts: processor.encode(texts, num_threads=1), pieces)


class Side:
    """The tokens of one encoder over some documents, flattened."""

    def __init__(self, ids: list, sizes: np.ndarray):
        lists = pa.array(ids, pa.list_(pa.int64()))
        self.document = pc.list_parent_indices(lists).to_numpy()
        self.ids = pc.list_flatten(lists).to_numpy()
        self.offsets = lists.offsets.to_numpy().astype(np.int64)
        ends = np.concatenate([[0], pc.cumulative_sum(pa.array(sizes[self.ids])).to_numpy()])
        in_document = ends[1:] - ends[self.offsets[self.document]]
        self.table = pa.table({"end": (self.document << OFFSET_BITS) | in_document,
                               "at": np.arange(len(self.ids))})

    def group(self, common: np.ndarray) -> None:
        """Number the groups that end at the tokens ``common``."""
        self.common = common
        self.last = np.zeros(len(self.ids), np.int64)
        self.last[common] = 1
        self.groups = np.cumsum(self.last) - self.last

    def counted(self, name: str, size: int) -> pa.Table:
        """The distinct ids of every group, and how often each occurs there."""
        seen = pa.table({"key": self.groups * size + self.ids}).group_by("key", use_threads=False).aggregate(
            [([], "count_all")])
        key = seen["key"].to_numpy()
        return pa.table({"group": key // size, name: key % size, f"{name}_times": seen["count_all"]})


class Aligner:
    """Aligns batches of texts."""

    def __init__(self, left: Encoder, right: Encoder):
        self.left, self.right = left, right
        self.sizes = [np.array([len(p) for p in e.pieces], np.int64) for e in (left, right)]
        self.n_right = len(right.pieces)
        # Every id as written in front of each sign that can follow it.
        self.written = pa.array([f"{i}{sign}" for i in range(len(left.pieces)) for sign in ",|"]
                                + [f"{i}{sign}" for i in range(self.n_right) for sign in (",", ";", "")])

    def encode(self, texts: list[str | None]) -> tuple[list, list]:
        """Ids on both sides; none for texts that either side does not give back byte by byte."""
        known = [t or "" for t in texts]
        sides = [e.encode(known) for e in (self.left, self.right)]
        for at, text in enumerate(known):
            body = (" " + text).encode()
            if not text or any(b"".join(map(e.pieces.__getitem__, ids[at])) != body
                               for e, ids in zip((self.left, self.right), sides, strict=True)):
                for ids in sides:
                    ids[at] = []
        return sides[0], sides[1]

    def align(self, texts: list[str | None]) -> dict:
        """The columns of ``DOCUMENT_FIELDS``, and ``groups`` as text, for every text."""
        n = len(texts)
        left, right = (Side(ids, sizes) for ids, sizes in zip(self.encode(texts), self.sizes, strict=True))
        shared = left.table.join(right.table, "end", join_type="inner", right_suffix="_right", use_threads=False)
        left.group(np.sort(shared["at"].to_numpy()))
        right.group(np.sort(shared["at_right"].to_numpy()))
        groups = self._write(left, right)

        links = left.counted("left", len(self.left.pieces)).join(
            right.counted("right", self.n_right), "group", join_type="inner", use_threads=False)
        document = left.document[left.common][links["group"].to_numpy()]
        space = len(self.left.pieces) * self.n_right
        key = document * space + links["left"].to_numpy() * self.n_right + links["right"].to_numpy()
        pairs = pa.table({"key": key, "times": pc.multiply(links["left_times"], links["right_times"])}) \
            .group_by("key", use_threads=False).aggregate([("times", "sum")])
        order = np.argsort(pairs["key"].to_numpy())
        key, times = pairs["key"].to_numpy()[order], pairs["times_sum"].to_numpy()[order]
        bounds = np.searchsorted(key, np.arange(n + 1) * space)
        total = np.concatenate([[0], np.cumsum(times)])
        offsets = pa.array(bounds.astype(np.int32))
        return {"n_left": np.diff(left.offsets), "n_right": np.diff(right.offsets),
                "n_groups": np.bincount(left.document[left.common], minlength=n),
                "n_links": total[bounds[1:]] - total[bounds[:-1]], "groups": groups,
                "pairs": pa.ListArray.from_arrays(offsets, pa.array(key % space)),
                "times": pa.ListArray.from_arrays(offsets, pa.array(times))}

    def _write(self, left: Side, right: Side) -> pa.Array:
        """Groups as text: left ids, a bar, right ids; ids are parted by commas and groups by semicolons."""
        sign = right.last.copy()
        sign[right.offsets[1:][np.diff(right.offsets) > 0] - 1] = 2
        codes = np.empty(len(left.ids) + len(right.ids), np.int64)
        before = np.concatenate([[0], right.common + 1])
        codes[np.arange(len(left.ids)) + before[left.groups]] = 2 * left.ids + left.last
        codes[np.arange(len(right.ids)) + (left.common + 1)[right.groups]] = \
            2 * len(self.left.pieces) + 3 * right.ids + sign
        words = pa.ListArray.from_arrays(pa.array((left.offsets + right.offsets).astype(np.int32)),
                                         self.written.take(pa.array(codes)))
        return pc.binary_join(words, "")


def _hashes(texts: pa.Array) -> list[str]:
    """SHA-256 of each text; an empty one stays empty."""
    return [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in texts.to_pylist()]


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Starts and lengths of runs of about ``BYTES_AT_ONCE``."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + BYTES_AT_ONCE)))
        yield start, stop - start
        start = stop


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of a task hold each pair."""
    held: list[pa.Table] = []

    def merge(tables: list[pa.Table]) -> pa.Table:
        merged = pa.concat_tables(tables).group_by("pair", use_threads=False).aggregate([("count", "sum")])
        return merged.rename_columns({"count_sum": "count"}).select(["pair", "count"])

    for batch in batches:
        pairs = pc.list_flatten(batch.column(0))
        seen = pa.table({"pair": pairs}).group_by("pair", use_threads=False).aggregate([([], "count_all")])
        held.append(seen.rename_columns({"count_all": "count"}).select(["pair", "count"]))
        if sum(map(len, held)) > 2 * PAIRS_COUNTED:
            held = [merge(held)]
            if len(held[0]) > PAIRS_COUNTED:
                yield from held.pop().to_batches()
    if held:
        yield from merge(held).to_batches()


def pair_counts(aligned: DataFrame, n_right: int) -> DataFrame:
    """``pair``, ``count`` (documents that link it) and ``best``: no pair of its left id has a higher count.

    ``n_right`` is the size of the right vocabulary, which also bounds the pairs of a left id."""
    of_left = Window.partitionBy(F.expr(f"pair div {n_right}"))
    return materialize(aligned.select("pairs").mapInArrow(_count_pairs, "pair long, count long")
                       .groupBy("pair").agg(F.sum("count").alias("count"))
                       .withColumn("best", F.col("count") == F.max("count").over(of_left)))


def _held_from(counts: DataFrame) -> int:
    """The least power of two such that at most ``PAIRS_HELD`` pairs have so high a count."""
    tiers = dict(counts.groupBy(F.floor(F.log2("count")).cast("int").alias("tier")).count().collect())
    tier, held = max(tiers, default=0) + 1, 0
    while tier and held + tiers.get(tier - 1, 0) <= PAIRS_HELD:
        tier -= 1
        held += tiers.get(tier, 0)
    return 1 << tier


def align_documents(documents: DataFrame, left: Callable[[], Encoder], right: Callable[[], Encoder],
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``; ``n_left``, ``n_right``, ``n_groups`` and ``n_links`` (pairs of token
    occurrences that share a group); ``groups_sha256`` (of the groups as ``Aligner.align`` writes them);
    ``pairs`` (distinct linked ids, as left id times the size of the right vocabulary plus right id) with the
    ``times`` each occurs.

    ``left`` and ``right`` make the encoders, once per task. Null and empty texts, and those that an encoder
    does not give back byte by byte, have no tokens. Repeated rows and null keys are rows like any other.
    """
    schema = pa.schema([("key", pa.int64()), *DOCUMENT_FIELDS.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(left(), right())
        for batch in batches:
            for start, length in _slices(batch.column(1)):
                rows = batch.slice(start, length)
                found = aligner.align(rows.column(1).to_pylist())
                found |= {"key": rows.column(0), "groups_sha256": _hashes(found["groups"])}
                yield pa.RecordBatch.from_arrays([pa.array(found[f.name], f.type) if not isinstance(
                    found[f.name], pa.Array) else found[f.name] for f in schema], schema=schema)

    return (documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
            .mapInArrow(run, "key long, n_left long, n_right long, n_groups long, n_links long, "
                             "groups_sha256 string, pairs array<long>, times array<long>")
            .withColumnRenamed("key", key))


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` (stored, as ``align_documents`` gives it) without its lists, but with ``n_best`` (links whose
    count is the highest of their left id) and ``count_sum`` (of the counts of all links).

    Tasks hold the counts of at most ``PAIRS_HELD`` pairs, the commonest; the other, rarer pairs of each
    document meet their counts in a join.
    """
    least = _held_from(counts)
    held = counts.where(F.col("count") >= least).toArrow().sort_by("pair")
    shared: Broadcast = aligned.sparkSession.sparkContext.broadcast(
        tuple(held[c].to_numpy() for c in ("pair", "count", "best")))
    kept = [c for c in aligned.columns if c not in ("pairs", "times")]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, count, best = shared.value
        for batch in batches:
            pairs = pc.list_flatten(batch.column("pairs")).to_numpy()
            times = pc.list_flatten(batch.column("times")).to_numpy()
            bounds = np.concatenate([[0], np.cumsum(
                pc.list_value_length(batch.column("pairs")).to_numpy(zero_copy_only=False))]).astype(np.int64)
            place = np.minimum(np.searchsorted(known, pairs), max(0, len(known) - 1))
            hit = known[place] == pairs if len(known) else np.zeros(len(pairs), bool)

            def summed(values: np.ndarray) -> np.ndarray:
                total = np.concatenate([[0], np.cumsum(values)])
                return total[bounds[1:]] - total[bounds[:-1]]

            n_best = summed(times * (hit & best[place]) if len(known) else 0 * times)
            count_sum = summed(times * hit * count[place] if len(known) else 0 * times)
            rest = pa.array(np.concatenate([[0], np.cumsum(~hit)])[bounds].astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, ["row", *kept]), pa.array(n_best), pa.array(count_sum),
                 pa.ListArray.from_arrays(rest, pa.array(pairs[~hit])),
                 pa.ListArray.from_arrays(rest, pa.array(times[~hit]))],
                names=["row", *kept, "n_best", "count_sum", "pairs", "times"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.select(*kept).schema)
    scored = materialize(aligned.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        look_up, f"row long, {fields}, n_best long, count_sum long, pairs array<long>, times array<long>"))
    rare = (scored.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
            .select("row", "link.pairs", "link.times").withColumnRenamed("pairs", "pair")
            .join(counts.where(F.col("count") < least), "pair")
            .groupBy("row").agg(F.sum(F.col("times") * F.col("best").cast("long")).alias("rare_best"),
                                F.sum(F.col("times") * F.col("count")).alias("rare_sum")))
    both = [(F.col(a) + F.coalesce(b, F.lit(0))).cast("long").alias(a)
            for a, b in (("n_best", "rare_best"), ("count_sum", "rare_sum"))]
    return scored.join(rare, "row", "left").select(*kept, *both)
