"""Token id files with a minimal perfect hash index from document keys to their ids.

Documents are encoded in ascending key order and packed into blocks. A block holds the raw ids of
its documents end to end (little-endian unsigned 32-bit integers) and an index: a minimal perfect
hash gives every key of the block its own entry, which holds a fingerprint of the key, the offset
and the length of its ids. A lookup finds the block by its first and last key and then costs a few hash
values and 64 bytes of the hash, whatever the number of documents; the fingerprint rejects keys that the
block does not have.

The hash follows Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets"
(2017): keys that are alone at their bit of a level are placed, the others go on to the next level.
Blocks are rows of a Parquet table, so any store that Spark writes to can hold them and a lost task
leaves nothing behind.
"""

from __future__ import annotations

import hashlib
import os
import struct
import sys
from collections.abc import Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

END_ID = 1
# Ids per block, unless one document has more; documents and distinct words encoded at once.
BLOCK_IDS = 1 << 18
ENCODED_AT_ONCE = 250
WORDS_AT_ONCE = 1_000
# Distinct words whose ids a worker remembers, in each of two generations.
WORDS_KEPT = 300_000
# Bits of a hash that share one entry of its rank directory.
RANK_BITS = 512
MIX = [np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)]

BLOCK_FIELDS = {"part": pa.int32(), "block": pa.int32(), "ids_before": pa.int64(),
                "first_key": pa.int64(), "last_key": pa.int64(), "keys": pa.list_(pa.int64()),
                "lengths": pa.list_(pa.int64()), "levels": pa.binary(), "level_sizes": pa.list_(pa.int64()),
                "ranks": pa.binary(), "entries": pa.binary(), "payload": pa.binary()}
BLOCK_SCHEMA = ("part int, block int, ids_before long, first_key long, last_key long, keys array<long>, "
                "lengths array<long>, levels binary, level_sizes array<long>, ranks binary, entries binary, "
                "payload binary")
ENTRY = np.dtype([("fingerprint", "<u4"), ("offset", "<u8"), ("length", "<u8")])


# Signs that end a word; after a letter or digit they are a piece of their own to the tokenizer.
END_SIGNS = ".,!?;:%$&*#|"


class WordEncoder:
    """Encodes texts by their distinct words, for tokenizers that drop white space between words."""

    def __init__(self, tokenizer_json: str):
        # A task has one core, so the library's own threads would only get in each other's way.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends_word[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text (null counts as empty), without special tokens."""
        split = [(t or "").replace("\n", " ").split(" ") for t in texts]
        if len(self.known) > WORDS_KEPT:
            self.known, self.older = {}, self.known
        new = {w for words in split for w in words}.difference(self.known)
        again = new & self.older.keys()
        self.known.update((w, self.older[w]) for w in again)
        self._learn(new - again)
        for words in split:
            yield b"".join(map(self.known.__getitem__, words))

    def _learn(self, new: set[str]) -> None:
        """Encode ``new`` words; the signs at the end of a word are encoded apart from it."""
        ended = {}
        for word in new:
            stem = word.rstrip(END_SIGNS)
            if len(stem) < len(word) and stem[-1:].lower()[-1:].isalnum():
                ended[word] = stem, word[len(stem):]
        whole = new.difference(ended).union(*ended.values()).difference(self.known)
        letters = [w for w in whole if w.isalpha()]
        for start in range(0, len(letters), WORDS_AT_ONCE):
            self._learn_letters(letters[start:start + WORDS_AT_ONCE])
        for word in whole.difference(self.known):
            self.known[word] = self._ids(word).tobytes()
        for word, (stem, signs) in ended.items():
            self.known[word] = self.known[stem] + self.known[signs]

    def _learn_letters(self, words: list[str]) -> None:
        """Encode words of letters as one text, and cut its ids after those that end a word.

        Every word has at least one such id. If there are more, because a letter in lower case is
        not a letter alone, nothing is learnt here.
        """
        ids = self._ids(" ".join(words))
        ends = 4 * (np.flatnonzero(self.ends_word[ids]) + 1)
        if len(ends) == len(words):
            packed, start = ids.tobytes(), 0
            for word, end in zip(words, ends.tolist(), strict=True):
                self.known[word] = packed[start:end]
                start = end

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")


def worker_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this Python process, which keeps it, and the words it knows, from task to task."""
    # Functions are shipped to workers by value, with globals of their own; this place is shared.
    kept = sys.modules.setdefault("_token_file_encoders", ModuleType("_token_file_encoders")).__dict__
    name = hashlib.sha1(tokenizer_json.encode()).hexdigest()
    if name not in kept:
        kept[name] = WordEncoder(tokenizer_json)
    return kept[name]


def mix(keys: np.ndarray, level: int) -> np.ndarray:
    """A 64-bit hash of each key, different for every level."""
    h = keys.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15 * (level + 1) & (1 << 64) - 1)
    for factor in MIX:
        h = (h ^ (h >> np.uint64(33))) * factor
    return h ^ (h >> np.uint64(33))


def build_hash(keys: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Bits and size of every level of a minimal perfect hash over distinct ``keys``."""
    levels: list[np.ndarray] = []
    while len(keys):
        size = -(-2 * len(keys) // 8) * 8
        bit = mix(keys, len(levels)) % np.uint64(size)
        alone = np.bincount(bit.astype(np.int64), minlength=size) == 1
        levels.append(alone)
        keys = keys[~alone[bit]]
    return np.concatenate([np.zeros(0, bool), *levels]), [len(level) for level in levels]


def pack_bits(bits: np.ndarray) -> tuple[bytes, bytes]:
    """``bits`` as bytes, and how many are set before each run of ``RANK_BITS``."""
    padded = np.zeros(-(-len(bits) // RANK_BITS) * RANK_BITS, bool)
    padded[:len(bits)] = bits
    runs = padded.reshape(-1, RANK_BITS).sum(1)
    return np.packbits(padded).tobytes(), (np.cumsum(runs) - runs).astype("<u4").tobytes()


def rank(place: np.ndarray, levels: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """How many bits are set before each ``place``: one number and at most 64 bytes are read for each."""
    run, width = place // RANK_BITS, RANK_BITS // 8
    read = levels[run[:, None] * width + np.arange(width)]
    whole = np.arange(width) < (place % RANK_BITS // 8)[:, None]
    last = levels[place // 8].astype(np.int64) >> (8 - place % 8)
    return ranks[run] + (np.bitwise_count(read) * whole).sum(1) + np.bitwise_count(last)


def find_entries(keys: np.ndarray, levels: bytes, ranks: bytes, sizes: list[int]) -> np.ndarray:
    """Entry number of each key, -1 if no level has it. A key that the hash was not built over can
    get any number, which its fingerprint then rejects."""
    bits, before = np.frombuffer(levels, np.uint8), np.frombuffer(ranks, "<u4")
    entry, start, left = np.full(len(keys), -1, np.int64), 0, np.arange(len(keys))
    for level, size in enumerate(sizes):
        place = start + (mix(keys[left], level) % np.uint64(size)).astype(np.int64)
        hit = (bits[place // 8] >> (7 - place % 8)) & 1 == 1
        entry[left[hit]] = rank(place[hit], bits, before)
        left, start = left[~hit], start + size
    return entry


def fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(keys, 1 << 20) >> np.uint64(32)).astype(np.uint32)


def pack_block(part: int, block: int, before: int, keys: list[int | None],
               ids: list[bytes]) -> dict:
    """One block row of the ids of each key. Of repeated keys, the first is indexed; null keys are not."""
    length = np.array([len(i) // 4 for i in ids], np.int64)
    offset = np.cumsum(length) - length
    known = np.array([n for n, k in enumerate(keys) if k is not None], np.int64)
    distinct, first = np.unique(np.array([keys[n] for n in known], np.int64), return_index=True)
    bounds = [int(k) for k in distinct[[0, -1]]] if len(distinct) else [None, None]
    distinct, chosen = distinct.view(np.uint64), known[first]
    bits, sizes = build_hash(distinct)
    levels, ranks = pack_bits(bits)
    entries = np.zeros(len(distinct), ENTRY)
    place = find_entries(distinct, levels, ranks, sizes)
    entries["fingerprint"][place] = fingerprint(distinct)
    entries["offset"][place] = offset[chosen]
    entries["length"][place] = length[chosen]
    return {"part": part, "block": block, "ids_before": before, "first_key": bounds[0],
            "last_key": bounds[1], "keys": keys, "lengths": length.tolist(), "levels": levels,
            "level_sizes": sizes, "ranks": ranks, "entries": entries.tobytes(), "payload": b"".join(ids)}


def look_up(block: dict, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offset and length, in ids, of each key's ids in the block's payload; -1 for unknown keys."""
    keys = keys.astype(np.int64).view(np.uint64)
    entries = np.frombuffer(block["entries"], ENTRY)
    place = find_entries(keys, block["levels"], block["ranks"], block["level_sizes"])
    known = place >= 0
    known[known] = entries["fingerprint"][place[known]] == fingerprint(keys[known])
    offset, length = np.full(len(keys), -1, np.int64), np.full(len(keys), -1, np.int64)
    offset[known], length[known] = entries["offset"][place[known]], entries["length"][place[known]]
    return offset, length


def write_token_files(documents: DataFrame, path: str, tokenizer_json: str, key: str = "doc_id",
                      text: str = "text") -> None:
    """Encode every whole text, end it with ``END_ID``, and write blocks in ascending key order.

    ``tokenizer_json`` describes a tokenizer that drops white space. ``key`` is an integer column;
    null keys come first. A null text counts as empty, so it has the end id alone. An empty table
    gives an empty set of files. ``path`` must not exist yet.
    Texts are sorted by range, then encoded and packed by the task that has them, once.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared.value)
        keys, ids, held, before, block, part = [], [], 0, 0, 0, 0
        schema, end = pa.schema(list(BLOCK_FIELDS.items())), struct.pack("<I", END_ID)
        for batch in batches:
            part = batch.column(2)[0].as_py() if len(batch) else part
            for start in range(0, len(batch), ENCODED_AT_ONCE):
                rows = batch.slice(start, ENCODED_AT_ONCE)
                encoded = encoder.encode(rows.column(1).to_pylist())
                for k, found in zip(rows.column(0).to_pylist(), encoded, strict=True):
                    keys.append(k)
                    ids.append(found + end)
                    held += len(ids[-1]) // 4
                if held >= BLOCK_IDS:
                    yield pa.RecordBatch.from_pylist([pack_block(part, block, before, keys, ids)], schema)
                    keys, ids, held, before, block = [], [], 0, before + held, block + 1
        if keys:
            yield pa.RecordBatch.from_pylist([pack_block(part, block, before, keys, ids)], schema)

    (documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
     .repartitionByRange("key").sortWithinPartitions("key")
     .withColumn("part", F.spark_partition_id())
     .mapInArrow(pack, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``key``, ``start`` (ids of all documents before it) and ``ids`` (bytes) of every stored document.

    Documents are fetched from their block through the index. Those that it does not lead to, with a
    null key or one that an earlier document of the block has too, are read from their own place.
    """
    blocks = spark.read.parquet(path)
    sizes = blocks.groupBy("part").agg(
        F.sum(F.octet_length("payload") / 4).cast("long").alias("ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("part_start"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block = batch.slice(row, 1).to_pylist()[0]
                length = np.array(block["lengths"], np.int64)
                offset = np.cumsum(length) - length
                known = np.array([n for n, k in enumerate(block["keys"]) if k is not None], np.int64)
                keys, first = np.unique(np.array([block["keys"][n] for n in known], np.int64),
                                        return_index=True)
                offset[known[first]], length[known[first]] = look_up(block, keys)
                ids = [block["payload"][4 * a:4 * (a + n)] for a, n in zip(offset, length, strict=True)]
                start = offset + block["ids_before"] + block["part_start"]
                yield pa.record_batch([pa.array(block["keys"], pa.int64()), pa.array(start),
                                       pa.array(ids, pa.binary())], names=["key", "start", "ids"])

    return blocks.join(F.broadcast(starts), "part").mapInArrow(
        fetch, "key long, start long, ids binary")


def fetch_documents(spark: SparkSession, path: str, keys: list[int]) -> DataFrame:
    """``key`` and ``ids`` of the documents with the given keys; unknown keys have no row.

    The keys are compared with the first and last key of the blocks while these are scanned, so only blocks
    that can hold one are read. A repeated key gives its first document in each block that has it.
    """
    wanted = np.unique(np.array(keys, np.int64))
    near = F.lit(False)
    for key in wanted.tolist():
        near = near | F.lit(key).between(F.col("first_key"), F.col("last_key"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                offset, length = look_up(block, wanted)
                found = [(k, block["payload"][4 * a:4 * (a + n)])
                         for k, a, n in zip(wanted.tolist(), offset, length, strict=True) if a >= 0]
                yield pa.record_batch([pa.array([k for k, _ in found], pa.int64()),
                                       pa.array([i for _, i in found], pa.binary())], names=["key", "ids"])

    columns = ["levels", "level_sizes", "ranks", "entries", "payload"]
    return spark.read.parquet(path).where(near).select(*columns).mapInArrow(fetch, "key long, ids binary")
