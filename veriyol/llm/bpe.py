"""Byte-level BPE encoding and decoding with a given table of merge ranks.

Encoding folds the ranked merges over the bytes of each distinct word of a batch; the ids of a
text are those of its words in order. Decoding concatenates the byte pieces of the ids.
"""

from __future__ import annotations

import base64
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column

from veriyol.llm.text import text_function

# Contractions, letters, numbers and other signs (each with a leading space), and white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
# Distinct words whose ids a task remembers between batches.
WORDS_KEPT = 300_000
# Bytes from which a word's merges are kept in a heap instead of being searched for each time.
LONG_WORD = 200


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Ranks from a rank file: one base64 piece and its rank a line. A piece's rank is its id."""
    return {base64.b64decode(piece): int(rank)
            for piece, rank in (line.split() for line in lines.splitlines() if line.strip())}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: the adjacent pieces with the lowest joint rank merge, until none do."""
    whole = ranks.get(word)
    if whole is not None:
        return [whole]
    if len(word) >= LONG_WORD:
        return merge_long_word(word, ranks)
    pieces = [word[i:i + 1] for i in range(len(word))]
    never = len(ranks) + 1
    joint = [ranks.get(word[i:i + 2], never) for i in range(len(word) - 1)]
    while joint:
        least = min(joint)
        if least == never:
            break
        at = joint.index(least)
        merged = pieces[at] + pieces[at + 1]
        pieces[at:at + 2] = [merged]
        del joint[at]
        if at < len(joint):
            joint[at] = ranks.get(merged + pieces[at + 1], never)
        if at:
            joint[at - 1] = ranks.get(pieces[at - 1] + merged, never)
    return [ranks[p] for p in pieces]


def merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """``merge_word`` for runs without a break, such as encoded data, in time that grows with their length.

    A piece is known by where it starts; ``ends`` says where it ends, and ``before`` where the one before it
    starts. Merges in the heap whose pieces have changed since are skipped."""
    size = len(word)
    ends, before = list(range(1, size + 1)), list(range(-1, size - 1))
    merges = [(ranks[word[i:i + 2]], i, i + 2) for i in range(size - 1) if word[i:i + 2] in ranks]
    heapify(merges)
    while merges:
        _, start, end = heappop(merges)
        middle = ends[start]
        if not start < middle < end or ends[middle] != end:
            continue
        ends[start], ends[middle] = end, 0
        if end < size:
            before[end] = start
            joint = ranks.get(word[start:ends[end]])
            if joint is not None:
                heappush(merges, (joint, start, ends[end]))
        if start:
            joint = ranks.get(word[before[start]:end])
            if joint is not None:
                heappush(merges, (joint, before[start], end))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[word[start:ends[start]]])
        start = ends[start]
    return ids


class Codec:
    """Encodes texts and decodes ids by one rank table."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.split = ranks, regex.compile(pattern).findall
        self.pieces = {rank: piece for piece, rank in ranks.items()}
        self.known: dict[str, list[int]] = {}

    def encode(self, text: str | None) -> list[int]:
        found = self.split(text or "")
        known = self.known
        if len(known) > WORDS_KEPT:
            known.clear()
        for word in set(found).difference(known):
            known[word] = merge_word(word.encode(), self.ranks)
        return list(chain.from_iterable(map(known.__getitem__, found)))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids))


def encode(text: Column, rank_lines: Broadcast, pattern: str = SPLIT_PATTERN) -> Column:
    """The ids of each whole text as little-endian unsigned 32-bit integers.

    ``rank_lines`` is the broadcast content of a rank file (a vocabulary, whose size does not depend
    on the data), which must list every single byte. Null counts as empty and gives no ids.
    """
    def prepare():
        codec = Codec(parse_ranks(rank_lines.value), pattern)
        return lambda text: np.array(codec.encode(text), "<u4").tobytes()

    return text_function(prepare, "binary", pa.binary())(text)


def decode(ids: Column, rank_lines: Broadcast) -> Column:
    """The bytes that ``ids``, as ``encode`` gives them, stand for."""
    def prepare():
        codec = Codec(parse_ranks(rank_lines.value))
        return lambda ids: codec.decode(np.frombuffer(ids or b"", "<u4").tolist())

    return text_function(prepare, "binary", pa.binary())(ids)
