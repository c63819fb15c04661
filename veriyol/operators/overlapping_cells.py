"""Cells of near directions that overlap just so far that no close pair is separated.

A sample is halved again and again, each time across the axis on which it is spread most. Rows less than half the
reach from a cut go to both sides, so two rows within the reach of each other share at least one cell. Pairs are
then compared inside cells alone, and the work grows little faster than the rows.

A part that cannot be halved, as too many of its rows are close to each other, stays one cell whose rows are dealt
to blocks: every two blocks of it are a comparison of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veriyol.operators.block_search import pack_rows

# Rows that the cuts are chosen from, at most about twice as many.
SAMPLE = 50_000
# Both halves together may have this many times the rows of the whole.
MOST_REPEATED = 1.5

CELL = "cell long, first int, second int, own int, ids binary, items binary, copies binary, originals binary"


def unit_vectors(values: np.ndarray) -> np.ndarray:
    return values / np.linalg.norm(values, axis=1)[:, None]


def sample_directions(rows: DataFrame, total: int) -> np.ndarray:
    """Unit vectors of a bounded share of the ``total`` rows, chosen by their ids."""
    some = rows.where(F.pmod(F.xxhash64("id"), F.lit(max(total // SAMPLE, 1))) == 0).select("vector", "id")
    packed = some.mapInArrow(pack_rows, "vector binary, id binary").collect()
    return unit_vectors(np.concatenate(
        [np.frombuffer(r["vector"]).reshape(len(r["id"]) // 8, -1) for r in packed] or [np.ones((1, 1))]))


def grow(sample: np.ndarray, reach: float, most: float) -> list[tuple]:
    """Cuts and cells: (axis, cut, left, right) with the places of both halves, or (blocks,) for a cell. A cell
    has up to ``most`` rows of the sample in each block."""
    nodes, waiting = [()], [(0, sample)]
    while waiting:
        place, x = waiting.pop()
        nodes[place] = (max(int(np.ceil(len(x) / most)), 1),)
        if len(x) <= max(most, 2):
            continue
        axis = np.linalg.eigh(np.cov(x.T))[1][:, -1] if x.shape[1] > 1 else np.ones(1)
        at = np.sort(x @ axis)
        cuts = np.quantile(at, np.linspace(0.3, 0.7, 9))
        left, right = np.searchsorted(at, cuts + reach / 2), len(at) - np.searchsorted(at, cuts - reach / 2)
        best = (left + right).argmin()
        if left[best] + right[best] > MOST_REPEATED * len(x) or max(left[best], right[best]) > 0.9 * len(x):
            continue
        at = x @ axis
        nodes[place] = (axis, cuts[best], len(nodes), len(nodes) + 1)
        waiting += [(len(nodes), x[at <= cuts[best] + reach / 2]), (len(nodes) + 1, x[at >= cuts[best] - reach / 2])]
        nodes += [(), ()]
    return nodes


def cells_of(nodes: list[tuple], x: np.ndarray, reach: float) -> Iterator[tuple[int, int, np.ndarray]]:
    """Each cell that has some of the unit vectors ``x``: its number, its blocks, and the places of these rows."""
    waiting = [(0, np.arange(len(x)))]
    while waiting:
        place, rows = waiting.pop()
        if not len(rows):
            continue
        if len(nodes[place]) == 1:
            yield place, nodes[place][0], rows
            continue
        axis, cut, left, right = nodes[place]
        at = x[rows] @ axis
        waiting += [(left, rows[at <= cut + reach / 2]), (right, rows[at >= cut - reach / 2])]


def deal(rows: DataFrame, nodes: list[tuple], reach: float) -> DataFrame:
    """The rows (id, vector) packed by cell and pair of blocks, where ``own`` is the block that they belong to.

    Of equal vectors in a batch one is dealt; the ids of the others are in ``copies``, next to its own in
    ``originals``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch["id"].to_numpy(zero_copy_only=False)
            values = np.ascontiguousarray(batch["vector"].flatten().to_numpy(zero_copy_only=False)).reshape(len(ids), -1)
            whole = values.view(np.dtype((np.void, values.itemsize * values.shape[1]))).ravel()
            _, one, same = np.unique(whole, return_index=True, return_inverse=True)
            again = one[same] != np.arange(len(ids))
            copies, originals = ids[again].tobytes(), ids[one[same][again]].tobytes()
            ids, values = ids[one], values[one]
            out = []
            for cell, blocks, members in cells_of(nodes, unit_vectors(values), reach):
                for own in range(min(blocks, len(members))):
                    part = members[own::blocks]
                    packed = ids[part].tobytes(), values[part].tobytes()
                    for other in range(blocks):
                        out.append((cell, min(own, other), max(own, other), own, *packed, copies, originals))
                        copies = originals = b""
            names = [field.split()[0] for field in CELL.split(", ")]
            types = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), *[pa.binary()] * 4]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)

    return rows.select("id", "vector").mapInArrow(pack, CELL)
