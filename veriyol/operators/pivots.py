"""Exact search by distance bounds: every item within a radius, with most comparisons ruled out beforehand.

The distances of all items to a few chosen ones, the pivots, are computed once. If an item and a request
differ by more than the radius in their distance to any pivot, they are further apart than the radius (the
triangle inequality), so no match is lost. Items are packed into blocks of neighbours, whose ranges of pivot
distances rule out whole blocks. Cosine distance becomes a metric as the distance between unit vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veriyol.functions import vectors as V
from veriyol.operators import lsh as H
from veriyol.operators import overlapping_cells
from veriyol.operators.block_search import coordinates, values_of, within
from veriyol.operators.components import connected_components
from veriyol.session import materialize

PIVOTS = 12
# Items that the pivots are chosen from, and rows of a block at most.
PIVOT_SAMPLE = 500
BLOCK_ROWS = 1000
# Blocks of rows in a cell of near-duplicate search, and pairs whose exact distances are in memory at once.
CELL_BLOCKS = 5
PAIRS_TOGETHER = 20_000
# Allowance for rounding in the bounds; distances themselves are compared as they are.
SLACK = 1e-6


def _metric(name: str, distance):
    """A distance that obeys the triangle inequality and grows with ``distance``."""
    return np.sqrt(np.maximum(2 * np.asarray(distance), 0)) if name == "cosine" else np.asarray(distance)


def _matrix(values: pd.Series, packed: bool) -> np.ndarray:
    return values.to_numpy(np.int64) if packed else np.stack(values.to_numpy()).astype(np.float64)


def choose_pivots(name: str, corpus: DataFrame, value_col: str, count: int = PIVOTS) -> np.ndarray:
    """Up to ``count`` items of a bounded sample, each as far as possible from those before it."""
    rows = corpus.orderBy(F.xxhash64("id"), "id").limit(PIVOT_SAMPLE).select(value_col).collect()
    sample = np.array([r[0] for r in rows])
    chosen, nearest = [], np.full(len(sample), np.inf)
    while len(chosen) < min(count, len(sample)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, H._np_distances(name, sample, sample[chosen[-1]]))
    return sample[chosen]


def pack_blocks(name: str, rows: DataFrame, key: str, value_col: str, pivots: np.ndarray) -> DataFrame:
    """Blocks of neighbouring rows: ``block``, ``ids``, ``items``, and the ``lower`` and ``upper`` ends of
    their distances to the pivots.

    Rows are sorted by nearest pivot, distance to it, and key, so equal values spread over blocks and tasks."""
    packed = value_col == "packed"

    @F.pandas_udf("array<double>")
    def far(values: pd.Series) -> pd.Series:
        if values.empty:
            return pd.Series([], dtype=object)
        items = _matrix(values, packed)
        return pd.Series(list(np.stack([_metric(name, H._np_distances(name, items, p)) for p in pivots], 1)))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, cell in batch.groupby("cell", sort=False):
                for start in range(0, len(cell), BLOCK_ROWS):
                    part = cell.iloc[start:start + BLOCK_ROWS]
                    distances = np.stack(part["far"].to_numpy())
                    yield pd.DataFrame({
                        "ids": [part["key"].to_numpy(np.int64).tobytes()],
                        "items": [_matrix(part["value"], packed).tobytes()],
                        "lower": [distances.min(0)], "upper": [distances.max(0)]})

    placed = materialize(rows.select(F.col(key).alias("key"), F.col(value_col).alias("value"))
                         .withColumn("far", far("value"))
                         .withColumn("near", F.array_min("far"))
                         .withColumn("cell", F.array_position("far", F.col("near"))))
    blocks = (placed.repartitionByRange("cell", "near", "key").sortWithinPartitions("cell", "near", "key")
              .mapInPandas(pack, "ids binary, items binary, lower array<double>, upper array<double>"))
    return materialize(blocks.withColumn("block", F.monotonically_increasing_id()))


def near_blocks(a: DataFrame, b: DataFrame, reach: float) -> DataFrame:
    """Pairs of blocks that can hold rows within ``reach`` of each other: number, ids and items of both.

    Blocks are read where they are stored, or broadcast if they are few; a block's contents are never shuffled or
    written again for each of its pairs."""
    a, b = (df.select(*(F.col(c).alias(f"{c}_{s}") for c in ("block", "ids", "items", "lower", "upper")))
            for df, s in ((a, "a"), (b, "b")))
    apart = F.zip_with("lower_a", "upper_b", lambda low, high: low - high)
    other = F.zip_with("lower_b", "upper_a", lambda low, high: low - high)
    return a.join(b, (F.array_max(apart) <= reach) & (F.array_max(other) <= reach)).drop(
        "lower_a", "upper_a", "lower_b", "upper_b")


def _contents(row, side: str, packed: bool) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(getattr(row, f"ids_{side}"), np.int64)
    return ids, values_of(getattr(row, f"items_{side}"), len(ids), packed)


def _hashable(name: str, rows: DataFrame, value_col: str) -> DataFrame:
    """All-zero values have no Jaccard or cosine distance."""
    if name not in ("jaccard", "cosine"):
        return rows
    return rows.where(F.col("packed") != 0 if value_col == "packed" else ~V.is_zero_vector("vector"))


def radius_search(name: str, corpus: DataFrame, queries: DataFrame, radius: float) -> DataFrame:
    """(query_id, id, distance) of every corpus item within ``radius`` of a request by distance ``name``."""
    value_col, _ = H.distance_for(name)
    packed, reach = value_col == "packed", float(_metric(name, radius)) + SLACK
    corpus, queries = (_hashable(name, df, value_col) for df in (corpus, queries))
    pivots = choose_pivots(name, corpus, value_col)
    schema = "query_id long, id long, distance double"
    if not len(pivots):
        return corpus.sparkSession.createDataFrame([], schema)
    items = pack_blocks(name, corpus, "id", value_col, pivots)
    asked = pack_blocks(name, queries, "query_id", value_col, pivots)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                (ids, values), (queries, wanted) = (_contents(row, side, packed) for side in "ab")
                near = within(name, *coordinates(name, values), *coordinates(name, wanted), radius)
                query, at = np.divmod(np.flatnonzero(near), len(ids))
                for start in range(0, len(query), PAIRS_TOGETHER):
                    q, i = query[start:start + PAIRS_TOGETHER], at[start:start + PAIRS_TOGETHER]
                    d = H._np_distances(name, values[i], wanted[q])
                    hit = d <= radius
                    if hit.any():
                        yield pd.DataFrame({"query_id": queries[q[hit]], "id": ids[i[hit]],
                                            "distance": np.where(d[hit] < 1e-9, 0.0, d[hit])})

    return near_blocks(items, asked, reach).mapInPandas(compare, schema)


def _connect(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root``, the number of every row's group, after the rows ``a`` were linked to the rows ``b``."""
    while len(a):
        one, other = root[a], root[b]
        apart = one != other
        a, b, one, other = a[apart], b[apart], one[apart], other[apart]
        np.minimum.at(root, np.maximum(one, other), np.minimum(one, other))
        while (root[root] != root).any():
            root = root[root]
    return root


def _groups_within(values: np.ndarray, left: int, right: int, threshold: float) -> np.ndarray:
    """A number for each row, the same for rows that links connect. The first ``left`` rows are compared with those
    from ``right`` on."""
    root, (x, x2) = np.arange(len(values)), coordinates("cosine", values)
    for i in range(0, left, BLOCK_ROWS):
        some = slice(i, min(i + BLOCK_ROWS, left))
        for j in range(right or i, len(values), BLOCK_ROWS):
            others = slice(j, j + BLOCK_ROWS)
            a, b = np.nonzero(within("cosine", x[others], x2[others], x[some], x2[some], threshold))
            a, b = a + i, b + j
            a, b = a[a != b], b[a != b]
            # Most links of a dense group are between rows that others have connected already.
            for start in range(0, len(a), PAIRS_TOGETHER):
                c, d = a[start:start + PAIRS_TOGETHER], b[start:start + PAIRS_TOGETHER]
                apart = root[c] != root[d]
                c, d = c[apart], d[apart]
                linked = H._np_distances("cosine", values[c], values[d]) <= threshold
                root = _connect(root, c[linked], d[linked])
    return root


def near_duplicate_groups(corpus: DataFrame, threshold: float = 0.001) -> DataFrame:
    """(id, group_id, group_size) of all items with another one within cosine distance ``threshold``; a group is
    what such links connect, and is named after its smallest id.

    Items are compared within overlapping cells. A comparison gives at most one link per row, which keep its rows
    connected as all links would, so a group of many thousands never becomes its square in rows."""
    rows = materialize(_hashable("cosine", corpus, "vector").select("id", "vector"))
    reach, total = float(_metric("cosine", threshold)) + SLACK, rows.count()
    sample = overlapping_cells.sample_directions(rows, total)
    nodes = overlapping_cells.grow(sample, reach, CELL_BLOCKS * BLOCK_ROWS * len(sample) / max(total, 1))

    def link(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("own")
        ids, copies, originals = (np.frombuffer(b"".join(cell[c]), np.int64) for c in ("ids", "copies", "originals"))
        left = sum(map(len, cell["ids"][cell["own"] == cell["first"]])) // 8
        right = 0 if cell["first"].iloc[0] == cell["second"].iloc[0] else left
        root = _groups_within(values_of(b"".join(cell["items"]), len(ids), False), left, right, threshold)
        moved = np.flatnonzero(root != np.arange(len(ids)))
        return pd.DataFrame({"a": np.concatenate([ids[moved], copies]),
                             "b": np.concatenate([ids[root[moved]], originals])})

    # Comparing costs far more than its input's size suggests: a given number of partitions keeps adaptive
    # execution from merging them.
    tasks = int(corpus.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pair = ["cell", "first", "second"]
    links = materialize(overlapping_cells.deal(rows, nodes, reach).repartition(tasks, *pair)
                        .groupBy(*pair).applyInPandas(link, "a long, b long"))
    members = connected_components(links)
    groups = members.unionByName(members.select(F.col("root").alias("node"), "root").distinct())
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "root").select(F.col("node").alias("id"), F.col("root").alias("group_id"), "group_size")
