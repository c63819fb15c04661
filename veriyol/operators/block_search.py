"""Nearest items of many requests at once, by blocks.

Requests and items are packed into blocks, one row for each Arrow batch, and every block of items meets every
block of requests. Only packed blocks move, never a row for each pair.

Many requests are split into groups, and each task compares one group with a share of the items. The more groups,
the larger the shares: a request has ``k`` results from every share, so what the tasks hand on grows with the
requests alone, not with requests times tasks.

* Hashed search looks items up in the buckets that a block of requests asks for: every bucket has a bitmap of these
  requests, and an item is a candidate for the union of the bitmaps of its buckets. An item has one bucket in each
  band, however many a request asks for.
* Whether an item can still be among the ``k`` nearest is a linear inequality in the dot product of item and
  request, under all four distances. One matrix product therefore rules out almost all items of a block; the
  exact distance of the others decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veriyol.session import materialize

# Requests and items whose distances are in memory at once.
REQUESTS_TOGETHER = 512
ITEMS_TOGETHER = 4096
# Items whose products with requests are in memory at once.
PRODUCTS_TOGETHER = 512
# Items whose candidates are in memory at once where these alone are compared.
SPARSE_ITEMS_TOGETHER = 16384
# Requests in a group, and bucket keys that these ask for, at most; results that a task holds before it hands them on.
MANY_REQUESTS = 2500
KEYS_TOGETHER = 2_000_000
RESULTS_HELD = 20_000_000

FOUND = "query_id long, k long, id long, distance double, band_hits long, scored long"


def _total(terms: np.ndarray) -> np.ndarray:
    return terms.sum(axis=-1)


def _total_in_order(terms: np.ndarray) -> np.ndarray:
    """Row sums that add one value after the other, as column expressions do, so both round alike."""
    return np.add.accumulate(terms, axis=-1)[..., -1]


def _np_distances(metric: str, items: np.ndarray, q, total=_total) -> np.ndarray:
    """Distance of every item to ``q``, which is one value or one for each item."""
    if metric in ("jaccard", "hamming"):
        inter = np.bitwise_count(items & q).astype(np.float64)
        if metric == "hamming":
            return np.bitwise_count(items ^ q).astype(np.float64)
        union = np.bitwise_count(items | q).astype(np.float64)
        with np.errstate(invalid="ignore", divide="ignore"):
            return 1.0 - inter / union
    if metric == "cosine":
        dots = total(items * q)
        norms = np.sqrt(total(items * items)) * np.sqrt(total(q * q))
        return 1.0 - dots / norms
    if metric == "euclidean":
        diff = items - q
        return np.sqrt(total(diff * diff))
    raise ValueError(metric)


def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns every batch of rows into one row with the bytes of each whole column."""
    for batch in batches:
        if batch.num_rows:
            flat = [c.flatten() if pa.types.is_list(c.type) else c for c in batch.columns]
            yield pa.RecordBatch.from_pydict(
                {name: pa.array([np.ascontiguousarray(c.to_numpy(zero_copy_only=False)).tobytes()], pa.binary())
                 for name, c in zip(batch.schema.names, flat, strict=True)})


def packed(rows: DataFrame) -> DataFrame:
    return rows.mapInArrow(pack_rows, ", ".join(f"{c} binary" for c in rows.columns))


def values_of(raw: bytes, n: int, bits: bool) -> np.ndarray:
    """The values of a packed column: bit masks, or one row of doubles for each value."""
    return np.frombuffer(raw, np.int64) if bits else np.frombuffer(raw, np.float64).reshape(n, -1)


def coordinates(metric: str, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values as single-precision vectors (of length 1 for cosine), and their squared lengths."""
    if values.ndim == 1:
        x = np.unpackbits(values.byteswap().view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32)
    elif metric == "cosine":
        x = (values / np.sqrt((values * values).sum(axis=1))[:, None]).astype(np.float32)
    else:
        x = values.astype(np.float32)
    return x, np.einsum("ij,ij->i", x, x)


def within(metric: str, x: np.ndarray, x2: np.ndarray, y: np.ndarray, y2: np.ndarray, reach) -> np.ndarray:
    """(y, x) matrix that is False only where the distance of the two is certainly more than y's ``reach``."""
    anything = np.isinf(np.broadcast_to(np.asarray(reach, np.float64), len(y)))
    reach = np.where(anything, 0.0, reach)
    if metric == "cosine":
        a, b, least = np.ones(len(y)), np.zeros(len(y)), 1 - reach
    elif metric == "jaccard":
        a, b, least = 2 - reach, 1 - reach, (1 - reach) * y2
    else:
        a, b, least = np.full(len(y), 2.0), np.ones(len(y)), y2 - (reach if metric == "hamming" else reach ** 2)
    # More than what single precision can be off by.
    least = least - 1.2e-7 * (x.shape[1] + 8) * (y2 + x2.max(initial=0))
    least = np.where(anything, -np.inf, least).astype(np.float32)[:, None]
    y = y * a[:, None].astype(np.float32)
    if b.any():
        x, y = np.column_stack([x, x2]), np.column_stack([y, -b.astype(np.float32)])
    # Products of a few items at a time stay in the processor's cache, and in the same memory.
    near, dots = np.empty((len(y), len(x)), bool), np.empty((len(y), min(len(x), PRODUCTS_TOGETHER)), np.float32)
    for start in range(0, len(x), PRODUCTS_TOGETHER):
        some = x[start:start + PRODUCTS_TOGETHER]
        part = np.matmul(y, some.T, out=dots[:, :len(some)])
        np.less(part, least, out=near[:, start:start + len(some)])
    return np.logical_not(near, out=near)


class _Buckets:
    """For every bucket that some requests ask for, whose ``keys`` have one row for each request, a bitmap of them."""

    def __init__(self, keys: np.ndarray):
        self.asked, row = np.unique(keys, return_inverse=True)
        # The last bitmap, an empty one, is for buckets that no request asks for.
        bitmaps = np.zeros((len(self.asked) + 1, -(-len(keys) // 64) * 8), np.uint8)
        for request, rows in enumerate(row.reshape(keys.shape)):
            bitmaps[rows, request >> 3] |= np.uint8(128 >> (request & 7))
        self.bitmaps = bitmaps.view(np.uint64)

    def askers(self, keys: np.ndarray) -> np.ndarray:
        """For every item, a bitmap of the requests that ask for any of its buckets."""
        known, code = np.unique(keys, return_inverse=True)
        place = np.minimum(np.searchsorted(self.asked, known), len(self.asked) - 1)
        rows = np.where(self.asked[place] == known, place, len(self.asked))[code.reshape(keys.shape)]
        union = self.bitmaps[rows[:, 0]]
        for column in np.ascontiguousarray(rows.T[1:]):
            union |= self.bitmaps[column]
        return union.view(np.uint8)


class _Requests:
    """Some requests with the nearest items that they have met so far."""

    def __init__(self, metric: str, query_id, k, values, keys):
        self.metric, self.query_id, self.k, self.values, self.keys = metric, query_id, k, values, keys
        self.wanted = np.maximum(k, 1)
        self.x, self.x2 = coordinates(metric, values)
        # Distance and id of the last item wanted, once there are enough.
        self.reach, self.last = np.full(len(k), np.inf), np.full(len(k), np.iinfo(np.int64).max)
        self.scored, self.met = np.zeros(len(k), np.int64), False
        self.found, self.new = [np.zeros(0, t) for t in (np.int64, np.int64, np.float64, np.int64)], []

    def meet(self, ids, values, x, x2, item_keys, askers, sparse: bool) -> None:
        if askers is not None:
            members = np.unpackbits(askers, axis=1, count=len(self.k))
            # Sums of up to 255 rows fit into a byte.
            count = sum(members[s:s + 255].sum(axis=0, dtype=np.uint8).astype(np.int64)
                        for s in range(0, len(members), 255))
            self.scored += count
        if sparse:
            parts, members = [], np.ascontiguousarray(members.T).view(bool)
            for r in np.flatnonzero(count):
                at = np.flatnonzero(members[r])
                if self.reach[r] < np.inf and values.ndim > 1:
                    at = at[within(self.metric, x[at], x2[at], self.x[r:r + 1], self.x2[r:r + 1], self.reach[r])[0]]
                d = _np_distances(self.metric, values[at], self.values[r], _total_in_order)
                near = np.flatnonzero(~(d > self.reach[r]))
                if len(near):
                    parts.append((np.full(len(near), r), at[near], d[near]))
            if not parts:
                return
            row, at, d = map(np.concatenate, zip(*parts, strict=True))
        else:
            near = within(self.metric, x, x2, self.x, self.x2, self.reach)
            row, at = np.divmod(np.flatnonzero(near), len(ids))
            if askers is not None:
                candidate = members[at, row].view(bool)
                row, at = row[candidate], at[candidate]
            d = _np_distances(self.metric, values[at], self.values[row],
                              _total if item_keys is None else _total_in_order)
        near = ~((d > self.reach[row]) | ((d == self.reach[row]) & (ids[at] > self.last[row])))
        row, at, d = row[near], at[near], d[near]
        hits = (np.zeros(len(row), np.int64) if item_keys is None or sparse
                else (item_keys[at] == self.keys[row]).sum(axis=1))
        self.new.append((row, ids[at], d, hits))
        if 2 * sum(len(n[0]) for n in self.new) > len(self.found[0]):
            self.settle()

    def settle(self) -> None:
        """Keep the nearest of all items found, and how far the last one wanted is."""
        row, ids, d, hits = (np.concatenate(c) for c in zip(self.found, *self.new, strict=True))
        order = np.lexsort((ids, d, row))
        row = row[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        kept = place < self.wanted[row]
        self.found, self.new = [row[kept], *(c[order][kept] for c in (ids, d, hits))], []
        last = place == self.wanted[row] - 1
        self.reach[row[last]] = np.nan_to_num(d[order][last], nan=np.inf)
        self.last[row[last]] = ids[order][last]

    def result(self) -> pa.RecordBatch:
        self.settle()
        row, ids, d, hits = self.found
        first = np.searchsorted(row, row) == np.arange(len(row))
        # Requests whose candidates here are all out of reach have a row without an item, for their number.
        rest = np.setdiff1d(np.flatnonzero(self.scored), row)
        every, none = np.concatenate([row, rest]), [None] * len(rest)
        return pa.RecordBatch.from_pydict({
            "query_id": self.query_id[every], "k": self.k[every],
            "id": pa.array([*ids.tolist(), *none], pa.int64()) if none else ids,
            "distance": pa.array([*d.tolist(), *none], pa.float64()) if none else d,
            "band_hits": np.concatenate([hits, np.zeros(len(rest), np.int64)]),
            "scored": np.concatenate([np.where(first, self.scored[row], 0), self.scored[rest]])})


def _search(metric: str, bits: bool, hashed: bool, sparse: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["block"] not in held:
                    if sum(len(r.found[0]) for block in held.values() for r in block[0]) > RESULTS_HELD:
                        yield from (r.result() for block in held.values() for r in block[0])
                        held = {}
                    held[row["block"]] = _read_requests(metric, bits, hashed, row)
                requests, buckets = held[row["block"]]
                ids = np.frombuffer(row["id"], np.int64)
                values = values_of(row["value"], len(ids), bits)
                x, x2 = coordinates(metric, values)
                keys = np.frombuffer(row["keys"], np.int64).reshape(len(ids), -1) if hashed else None
                # Few items first: they show how near the others must be.
                most = SPARSE_ITEMS_TOGETHER if sparse else ITEMS_TOGETHER
                start, step = 0, most if requests[0].met else 256
                while start < len(ids):
                    part = slice(start, start + step)
                    askers = buckets.askers(keys[part]) if hashed else None
                    for i, some in enumerate(requests):
                        own = slice(i * REQUESTS_TOGETHER // 8, (i + 1) * REQUESTS_TOGETHER // 8)
                        some.meet(ids[part], values[part], x[part], x2[part], keys[part] if hashed else None,
                                  askers[:, own] if hashed else None, sparse)
                    start, step = start + step, min(start + step, most)
                for some in requests:
                    some.met = True
        yield from (r.result() for block in held.values() for r in block[0])
    return run


def _read_requests(metric: str, bits: bool, hashed: bool, row: dict) -> tuple[list[_Requests], _Buckets | None]:
    """The requests of a block in small parts, and the buckets that they ask for."""
    query_id, k = (np.frombuffer(row[c], np.int64) for c in ("query_id", "k"))
    values = values_of(row["q_value"], len(k), bits)
    keys = np.frombuffer(row["q_keys"], np.int64).reshape(len(k), -1) if hashed else None
    parts = [slice(s, s + REQUESTS_TOGETHER) for s in range(0, len(k), REQUESTS_TOGETHER)]
    return ([_Requests(metric, query_id[p], k[p], values[p], keys[p] if hashed else None) for p in parts],
            _Buckets(keys) if hashed else None)


def nearest_items(metric: str, items: DataFrame, requests: DataFrame, sparse: bool = False) -> DataFrame:
    """The ``k`` nearest items of every request in each task's share of the items, still to be ranked: (query_id,
    k, id, distance, band_hits, scored).

    ``items`` has ``id`` and ``value``, ``requests`` has ``query_id``, ``k`` and ``value``. With a column ``keys``
    in both, an array of bucket keys, only items that share a key with a request are its candidates; the sum of
    ``scored`` is their number, also over rows without an ``id``. All items have equally many keys, and so have all requests. ``sparse`` computes
    distances to candidates alone, for requests that ask for other buckets than their own.
    """
    spark = items.sparkSession
    hashed, bits = "keys" in items.columns, dict(items.dtypes)["value"] == "bigint"
    asked = materialize(requests.select(
        "query_id", F.col("k").cast("long").alias("k"), F.col("value").alias("q_value"),
        *([F.col("keys").alias("q_keys")] if hashed else [])))
    size = asked.agg(F.count(F.lit(1)).alias("n"), (F.max(F.size("q_keys")) if hashed else F.lit(0)).alias("keys")).first()
    groups = max(-(-size["n"] // MANY_REQUESTS), -(-size["n"] * (size["keys"] or 0) // KEYS_TOGETHER), 1)
    blocks = packed(items.select("id", "value", *(["keys"] if hashed else [])))
    if groups > 1:
        # Every group reads the items where they are stored.
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        blocks = materialize(blocks).coalesce(max(-(-tasks // groups), 1))
    asked = packed(asked.repartition(groups)).withColumn("block", F.monotonically_increasing_id())
    return blocks.crossJoin(asked.hint("shuffle_replicate_nl")).mapInArrow(_search(metric, bits, hashed, sparse), FOUND)
