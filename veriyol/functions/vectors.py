"""Column expressions for binary and float vectors.

Binary vectors of up to 63 positions are packed into one ``long`` once, after which Jaccard and
Hamming distances are a handful of bit operations that run inside generated code. Float vectors
are cast to double before any arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_binary_vector(col: str | Column, dim: int) -> Column:
    """True for a non-null array of exactly ``dim`` values, each 0 or 1."""
    c = _c(col)
    return F.coalesce(
        (F.size(c) == dim) & F.forall(c, lambda x: x.isNotNull() & x.isin(0, 1)), F.lit(False))


def is_float_vector(col: str | Column, dim: int) -> Column:
    """True for a non-null array of exactly ``dim`` non-null values."""
    c = _c(col)
    return F.coalesce((F.size(c) == dim) & F.forall(c, lambda x: x.isNotNull()), F.lit(False))


def pack_bits(col: str | Column) -> Column:
    """A 0/1 array read as a binary number, first value most significant."""
    return F.aggregate(_c(col), F.lit(0).cast("long"), lambda acc, x: acc * 2 + x.cast("long"))


def jaccard_distance_packed(a: str | Column, b: str | Column) -> Column:
    """1 − |a ∩ b| / |a ∪ b| for sets packed as bit masks; null when both are empty."""
    inter = F.bit_count(_c(a).bitwiseAND(_c(b)))
    union = F.bit_count(_c(a).bitwiseOR(_c(b)))
    return F.lit(1.0) - F.try_divide(inter.cast("double"), union.cast("double"))


def hamming_distance_packed(a: str | Column, b: str | Column) -> Column:
    """Number of differing positions, as a double."""
    return F.bit_count(_c(a).bitwiseXOR(_c(b))).cast("double")


def to_double_array(col: str | Column) -> Column:
    return _c(col).cast("array<double>")


def dot(a: str | Column, b: str | Column) -> Column:
    return F.aggregate(F.zip_with(_c(a), _c(b), lambda x, y: x * y), F.lit(0.0),
                       lambda acc, v: acc + v)


def norm(a: str | Column) -> Column:
    return F.sqrt(F.aggregate(F.transform(_c(a), lambda x: x * x), F.lit(0.0),
                              lambda acc, v: acc + v))


def is_zero_vector(col: str | Column) -> Column:
    return F.forall(_c(col), lambda x: x == 0)


def cosine_distance(a: str | Column, b: str | Column) -> Column:
    """1 − a·b / (|a||b|) in double."""
    return F.lit(1.0) - dot(a, b) / (norm(a) * norm(b))


def cosine_distance_from_norms(a: str | Column, b: str | Column, norm_a: str | Column,
                               norm_b: str | Column) -> Column:
    """``cosine_distance`` with both norms already computed."""
    return F.lit(1.0) - dot(a, b) / (_c(norm_a) * _c(norm_b))


def euclidean_distance(a: str | Column, b: str | Column) -> Column:
    """Root of summed squared differences, in double."""
    diff2 = F.zip_with(_c(a), _c(b), lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(diff2, F.lit(0.0), lambda acc, v: acc + v))
