"""Column expressions for register fields.

All of them are built from Spark's own SQL functions, so they run inside whole-stage code
generation; the only exception is Unicode normalisation (``nfc``), which Spark SQL lacks and
which is therefore a vectorised pandas UDF applied to as few values as possible.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The register's age convention: someone born in the as-of year is 1 year old.
AS_OF_YEAR = 2009

MALE = "E"
FEMALE = "K"


def gender_code(col: str | Column = "gender") -> Column:
    """Gender code with surrounding spaces removed and upper-cased: 'E', 'K' or anything else."""
    return F.upper(F.trim(F.col(col) if isinstance(col, str) else col))


def _date_parts(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, "/", -1)


def _bounded_number(part: Column, low: int, high: int) -> Column:
    """A part read as a whole number within [low, high]; null when empty, not digits or outside."""
    value = F.when(part.rlike(r"\A[0-9]+\z"), part.try_cast("int"))
    return F.when(value.between(low, high), value)


def date_part(col: str | Column, position: int, low: int, high: int) -> Column:
    """Part ``position`` (0-based) of a 'day/month/year' text with exactly three parts."""
    parts = _date_parts(col)
    return F.when(F.size(parts) == 3,
                  _bounded_number(F.get(parts, position), low, high)).cast("int")


def birth_day(col: str | Column = "date_of_birth") -> Column:
    return date_part(col, 0, 1, 31)


def birth_month(col: str | Column = "date_of_birth") -> Column:
    return date_part(col, 1, 1, 12)


def birth_year(col: str | Column = "date_of_birth") -> Column:
    return date_part(col, 2, 1, AS_OF_YEAR)


def age_from_year(year: Column, as_of_year: int = AS_OF_YEAR) -> Column:
    """Age in the register's convention; null with the year."""
    return (F.lit(as_of_year) - year + F.lit(1)).cast("int")


def age(col: str | Column = "date_of_birth", as_of_year: int = AS_OF_YEAR) -> Column:
    return age_from_year(birth_year(col), as_of_year)


def trim_white_space(col: str | Column) -> Column:
    """Text with white space removed at both ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _nfc_values(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


# Marked nondeterministic so that Catalyst never moves it (or a filter on its result) below an
# aggregation: callers apply it to distinct values, and it must stay there.
_nfc_udf = F.pandas_udf(_nfc_values, T.StringType()).asNondeterministic()


def nfc(col: str | Column) -> Column:
    """Unicode normal form C, computed by a vectorised Python function.

    Apply it after aggregating to distinct values. Pure ASCII text is already in form C and is
    returned as it is.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike("[^\\x00-\\x7F]"), _nfc_udf(c)).otherwise(c)
