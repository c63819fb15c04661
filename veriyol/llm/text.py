"""Text rules shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of ASCII digits, lower-case ASCII letters and anything beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ASCII_SPACE = " \t\n\x0b\f\r"
TEXTS_AT_ONCE = 500


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character left alone."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """The words of ``text`` in order; null when the text is null."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(WORD_PATTERN), F.lit(0))


def fold(doc_id: Column, folds: int) -> Column:
    """Fold number of a document, from the CRC-32 of its id written as text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds


def text_function(prepare: Callable[[], Callable], returns: str, kind: pa.DataType) -> Callable:
    """A function of a text column that runs in Arrow batches where the rows lie.

    ``prepare`` is called once per task and gives the function of one text (or None); its results
    have the Arrow type ``kind``, which is ``returns`` in Spark's terms. Only ``TEXTS_AT_ONCE`` texts
    and results of a batch are Python objects at a time.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        apply = prepare()
        for batch in batches:
            parts = [pa.array([apply(t) for t in batch.slice(at, TEXTS_AT_ONCE).to_pylist()], kind)
                     for at in range(0, len(batch), TEXTS_AT_ONCE)]
            yield pa.concat_arrays(parts) if parts else pa.array([], kind)

    return F.arrow_udf(run, returns)
