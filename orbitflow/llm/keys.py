"""Columns that identify texts and documents, and count words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words are runs of characters other than space and the controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def text_key(text: Column) -> Column:
    """Equal texts, and only they but for a chance of 2**-64 for each pair, have equal keys."""
    return F.xxhash64(text)


def document_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Rows with equal doc_id and text are one document."""
    return F.struct(F.col(doc_id).alias("id"), text_key(F.col(text)).alias("text"))


def word_count(text: Column) -> Column:
    """The number of words of ``text``; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
