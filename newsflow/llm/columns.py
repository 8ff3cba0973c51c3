"""Column expressions and key handling shared by the document operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
NO_ID = (1 << 63) - 1


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. All-ASCII texts take the faster built-in ``lower``."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, upper, upper.lower())))


def id_or_last(column: str = "doc_id") -> Column:
    """A document id that is never null: rows without an id count as one last document."""
    return F.coalesce(F.col(column).cast("long"), F.lit(NO_ID))
