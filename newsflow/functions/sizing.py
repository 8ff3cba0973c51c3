"""Size checks that decide whether a side of a join may be broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_IDS = 5_000_000  # rows of one bigint column, about 100 MB as a hash table

def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast only when the table is proven to hold at most ``max_rows`` rows.

    Otherwise the table is returned as is and the optimizer (with adaptive execution) picks a
    shuffle join. Use for lookup tables such as the gazetteer or weights, whose size does
    not grow with the corpus but is not bounded by the code either.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def lookup_values(df: DataFrame, column: str) -> list:
    """One column of a lookup table that is kept by hand, such as a stop list, as plain values."""
    return [r[0] for r in df.select(column).collect()]
