"""Order-dependent column values computed without pulling a table into one task.

Rows are dealt into ranges of the order column, about equally full. Each range is worked on by
itself, and one row per range carries the result over to the next ranges. The order column must be unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _in_ranges(df: DataFrame, order_col: str, ranges: int | None) -> DataFrame:
    """Add ``_range``. Its borders are fixed values, so a task that runs again deals rows alike."""
    n = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    borders = df.approxQuantile(order_col, [i / n for i in range(1, n)], 0.2 / n) if n > 1 else []
    passed = F.filter(F.array(*[F.lit(b) for b in sorted({int(b) for b in borders})]), lambda b: F.col(order_col) >= b)
    return df.withColumn("_range", F.size(passed) if borders else F.lit(0))


def exclusive_running_total(df: DataFrame, order_col: str, value_col: str, out_col: str,
                            ranges: int | None = None) -> DataFrame:
    """Add ``out_col`` = sum of ``value_col`` over all rows with a smaller ``order_col``."""
    ranged = _in_ranges(df, order_col, ranges)
    earlier = (Window.unboundedPreceding, -1)
    local = F.sum(value_col).over(Window.partitionBy("_range").orderBy(order_col).rowsBetween(*earlier))
    totals = ranged.groupBy("_range").agg(F.sum(value_col).alias("_total"))
    offsets = totals.select("_range", F.sum("_total").over(Window.orderBy("_range").rowsBetween(*earlier)).alias("_offset"))
    total = F.coalesce("_local", F.lit(0)) + F.coalesce("_offset", F.lit(0))
    return (ranged.withColumn("_local", local).join(F.broadcast(offsets), "_range")
            .withColumn(out_col, total.cast("long")).drop("_range", "_local", "_offset"))


def previous_value(df: DataFrame, order_col: str, value_col: str, out_col: str,
                   ranges: int | None = None) -> DataFrame:
    """Add ``out_col`` = ``value_col`` of the row before in ``order_col``, NULL for the first row."""
    ranged = _in_ranges(df, order_col, ranges)
    last = ranged.groupBy("_range").agg(F.max_by(value_col, order_col).alias("_last"))
    carried = last.select("_range", F.lag("_last").over(Window.orderBy("_range")).alias("_carried"))
    own = F.lag(value_col).over(Window.partitionBy("_range").orderBy(order_col))
    return (ranged.withColumn("_own", own).join(F.broadcast(carried), "_range")
            .withColumn(out_col, F.coalesce("_own", "_carried")).drop("_range", "_own", "_carried"))
