"""Connected components of a link table, with small bounded steps and no driver-side graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _signature(links: DataFrame) -> tuple:
    """Row count and an order-free checksum, to tell when the links no longer change."""
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of ``links(a, b)``: ``node, root``.

    Alternates two rewirings until nothing changes: every node's larger neighbours are linked to
    its smallest neighbour, then its smaller neighbours are. The number of links never grows and
    the rounds grow with the logarithm of the longest chain. Each round is written to the
    session's checkpoint folder, so a lost executor costs one round at most. Ids are compared as
    they are; null ids are left out. An empty table gives no rows.
    """
    links = (links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = _signature(links)
    while before[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = (both.filter("b > a").join(nearest, "a")
                  .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = (larger.join(lowest, "a")
                   .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                             F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
                   .select("e.*").filter("a <> b").distinct())
        links = smaller.checkpoint()
        after = _signature(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
