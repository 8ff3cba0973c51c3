"""The network of people named in the same articles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.operators.reports import known_persons, merge_names


def person_links(names: DataFrame) -> DataFrame:
    """``person, other, articles`` for every two persons that an article names, in both directions."""
    named = merge_names(names.select("news_id", "person"), known_persons(names)).select("news_id", "person").distinct().checkpoint()
    other = named.withColumnRenamed("person", "other")
    once = named.join(other, "news_id").filter("person < other").groupBy("person", "other").agg(F.count("*").alias("articles"))
    return once.select("person", "other", "articles", F.explode(F.array(F.lit(False), F.lit(True))).alias("back")).select(
        F.when(F.col("back"), F.col("other")).otherwise(F.col("person")).alias("person"),
        F.when(F.col("back"), F.col("person")).otherwise(F.col("other")).alias("other"), "articles")


def importance(links: DataFrame, damping: float = 0.85, change: float = 5e-5) -> DataFrame:
    """``person, links, importance``: weighted PageRank over ``person, other, articles``.

    Each person hands ``damping`` of their importance to the others, by articles in common; the rest is
    shared out evenly. It starts from each person's share of all links, which is close to the
    result, and ends when one more step changes no value by more than the part ``change``.
    """
    links = links.checkpoint()
    totals = links.groupBy("person").agg(F.sum("articles").alias("total"), F.count("*").alias("links")).checkpoint()
    n, whole = totals.agg(F.count("*"), F.sum("total")).first()
    if not n:
        return totals.select("person", "links", F.lit(0.0).alias("importance"))
    handed = (links.join(totals.select(F.col("person").alias("other"), "total"), "other")
              .select("person", "other", (damping * F.col("articles") / F.col("total")).alias("part")).checkpoint())
    now = totals.select("person", (F.col("total") / whole).alias("importance"))

    def step(values: DataFrame) -> DataFrame:
        return (handed.join(values.withColumnRenamed("person", "other"), "other").groupBy("person")
                .agg((F.sum(F.col("part") * F.col("importance")) + (1 - damping) / n).alias("importance")))

    moved = 1.0
    while moved > change:
        before = step(step(step(now))).checkpoint()
        now = step(before).checkpoint()
        both = now.join(before.withColumnRenamed("importance", "earlier"), "person")
        moved = both.agg(F.max(F.abs(F.col("importance") - F.col("earlier")) / F.col("importance"))).first()[0]
    return totals.select("person", "links").join(now, "person")


def key_people(names: DataFrame) -> DataFrame:
    """How central each person is: ``person, links, importance``. Persons never named with another are left out."""
    return importance(person_links(names))
