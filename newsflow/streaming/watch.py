"""Alerts on tracked people: a stream over the crawl log with keyed state.

What is known about a URL (stored, listed, its first page) is Spark state under that URL, kept in RocksDB
and in the checkpoint. A batch therefore reads the state of its own URLs only, however many there are.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from newsflow import schemas
from newsflow.functions.html import ustrip
from newsflow.functions.sizing import broadcast_if_small
from newsflow.functions.text import sentences
from newsflow.operators.extract import article_fetches, extract_fields, listed_urls
from newsflow.operators.sentiment import score_texts
from newsflow.sites import DEFAULT_PROFILE, SiteProfile
from newsflow.sources.store import read_or_empty
from newsflow.streaming.runner import read_table_stream, run_to_end, start

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ALERT = "url string, sentence_no int, surname string, sentence string, negative double"
MAX_BROADCAST_NAMES = 1_000_000


class NewArticles(StatefulProcessor):
    """Gives a URL's first page once it was listed and fetched, in either order, and never again."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.known = handle.getValueState("known", "done boolean, listed boolean, text string, error string")

    def handleInitialState(self, key: tuple, initialState: Row, timerValues: object) -> None:
        self.known.update((True, True, None, None))

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        done, listed, text, error = self.known.get() if self.known.exists() else (False, False, None, None)
        if done:
            return
        fetched = text is not None
        pages = []
        for row in rows:
            listed = listed or row.fetch_id is None
            if row.fetch_id is not None and not fetched:
                pages.append((row.fetch_id, row.text, row.error))
        if pages:
            _, text, error = min(pages, key=lambda page: page[0])
        done = listed and text is not None
        self.known.update((True, True, None, None) if done else (False, listed, text, error))
        if done and error is None:
            yield Row(url=key[0], text=text)


@contextmanager
def state_on_disk(spark: SparkSession):
    """Queries started inside keep their state in RocksDB; the session's own setting comes back after."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def new_articles(crawl: DataFrame, stored: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """``url, text`` of every article in a stream of fetches that ingest would add to ``stored``."""
    pages = extract_fields(article_fetches(crawl, profile), profile).select("url", "fetch_id", "text", "error")
    links = listed_urls(crawl, profile).select("url", *[F.lit(None).cast(t).alias(c) for c, t in
                                                        (("fetch_id", "long"), ("text", "string"), ("error", "string"))])
    known = stored.filter("url IS NOT NULL").select("url").distinct().groupBy("url")
    return links.union(pages).groupBy("url").transformWithState(
        NewArticles(), "url string, text string", "Append", "None", initialState=known)


def watchlist_alerts(articles: DataFrame, persons: DataFrame, weights: DataFrame) -> DataFrame:
    """Sentences of ``articles(url, text)`` with a tracked surname as a word, and how negative they are."""
    names = persons.select(F.lower(ustrip(F.col("surname"))).alias("surname")).filter("surname <> ''").distinct()
    cut = articles.select("url", F.posexplode(sentences(F.col("text"))).alias("pos", "sentence"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("sentence"), F.lit(r"\p{L}+"), 0))
    hits = (cut.select("url", (F.col("pos") + 1).cast("int").alias("sentence_no"), "sentence", F.explode(words).alias("surname"))
            .join(broadcast_if_small(names, MAX_BROADCAST_NAMES), "surname"))
    key = ["url", "sentence_no"]
    scores = score_texts(hits.dropDuplicates(key), key, F.col("sentence"), weights)
    return (hits.join(scores, key)
            .select(*key, "surname", "sentence", F.col("scores")[schemas.LABELS.index("negative")].alias("negative")))


def alerts_batch(folder: str, persons: DataFrame, weights: DataFrame):
    """``foreachBatch`` handler. A batch owns one folder, so a repeated batch replaces its own alerts."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = watchlist_alerts(batch.checkpoint(), persons, weights)
        rows.write.mode("overwrite").parquet(os.path.join(folder, f"batch={batch_id}"))

    return handle


def stream_watchlist_alerts(spark: SparkSession, folder: str, pattern: str, stored: DataFrame, persons: DataFrame,
                            weights: DataFrame, alerts: str, checkpoint: str, files_per_batch: int | None = None,
                            trigger_seconds: int | None = None):
    """Catch up on the crawl log and return all alerts, or with ``trigger_seconds`` start a running query.

    ``stored`` is read at the very first start only; later articles are known from the checkpoint.
    """
    found = new_articles(read_table_stream(spark, folder, pattern, schemas.CRAWL_PAGES, files_per_batch), stored)
    handler = alerts_batch(alerts, persons, weights)
    with state_on_disk(spark):
        if trigger_seconds is not None:
            return start(found, handler, checkpoint, trigger_seconds)
        run_to_end(found, handler, checkpoint)
    return read_or_empty(spark, alerts, ALERT).drop("batch")
