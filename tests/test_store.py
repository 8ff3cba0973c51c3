"""Ingest, analysis and scoring jobs against an append-only store: replays add nothing."""

import pytest

from newsflow.jobs import work_dir
from newsflow.operators.crawl import new_urls
from newsflow.operators.extract import listing_links
from newsflow.sources.store import ArticleStore
from newsflow.sources.tables import read_table


@pytest.fixture()
def store(spark, odd):
    return ArticleStore(spark, read_table(spark, odd, "news"), read_table(spark, odd, "mention_rows"),
                        work_dir(spark, "test-store"))


def test_taken_ids_are_replaced(spark, store):
    """Made-up articles: two share an id, and one has the id of a stored row."""
    stored = store.all_news_rows().select("news_id").first().news_id
    rows = spark.createDataFrame([(-5, "u1"), (-5, "u2"), (stored, "u3"), (-6, "u4")], "news_id long, url string")
    rows = rows.selectExpr("news_id", "url", "'t' AS title", "TIMESTAMP_NTZ'2022-01-01' AS published_at",
                           "'x' AS text", "0 AS comment_count", "false AS is_analyzed")
    ids = {r.url: r.news_id for r in store.append_news(rows).collect()}
    assert ids["u1"] == -5 and ids["u4"] == -6 and len({*ids.values(), stored}) == 5
    assert store.append_news(rows).count() == 0


def test_rejects_forget_stored_urls_and_keep_the_latest_reason(spark, store):
    known = store.all_news_rows().filter("url IS NOT NULL").first().url
    for tries in ([(known, None, "not_fetched"), ("u", None, "not_fetched")], [("u", 7, "title")]):
        store.append_rejects(spark.createDataFrame(tries, "url string, fetch_id long, reason string"))
    assert [tuple(r) for r in store.rejects().collect()] == [("u", 7, "title")]
