"""Results do not depend on how the input is partitioned; the corpus job's tables agree."""

import pytest
from pyspark.sql import functions as F
from newsflow.operators import extract as X
from newsflow.operators import features as T
from newsflow.operators import mentions as M
from newsflow.operators import sentiment as S
from newsflow.sources.tables import read_table


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("parts", [1, 7])
def test_partitioning_does_not_change_results(spark, odd, parts):
    news = read_table(spark, odd, "news")
    crawl = read_table(spark, odd, "crawl_pages")
    phrases = read_table(spark, odd, "place_phrases")
    stops = read_table(spark, odd, "stop_words")
    mentions = read_table(spark, odd, "mention_rows")
    weights = read_table(spark, odd, "tone_weights")
    base = {
        "places": M.mentions_of(news, phrases)[1].drop("sentence"),
        "tfidf": T.tf_idf_of(news, stops)[3],
        "links": X.listing_links(crawl),
        "scores": S.sentiment_scores(mentions, weights).withColumn("score", F.round("score", 9)),
    }
    moved = {
        "places": M.mentions_of(news.repartition(parts), phrases)[1].drop("sentence"),
        "tfidf": T.tf_idf_of(news.repartition(parts), stops)[3],
        "links": X.listing_links(crawl.repartition(parts)),
        "scores": S.sentiment_scores(mentions.repartition(parts), weights)
        .withColumn("score", F.round("score", 9)),
    }
    for name in base:
        assert rows(base[name]) == rows(moved[name]), name
