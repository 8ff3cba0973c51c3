"""Topics of made-up articles about three subjects."""

import random

from newsflow import jobs
from newsflow.operators import features as T
from newsflow.operators.topics import article_topics


def test_subjects_become_topics(spark):
    random.seed(2)
    subjects = {s: [f"{s}{i}" for i in range(10)] for s in ("river", "court", "match")}
    texts = [(i, " ".join(random.choices([*subjects[s], "said", "today"], k=30))) for i in range(90) for s in [list(subjects)[i % 3]]]
    news = spark.createDataFrame([*texts, (90, ""), (91, None)], "news_id long, text string")
    stops = spark.createDataFrame([("said",)], "word string")
    filtered, weights = T.filtered_tokens(news, stops), T.tf_idf_of(news, stops)[3]
    found = {r.news_id: (r.topic, r.name) for r in article_topics(filtered, weights, n_topics=3).collect() if r.news_id < 90}
    assert len(found) == 90 and len(set(found.values())) == 3
    for i, (topic, name) in found.items():
        assert topic == found[i % 3][0]
        assert set(name.split(", ")) <= set(list(subjects.values())[i % 3])
    assert article_topics(filtered.limit(0), weights.limit(0)).collect() == []


def test_weights_do_not_cut_texts_again(spark, small):
    """Weights that are read several times come from written term counts and equal the others."""
    weights = jobs._stored_weights(spark, small)
    assert not any("news.parquet" in file for file in weights.inputFiles())
    assert weights.exceptAll(jobs.tf_idf(spark, small)).isEmpty()
