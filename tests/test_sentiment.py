"""Sentiment scores, top-k, evaluation and weight fitting."""

import math

import pytest
from pyspark.sql import functions as F

import brute
from newsflow.operators import sentiment as S
from newsflow.sources.tables import read_table


def test_single_weight(spark):
    w = spark.createDataFrame([("Хорошо", "positive", math.log(6))], "term string, label string, weight double")
    m = spark.createDataFrame([(1, "  Хорошо!\n", False), (2, "ничего", False)],
                              "mention_id long, sentence string, is_analyzed boolean")
    got = {(r.mention_id, r.label): r.score for r in S.sentiment_scores(m, w).collect()}
    assert got[(1, "positive")] == pytest.approx(0.6)
    assert got[(1, "skip")] == pytest.approx(0.1)
    assert got[(2, "neutral")] == pytest.approx(0.2)
    top = S.sentiment_top_k(m, w).filter("mention_id = 1").orderBy("rank").collect()
    assert [r.label for r in top] == ["positive", "negative", "neutral", "skip"]


def test_against_brute_force(spark, small):
    mentions = read_table(spark, small, "mention_rows")
    weights = read_table(spark, small, "tone_weights")
    table = {}
    for r in weights.collect():
        table.setdefault(r.term.lower(), {}).setdefault(r.label, 0.0)
        table[r.term.lower()][r.label] += r.weight
    got = {(r.mention_id, r.label): r.score for r in S.sentiment_scores(mentions, weights).collect()}
    for r in mentions.collect():
        want = brute.scores(r.sentence.strip(), table)
        for lab, sc in zip(brute.LABELS, want):
            assert got[(r.mention_id, lab)] == pytest.approx(sc, abs=1e-9)


def test_upsert_only_pending(spark, small):
    mentions = read_table(spark, small, "mention_rows")
    weights = read_table(spark, small, "tone_weights")
    updates = S.score_pending(mentions, weights)
    once = S.upsert_tonality(mentions, updates)
    twice = S.upsert_tonality(once, updates)
    assert once.exceptAll(twice).count() == 0
    before = mentions.filter(F.col("is_analyzed").isNull() | F.col("is_analyzed"))
    assert before.exceptAll(once).count() == 0
    assert once.filter(F.col("is_analyzed") == F.lit(False)).count() == 0


def test_evaluation_and_fit(spark, small):
    labels = read_table(spark, small, "tone_labels")
    ev = {r.label: r for r in S.evaluate_tone_model(labels, read_table(spark, small, "tone_weights")).collect()}
    assert ev["all"].support == labels.filter("label is not null").count()
    learnt = S.fit_tone_weights(labels)
    rows = labels.filter("label is not null").select(
        "sample_id", "label", F.size(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)).alias("n")
    ).filter("n > 0")
    scored = S.score_texts(rows.join(labels.select("sample_id", "text"), "sample_id"), "sample_id",
                           F.col("text"), learnt)
    pred = rows.join(scored, "sample_id").select("label", S.predicted_label(F.col("scores")).alias("p"))
    total = pred.count()
    acc = pred.filter("label = p").count() / total
    majority = pred.groupBy("label").count().agg(F.max("count")).first()[0] / total
    assert acc >= majority + 0.10


def test_evaluation_against_brute_force(spark, small):
    labels = read_table(spark, small, "tone_labels")
    weights = read_table(spark, small, "tone_weights")
    table = {}
    for r in weights.collect():
        table.setdefault(r.term.lower(), {}).setdefault(r.label, 0.0)
        table[r.term.lower()][r.label] += r.weight
    rows = [r for r in labels.collect() if r.label is not None]
    pred = []
    for r in rows:
        sc = dict(zip(brute.LABELS, brute.scores(r.text, table)))
        pred.append((r.label, min(brute.LABELS, key=lambda lab: (-sc[lab], lab))))
    got = {r.label: r for r in S.evaluate_tone_model(labels, weights).collect()}
    for lab in brute.LABELS:
        support = sum(1 for t, _ in pred if t == lab)
        predicted = sum(1 for _, p in pred if p == lab)
        correct = sum(1 for t, p in pred if t == p == lab)
        assert (got[lab].support, got[lab].predicted, got[lab].correct) == (support, predicted, correct)
        if predicted:
            assert got[lab].precision == pytest.approx(correct / predicted)
        else:
            assert got[lab].precision is None
    assert got["all"].correct == sum(1 for t, p in pred if t == p)


def test_drift_counts_top_labels_per_month(spark):
    """Made-up sentences: two labels in one month, one without known words, and one without an article."""
    weights = spark.createDataFrame([("good", "positive", 2.0), ("bad", "negative", 2.0)], "term string, label string, weight double")
    news = spark.sql("SELECT 1L AS news_id, TIMESTAMP_NTZ'2022-03-05' AS published_at")
    rows = [(1, 1, "good", False), (2, 1, "Bad\n", False), (3, 1, "bad bad", False), (4, 1, "other", False),
            (5, 1, "good", True), (6, 9, "good", False), (7, 1, "good", None)]
    mentions = spark.createDataFrame(rows, "mention_id long, news_id long, sentence string, is_analyzed boolean")
    got = {r.label: (r.month, r.sentences, r.share, r.unknown) for r in S.tonality_drift(mentions, news, weights).collect()}
    assert got == {"positive": ("2022-03", 1, 0.25, 0), "negative": ("2022-03", 3, 0.75, 1)}
