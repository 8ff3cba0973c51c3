"""Tokens, stop words, term counts, vocabulary, IDF and TF-IDF, with pyspark.ml parity."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.ml.feature import IDF, CountVectorizer, StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from newsflow.operators import features as T
from newsflow.sources.tables import line_pieces, read_table, scan_text_lines

# Made-up documents covering double spaces, punctuation, ё and an empty text.
DOCS = [(1, "Кот  и Пёс, кот "), (2, "пёс и дом"), (3, "кот дом дом"), (4, "")]


def test_hand_cases(spark):
    news = spark.createDataFrame(DOCS, "news_id long, text string")
    toks = {r.news_id: r.tokens for r in T.tokenize(news).collect()}
    assert toks[1] == ["кот", "", "и", "пёс,", "кот"] and toks[4] == [""]
    filt = {r.news_id: r.filtered for r in T.remove_stop_words(T.tokenize(news), ["и"]).collect()}
    assert filt[1] == ["кот", "", "пёс,", "кот"]
    stops = spark.createDataFrame([("и",)], "word string")
    _, _, idf, _ = T.tf_idf_of(news, stops)
    got = {r.term: r.idf for r in idf.collect()}
    assert got["дом"] == pytest.approx(math.log(5 / 3)) and got[""] == pytest.approx(math.log(5 / 3))
    assert got["пёс"] == pytest.approx(math.log(5 / 2))


def test_whitespace_only_text(spark):
    news = spark.createDataFrame([(1, "  \n"), (2, " a")], "news_id long, text string")
    toks = {r.news_id: r.tokens for r in T.tokenize(news).collect()}
    assert toks == {1: [], 2: ["", "a"]}


def test_parity_with_spark_ml(spark, small):
    news = read_table(spark, small, "news")
    stops = T.stop_list(read_table(spark, small, "stop_words"))
    words = Tokenizer(inputCol="text", outputCol="tokens").transform(news.fillna({"text": ""}))
    filt = StopWordsRemover(inputCol="tokens", outputCol="filtered", stopWords=stops,
                            caseSensitive=True).transform(words)
    cv = CountVectorizer(inputCol="filtered", outputCol="tf").fit(filt)
    idf = IDF(inputCol="tf", outputCol="w").fit(cv.transform(filt))
    idf_values = idf.idf.toArray()
    want = {term: float(idf_values[i]) for i, term in enumerate(cv.vocabulary)}
    mine = T.filtered_tokens(news, read_table(spark, small, "stop_words"))
    mine_rows = {r.news_id: r.filtered for r in mine.collect()}
    assert mine_rows == {r.news_id: r.filtered for r in filt.collect()}
    _, vocab, dfs, _ = T.tf_idf_of(news, read_table(spark, small, "stop_words"))
    got = {r.term: r.idf for r in dfs.collect()}
    assert set(got) == set(want)
    for term, v in want.items():
        assert got[term] == pytest.approx(v, abs=1e-9)


def plain_pieces(texts):
    """Pieces of all lines, one character at a time: (line, article, text)."""
    glued = [(c, i) for i, t in enumerate(texts) for c in t or ""]
    found, line, start, at = {}, 1, True, 0
    while at < len(glued):
        c, i = glued[at]
        if c in "\r\n":
            if start:
                found[line, i] = ""
            at += c == "\r" and at + 1 < len(glued) and glued[at + 1][0] == "\n"
            line, start = line + 1, True
        else:
            found[line, i] = found.get((line, i), "") + c
            start = False
        at += 1
    return found


def plain_tokens(line):
    tokens = re.split(r"[ \t\n\r\f\v]", line.lower())
    while tokens and not tokens[-1] and line:
        tokens.pop()
    return tokens


@pytest.mark.parametrize("ranges", [1, 4])
def test_lines_across_articles(spark, ranges):
    """Made-up articles with breaks and words cut anywhere between them."""
    random.seed(ranges)
    corpora = [["a\r", "\nb"], ["a\r", "", None, "\n", "\n\nb\r"], ["\n", "\r", "\n\r\n", "x"], ["", None], ["c\r\nd", "a\n", " \n", "b "],
               *[["".join(random.choices("aB  \r\n\t", k=random.randrange(7))) for _ in range(30)] for _ in range(2)]]
    for texts in corpora:
        news = spark.createDataFrame(list(enumerate(texts)), "news_id long, text string")
        wanted = plain_pieces(texts)
        assert {(r.line_no, r.news_id): r.text for r in scan_text_lines(news, ranges).collect()} == wanted
        lines = {}
        for (line, _), text in sorted(wanted.items()):
            lines[line] = lines.get(line, "") + text
        counts = {(line, t): n for line, text in lines.items() for t, n in Counter(plain_tokens(text)).items() if t != "b"}
        tf = T.line_term_frequencies(line_pieces(news, ranges), ["b"])
        assert {(r.line_no, r.term): r.tf for r in tf.collect()} == counts


def test_approx_top_terms_within_bound(spark, small):
    filt = T.filtered_tokens(read_table(spark, small, "news"), read_table(spark, small, "stop_words"))
    exact = {r.term: r["count"] for r in T.vocabulary(T.term_frequencies(filt)).collect()}
    total = sum(exact.values())
    approx = T.approx_top_terms(filt.repartition(7)).collect()
    assert len(approx) == 100
    for r in approx:
        assert abs(exact[r.term] - r["count"]) <= 0.001 * total
    hundredth = sorted(exact.values(), reverse=True)[99]
    must = {t for t, c in exact.items() if c > hundredth + 0.002 * total}
    assert must <= {r.term for r in approx}


def test_approx_distinct_terms(spark, small):
    news = read_table(spark, small, "news")
    stops = read_table(spark, small, "stop_words")
    filt = T.filtered_tokens(news, stops).join(
        news.select("news_id", F.date_format("published_at", "yyyy-MM").alias("month")), "news_id")
    exact = {r.month: r.n for r in filt.select("month", F.explode("filtered").alias("t"))
             .groupBy("month").agg(F.countDistinct("t").alias("n")).collect()}
    exact["all"] = filt.select(F.explode("filtered")).distinct().count()
    got = {r.period: r.distinct_terms for r in T.approx_distinct_terms(news, stops).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_surname_mentions_against_brute_force(spark, small):
    import re
    from newsflow.operators.store import dedupe_news_store
    news = read_table(spark, small, "news")
    persons = read_table(spark, small, "persons")
    arts = dedupe_news_store(news).collect()
    names = {r.surname.strip().lower() for r in persons.collect() if r.surname is not None}
    want = {}
    for n in names:
        occ = arts_hit = 0
        for a in arts:
            c = sum(1 for w in re.findall(r"[^\W\d_]+", (a.text or "").lower()) if w == n)
            occ += c
            arts_hit += 1 if c else 0
        want[n] = (occ, arts_hit)
    got = {r.surname: (r.occurrences, r.articles) for r in T.surname_mentions(dedupe_news_store(news), persons).collect()}
    assert got == want
