"""Corpus features: tokens, stop-word removal, term counts, vocabulary, IDF and TF-IDF.

Long-form tables ``(news_id, term, ...)`` replace the sparse vectors of Spark ML so that every
step is a plain aggregate or join: term counts are a ``groupBy`` with map-side combining, the
vocabulary is a top-N of the terms frequent enough for it, never a global sort of all terms,
and IDF, being bounded by the vocabulary size, is broadcast back to the term counts.

Semantics follow Spark ML: ``Tokenizer`` splits on each single white-space character (see
``newsflow.functions.text.ml_tokens``), ``CountVectorizer`` ranks terms by corpus count (ties
by term here, so ranks are deterministic), and ``IDF`` is ``ln((N + 1) / (df + 1))`` with
empty documents counted in N.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsflow.functions.html import ustrip
from newsflow.functions.sizing import broadcast_if_small, lookup_values
from newsflow.functions.text import ML_SPACE, ml_tokens

VOCAB_SIZE = 1 << 18  # 262,144 terms, CountVectorizer's default


def tokenize(news: DataFrame) -> DataFrame:
    return news.select("news_id", ml_tokens(F.col("text")).alias("tokens"))


def stop_list(stop_words: DataFrame) -> list[str]:
    """The stop list as values: a small lookup list shipped with each task's code."""
    return sorted({w for w in lookup_values(stop_words, "word") if w is not None})


def without_stops(tokens: Column, stops: list[str]) -> Column:
    """Tokens not equal to a stop word; order, repeats and empty tokens are kept."""
    return F.filter(tokens, lambda t: ~t.isin(stops)) if stops else tokens


def remove_stop_words(tokens: DataFrame, stops: list[str]) -> DataFrame:
    """Drop tokens equal to a stop word; order, repeats and empty tokens are kept."""
    return tokens.select("news_id", without_stops(F.col("tokens"), stops).alias("filtered"))


def filtered_tokens(news: DataFrame, stop_words: DataFrame) -> DataFrame:
    return remove_stop_words(tokenize(news), stop_list(stop_words))


def term_frequencies(filtered: DataFrame) -> DataFrame:
    """``(news_id, term, tf)`` for every term occurring in an article ('' included)."""
    # The outer form needs no filter for articles without tokens, which would cut each text twice.
    return (filtered.select("news_id", F.explode_outer("filtered").alias("term"))
            .filter(F.col("term").isNotNull())
            .groupBy("news_id", "term").agg(F.count("*").alias("tf")))


def vocabulary(tf: DataFrame, size: int = VOCAB_SIZE) -> DataFrame:
    """Terms ranked by corpus count, ties by term; at most ``size`` rows.

    How many terms have each count tells the lowest count that can still be in the list. Only terms
    with at least that count are sorted, so what is merged is the list and its ties, not a list of
    each task.
    """
    totals = tf.groupBy("term").agg(F.sum("tf").alias("count"), F.count("*").alias("docs"))
    ahead = F.sum("terms").over(Window.orderBy(F.desc("count")).rowsBetween(Window.unboundedPreceding, -1))
    lowest = (totals.groupBy("count").agg(F.count("*").alias("terms")).withColumn("ahead", F.coalesce(ahead, F.lit(0)))
              .filter(F.col("ahead") < size).agg(F.min("count")))
    top = totals.filter(F.col("count") >= lowest.scalar()).orderBy(F.desc("count"), F.asc("term")).limit(size)
    return top.select("term", F.row_number().over(Window.orderBy(F.desc("count"), F.asc("term")))
                      .cast("int").alias("rank"), "count", "docs")


def document_frequencies(tf: DataFrame, n_docs: int, vocab: DataFrame) -> DataFrame:
    """``(term, df, idf)`` for every vocabulary term; ``n_docs`` is the number of documents."""
    return vocab.select("term", F.col("docs").alias("df"),
                        F.log((F.lit(n_docs) + 1) / (F.col("docs") + 1)).alias("idf"))


def corpus_size(news: DataFrame) -> int:
    """Number of documents (a count that Parquet answers from its footers)."""
    return news.count()


def tf_idf(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """Unnormalised TF-IDF of every (article, vocabulary term). The IDF table is at most the
    vocabulary size, so it is broadcast and the term counts are not shuffled again."""
    return (tf.join(F.broadcast(idf), "term")
            .select("news_id", "term", "tf", "df", "idf", (F.col("tf") * F.col("idf")).alias("tf_idf")))


def tf_idf_of(news: DataFrame, stop_words: DataFrame, vocab_size: int = VOCAB_SIZE):
    """Term counts, vocabulary, IDF and TF-IDF of a corpus, sharing one tokenisation."""
    tf = term_frequencies(filtered_tokens(news, stop_words))
    vocab = vocabulary(tf, vocab_size)
    idf = document_frequencies(tf, corpus_size(news), vocab)
    return tf, vocab, idf, tf_idf(tf, idf)


def top_terms_per_article(weights: DataFrame, k: int = 5) -> DataFrame:
    """The k terms of highest TF-IDF per article ('' ignored), ties by term."""
    w = Window.partitionBy("news_id").orderBy(F.desc("tf_idf"), F.asc("term"))
    return (weights.filter(F.col("term") != "")
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select("news_id", "rank", "term", "tf_idf"))


def line_term_frequencies(pieces: DataFrame, stops: list[str]) -> DataFrame:
    """``(line_no, term, tf)`` for lines given in pieces (see ``newsflow.sources.tables.line_pieces``).

    Only tokens at the borders of pieces are put together; no line is. Empty tokens are counted, not
    listed: a line has one for each place up to its last word that no word stands at. The counts are
    checkpointed, because document frequencies and weights both read them.
    """
    # Sizes are a column before the explode, which would otherwise hand each token its whole piece.
    split = pieces.select("line_no", "news_id", "at", F.split("text", ML_SPACE).alias("words")).withColumn("n", F.size("words"))
    tokens = split.select("line_no", "news_id", "at", "n", F.posexplode("words").alias("pos", "token"))
    border = (F.col("pos") == 0) | (F.col("pos") + 1 == F.col("n"))
    place = (F.col("at") + F.col("pos")).alias("place")
    joined = (tokens.filter(border).groupBy("line_no", place).agg(F.sort_array(F.collect_list(F.struct("news_id", "pos", "token"))).alias("parts"))
              .select("line_no", "place", F.array_join(F.col("parts.token"), "").alias("token")))
    whole = tokens.filter(~border).select("line_no", place, "token").union(joined)
    terms = (whole.groupBy("line_no", F.lower("token").alias("term"))
             .agg(F.count("*").alias("tf"), F.min("place").alias("first"), F.max("place").alias("last")).checkpoint())
    is_word = F.col("term") != ""
    lines = terms.groupBy("line_no").agg(
        F.min("first").alias("first"), F.max("last").alias("end"), F.max(F.when(is_word, F.col("last"))).alias("last"),
        F.sum(F.when(is_word, F.col("tf")).otherwise(0)).alias("words"))
    empty = F.when(F.col("last").isNotNull(), F.col("last") - F.col("first") + 1 - F.col("words")).when(F.col("end") == F.col("first"), 1)
    counted = terms.filter(is_word).select("line_no", "term", "tf").union(
        lines.select("line_no", F.lit("").alias("term"), empty.alias("tf")).filter("tf > 0"))
    return counted.filter(~F.col("term").isin(stops)) if stops else counted


def corpus_line_tfidf(pieces: DataFrame, stop_words: DataFrame) -> DataFrame:
    """TF-IDF where each line of the glued corpus is a document (no vocabulary cap)."""
    tf = line_term_frequencies(pieces, stop_list(stop_words))
    n = pieces.agg(F.max("line_no")).first()[0] or 0  # lines are numbered without gaps
    idf = tf.groupBy("term").agg(F.count("*").alias("df")).select("term", F.log((F.lit(n) + 1) / (F.col("df") + 1)).alias("idf"))
    return (tf.join(broadcast_if_small(idf, VOCAB_SIZE), "term")
            .select("line_no", "term", "tf", "idf", (F.col("tf") * F.col("idf")).alias("tf_idf")))


def approx_distinct_terms(news: DataFrame, stop_words: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct filtered terms per month ('YYYY-MM') and overall ('all').

    HyperLogLog++ sketches are merged map-side, so one pass with no per-term shuffle serves
    both the monthly rows and the total (grouping sets).
    """
    toks = news.select(F.date_format("published_at", "yyyy-MM").alias("month"),
                       F.explode(without_stops(ml_tokens(F.col("text")), stop_list(stop_words)))
                       .alias("term"))
    return (toks.rollup("month").agg(F.approx_count_distinct("term", rsd).alias("distinct_terms"),
                                     F.grouping("month").alias("g"))
            .select(F.when(F.col("g") == 1, F.lit("all")).otherwise(F.col("month")).alias("period"),
                    F.col("distinct_terms").cast("long")))


def trending_terms(news: DataFrame, stop_words: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` words per month whose share of all words rose most against all earlier months."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0)
    counts = (news.select(F.date_format("published_at", "yyyy-MM").alias("month"),
                          F.explode(without_stops(words, stop_list(stop_words))).alias("word"))
              .filter("month IS NOT NULL").groupBy("month", "word").agg(F.count("*").alias("occurrences")))
    earlier = (Window.unboundedPreceding, -1)
    # One row per month, so a single window over all of them stays small.
    months = (counts.groupBy("month").agg(F.sum("occurrences").alias("total"))
              .withColumn("total_before", F.sum("total").over(Window.orderBy("month").rowsBetween(*earlier))))
    before = F.sum("occurrences").over(Window.partitionBy("word").orderBy("month").rowsBetween(*earlier))
    rise = F.col("occurrences") / F.col("total") - F.coalesce("before", F.lit(0)) / F.col("total_before")
    ranked = Window.partitionBy("month").orderBy(F.desc("rise"), "word")
    return (counts.withColumn("before", before).join(F.broadcast(months), "month").withColumn("rise", rise)
            .filter("rise > 0").withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
            .select("month", "rank", "word", "occurrences", "rise"))


TRENDING_TERMS_SQL = r"""
WITH articles AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY news_id) AS rn FROM news) WHERE rn = 1),
words AS (
  SELECT strftime(published_at, '%Y-%m') AS month, unnest(regexp_extract_all(lower(text), '\p{L}+')) AS word FROM articles),
c AS (SELECT month, word, count(*) AS n FROM words
      WHERE month IS NOT NULL AND word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL) GROUP BY ALL),
m AS (SELECT month, sum(n) AS total FROM c GROUP BY month),
shares AS (
  SELECT c.month, c.word, c.n, c.n / m.total
         - (SELECT coalesce(sum(e.n), 0) FROM c e WHERE e.word = c.word AND e.month < c.month)
         / (SELECT sum(x.total) FROM m x WHERE x.month < c.month) AS rise
  FROM c JOIN m USING (month))
SELECT month, CAST(rank AS INTEGER) AS rank, word, n AS occurrences, rise
FROM (SELECT *, row_number() OVER (PARTITION BY month ORDER BY rise DESC, word) AS rank FROM shares WHERE rise > 0)
WHERE rank <= 20
"""


def surname_mentions(news: DataFrame, persons: DataFrame) -> DataFrame:
    """Occurrences of each tracked surname (exact word, case-insensitive) across articles."""
    names = (persons.filter(F.col("surname").isNotNull())
             .select(F.lower(ustrip(F.col("surname"))).alias("surname"))
             .distinct())
    words = (news.select("news_id", F.explode(F.regexp_extract_all(
        F.lower("text"), F.lit(r"\p{L}+"), 0)).alias("surname")))
    hits = (words.join(broadcast_if_small(names, 1_000_000), "surname", "left_semi")
            .groupBy("surname").agg(F.count("*").alias("occurrences"),
                                    F.countDistinct("news_id").alias("articles")))
    return (names.join(hits, "surname", "left")
            .select("surname", F.coalesce("occurrences", F.lit(0)).alias("occurrences"),
                    F.coalesce("articles", F.lit(0)).alias("articles")))


def approx_top_terms(filtered: DataFrame, k: int = 100, tracked: int = 10_000) -> DataFrame:
    """Approximate k most frequent terms with count estimates, from a sketch of ``tracked`` terms."""
    top = (filtered.select(F.explode("filtered").alias("term"))
           .agg(F.expr(f"approx_top_k(term, {k}, {tracked})").alias("top")).select(F.explode("top").alias("t"))
           .select(F.col("t.item").alias("term"), F.col("t.count").cast("long").alias("count")))
    return top.select(F.row_number().over(Window.orderBy(F.desc("count"), F.asc("term")))
                      .cast("int").alias("rank"), "term", "count")


# Result SQL (DuckDB dialect). Tokens follow Spark ML's Tokenizer: split the lower-cased
# text at each single separator, drop trailing empty tokens; an all-separator text has none.
_FILTERED_CTE = r"""
stops AS (SELECT list(word) AS words FROM stop_words),
low AS (SELECT news_id, lower(coalesce(text, '')) AS t FROM news),
toks AS (
  SELECT news_id,
         CASE WHEN regexp_replace(t, '[ \t\n\r\f\x{0b}]+$', '') = '' AND t <> '' THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(t, '[ \t\n\r\f\x{0b}]+$', ''), '[ \t\n\r\f\x{0b}]')
         END AS tokens
  FROM low),
filtered AS (
  SELECT news_id, list_filter(tokens, lambda x: NOT list_contains(stops.words, x)) AS filtered
  FROM toks, stops),
tf AS (
  SELECT news_id, term, count(*) AS tf
  FROM (SELECT news_id, unnest(filtered) AS term FROM filtered) GROUP BY 1, 2),
totals AS (SELECT term, sum(tf) AS count, count(*) AS docs FROM tf GROUP BY 1),
vocab AS (
  SELECT term, row_number() OVER (ORDER BY count DESC, term) AS rank, count, docs FROM totals
  QUALIFY rank <= 262144),
idf AS (
  SELECT term, docs AS df, ln(((SELECT count(*) FROM news) + 1.0) / (docs + 1.0)) AS idf FROM vocab)
"""

TERM_FREQUENCIES_SQL = "WITH " + _FILTERED_CTE + "SELECT news_id, term, tf FROM tf"

VOCABULARY_SQL = ("WITH " + _FILTERED_CTE
                  + "SELECT term, CAST(rank AS INTEGER) AS rank, count::BIGINT AS count, docs FROM vocab")

DOCUMENT_FREQUENCIES_SQL = "WITH " + _FILTERED_CTE + "SELECT term, df, idf FROM idf"

TF_IDF_SQL = ("WITH " + _FILTERED_CTE
              + "SELECT news_id, term, tf, df, idf, tf * idf AS tf_idf FROM tf JOIN idf USING (term)")

TOP_TERMS_PER_ARTICLE_SQL = ("WITH " + _FILTERED_CTE + """,
w AS (SELECT news_id, term, tf * idf AS tf_idf FROM tf JOIN idf USING (term) WHERE term <> '')
SELECT news_id, CAST(rank AS INTEGER) AS rank, term, tf_idf FROM (
  SELECT *, row_number() OVER (PARTITION BY news_id ORDER BY tf_idf DESC, term) AS rank FROM w)
WHERE rank <= 5
""")

SURNAME_MENTIONS_SQL = r"""
WITH news AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY news_id) AS rn FROM main.news)
  WHERE rn = 1),
names AS (
  SELECT DISTINCT lower(regexp_replace(surname,
      '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$',
      '', 'g')) AS surname
  FROM persons WHERE surname IS NOT NULL),
words AS (SELECT news_id, unnest(regexp_extract_all(lower(text), '\p{L}+')) AS w FROM news)
SELECT n.surname, count(w.w) AS occurrences, count(DISTINCT w.news_id) AS articles
FROM names n LEFT JOIN words w ON w.w = n.surname GROUP BY 1
"""

TOKENIZE_SQL = "WITH " + _FILTERED_CTE + "SELECT news_id, tokens FROM toks"

REMOVE_STOP_WORDS_SQL = "WITH " + _FILTERED_CTE + "SELECT news_id, filtered FROM filtered"


def _line_tfidf_sql() -> str:
    from newsflow.sources.tables import WHOLE_LINES_SQL
    cte = _FILTERED_CTE.replace("low AS (SELECT news_id, lower(coalesce(text, '')) AS t FROM news)",
                                "low AS (SELECT line_no AS news_id, lower(coalesce(text, '')) AS t FROM lines)")
    return ("WITH lines AS (" + WHOLE_LINES_SQL + "),\n" + cte.split("totals AS")[0].rstrip().rstrip(",")
            + """,
dfs AS (SELECT term, count(*) AS df FROM tf GROUP BY 1),
n AS (SELECT count(*) AS n FROM lines)
SELECT tf.news_id AS line_no, tf.term, tf.tf, ln((n.n + 1.0) / (dfs.df + 1.0)) AS idf,
       tf.tf * ln((n.n + 1.0) / (dfs.df + 1.0)) AS tf_idf
FROM tf JOIN dfs USING (term), n
""")


CORPUS_LINE_TFIDF_SQL = _line_tfidf_sql()
