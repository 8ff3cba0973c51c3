"""Five-label sentiment: a linear bag-of-words model applied as joins and aggregates.

Scoring a text: tokens are maximal letter/digit runs, lower-cased; the weights table is keyed by
lower-cased term (rows that then coincide add up). For each label the logit is the mean, over the
text's known token occurrences, of the token's weight for that label (0 where the token has no
weight for it); a text with no known token has all logits 0. Scores are the softmax of the logits.

Execution: the tokens of each text are exploded and joined to the weights (broadcast after a
size check); partial aggregation folds each text back to one row inside the map task, so the
shuffle carries one row per text, not one per token.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsflow.functions.html import ustrip
from newsflow.functions.sizing import broadcast_if_small
from newsflow.functions.text import word_tokens
from newsflow.schemas import LABELS


def weight_vectors(weights: DataFrame) -> DataFrame:
    """``(term, w)`` with ``w`` the weights of the five labels in ``LABELS`` order."""
    low = weights.select(F.lower("term").alias("term"), "label", "weight")
    return (low.groupBy("term")
            .agg(F.array(*[F.coalesce(F.sum(F.when(F.col("label") == lab, F.col("weight"))),
                                      F.lit(0.0)) for lab in LABELS]).alias("w")))


def softmax(logits: list[Column]) -> list[Column]:
    top = F.greatest(*logits)
    exps = [F.exp(c - top) for c in logits]
    total = sum(exps[1:], exps[0])
    return [e / total for e in exps]


def score_texts(df: DataFrame, key, text: Column, weights: DataFrame,
                max_weight_rows: int = 5_000_000) -> DataFrame:
    """``(key..., scores, known)`` per row: softmax scores of the five labels, in ``LABELS`` order, and
    the number of known tokens.

    ``key`` is a column name or a list of names that identify a row of ``df``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    vec = broadcast_if_small(weight_vectors(weights), max_weight_rows)
    toks = df.select(*keys, F.explode_outer(word_tokens(text)).alias("term"))
    joined = toks.join(vec, "term", "left")
    n = len(LABELS)
    sums = joined.groupBy(*keys).agg(
        F.count("w").alias("known"),
        *[F.sum(F.col("w")[i]).alias(f"s{i}") for i in range(n)])
    logits = [F.when(F.col("known") > 0, F.col(f"s{i}") / F.col("known")).otherwise(F.lit(0.0))
              for i in range(n)]
    return sums.select(*keys, F.array(*softmax(logits)).alias("scores"), "known")


def long_scores(scored: DataFrame, key) -> DataFrame:
    """One row per (key..., label) from the score arrays."""
    keys = [key] if isinstance(key, str) else list(key)
    labels = F.array(*[F.lit(lab) for lab in LABELS])
    return (scored.select(*keys, F.posexplode("scores").alias("i", "score"))
            .select(*keys, F.element_at(labels, F.col("i") + 1).alias("label"), "score"))


def top_k_struct(scores: Column, k: int) -> Column:
    """The k best labels as ``array<struct<label, score>>``, score descending, ties by label."""
    pairs = F.arrays_zip(F.array(*[F.lit(lab) for lab in LABELS]).alias("label"), scores.alias("score"))
    ordered = F.array_sort(pairs, lambda a, b: F.when(a["score"] > b["score"], -1)
                           .when(a["score"] < b["score"], 1)
                           .when(a["label"] < b["label"], -1)
                           .when(a["label"] > b["label"], 1).otherwise(0))
    return F.transform(F.slice(ordered, 1, k),
                       lambda x: F.struct(x["label"].alias("label"), x["score"].alias("score")))


def sentiment_scores(mentions: DataFrame, weights: DataFrame) -> DataFrame:
    """Score of each label for every mention, on its stripped sentence."""
    scored = score_texts(mentions, "mention_id", ustrip(F.col("sentence")), weights)
    return long_scores(scored, "mention_id")


def sentiment_top_k(mentions: DataFrame, weights: DataFrame, k: int = 4) -> DataFrame:
    scored = score_texts(mentions, "mention_id", ustrip(F.col("sentence")), weights)
    return (scored.select("mention_id", F.posexplode(top_k_struct(F.col("scores"), k)).alias("r", "t"))
            .select("mention_id", (F.col("r") + 1).cast("int").alias("rank"),
                    "t.label", "t.score"))


def score_pending(mentions: DataFrame, weights: DataFrame, k: int = 4) -> DataFrame:
    """``(mention_id, tonality, is_analyzed)`` for every pending mention (flag false)."""
    pending = mentions.filter(F.col("is_analyzed") == F.lit(False))
    scored = score_texts(pending, "mention_id", ustrip(F.col("sentence")), weights)
    return scored.select("mention_id", top_k_struct(F.col("scores"), k).alias("tonality"),
                         F.lit(True).alias("is_analyzed"))


def tonality_drift(mentions: DataFrame, news: DataFrame, weights: DataFrame) -> DataFrame:
    """Share of each top label among the pending sentences, per month of their article.

    ``unknown`` counts the sentences without any word that the weights know.
    """
    pending = mentions.filter(F.col("is_analyzed") == F.lit(False))
    scored = (score_texts(pending, "mention_id", ustrip(F.col("sentence")), weights)
              .select("mention_id", predicted_label(F.col("scores")).alias("label"), "known"))
    months = news.filter("published_at IS NOT NULL").select("news_id", F.date_format("published_at", "yyyy-MM").alias("month"))
    counts = (pending.select("mention_id", "news_id").join(scored, "mention_id").join(months, "news_id")
              .groupBy("month", "label").agg(F.count("*").alias("sentences"), F.count_if(F.col("known") == 0).alias("unknown")))
    share = F.col("sentences") / F.sum("sentences").over(Window.partitionBy("month"))
    return counts.select("month", "label", "sentences", share.alias("share"), "unknown")


def upsert_tonality(mentions: DataFrame, updates: DataFrame) -> DataFrame:
    """Every mention row; rows with an update get its tonality and flag, others are unchanged.

    Only pending rows ever receive updates, so applying the same updates twice is harmless.
    """
    u = updates.select("mention_id", F.col("tonality").alias("_t"), F.col("is_analyzed").alias("_a"))
    hit = F.col("_a").isNotNull() & (F.col("is_analyzed") == F.lit(False))
    return (mentions.join(u, "mention_id", "left")
            .select("mention_id", "news_id", "kind", "sentence",
                    F.when(hit, F.col("_a")).otherwise(F.col("is_analyzed")).alias("is_analyzed"),
                    F.when(hit, F.col("_t")).otherwise(F.col("tonality")).alias("tonality")))


def rescored(mentions: DataFrame, weights: DataFrame, k: int = 4) -> DataFrame:
    """The mention collection with new scores for every analysed row; other rows are unchanged."""
    analysed = mentions.filter("is_analyzed")
    scored = (score_texts(analysed, "mention_id", ustrip(F.col("sentence")), weights)
              .select("mention_id", top_k_struct(F.col("scores"), k).alias("_new")))
    return (mentions.join(scored, "mention_id", "left").withColumn("tonality", F.coalesce("_new", "tonality"))
            .select(*mentions.columns))


def label_moves(before: DataFrame, after: DataFrame) -> DataFrame:
    """Analysed mentions by kind, first label before and first label after, with their share of the old label."""
    def first_label(name: str) -> Column:
        return F.get("tonality", F.lit(0))["label"].alias(name)

    moves = (before.filter("is_analyzed").select("mention_id", "kind", first_label("old_label"))
             .join(after.filter("is_analyzed").select("mention_id", first_label("new_label")), "mention_id")
             .groupBy("kind", "old_label", "new_label").agg(F.count("*").alias("mentions")))
    return moves.withColumn("share", F.col("mentions") / F.sum("mentions").over(Window.partitionBy("kind", "old_label")))


def predicted_label(scores: Column) -> Column:
    return top_k_struct(scores, 1)[0]["label"]


def evaluate_tone_model(labelled: DataFrame, weights: DataFrame) -> DataFrame:
    """Per-label support, predictions, hits, precision and recall, plus an 'all' row."""
    rows = labelled.filter(F.col("label").isNotNull())
    scored = score_texts(rows, "sample_id", F.col("text"), weights)
    pred = (rows.select("sample_id", "label").join(scored, "sample_id")
            .select("label", predicted_label(F.col("scores")).alias("predicted")))
    labels = rows.sparkSession.createDataFrame([(lab,) for lab in LABELS], "label string")
    support = pred.groupBy("label").agg(F.count("*").alias("support"),
                                        F.count(F.when(F.col("label") == F.col("predicted"), 1)).alias("correct"))
    predicted = pred.groupBy(F.col("predicted").alias("label")).agg(F.count("*").alias("predicted"))
    per = (labels.join(support, "label", "left").join(predicted, "label", "left")
           .select("label", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                              for c in ("support", "predicted", "correct")]))
    total = pred.agg(F.count("*").alias("support"),
                     F.count(F.when(F.col("label") == F.col("predicted"), 1)).alias("correct"))
    overall = total.select(F.lit("all").alias("label"), "support",
                           F.col("support").alias("predicted"), "correct")

    def ratio(a: str, b: str) -> Column:
        return F.when(F.col(b) > 0, F.col(a) / F.col(b))

    return (per.unionByName(overall)
            .withColumn("precision", ratio("correct", "predicted").cast("double"))
            .withColumn("recall", ratio("correct", "support").cast("double")))


def fit_tone_weights(labelled: DataFrame) -> DataFrame:
    """Learn ``(term, label, weight)`` for every term of the labelled texts and every label.

    A weight is the log of the term's share of the label's tokens, each term counted once more
    than it occurs, so that the mean weight of a text is largest for the label it most resembles.
    """
    tokens = (labelled.filter(F.col("label").isin(*LABELS))
              .select("label", F.explode(word_tokens(F.col("text"))).alias("term")))
    terms = tokens.groupBy("term").agg(*[F.count(F.when(F.col("label") == x, 1)).alias(x) for x in LABELS])
    totals = terms.agg(F.count("*").alias("terms"), *[F.coalesce(F.sum(x), F.lit(0)).alias(x) for x in LABELS]).first()
    return terms.select("term", F.explode(F.array(*[
        F.struct(F.lit(x).alias("label"),
                 F.log((F.col(x) + 1) / F.lit(float(totals[x] + totals["terms"] or 1))).alias("weight"))
        for x in LABELS])).alias("w")).select("term", "w.label", "w.weight")


# Result SQL (DuckDB dialect) for mention scoring.
_SCORES_CTE = r"""
w AS (SELECT lower(term) AS term, label, sum(weight) AS weight FROM tone_weights GROUP BY 1, 2),
labels AS (SELECT unnest(['positive', 'negative', 'neutral', 'speech', 'skip']) AS label),
toks AS (
  SELECT mention_id, unnest(regexp_extract_all(lower(sentence), '[\p{L}\p{N}]+')) AS term
  FROM mention_rows),
known AS (SELECT t.mention_id, t.term FROM toks t WHERE t.term IN (SELECT term FROM w)),
nk AS (SELECT mention_id, count(*) AS n FROM known GROUP BY 1),
sums AS (
  SELECT k.mention_id, w.label, sum(w.weight) AS sw FROM known k JOIN w USING (term) GROUP BY 1, 2),
logit AS (
  SELECT m.mention_id, l.label,
         CASE WHEN nk.n IS NULL THEN 0.0 ELSE coalesce(s.sw, 0.0) / nk.n END AS z
  FROM mention_rows m CROSS JOIN labels l
  LEFT JOIN nk ON nk.mention_id = m.mention_id
  LEFT JOIN sums s ON s.mention_id = m.mention_id AND s.label = l.label),
mx AS (SELECT mention_id, label, z, max(z) OVER (PARTITION BY mention_id) AS top FROM logit),
scores AS (
  SELECT mention_id, label, exp(z - top) / sum(exp(z - top)) OVER (PARTITION BY mention_id) AS score
  FROM mx)
"""

SENTIMENT_SCORES_SQL = "WITH " + _SCORES_CTE + "SELECT mention_id, label, score FROM scores"

SENTIMENT_TOP_K_SQL = ("WITH " + _SCORES_CTE + """
SELECT mention_id, CAST(rank AS INTEGER) AS rank, label, score FROM (
  SELECT *, row_number() OVER (PARTITION BY mention_id ORDER BY score DESC, label) AS rank
  FROM scores)
WHERE rank <= 4
""")

EVALUATE_TONE_MODEL_SQL = r"""
WITH w AS (SELECT lower(term) AS term, label, sum(weight) AS weight FROM tone_weights GROUP BY 1, 2),
labels AS (SELECT unnest(['positive', 'negative', 'neutral', 'speech', 'skip']) AS label),
rows AS (SELECT sample_id, label AS truth, text FROM tone_labels WHERE label IS NOT NULL),
toks AS (SELECT sample_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS term FROM rows),
known AS (SELECT sample_id, term FROM toks WHERE term IN (SELECT term FROM w)),
nk AS (SELECT sample_id, count(*) AS n FROM known GROUP BY 1),
sums AS (SELECT k.sample_id, w.label, sum(w.weight) AS sw FROM known k JOIN w USING (term) GROUP BY 1, 2),
logit AS (
  SELECT r.sample_id, l.label,
         CASE WHEN nk.n IS NULL THEN 0.0 ELSE coalesce(s.sw, 0.0) / nk.n END AS z
  FROM rows r CROSS JOIN labels l
  LEFT JOIN nk ON nk.sample_id = r.sample_id
  LEFT JOIN sums s ON s.sample_id = r.sample_id AND s.label = l.label),
mx AS (SELECT sample_id, label, z, max(z) OVER (PARTITION BY sample_id) AS top FROM logit),
scores AS (
  SELECT sample_id, label, exp(z - top) / sum(exp(z - top)) OVER (PARTITION BY sample_id) AS score
  FROM mx),
pred AS (
  SELECT sample_id, label AS predicted FROM (
    SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY score DESC, label) AS rn FROM scores)
  WHERE rn = 1),
pairs AS (SELECT r.truth, p.predicted FROM rows r JOIN pred p USING (sample_id)),
per AS (
  SELECT l.label,
         (SELECT count(*) FROM pairs WHERE truth = l.label) AS support,
         (SELECT count(*) FROM pairs WHERE predicted = l.label) AS predicted,
         (SELECT count(*) FROM pairs WHERE truth = l.label AND predicted = l.label) AS correct
  FROM labels l
  UNION ALL
  SELECT 'all', count(*), count(*), count(*) FILTER (WHERE truth = predicted) FROM pairs)
SELECT label, support, predicted, correct,
       CASE WHEN predicted > 0 THEN correct / predicted END AS precision,
       CASE WHEN support > 0 THEN correct / support END AS recall
FROM per
"""


def _pending_scores_sql(flag: str = "false") -> str:
    cte = _SCORES_CTE.replace(
        "  FROM mention_rows),",
        "  FROM pending),").replace(
        "FROM mention_rows m CROSS JOIN labels l", "FROM pending m CROSS JOIN labels l")
    return (f"WITH pending AS (SELECT * FROM mention_rows WHERE is_analyzed = {flag}),\n" + cte + """,
top4 AS (
  SELECT mention_id, list({'label': label, 'score': score} ORDER BY score DESC, label)[1:4] AS tonality
  FROM scores GROUP BY mention_id)
""")


SCORE_TONALITY_SQL = _pending_scores_sql() + "SELECT mention_id, tonality, true AS is_analyzed FROM top4\n"

UPSERT_TONALITY_SQL = (_pending_scores_sql() + """
SELECT m.mention_id, m.news_id, m.kind, m.sentence,
       CASE WHEN t.mention_id IS NOT NULL THEN true ELSE m.is_analyzed END AS is_analyzed,
       CASE WHEN t.mention_id IS NOT NULL THEN t.tonality ELSE m.tonality END AS tonality
FROM mention_rows m LEFT JOIN top4 t USING (mention_id)
""")

RESCORE_MENTIONS_SQL = _pending_scores_sql("true") + """
SELECT kind, m.tonality[1].label AS old_label, t.tonality[1].label AS new_label, count(*) AS mentions,
       count(*) / sum(count(*)) OVER (PARTITION BY kind, m.tonality[1].label) AS share
FROM mention_rows m JOIN top4 t USING (mention_id) GROUP BY 1, 2, 3
"""
