"""Declared schemas of the stored tables. Reads enforce them instead of inferring types."""

from pyspark.sql import types as T

CRAWL_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

NEWS = T.StructType([
    T.StructField("news_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("text", T.StringType()),
    T.StructField("comment_count", T.IntegerType()),
    T.StructField("is_analyzed", T.BooleanType()),
])

TONALITY = T.ArrayType(T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("score", T.DoubleType()),
]))

MENTION_ROWS = T.StructType([
    T.StructField("mention_id", T.LongType()),
    T.StructField("news_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("sentence", T.StringType()),
    T.StructField("is_analyzed", T.BooleanType()),
    T.StructField("tonality", TONALITY),
])

TONE_LABELS = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("label", T.StringType()),
])

PERSONS = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("surname", T.StringType()),
])

PLACE_PHRASES = T.StructType([
    T.StructField("phrase_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("phrase", T.StringType()),
])

TONE_WEIGHTS = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])

TABLES = {
    "crawl_pages": CRAWL_PAGES,
    "news": NEWS,
    "mention_rows": MENTION_ROWS,
    "tone_labels": TONE_LABELS,
    "persons": PERSONS,
    "place_phrases": PLACE_PHRASES,
    "tone_weights": TONE_WEIGHTS,
    "stop_words": STOP_WORDS,
}

# The five sentiment labels, in the order the scoring jobs emit them.
LABELS = ("positive", "negative", "neutral", "speech", "skip")
