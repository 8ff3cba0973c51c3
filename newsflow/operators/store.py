"""Jobs over the article store and the mention collection: de-duplication, work queues,
flag updates and backlog monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions.html import ustrip

NEWS_COLUMNS = ("news_id", "url", "title", "published_at", "text", "comment_count",
                "is_analyzed")
MENTION_COLUMNS = ("mention_id", "news_id", "kind", "sentence", "is_analyzed", "tonality")


def dedupe_news_store(news: DataFrame) -> DataFrame:
    """One row per URL: the one with the smallest news_id, unchanged, plus ``copies``.

    Repeated URLs are found from urls and ids alone. Only their ids meet the articles again, so a
    job that needs no text never reads it.
    """
    repeated = (news.groupBy("url").agg(F.min("news_id").alias("first"), F.count("*").alias("n"))
                .filter("n > 1"))
    marks = (news.select("url", "news_id").join(repeated, "url")
             .select("news_id", F.when(F.col("news_id") == F.col("first"), F.col("n"))
                     .otherwise(0).alias("copies")))
    return (news.select(*NEWS_COLUMNS).join(marks, "news_id", "left")
            .withColumn("copies", F.coalesce("copies", F.lit(1)).cast("long"))
            .filter("copies > 0").select(*NEWS_COLUMNS, "copies"))


def pending_rows(news: DataFrame, mentions: DataFrame) -> DataFrame:
    """Both work queues: news awaiting extraction and mentions awaiting sentiment."""
    return (news.filter(F.col("is_analyzed") == F.lit(False))
            .select(F.lit("news").alias("source"), F.col("news_id").alias("id"))
            .unionByName(mentions.filter(F.col("is_analyzed") == F.lit(False))
                         .select(F.lit("mention_rows").alias("source"),
                                 F.col("mention_id").alias("id"))))


def analysis_backlog_age(news: DataFrame) -> DataFrame:
    """Pending articles per publication month, and how much older than the latest article the oldest is."""
    latest = news.agg(F.max("published_at")).scalar()
    return (pending_news(news).filter("published_at IS NOT NULL")
            .groupBy(F.date_format("published_at", "yyyy-MM").alias("month"))
            .agg(F.count("*").alias("pending"), F.min("published_at").alias("oldest_published_at"))
            .withColumn("oldest_age_minutes", F.timestamp_diff(
                "MINUTE", F.col("oldest_published_at"), latest).cast("long")))


def pending_news(news: DataFrame) -> DataFrame:
    """Articles awaiting mention extraction (a NULL flag is not pending)."""
    return news.filter(F.col("is_analyzed") == F.lit(False))


def mark_analyzed(news: DataFrame, processed: DataFrame | None = None) -> DataFrame:
    """Every news row with the flag set for processed rows; true stays true, NULL stays NULL.

    ``processed`` holds the news_id values that were analysed; by default every pending row.
    """
    if processed is None:
        flag = F.when(F.col("is_analyzed") == F.lit(False), F.lit(True)).otherwise(F.col("is_analyzed"))
        return news.withColumn("is_analyzed", flag)
    done = processed.select("news_id").distinct().withColumn("_done", F.lit(True))
    flag = F.when((F.col("is_analyzed") == F.lit(False)) & F.col("_done").isNotNull(), F.lit(True)) \
        .otherwise(F.col("is_analyzed"))
    return news.join(done, "news_id", "left").withColumn("is_analyzed", flag) \
        .select(*NEWS_COLUMNS)


def mention_backlog(mentions: DataFrame) -> DataFrame:
    """Scored, pending, unflagged and duplicated rows per kind."""
    flag = F.col("is_analyzed")
    return (mentions.groupBy("kind").agg(
        F.count("*").alias("rows"),
        F.count(F.when(flag == F.lit(False), 1)).alias("pending"),
        F.count(F.when(flag.isNull(), 1)).alias("unflagged"),
        F.count(F.when((flag == F.lit(True)) & F.col("tonality").isNotNull(), 1)).alias("scored"),
        F.count(F.when((flag == F.lit(True)) & F.col("tonality").isNull(), 1)).alias("flagged_unscored"),
        F.countDistinct("news_id", ustrip(F.col("sentence"))).alias("_distinct"))
        .withColumn("duplicate_rows", F.col("rows") - F.col("_distinct")).drop("_distinct"))


def comment_count_monthly(news: DataFrame) -> DataFrame:
    """Articles and comment counts per publication month, one article per URL."""
    arts = dedupe_news_store(news)
    return (arts.groupBy(F.date_format("published_at", "yyyy-MM").alias("month"))
            .agg(F.count("*").alias("articles"),
                 F.sum("comment_count").cast("long").alias("total_comments"),
                 (F.sum("comment_count") / F.count("*")).cast("double").alias("mean_comments"),
                 F.count(F.when(F.col("comment_count") == 0, 1)).alias("no_comments"),
                 F.max("comment_count").alias("max_comments")))


# Result SQL (DuckDB dialect, tables as views under their names) for the jobs above.

# White space stripped from both ends of a sentence: Unicode white space as in str.strip().
STRIP_CLASS = r"[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]"

DEDUPE_NEWS_STORE_SQL = """
SELECT news_id, url, title, published_at, text, comment_count, is_analyzed, copies
FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY news_id) AS rn,
             count(*) OVER (PARTITION BY url) AS copies
      FROM news)
WHERE rn = 1
"""

PENDING_ROWS_SQL = """
SELECT 'news' AS source, news_id AS id FROM news WHERE is_analyzed = false
UNION ALL
SELECT 'mention_rows' AS source, mention_id AS id FROM mention_rows WHERE is_analyzed = false
"""

ANALYSIS_BACKLOG_AGE_SQL = """
SELECT strftime(published_at, '%Y-%m') AS month, count(*) AS pending, min(published_at) AS oldest_published_at,
       datesub('minute', min(published_at), (SELECT max(published_at) FROM news)) AS oldest_age_minutes
FROM news WHERE is_analyzed = false AND published_at IS NOT NULL GROUP BY 1
"""

MARK_ANALYZED_SQL = """
SELECT news_id, url, title, published_at, text, comment_count,
       CASE WHEN is_analyzed = false THEN true ELSE is_analyzed END AS is_analyzed
FROM news
"""

MENTION_BACKLOG_SQL = f"""
SELECT kind, count(*) AS rows,
       count(*) FILTER (WHERE is_analyzed = false) AS pending,
       count(*) FILTER (WHERE is_analyzed IS NULL) AS unflagged,
       count(*) FILTER (WHERE is_analyzed AND tonality IS NOT NULL) AS scored,
       count(*) FILTER (WHERE is_analyzed AND tonality IS NULL) AS flagged_unscored,
       count(*) - count(DISTINCT (news_id,
           regexp_replace(sentence, '^{STRIP_CLASS}+|{STRIP_CLASS}+$', '', 'g'))) AS duplicate_rows
FROM mention_rows
GROUP BY kind
"""

COMMENT_COUNT_MONTHLY_SQL = """
WITH articles AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY news_id) AS rn FROM news)
  WHERE rn = 1)
SELECT strftime(published_at, '%Y-%m') AS month, count(*) AS articles,
       sum(comment_count)::BIGINT AS total_comments,
       sum(comment_count) / count(*) AS mean_comments,
       count(*) FILTER (WHERE comment_count = 0) AS no_comments,
       max(comment_count) AS max_comments
FROM articles GROUP BY 1
"""

SCAN_CORPUS_SQL = "SELECT news_id, text FROM news"
