"""Reading the stored tables with their declared schemas.

``root`` is a folder holding one Parquet dataset per table (``<root>/<name>.parquet``). The schema
is enforced on read, so a file written with another column type fails loudly instead of being
silently re-typed, and Catalyst still prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow import schemas
from newsflow.functions.ordered import exclusive_running_total, previous_value
from newsflow.functions.text import ML_SPACE
from newsflow.functions.sizing import MAX_BROADCAST_IDS, broadcast_if_small
from newsflow.sites import DEFAULT_PROFILE, SiteProfile


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def scan_pages(crawl: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """The crawl log once per fetch_id, with ``page_kind`` 'listing' or 'article'.

    Repeated deliveries of a fetch are identical copies, so any one of them is kept. They are found
    from the ids alone, and only their pages are shuffled.
    """
    repeated = broadcast_if_small(crawl.groupBy("fetch_id").count().filter("count > 1").select("fetch_id"),
                                  MAX_BROADCAST_IDS)
    return (crawl.join(repeated, "fetch_id", "left_anti")
            .unionByName(crawl.join(repeated, "fetch_id", "left_semi").dropDuplicates(["fetch_id"]))
            .withColumn("page_kind", F.when(F.col("url") == profile.listing_url, "listing")
                        .otherwise("article")))


def scan_corpus(news: DataFrame) -> DataFrame:
    """Every stored article as a document: ``(news_id, text)``, whatever its flag."""
    return news.select("news_id", "text")


def scan_persons(persons: DataFrame) -> DataFrame:
    """Tracked surnames exactly as stored; rows without a surname are skipped."""
    return persons.filter(F.col("surname").isNotNull()).select("person_id", "surname")


def line_pieces(news: DataFrame, ranges: int | None = None) -> DataFrame:
    """The corpus glued in ``news_id`` order with no separator, cut into lines: ``line_no, news_id, text, at``.

    The glued string is never built, nor is any line: a line that spans several articles has a row for
    each. An article is cut into pieces that end at a line break (``\n``, ``\r\n`` or ``\r``) or at its
    end, and piece k belongs to line 1 + (breaks in all earlier articles) + k. A line feed that follows
    an earlier article's final ``\r`` belongs to that break. ``text`` is the piece without its break. Pieces
    without text stand for empty lines; those that only close an earlier article's line are left out.

    ``at`` numbers the places between tokens: it grows with each separator from the line's first piece
    to its last, so the last token of a piece and the first one of the next have the same number.
    """
    texts = news.select("news_id", "text").filter("text <> ''")
    edges = previous_value(texts.select("news_id", F.regexp_count("text", F.lit(r"\r\n|\r|\n")).alias("breaks"),
                                        F.regexp_count("text", F.lit(ML_SPACE)).alias("spaces"),
                                        F.col("text").startswith("\n").alias("lf"),
                                        F.regexp_extract("text", r"[\r\n]?\z", 0).alias("end")), "news_id", "end", "before", ranges)
    shared = (F.col("lf") & F.coalesce(F.col("before") == "\r", F.lit(False))).cast("int")
    counts = edges.select("news_id", shared.alias("skip"), (F.coalesce("before", F.lit("\n")) != "").alias("fresh"),
                          F.struct((F.col("breaks") - shared).alias("breaks"), "spaces").alias("n"))
    for name in ("breaks", "spaces"):
        counts = exclusive_running_total(counts.withColumn("_n", F.col("n")[name]), "news_id", "_n", f"{name}_before", ranges)
    pieces = F.regexp_extract_all(F.substr("text", F.col("skip") + 1), F.lit(r"[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+\z"), 0)
    cut = (texts.join(counts.drop("_n"), "news_id").withColumn("pieces", pieces).withColumn("size", F.size("pieces"))
           .select(*[c for c in counts.columns if c != "_n"], "size", F.posexplode("pieces").alias("pos", "piece")))
    # Only the first and the last piece of an article can share their line with another article.
    from_end = F.col("spaces_before") + F.col("n.spaces") - F.regexp_count("piece", F.lit(ML_SPACE))
    return (cut.withColumn("line", F.regexp_replace("piece", r"[\r\n]+\z", ""))
            .filter("line <> '' OR pos > 0 OR fresh")
            .select((F.col("breaks_before") + F.col("pos") + 1).cast("long").alias("line_no"), "news_id",
                    F.col("line").alias("text"),
                    F.when(F.col("pos") + 1 == F.col("size"), from_end)
                    .otherwise(F.col("spaces_before") + F.col("skip")).cast("long").alias("at")))


def scan_text_lines(news: DataFrame, ranges: int | None = None) -> DataFrame:
    """Lines of the glued corpus in pieces, one for each article that has a part of the line.

    A trailing break gives no empty last line. See ``line_pieces``.
    """
    return line_pieces(news, ranges).select("line_no", "news_id", "text")


# Result SQL (DuckDB dialect) for the scans above.
SCAN_PERSONS_SQL = "SELECT person_id, surname FROM persons WHERE surname IS NOT NULL"

SCAN_PAGES_SQL = """
SELECT DISTINCT fetch_id, url, fetched_at, status, html,
       CASE WHEN url = 'https://vestnik-oblasti.example/online/' THEN 'listing' ELSE 'article' END
           AS page_kind
FROM crawl_pages
"""

# Whole lines, for small tables.
WHOLE_LINES_SQL = r"""
SELECT row_number() OVER (ORDER BY i) AS line_no, piece, regexp_replace(piece, '(\r\n|\r|\n)$', '') AS text,
       coalesce(sum(length(piece)) OVER (ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start
FROM (SELECT unnest(ps) AS piece, generate_subscripts(ps, 1) AS i FROM (
  SELECT regexp_extract_all(string_agg(text, '' ORDER BY news_id), '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+') AS ps FROM news))
"""

SCAN_TEXT_LINES_SQL = "WITH lines AS (" + WHOLE_LINES_SQL + r"""),
articles AS (
  SELECT news_id, length(text) AS size,
         coalesce(sum(length(text)) OVER (ORDER BY news_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start
  FROM news WHERE text <> '')
SELECT CAST(line_no AS BIGINT) AS line_no, news_id,
       substr(text, CAST(greatest(a.start - l.start, 0) + 1 AS BIGINT),
              CAST(least(a.start + size, l.start + length(text)) - greatest(a.start, l.start) AS BIGINT)) AS text
FROM lines l JOIN articles a
  ON a.start < l.start + greatest(length(text), 1) AND a.start + size > l.start
"""
