"""Crawl-log jobs: which links are new, crawl health, crawl latency and re-fetch changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.operators.extract import (article_fetches, comment_count_expr, listing_fetches,
                                        listing_links, raw_counter_expr, _page)
from newsflow.sites import DEFAULT_PROFILE, SiteProfile


def known_urls(links: DataFrame, news: DataFrame) -> DataFrame:
    """Listing links whose URL is already stored (exact string match), once per link."""
    return (links.join(news.select("url"), "url", "left_semi")
            .select("fetch_id", "item_no", "url"))


def unseen_links(links: DataFrame, news: DataFrame) -> DataFrame:
    """Listing links whose URL is not stored yet."""
    return links.join(news.select("url"), "url", "left_anti")


def new_urls(links: DataFrame, news: DataFrame) -> DataFrame:
    """Unseen URLs once each, with their first appearance (by listing time, fetch, item)."""
    first = F.min(F.struct("fetched_at", "fetch_id", "item_no"))
    return (unseen_links(links, news)
            .groupBy("url")
            .agg(first.alias("f"), F.countDistinct("fetch_id").alias("listings"))
            .select("url", F.col("f.fetch_id").alias("first_fetch_id"),
                    F.col("f.item_no").alias("first_item_no"), "listings"))


def fetch_status_rows(crawl: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """One slim row per fetch: its day, page kind, status, URL and whether the page is empty."""
    return crawl.select(
        "fetch_id", "url", "status",
        F.to_date("fetched_at").alias("day"),
        F.when(F.col("url") == profile.listing_url, "listing").otherwise("article").alias("page_kind"),
        F.col("html").isNull().alias("no_html"))


def fetch_status_totals(slim: DataFrame) -> DataFrame:
    """Aggregate distinct fetch rows (``fetch_status_rows``) per day, page kind and status."""
    return (slim.groupBy("day", "page_kind", "status")
            .agg(F.count("*").alias("fetches"), F.countDistinct("url").alias("urls"),
                 F.count(F.when(F.col("no_html"), 1)).alias("empty_html")))


def crawl_fetch_status(crawl: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Fetches, distinct URLs and empty pages per day, page kind and HTTP status."""
    return fetch_status_totals(fetch_status_rows(crawl, profile).dropDuplicates(["fetch_id"]))


def crawl_latency(crawl: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Seconds from an article's first listing to its first successful fetch."""
    listed = (listing_links(crawl, profile).groupBy("url")
              .agg(F.min("fetched_at").alias("first_listed_at")))
    fetched = (article_fetches(crawl, profile).groupBy("url")
               .agg(F.min("fetched_at").alias("first_fetched_at")))
    return (listed.join(fetched, "url", "left")
            .withColumn("lag_seconds", F.timestamp_diff(
                "SECOND", F.col("first_listed_at"), F.col("first_fetched_at")).cast("long")))


def poll_new_link_counts(crawl: DataFrame, news: DataFrame,
                         profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Per listing poll: links shown, distinct links, and links new to the crawler.

    A link is new in the first poll (by fetch time, then fetch_id) that shows it, unless it is
    stored already.
    """
    polls = (listing_fetches(crawl, profile).select("fetch_id", "fetched_at")
             .dropDuplicates(["fetch_id"]))
    links = listing_links(crawl, profile)
    shown = (links.groupBy("fetch_id")
             .agg(F.count("*").alias("links"), F.countDistinct("url").alias("distinct_links")))
    first = (unseen_links(links, news).groupBy("url")
             .agg(F.min(F.struct("fetched_at", "fetch_id")).getField("fetch_id").alias("fetch_id"))
             .groupBy("fetch_id").agg(F.count("*").alias("new_links")))
    return (polls.join(shown, "fetch_id", "left").join(first, "fetch_id", "left")
            .select("fetch_id", "fetched_at",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("links", "distinct_links", "new_links")]))


def article_refetch_changes(crawl: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Comment counts of the first and last fetch of each article fetched twice or more."""
    counts = (article_fetches(crawl, profile)
              .select("fetch_id", "url", "fetched_at",
                      comment_count_expr(raw_counter_expr(_page(crawl), profile), profile)
                      .alias("comment_count"))
              .dropDuplicates(["fetch_id"])
              .filter(F.col("comment_count").isNotNull()))
    order = F.struct("fetched_at", "fetch_id", "comment_count")
    return (counts.groupBy("url")
            .agg(F.count("*").alias("fetches"), F.min(order).alias("a"), F.max(order).alias("b"))
            .filter(F.col("fetches") >= 2)
            .select("url", "fetches",
                    F.col("a.comment_count").alias("first_count"),
                    F.col("b.comment_count").alias("last_count"),
                    F.col("a.fetched_at").alias("first_at"),
                    F.col("b.fetched_at").alias("last_at"),
                    (F.col("b.comment_count") - F.col("a.comment_count")).alias("growth")))


# Result SQL (DuckDB dialect) for the crawl health job.
CRAWL_FETCH_STATUS_SQL = """
WITH fetches AS (SELECT DISTINCT fetch_id, url, fetched_at, status, html IS NULL AS no_html
                 FROM crawl_pages)
SELECT CAST(fetched_at AS DATE) AS day,
       CASE WHEN url = 'https://vestnik-oblasti.example/online/' THEN 'listing' ELSE 'article' END
           AS page_kind,
       status, count(*) AS fetches, count(DISTINCT url) AS urls,
       count(*) FILTER (WHERE no_html) AS empty_html
FROM fetches GROUP BY 1, 2, 3
"""


# Listing links in SQL: items split at each item's opening tag and cut at the first </div>;
# an item's link is the href of its second <a>, with '/online/' removed, after the listing URL.
_LINKS_CTE = r"""
listings AS (
  SELECT DISTINCT fetch_id, fetched_at,
         regexp_replace(html, '(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->', '', 'g')
             AS page
  FROM crawl_pages
  WHERE status = 200 AND html IS NOT NULL AND url = 'https://vestnik-oblasti.example/online/'),
items AS (
  SELECT fetch_id, fetched_at, unnest(generate_series(1, len(pieces) - 1)) AS item_no,
         unnest(pieces[2:]) AS piece
  FROM (SELECT fetch_id, fetched_at,
               string_split_regex(page, '(?i)<div\b[^>]*?\sclass\s*=\s*"dg-Item x5Rt"[^>]*>') AS pieces
        FROM listings)),
anchors AS (
  SELECT fetch_id, fetched_at, item_no,
         regexp_extract_all(regexp_extract(piece, '(?is)^(.*?)(?:</div\s*>|$)', 1),
                            '(?i)<a\b([^>]*)>', 1) AS attrs
  FROM items),
links AS (
  SELECT fetch_id, CAST(item_no AS INTEGER) AS item_no, fetched_at,
         'https://vestnik-oblasti.example/online/'
           || replace(regexp_extract(attrs[2], '(?i)\bhref\s*=\s*"([^"]*)"', 1), '/online/', '') AS url
  FROM anchors
  WHERE len(attrs) >= 2 AND regexp_matches(attrs[2], '(?i)\bhref\s*=\s*"'))"""

LISTING_LINKS_SQL = "WITH " + _LINKS_CTE + "\nSELECT fetch_id, item_no, fetched_at, url FROM links"

KNOWN_URLS_SQL = ("WITH " + _LINKS_CTE
                  + "\nSELECT fetch_id, item_no, url FROM links WHERE url IN (SELECT url FROM news)")

NEW_URLS_SQL = ("WITH " + _LINKS_CTE + """,
unseen AS (SELECT * FROM links WHERE url NOT IN (SELECT url FROM news WHERE url IS NOT NULL))
SELECT url, arg_min(fetch_id, (fetched_at, fetch_id, item_no)) AS first_fetch_id,
       arg_min(item_no, (fetched_at, fetch_id, item_no)) AS first_item_no,
       count(DISTINCT fetch_id) AS listings
FROM unseen GROUP BY url""")

CRAWL_LATENCY_SQL = ("WITH " + _LINKS_CTE + """,
listed AS (SELECT url, min(fetched_at) AS first_listed_at FROM links GROUP BY url),
fetched AS (
  SELECT url, min(fetched_at) AS first_fetched_at FROM crawl_pages
  WHERE status = 200 AND html IS NOT NULL AND url <> 'https://vestnik-oblasti.example/online/'
  GROUP BY url)
SELECT l.url, l.first_listed_at, f.first_fetched_at,
       date_diff('second', l.first_listed_at, f.first_fetched_at) AS lag_seconds
FROM listed l LEFT JOIN fetched f USING (url)""")

POLL_NEW_LINK_COUNTS_SQL = ("WITH " + _LINKS_CTE + """,
shown AS (SELECT fetch_id, count(*) AS links, count(DISTINCT url) AS distinct_links
          FROM links GROUP BY fetch_id),
firsts AS (
  SELECT arg_min(fetch_id, (fetched_at, fetch_id)) AS fetch_id
  FROM links WHERE url NOT IN (SELECT url FROM news WHERE url IS NOT NULL) GROUP BY url),
fresh AS (SELECT fetch_id, count(*) AS new_links FROM firsts GROUP BY fetch_id)
SELECT p.fetch_id, p.fetched_at, coalesce(s.links, 0) AS links,
       coalesce(s.distinct_links, 0) AS distinct_links, coalesce(f.new_links, 0) AS new_links
FROM (SELECT DISTINCT fetch_id, fetched_at FROM listings) p
LEFT JOIN shown s USING (fetch_id) LEFT JOIN fresh f USING (fetch_id)""")


def _refetch_sql() -> str:
    from newsflow.operators.extract import _ARTICLE_PAGES_SQL, _COUNT_SQL, _first_sql
    return ("WITH " + _ARTICLE_PAGES_SQL.replace("SELECT DISTINCT fetch_id, url,", "SELECT DISTINCT fetch_id, url, fetched_at,")
            + ",\nr AS (SELECT fetch_id, url, fetched_at, " + _first_sql("span", "cmt-Btn cmt-Text w4Qa")
            + " AS raw FROM pages),\nc AS (SELECT fetch_id, url, fetched_at, " + _COUNT_SQL
            + " AS comment_count FROM r)\n" + """
SELECT url, count(*) AS fetches,
       arg_min(comment_count, (fetched_at, fetch_id)) AS first_count,
       arg_max(comment_count, (fetched_at, fetch_id)) AS last_count,
       min(fetched_at) AS first_at, max(fetched_at) AS last_at,
       arg_max(comment_count, (fetched_at, fetch_id)) - arg_min(comment_count, (fetched_at, fetch_id)) AS growth
FROM c WHERE comment_count IS NOT NULL GROUP BY url HAVING count(*) >= 2
""")


ARTICLE_REFETCH_CHANGES_SQL = _refetch_sql()
