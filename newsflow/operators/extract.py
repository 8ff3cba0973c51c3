"""Article and listing extraction from fetched pages (one narrow projection per job).

Each article fetch gives one record; the four fields share one script-free copy of the page,
which Catalyst computes once per row (common subexpression elimination). De-duplication of
repeated deliveries happens after the projection, so the raw HTML is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.functions import html as H
from newsflow.functions.dates import parse_russian_date
from newsflow.sites import DEFAULT_PROFILE, SiteProfile


def article_fetches(crawl: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Successful fetches of article pages (status 200 with HTML, not the listing URL)."""
    return crawl.filter((F.col("status") == 200) & F.col("html").isNotNull()
                        & (F.col("url") != profile.listing_url))


def listing_fetches(crawl: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Successful fetches of the listing page."""
    return crawl.filter((F.col("status") == 200) & F.col("html").isNotNull()
                        & (F.col("url") == profile.listing_url))


def _page(crawl: DataFrame) -> Column:
    return H.without_scripts(F.col("html"))


def title_expr(page: Column, profile: SiteProfile) -> Column:
    return H.first_element_text(page, "h1", profile.title_class)


def raw_date_expr(page: Column, profile: SiteProfile) -> Column:
    return H.first_element_text(page, "time", profile.time_class)


def raw_counter_expr(page: Column, profile: SiteProfile) -> Column:
    return H.first_element_text(page, "span", profile.counter_class)


def comment_count_expr(raw: Column, profile: SiteProfile) -> Column:
    """0 for the 'no comments' text, N for 'prefix (N)', NULL for anything else."""
    pattern = "^" + H.java_quote(profile.comments_prefix) + r" \(([0-9]+)\)$"
    return (F.when(raw == profile.no_comments_text, F.lit(0))
            .when(raw.rlike(pattern), F.regexp_extract(raw, pattern, 1).try_cast("int")))


def article_titles(crawl: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    return (article_fetches(crawl, profile)
            .select("fetch_id", "url", title_expr(_page(crawl), profile).alias("title"))
            .dropDuplicates(["fetch_id"]))


def article_bodies(crawl: DataFrame, profile: SiteProfile = DEFAULT_PROFILE,
                   sep: str = "") -> DataFrame:
    """Body paragraphs glued with ``sep`` ('' as the store keeps them)."""
    paras = H.paragraph_texts(_page(crawl), profile.paragraph_class)
    return (article_fetches(crawl, profile)
            .select("fetch_id", "url", paras.alias("p"))
            .select("fetch_id", "url", F.size("p").alias("paragraphs"),
                    F.array_join("p", sep).alias("text"))
            .dropDuplicates(["fetch_id"]))


def article_dates(crawl: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    return (article_fetches(crawl, profile)
            .select("fetch_id", "url", raw_date_expr(_page(crawl), profile).alias("raw"))
            .withColumn("published_at", parse_russian_date(F.col("raw")))
            .dropDuplicates(["fetch_id"]))


def article_comment_counts(crawl: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    return (article_fetches(crawl, profile)
            .select("fetch_id", "url", raw_counter_expr(_page(crawl), profile).alias("raw"))
            .withColumn("comment_count", comment_count_expr(F.col("raw"), profile))
            .dropDuplicates(["fetch_id"]))


def extract_fields(fetches: DataFrame, profile: SiteProfile = DEFAULT_PROFILE,
                   sep: str = "") -> DataFrame:
    """Article record of each given fetch, with ``error`` naming the first invalid field.

    Keeps ``fetched_at`` so callers can order fetches. Does not de-duplicate.
    """
    # What several fields or parts of a field read is a column first, so it is computed once.
    staged = fetches.select("fetch_id", "url", "fetched_at", _page(fetches).alias("_page"))
    page = F.col("_page")
    raw = staged.select(
        "fetch_id", "url", "fetched_at", title_expr(page, profile).alias("title"),
        raw_date_expr(page, profile).alias("_date"), raw_counter_expr(page, profile).alias("_counter"),
        F.array_join(H.paragraph_texts(page, profile.paragraph_class), sep).alias("text"))
    rec = raw.select("fetch_id", "url", "fetched_at", "title", parse_russian_date(F.col("_date")).alias("published_at"),
                     "text", comment_count_expr(F.col("_counter"), profile).alias("comment_count"))
    error = (F.when(F.col("title").isNull(), "title")
             .when(F.col("published_at").isNull(), "date")
             .when(F.col("comment_count").isNull(), "comments"))
    return rec.withColumn("error", error)


def extract_articles(crawl: DataFrame, profile: SiteProfile = DEFAULT_PROFILE,
                     sep: str = "") -> DataFrame:
    """One article record per article fetch; ``error`` is 'title', 'date', 'comments' or NULL."""
    return (extract_fields(article_fetches(crawl, profile), profile, sep)
            .drop("fetched_at").dropDuplicates(["fetch_id"]))


def listed_urls(crawl: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Links of ``listing_links``, with those of repeated fetches repeated too; also works on streams."""
    items = H.listing_items(_page(crawl), profile.item_class)
    exploded = (listing_fetches(crawl, profile)
                .select("fetch_id", "fetched_at", F.posexplode(items).alias("pos", "item")))
    href = H.nth_link_href(F.col("item"), 2)
    return (exploded
            .select("fetch_id", (F.col("pos") + 1).cast("int").alias("item_no"), "fetched_at",
                    F.concat(F.lit(profile.listing_url),
                             F.replace(href, F.lit(profile.href_strip), F.lit(""))).alias("url"))
            .filter(F.col("url").isNotNull()))


def listing_links(crawl: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Article link of every digest item of every listing fetch, in page order, repeats kept.

    An item's link is its second ``<a>``; items with fewer links give no row but still count
    in ``item_no``.
    """
    return listed_urls(crawl, profile).dropDuplicates(["fetch_id", "item_no"])


# Result SQL (DuckDB dialect, RE2 regular expressions) for the article extractors.
_STRIP = r"[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]"


def _text_sql(inner: str) -> str:
    """SQL of an element's text: tags removed, entities decoded, outer white space stripped."""
    out = f"regexp_replace({inner}, '<[^>]*>', '', 'g')"
    for entity, char in (("&nbsp;", "chr(160)"), ("&quot;", "'\"'"), ("&#39;", "''''"),
                         ("&apos;", "''''"), ("&lt;", "'<'"), ("&gt;", "'>'"), ("&amp;", "'&'")):
        out = f"replace({out}, '{entity}', {char})"
    return f"regexp_replace({out}, '^{_STRIP}+|{_STRIP}+$', '', 'g')"


def _first_sql(tag: str, cls: str) -> str:
    pattern = rf"(?is)<{tag}\b[^>]*?\sclass\s*=\s*\"{cls}\"[^>]*>(.*?)</{tag}\s*>"
    return (f"CASE WHEN regexp_matches(page, '{pattern}') "
            f"THEN {_text_sql(f'regexp_extract(page, {chr(39)}{pattern}{chr(39)}, 1)')} END")


_ARTICLE_PAGES_SQL = r"""
pages AS (
  SELECT DISTINCT fetch_id, url,
         regexp_replace(html, '(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->', '', 'g')
             AS page
  FROM crawl_pages
  WHERE status = 200 AND html IS NOT NULL AND url <> 'https://vestnik-oblasti.example/online/')"""

_DATE_SQL = r"""
CASE WHEN regexp_full_match(raw, '([0-9]{1,2}) (января|февраля|марта|апреля|мая|июня|июля|августа|сентября|октября|ноября|декабря) ([0-9]{4}) ([0-9]{1,2}):([0-9]{2})')
THEN try_strptime(
  regexp_extract(raw, '^[0-9]+ [^ ]+ ([0-9]{4})', 1) || '-' ||
  lpad(CAST(list_position(['января', 'февраля', 'марта', 'апреля', 'мая', 'июня', 'июля', 'августа',
                           'сентября', 'октября', 'ноября', 'декабря'],
                          regexp_extract(raw, '^[0-9]+ ([^ ]+)', 1)) AS VARCHAR), 2, '0') || '-' ||
  lpad(regexp_extract(raw, '^([0-9]+)', 1), 2, '0') || ' ' ||
  lpad(regexp_extract(raw, ' ([0-9]+):', 1), 2, '0') || ':' || regexp_extract(raw, ':([0-9]+)$', 1),
  '%Y-%m-%d %H:%M') END"""

_COUNT_SQL = r"""
CASE WHEN raw = 'Комментировать' THEN 0
     WHEN regexp_full_match(raw, 'Комментарии \(([0-9]+)\)')
     THEN TRY_CAST(regexp_extract(raw, '\(([0-9]+)\)', 1) AS INTEGER) END"""

_PARAGRAPHS_SQL = (r"""
list_transform(
  list_filter(
    string_split_regex(
      coalesce(nullif(regexp_extract(page, '(?is)<article\b.*?(?:</article\s*>|$)', 0), ''), page),
      '(?i)<p\b')[2:],
    lambda x: regexp_matches(x, '(?s)^[^>]*?\sclass\s*=\s*"txt-Para k9Tz"[^>]*>')),
  lambda x: """ + _text_sql(r"regexp_extract(x, '(?is)^[^>]*>(.*?)(?:</p\s*>|</article\s*>|$)', 1)") + ")")

ARTICLE_TITLES_SQL = ("WITH " + _ARTICLE_PAGES_SQL + "\nSELECT fetch_id, url, "
                      + _first_sql("h1", "hdr-Title q7Lm") + " AS title FROM pages")

ARTICLE_DATES_SQL = ("WITH " + _ARTICLE_PAGES_SQL + ",\nr AS (SELECT fetch_id, url, "
                     + _first_sql("time", "hdr-Time r2Vx") + " AS raw FROM pages)\n"
                     + "SELECT fetch_id, url, raw, " + _DATE_SQL + " AS published_at FROM r")

ARTICLE_COMMENT_COUNTS_SQL = ("WITH " + _ARTICLE_PAGES_SQL + ",\nr AS (SELECT fetch_id, url, "
                              + _first_sql("span", "cmt-Btn cmt-Text w4Qa") + " AS raw FROM pages)\n"
                              + "SELECT fetch_id, url, raw, " + _COUNT_SQL + " AS comment_count FROM r")

ARTICLE_BODIES_SQL = ("WITH " + _ARTICLE_PAGES_SQL + ",\np AS (SELECT fetch_id, url, "
                      + _PARAGRAPHS_SQL + " AS ps FROM pages)\n"
                      + "SELECT fetch_id, url, CAST(len(ps) AS INTEGER) AS paragraphs, "
                      + "array_to_string(ps, '') AS text FROM p")

EXTRACT_ARTICLES_SQL = ("WITH " + _ARTICLE_PAGES_SQL + ",\nf AS (SELECT fetch_id, url, "
                        + _first_sql("h1", "hdr-Title q7Lm") + " AS title, "
                        + _first_sql("time", "hdr-Time r2Vx") + " AS raw, "
                        + _first_sql("span", "cmt-Btn cmt-Text w4Qa") + " AS cnt, "
                        + _PARAGRAPHS_SQL + " AS ps FROM pages),\n"
                        + "g AS (SELECT fetch_id, url, title, " + _DATE_SQL + " AS published_at, "
                        + "array_to_string(ps, '') AS text, "
                        + _COUNT_SQL.replace("raw", "cnt") + " AS comment_count FROM f)\n"
                        + """SELECT fetch_id, url, title, published_at, text, comment_count,
       CASE WHEN title IS NULL THEN 'title' WHEN published_at IS NULL THEN 'date'
            WHEN comment_count IS NULL THEN 'comments' END AS error
FROM g""")
