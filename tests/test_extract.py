"""Article and listing extraction: hand-written pages and a brute-force check on whole tables."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

import brute
from newsflow.operators import extract as X
from newsflow.operators.crawl import new_urls
from newsflow.sources.tables import read_table

L = "https://vestnik-oblasti.example/online/"

# Made-up article page with the dirty parts the crawler meets: nested <b>, padding, entities,
# a promo paragraph, a paragraph inside a script and an unclosed last paragraph.
PAGE = ('<html><head><script>var x = \'<p class="txt-Para k9Tz">no</p>\';</script></head><body>'
        '<article><h1 class="hdr-Title q7Lm">\n  Новый <b>парк</b> &amp; сад </h1>'
        '<time class="hdr-Time r2Vx">  5 января 2021 9:07\n</time>'
        '<p class="txt-Para k9Tz">Первый&nbsp;абзац.</p><p class="txt-Para k9Tz promo">Реклама</p>'
        '<p class="txt-Para k9Tz"> Второй <a href="/x">абзац</a>. </p>'
        '<span class="cmt-Btn cmt-Text w4Qa">Комментарии (12)</span>'
        '<p class="txt-Para k9Tz">Хвост &quot;без конца&quot;</article>'
        '<footer><p>© сайт</p></footer></body></html>')

LISTING = ('<main><div class="dg-Item x5Rt"><a href="/tag/a">a</a><a href="/online/news/1/">one</a></div>'
           '<div class="dg-Item x5Rt"><a href="/tag/b">b</a><a href="/online/news/2/">two</a></div>'
           '<div class="dg-Item x5Rt"><a href="https://promo.example/1">promo</a></div>'
           '<div class="dg-Item x5Rt"><a href="/tag/c">c</a><a href="/online/news/1/">again</a></div></main>'
           '<footer><a href="/a">1</a><a href="/b">2</a></footer>')


def crawl_of(spark, rows):
    return spark.createDataFrame(rows, "fetch_id long, url string, fetched_at timestamp_ntz, "
                                       "status int, html string")


def test_article_fields(spark):
    t = datetime(2021, 1, 6)
    crawl = crawl_of(spark, [(1, L + "news/9/", t, 200, PAGE), (1, L + "news/9/", t, 200, PAGE),
                             (2, L + "news/8/", t, 500, None)])
    rec = X.extract_articles(crawl).collect()
    assert len(rec) == 1
    r = rec[0]
    assert r.title == "Новый парк & сад"
    assert r.published_at == datetime(2021, 1, 5, 9, 7)
    assert r.text == "Первый абзац.Второй абзац.Хвост \"без конца\""
    assert r.comment_count == 12 and r.error is None
    body = X.article_bodies(crawl).first()
    assert body.paragraphs == 3


@pytest.mark.parametrize("raw,expected", [
    ("31 декабря 2020 23:59", datetime(2020, 12, 31, 23, 59)),
    ("05 марта 2022 07:05", datetime(2022, 3, 5, 7, 5)),
    ("31 февраля 2021 10:00", None),
    ("5 Января 2021 9:07", None),
    ("вчера 10:15", None),
    ("сегодня 9:00", None),
    ("5 января 2021  9:07", None),
])
def test_dates(spark, raw, expected):
    page = f'<time class="hdr-Time r2Vx">{raw}</time>'
    crawl = crawl_of(spark, [(1, L + "news/1/", datetime(2021, 1, 1), 200, page)])
    assert X.article_dates(crawl).first().published_at == expected


@pytest.mark.parametrize("raw,expected", [
    ("Комментировать", 0), ("Комментарии (12)", 12), ("Комментарии ()", None),
    ("Комментарии (99999999999)", None), ("комментировать", None)])
def test_comment_counts(spark, raw, expected):
    page = f'<span class="cmt-Btn cmt-Text w4Qa"> {raw} </span>'
    crawl = crawl_of(spark, [(1, L + "news/1/", datetime(2021, 1, 1), 200, page)])
    assert X.article_comment_counts(crawl).first().comment_count == expected


def test_error_order(spark):
    page = '<h1 class="hdr-Title z1Nb">x</h1><time class="hdr-Time r2Vx">вчера 9:00</time>'
    crawl = crawl_of(spark, [(1, L + "news/1/", datetime(2021, 1, 1), 200, page)])
    assert X.extract_articles(crawl).first().error == "title"


def test_listing_links_and_new_urls(spark):
    crawl = crawl_of(spark, [(5, L, datetime(2021, 1, 1), 200, LISTING)])
    links = X.listing_links(crawl).orderBy("item_no").collect()
    assert [(r.item_no, r.url) for r in links] == [
        (1, L + "news/1/"), (2, L + "news/2/"), (4, L + "news/1/")]
    news = spark.createDataFrame([(1, L + "news/2/")], "news_id long, url string")
    fresh = new_urls(X.listing_links(crawl), news).collect()
    assert [(r.url, r.first_item_no, r.listings) for r in fresh] == [(L + "news/1/", 1, 1)]


def test_matches_brute_force(spark, odd):
    crawl = read_table(spark, odd, "crawl_pages")
    got = {r.fetch_id: r for r in X.extract_articles(crawl).collect()}
    bodies = {r.fetch_id: r.paragraphs for r in X.article_bodies(crawl).collect()}
    rows = (crawl.filter((F.col("status") == 200) & F.col("html").isNotNull() & (F.col("url") != L))
            .dropDuplicates(["fetch_id"]).collect())
    assert len(rows) == len(got)
    for row in rows:
        want = brute.page_fields(row.html)
        r = got[row.fetch_id]
        assert r.title == want["title"], row.fetch_id
        assert r.published_at == brute.parse_date(want["time"]), row.fetch_id
        assert r.comment_count == brute.parse_count(want["count"]), row.fetch_id
        assert r.text == "".join(want["paras"]), row.fetch_id
        assert bodies[row.fetch_id] == len(want["paras"]), row.fetch_id
