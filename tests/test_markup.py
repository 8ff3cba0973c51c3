"""Hand-written markup and text for the column functions that read pages and tokens."""

import html

import pytest

from newsflow.functions import html as H
from newsflow.functions.text import ml_tokens
from pyspark.sql import functions as F


def one(spark, text, expression):
    return spark.createDataFrame([(text,)], "x string").select(expression(F.col("x"))).first()[0]


def title(page):
    return H.first_element_text(page, "h1", "hdr-Title q7Lm")


def test_class_is_exact_in_either_quotes(spark):
    assert one(spark, '<H1 CLASS="HDR-TITLE Q7LM">no</H1><h1 class="hdr-Title q7Lm">yes</h1>', title) == "yes"
    assert one(spark, "<h1 id=a class='hdr-Title q7Lm'>yes</h1>", title) == "yes"
    assert one(spark, '<h1 class="hdr-Title q7Lm big">no</h1>', title) is None


@pytest.mark.parametrize("text", [
    "&laquo;a&raquo; &mdash; &amp;quot; &amp; b &nbsp;&lt;&gt;", "no references", "", "&", "&&amp;&;", "&#; &#x; &#xg",
    "&laquo;a&raquo; &#1078;&#x416;&#x1F600; &amp;quot; &nosuch; & b &amp", "&copy 1 &copyright; &notit; &notin; &AMP &ampx",
    "&#9999999; &#x110000; &#xD800; &#xDFFF &#0; &#99999999999999999999;", "&#0000065; &#X41 &#65x &#128; &#x99;"])
def test_references_are_decoded_once(spark, text):
    """Against the standard library's reading of the HTML rules."""
    assert one(spark, text, H.decode_entities) == html.unescape(text)


def test_items_end_at_their_own_tag(spark):
    page = ('<div class="i"><div><a href="/1">x</a></div><a href=\'/2\'>y</a></div><a href="/3">z</a>'
            '<div class="i"><a href="/4">x</a></div><a href="/5">z</a>')
    second = one(spark, page, lambda p: F.transform(H.listing_items(p, "i"), lambda i: H.nth_link_href(i, 2)))
    assert second == ["/2", None]


def test_rare_line_separators_do_not_end_a_text(spark):
    for mark in "\u0085  ":
        assert one(spark, f"a {mark}", ml_tokens) == ["a", mark]
    assert one(spark, "a b \n ", ml_tokens) == ["a", "b"]
