"""Column expressions that read fields out of raw HTML without a DOM parser.

Pages are selected by tag and exact class string. Everything here is a built-in Spark SQL
expression (regular expressions run in the JVM inside whole-stage code generation), so the
extraction of a crawl is a narrow projection: no Python worker, no shuffle.

Rules shared by all extractors:

* ``<script>``, ``<style>`` and comments are removed before any element is looked for, so
  markup inside a script string never counts as an element.
* Element text: nested tags removed, entities decoded once (``&nbsp;`` becomes U+00A0 and
  ``&amp;quot;`` becomes ``&quot;``), outer Unicode white space stripped.
"""

from __future__ import annotations

import json
import re
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() sees it.
UNICODE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())

# A character reference, other text up to the next one, or a lone ampersand.
REFERENCE_OR_TEXT = r"&(?:#[0-9]+|#[xX][0-9a-fA-F]+|[a-zA-Z][a-zA-Z0-9]*);?|[^&]+|&"
FREQUENT = ("nbsp", "quot", "laquo", "raquo", "mdash", "ndash", "lt", "gt")
# Names that count without a semicolon too, even with letters after them; longest first.
OPEN_NAMES = "|".join(sorted((name for name in html5 if not name.endswith(";")), key=len, reverse=True))
# What the codes 128 to 159 mean on pages: letters of the Windows code page.
WINDOWS_LETTERS = bytes(range(128, 160)).decode("cp1252", errors="replace")


def up_to(*ends: str) -> str:
    """Regex of everything before the first of the given tags, or all there is.

    It only stops to look at ``<``, which is much faster than ``.*?`` on page text.
    """
    return rf"[^<]*+(?:<(?!{'|'.join(ends)})[^<]*+)*+"


def java_quote(text: str) -> str:
    """Escape a literal for use inside a Java regular expression."""
    return re.sub(r"([\\.^$|?*+()\[\]{}\-])", r"\\\1", text)


def ustrip(col: Column) -> Column:
    """Strip outer Unicode white space (newlines and no-break spaces included)."""
    return F.trim(col, F.lit(UNICODE_SPACE))


def without_scripts(html: Column) -> Column:
    """Drop scripts, styles and comments, whose content is not page text."""
    return F.regexp_replace(
        html, rf"(?i)<(?:(script|style)\b{up_to(r'/\1\s*>')}</\1\s*>|!--(?s:.*?)-->)", "")


def _numbered_letter(piece: Column) -> Column:
    """Letter of a reference like ``&#8212;`` or ``&#x2014``; U+FFFD for codes that are no letter."""
    digits = F.regexp_extract(piece, "^&#[xX]?0*([0-9a-fA-F]*)", 1)
    base_ten = ~piece.rlike("^&#[xX]")
    short = F.when(F.char_length(digits) <= 7, digits).otherwise("0")
    code = F.when(base_ten, short.try_cast("int")).otherwise(F.conv(short, 16, 10).try_cast("int"))
    valid = F.when((code > 0) & (code <= 0x10FFFF) & ~code.between(0xD800, 0xDFFF), code).otherwise(0xFFFD)
    return (F.when(code.between(128, 159), F.substr(F.lit(WINDOWS_LETTERS), code - 127, F.lit(1)))
            .otherwise(F.decode(F.unhex(F.lpad(F.hex(valid), 8, "0")), "UTF-32")))


def decode_entities(col: Column) -> Column:
    """Decode character references once, from left to right, as browsers do.

    References may lack their semicolon, where HTML knows the name without it. Codes that are no
    letter become U+FFFD and unknown names stay. Most texts hold only a few frequent names, which
    plain replacement decodes; the others are taken apart.
    """
    simple = col
    for name in FREQUENT:
        simple = F.replace(simple, F.lit(f"&{name};"), F.lit(html5[f"{name};"]))
    known = F.from_json(F.lit(json.dumps({f"&{k}": v for k, v in html5.items()})), "map<string,string>")

    def decoded(piece: Column) -> Column:
        opening = F.regexp_extract(piece, f"^&(?:{OPEN_NAMES})", 0)
        named = F.coalesce(F.try_element_at(known, piece),
                           F.concat(F.try_element_at(known, opening), F.substr(piece, F.char_length(opening) + 1)), piece)
        return (F.when(~piece.startswith("&") | (piece == "&"), piece)
                .when(piece.startswith("&#"), _numbered_letter(piece)).otherwise(named))

    pieces = F.regexp_extract_all(col, F.lit(REFERENCE_OR_TEXT), 0)
    return (F.when(~F.contains(col, F.lit("&")), col)
            .when(~simple.rlike("&(?!amp;)"), F.replace(simple, F.lit("&amp;"), F.lit("&")))
            .otherwise(F.array_join(F.transform(pieces, decoded), "")))


def element_text(inner: Column) -> Column:
    """Text of an element given its inner HTML: tags removed, entities decoded, stripped."""
    return ustrip(decode_entities(F.regexp_replace(inner, r"<[^>]*>", "")))


def open_tag(tag: str, cls: str) -> str:
    """Regex of an opening tag whose class attribute is exactly ``cls``, in either kind of quotes.

    Only the names of tag and attribute may be in any letter case.
    """
    name = java_quote(cls)
    return rf"<(?i:{tag})\b[^>]*?\s(?i:class)\s*=\s*(?:\"{name}\"|'{name}')[^>]*>"


def first_element_inner(html: Column, tag: str, cls: str) -> Column:
    """Inner HTML of the first closed ``tag`` element with class exactly ``cls``; NULL if none."""
    end = rf"/(?i:{tag})\s*>"
    whole = F.regexp_substr(html, F.lit(f"{open_tag(tag, cls)}{up_to(end)}<{end}"))
    return F.regexp_replace(whole, rf"(?is)^<{tag}\b[^>]*>|</{tag}\s*>$", "")


def first_element_text(html: Column, tag: str, cls: str) -> Column:
    """Text of the first ``tag`` element with class exactly ``cls``; NULL if there is none."""
    return element_text(first_element_inner(html, tag, cls))


def article_region(html: Column) -> Column:
    """The ``<article>`` element (up to its end tag or the end of the page), else the whole page."""
    region = F.regexp_substr(html, F.lit(rf"(?i)<article\b{up_to(r'/article\s*>')}"))
    return F.coalesce(region, html)


def paragraph_texts(html: Column, cls: str) -> Column:
    """Texts of all ``<p>`` elements with class exactly ``cls``, in page order.

    A paragraph ends at its ``</p>``, at the next ``<p`` or at the end of the article, so an
    unclosed last paragraph still counts.
    """
    pattern = rf"{open_tag('p', cls)}({up_to(r'(?i:/p\s*>|p\b|/article\s*>)')})"
    inner = F.regexp_extract_all(article_region(html), F.lit(pattern), 1)
    return F.transform(inner, element_text)


def listing_items(html: Column, cls: str) -> Column:
    """Inner HTML of every ``<div>`` item with class exactly ``cls``, in page order.

    An item ends at its own ``</div>``, past those of elements inside, else at the next item.
    """
    pieces = F.split(html, open_tag("div", cls))
    items = F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0)))

    def whole(item: Column) -> Column:
        """Joins the parts between end tags until as many elements ended as began."""
        start = F.struct(F.lit("").alias("html"), F.lit(1).alias("open"))
        return F.aggregate(
            F.split(item, r"(?i)</div\s*>"), start,
            lambda done, part: F.when(done.open == 0, done).otherwise(F.struct(
                F.concat(done.html, part).alias("html"),
                (done.open + F.regexp_count(part, F.lit(r"(?i)<div\b")) - 1).alias("open"))),
            lambda done: done.html)

    return F.transform(items, whole)


def nth_link_href(item: Column, n: int) -> Column:
    """``href`` of the n-th ``<a>`` element (1-based) of an item; NULL if missing."""
    attrs = F.try_element_at(F.regexp_extract_all(item, F.lit(r"(?i)<a\b([^>]*)>"), 1), F.lit(n))
    quoted = r"(?i)\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)')"
    return F.when(attrs.rlike(quoted), F.concat(F.regexp_extract(attrs, quoted, 1),
                                                F.regexp_extract(attrs, quoted, 2)))
