"""Site profile: where the crawler starts and which elements carry each article field.

The extraction jobs select elements by tag and exact class string, so a different site (or a
redesign of this one) only needs another profile, not other code.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class SiteProfile:
    """Selectors of one news site. Class strings are compared exactly, as written in the page."""

    listing_url: str = "https://vestnik-oblasti.example/online/"
    item_class: str = "dg-Item x5Rt"
    title_class: str = "hdr-Title q7Lm"
    time_class: str = "hdr-Time r2Vx"
    paragraph_class: str = "txt-Para k9Tz"
    counter_class: str = "cmt-Btn cmt-Text w4Qa"
    # Removed from every link href before it is appended to the listing URL.
    href_strip: str = "/online/"
    # Counter texts: no comments yet, and "N comments" with N in brackets.
    no_comments_text: str = "Комментировать"
    comments_prefix: str = "Комментарии"


DEFAULT_PROFILE = SiteProfile()
