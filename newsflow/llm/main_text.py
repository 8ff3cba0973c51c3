"""Main text of web pages: boosted trees judge the page's elements, a tree search decides."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.llm.boosting import BoostedTrees, fit_boosted_trees

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<[!?/][^>]*>""", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
NO_TEXT = set("script style template noscript title textarea select iframe svg object head".split())
HEAD_TAGS = set("base basefont bgsound link meta noframes noscript script style template title head html".split())
RAW = set("script style title textarea".split())
BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
             "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary "
             "table tbody td tfoot th thead tr ul".split())
CONTENT_TAGS = set("article main p h1 h2 h3 h4 h5 h6 blockquote pre".split())
FRAME_TAGS = set("nav footer aside form menu dialog button".split())
FRAME_WORDS = set("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie "
                  "cookies disclaimer footer header masthead menu modal nav navbar navigation newsletter notice pager "
                  "pagination popup promo promoted related respond share sharing sidebar signup social sponsor "
                  "sponsored subscribe toolbar widget".split())
CONTENT_WORDS = set("article body content entry main post story text".split())
# First words of names that describe what an element has or is about, not what it is.
DESCRIBING = set("category format has is no status tag topic type with without".split())

BY_TAG, BY_NAME = 0, 1  # columns of the features that count framing tags and names around an element


def names_frame(name: set[str], first: str) -> bool:
    """Whether a name, given as its lower-case words and the first of them, is that of a framing element.

    The header of an entry or a story is part of it.
    """
    marks = name & FRAME_WORDS
    return bool(marks) and first not in DESCRIBING and not (marks == {"header"} and name & CONTENT_WORDS)


# An opening tag of the first kind ends an open element of the second, up to the third.
ENDS = {**dict.fromkeys(BLOCKS - {"html", "body"}, ({"p"}, BLOCKS - {"p"})), "li": ({"li", "p"}, {"ul", "ol", "menu"}),
        "dt": ({"dt", "dd", "p"}, {"dl"}), "dd": ({"dt", "dd", "p"}, {"dl"}), "tr": ({"tr", "td", "th"}, {"table"}),
        "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}


class Page:
    """Block elements of a page in order (parents first) and its blocks of text.

    ``parent``, ``tag``, ``names`` (words of class, id and role) and ``frames`` (how many of these names
    mark a frame) are by element; ``blocks`` has the element and the text of each block. Inline
    elements belong to the block around them.
    """

    def __init__(self, html: str | None):
        self.parent, self.tag, self.names, self.frames, self.links = [-1], ["html"], [set()], [0], [0]
        self.blocks: list[tuple[int, str]] = []
        self.waiting: list[str] = []
        stack, html, at, hidden = [("html", 0)], html or "", 0, 0
        while at < len(html):
            found = TAG.search(html, at)
            passage = html[at:found.start() if found else len(html)]
            # Text, or a tag that cannot stand in a head, ends an open one.
            if stack[-1][0] == "head" and (passage.strip() or found and found[2] and not found[1]
                                           and found[2].lower() not in HEAD_TAGS):
                stack.pop()
                hidden = any(t in NO_TEXT for t, _ in stack)
            if not hidden:
                self.waiting.append(passage)
                if any(t == "a" for t, _ in stack):
                    self.links[stack[-1][1]] += len(passage)
            if not found:
                break
            at = found.end()
            closing, tag = found[1], (found[2] or "").lower()
            if not tag:
                continue
            if closing:
                if tag in BLOCKS:
                    self._end_block(stack[-1][1])
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
                if depth:
                    del stack[depth:]
            else:
                if tag in ENDS:
                    self._end_block(stack[-1][1])
                    ended, walls = ENDS[tag]
                    for i in range(len(stack) - 1, 0, -1):
                        if stack[i][0] in ended:
                            del stack[i:]
                        elif stack[i][0] in walls:
                            break
                if tag == "body":
                    del stack[1:]
                if tag == "br":
                    self.waiting.append(" ")
                if tag in VOID or found[3].endswith("/") and tag not in BLOCKS:
                    continue
                if tag in RAW:
                    end = re.compile(f"</{tag}", re.IGNORECASE).search(html, at)
                    at = end.start() if end else len(html)
                    html_end = html.find(">", at)
                    at = html_end + 1 if html_end >= 0 else len(html)
                    continue
                node = stack[-1][1]
                if tag in BLOCKS and tag not in ("html", "body"):
                    self.parent.append(node)
                    self.tag.append(tag)
                    given = [[p.lower() for p in PARTS.findall(name)] for m in NAMES.finditer(found[3])
                             for name in (m[1] or m[2] or m[3] or "").split()]
                    self.names.append({p for words in given for p in words})
                    self.frames.append(sum(names_frame(set(words), words[0]) for words in given if words))
                    self.links.append(0)
                    node = len(self.tag) - 1
                stack.append((tag, node))
            hidden = any(t in NO_TEXT for t, _ in stack)
        self._end_block(stack[-1][1])

    def _end_block(self, node: int) -> None:
        text = " ".join(unescape("".join(self.waiting)).split())
        self.waiting = []
        if text:
            self.blocks.append((node, text))

    def _inside(self, own: np.ndarray) -> np.ndarray:
        """Sums over each element's subtree."""
        total = own.astype(float)
        for i in range(len(total) - 1, 0, -1):
            total[self.parent[i]] += total[i]
        return total

    def article(self) -> int:
        """The element marked as the page's article, or 0.

        It is the longest ``article`` or ``main`` whose own name marks no frame, or one inside that has at
        least half of its text: not a card among related links, and not a comment.
        """
        own = np.zeros(len(self.tag))
        for node, text in self.blocks:
            own[node] += len(text)
        chars, size, best = self._inside(own), self._inside(np.ones(len(own))), 0
        for i in range(1, len(self.tag)):
            if self.tag[i] in ("article", "main") and not self.frames[i] and chars[i]:
                within = best and i < best + size[best]
                if not best or chars[i] > chars[best] or within and 2 * chars[i] >= chars[best]:
                    best = i
        return best

    def _around(self, node: int) -> np.ndarray:
        """Marks an element and all that hold it."""
        found = np.zeros(len(self.tag), bool)
        while node > 0:
            found[node] = True
            node = self.parent[node]
        return found

    def features(self) -> np.ndarray:
        """One row per element: framing tags and names around it, links, size, density, place and siblings.

        An element that holds the article is no frame, whatever its tag or name.
        """
        n = len(self.tag)
        own = np.zeros(n)
        for node, text in self.blocks:
            own[node] += len(text)
        chars, tags, links = self._inside(own), self._inside(np.ones(n)), self._inside(np.array(self.links))
        depth, by_tag, by_name, in_article = np.zeros(n), np.zeros(n), np.zeros(n), np.zeros(n, bool)
        children: list[list[int]] = [[] for _ in range(n)]
        holds = self._around(self.article())
        for i in range(1, n):
            p = self.parent[i]
            children[p].append(i)
            depth[i] = depth[p] + 1
            in_article[i] = in_article[p] or self.tag[i] in ("article", "main")
            titles = self.tag[i] == "header" and (in_article[i] or self.names[i] & CONTENT_WORDS)
            frame = self.tag[i] in FRAME_TAGS or self.tag[i] == "header" and not titles
            by_tag[i] = by_tag[p] + (frame and not holds[i])
            by_name[i] = by_name[p] + (0 if holds[i] else self.frames[i])
        siblings, alike = np.zeros(n), np.zeros(n)
        for kids in children:
            for i in kids:
                siblings[i] = len(kids) - 1
            for tag in {self.tag[i] for i in kids} if len(kids) > 1 else ():
                same = [i for i in kids if self.tag[i] == tag]
                alike[same] = (len(same) - 1) / (len(kids) - 1)
        return np.column_stack([
            by_tag, by_name, links / (chars + 1), [t in CONTENT_TAGS for t in self.tag],
            [len(x & CONTENT_WORDS) for x in self.names], np.log1p(chars), tags / (chars + 1), depth, siblings, alike])

    def choose(self, logits: np.ndarray) -> np.ndarray:
        """Elements to keep: the likeliest choice in which a dropped element keeps nothing inside.

        From the leaves up, each element gets the best total for keeping it and for dropping it with
        all that it holds; from the root down, the better one is taken.
        """
        keep, drop = logits.copy(), -logits
        for i in range(len(keep) - 1, 0, -1):
            keep[self.parent[i]] += max(keep[i], drop[i])
            drop[self.parent[i]] += drop[i]
        kept = keep >= drop
        for i in range(1, len(kept)):
            kept[i] &= kept[self.parent[i]]
        return kept

    def weak_labels(self) -> np.ndarray | None:
        """1 for elements in, or around, the marked article, else 0.

        None for pages that mark no article, which teach nothing.
        """
        article = self.article()
        if not article:
            return None
        inside = np.arange(len(self.tag)) == article
        for i in range(article + 1, len(inside)):
            inside[i] |= inside[self.parent[i]]
        around = self._around(article)
        around[0] = True
        return (inside | around).astype(float)

    def examples(self) -> tuple[np.ndarray, np.ndarray] | None:
        """Features and labels to learn from, or None for a page that marks no article.

        The article's elements come three times: as they are, and as none of the article if they stood
        in an element with a framing tag or name. So the trees learn that comments and related stories,
        which look like an article, are judged by what holds them.
        """
        labels = self.weak_labels()
        if labels is None:
            return None
        own = self.features()
        tagged, named = own[labels > 0], own[labels > 0]
        tagged[:, BY_TAG] += 1
        named[:, BY_NAME] += 1
        return np.concatenate([own, tagged, named]), np.concatenate([labels, np.zeros(2 * len(tagged))])


def learn_elements(pages: DataFrame, max_pages: int = 400) -> BoostedTrees:
    """Fit the trees on the elements of at most ``max_pages`` pages, chosen by a hash of their id.

    Pages that mark their article with ``article`` or ``main`` serve as examples; the features leave
    that mark out, so the trees also judge pages without it.
    """
    chosen = (pages.filter("html IS NOT NULL AND page_id IS NOT NULL").select("page_id").distinct()
              .orderBy(F.xxhash64("page_id"), "page_id").limit(max_pages))
    rows = sorted(pages.select("page_id", "html").join(F.broadcast(chosen), "page_id").dropDuplicates(["page_id"])
                  .filter("html IS NOT NULL").collect())
    known = [found for r in rows if (found := Page(r.html).examples())]
    if not known:
        return BoostedTrees(1.0)
    return fit_boosted_trees(np.concatenate([x for x, _ in known]), np.concatenate([y for _, y in known]))


def extract(htmls: list[str | None], model: BoostedTrees) -> list[str]:
    """Main text of each page; blocks are joined in page order by line feeds."""
    pages = [Page(h) for h in htmls]
    features = [p.features() for p in pages]
    logits = np.split(model.logit(np.concatenate(features)), np.cumsum([len(f) for f in features])[:-1]) if pages else []
    texts = []
    for page, own in zip(pages, logits, strict=True):
        kept = page.choose(own)
        texts.append("\n".join(text for node, text in page.blocks if kept[node]))
    return texts


def main_text(html: Column, model: BoostedTrees) -> Column:
    """Main text of a page. Null and empty pages, and pages without main text, give an empty text."""
    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for htmls in batches:
            parts = [extract(list(htmls[i:i + 500]), model) for i in range(0, len(htmls), 500)]
            yield pd.Series([t for part in parts for t in part], dtype=object)

    return extracted(html)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``, one row per input row.

    White space within a block counts as one space, character references are decoded, and nothing
    else is changed or left out. Repeated rows are extracted alike; other columns are ignored; an
    empty table gives no rows.
    """
    text = main_text(F.col("html"), learn_elements(pages))
    return (pages.select("page_id", "url", text.alias("text"))
            .select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")))
