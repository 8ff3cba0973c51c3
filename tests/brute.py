"""Plain-Python versions of the jobs, row by row, used only to check the Spark jobs.

They follow the written rules directly (a real HTML tokenizer from the standard library,
Python string methods) and share no code with the library.
"""

from __future__ import annotations

import math
import re
from datetime import datetime
from html.parser import HTMLParser

LISTING = "https://vestnik-oblasti.example/online/"
MONTHS = ["января", "февраля", "марта", "апреля", "мая", "июня", "июля", "августа",
          "сентября", "октября", "ноября", "декабря"]
LABELS = ["positive", "negative", "neutral", "speech", "skip"]


class _Fields(HTMLParser):
    """Collects the text of the first h1/time/span with given classes and all body paragraphs."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.first = {}
        self.open = None      # (key, buffer) of the first-element capture in progress
        self.paras = []
        self.para = None
        self.in_script = False

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.in_script = True
            return
        cls = dict(attrs).get("class")
        if tag == "p":
            if self.para is not None:
                self.paras.append("".join(self.para))
                self.para = None
            if cls == "txt-Para k9Tz":
                self.para = []
        for key, t, c in (("title", "h1", "hdr-Title q7Lm"), ("time", "time", "hdr-Time r2Vx"),
                          ("count", "span", "cmt-Btn cmt-Text w4Qa")):
            if tag == t and cls == c and key not in self.first and self.open is None:
                self.open = (key, t, [])

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.in_script = False
            return
        if tag in ("p", "article") and self.para is not None:
            self.paras.append("".join(self.para))
            self.para = None
        if self.open and tag == self.open[1]:
            self.first[self.open[0]] = "".join(self.open[2])
            self.open = None

    def handle_data(self, data):
        if self.in_script:
            return
        if self.para is not None:
            self.para.append(data)
        if self.open:
            self.open[2].append(data)

    def close(self):
        super().close()
        if self.para is not None:
            self.paras.append("".join(self.para))


def page_fields(html: str) -> dict:
    p = _Fields()
    p.feed(html)
    p.close()

    def get(k):
        return p.first[k].strip() if k in p.first else None

    return {"title": get("title"), "time": get("time"), "count": get("count"),
            "paras": [x.strip() for x in p.paras]}


def parse_date(raw):
    if raw is None:
        return None
    m = re.fullmatch(r"([0-9]{1,2}) (\w+) ([0-9]{4}) ([0-9]{1,2}):([0-9]{2})", raw)
    if not m or m.group(2) not in MONTHS:
        return None
    try:
        return datetime(int(m.group(3)), MONTHS.index(m.group(2)) + 1, int(m.group(1)),
                        int(m.group(4)), int(m.group(5)))
    except ValueError:
        return None


def parse_count(raw):
    if raw == "Комментировать":
        return 0
    m = re.fullmatch(r"Комментарии \(([0-9]+)\)", raw or "")
    if m and int(m.group(1)) < 2 ** 31:
        return int(m.group(1))
    return None


def sentences(text: str) -> list[str]:
    out, start, i = [], 0, 0
    while i < len(text):
        if text[i] in ".!?":
            j = i
            while j > 0 and (text[j - 1].isalnum()):
                j -= 1
            word = text[j:i]
            if text[i] == "." and (word.lower() == "им" or (len(word) == 1 and word.isupper())):
                i += 1
                continue
            while i + 1 < len(text) and text[i + 1] in ".!?":
                i += 1
            out.append(text[start:i + 1])
            start = i + 1
        i += 1
    out.append(text[start:])
    return [s.strip() for s in out if s.strip()]


ENDINGS = ("ами ями ого его ому ему ыми ими ой ей ом ем ах ях ам ям ую юю ая яя ея ое ее ые ие ии "
           "ый ий ых их ов ев а я о е у ю ы и ь й").split()


def stem(tok: str) -> str:
    for e in sorted(ENDINGS, key=len, reverse=True):
        if tok.endswith(e) and len(tok) - len(e) >= 2:
            return tok[: len(tok) - len(e)]
    return tok


def stems(text: str) -> list[str]:
    return [stem(t) for t in re.findall(r"[^\W_]+", text.lower().replace("ё", "е"))]


def place_matches(sentence: str, phrases: list[tuple[int, str]]):
    st = stems(sentence)
    gaz = [(pid, ph, stems(ph)) for pid, ph in phrases]
    out, end = [], 0
    for i in range(len(st)):
        best = None
        for pid, ph, ps in gaz:
            if ps and st[i:i + len(ps)] == ps:
                if best is None or len(ps) > len(best[2]) or (len(ps) == len(best[2]) and pid < best[0]):
                    best = (pid, ph, ps)
        if best and i + 1 > end:
            out.append((i + 1, best[0], best[1]))
            end = i + len(best[2])
    return out


def word_tokens(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def scores(text: str, weights: dict[str, dict[str, float]]) -> list[float]:
    known = [t for t in word_tokens(text) if t in weights]
    if known:
        logits = [sum(weights[t].get(lab, 0.0) for t in known) / len(known) for lab in LABELS]
    else:
        logits = [0.0] * 5
    m = max(logits)
    e = [math.exp(x - m) for x in logits]
    return [x / sum(e) for x in e]


def ml_tokens(text: str) -> list[str]:
    parts = re.split(r"[ \t\n\r\f\v]", (text or "").lower())
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    if parts == [""] and (text or "") != "":
        return []
    return parts


def person_names(sentence: str, place_spans: list[tuple[int, int]]) -> list[tuple[int, str]]:
    """(word_no, name) of every person name of a sentence, by the written rules, in plain loops.

    ``place_spans`` are (first token, last token) of the sentence's place matches; a name whose
    letter/digit tokens overlap one is dropped.
    """
    import regex as re2
    name_word = re2.compile(r"\p{Lu}\p{Ll}+(?:-\p{Lu}?\p{Ll}+)*")
    initial = re2.compile(r"[^\p{L}\p{N}]*(\p{Lu}\.)[^\p{L}\p{N}]*")
    pairs = re2.findall(r"(\S+)(\s*)", sentence)
    words = [w for w, _ in pairs]
    seps = [s for _, s in pairs]
    cls, cores, left_clean, right_clean = [], [], [], []
    for w in words:
        m = initial.fullmatch(w)
        if m:
            core = m.group(1)
            cls.append("I")
            right_clean.append(w.endswith(core) or not re2.search(r"\.[^\p{L}\p{N}]+$", w))
        else:
            core = re2.sub(r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "", w)
            if name_word.fullmatch(core):
                cls.append("P" if re2.search(r"(?:вич|вна|чна)$", core) else "C")
            else:
                cls.append("x")
            right_clean.append(not re2.search(r"[^\p{L}\p{N}]$", w))
        left_clean.append(not re2.match(r"[^\p{L}\p{N}]", w))
        cores.append(core)
    n = len(words)
    link = [i + 1 < n and cls[i] != "x" and cls[i + 1] != "x" and seps[i] == " "
            and right_clean[i] and left_clean[i + 1] for i in range(n)]
    out = []
    i = 0
    while i < n:
        if cls[i] == "x":
            i += 1
            continue
        j = i
        while j < n - 1 and link[j]:
            j += 1
        run = list(range(i, j + 1))
        if len(run) >= 2 and cls[j] in ("C", "P"):
            k = 0
            while j - 1 - k >= i and cls[j - 1 - k] == "I":
                k += 1
            if k:
                start, length = j - k, k + 1
            elif len(run) >= 3 and cls[j - 1] == "P":
                start, length = j - 2, 3
            else:
                start, length = j - 1, 2
            name = " ".join(cores[start:start + length])
            tok_start = len(re2.findall(r"[\p{L}\p{N}]+", " ".join(words[:start]))) + 1
            tok_end = tok_start + len(re2.findall(r"[\p{L}\p{N}]+", name)) - 1
            if not any(a <= tok_end and tok_start <= b for a, b in place_spans):
                out.append((start + 1, name))
        i = j + 1
    return out
