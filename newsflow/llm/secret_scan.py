"""Secrets in texts, also where they hide under URL, Unicode, base64 or compressed layers."""

from __future__ import annotations

import base64
import binascii
import bz2
import hashlib
import lzma
import re
import zlib
from array import array
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ["assign", "access", "hex"]
RULES = [  # kind, pattern, group that must have the least length, least length
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
]
RUN = re.compile(r"[!-~]+")
# An escape whose own first character was escaped, however often, is undone in one step.
ESCAPES = [re.compile(r"%(?:25)*([0-9A-Fa-f]{2})"),
           re.compile(r"\\(?:u005[Cc]|x5[Cc])*(?:u([0-9A-Fa-f]{4})|x([0-9A-Fa-f]{2}))")]
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
NEXT_LINE = re.compile(r"\r?\n[\x20\t]*([A-Za-z0-9+/_-]+={0,2})(?=\r?\n|\Z)")
WRAP = 40  # least width of base64 that goes on in the next line
OPENERS = {b"\x1f\x8b": lambda: zlib.decompressobj(31), b"x": zlib.decompressobj,
           b"BZh": bz2.BZ2Decompressor, b"\xfd7zXZ": lzma.LZMADecompressor}
PIECE = 4 << 20
# Up to the last place that no secret or encoded passage reaches across.
WHOLE = re.compile(rb".*(?:[\x00-\x1f]|(?<=[0-9A-Za-z])\x20(?=[0-9A-Za-z]))", re.DOTALL)


def _find(text: str) -> list[tuple[str, int, int]]:
    """Spans of every rule in one layer, leftmost and non-overlapping per kind."""
    return [(kind, *m.span()) for kind, pattern, group, least in RULES
            for m in pattern.finditer(text) if len(m[group]) >= least]


def _inflate(data: bytes) -> Iterator[bytes]:
    """Content of all members of gzip, zlib, bz2 or xz data in pieces; up to the damage if it is damaged."""
    while opener := next((o for magic, o in OPENERS.items() if data.startswith(magic)), None):
        member = opener()
        try:
            while not member.eof:
                piece = member.decompress(data, PIECE)
                data = getattr(member, "unconsumed_tail", b"")
                if piece:
                    yield piece
                elif not data:
                    break
        except (OSError, EOFError, ValueError, zlib.error, lzma.LZMAError):
            return
        data = member.unused_data.lstrip(b"\0")


def _contents(data: bytes) -> Iterator[tuple[bytes, int]]:
    """The data and all that is compressed in it, in pieces that cut no secret, each with its depth."""
    waiting, seen = [(data, 0)], {data}
    while waiting:
        data, depth = waiting.pop()
        yield data, depth
        rest, packed = b"", None
        for piece in _inflate(data):
            if packed is None:
                packed = [] if piece.startswith(tuple(OPENERS)) else False
            if packed is not False:
                packed.append(piece)
            end = m.end() if (m := WHOLE.match(piece)) else 0
            if end:
                yield rest + piece[:end], depth + 1
                rest = b""
            rest += piece[end:]
        if rest:
            yield rest, depth + 1
        if packed and (inner := b"".join(packed)) not in seen:
            seen.add(inner)
            waiting.append((inner, depth + 1))


def _unescape(run: str, escape: re.Pattern, places: Sequence[int]) -> tuple[str, array]:
    """A run without its escapes, and the place of each of its characters and of its end."""
    parts, kept, at = [], array("q"), 0
    for m in escape.finditer(run):
        parts += run[at:m.start()], chr(int(m[m.lastindex], 16))
        kept.extend(places[at:m.start() + 1])
        at = m.end()
    kept.extend(places[at:])
    return "".join([*parts, run[at:]]), kept


def _base64_passages(text: str) -> Iterator[tuple[str, int, int]]:
    """Passages of base64 with start and end; lines of equal width and a shorter last one are one passage."""
    at = 0
    while m := BASE64.search(text, at):
        lines, at, width = [m[0]], m.end(), len(m[0])
        if width >= WRAP and width % 4 == 0:
            while len(lines[-1]) == width and lines[-1][-1] != "=" and (more := NEXT_LINE.match(text, at)) and len(more[1]) <= width:
                lines.append(more[1])
                at = more.end()
        yield "".join(lines), m.start(), at


def _unwrap(text: str, places: Sequence[int] | None, outer: tuple[int, int] | None) -> Iterator[tuple]:
    """Encoded passages of a layer: content, places of its characters or None, span, and layers opened.

    Bytes become one character each: all that is looked for is ASCII, whatever stands beside it.
    """
    for escape, mark in zip(ESCAPES, ("%", "\\"), strict=True):
        for m in RUN.finditer(text) if mark in text else ():
            if mark in m[0] and escape.search(m[0]):
                own = None if outer else places[m.start():m.end() + 1]
                inner, kept = _unescape(m[0], escape, own or range(len(m[0]) + 1))
                yield inner, None if outer else kept, outer, 1
    for passage, start, end in _base64_passages(text):
        body = passage.rstrip("=").replace("-", "+").replace("_", "/")
        if len(body) % 4 == 1:  # a character too many, from a line that only looks like base64
            body = body[:-1]
        try:
            data = base64.b64decode(body + "=" * (-len(body) % 4))
        except (binascii.Error, ValueError):
            continue
        for content, depth in _contents(data):
            yield content.decode("latin-1"), None, outer or (places[start], places[end]), depth + 1


def find_secrets(text: str | None) -> list[tuple[str, int, int, int]]:
    """Kind, start, end and depth of each secret; positions are code points of the whole text.

    Works off a list of layers: each layer is scanned, and its encoded passages become new
    layers. Under URL and Unicode escapes each secret has its own span, with an escaped closing quote;
    in base64 it gets the span of the outermost base64 passage, all its lines included. A passage whose content was seen
    before is skipped, so the work ends where nothing new decodes.
    """
    text = text or ""
    found: dict[tuple[str, int, int], int] = {}
    layers = [iter([(text, range(len(text) + 1), None, 0)])]
    depths, seen = [0], set()
    while layers:
        layer = next(layers[-1], None)
        if layer is None:
            layers.pop()
            depths.pop()
            continue
        inner, places, outer, opened = layer
        key = (hashlib.blake2b(inner.encode("utf-8", "surrogatepass"), digest_size=16).digest(), outer or (places[0], places[-1]))
        if key in seen:
            continue
        seen.add(key)
        depth = depths[-1] + opened
        for kind, start, end in _find(inner):
            if not outer:
                quoted = inner[end:end + 1] in ("'", '"') and places[end + 1] - places[end] > 1
                start, end = places[start], places[end + quoted]
            span = (kind, *(outer or (start, end)))
            found[span] = min(depth, found.get(span, depth))
        layers.append(_unwrap(inner, places, outer))
        depths.append(depth)
    return sorted(((*span, depth) for span, depth in found.items()), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secrets(text: Column) -> Column:
    """Secrets of each text: array of ``kind, start, end, depth``, ordered by start and kind.

    ``assign`` is a value given to a password, token or key name, ``access`` an access key id and
    ``hex`` a long hexadecimal string. Positions count code points, the end is exclusive.
    ``depth`` is 0 for a secret in plain sight and else the number of layers around it, where repeated
    escaping of one kind counts once; see ``find_secrets`` for its span. Compressed data is read to its end, whatever its size.
    Null and empty texts have none.
    """
    @F.pandas_udf("array<struct<kind string, start long, end long, depth int>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[dict(zip(("kind", "start", "end", "depth"), s, strict=True)) for s in find_secrets(t)]
                             for t in texts], dtype=object)

    return scan(text)
