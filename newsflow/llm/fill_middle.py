"""Fill-in-the-middle training texts: a middle part moves to the end, behind marks.

Cuts are found on the UTF-8 bytes of a text, while spans are reported in code points. The two are
converted through a sparse index that holds only the multibyte characters: where each one starts and
how many bytes beyond one all of them up to there have. A text without any needs no index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MARKS = {"prefix": "<P>", "suffix": "<S>", "middle": "<M>"}
ANY_MARK = "<[PSM]>"
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


class ByteIndex:
    """Converts between byte and code-point offsets of one UTF-8 text."""

    def __init__(self, raw: np.ndarray):
        self.starts = np.flatnonzero(raw >= 0xC0)  # first bytes of multibyte characters
        first = raw[self.starts]
        more = 1 + (first >= 0xE0).astype(np.int64) + (first >= 0xF0)
        self.excess = np.concatenate([[0], np.cumsum(more)])
        self.chars = self.starts - self.excess[:-1]  # the same characters counted in code points

    def to_chars(self, at: np.ndarray) -> np.ndarray:
        """Code points before each byte offset. Offsets stand between characters."""
        return at - self.excess[np.searchsorted(self.starts, at)]

    def to_bytes(self, at: np.ndarray) -> np.ndarray:
        """Bytes before each code-point offset."""
        return at + self.excess[np.searchsorted(self.chars, at)]


def _unit_ends(raw: np.ndarray) -> np.ndarray:
    """Byte offsets where units end: words with the white space before them, and white space at the end."""
    space = IS_SPACE[raw]
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.append(ends, len(raw)) if len(raw) else ends


def _transform(text: str | None, digest: str, rate: int, suffix_first: int) -> tuple:
    whole = (text or "").encode()
    raw = np.frombuffer(whole, np.uint8)
    ends = np.append(0, _unit_ends(raw))
    n = len(ends) - 1
    one, two, chosen, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not whole or chosen % 100 >= rate or any(mark.encode() in whole for mark in MARKS.values()):
        return n, "plain", None, None, whole
    cuts = ends[sorted((one % (n + 1), two % (n + 1)))]
    prefix_chars, middle_end = ByteIndex(raw).to_chars(cuts).tolist()
    parts = {"prefix": whole[:cuts[0]], "middle": whole[cuts[0]:cuts[1]], "suffix": whole[cuts[1]:]}
    form = "spm" if order % 100 < suffix_first else "psm"
    marked = [MARKS[p].encode() + parts[p] for p in (("suffix", "prefix", "middle") if form == "spm" else ("prefix", "suffix", "middle"))]
    return n, form, prefix_chars, middle_end - prefix_chars, b"".join(marked)


def fill_in_middle(text: Column, doc_id: Column, seed: int = 42, rate: int = 50, suffix_first: int = 80) -> Column:
    """Struct ``n, form, prefix_chars, middle_chars, output`` for a text.

    A text is cut between units into prefix, middle and suffix, at places drawn from a hash of
    ``seed`` and its id; ``n`` counts its units. ``rate`` percent of the texts are transformed, and
    ``suffix_first`` percent of these have their suffix first (form ``spm``), the others their
    prefix (``psm``). Texts that are empty, null or hold one of the marks stay as they are (``plain``),
    with null for the lengths of their parts, which are in code points.

    Rows are transformed one by one: repeated rows give equal results, rows without an id are drawn
    as if theirs were an empty string, and a text of any length is handled whole.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)

    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def transformed(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, digests in batches:
            rows = [_transform(t, d, rate, suffix_first) for t, d in zip(texts, digests, strict=True)]
            found = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
            lengths = {c: found[c].astype("Int64") for c in ("prefix_chars", "middle_chars")}
            yield found.assign(**lengths, output=[r[4].decode() for r in rows])

    return transformed(text, digest)


def restore(output: Column, form: Column) -> Column:
    """The text that an output of ``fill_in_middle`` was made from."""
    parts = F.split(output, ANY_MARK)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def middle_bytes(text: Column, prefix_chars: Column, middle_chars: Column) -> Column:
    """Struct ``start, end`` of the middle in the UTF-8 bytes of the original text, null for plain texts.

    For tools that mask or cut encoded files by the lengths that ``fill_in_middle`` reports.
    """
    @F.pandas_udf("start long, end long")
    def spans(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, before, inside in batches:
            rows = [(None, None) if pd.isna(a) or pd.isna(b) else
                    ByteIndex(np.frombuffer(t.encode(), np.uint8)).to_bytes(np.array([a, a + b], np.int64)).tolist()
                    for t, a, b in zip(texts, before, inside, strict=True)]
            yield pd.DataFrame(rows, columns=["start", "end"]).astype("Int64")

    return spans(text, prefix_chars, middle_chars)
