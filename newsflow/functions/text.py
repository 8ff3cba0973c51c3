"""Token, stem and sentence expressions shared by the analysis and feature jobs.

Three tokenisations are used on purpose, each matching the consumer it feeds:

* ``ml_tokens``: Spark ML ``Tokenizer`` semantics (lower-case, split on each single white-space
  character, punctuation kept) for TF-IDF and word vectors.
* ``word_tokens``: maximal runs of letters or digits, lower-cased, for sentiment scoring.
* ``stem_tokens``: the same runs with ``ё`` folded and one Russian ending stripped, for
  gazetteer matching in any common inflection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsflow.functions.html import ustrip

# Separators of Spark ML's Tokenizer (Java's \s): space, tab, newline, CR, form feed, VT.
ML_SPACE = r"[ \t\n\r\f\u000B]"

# Russian noun and adjective endings removed by the stemmer, longest first wins.
STEM_ENDINGS = ("ами ями ого его ому ему ыми ими ой ей ом ем ах ях ам ям ую юю ая яя ея ое ее "
                "ые ие ии ый ий ых их ов ев а я о е у ю ы и ь й").split()

LETTER_RUN = r"[\p{L}\p{N}]+"


def ml_tokens(text: Column) -> Column:
    """Tokens as Spark ML's Tokenizer makes them, but NULL-safe ('' for NULL text).

    Lower-case, split at every single separator; empty tokens between separators are kept,
    trailing empty tokens are dropped, '' gives [''] and an all-separator text gives [].
    """
    low = F.lower(F.coalesce(text, F.lit("")))
    trimmed = F.regexp_replace(low, ML_SPACE + r"+\z", "")
    return F.when((trimmed == "") & (low != ""), F.array().cast("array<string>")) \
        .otherwise(F.split(trimmed, ML_SPACE))


def word_tokens(text: Column) -> Column:
    """Maximal runs of letters or digits, lower-cased."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(LETTER_RUN), 0)


def fold(text: Column) -> Column:
    """Lower-case and read ё as е."""
    return F.replace(F.lower(text), F.lit("ё"), F.lit("е"))


def stem(token: Column) -> Column:
    """Drop the longest listed ending that leaves at least two letters or digits of a word."""
    size = F.char_length(token)
    found = F
    for n in sorted({len(e) for e in STEM_ENDINGS}, reverse=True):
        endings = [e for e in STEM_ENDINGS if len(e) == n]
        found = found.when((size >= n + 2) & F.substring(token, -n, n).isin(endings), F.left(token, size - n))
    return found.otherwise(token)


def stem_tokens(text: Column) -> Column:
    """Stems of the letter/digit runs of ``text`` (folded)."""
    return F.transform(F.regexp_extract_all(fold(text), F.lit(LETTER_RUN), 0), stem)


# Private-use character that stands in for a dot that must not end a sentence.
_KEEP_DOT = "\ue000"


def sentences(text: Column) -> Column:
    """Sentences of a text, in order.

    A text is cut after each run of '.', '!' or '?' and at its end. A dot right after the word
    'им' (any case) or after a lone capital letter (an initial) does not cut. The cut run stays
    with its sentence; pieces are stripped and empty ones dropped.
    """
    masked = F.regexp_replace(
        F.coalesce(text, F.lit("")),
        r"(?<![\p{L}\p{N}])((?iu:им)|\p{Lu})\.", "$1" + _KEEP_DOT)
    pieces = F.regexp_extract_all(masked, F.lit(r"[^.!?]*[.!?]+|[^.!?]+"), 0)
    cleaned = F.transform(pieces, lambda p: ustrip(F.replace(p, F.lit(_KEEP_DOT), F.lit("."))))
    return F.filter(cleaned, lambda p: p != "")
