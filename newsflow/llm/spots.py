"""Document fingerprints from short word chains that follow common words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Common words of English, German, French and Spanish that texts of any topic have.
ANCHORS = (
    "a an and are as at be by for from has have in is it not of on or that the this to was were which with "
    "am auf aus bei das dem den der des die ein eine einen im ist mit nicht sich sie und von war wie zu zum zur "
    "au aux avec ce dans de du elle en est et il la le les ne ou par pas pour que qui sur un une "
    "al como con del el ella lo los las más no para pero por se su sus una y"
).split()
MARK = "\x01"


def signatures(text: Column, anchors: list[str] | None = None, chain: int = 2) -> Column:
    """Sorted set of hashed signatures of a text.

    A signature is a common word and the next ``chain`` content words after it, skipping common
    words between them; only common words right before a content word start one. Case and
    punctuation don't count. Main text is full of such chains while menus, captions and lists have
    few, so the set says little about the frame around a text. A text without any chain has one
    signature, of all its words; a null text is an empty one.
    """
    words = F.regexp_replace(F.concat(F.lit(" "), F.lower(F.coalesce(text, F.lit(""))), F.lit(" ")),
                             r"[^\p{L}\p{N}]+", " ")
    marked = F.regexp_replace(words, f"(?<= )(?={'|'.join(f'{a} ' for a in anchors or ANCHORS)})", MARK)
    content, skipped = rf" [^{MARK} ][^ ]*", rf"(?: {MARK}[^ ]*)*+"
    spots = F.regexp_extract_all(
        marked, F.lit(f"(?={MARK}([^ ]+{content}{f'{skipped}{content}' * (chain - 1)}))"), 1)
    hashes = F.transform(spots, lambda s: F.xxhash64(F.regexp_replace(s, f" {MARK}[^ ]*", "")))
    return F.sort_array(F.array_distinct(F.when(F.size(hashes) > 0, hashes).otherwise(F.array(F.xxhash64(words)))))


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets, or 0 where it cannot reach ``at_least``.

    The smaller size over the larger bounds the similarity, so sets of very different sizes are
    told apart without looking inside.
    """
    smaller, larger = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return F.when(smaller < F.lit(at_least) * larger, 0.0).otherwise(
        shared / (F.size(a) + F.size(b) - shared)).cast("double")


def fingerprint(spots: Column) -> Column:
    """A digest that is equal for equal signature sets."""
    return F.md5(F.array_join(spots.cast("array<string>"), ","))


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprints of each text and its edited text, and how alike they are.

    ``versions`` has ``doc_id, text, edited, next_text``. Returns one row per input row: ``doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``, and
    ``n_signatures``. Null texts are empty ones; other columns are ignored.
    """
    sets = versions.select(
        "doc_id", F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"),
        signatures(F.col("text")).alias("own"), signatures(F.col("edited")).alias("changed"),
        signatures(F.col("next_text")).alias("next"))
    return sets.select(
        "doc_id", "n_chars", "edited_sha256", fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"),
        F.size("own").cast("long").alias("n_signatures"))
