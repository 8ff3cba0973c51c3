"""Removal of lines that repeat across documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.llm.columns import ASCII_SPACE, id_or_last, lower_ascii, text_or_empty


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per line that can count as repeated: document, position and a 96-bit key hash."""
    lines = docs.select(
        id_or_last().alias("doc"), F.xxhash64(text_or_empty()).alias("body"),
        F.posexplode(F.split(lower_ascii(text_or_empty()), "\n")).alias("pos", "line"))
    key = F.btrim("line", F.lit(ASCII_SPACE))
    return (lines.select("doc", "body", "pos", key.alias("key"))
            .filter(F.char_length("key") >= min_chars)
            .select("doc", "body", "pos", F.xxhash64("key").alias("h1"), F.hash("key").alias("h2")))


def dedupe_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2, carry: list[str] | None = None) -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents, except in the first document.

    Lines are compared without outer ASCII white space and with A-Z lower-cased; keys shorter
    than ``min_chars`` code points always stay. Every line with a repeated key goes, except in
    the document with the smallest ``doc_id`` that holds it. Returns one row per input row:
    ``doc_id, n_lines, n_dropped, text``, the remaining lines joined by line feeds, and the columns
    named in ``carry``.

    A null or empty text is one empty line. Rows without a ``doc_id`` count together as one last
    document. Repeated rows count once, and each is returned. An empty table gives no rows.
    Other columns are ignored.

    Only hashes and positions are shuffled to find the repeats; each text moves once, to meet the
    positions of its dropped lines.
    """
    keys = line_keys(docs, min_chars)
    repeated = (keys.select("h1", "h2", "doc").distinct()
                .groupBy("h1", "h2").agg(F.count("*").alias("docs"), F.min("doc").alias("first"))
                .filter(F.col("docs") >= min_docs))
    # Joined on a key of its own, not on the grouping columns, so that Spark deals both sides out
    # for the join and can split the tasks of very common lines.
    key = F.struct("h1", "h2").alias("key")
    dropped = (keys.select("doc", "body", "pos", key).join(repeated.select("first", key), "key")
               .filter(F.col("doc") != F.col("first"))
               .groupBy("doc", "body").agg(F.sort_array(F.collect_set("pos")).alias("cut")))
    extra = F.struct(*[F.col(f"`{c}`") for c in carry or []] or [F.lit(0).alias("none")])
    texts = docs.select("doc_id", extra.alias("carried"), text_or_empty().alias("whole"), id_or_last().alias("doc"),
                        F.xxhash64(text_or_empty()).alias("body"))
    split = (texts.join(dropped, ["doc", "body"], "left")
             .withColumn("lines", F.split("whole", "\n"))
             .withColumn("n_lines", F.size("lines").cast("long")))
    # What stays are the runs of lines between two dropped positions, so the work is linear.
    runs = F.expr("""filter(transform(sequence(0, size(cut)), i -> struct(
        if(i = 0, 0, cut[i - 1] + 1) AS at,
        if(i = size(cut), int(n_lines), cut[i]) - if(i = 0, 0, cut[i - 1] + 1) AS n)), r -> r.n > 0)""")
    kept = F.expr("array_join(transform(runs, r -> array_join(slice(lines, r.at + 1, r.n), '\\n')), '\\n')")
    return (split.withColumn("runs", F.when(F.col("cut").isNotNull(), runs))
            .select("doc_id", "n_lines",
                    F.coalesce(F.size("cut"), F.lit(0)).cast("long").alias("n_dropped"),
                    F.when(F.col("cut").isNull(), F.col("whole")).otherwise(kept).alias("text"),
                    *[F.col("carried")[c].alias(c) for c in carry or []]))
