"""Training-text jobs: functions of a session and a folder of Parquet tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm import (bpe, byte_merge, codebooks, fill_middle, lines, main_text, mixing, quality, secret_scan, simhash,
                          toxicity)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that earlier documents have: counts and a digest of what stays."""
    found = lines.dedupe_lines(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a mix with evened-out sources, languages and topics keeps."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "source", "lang", "mix.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    judged = quality.quality_rules(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return judged.select("doc_id", "quality_rules.*")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    both = bpe.Tokenizer(spark).round_trip(F.col("text"))
    return (_table(spark, folder, "documents").select("doc_id", both.alias("both")).select(
        "doc_id", (F.octet_length("both.tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("both.tokens", 256).alias("ids_sha256"), F.sha2("both.decoded", 256).alias("decoded_sha256")))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of each toxicity category for every document, and the verdict."""
    judged = toxicity.toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return judged.select("doc_id", "toxicity.*")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_pages(_table(spark, folder, "pages"))


def _spans(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of those in plain sight, and the spans of all."""
    found = _table(spark, folder, "documents").select("doc_id", secret_scan.secrets(F.col("text")).alias("found"))
    plain = found.withColumn("plain", F.filter("found", lambda s: s.depth == 0))
    kinds = F.transform("plain", lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in secret_scan.KINDS]
    return plain.select("doc_id", *counts, F.sha2(_spans(F.col("plain")), 256).alias("base_sha256"),
                        _spans(F.col("found")).alias("spans"))


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle training text, and the text read back from it: digests."""
    made = _table(spark, folder, "documents").select(
        "doc_id", fill_middle.fill_in_middle(F.col("text"), F.col("doc_id")).alias("made")).select("doc_id", "made.*")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_middle.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Short codes of all embeddings, their errors by row and label, and a digest of the codebooks."""
    coded, books = codebooks.compress_vectors(_table(spark, folder, "embeddings"))
    entries = ",".join(str(x) for book in books for x in book.ravel().tolist())
    return codebooks.with_label_errors(coded).select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(entries.encode()).hexdigest()).alias("codebooks_sha256"))


def rank_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids in a rank file's vocabulary, and of the bytes they decode to."""
    both = byte_merge.RankTokenizer(spark).round_trip(F.col("text"))
    return (_table(spark, folder, "documents").select("doc_id", both.alias("both")).select(
        "doc_id", (F.octet_length("both.tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("both.tokens", 256).alias("ids_sha256"), F.sha2("both.decoded", 256).alias("decoded_sha256")))
