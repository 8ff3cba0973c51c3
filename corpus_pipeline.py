"""From raw documents to token ids: rules, line and document de-duplication, mixing, encoding.

Each stage takes a session, the documents that the stage before kept, and the folder with the other
tables. All but the last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm import bpe, lines, mixing, quality, simhash


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    judged = quality.quality_rules(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return judged.filter("quality_rules.kept").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that an earlier document has; ``n_chars`` follows the new text."""
    found = lines.dedupe_lines(docs, carry=[c for c in docs.columns if c not in ("doc_id", "text", "n_chars")])
    return found.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id."""
    groups = simhash.near_duplicates(docs)
    surplus = groups.filter("doc_id <> component_id").select("doc_id")
    return docs.join(surplus, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample the documents so that sources, languages and topics get their target shares.

    Small groups reach theirs by repeats: a document stands in the result as many times as in the mix.
    """
    mixed = mixing.mix_sources(docs).filter("mix.kept")
    times = F.sequence(F.lit(1).cast("long"), F.col("mix.copies").cast("long"))
    return mixed.withColumn("mix", F.explode(times)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, four little-endian bytes each. Null and empty texts have none."""
    tokens = bpe.Tokenizer(spark).encode(F.col("text"))
    return (docs.select("doc_id", "source", "lang", tokens.alias("tokens"))
            .withColumn("n_tokens", (F.octet_length("tokens") / 4).cast("long")))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of a folder.

    Results between stages are written to the session's checkpoint folder, so a lost executor never
    costs more than the stage it was working on.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stage(spark, docs, folder)
        if name != STAGES[-1][0]:
            docs = docs.checkpoint()
    return docs
