"""The article store and mention collection as read-only base tables plus append-only folders.

Parquet has no in-place update, so every write is an append and the current state is a view:

* ``news``      = base news ∪ ``news_added``, with ``news_flags`` (news_id, is_analyzed) applied;
* ``mentions``  = base mention rows ∪ ``mentions_added`` (partitioned by kind), with
  ``tonality_updates`` (mention_id, tonality, is_analyzed) applied and without the repeats
  listed in ``mention_drops``;
* ``rejects``   = ``ingest_rejects`` (url, fetch_id, reason).

Appends are keyed: a row whose key is already present is not written again, so a job that
crashed between two writes, or a replayed stream batch, can simply run again. Only pending rows
ever receive flag or tonality updates, and an update never changes once written, so applying
the update folders is order-independent.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsflow import schemas
from newsflow.operators.store import MENTION_COLUMNS, NEWS_COLUMNS

FLAGS = T.StructType([T.StructField("news_id", T.LongType()),
                      T.StructField("is_analyzed", T.BooleanType())])
TONALITY_UPDATES = T.StructType([T.StructField("mention_id", T.LongType()),
                                 T.StructField("tonality", schemas.TONALITY),
                                 T.StructField("is_analyzed", T.BooleanType())])
DROPS = T.StructType([schemas.MENTION_ROWS[c] for c in ("mention_id", "news_id", "kind", "sentence")])
REJECTS = T.StructType([T.StructField("url", T.StringType()),
                        T.StructField("fetch_id", T.LongType()),
                        T.StructField("reason", T.StringType())])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A folder of Parquet files with ``schema``, or an empty frame if nothing was written yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def keyed_append(df: DataFrame, path: str, key: list[str], existing: DataFrame,
                 partition_by: list[str] | None = None, prepare=None) -> DataFrame:
    """Append the rows of ``df`` whose ``key`` is not in ``existing``; returns what was new.

    ``prepare(batch)`` may change the materialised batch before it reaches the table. The new rows
    are written to a fresh folder of the batch log, then appended to the table, and the returned
    frame reads the batch folder: lineage is cut at the write, so re-evaluating the result (or
    losing an executor) cannot change what was appended.
    """
    fresh = df.join(existing.select(*key), key, "left_anti")
    spark = df.sparkSession

    def logged(rows: DataFrame) -> DataFrame:
        # Each append first lands in its own new folder of the batch log next to the table.
        batch = f"{path}_batches/{uuid.uuid4().hex}"
        rows.write.parquet(batch)
        return spark.read.schema(df.schema).parquet(batch)

    written = logged(fresh)
    if prepare is not None:
        prepared = prepare(written)
        written = written if prepared is written else logged(prepared)
    if partition_by:
        # One file per partition value and batch, instead of one per value and task.
        written.repartition(*partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)
    else:
        written.write.mode("append").parquet(path)
    return written


def free_ids(existing: DataFrame, id_col: str, key: list[str]):
    """For ``keyed_append``: rows whose generated id is taken get another one.

    A stored row keeps its id; among new rows the one with the smallest key does. The others get a
    hash of the old id and their key, until no id is taken. A batch without clashes is returned as is.
    """
    def taken(batch: DataFrame) -> DataFrame:
        row_key = F.struct(*key)
        shared = (batch.groupBy(id_col).agg(F.min(row_key).alias("_owner"), F.max(row_key).alias("_last"))
                  .filter("_owner <> _last").select(id_col, "_owner", F.lit(False).alias("_stored")))
        stored = (batch.select(id_col).join(existing.select(id_col), id_col, "left_semi")
                  .select(id_col, F.lit(None).cast(shared.schema["_owner"].dataType).alias("_owner"),
                          F.lit(True).alias("_stored")))
        return (shared.union(stored).groupBy(id_col)
                .agg(F.max("_owner").alias("_owner"), F.max("_stored").alias("_stored")))

    def run(batch: DataFrame) -> DataFrame:
        columns = batch.columns
        while not (clashes := taken(batch).checkpoint()).isEmpty():
            moves = F.col("_stored") | (F.struct(*key) != F.col("_owner"))
            batch = (batch.join(clashes, id_col, "left")
                     .withColumn(id_col, F.when(moves, F.xxhash64(id_col, *key)).otherwise(F.col(id_col)))
                     .select(*columns))
        return batch
    return run


class ArticleStore:
    """Current news and mentions over base tables (read-only) and this store's own folders."""

    def __init__(self, spark: SparkSession, base_news: DataFrame, base_mentions: DataFrame,
                 root: str):
        self.spark = spark
        self.base_news = base_news
        self.base_mentions = base_mentions
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def news_added(self) -> DataFrame:
        return read_or_empty(self.spark, self.path("news_added"), schemas.NEWS)

    def flags(self) -> DataFrame:
        return read_or_empty(self.spark, self.path("news_flags"), FLAGS)

    def all_news_rows(self) -> DataFrame:
        """Base and appended news rows, without flag updates."""
        return self.base_news.select(*NEWS_COLUMNS).unionByName(self.news_added())

    def news(self) -> DataFrame:
        """Current news: every row, with flags written by analysis jobs applied."""
        f = self.flags().groupBy("news_id").agg(F.max("is_analyzed").alias("_f"))
        flag = F.when((F.col("is_analyzed") == F.lit(False)) & F.col("_f"), F.lit(True)) \
            .otherwise(F.col("is_analyzed"))
        return (self.all_news_rows().join(f, "news_id", "left")
                .withColumn("is_analyzed", flag).select(*NEWS_COLUMNS))

    def mentions_added(self) -> DataFrame:
        return read_or_empty(self.spark, self.path("mentions_added"), schemas.MENTION_ROWS) \
            .select(*MENTION_COLUMNS)

    def written_mention_rows(self) -> DataFrame:
        """Every mention row ever written, dropped ones included."""
        return self.base_mentions.select(*MENTION_COLUMNS).unionByName(self.mentions_added())

    def all_mention_rows(self) -> DataFrame:
        rows = self.written_mention_rows()
        if not path_exists(self.spark, self.path("mention_drops")):
            return rows
        return rows.join(self.mention_drops().select("mention_id"), "mention_id", "left_anti").select(*MENTION_COLUMNS)

    def mention_drops(self) -> DataFrame:
        return read_or_empty(self.spark, self.path("mention_drops"), DROPS)

    def tonality_updates(self) -> DataFrame:
        return read_or_empty(self.spark, self.path("tonality_updates"), TONALITY_UPDATES)

    def mentions(self) -> DataFrame:
        """Current mention collection with tonality updates applied to pending rows."""
        from newsflow.operators.sentiment import upsert_tonality
        u = self.tonality_updates().dropDuplicates(["mention_id"])
        return upsert_tonality(self.all_mention_rows(), u)

    def reject_log(self) -> DataFrame:
        return read_or_empty(self.spark, self.path("ingest_rejects"), REJECTS)

    def rejects(self) -> DataFrame:
        """URLs that could not be stored so far, each with the reason of its latest try."""
        latest = F.max(F.struct("fetch_id", "reason")).alias("r")
        return (self.reject_log().groupBy("url").agg(latest).select("url", "r.fetch_id", "r.reason")
                .join(self.all_news_rows().select("url"), "url", "left_anti"))

    # Writes -------------------------------------------------------------------------------

    def append_news(self, rows: DataFrame) -> DataFrame:
        """Append articles whose URL is not stored yet; returns the rows appended now."""
        existing = self.all_news_rows()
        return keyed_append(rows.select(*NEWS_COLUMNS), self.path("news_added"), ["url"],
                            existing, prepare=free_ids(existing, "news_id", ["url"]))

    def append_rejects(self, rows: DataFrame) -> DataFrame:
        return keyed_append(rows.select("url", "fetch_id", "reason"), self.path("ingest_rejects"),
                            ["url", "reason"], self.reject_log())

    def flag_analyzed(self, news_ids: DataFrame) -> DataFrame:
        rows = news_ids.select("news_id").distinct().withColumn("is_analyzed", F.lit(True))
        return keyed_append(rows, self.path("news_flags"), ["news_id"], self.flags())

    def append_mentions(self, rows: DataFrame) -> DataFrame:
        """Append mention rows unless (news_id, kind, stripped sentence) is already stored."""
        from newsflow.functions.html import ustrip
        key = ["news_id", "kind", "sentence"]
        existing = self.all_mention_rows().select(
            "news_id", "kind", ustrip(F.col("sentence")).alias("sentence"))
        return keyed_append(rows.select(*MENTION_COLUMNS), self.path("mentions_added"), key, existing,
                            partition_by=["kind"], prepare=free_ids(self.written_mention_rows(), "mention_id", key))

    def drop_mentions(self, rows: DataFrame) -> DataFrame:
        """Leave the given mention rows out of the collection from now on."""
        return keyed_append(rows.select(*DROPS.names), self.path("mention_drops"), ["mention_id"], self.mention_drops())

    def write_tonality(self, updates: DataFrame) -> DataFrame:
        return keyed_append(updates.select("mention_id", "tonality", "is_analyzed"),
                            self.path("tonality_updates"), ["mention_id"], self.tonality_updates())
