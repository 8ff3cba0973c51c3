"""Topics of the stored articles: clusters of their TF-IDF vectors, named by their strongest terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def article_topics(filtered: DataFrame, weights: DataFrame, n_topics: int = 12, n_terms: int = 5, buckets: int = 1 << 12,
                   seeds: tuple[int, ...] = (1, 2, 3, 4, 5)) -> DataFrame:
    """``news_id, topic, name`` for every article with a weighted term; ``name`` lists the topic's terms.

    ``filtered`` has the tokens of each article and ``weights`` its ``news_id, term, tf_idf``. Terms are hashed
    into ``buckets``, so the cluster centres that the driver keeps do not grow with the vocabulary.
    Clustering starts once from each of ``seeds``, and the result with the closest centres counts. A topic's terms are those with the highest summed weight among its articles, '' left out.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import IDF, HashingTF, Normalizer

    steps = Pipeline(stages=[
        HashingTF(inputCol="filtered", outputCol="counts", numFeatures=buckets), IDF(inputCol="counts", outputCol="idf"),
        Normalizer(inputCol="idf", outputCol="features")])
    words = filtered.join(weights.filter("tf_idf > 0").select("news_id").distinct(), "news_id", "left_semi").checkpoint()
    if words.isEmpty():
        return words.select("news_id", F.lit(0).alias("topic"), F.lit("").alias("name"))
    vectors = steps.fit(words).transform(words).select("news_id", "features").checkpoint()
    models = [KMeans(k=n_topics, seed=seed, predictionCol="topic").fit(vectors) for seed in seeds]
    closest = min(models, key=lambda model: model.summary.trainingCost)
    topics = closest.transform(vectors).select("news_id", "topic").checkpoint()
    strength = (weights.filter("term <> ''").join(topics, "news_id").groupBy("topic", "term").agg(F.sum("tf_idf").alias("weight")))
    best = F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("weight"), "term"))
    names = (strength.withColumn("rank", best).filter(F.col("rank") <= n_terms).groupBy("topic")
             .agg(F.array_join(F.sort_array(F.collect_list(F.struct("rank", "term"))).getField("term"), ", ").alias("name")))
    return topics.join(F.broadcast(names), "topic", "left").select("news_id", "topic", F.coalesce("name", F.lit("")).alias("name"))
