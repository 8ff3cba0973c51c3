"""newsflow: Spark jobs that turn a news-site crawl into a searchable, scored article store.

The flows are:

* ingest   -- crawl log -> listing links -> unseen article URLs -> article records -> news store
* analyse  -- news -> sentences -> person / place mentions -> facts -> mention collection
* tonality -- mention sentences -> five-label sentiment scores -> top-four labels
* features -- news -> tokens -> stop-word removal -> term counts, TF-IDF, word vectors, synonyms

Every step is a DataFrame -> DataFrame function built from Spark SQL expressions and
``pyspark.ml``; the streaming variants run the same functions inside ``foreachBatch``.
"""

__all__ = ["schemas", "sites"]
