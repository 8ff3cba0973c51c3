"""Runnable jobs: each takes a SparkSession and the folder of stored tables and returns the
result as a DataFrame.

Jobs that write (ingest, analysis, scoring, streaming, corpus tables) keep their output in a
new folder under the session's ``spark.checkpoint.dir`` (a shared folder on a cluster), so a
job never writes next to its input and concurrent runs never share state. The result they
return reads what was written.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.operators import topics
from newsflow.operators.similar import similar_articles
from newsflow.operators import crawl as C
from newsflow.operators import embeddings as E
from newsflow.operators import extract as X
from newsflow.operators import features as T
from newsflow.operators import mentions as M
from newsflow.operators import network as N
from newsflow.operators import reports as R
from newsflow.operators import sentiment as S
from newsflow.operators import store as ST
from newsflow.plans.analyze import analyze_news as run_analysis
from newsflow.plans.corpus import corpus_features as run_corpus
from newsflow.plans.ingest import ingest_news as run_ingest
from newsflow.plans.tonality import score_tonality as run_scoring
from newsflow.sources import tables as SRC
from newsflow.sources.store import ArticleStore

DEFAULT_PROBES = ("погибла",)
W2V_SEED = 42


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one job run under the session's checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job output")
    return os.path.join(root, "newsflow", f"{name}-{uuid.uuid4().hex}")


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return SRC.read_table(spark, root, name)


def _store(spark: SparkSession, root: str, name: str) -> ArticleStore:
    return ArticleStore(spark, _t(spark, root, "news"), _t(spark, root, "mention_rows"),
                        work_dir(spark, name))


# Crawl log and extraction -------------------------------------------------------------------

def scan_pages(spark, root):
    return SRC.scan_pages(_t(spark, root, "crawl_pages"))


def listing_links(spark, root):
    return X.listing_links(_t(spark, root, "crawl_pages"))


def article_titles(spark, root):
    return X.article_titles(_t(spark, root, "crawl_pages"))


def article_bodies(spark, root):
    return X.article_bodies(_t(spark, root, "crawl_pages"))


def article_dates(spark, root):
    return X.article_dates(_t(spark, root, "crawl_pages"))


def article_comment_counts(spark, root):
    return X.article_comment_counts(_t(spark, root, "crawl_pages"))


def extract_articles(spark, root):
    return X.extract_articles(_t(spark, root, "crawl_pages"))


def known_urls(spark, root):
    return C.known_urls(X.listing_links(_t(spark, root, "crawl_pages")), _t(spark, root, "news"))


def new_urls(spark, root):
    return C.new_urls(X.listing_links(_t(spark, root, "crawl_pages")), _t(spark, root, "news"))


def crawl_fetch_status(spark, root):
    return C.crawl_fetch_status(_t(spark, root, "crawl_pages"))


def crawl_latency(spark, root):
    return C.crawl_latency(_t(spark, root, "crawl_pages"))


def poll_new_link_counts(spark, root):
    return C.poll_new_link_counts(_t(spark, root, "crawl_pages"), _t(spark, root, "news"))


def article_refetch_changes(spark, root):
    return C.article_refetch_changes(_t(spark, root, "crawl_pages"))


# Ingest --------------------------------------------------------------------------------------

def ingest_news(spark, root):
    """Rows stored by one ingest run over the whole crawl log."""
    return run_ingest(_t(spark, root, "crawl_pages"), _store(spark, root, "ingest"))


def extraction_rejects(spark, root):
    """Unseen URLs that the ingest run could not store, with the reason."""
    store = _store(spark, root, "ingest")
    run_ingest(_t(spark, root, "crawl_pages"), store)
    return store.rejects()


def rejects_by_reason(spark, root):
    """Ingest rejects of one run counted per reason, with their share of all candidates."""
    from newsflow.plans.ingest import rejects_by_reason as summarise
    crawl = _t(spark, root, "crawl_pages")
    store = _store(spark, root, "ingest")
    run_ingest(crawl, store)
    candidates = C.new_urls(X.listing_links(crawl), _t(spark, root, "news"))
    return summarise(store.rejects(), candidates)


def append_news(spark, root):
    """The whole news store after one ingest run."""
    store = _store(spark, root, "ingest")
    run_ingest(_t(spark, root, "crawl_pages"), store)
    return store.all_news_rows()


def refresh_news_store(spark, root):
    """The store with the values of each article's latest valid fetch, written and read back."""
    from newsflow.plans.ingest import refresh_news
    out = work_dir(spark, "refreshed-news")
    refresh_news(_t(spark, root, "crawl_pages"), _t(spark, root, "news")).write.parquet(out)
    return spark.read.parquet(out)


def crawl_to_sentiment(spark, root):
    """Sentences added by one run of ingest, analysis and scoring, with their sentiment."""
    from newsflow.plans.whole_run import crawl_to_sentiment as run
    return run(_t(spark, root, "crawl_pages"), _store(spark, root, "whole-run"),
               _t(spark, root, "place_phrases"), _t(spark, root, "tone_weights"))


# Store -----------------------------------------------------------------------------------------

def scan_corpus(spark, root):
    return SRC.scan_corpus(_t(spark, root, "news"))


def scan_persons(spark, root):
    return SRC.scan_persons(_t(spark, root, "persons"))


def scan_text_lines(spark, root):
    return SRC.scan_text_lines(_t(spark, root, "news"))


def dedupe_news_store(spark, root):
    return ST.dedupe_news_store(_t(spark, root, "news"))


def pending_rows(spark, root):
    return ST.pending_rows(_t(spark, root, "news"), _t(spark, root, "mention_rows"))


def mark_analyzed(spark, root):
    """The news store with every pending article flagged (flags written, then read back)."""
    store = _store(spark, root, "flags")
    store.flag_analyzed(ST.pending_news(store.news()))
    return store.news()


def mention_backlog(spark, root):
    return ST.mention_backlog(_t(spark, root, "mention_rows"))


def analysis_backlog_age(spark, root):
    return ST.analysis_backlog_age(_t(spark, root, "news"))


def comment_count_monthly(spark, root):
    return ST.comment_count_monthly(_t(spark, root, "news"))


# Mentions --------------------------------------------------------------------------------------

def _mentions(spark, root, dedupe: bool = False):
    news = _t(spark, root, "news")
    if dedupe:
        news = ST.dedupe_news_store(news)
    return M.mentions_of(news, _t(spark, root, "place_phrases"))


def split_sentences(spark, root):
    return M.split_sentences(_t(spark, root, "news"))


def place_mentions(spark, root):
    _, places, _ = _mentions(spark, root)
    return places.select(*M.SENTENCE_KEY, "token_no", "phrase_id", "place")


def place_mentions_full_morphology(spark, root):
    """Place matches in every form the stemmer or a fleeting vowel explains."""
    sents = M.split_sentences(_t(spark, root, "news"))
    return (M.place_mentions_any_form(sents, _t(spark, root, "place_phrases"))
            .select(*M.SENTENCE_KEY, "token_no", "phrase_id", "place"))


def person_mentions(spark, root):
    _, _, names = _mentions(spark, root)
    return names.select(*M.SENTENCE_KEY, "word_no", "person")


def person_names_full_morphology(spark, root):
    """Person names in any case form with their dictionary form (dictionary learnt from news)."""
    sents, places, _ = _mentions(spark, root)
    return M.person_names_any_form(sents, places, _t(spark, root, "persons"))


def person_place_facts(spark, root):
    _, places, names = _mentions(spark, root)
    return M.person_place_facts(names, places)


def single_entity_facts(spark, root):
    _, places, names = _mentions(spark, root)
    return M.single_entity_facts(names, places)


def extract_facts(spark, root):
    _, places, names = _mentions(spark, root)
    return M.extract_facts(names, places)


def route_mentions(spark, root):
    _, places, names = _mentions(spark, root)
    return M.route_mentions(M.extract_facts(names, places))


def analyze_news(spark, root):
    """Mention rows appended by one analysis run over all pending articles."""
    return run_analysis(_store(spark, root, "analysis"), _t(spark, root, "place_phrases"))


def append_mentions(spark, root):
    """The whole mention collection after one analysis run."""
    store = _store(spark, root, "analysis")
    run_analysis(store, _t(spark, root, "place_phrases"))
    return store.all_mention_rows()


def repair_mentions(spark, root):
    """Changes that one repair makes to the mention rows of analysed articles."""
    from newsflow.plans.repair import repair_mentions as run
    return run(_store(spark, root, "repair"), _t(spark, root, "place_phrases"))


# Reports ---------------------------------------------------------------------------------------

def place_mention_trend(spark, root):
    news = ST.dedupe_news_store(_t(spark, root, "news"))
    _, places, _ = M.mentions_of(news, _t(spark, root, "place_phrases"))
    return R.place_mention_trend(places, news)


def person_mention_counts(spark, root):
    news = ST.dedupe_news_store(_t(spark, root, "news"))
    _, _, names = M.mentions_of(news, _t(spark, root, "place_phrases"))
    return R.person_mention_counts(names, news)


def person_place_pairs(spark, root):
    _, places, names = _mentions(spark, root, dedupe=True)
    return R.person_place_pairs(names, places)


def person_profiles(spark, root):
    _, places, names = _mentions(spark, root, dedupe=True)
    return R.person_profiles(names, places)


def key_people(spark, root):
    """How central each person is among the people named in the same articles."""
    _, _, names = _mentions(spark, root, dedupe=True)
    return N.key_people(names)


def person_sentiment(spark, root):
    _, _, names = _mentions(spark, root, dedupe=True)
    return R.person_sentiment(names, _t(spark, root, "tone_weights"))


def place_sentiment(spark, root):
    _, places, _ = _mentions(spark, root, dedupe=True)
    return R.place_sentiment(places, _t(spark, root, "tone_weights"))


def daily_sentiment(spark, root):
    return R.daily_sentiment(_t(spark, root, "mention_rows"), _t(spark, root, "news"))


def surname_mentions(spark, root):
    return T.surname_mentions(ST.dedupe_news_store(_t(spark, root, "news")),
                              _t(spark, root, "persons"))


# Sentiment -------------------------------------------------------------------------------------

def sentiment_scores(spark, root):
    return S.sentiment_scores(_t(spark, root, "mention_rows"), _t(spark, root, "tone_weights"))


def sentiment_top_k(spark, root):
    return S.sentiment_top_k(_t(spark, root, "mention_rows"), _t(spark, root, "tone_weights"))


def score_tonality(spark, root):
    """Tonality updates written by one scoring run over all pending mention rows."""
    return run_scoring(_store(spark, root, "tonality"), _t(spark, root, "tone_weights"))


def tonality_drift(spark, root):
    return S.tonality_drift(_t(spark, root, "mention_rows"), _t(spark, root, "news"), _t(spark, root, "tone_weights"))


def upsert_tonality(spark, root):
    """The whole mention collection after one scoring run."""
    store = _store(spark, root, "tonality")
    run_scoring(store, _t(spark, root, "tone_weights"))
    return store.mentions()


def rescore_mentions(spark, root):
    """How many analysed mentions get another first label when all are scored anew."""
    from newsflow.plans.tonality import rescore_mentions as run
    return run(_t(spark, root, "mention_rows"), _t(spark, root, "tone_weights"), work_dir(spark, "rescored-mentions"))


def learned_tonality(spark, root):
    """Pending mentions scored by a model learnt from labelled sentences, and its scores on unseen ones."""
    from newsflow.plans.tonality import learned_tonality as run
    return run(_store(spark, root, "learned-tonality"), _t(spark, root, "tone_labels"), work_dir(spark, "tone-model"))


def evaluate_tone_model(spark, root):
    return S.evaluate_tone_model(_t(spark, root, "tone_labels"), _t(spark, root, "tone_weights"))


def fit_tone_weights(spark, root):
    """Weights learnt from the labelled sentences, written as a table and read back."""
    out = work_dir(spark, "tone_weights")
    S.fit_tone_weights(_t(spark, root, "tone_labels")).write.parquet(out)
    return spark.read.parquet(out)


# Features --------------------------------------------------------------------------------------

def _filtered(spark, root):
    return T.filtered_tokens(_t(spark, root, "news"), _t(spark, root, "stop_words"))


def tokenize(spark, root):
    return T.tokenize(_t(spark, root, "news"))


def remove_stop_words(spark, root):
    return _filtered(spark, root)


def term_frequencies(spark, root):
    return T.term_frequencies(_filtered(spark, root))


def vocabulary(spark, root):
    return T.vocabulary(T.term_frequencies(_filtered(spark, root)))


def document_frequencies(spark, root):
    news = _t(spark, root, "news")
    tf = T.term_frequencies(T.filtered_tokens(news, _t(spark, root, "stop_words")))
    return T.document_frequencies(tf, T.corpus_size(news), T.vocabulary(tf))


def tf_idf(spark, root):
    return T.tf_idf_of(_t(spark, root, "news"), _t(spark, root, "stop_words"))[3]


def top_terms_per_article(spark, root):
    return T.top_terms_per_article(tf_idf(spark, root))


def _stored_weights(spark, root):
    """TF-IDF over term counts that are written and read back, for jobs that read the weights several times."""
    path = work_dir(spark, "term_frequencies")
    term_frequencies(spark, root).write.parquet(path)
    tf = spark.read.parquet(path)
    return T.tf_idf(tf, T.document_frequencies(tf, T.corpus_size(_t(spark, root, "news")), T.vocabulary(tf)))


def article_topics(spark, root):
    """Every article's topic, named by the topic's strongest terms."""
    return topics.article_topics(_filtered(spark, root), _stored_weights(spark, root))


def similar_articles_tfidf(spark, root):
    """The three most similar other articles of each article."""
    return similar_articles(_stored_weights(spark, root))


def corpus_line_tfidf(spark, root):
    return T.corpus_line_tfidf(SRC.line_pieces(_t(spark, root, "news")),
                               _t(spark, root, "stop_words"))


def corpus_features(spark, root):
    """TF-IDF rows of the whole corpus job (which also writes vocabulary, vectors, synonyms)."""
    out = run_corpus(_t(spark, root, "news"), _t(spark, root, "stop_words"),
                     work_dir(spark, "corpus"), probes=DEFAULT_PROBES, seed=W2V_SEED)
    return out["tf_idf"]


def trending_terms(spark, root):
    return T.trending_terms(ST.dedupe_news_store(_t(spark, root, "news")), _t(spark, root, "stop_words"))


def approx_distinct_terms(spark, root):
    return T.approx_distinct_terms(_t(spark, root, "news"), _t(spark, root, "stop_words"))


def approx_top_terms(spark, root):
    return T.approx_top_terms(_filtered(spark, root))


# Embeddings ------------------------------------------------------------------------------------

def _vectors(spark, root):
    """Tokens and fitted word vectors of one run, both written and read back."""
    out = work_dir(spark, "word_vectors")
    tokens_path, vectors_path = os.path.join(out, "tokens"), os.path.join(out, "vectors")
    T.tokenize(_t(spark, root, "news")).write.parquet(tokens_path)
    tokens = spark.read.parquet(tokens_path)
    E.fit_word_vectors(tokens, seed=W2V_SEED).write.parquet(vectors_path)
    return tokens, spark.read.parquet(vectors_path)


def word_vectors(spark, root):
    return _vectors(spark, root)[1]


def document_vectors(spark, root):
    tokens, vectors = _vectors(spark, root)
    return E.document_vectors(tokens, vectors)


def find_synonyms(spark, root):
    _, vectors = _vectors(spark, root)
    probes = spark.createDataFrame([(p,) for p in DEFAULT_PROBES], "probe string")
    return E.find_synonyms(vectors, probes)


def synonyms_for_persons(spark, root):
    _, vectors = _vectors(spark, root)
    probes = (_t(spark, root, "persons").filter(F.col("surname").isNotNull())
              .select(F.lower(F.regexp_replace("surname", r"^\s+|\s+$", "")).alias("probe")))
    return E.find_synonyms(vectors, probes)


# Streams (run here until caught up; pass trigger_seconds to the streaming functions to keep
# them running) ------------------------------------------------------------------------------

def _stream_dirs(spark, name):
    base = work_dir(spark, name)
    return base, os.path.join(base, "checkpoint")


def stream_ingest(spark, root):
    """Rows added to news by the continuous ingest after consuming the whole crawl log."""
    from newsflow.streaming import jobs as SJ
    base, ckpt = _stream_dirs(spark, "stream-ingest")
    store = ArticleStore(spark, _t(spark, root, "news"), _t(spark, root, "mention_rows"), base)
    return SJ.stream_ingest(spark, root, "crawl_pages.parquet", store, ckpt)


def stream_watchlist_alerts(spark, root):
    """Sentences of newly stored articles that name a tracked surname, and how negative they are."""
    from newsflow.streaming import watch
    base, ckpt = _stream_dirs(spark, "stream-watchlist")
    return watch.stream_watchlist_alerts(spark, root, "crawl_pages.parquet", _t(spark, root, "news"), _t(spark, root, "persons"),
                                         _t(spark, root, "tone_weights"), os.path.join(base, "alerts"), ckpt)


def stream_crawl_status(spark, root):
    from newsflow.streaming import jobs as SJ
    base, ckpt = _stream_dirs(spark, "stream-crawl-status")
    return SJ.stream_crawl_status(spark, root, "crawl_pages.parquet", base, ckpt)


def stream_place_counts(spark, root):
    from newsflow.streaming import jobs as SJ
    base, ckpt = _stream_dirs(spark, "stream-place-counts")
    return SJ.stream_place_counts(spark, root, "news.parquet", _t(spark, root, "place_phrases"),
                                  base, ckpt)


def stream_score_tonality(spark, root):
    from newsflow.streaming import jobs as SJ
    base, ckpt = _stream_dirs(spark, "stream-tonality")
    store = ArticleStore(spark, _t(spark, root, "news"), _t(spark, root, "mention_rows"), base)
    return SJ.stream_score_tonality(spark, root, "mention_rows.parquet", store,
                                    _t(spark, root, "tone_weights"), ckpt)


def stream_analyze(spark, root):
    from newsflow.streaming import jobs as SJ
    base, ckpt = _stream_dirs(spark, "stream-analyze")
    store = ArticleStore(spark, _t(spark, root, "news"), _t(spark, root, "mention_rows"), base)
    return SJ.stream_analyze(spark, root, "news.parquet", store, _t(spark, root, "place_phrases"),
                             _t(spark, root, "stop_words"), ckpt)


def approx_synonyms(spark, root):
    """Approximate two nearest words of every word of the fitted embedding."""
    _, vectors = _vectors(spark, root)
    return E.approx_synonyms(vectors)
