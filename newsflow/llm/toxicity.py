"""Toxicity categories predicted by a chain of linear classifiers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTERS = re.compile(r"[^\W\d_]+")
STEM = 4
# Categories before the general one. Labelled toxic documents with one of the words belong to it.
CATEGORIES = {
    "insult": ["idiot", "loser", "moron", "clown", "scum"],
    "contempt": ["pathetic", "worthless", "disgusting", "stupid", "trash"],
}


def word_features(text: str | None) -> set[str]:
    """Distinct lower-case words of a text, and the stems of longer words marked with ``*``."""
    words = set(LETTERS.findall((text or "").lower()))
    return words | {w[:STEM] + "*" for w in words if len(w) > STEM}


def _probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[1:] + weights[0], -30, 30)))


def fit_linear(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 25) -> np.ndarray:
    """Weights of a logistic regression, the intercept first, by Newton steps."""
    x = np.column_stack([np.ones(len(x)), x])
    weights, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[0] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + penalty * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty + 1e-9), slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


@dataclass
class ToxicityChain:
    """Weights per category; each model also sees the probabilities of the categories before it."""
    vocabulary: dict[str, int]
    weights: dict[str, np.ndarray]

    def table(self, features: Iterator[set[str]], rows: int) -> np.ndarray:
        x = np.zeros((rows, len(self.vocabulary)))
        for i, found in enumerate(features):
            x[i, [self.vocabulary[w] for w in found & self.vocabulary.keys()]] = 1
        return x

    def predict(self, x: np.ndarray) -> dict[str, np.ndarray]:
        found = {}
        for name, weights in self.weights.items():
            found[name] = _probability(np.column_stack([x, *found.values()]), weights)
        return found


def fit_chain(vocabulary: list[str], features: list[set[str]], labels: dict[str, np.ndarray],
              folds: int = 5) -> ToxicityChain:
    """Fit one model per category, in order.

    Later models are trained on predictions that earlier ones made for rows they had not seen, so
    they learn how far those predictions can be trusted on new texts.
    """
    chain = ToxicityChain({w: i for i, w in enumerate(vocabulary)}, {})
    x = chain.table(iter(features), len(features))
    fold = np.arange(len(x)) % folds
    for name, y in labels.items():
        unseen = np.zeros(len(x))
        for k in range(folds):
            out = fold == k
            if out.any() and not out.all():
                unseen[out] = _probability(x[out], fit_linear(x[~out], y[~out]))
        chain.weights[name] = fit_linear(x, y)
        x = np.column_stack([x, unseen])
    return chain


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_labels: int = 8000, max_features: int = 250,
                   categories: dict[str, list[str]] | None = None) -> ToxicityChain:
    """Fit the chain on at most ``max_labels`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id, toxic`` (1 or 0, null ignored). The features are the ``max_features``
    words and stems that tell toxic documents apart best.
    """
    chosen = (labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_labels))

    @F.pandas_udf("array<string>")
    def features_of(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(word_features(t)) for t in texts], dtype=object)

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", F.col("toxic").cast("int").alias("toxic"), features_of("text").alias("found"))
            .checkpoint())
    size = rows.agg(F.sum("toxic"), F.count("*")).first()
    toxic, total = size[0] or 0, size[1]
    share = toxic / total if total else 0.0
    apart = (F.col("t") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share) + 1e-9)
    counted = (rows.select("toxic", F.explode("found").alias("word")).groupBy("word")
               .agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).filter("n >= 3"))
    best = [r.word for r in counted.orderBy(F.abs(apart).desc(), "word").limit(max_features).collect()]
    lexicon = categories if categories is not None else CATEGORIES
    wanted = sorted({*best, *(w for words in lexicon.values() for w in words)})
    held = rows.select("doc_id", "toxic", F.array_intersect("found", F.array(*map(F.lit, wanted))).alias("found"))
    sample = sorted((r.doc_id, r.toxic, tuple(r.found)) for r in held.collect())
    found, y = [set(r[2]) for r in sample], np.array([r[1] for r in sample], float)
    targets = {name: y * np.array([bool(f & set(words)) for f in found], float) for name, words in lexicon.items()}
    return fit_chain(best, found, {**targets, "toxic": y})


def toxicity(docs: DataFrame, labels: DataFrame, limit: float = 0.5, **options) -> DataFrame:
    """Judge every document: all columns of ``docs`` and a struct ``toxicity``.

    The struct has a probability per category and ``is_toxic``, true where the last one, toxicity in
    general, is over ``limit``. Null and empty texts have no words and get the base rate. Repeated
    rows are judged alike. Without labels nothing is toxic. A column of ``docs`` named
    ``toxicity`` is replaced; an empty table gives no rows.
    """
    chain = learn_toxicity(docs, labels, **options)
    names = list(chain.weights)

    @F.pandas_udf(", ".join(f"{n} double" for n in names))
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            x = chain.table(map(word_features, texts), len(texts))
            yield pd.DataFrame(chain.predict(x), columns=names)

    def verdict(p: Column) -> Column:
        return F.struct(*[p[n].alias(n) for n in names], (p[names[-1]] > limit).alias("is_toxic"))

    return docs.withColumn("toxicity", judge("text")).withColumn("toxicity", verdict(F.col("toxicity")))
