"""Quality rules: text statistics, fixed limits, and an isolation forest over the statistics."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.llm.columns import ASCII_SPACE

SYMBOLS = "#*$%&|<>"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def rule_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines, and words in repeated 3-word windows."""
    text = text or ""
    words = text.encode().split()  # bytes are cut at ASCII white space only
    windows = list(zip(words, words[1:], words[2:], strict=False))
    repeat_words = 0
    if len(set(windows)) < len(windows):
        times, covered = Counter(windows), 0
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeat_words += i + 3 - max(covered, i)
                covered = i + 3
    lines = [x for x in text.split("\n") if x.strip(ASCII_SPACE)]
    return (len(words), len(text) - sum(map(text.count, ASCII_SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeat_words)


def _features(stats: np.ndarray) -> np.ndarray:
    """Shares and means of the statistics, which are alike for short and long texts."""
    words, chars, symbols, dup_lines, repeats = stats.T.astype(float)
    n = np.maximum(words, 1)
    return np.column_stack([chars / n, symbols / n, dup_lines / n, repeats / n])


@dataclass
class IsolationForest:
    """Trees of random splits, one row of arrays per tree; leaves have feature -1."""
    feature: np.ndarray
    split: np.ndarray
    child: np.ndarray
    path: np.ndarray
    scale: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Anomaly score from 0 to 1 for each row; short mean paths score high."""
        rows, total = np.arange(len(x)), np.zeros(len(x))
        for feature, split, child, path in zip(self.feature, self.split, self.child, self.path, strict=True):
            node = np.zeros(len(x), int)
            while (inner := feature[node] >= 0).any():
                right = x[rows, feature[node]] >= split[node]
                node = np.where(inner, child[node] + right, node)
            total += path[node]
        return 2.0 ** (-total / len(self.feature) / self.scale)


def _mean_path(n: int) -> float:
    """Mean depth at which a random binary tree over n rows isolates a row."""
    return 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def grow_forest(x: np.ndarray, trees: int = 50, rows_per_tree: int = 256, seed: int = 7) -> IsolationForest:
    """Grow trees of random splits, each on a random subset of the rows."""
    random = np.random.default_rng(seed)
    size = min(rows_per_tree, len(x))
    depth, room = int(np.ceil(np.log2(max(size, 2)))), 4 * max(size, 1)
    feature, child = np.full((trees, room), -1), np.zeros((trees, room), int)
    split, path = np.zeros((trees, room)), np.zeros((trees, room))
    for t in range(trees):
        waiting, free = [(0, x[random.choice(len(x), size, replace=False)], 0)], 1
        while waiting:
            node, rows, level = waiting.pop()
            low, high = (rows.min(0), rows.max(0)) if len(rows) else (np.zeros(0), np.zeros(0))
            usable = np.flatnonzero(high > low)
            if level == depth or not len(usable):
                path[t, node] = level + _mean_path(len(rows))
                continue
            f = feature[t, node] = random.choice(usable)
            cut = split[t, node] = random.uniform(low[f], high[f]) or high[f]
            child[t, node], free = free, free + 2
            right = rows[:, f] >= cut
            waiting += [(free - 2, rows[~right], level + 1), (free - 1, rows[right], level + 1)]
    return IsolationForest(feature, split, child, path, _mean_path(size) or 1.0)


def calibrate(scores: np.ndarray, good: np.ndarray, max_good_lost: float) -> float:
    """The limit that rejects most bad rows while at most ``max_good_lost`` of the good ones go."""
    if not good.any() or good.all():
        return 1.0
    levels = np.unique(scores)
    limits = np.append((levels[1:] + levels[:-1]) / 2, 1.0)
    over = lambda rows: 1 - np.searchsorted(np.sort(scores[rows]), limits, "right") / rows.sum()
    return float(limits[np.argmax(np.where(over(good) <= max_good_lost, over(~good), -1.0))])


@dataclass
class QualityModel:
    """An isolation forest per statistic, each with the score above which a document is rejected."""
    forests: list[IsolationForest]
    limits: list[float]

    def anomalous(self, stats: np.ndarray) -> np.ndarray:
        x, found = _features(stats), np.zeros(len(stats), bool)
        for i, (forest, limit) in enumerate(zip(self.forests, self.limits, strict=True)):
            if limit < 1:
                found |= forest.score(x[:, i:i + 1]) > limit
        return found


def _base_failed(n_words, n_repeat_words, min_words: int, max_repeat_percent: int):
    """Fixed limits; works on columns of a table and on arrays alike."""
    return (n_words < min_words) | (100 * n_repeat_words > max_repeat_percent * n_words)


def fit_quality(stats: np.ndarray, good: np.ndarray, max_good_lost: float = 0.0005) -> QualityModel:
    """Grow the forests on labelled rows and set their limits from the labels.

    The statistic that tells the labels apart best gets its limit first. The others only get one
    for bad rows that are still undetected, so a useless statistic rejects nothing.
    """
    x, left = _features(stats), np.ones(len(stats), bool)
    forests = [grow_forest(x[:, i:i + 1]) for i in range(x.shape[1])] if len(x) else []
    scores, limits = [f.score(x[:, i:i + 1]) for i, f in enumerate(forests)], [1.0] * len(forests)
    while not all(good[left]):
        tries = {i: calibrate(s[left], good[left], max_good_lost) for i, s in enumerate(scores) if limits[i] == 1}
        caught = {i: (scores[i][left & ~good] > limit).sum() for i, limit in tries.items()}
        best = max(caught, key=caught.get, default=None)
        if best is None or not caught[best]:
            break
        limits[best] = tries[best]
        left &= scores[best] <= limits[best]
    return QualityModel(forests, limits)


def statistics(text: Column, model: QualityModel | None = None) -> Column:
    """Struct of STATISTICS and ``anomalous``, the model's verdict (false without a model)."""
    schema = ", ".join(f"{name} long" for name in STATISTICS) + ", anomalous boolean"

    @F.pandas_udf(schema)
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            stats = np.array([rule_statistics(t) for t in texts], np.int64).reshape(-1, len(STATISTICS))
            yield pd.DataFrame(stats, columns=STATISTICS).assign(
                anomalous=model.anomalous(stats) if model and len(stats) else False)

    return measure(text)


def learn_quality(docs: DataFrame, labels: DataFrame, max_labels: int = 5000,
                  min_words: int = 50, max_repeat_percent: int = 50) -> QualityModel:
    """Fit the model on at most ``max_labels`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id, quality`` (1 good, 0 bad, null ignored). Documents that fail the fixed
    limits are left out, as the model never judges them.
    """
    chosen = (labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_labels))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "quality", statistics(F.col("text")).alias("s"))
            .select("doc_id", "quality", "s.*").toPandas().sort_values(["doc_id", *STATISTICS]))
    rows = rows[~_base_failed(rows.n_words, rows.n_repeat_words, min_words, max_repeat_percent)]
    return fit_quality(rows[STATISTICS].to_numpy(np.int64), rows.quality.to_numpy() == 1)


def quality_rules(docs: DataFrame, labels: DataFrame, min_words: int = 50,
                  max_repeat_percent: int = 50) -> DataFrame:
    """Judge every document: all columns of ``docs`` and a struct ``quality_rules``.

    The struct has the statistics, ``base_failed`` (fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` percent of them in repeated 3-word windows) and ``kept``, false if
    ``base_failed`` or if a statistic is anomalous. Words are cut at ASCII white space.

    Null and empty texts have no words and fail. Repeated rows are judged alike. Without labels
    of both kinds only the fixed limits apply. An empty table gives no rows; a column of
    ``docs`` named ``quality_rules`` is replaced.
    """
    model = learn_quality(docs, labels, min_words=min_words, max_repeat_percent=max_repeat_percent)
    s = F.col("quality_rules")
    failed = _base_failed(s.n_words, s.n_repeat_words, min_words, max_repeat_percent)
    return (docs.withColumn("quality_rules", statistics(F.col("text"), model))
            .withColumn("quality_rules", F.struct(
                *[s[name].alias(name) for name in STATISTICS], failed.alias("base_failed"),
                (~failed & ~s.anomalous).alias("kept"))))
