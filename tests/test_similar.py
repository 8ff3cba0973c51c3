"""Most similar articles against comparing all pairs."""

import random
from collections import defaultdict

import numpy as np
import pytest

from newsflow import jobs


def all_pairs(weights, k=3):
    """news_id -> its k best others with their similarity, from a dense matrix."""
    vectors = defaultdict(dict)
    for r in weights:
        if r.tf_idf > 0:
            vectors[r.news_id][r.term] = r.tf_idf
    ids, terms = sorted(vectors), {t: n for n, t in enumerate({t for v in vectors.values() for t in v})}
    matrix = np.zeros((len(ids), len(terms)))
    for row, i in enumerate(ids):
        for term, w in vectors[i].items():
            matrix[row, terms[term]] = w
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    found = {}
    for row, i in enumerate(ids):
        near = sorted((-round(float(s), 9), other) for s, other in zip(matrix @ matrix[row], ids, strict=True) if other != i)
        found |= {(i, n + 1): (other, pytest.approx(-s, abs=1e-8)) for n, (s, other) in enumerate(near[:k]) if s < 0}
    return found


def test_equals_all_pairs(spark, small):
    weights = jobs.tf_idf(spark, small).collect()
    found = {(r.news_id, r.rank): (r.other_id, r.similarity) for r in jobs.similar_articles_tfidf(spark, small).collect()}
    assert found == all_pairs(weights)
