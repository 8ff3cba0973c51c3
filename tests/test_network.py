"""Importance of people against a direct solution of its equations."""

import itertools

import numpy as np
import pytest

from newsflow.operators import network


def test_importance_solves_its_equations(spark):
    """Made-up names: a hub, initials that join a full name, a separate pair, and one person alone."""
    articles = {1: ["Анна Берг", "Иван Дом", "Олег Лес"], 2: ["Анна Берг", "И. Дом"], 3: ["Анна Берг", "Анна Берг", "Юлия Мост"],
                4: ["Пётр Сад", "Вера Луг"], 5: ["Глеб Пруд"], 6: ["Олег Лес", "Анна Берг"]}
    names = spark.createDataFrame([(a, p) for a, people in articles.items() for p in people], "news_id long, person string")
    weights = {}
    for people in articles.values():
        for pair in itertools.permutations({p.replace("И. Дом", "Иван Дом") for p in people}, 2):
            weights[pair] = weights.get(pair, 0) + 1
    people = sorted({p for p, _ in weights})
    w = np.array([[weights.get((a, b), 0) for b in people] for a in people], float)
    n = len(people)
    want = np.linalg.solve(np.eye(n) - 0.85 * w / w.sum(axis=0), np.full(n, 0.15 / n))
    got = {r.person: r for r in network.key_people(names).collect()}
    assert sorted(got) == people and "Глеб Пруд" not in got
    for i, person in enumerate(people):
        assert got[person].links == (w[i] > 0).sum()
        assert got[person].importance == pytest.approx(want[i], rel=1e-3)
    assert network.key_people(names.filter("news_id = 5")).collect() == []
