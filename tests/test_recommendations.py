"""Recommendations and attributions against small worked examples and brute force."""

import itertools
import math

import numpy as np
import pytest
from reviewlens.plans import modeling, recommendations


def test_hotels_like_the_well_rated(spark):
    vectors = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 1.0]), (4, [-1.0, 0.0]), (5, [0.0, 0.0])], "id long, vec array<double>")
    pairs = spark.createDataFrame([(7, 1, 5.0), (7, 2, 2.0), (8, 1, 3.9), (9, 5, 4.0)], "author_id long, hotel_id long, rating double")
    got = recommendations.recommend_like(vectors, pairs, pairs.select("author_id", "hotel_id"), k=3).orderBy("author_id", "rank").collect()
    assert [(r.author_id, r.hotel_id, round(r.score, 6)) for r in got] == [
        (7, 3, 0.707107), (7, 5, 0.0), (7, 4, -1.0), (9, 1, 0.0), (9, 2, 0.0), (9, 3, 0.0)]


def test_popularity_ranks_equal_lists_per_author(spark):
    rng = np.random.default_rng(3)
    rows = [(i, int(u), int(h)) for i, (u, h) in enumerate(zip(rng.integers(0, 30, 300), rng.zipf(1.5, 300) % 25))]
    train, hidden = recommendations.hide_last_hotel(spark.createDataFrame(rows, "line_no long, user_idx long, hotel_idx long"))
    got = {r.user_idx: r["rank"] for r in recommendations.popularity_ranks(train, hidden).collect()}
    expected, kept = {}, []
    last = {u: h for _, u, h in rows}
    last = {u: h for u, h in last.items() if len({b for _, a, b in rows if a == u}) > 1}
    kept = [(u, h) for _, u, h in rows if last.get(u) != h]
    count = {h: sum(b == h for _, b in kept) for h in {b for _, b in kept}}
    for u, h in last.items():
        order = sorted((x for x in count if (u, x) not in kept), key=lambda x: (-count[x], x))
        if h in order:
            expected[u] = order.index(h) + 1
    assert got == expected


def test_attributions_are_shapley_values():
    names = modeling.CONTENT_FEATURES
    f = lambda x: x[:, 0] * x[:, 1] + 3 * x[:, 2] - np.abs(x[:, 3])
    subsets, weights = modeling.shapley_weights(len(names))
    x, background = np.arange(8.0), np.ones((2, 8)) * [[1.0], [2.0]]
    value = lambda kept: f(np.where(kept, x, background)).mean()
    phi = weights @ np.array([value(s) for s in subsets])
    for feature in range(4):
        total = 0.0
        others = [i for i in range(8) if i != feature]
        for n in range(8):
            for group in itertools.combinations(others, n):
                kept = np.isin(np.arange(8), group)
                total += math.factorial(n) * math.factorial(7 - n) / math.factorial(8) * (value(kept | (np.arange(8) == feature)) - value(kept))
        assert phi[feature] == pytest.approx(total)
    assert phi.sum() == pytest.approx(value(np.ones(8, bool)) - value(np.zeros(8, bool)))
    assert np.allclose(phi[4:], 0)
