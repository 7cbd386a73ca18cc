"""Spelling variants against comparing all words with each other."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from reviewlens.llm import spelling


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


def plain(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    n = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t.translate(lower)))
    n = {w: c for w, c in n.items() if len(w) >= 6 and c >= 5}
    close = {w: sorted((-n[v], v) for v in n if near(w, v)) for w in n}
    form = {w: c[0][1] if c and -c[0][0] >= 5 * n[w] else None for w, c in close.items()}

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return sorted((w, form[w], root(w), n[w], len(close[w]), n[form[w]] if form[w] else None) for w in n)


def made_up_texts(seed):
    """Made-up words with misspellings of misspellings, ties, accents and capitals."""
    r = random.Random(seed)
    words = {"".join(r.choice("abcé") for _ in range(r.randint(6, 9))): r.choice([1, 5, 6, 30, 200]) for _ in range(120)}
    words |= {"commonword": 700, "comonword": 125, "comonwrd": 25, "omonwrd": 5, "a" * 400: 5, "a" * 401: 25, "Éclairs": 6, "éclairs": 30}
    return [" ".join([w] * n).title() if i % 5 == 0 else "-".join([w] * n) for i, (w, n) in enumerate(words.items())] + [None, "", "1 2 3 ×÷"]


@pytest.mark.parametrize("piece", [50_000, 25])
def test_equals_brute_force(spark, piece):
    texts = made_up_texts(piece)
    docs = spark.createDataFrame([(t,) for t in texts], "text string").selectExpr("text", "1 as n", "'x' as word")
    got = sorted(map(tuple, spelling.spelling_variants(docs, piece=piece).collect()))
    assert got == plain(texts)
    assert ("omonwrd", "comonwrd", "commonword", 5, 1, 25) in got


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).collect() == []


def test_halves_find_all_neighbours():
    r = random.Random(2)
    words = sorted({"".join(r.choice("ab") for _ in range(r.randint(6, 10))) for _ in range(600)})
    lengths = np.array([len(w) for w in words])
    a, b = spelling.near_words(words, words, lengths // 2)
    c, d = spelling.near_words([w[::-1] for w in words], [w[::-1] for w in words], lengths - lengths // 2)
    assert set(zip(a.tolist(), b.tolist())) | set(zip(c.tolist(), d.tolist())) == {(i, j) for i, v in enumerate(words) for j, w in enumerate(words) if near(v, w)}
