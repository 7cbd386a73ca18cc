"""Source targets against a plain loop, and the laws of the rounded mix."""

import random
import re

import numpy as np

from reviewlens.llm.mixing import mix_sources, settle


def plain_targets(sizes, weights=(1, 2, 3), most=3):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    full, target = set(), {}
    while True:
        rest = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        free = [s for s in names if s not in full]
        target = {s: most * sizes[s] if s in full else rest * weight[s] / sum(weight[x] for x in free) for s in names}
        over = {s for s in free if target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


def made_up_docs():
    rnd = random.Random(2)
    rows = [(i, rnd.choice(["b", "a", "hot", "hot", "hot", None, "é", "tiny" if i < 90 else "hot"]), " ".join(["w"] * rnd.randint(1, 40))) for i in range(3000)]
    return rows + [(-1, "a", None), (-2, "void", ""), (-3, "void", " \n\t"), (-4, "long", "x\x0by " * 20_000)]


def test_mix(spark):
    rows = made_up_docs()
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "1 as size", "2 as target")
    got = {r.doc_id: r for r in mix_sources(docs, block=64).collect()}
    assert len(got) == len(rows)
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, _, t in rows}
    assert all(r.size == size[i] and 0 <= r.copies <= 3 for i, r in got.items())
    sources = {}
    for i, s, _ in rows:
        sources.setdefault(s, []).append(i)
    expected = plain_targets({s: sum(size[i] for i in ids) for s, ids in sources.items()})
    for s, ids in sources.items():
        assert abs(got[ids[0]].target - expected[s]) < 1e-6 * (1 + expected[s])
        assert abs(sum(got[i].copies * size[i] for i in ids) - expected[s]) <= max(size[i] for i in ids) + 1e-6
    again = {r.doc_id: r for r in mix_sources(docs.repartition(7, "text"), block=64).collect()}
    assert again == got
    assert mix_sources(docs.limit(0)).collect() == []


def test_rounding_keeps_chances():
    sizes, chances = np.array([5.0, 1, 9, 3, 3, 7]), np.array([0.5, 0.2, 0.7, 0.1, 0.9, 0.4])
    rnd, total, runs = np.random.default_rng(1), np.zeros(6), 20_000
    for _ in range(runs):
        own = chances.copy()
        left = settle(sizes, own, rnd.random(6))
        assert abs(own @ sizes - chances @ sizes) < 1e-9 and all(c in (0, 1) for i, c in enumerate(own) if i != left)
        total += own
    assert np.abs(total / runs - chances).max() < 0.02
