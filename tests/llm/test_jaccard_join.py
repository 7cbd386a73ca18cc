"""Near-duplicate groups against a brute-force comparison of all pairs."""

import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F

from reviewlens.llm.components import connected_components
from reviewlens.llm.jaccard_join import OverlapIndex, near_duplicate_groups


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets, root = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    changed = True
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return {(i, len(sets[i]), root[i]) for i in sets}


def made_up_rows():
    """Random words: exact copies, chains of edits, shared passages and odd texts."""
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice("abcdeé") for _ in range(rnd.randint(2, 7)))
    passage = " ".join(word() for _ in range(60))
    texts = [None, "", " \n\t ", "one", "one", "One  two three", "one two three", "a b c d", "a b c d e", "A b\tc d\x0be"]
    for _ in range(25):
        words = [word() for _ in range(rnd.choice([6, 12, 40, 150]))]
        for _ in range(rnd.randint(1, 7)):
            texts.append(" ".join(words) + (" " + passage if rnd.random() < 0.2 else ""))
            if rnd.random() < 0.8:
                words = list(words)
                words[rnd.randrange(len(words))] = word()
    texts.append(" ".join(word() for _ in range(60_000)))
    rnd.shuffle(texts)
    return list(enumerate(texts))


def test_groups_equal_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("cluster", F.lit("x")).withColumn("a", F.lit(1))
    expected = brute_force(rows)
    assert {tuple(r) for r in near_duplicate_groups(docs).collect()} == expected
    # Small blocks: the same groups when clusters are cut over several tasks.
    assert {tuple(r) for r in near_duplicate_groups(docs, block=300).collect()} == expected


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_overlap_search_equals_counting():
    rnd = np.random.default_rng(3)
    base = rnd.integers(0, 1000, 200)
    sets = [np.unique(np.where(rnd.random(200) < p, rnd.integers(0, 1000, 200), base)).astype(np.uint64) for p in np.linspace(0, 0.3, 60)]
    index = OverlapIndex(np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])]))
    for s in sets:
        expected = [j for j, o in enumerate(sets) if 100 * len(np.intersect1d(s, o)) >= 80 * len(np.union1d(s, o))]
        assert index.search(s, 80).tolist() == expected


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 30)] + [(50, 50)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 100 for i in range(100, 141)} | {i: 7 for i in range(7, 30)}
