"""Top matches against scores of all pairs."""

import numpy as np
from pyspark.sql import functions as F

from reviewlens.llm.pivot_search import best_matches, distances, top_matches


def test_equals_all_pairs(spark):
    rnd = np.random.default_rng(4)
    centres = rnd.normal(0, 0.3, (8, 12))
    vectors = [list(map(float, centres[i % 8] + rnd.normal(0, 0.05, 12))) for i in range(600)]
    vectors[10:14] = [vectors[10]] * 4  # ties
    vectors[20], vectors[21], vectors[50], vectors[51], vectors[52] = None, [None] * 12, [float("nan")] * 12, [float("inf")] * 12, vectors[0][:5]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").selectExpr("*", "1 as score", "'x' as block")
    ok = {i: np.floor(256 * np.pad(np.array(v, np.float32).astype(float), (0, 12 - len(v)))) for i, v in enumerate(vectors)
          if v is not None and None not in v and np.isfinite(v).all()}
    expected = set()
    for q in (i for i in ok if i % 50 == 0):
        ranked = sorted((-int(ok[q] @ x), i) for i, x in ok.items() if i != q)[:5]
        expected |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(ranked)}
    for block in (8192, 100):
        assert {tuple(r) for r in top_matches(df, F.col("vec_id") % 50 == 0, block=block).collect()} == expected
    assert top_matches(df.limit(0), F.lit(True)).collect() == []
    assert len(top_matches(df.limit(3), F.lit(True)).collect()) == 6


def test_search_stops_early():
    rnd = np.random.default_rng(4)
    x = np.floor(256 * np.concatenate([rnd.normal(c, 0.02, (500, 8)) for c in (-1, 0, 1, 2)]))
    pivots = x[::100]
    found, _, done = best_matches(x[1999], 1999, distances(x[1999:], pivots)[0], np.arange(2000), x, (x * x).sum(axis=1), distances(x, pivots), 5)
    assert done < 1000 and set(found) == set(sorted(range(1999), key=lambda i: (-x[i] @ x[1999], i))[:5])


def test_moves_single_vectors_between_tasks(spark):
    """Rows that hold whole packed blocks outgrow the memory of a task."""
    df = spark.range(300).selectExpr("id as vec_id", "array(float(id % 7), float(id % 11)) as embedding")
    plan = top_matches(df, F.col("vec_id") % 50 == 0, block=100)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan and "binary" not in plan
