"""Hard negatives against a plain reading of their rule."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.llm.negative_scan import hard_negatives, scan_block


def plain(rows, anchors):
    """All results by comparing every anchor with every row."""
    usable = [(i, label, np.floor(256 * np.array(v))) for i, label, v in rows if i is not None and label is not None and v is not None
              and all(x is not None and np.isfinite(x) for x in v)]
    width = max(len(v) for _, _, v in usable)
    usable = [(i, label, np.pad(v, (0, width - len(v)))) for i, label, v in usable]
    out = []
    for a, label, q in usable:
        if a not in anchors:
            continue
        scored = sorted(((int(v @ q), i, other) for i, other, v in usable if i != a), key=lambda x: (-x[0], x[1]))
        for positive, p, _ in [s for s in scored if s[2] == label][:5]:
            hard = [s for s in scored if s[2] != label and 30 * positive <= 100 * s[0] <= 90 * positive][:10]
            out += [(a, p, rank, n, positive, score) for rank, (score, n, _) in enumerate(hard, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [40, 4096])
def test_equals_brute_force(spark, block):
    r = random.Random(5)
    # Made-up vectors around a few centres, with many equal scores.
    centres = [[r.gauss(0, 1) for _ in range(19)] for _ in range(6)]
    rows = [(i, r.randrange(4), [round(c + r.gauss(0, 0.4), 1) for c in r.choice(centres)]) for i in range(300)]
    rows += [(i + 1000, 2, rows[7][2]) for i in range(25)] + [(2000, None, [1.0] * 19), (2001, 1, None), (2002, 1, [None] * 19), (2003, 1, [float("nan")] * 19),
                                                              (2004, 1, [float("inf")] * 19), (2005, 3, [1.5]), (2006, 3, []), (2007, 9, [2.0] * 19), (-3, 1, rows[3][2])]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").selectExpr("*", "1 as rank", "'x' as block")
    exact = [(i, label, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, label, v in rows]
    got = sorted(map(tuple, hard_negatives(vectors, F.expr("pmod(vec_id, 10) = 7"), block=block).collect()))
    assert got == plain(exact, {i for i, *_ in rows if i % 10 == 7}) and len(got) > 200
    assert hard_negatives(vectors.limit(0), F.lit(True)).collect() == []


def test_bounds_drop_rows_before_all_dimensions_are_read():
    r = np.random.default_rng(3)
    columns = np.floor(r.normal(size=(64, 5000)) * 50)
    query = np.floor(columns[:, 17] + r.normal(size=64) * 5)
    limits = np.stack([columns.min(axis=1), columns.max(axis=1)], axis=1)
    rows, scores = scan_block(columns, limits, query, np.ones(5000, bool), np.array([-np.inf]), np.array([np.inf]), 5)
    exact = query @ columns
    assert len(rows) < 100 and set(np.argsort(-exact)[:5]) <= set(rows) and (scores == exact[rows]).all()


def test_large_components_raise_an_error(spark):
    with pytest.raises(ValueError):
        hard_negatives(spark.createDataFrame([(1, 1, [1e9])], "vec_id long, label int, embedding array<double>"), F.lit(True))
