"""Samples, subsets, batches and rankings against plain Python."""
from hashlib import md5

from pyspark.sql import functions as F

from reviewlens.operators import sampling
from reviewlens.plans import modeling


def test_batches_cover_each_shard_once(spark):
    rows = spark.range(1000).select(F.col("id").alias("line_no"), F.when(F.col("id") < 130, 0).otherwise(1).alias("shard"))
    read = lambda seed: {r.line_no: (r.shard, r.batch, r.position) for r in sampling.training_batches(rows.repartition(3), 64, seed).collect()}
    got = read(42)
    for shard, size in ((0, 130), (1, 870)):
        own = [x for x in got.values() if x[0] == shard]
        assert sorted(x[2] for x in own) == list(range(size))
        assert all(batch == position // 64 for _, batch, position in own)
    assert read(42) == got != read(43)
    assert [got[i][2] for i in range(130)] != list(range(130))  # not in the order of the rows


def _check_ids(rows, raw):
    """Ids count from 0 in the order in which the stored rows show their keys."""
    for kind, key in (("hotel_id", "hotel_url"), ("author_id", "author")):
        seen = {}
        assert all(r[kind] == seen.setdefault(raw[r.line_no][key], len(seen)) for r in rows)


def test_top_hotels_rank_ties_by_id(spark, monkeypatch):
    scores = [(5, 4.0), (1, 3.0), (2, 4.5), (9, 4.0), (4, 4.0), (7, 1.0)]
    monkeypatch.setattr(modeling, "_forest", lambda spark, base: spark.createDataFrame(scores, "hotel_id long, prediction double"))
    ranked = lambda k: [tuple(r) for r in modeling.top_predicted_hotels(spark, "", k).orderBy("rank").collect()]
    assert ranked(3) == [(1, 2, 4.5), (2, 4, 4.0), (3, 5, 4.0)]
    assert len(ranked(50)) == len(scores)
