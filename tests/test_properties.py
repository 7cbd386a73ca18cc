"""Properties and hand-worked cases on small rows built here, odd ones included."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.functions.lexicon import Lexicon
from reviewlens.functions.sentiment import sentiment
from reviewlens.operators import activity, ids, items, models, sampling, text
from reviewlens.sources import shards
from reviewlens.streaming import ingest


def test_dense_index_is_a_dense_bijection_in_order(spark):
    rows = [(int(v),) for v in np.random.default_rng(1).permutation(500) * 3]
    df = spark.createDataFrame(rows, "k long").repartition(7)
    out = ids.dense_index(df, ["k"], "idx", n_buckets=5).orderBy("k").collect()
    assert [r.idx for r in out] == list(range(500))


def test_first_seen_ids_follow_first_line(spark):
    df = spark.createDataFrame([(5, "b"), (1, "a"), (9, "a"), (3, "c"), (7, "b")], "line_no long, key string")
    d = {r.key: r.id for r in ids.first_seen_dictionary(df, "key").collect()}
    assert d == {"a": 0, "c": 1, "b": 2}


def test_exact_sample_size_and_partition_independence(spark):
    df = spark.range(1000).withColumnRenamed("id", "line_no")
    a = [r.line_no for r in sampling.sample_exact(df.repartition(3), 123, seed=7).collect()]
    b = [r.line_no for r in sampling.sample_exact(df.repartition(11), 123, seed=7).collect()]
    c = [r.line_no for r in sampling.sample_exact(df, 123, seed=8).collect()]
    assert len(a) == 123 and a == b and a == sorted(a) and a != c
    assert sampling.sample_exact(df, 5000).count() == 1000


def test_split_has_exactly_ceil_fraction(spark):
    df = spark.range(1001).withColumnRenamed("id", "line_no")
    s = sampling.train_val_split(df, 0.2, 42)
    assert s.filter("split = 'validation'").count() == math.ceil(0.2 * 1001)
    assert s.count() == 1001


def test_activity_distribution_example(spark):
    counts = spark.createDataFrame([("hotel", "a", 1), ("hotel", "b", 2), ("hotel", "c", 3), ("hotel", "d", 10)],
                                   "kind string, key string, n long")
    r = activity.distribution(counts).first()
    assert (r["mean"], r["median"], r["min"], r["max"]) == (4.0, 2.5, 1, 10)
    assert r["std"] == pytest.approx(3.535534, abs=1e-6)


def test_hotel_target_counts_each_author_once(spark):
    rows = [(1, 0, 1.0), (1, 0, 5.0)] + [(a, 0, 4.0) for a in range(2, 7)] + [(9, 1, 3.0)]
    enc = spark.createDataFrame(rows, "author_id long, hotel_id long, rating double")
    t = items.hotel_targets(items.pair_ratings(enc)).collect()
    assert len(t) == 1 and t[0].n_raters == 6 and t[0].target == pytest.approx(23 / 6)


# Sentiment: the rules, read literally, in plain Python.
def _brute_sentiment(tokens, val, boost, neg, contrast):
    v = [val.get(t, 0.0) for t in tokens]
    out = []
    first = next((i for i, t in enumerate(tokens) if t in contrast), None)
    for i, x in enumerate(v):
        y = x
        for d, scale in ((1, 1.0), (2, 0.95), (3, 0.9)):
            if i - d >= 0 and tokens[i - d] in boost:
                y += boost[tokens[i - d]] * (1 if x > 0 else -1 if x < 0 else 0) * scale
        for d in (1, 2, 3):
            if i - d >= 0 and tokens[i - d] in neg:
                y *= neg[tokens[i - d]]
        if first is not None:
            y *= 0.5 if i < first else 1.5 if i > first else 1.0
        out.append(y)
    if not out:
        return (0.0, 0.0, 0.0, 0.0)
    s = sum(out)
    pos = sum(x + 1 for x in out if x > 0)
    ng = sum(-x + 1 for x in out if x < 0)
    neu = sum(1 for x in out if x == 0)
    tot = pos + ng + neu
    return (round(s / math.sqrt(s * s + 15), 4), round(pos / tot, 3), round(neu / tot, 3), round(ng / tot, 3))


def test_sentiment_rules_match_plain_reading(spark):
    val = {"good": 1.9, "bad": -2.5, "great": 3.1, "dirty": -1.9}
    mods = {"very": ("booster", 0.293), "slightly": ("dampener", -0.293), "not": ("negator", -0.74),
            "but": ("contrast", 1.5)}
    lex = Lexicon([], {}, val, mods, {})
    cases = [[], ["good"], ["very", "good"], ["not", "very", "good"], ["good", "but", "bad"],
             ["slightly", "dirty", "room", "but", "very", "great", "staff"], ["room", "was", "ok"],
             ["not", "x", "y", "good"], ["but"], ["bad", "bad", "but", "but", "good"]]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cases)], "i int, toks array<string>")
    got = {r.i: tuple(r.s) for r in df.select("i", sentiment(F.col("toks"), lex).alias("s")).collect()}
    boost = {k: w for k, (kind, w) in mods.items() if kind in ("booster", "dampener")}
    neg = {k: w for k, (kind, w) in mods.items() if kind == "negator"}
    for i, c in enumerate(cases):
        assert got[i] == pytest.approx(_brute_sentiment(c, val, boost, neg, {"but"}), abs=1e-9), c


def _brute_neighbours(rows, k):
    ids_ = np.array([r[0] for r in rows])
    x = np.array([r[1] for r in rows])
    d = 1 - x @ x.T
    out = set()
    for i in range(len(ids_)):
        cand = sorted((round(d[i, j], 9), ids_[j]) for j in range(len(ids_)) if ids_[j] != ids_[i])
        out |= {(int(ids_[i]), r + 1, int(n)) for r, (_, n) in enumerate(cand[:k])}
    return out


def test_recommendations_are_exact_and_exclude_seen(spark):
    rng = np.random.default_rng(4)
    u = [(i, [float(x) for x in rng.standard_normal(3)]) for i in range(30)]
    h = [(j, [float(x) for x in rng.standard_normal(3)]) for j in range(25)]
    seen = [(i, j) for i in range(30) for j in range(25) if (i * 7 + j) % 4 == 0]
    uf = spark.createDataFrame(u, "id int, features array<float>")
    hf = spark.createDataFrame(h, "id int, features array<float>")
    sp = spark.createDataFrame(seen, "author_id long, hotel_id long")
    got = {(r.author_id, r.rank): r.hotel_id for r in models.recommend(uf, hf, sp, 4, block_size=8).collect()}
    U = np.array([np.float32(v) for _, v in u], dtype=np.float64)
    H = np.array([np.float32(v) for _, v in h], dtype=np.float64)
    s = U @ H.T
    seen_set = set(seen)
    for i in range(30):
        best = sorted(((-s[i, j], j) for j in range(25) if (i, j) not in seen_set))[:4]
        assert [got[(i, r + 1)] for r in range(4)] == [j for _, j in best]


def test_shards_round_trip_offsets_and_overwrite(spark):
    folder = tempfile.mkdtemp(prefix="shards-")
    df = spark.range(0, 45, 5).withColumnRenamed("id", "line_no").withColumn("x", F.col("line_no") * 2)
    shards.write_shards(df, folder, chunk_size=4)
    back = shards.read_shards(spark, folder).orderBy("line_no").collect()
    assert [(r.line_no, r.shard) for r in back] == [(5 * i, i // 4) for i in range(9)]
    off = [tuple(r) for r in shards.shard_offsets(shards.read_manifest(spark, folder)).orderBy("shard").collect()]
    assert off == [(0, 0, 4, 9), (1, 4, 8, 9), (2, 8, 9, 9)]
    shards.write_shards(df.limit(2), folder, chunk_size=4)
    assert shards.read_shards(spark, folder).count() == 2
    assert shards.dataset_status(shards.read_manifest(spark, folder)).first().next_shard == 1


def test_stream_restart_equals_one_run(spark, sf0001):
    feed = spark.read.parquet(os.path.join(sf0001, "review_feed.parquet"))
    files = [r.file_name for r in feed.groupBy("file_name").agg(F.min("arrived_at").alias("t"))
             .orderBy("t", "file_name").collect()]
    src = tempfile.mkdtemp(prefix="feed-")
    half = len(files) // 2

    def deliver(names, tag):
        part = feed.filter(F.col("file_name").isin(names))
        part.coalesce(1).write.mode("overwrite").parquet(f"{src}/{tag}")

    deliver(files[:half], "a")
    stream_dir = tempfile.mkdtemp(prefix="stream-")
    ingest.run_ingest(spark, ingest.feed_stream(spark, src + "/*"), stream_dir)
    deliver(files[half:], "b")
    ingest.run_ingest(spark, ingest.feed_stream(spark, src + "/*"), stream_dir)
    ingest.run_ingest(spark, ingest.feed_stream(spark, src + "/*"), stream_dir)
    restarted = sorted(tuple(r) for r in ingest.ingested_reviews(spark, stream_dir).collect())

    one_dir = tempfile.mkdtemp(prefix="stream-")
    ingest.run_ingest(spark, ingest.feed_stream(spark, os.path.join(sf0001, "review_feed.parquet")), one_dir)
    once = sorted(tuple(r) for r in ingest.ingested_reviews(spark, one_dir).collect())
    assert len(restarted) == len(once)
    assert [r[0] for r in restarted] == [r[0] for r in once]


def test_extra_stop_words_and_lemmas(spark):
    lex = Lexicon(["the"], {"rooms": "room"}, {}, {}, {})
    df = spark.createDataFrame([(1, "The rooms were GREAT, the Hotel too", None)],
                               "line_no long, text string, title string")
    out = text.processed_tokens(df, lex, extra_stop_words=("Hotel",)).first()
    assert out.text_tokens == ["room", "were", "great", "too"] and out.title_tokens == []


def test_stored_model_reloads_and_scores_identically(spark):
    rng = np.random.default_rng(5)
    model = models.neural.new_model("content", 3, np.zeros(3), np.ones(3), seed=1)
    model.meta.update({"best_val_loss": 0.5, "best_epoch": 2})
    folder = tempfile.mkdtemp(prefix="store-")
    models.save_model(spark, folder, model, "run-a")
    worse = models.neural.new_model("content", 3, np.zeros(3), np.ones(3), seed=2)
    worse.meta.update({"best_val_loss": 0.9, "best_epoch": 1})
    models.save_model(spark, folder, worse, "run-b")
    best = models.best_models(spark, folder).first()
    assert (best.run_id, best.best_epoch) == ("run-a", 2)
    rows = spark.createDataFrame([(i, [float(x) for x in rng.standard_normal(3)], None) for i in range(50)],
                                 "line_no long, features array<double>, label double")
    first = sorted(tuple(r) for r in models.neural.score(rows, model).select("line_no", "prediction").collect())
    again = sorted(tuple(r) for r in models.neural.score(rows, models.load_model(spark, folder, "content"))
                   .select("line_no", "prediction").collect())
    assert first == again
