"""Stored rating models: the same values at every reload, and no fitting while scoring."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from reviewlens.plans import jobs, scoring
from reviewlens.sources.tables import read_table


@pytest.fixture(scope="module")
def store(spark, sf0001):
    path = scoring.new_store(spark, sf0001)
    scoring.fit_hotel_forest(spark, path, "first")
    return path


def _values(df, key):
    return {(r[key], r.model): r.prediction for r in df.collect()}


def test_reloaded_models_repeat_their_stored_errors(spark, sf0001, store):
    rows = scoring.compare_stored_models(spark, sf0001, store).orderBy("rank").collect()
    assert {r.model for r in rows} == {*scoring.KINDS, "forest"}
    rated = spark.read.parquet(f"{store}/first/reviews").where("rating is not null and not isnan(rating)").count()
    for i, r in enumerate(rows, 1):
        assert r["rank"] == i and r.n == math.ceil(0.2 * rated) and r.mae <= r.rmse
        assert r.stored_rmse == pytest.approx(r.rmse, rel=1e-9)
        assert (r.epoch is None) == (r.model == "forest")


def test_each_kind_takes_its_best_run(spark, tmp_path):
    for run in [("deep", "a", 3, 0.5), ("deep", "b", 2, 0.4), ("content", "a", 1, 0.6)]:
        scoring._record(spark, str(tmp_path), [run])
    assert {(r.kind, r.run_id, r.epoch) for r in scoring.best_runs(spark, str(tmp_path)).collect()} == {("deep", "b", 2), ("content", "a", 1)}


def test_every_clean_review_is_scored_by_each_model(spark, sf0001, store):
    found = _values(scoring.score_reviews(spark, sf0001, store), "line_no")
    lines = {r.line_no for r in jobs._clean(spark, sf0001).select("line_no").collect()}
    assert found.keys() == {(n, kind) for n in lines for kind in scoring.KINDS}
    assert all(math.isfinite(v) for v in found.values())


def test_a_review_is_scored_alike_alone_and_among_others(spark, sf0001, store):
    cleaned, lex = jobs._clean(spark, sf0001), jobs.lexicon(spark, sf0001)
    every = _values(scoring.predict_ratings(cleaned, lex, store), "line_no")
    first = cleaned.agg(F.min("line_no")).first()[0]
    alone = _values(scoring.predict_ratings(cleaned.where(F.col("line_no") == first), lex, store), "line_no")
    assert alone == pytest.approx({k: v for k, v in every.items() if k[0] == first}, rel=1e-9)
    assert len(alone) == len(scoring.KINDS)


def test_unknown_author_gets_the_training_mean_and_nulls_are_scored(spark, sf0001, store):
    # A review made up for the test, with nothing but its keys.
    schema = read_table(spark, sf0001, "reviews").schema
    row = {"line_no": 1, "hotel_url": "https://hotels.example/none", "author": "Nobody Known"}
    review = spark.createDataFrame([tuple(row.get(f.name) for f in schema)], schema)
    found = _values(scoring.predict_ratings(review, jobs.lexicon(spark, sf0001), store), "line_no")
    assert found[1, "collaborative"] == spark.read.parquet(f"{store}/first/state").first().collaborative
    assert len(found) == len(scoring.KINDS) and all(math.isfinite(v) for v in found.values())
