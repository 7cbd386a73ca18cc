"""Model quality laws on held-out rows of the sf0.01 tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import items, models
from reviewlens.plans import jobs, modeling


def _rmse(df, pred="prediction", label="label"):
    return df.agg(F.sqrt(F.avg((F.col(pred) - F.col(label)) ** 2))).first()[0]


@pytest.fixture(scope="module")
def content_truth(spark, sf001):
    rows = modeling.content_rows(spark, sf001)
    train, val = models.split(rows)
    mean = models.mean_label(train)
    base = val.agg(F.sqrt(F.avg((F.lit(mean) - F.col("label")) ** 2))).first()[0]
    return rows.select("line_no", "label"), base


def test_content_model_beats_mean_predictor(spark, sf001, content_truth):
    truth, base = content_truth
    pred = modeling.content_rating_model(spark, sf001).join(truth, "line_no")
    assert pred.count() == math.ceil(0.2 * truth.count())
    assert _rmse(pred) <= 0.95 * base


def test_collaborative_beats_mean_predictor(spark, sf001):
    r = modeling.collaborative_holdout_evaluation(spark, sf001).first()
    assert r.n_validation == math.ceil(0.2 * (r.n_train + r.n_validation))
    assert r.model_rmse <= r.baseline_rmse


def test_hybrid_is_no_worse_than_its_bases(spark, sf001, content_truth):
    truth, base = content_truth
    hybrid = _rmse(modeling.hybrid_model(spark, sf001).join(truth, "line_no"))
    content = _rmse(modeling.content_rating_model(spark, sf001).join(truth, "line_no"))
    collab = _rmse(modeling.collaborative_model(spark, sf001).join(truth, "line_no"))
    assert hybrid <= 1.02 * min(content, collab)
    assert hybrid <= 0.95 * base


def test_training_history_laws(spark, sf001):
    h = modeling.fit_with_validation(spark, sf001).orderBy("epoch").collect()
    lrs = [r.lr for r in h]
    assert all(b <= a for a, b in zip(lrs, lrs[1:]))
    assert [r.epoch for r in h] == list(range(1, len(h) + 1))


def test_forest_beats_mean_target_on_held_out_hotels(spark, sf001):
    encoded = jobs._encoded(spark, sf001)
    profiles = items.hotel_profiles(items.review_vectors(encoded, jobs.lexicon(spark, sf001))).checkpoint()
    training = items.hotel_training_set(profiles, items.hotel_targets(items.pair_ratings(encoded))) \
        .withColumnRenamed("hotel_id", "line_no")
    train, held = models.split(training, 0.2, seed=42)
    train, held = train.withColumnRenamed("line_no", "hotel_id"), held.withColumnRenamed("line_no", "hotel_id")
    forest = models.fit_forest(train)
    scored = models.forest_scores(forest, held.select("hotel_id", "profile")).join(held, "hotel_id")
    mean = train.agg(F.avg("target")).first()[0]
    base = held.agg(F.sqrt(F.avg((F.lit(mean) - F.col("target")) ** 2))).first()[0]
    assert _rmse(scored, label="target") <= base
