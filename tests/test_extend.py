"""Deliveries added to a prepared dataset, with stops between and inside batches."""

import math
import os

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import ids
from reviewlens.operators.clean import clean_reviews
from reviewlens.operators.text import SENTIMENT_COLUMNS, sentiment_scores
from reviewlens.plans import jobs
from reviewlens.sources.feed import classify
from reviewlens.streaming import extend
from reviewlens.streaming.ingest import feed_stream


@pytest.fixture(scope="module")
def setting(spark, sf0001):
    """A prepared half of the reviews, and the feed in two delivered parts."""
    feed = spark.read.parquet(f"{sf0001}/review_feed.parquet").withColumn("part", F.ntile(2).over(ids.Window.orderBy("arrived_at", "file_name", "line_in_file"))).persist()
    return jobs.lexicon(spark, sf0001), jobs._reviews(spark, sf0001).where("line_no % 2 = 0").persist(), feed


def deliver(feed, folder, part):
    feed.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(f"{folder}/part={part}")


def rows(spark, dataset):
    return sorted(map(repr, extend.delivered_features(spark, dataset).collect()))


def test_lines_that_arrive_together_are_numbered_in_even_ranges(spark):
    df = spark.range(4000).selectExpr("timestamp '2026-01-01' as t", "sha2(string(id), 256) as name", "id")
    sizes = [r["count"] for r in ids.with_sampled_ranges(df, ["t", "name"], 8).groupBy(ids._BUCKET).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 3 * sorted(sizes)[4]
    numbered = ids.dense_index(df, ["t", "name"], "n", n_buckets=8, even=False).orderBy("name").collect()
    assert [r.n for r in numbered] == list(range(4000))
