"""Preparation, delivery merge and line files against their parts and small cases."""

import json

from reviewlens.operators import quality

REVIEW = "line_no long, hotel_url string, author string, date string, rating double, title string, text string, property_dict map<string,double>"
FEED = "feed_id long, file_name string, line_in_file long, arrived_at timestamp, line string"


def _line(**changes):
    """A made-up review as a delivered line."""
    return json.dumps({"hotel_url": "h", "author": "a", "date": None, "rating": 4, "title": "t", "text": "x", "property_dict": {"value": 1.0}} | changes)


def test_merge_adds_each_new_review_once(spark):
    corpus = spark.createDataFrame([(1, " h", "a", None, 4.0, "t", "x ", {"value": 1.0}), (2, "h", "a", None, 4.0, "t", "x", {"value": 1.0})], REVIEW)
    feed = spark.sql("SELECT timestamp'2026-01-01' AS at").crossJoin(spark.createDataFrame(
        [(1, _line()), (2, _line(text="new")), (3, _line(text=" new")), (4, _line(author="A")), (5, _line(rating=None)),
         (6, _line(property_dict={"value": 1.0, "x": "no number"})), (7, "{}"), (8, None), (9, _line(date="")), (10, _line(author="null"))], "feed_id long, line string")) \
        .selectExpr("feed_id", "'f' AS file_name", "20 - feed_id AS line_in_file", "at AS arrived_at", "line")
    merged = quality.merge_deliveries(corpus, feed)
    assert sorted((r.source, r.id) for r in merged.collect()) == [("corpus", 1), ("corpus", 2), *[("delivery", i) for i in (3, 4, 5, 9)]]
    again = merged.withColumnRenamed("id", "line_no").drop("source")
    assert quality.merge_deliveries(again, feed).where("source = 'delivery'").count() == 0
