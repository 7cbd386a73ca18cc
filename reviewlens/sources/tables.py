"""Reading the named Parquet tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables a dataset folder holds, one Parquet file or folder each.
REVIEW_TABLES = ("reviews", "review_feed", "rating_predictions", "training_history")
WORD_TABLES = ("aspect_terms", "sentiment_lexicon", "sentiment_modifiers",
               "stop_words", "lemma_forms")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """``<base>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def reviews(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "reviews")
