"""Cleaning: trimming, identity filtering, ratings, dates and lengths.

A *clean review* is a raw review whose hotel_url and author, after trimming
Unicode white space, identify a hotel and a known reviewer. Every per-review
job downstream works on clean reviews; the raw strings of title and text are
kept so the text jobs can decide themselves how to treat them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.dates import parse_review_date
from reviewlens.functions.text import (clip_rating, code_points, strip_ws,
                                       usable_identity, usable_rating)


def trim_fields(reviews: DataFrame) -> DataFrame:
    """Identity and text fields without leading or trailing white space."""
    return reviews.select(
        "line_no",
        strip_ws("hotel_url").alias("hotel_url"),
        strip_ws("author").alias("author"),
        strip_ws("title").alias("title"),
        strip_ws("text").alias("text"),
    )


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """All review columns, keys trimmed, rows without a usable identity dropped."""
    trimmed = reviews.withColumn("hotel_url", strip_ws("hotel_url")) \
                     .withColumn("author", strip_ws("author"))
    return trimmed.filter(usable_identity("author", "hotel_url"))


def filter_identities(reviews: DataFrame) -> DataFrame:
    """line_no with the trimmed keys of every clean review."""
    return clean_reviews(reviews).select("line_no", "hotel_url", "author")


def rated(clean: DataFrame) -> DataFrame:
    """Rows with a usable rating, the rating clipped into [1, 5]."""
    return clean.filter(usable_rating("rating")) \
                .withColumn("rating", clip_rating("rating"))


def clean_ratings(reviews: DataFrame) -> DataFrame:
    return rated(clean_reviews(reviews)).select("line_no", "rating")


def parse_dates(reviews: DataFrame) -> DataFrame:
    """Every raw row with its parsed review date (NULL when unparseable)."""
    return reviews.select("line_no", parse_review_date("date").alias("review_date"))


def with_lengths(clean: DataFrame) -> DataFrame:
    return clean.withColumn("text_length", code_points("text")) \
                .withColumn("title_length", code_points("title"))


def text_lengths(reviews: DataFrame) -> DataFrame:
    return with_lengths(clean_reviews(reviews)).select("line_no", "text_length", "title_length")


# Clean reviews in SQL (DuckDB dialect), the shared start of the reference SQL
# of the queries below and in the other operator modules.
WS_SQL = r"[\x{09}-\x{0D}\x{85}\p{Z}]"
CLEAN_REVIEWS_SQL = rf"""
clean AS (
  SELECT * FROM (
    SELECT * REPLACE (
      regexp_replace(hotel_url, '^{WS_SQL}+|{WS_SQL}+$', '', 'g') AS hotel_url,
      regexp_replace(author, '^{WS_SQL}+|{WS_SQL}+$', '', 'g') AS author)
    FROM reviews)
  WHERE author IS NOT NULL AND author NOT IN ('', '/undefined', 'null')
    AND hotel_url IS NOT NULL AND hotel_url <> '')"""

TRIM_FIELDS_SQL = rf"""
SELECT line_no,
  regexp_replace(hotel_url, '^{WS_SQL}+|{WS_SQL}+$', '', 'g') AS hotel_url,
  regexp_replace(author, '^{WS_SQL}+|{WS_SQL}+$', '', 'g') AS author,
  regexp_replace(title, '^{WS_SQL}+|{WS_SQL}+$', '', 'g') AS title,
  regexp_replace(text, '^{WS_SQL}+|{WS_SQL}+$', '', 'g') AS text
FROM reviews"""

FILTER_IDENTITIES_SQL = f"WITH {CLEAN_REVIEWS_SQL} SELECT line_no, hotel_url, author FROM clean"

CLEAN_RATINGS_SQL = f"""WITH {CLEAN_REVIEWS_SQL}
SELECT line_no, least(greatest(rating, 1.0), 5.0) AS rating FROM clean
WHERE rating IS NOT NULL AND NOT isnan(rating)"""

TEXT_LENGTHS_SQL = rf"""WITH {CLEAN_REVIEWS_SQL}
SELECT line_no,
  length(coalesce(regexp_replace(text, '^{WS_SQL}+|{WS_SQL}+$', '', 'g'), ''))::BIGINT AS text_length,
  length(coalesce(regexp_replace(title, '^{WS_SQL}+|{WS_SQL}+$', '', 'g'), ''))::BIGINT AS title_length
FROM clean"""

PARSE_DATES_SQL = rf"""
WITH d AS (SELECT line_no, regexp_replace(date, '^{WS_SQL}+|{WS_SQL}+$', '', 'g') AS s FROM reviews)
SELECT line_no, CASE
  WHEN regexp_full_match(s, '\d{{4}}-\d{{2}}-\d{{2}}') THEN try_strptime(s, '%Y-%m-%d')
  WHEN regexp_full_match(s, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}') THEN try_strptime(s, '%Y-%m-%dT%H:%M:%S')
  WHEN regexp_full_match(s, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}') THEN try_strptime(s, '%Y-%m-%d %H:%M')
  END AS review_date
FROM d"""
