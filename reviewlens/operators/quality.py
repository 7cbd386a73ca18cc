"""Data-quality and trend reports over clean reviews.

- ``duplicate_reviews`` finds verbatim repeats (same trimmed hotel and
  author, date, title, text, rating and sub-ratings). Each group is reduced
  to its first line and size by a partial aggregation, then joined back to
  label every copy; no group is ever collected into one row or one task,
  and adaptive execution splits the join if one group is very large.
- ``hotel_rating_trend`` gives per hotel and calendar quarter the number of
  rated reviews with a parseable date and their mean rating.
- ``author_rating_bias`` measures how far each active author rates above or
  below the hotels' mean ratings, the offset a bias-corrected score removes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.dates import parse_review_date
from reviewlens.functions.text import strip_ws, usable_rating
from reviewlens.operators.clean import CLEAN_REVIEWS_SQL, clean_reviews
from reviewlens.sources.feed import classify

# Fields that make two reviews copies of each other.
COPY_FIELDS = ("hotel_url", "author", "date", "title", "text", "rating", "_props")


def _copy_key(df: DataFrame) -> DataFrame:
    # Maps cannot be grouped on; their entries sorted by key can.
    return df.withColumn("_props", F.array_sort(F.map_entries("property_dict")))


def duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """(line_no, first_line_no, n_copies) for every clean review that has a
    verbatim copy; the first line of a group lists itself as first."""
    keyed = _copy_key(clean_reviews(reviews))
    groups = keyed.groupBy(*COPY_FIELDS).agg(F.min("line_no").alias("first_line_no"),
                                             F.count(F.lit(1)).alias("n_copies")) \
        .filter(F.col("n_copies") > 1)
    return keyed.join(groups, [keyed[c].eqNullSafe(groups[c]) for c in COPY_FIELDS]) \
        .select(keyed["line_no"], "first_line_no", "n_copies")


REVIEW_FIELDS = ("hotel_url", "author", "date", "rating", "title", "text", "property_dict")


def review_digest() -> Column:
    """SHA-256 of what makes two reviews the same: trimmed strings, the rating
    and the numbers of the sub-ratings in key order. NaN counts as null."""
    number = lambda v: F.when(usable_rating(v), v + F.lit(0.0))  # -0.0 equals 0.0
    strings = [strip_ws(c) for c in ("hotel_url", "author", "date", "title", "text")]
    subs = F.array_sort(F.map_entries(F.map_filter("property_dict", lambda k, v: usable_rating(v))))
    fields = F.struct(*[s.alias(f"s{i}") for i, s in enumerate(strings)], number(F.col("rating")).alias("rating"),
                      F.transform(subs, lambda e: F.struct(e["key"].alias("k"), number(e["value"]).alias("v"))).alias("subs"))
    return F.sha2(F.to_json(fields), 256)


def merge_deliveries(reviews: DataFrame, feed: DataFrame) -> DataFrame:
    """The corpus and each delivered review it lacks, once: source (``corpus``
    or ``delivery``), id (line_no or feed_id) and the review as it was written.

    Of equal deliveries the first to arrive is added. Only digests and keys are
    shuffled to find these; texts are joined by id afterwards.
    """
    kept = classify(feed).where("outcome = 'kept'")
    first = kept.select(review_digest().alias("digest"), "feed_id", F.struct("arrived_at", "file_name", "line_in_file", "feed_id").alias("at")) \
        .groupBy("digest").agg(F.min_by("feed_id", "at").alias("feed_id"))
    known = reviews.select(review_digest().alias("digest")).distinct()
    added = first.join(known, "digest", "left_anti").select("feed_id")
    return reviews.select(F.lit("corpus").alias("source"), F.col("line_no").alias("id"), *REVIEW_FIELDS).unionByName(
        kept.join(added, "feed_id", "left_semi").select(F.lit("delivery").alias("source"), F.col("feed_id").alias("id"), *REVIEW_FIELDS))


def hotel_rating_trend(reviews: DataFrame) -> DataFrame:
    """(hotel, quarter, n_reviews, mean_rating) over rated, dated clean reviews."""
    c = clean_reviews(reviews).withColumn("_d", parse_review_date("date"))
    rated = c.filter(usable_rating("rating") & F.col("_d").isNotNull())
    return rated.groupBy(F.col("hotel_url").alias("hotel"),
                         F.to_date(F.date_trunc("quarter", "_d")).alias("quarter")) \
        .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("rating").alias("mean_rating"))


def author_rating_bias(reviews: DataFrame, min_reviews: int = 5) -> DataFrame:
    """(author, n_reviews, mean_rating, bias) for authors with at least
    ``min_reviews`` rated clean reviews; bias is the mean of (rating minus
    the hotel's mean rating over all its rated clean reviews).

    Hotel means are one partial aggregation joined back on the hotel key
    (adaptive execution splits a very large hotel's partition); the author
    aggregation is partial as well.
    """
    rated = clean_reviews(reviews).filter(usable_rating("rating"))
    hotel_mean = rated.groupBy("hotel_url").agg(F.avg("rating").alias("_hotel_mean"))
    dev = rated.join(hotel_mean, "hotel_url").withColumn("_dev", F.col("rating") - F.col("_hotel_mean"))
    return dev.groupBy("author").agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("rating").alias("mean_rating"),
                                     F.avg("_dev").alias("bias")) \
        .filter(F.col("n_reviews") >= min_reviews)


# Reference SQL (DuckDB).
from reviewlens.operators.clean import PARSE_DATES_SQL

DUPLICATE_REVIEWS_SQL = f"""WITH {CLEAN_REVIEWS_SQL},
k AS (SELECT *, list_sort(map_entries(property_dict)) AS props FROM clean),
g AS (SELECT hotel_url, author, date, title, text, rating, props, min(line_no) AS first_line_no, count(*) AS n_copies
      FROM k GROUP BY ALL HAVING count(*) > 1)
SELECT k.line_no, g.first_line_no, g.n_copies FROM k JOIN g
  ON k.hotel_url IS NOT DISTINCT FROM g.hotel_url AND k.author IS NOT DISTINCT FROM g.author
 AND k.date IS NOT DISTINCT FROM g.date AND k.title IS NOT DISTINCT FROM g.title
 AND k.text IS NOT DISTINCT FROM g.text AND k.rating IS NOT DISTINCT FROM g.rating
 AND k.props IS NOT DISTINCT FROM g.props"""

HOTEL_RATING_TREND_SQL = f"""WITH {CLEAN_REVIEWS_SQL},
d AS ({PARSE_DATES_SQL})
SELECT c.hotel_url AS hotel, date_trunc('quarter', d.review_date)::DATE AS quarter, count(*) AS n_reviews,
       avg(c.rating) AS mean_rating
FROM clean c JOIN d USING (line_no)
WHERE c.rating IS NOT NULL AND NOT isnan(c.rating) AND d.review_date IS NOT NULL
GROUP BY 1, 2"""

AUTHOR_RATING_BIAS_SQL = f"""WITH {CLEAN_REVIEWS_SQL},
r AS (SELECT * FROM clean WHERE rating IS NOT NULL AND NOT isnan(rating)),
h AS (SELECT hotel_url, avg(rating) AS hm FROM r GROUP BY hotel_url)
SELECT author, count(*) AS n_reviews, avg(rating) AS mean_rating, avg(rating - hm) AS bias
FROM r JOIN h USING (hotel_url) GROUP BY author HAVING count(*) >= 5"""
