"""Activity profiling: who reviews what, how often, and the busiest keys.

Counts are partial aggregations (combined on the map side), so a hotel or a
generic author name that holds a large share of all rows costs one small
record per task, not one hot partition. Medians use Spark's exact
``percentile``, whose buffer holds one entry per distinct count value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.text import usable_rating
from reviewlens.operators.clean import CLEAN_REVIEWS_SQL, clean_reviews

KINDS = (("hotel", "hotel_url"), ("author", "author"))


def _counts(df: DataFrame) -> DataFrame:
    parts = [df.filter(F.col(c).isNotNull())
               .groupBy(F.col(c).alias("key")).agg(F.count(F.lit(1)).alias("n"))
               .select(F.lit(kind).alias("kind"), "key", "n")
             for kind, c in KINDS]
    return parts[0].unionByName(parts[1])


def review_counts(reviews: DataFrame) -> DataFrame:
    """(kind, key, n): clean reviews per trimmed hotel and author key."""
    return _counts(clean_reviews(reviews))


def raw_counts(reviews: DataFrame) -> DataFrame:
    """(kind, key, n) over raw, untrimmed keys of all rows; NULL keys skipped."""
    return _counts(reviews)


def corpus_totals(reviews: DataFrame) -> DataFrame:
    return clean_reviews(reviews).agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.count_distinct("hotel_url").alias("unique_hotels"),
        F.count_distinct("author").alias("unique_authors"))


def distribution(counts: DataFrame) -> DataFrame:
    """Per kind: mean, median, min, max and population std of n."""
    return counts.groupBy("kind").agg(
        F.avg("n").alias("mean"),
        F.percentile(F.col("n").cast("double"), F.lit(0.5)).alias("median"),
        F.min("n").alias("min"),
        F.max("n").alias("max"),
        F.stddev_pop("n").alias("std"))


def activity_distribution(reviews: DataFrame) -> DataFrame:
    return distribution(review_counts(reviews)).select("kind", "mean", "median", "min", "max", "std")


def qualifying_entities(reviews: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Raw keys with at least ``min_reviews`` rows (HAVING on the counts)."""
    return raw_counts(reviews).filter(F.col("n") >= min_reviews)


def filter_min_activity(reviews: DataFrame, min_reviews: int = 5,
                        target_size: int | None = None) -> DataFrame:
    """Raw rows whose raw hotel and raw author both have >= min_reviews rows.

    One pass, not an iterated core. The qualifying key sets are applied as
    semi-joins; the planner broadcasts them when small. ``target_size``
    keeps the first kept rows by line_no.
    """
    q = qualifying_entities(reviews, min_reviews)
    hotels = q.filter(F.col("kind") == "hotel").select(F.col("key").alias("hotel_url"))
    authors = q.filter(F.col("kind") == "author").select(F.col("key").alias("author"))
    kept = reviews.join(hotels, "hotel_url", "left_semi").join(authors, "author", "left_semi")
    if target_size is not None:
        kept = kept.orderBy("line_no").limit(int(target_size))
    return kept


def top_keys(counts: DataFrame, k: int = 10) -> DataFrame:
    """(kind, rank, key, n): the k largest n per kind, ties by key.

    The ranking filter becomes a WindowGroupLimit, so each task ships only
    its own top k per kind before the shuffle.
    """
    w = Window.partitionBy("kind").orderBy(F.desc("n"), F.asc("key"))
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k) \
                 .select("kind", F.col("rank").cast("int").alias("rank"), "key", "n")


def top_entities(reviews: DataFrame, k: int = 10) -> DataFrame:
    return top_keys(review_counts(reviews), k)


def active_hotel_leaders(reviews: DataFrame, min_reviews: int = 5, k: int = 10) -> DataFrame:
    """The k hotels with most clean reviews among the active subset."""
    active = clean_reviews(filter_min_activity(reviews, min_reviews))
    per_hotel = active.groupBy(F.col("hotel_url").alias("hotel")).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg(F.when(usable_rating("rating"), F.col("rating"))).alias("mean_rating"))
    w = Window.orderBy(F.desc("n_reviews"), F.asc("hotel"))
    return per_hotel.orderBy(F.desc("n_reviews"), F.asc("hotel")).limit(k) \
                    .withColumn("rank", F.row_number().over(w).cast("int")) \
                    .select("rank", "hotel", "n_reviews", "mean_rating")


# The six sub-rating keys the content model and hotel summaries use, in order.
KNOWN_SUB_RATINGS = ("sleep quality", "value", "rooms", "service", "cleanliness", "location")


def sub_rating_name(key: str) -> str:
    return "rating_" + key.replace(" ", "_")


def hotel_rating_summary(reviews: DataFrame) -> DataFrame:
    clean = clean_reviews(reviews)
    aggs = [F.count(F.lit(1)).alias("n_reviews"),
            F.count_distinct("author").alias("n_authors"),
            F.avg(F.when(usable_rating("rating"), F.col("rating"))).alias("mean_rating")]
    for key in KNOWN_SUB_RATINGS:
        v = F.try_element_at("property_dict", F.lit(key))
        aggs.append(F.avg(F.when(usable_rating(v), v)).alias("mean_" + key.replace(" ", "_")))
    return clean.groupBy(F.col("hotel_url").alias("hotel")).agg(*aggs)


def _kind_stats(counts: DataFrame, kind: str, stats: tuple[str, ...]) -> list:
    """Aggregates of n restricted to one kind, for a one-row summary."""
    n = F.when(F.col("kind") == kind, F.col("n"))
    make = {
        "mean": lambda: F.avg(n), "avg": lambda: F.avg(n),
        "median": lambda: F.percentile(n.cast("double"), F.lit(0.5)),
        "min": lambda: F.min(n), "max": lambda: F.max(n),
        "std": lambda: F.stddev_pop(n), "keys": lambda: F.count(n),
    }
    return [make[s]().alias(f"{kind}_{s}") for s in stats]


def unfiltered_statistics(reviews: DataFrame, min_reviews: int = 5) -> DataFrame:
    """One row of raw-input statistics reported beside the active subset.

    Per-kind statistics come from one conditional aggregation over the
    key counts; the three one-row results are joined without a shuffle.
    """
    counts = raw_counts(reviews)
    stats = counts.agg(*_kind_stats(counts, "hotel", ("keys", "min", "max", "avg", "median")),
                       *_kind_stats(counts, "author", ("keys", "min", "max", "avg", "median")))
    totals = reviews.agg(F.count(F.lit(1)).alias("total_reviews"))
    kept = filter_min_activity(reviews, min_reviews).agg(F.count(F.lit(1)).alias("kept_reviews"))
    return totals.crossJoin(stats).crossJoin(kept).select(
        "total_reviews",
        F.col("hotel_keys").alias("unique_hotels"), F.col("author_keys").alias("unique_authors"),
        "hotel_min", "hotel_max", "hotel_avg", "hotel_median",
        "author_min", "author_max", "author_avg", "author_median", "kept_reviews")


def corpus_profile(reviews: DataFrame, k: int = 10) -> DataFrame:
    """One row: totals, per-hotel and per-author distributions, top-k lists.

    The top lists are built from at most k rows per kind, and every part is
    a one-row aggregate, so the final cross join is of single rows.
    """
    counts = review_counts(reviews)
    stat_names = ("mean", "median", "min", "max", "std")
    dist = counts.agg(*_kind_stats(counts, "hotel", stat_names), *_kind_stats(counts, "author", stat_names))
    entry = "array<struct<key:string,n:bigint>>"

    def top_list(kind):
        pairs = F.array_sort(F.collect_list(F.when(
            F.col("kind") == kind, F.struct("rank", "key", "n"))))
        return F.transform(pairs, lambda x: F.struct(x["key"].alias("key"), x["n"].alias("n"))) \
                .cast(entry).alias(f"top_{kind}s")

    tops = top_keys(counts, k).agg(top_list("hotel"), top_list("author"))
    return corpus_totals(reviews).crossJoin(dist).crossJoin(tops).select(
        "total_reviews", "unique_hotels", "unique_authors",
        *[f"{kind}_{s}" for kind in ("hotel", "author") for s in stat_names],
        "top_hotels", "top_authors")


# Reference SQL (DuckDB) for the queries above.
RAW_COUNTS_SQL = """raw_counts AS (
  SELECT 'hotel' AS kind, hotel_url AS key, count(*) AS n FROM reviews WHERE hotel_url IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'author', author, count(*) FROM reviews WHERE author IS NOT NULL GROUP BY 2)"""

CLEAN_COUNTS_SQL = f"""{CLEAN_REVIEWS_SQL},
counts AS (
  SELECT 'hotel' AS kind, hotel_url AS key, count(*) AS n FROM clean GROUP BY 2
  UNION ALL
  SELECT 'author', author, count(*) FROM clean GROUP BY 2)"""

REVIEW_COUNTS_SQL = f"WITH {CLEAN_COUNTS_SQL} SELECT kind, key, n FROM counts"

CORPUS_TOTALS_SQL = f"""WITH {CLEAN_REVIEWS_SQL}
SELECT count(*) AS total_reviews, count(DISTINCT hotel_url) AS unique_hotels,
       count(DISTINCT author) AS unique_authors FROM clean"""

ACTIVITY_DISTRIBUTION_SQL = f"""WITH {CLEAN_COUNTS_SQL}
SELECT kind, avg(n) AS mean, median(n::DOUBLE) AS median, min(n) AS min, max(n) AS max,
       stddev_pop(n) AS std FROM counts GROUP BY kind"""

QUALIFYING_ENTITIES_SQL = f"WITH {RAW_COUNTS_SQL} SELECT kind, key, n FROM raw_counts WHERE n >= 5"

FILTER_MIN_ACTIVITY_SQL = f"""WITH {RAW_COUNTS_SQL}
SELECT line_no FROM reviews r
WHERE r.hotel_url IN (SELECT key FROM raw_counts WHERE kind = 'hotel' AND n >= 5)
  AND r.author IN (SELECT key FROM raw_counts WHERE kind = 'author' AND n >= 5)"""

TOP_ENTITIES_SQL = f"""WITH {CLEAN_COUNTS_SQL}
SELECT kind, rank::INTEGER AS rank, key, n FROM (
  SELECT *, row_number() OVER (PARTITION BY kind ORDER BY n DESC, key COLLATE "binary" ASC) AS rank FROM counts)
WHERE rank <= 10"""

ACTIVE_HOTEL_LEADERS_SQL = f"""WITH {RAW_COUNTS_SQL},
reviews_active AS (
  SELECT * FROM reviews r
  WHERE r.hotel_url IN (SELECT key FROM raw_counts WHERE kind = 'hotel' AND n >= 5)
    AND r.author IN (SELECT key FROM raw_counts WHERE kind = 'author' AND n >= 5)),
{CLEAN_REVIEWS_SQL.replace('FROM reviews)', 'FROM reviews_active)')},
per AS (SELECT hotel_url AS hotel, count(*) AS n_reviews,
               avg(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating END) AS mean_rating
        FROM clean GROUP BY 1)
SELECT rank::INTEGER AS rank, hotel, n_reviews, mean_rating FROM (
  SELECT *, row_number() OVER (ORDER BY n_reviews DESC, hotel ASC) AS rank FROM per)
WHERE rank <= 10"""

HOTEL_RATING_SUMMARY_SQL = f"""WITH {CLEAN_REVIEWS_SQL}
SELECT hotel_url AS hotel, count(*) AS n_reviews, count(DISTINCT author) AS n_authors,
  avg(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating END) AS mean_rating,
""" + ",\n".join(
    f"  avg(CASE WHEN NOT isnan(property_dict['{k}']) THEN property_dict['{k}'] END) AS mean_{k.replace(' ', '_')}"
    for k in KNOWN_SUB_RATINGS) + "\nFROM clean GROUP BY 1"

ACTIVE_SUBSET_REPORT_SQL = f"""WITH {RAW_COUNTS_SQL},
st AS (SELECT kind, min(n) AS mn, max(n) AS mx, avg(n) AS av, median(n::DOUBLE) AS md, count(*) AS k
       FROM raw_counts GROUP BY kind)
SELECT (SELECT count(*) FROM reviews) AS total_reviews,
  coalesce((SELECT k FROM st WHERE kind = 'hotel'), 0) AS unique_hotels,
  coalesce((SELECT k FROM st WHERE kind = 'author'), 0) AS unique_authors,
  (SELECT mn FROM st WHERE kind = 'hotel') AS hotel_min, (SELECT mx FROM st WHERE kind = 'hotel') AS hotel_max,
  (SELECT av FROM st WHERE kind = 'hotel') AS hotel_avg, (SELECT md FROM st WHERE kind = 'hotel') AS hotel_median,
  (SELECT mn FROM st WHERE kind = 'author') AS author_min, (SELECT mx FROM st WHERE kind = 'author') AS author_max,
  (SELECT av FROM st WHERE kind = 'author') AS author_avg, (SELECT md FROM st WHERE kind = 'author') AS author_median,
  (SELECT count(*) FROM reviews r
    WHERE r.hotel_url IN (SELECT key FROM raw_counts WHERE kind = 'hotel' AND n >= 5)
      AND r.author IN (SELECT key FROM raw_counts WHERE kind = 'author' AND n >= 5)) AS kept_reviews"""

CORPUS_REPORT_SQL = f"""WITH {CLEAN_COUNTS_SQL},
st AS (SELECT kind, avg(n) AS mean, median(n::DOUBLE) AS median, min(n) AS mn, max(n) AS mx,
              stddev_pop(n) AS std FROM counts GROUP BY kind),
ranked AS (SELECT *, row_number() OVER (PARTITION BY kind ORDER BY n DESC, key COLLATE "binary") AS r FROM counts),
tops AS (SELECT kind, list({{'key': key, 'n': n}} ORDER BY r) AS top FROM ranked WHERE r <= 10 GROUP BY kind),
tot AS (SELECT count(*) AS total_reviews, count(DISTINCT hotel_url) AS unique_hotels,
               count(DISTINCT author) AS unique_authors FROM clean)
SELECT tot.*,
  h.mean AS hotel_mean, h.median AS hotel_median, h.mn AS hotel_min, h.mx AS hotel_max, h.std AS hotel_std,
  a.mean AS author_mean, a.median AS author_median, a.mn AS author_min, a.mx AS author_max, a.std AS author_std,
  coalesce((SELECT top FROM tops WHERE kind = 'hotel'), []) AS top_hotels,
  coalesce((SELECT top FROM tops WHERE kind = 'author'), []) AS top_authors
FROM tot LEFT JOIN st h ON h.kind = 'hotel' LEFT JOIN st a ON a.kind = 'author'"""
