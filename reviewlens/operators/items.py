"""Author-hotel rating structure: pair means, sparse matrix, hotel targets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.lexicon import Lexicon
from reviewlens.functions.text import usable_rating
from reviewlens.operators.features import imputed_sub_ratings
from reviewlens.operators.ids import ENCODED_SQL
from reviewlens.operators.text import SENTIMENT_COLUMNS, processed_tokens, with_sentiment

# The 14 entries of a review's profile vector, in order.
PROFILE_FEATURES = ("rating_sleep_quality", "rating_value", "rating_rooms", "rating_service",
                    "rating_cleanliness", "rating_location") + SENTIMENT_COLUMNS


def pair_ratings(encoded: DataFrame) -> DataFrame:
    """Mean rating and count per (author_id, hotel_id), unclipped."""
    return encoded.filter(usable_rating("rating")).groupBy("author_id", "hotel_id").agg(
        F.avg("rating").alias("rating"), F.count(F.lit(1)).alias("n"))


def rating_matrix(pairs: DataFrame) -> DataFrame:
    """One map hotel_id -> mean rating per author; unrated hotels absent.

    The input is already one row per pair, so an author's map holds at most
    one entry per hotel.
    """
    return pairs.groupBy("author_id").agg(
        F.map_from_entries(F.collect_list(F.struct("hotel_id", "rating"))).alias("ratings"))


def hotel_targets(pairs: DataFrame, min_raters: int = 5) -> DataFrame:
    """Mean of per-author means for hotels with more than ``min_raters`` raters."""
    return pairs.groupBy("hotel_id").agg(
        F.count(F.lit(1)).alias("n_raters"), F.avg("rating").alias("target")) \
        .filter(F.col("n_raters") > min_raters)


def review_vectors(encoded: DataFrame, lex: Lexicon) -> DataFrame:
    """Encoded clean reviews plus ``features``: the 14-entry profile vector
    (six mean-imputed sub-ratings, then text and title sentiment)."""
    with_subs = encoded.select("*", *imputed_sub_ratings(encoded))
    scored = with_sentiment(processed_tokens(with_subs, lex), lex)
    return scored.withColumn("features", F.array(*[F.col(c).cast("double") for c in PROFILE_FEATURES]))


def hotel_profiles(vectors: DataFrame, col: str = "features", key: str = "hotel_id") -> DataFrame:
    """(key, profile, n_reviews): entry-wise mean per hotel.

    The mean of each entry is a partial aggregation, so a hotel holding a
    large share of the reviews is summed inside each task before the
    shuffle. An entry null on every review of a hotel stays null.
    """
    width = len(PROFILE_FEATURES)
    agg = vectors.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_reviews"), *[F.avg(F.col(col)[i]).alias(f"_m{i}") for i in range(width)])
    return agg.select(key, F.array(*[f"_m{i}" for i in range(width)]).alias("profile"), "n_reviews")


def hotel_training_set(profiles: DataFrame, targets: DataFrame) -> DataFrame:
    """Profiles of hotels that have a target, with the target."""
    return profiles.join(targets.select("hotel_id", "target"), "hotel_id").select("hotel_id", "profile", "target")


PAIRS_SQL = f"""{ENCODED_SQL},
pairs AS (SELECT author_id, hotel_id, avg(rating) AS rating, count(*) AS n FROM encoded
          WHERE rating IS NOT NULL AND NOT isnan(rating) GROUP BY 1, 2)"""

PAIR_RATINGS_SQL = f"WITH {PAIRS_SQL} SELECT author_id, hotel_id, rating, n FROM pairs"

RATING_MATRIX_SQL = f"WITH {PAIRS_SQL} SELECT author_id, map(list(hotel_id), list(rating)) AS ratings FROM pairs GROUP BY author_id"

HOTEL_TARGETS_SQL = f"""WITH {PAIRS_SQL}
SELECT hotel_id, count(*) AS n_raters, avg(rating) AS target FROM pairs GROUP BY hotel_id HAVING count(*) > 5"""


# Reference SQL (DuckDB) for profiles, the hotel training set and exact
# neighbours, on top of the sentiment SQL.
from reviewlens.operators.features import _sql_sub
from reviewlens.operators.activity import KNOWN_SUB_RATINGS
from reviewlens.operators.text import SENTIMENT_TOKENS_SQL

PROFILES_SQL = f"""{SENTIMENT_TOKENS_SQL},
hid AS (SELECT hotel_url, row_number() OVER (ORDER BY min(line_no)) - 1 AS hotel_id FROM clean GROUP BY hotel_url),
aid AS (SELECT author, row_number() OVER (ORDER BY min(line_no)) - 1 AS author_id FROM clean GROUP BY author),
subm AS (SELECT {', '.join(f'avg({_sql_sub(k)}) AS m{i}' for i, k in enumerate(KNOWN_SUB_RATINGS))} FROM clean),
rv AS (
  SELECT h.hotel_id, [{', '.join(f'coalesce({_sql_sub(k)}, m{i})' for i, k in enumerate(KNOWN_SUB_RATINGS))},
         {', '.join('s.' + c for c in SENTIMENT_COLUMNS)}] AS f
  FROM clean c JOIN hid h USING (hotel_url) JOIN sentiment s USING (line_no), subm),
profiles AS (
  SELECT hotel_id, [{', '.join(f'avg(f[{i + 1}])' for i in range(14))}] AS profile, count(*) AS n_reviews
  FROM rv GROUP BY hotel_id),
pairs AS (
  SELECT a.author_id, h.hotel_id, avg(c.rating) AS rating FROM clean c JOIN hid h USING (hotel_url)
  JOIN aid a USING (author) WHERE c.rating IS NOT NULL AND NOT isnan(c.rating) GROUP BY 1, 2),
targets AS (SELECT hotel_id, avg(rating) AS target FROM pairs GROUP BY hotel_id HAVING count(*) > 5)"""

HOTEL_PROFILES_SQL = f"WITH {PROFILES_SQL} SELECT hotel_id, profile, n_reviews FROM profiles"

HOTEL_TRAINING_SET_SQL = f"""WITH {PROFILES_SQL}
SELECT hotel_id, profile, target FROM profiles JOIN targets USING (hotel_id)"""

SIMILAR_HOTELS_SQL = f"""WITH {PROFILES_SQL},
e AS (SELECT hotel_id, i, profile[i] AS x FROM profiles, range(1, 15) r(i)),
st AS (SELECT i, avg(x) AS m, stddev_pop(x) AS sd FROM e GROUP BY i),
z AS (SELECT hotel_id, i, CASE WHEN coalesce(sd, 0) = 0 THEN 0.0 ELSE coalesce((x - m) / sd, 0.0) END AS z
      FROM e JOIN st USING (i)),
nrm AS (SELECT hotel_id, sqrt(sum(z * z)) AS nz FROM z GROUP BY hotel_id),
u AS (SELECT hotel_id, i, CASE WHEN nz = 0 THEN 0.0 ELSE z / nz END AS u FROM z JOIN nrm USING (hotel_id)),
d AS (SELECT a.hotel_id, b.hotel_id AS neighbor_id, 1 - sum(a.u * b.u) AS distance
      FROM u a JOIN u b ON a.i = b.i AND a.hotel_id <> b.hotel_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY hotel_id ORDER BY round(distance, 9), neighbor_id) AS rank FROM d)
SELECT hotel_id, rank::INTEGER AS rank, neighbor_id, distance FROM r WHERE rank <= 5"""
