"""Dense numbering and id dictionaries.

``dense_index`` numbers rows 0..n-1 by an order without sending every row to
one task: rows are cut into equal-width value ranges of the first order
column (its bounds are scalar subqueries, so the plan stays lazy and needs
no extra job), each range is numbered by its own window, and a running sum
of the range sizes (one small row per range) gives each range its offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.text import usable_rating

_BUCKET = "_range_bucket"


def _bucket_column(df: DataFrame, first: str, n_buckets: int):
    """Range number of the first order column, monotone in its value, so
    equal values share a bucket and bucket order agrees with row order."""
    if n_buckets <= 1:
        return F.lit(0)
    bounds = df.agg(F.min(first).cast("double").alias("lo"), F.max(first).cast("double").alias("hi"))
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    width = F.greatest((hi - lo) / F.lit(n_buckets), F.lit(1e-300))
    raw = F.floor((F.col(first).cast("double") - lo) / width)
    return F.least(F.greatest(F.coalesce(raw, F.lit(0)), F.lit(0)), F.lit(n_buckets - 1)).cast("int")


def with_sampled_ranges(df: DataFrame, order_cols: list[str], n_buckets: int) -> DataFrame:
    """Add the number of each row's range, with about as many rows in each range
    however the values are spread. The ranges are cut by all order columns, so rows
    that share the first one (lines that arrive together) are split by the next.
    Their bounds come from the rows with the smallest hashes, 50 for each range."""
    place = F.struct(*order_cols)
    sample = df.select(place.alias("p")).orderBy(F.xxhash64("p"), "p").limit(50 * n_buckets).agg(F.array_sort(F.collect_list("p")).alias("s"))
    cuts = F.transform(F.sequence(F.lit(1), F.lit(n_buckets - 1)), lambda i: F.get("s", F.floor(i * F.size("s") / n_buckets).cast("int")))
    below = F.size(F.filter("_bounds", lambda b: b < place))
    return df.withColumn("_bounds", sample.select(cuts).scalar()).withColumn(_BUCKET, F.greatest(below, F.lit(0))).drop("_bounds")


def dense_index(df: DataFrame, order_cols: list[str], out_col: str = "idx",
                n_buckets: int | None = None, even: bool = True) -> DataFrame:
    """Add ``out_col`` = 0-based position of each row in ``order_cols`` order.

    Ranges have equal width if the values of the first order column, a number, are
    ``even``; else they hold about equally many rows. Rows that tie on all order
    columns get distinct but arbitrary positions, so pass a unique tie-break.
    """
    spark = df.sparkSession
    if n_buckets is None:
        n_buckets = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    if even or n_buckets == 1:
        bucketed = df.withColumn(_BUCKET, _bucket_column(df, order_cols[0], n_buckets))
    else:
        bucketed = with_sampled_ranges(df, order_cols, n_buckets)
    ranked = bucketed \
               .withColumn("_in_bucket", F.row_number().over(
                   Window.partitionBy(_BUCKET).orderBy(*order_cols)) - 1)
    # One row per range, so this window and the broadcast are bounded by n_buckets.
    sizes = ranked.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(
        Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return ranked.join(F.broadcast(offsets.select(_BUCKET, "_offset")), _BUCKET) \
                 .withColumn(out_col, (F.col("_offset") + F.col("_in_bucket")).cast("long")) \
                 .drop(_BUCKET, "_in_bucket", "_offset")


def first_seen_dictionary(df: DataFrame, key_col: str, order_col: str = "line_no") -> DataFrame:
    """(key, id, first) with ids 0.. in order of each key's first ``order_col``.

    The per-key minimum is a partial aggregation, so a key holding a large
    share of the rows is combined on the map side.
    """
    firsts = df.groupBy(key_col).agg(F.min(order_col).alias("first"))
    return dense_index(firsts, ["first"], "id", even=False) \
        .select(F.col(key_col).alias("key"), "id", "first")


def with_ids(clean: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """``rows`` (default: the clean reviews themselves) plus hotel_id and
    author_id numbered in first-seen order over ``clean``.

    The dictionaries read only the key and line columns of ``clean``. Pass
    slim ``rows`` (keys plus derived numbers) to keep wide text columns out
    of the two joins' shuffles. The joins are left to the planner: adaptive
    execution broadcasts a dictionary that turns out small and splits a hot
    key's partition.
    """
    hotels = first_seen_dictionary(clean, "hotel_url") \
        .select(F.col("key").alias("hotel_url"), F.col("id").alias("hotel_id"))
    authors = first_seen_dictionary(clean, "author") \
        .select(F.col("key").alias("author"), F.col("id").alias("author_id"))
    target = clean if rows is None else rows
    return target.join(hotels, "hotel_url").join(authors, "author")


def encode_ids(clean: DataFrame) -> DataFrame:
    return with_ids(clean).select("line_no", "hotel_id", "author_id")


def compact_ids(encoded: DataFrame) -> DataFrame:
    """user_id / item_id = rank of author_id / hotel_id among rated rows' ids."""
    rated = encoded.filter(usable_rating("rating"))
    users = dense_index(rated.select("author_id").distinct(), ["author_id"], "user_id")
    items = dense_index(rated.select("hotel_id").distinct(), ["hotel_id"], "item_id")
    return rated.join(users, "author_id").join(items, "hotel_id") \
                .select("line_no", "user_id", "item_id")


def interactions(encoded: DataFrame) -> DataFrame:
    """(user_idx, hotel_idx, rating) per rated review, with matrix dimensions.

    num_users / num_hotels are max id + 1 over all clean reviews, attached as
    scalar subqueries (no join, no driver round trip).
    """
    dims = encoded.agg((F.max("author_id") + 1).alias("u"), (F.max("hotel_id") + 1).alias("h"))
    return encoded.filter(usable_rating("rating")).select(
        "line_no",
        F.col("author_id").alias("user_idx"),
        F.col("hotel_id").alias("hotel_idx"),
        "rating",
        dims.select("u").scalar().cast("long").alias("num_users"),
        dims.select("h").scalar().cast("long").alias("num_hotels"),
    )


# Reference SQL (DuckDB).
from reviewlens.operators.clean import CLEAN_REVIEWS_SQL

ENCODED_SQL = f"""{CLEAN_REVIEWS_SQL},
hotel_ids AS (SELECT hotel_url, row_number() OVER (ORDER BY min(line_no)) - 1 AS hotel_id FROM clean GROUP BY hotel_url),
author_ids AS (SELECT author, row_number() OVER (ORDER BY min(line_no)) - 1 AS author_id FROM clean GROUP BY author),
encoded AS (SELECT c.*, h.hotel_id, a.author_id FROM clean c JOIN hotel_ids h USING (hotel_url) JOIN author_ids a USING (author))"""

ENCODE_IDS_SQL = f"WITH {ENCODED_SQL} SELECT line_no, hotel_id, author_id FROM encoded"

COMPACT_IDS_SQL = f"""WITH {ENCODED_SQL},
r AS (SELECT * FROM encoded WHERE rating IS NOT NULL AND NOT isnan(rating))
SELECT line_no, (dense_rank() OVER (ORDER BY author_id) - 1)::BIGINT AS user_id,
       (dense_rank() OVER (ORDER BY hotel_id) - 1)::BIGINT AS item_id FROM r"""

INTERACTIONS_SQL = f"""WITH {ENCODED_SQL}
SELECT line_no, author_id AS user_idx, hotel_id AS hotel_idx, rating,
  (SELECT max(author_id) + 1 FROM encoded) AS num_users, (SELECT max(hotel_id) + 1 FROM encoded) AS num_hotels
FROM encoded WHERE rating IS NOT NULL AND NOT isnan(rating)"""
