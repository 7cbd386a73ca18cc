"""Recommending hotels to authors by content, and measuring recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import items, similarity
from reviewlens.operators import models as M
from reviewlens.operators.ids import dense_index
from reviewlens.plans import jobs, modeling
from reviewlens.session import run_folder
from reviewlens.sources.reports import write_table


def recommend_like(vectors: DataFrame, pairs: DataFrame, seen: DataFrame, k: int = 10, good: float = 4.0) -> DataFrame:
    """(author_id, rank, hotel_id, score): per author the k hotels not in ``seen``
    that are most like the hotels rated ``good`` or better.

    An author's taste is the mean of these hotels' ``vectors`` (id, vec); score is its
    cosine similarity with a hotel, 0 for vectors of zeros. Authors without such a
    hotel get no rows. Equal scores, to 9 places, go by hotel id.
    """
    width = F.size("vec")
    liked = pairs.where(F.col("rating") >= good).select("author_id", F.col("hotel_id").alias("id")).join(vectors, "id")
    tastes = liked.select("author_id", F.posexplode("vec")).groupBy("author_id", "pos").agg(F.avg("col").alias("mean")) \
        .groupBy("author_id").agg(F.array_sort(F.collect_list(F.struct("pos", "mean"))).alias("m")) \
        .select(F.col("author_id").alias("id"), F.transform("m", lambda x: x["mean"]).alias("vec"))
    as_factors = lambda df: similarity.unit_length(df).where(width > 0).select("id", F.col("vec").alias("features"))
    return M.recommend(as_factors(tastes), as_factors(vectors), seen, k, places=similarity.ROUND_PLACES)


def content_recommendations(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Ten hotels per author by the likeness of their profiles to well-rated ones."""
    profiles = write_table(jobs.hotel_profiles(spark, base), run_folder(spark, "hotel_profiles"))
    encoded = write_table(jobs._encoded(spark, base).select("author_id", "hotel_id", "rating"), run_folder(spark, "encoded"))
    vectors = similarity.standardized_vectors(profiles, width=len(items.PROFILE_FEATURES))
    return recommend_like(vectors, items.pair_ratings(encoded), encoded.select("author_id", "hotel_id"), k)


def hide_last_hotel(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(training rows, hidden pairs): each author's hotel of the largest line_no is
    hidden with all of the author's rows for it, if the author has another hotel."""
    hotels = rows.groupBy("user_idx", "hotel_idx").agg(F.max("line_no").alias("last"))
    hidden = hotels.groupBy("user_idx").agg(F.max_by("hotel_idx", "last").alias("hotel_idx"), F.count(F.lit(1)).alias("n")) \
        .where("n > 1").drop("n")
    return rows.join(hidden, ["user_idx", "hotel_idx"], "left_anti"), hidden


def popularity_ranks(train: DataFrame, hidden: DataFrame) -> DataFrame:
    """(user_idx, rank) of each hidden hotel among hotels by number of training rows.

    Its place among all hotels, less the author's own hotels before it, is its
    rank, so no list per author is made. Hotels without training rows have none.
    """
    counts = train.groupBy("hotel_idx").agg((-F.count(F.lit(1))).alias("n"))
    places = dense_index(counts, ["n", "hotel_idx"], "place", even=False).select("hotel_idx", "place")
    target = hidden.join(places, "hotel_idx").select("user_idx", F.col("place").alias("target"))
    own = train.select("user_idx", "hotel_idx").distinct().join(places, "hotel_idx").select("user_idx", "place")
    return target.join(own, "user_idx").groupBy("user_idx", "target").agg(F.count_if(F.col("place") < F.col("target")).alias("before")) \
        .select("user_idx", (F.col("target") - F.col("before") + 1).alias("rank"))


def evaluate_recommendations(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """(method, n_authors, hit_rate, mrr): how often and how high the first k
    recommendations hold a hotel hidden from the author's history."""
    rows = write_table(modeling.interaction_rows(spark, base).select("line_no", "user_idx", "hotel_idx", "label"), run_folder(spark, "interactions"))
    train, hidden = hide_last_hotel(rows)
    train, hidden = write_table(train, run_folder(spark, "history")), write_table(hidden, run_folder(spark, "hidden"))
    popular = popularity_ranks(train, hidden)
    ranks = popular.select(F.lit("popularity").alias("method"), "user_idx", "rank")
    if hidden.limit(1).count():
        model, mean = M.fit_collaborative(train)
        authors, hotels = M.store_factors(model, run_folder(spark, "holdout_factors"), mean)
        asked = spark.read.parquet(authors).join(hidden.select(F.col("user_idx").alias("id")), "id", "left_semi")
        top = M.recommend(asked, spark.read.parquet(hotels),
                          train.select(F.col("user_idx").alias("author_id"), F.col("hotel_idx").alias("hotel_id")), k)
        found = top.join(hidden.select(F.col("user_idx").alias("author_id"), F.col("hotel_idx").alias("hotel_id")), ["author_id", "hotel_id"])
        ranks = ranks.unionByName(found.select(F.lit("collaborative").alias("method"), F.col("author_id").alias("user_idx"), F.col("rank").cast("long").alias("rank")))
    methods = spark.range(2).select(F.when(F.col("id") == 0, "popularity").otherwise("collaborative").alias("method"))
    sums = ranks.where(F.col("rank") <= k).groupBy("method").agg(F.count(F.lit(1)).alias("hits"), F.sum(1 / F.col("rank")).alias("r"))
    n = hidden.agg(F.count(F.lit(1))).scalar()
    share = lambda c: F.when(F.col("n_authors") > 0, F.coalesce(F.col(c), F.lit(0)) / F.col("n_authors"))
    return methods.join(sums, "method", "left").withColumn("n_authors", n) \
        .select("method", "n_authors", share("hits").alias("hit_rate"), share("r").alias("mrr"))
