"""Rating models: data preparation, MLlib models, stores and scoring.

- Collaborative filtering is MLlib ALS (explicit ratings, rank 32). Factors
  are stored as tables and predictions are factor joins with a dot product
  in the JVM; an author or hotel unseen in training gets the training mean.
- Recommendations score every hotel an author has not reviewed, exactly,
  in blocks of authors x blocks of hotels; each block pair keeps only its
  best ``k`` per author before anything is shuffled.
- The hotel-level forest is MLlib's random forest regressor.
- Neural models (content, deep, autoencoder, fusion) come from
  ``reviewlens.operators.neural`` and are stored as binary rows with their
  scaler, epoch and validation metric.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions.text import clip_rating, usable_rating
from reviewlens.operators import neural, similarity
from reviewlens.operators.sampling import train_val_split


# ------------------------------------------------------------ rows and splits
def labelled(df: DataFrame) -> DataFrame:
    """Rows with a usable rating; ``label`` is the rating clipped to [1, 5]."""
    return df.filter(usable_rating("rating")).withColumn("label", clip_rating("rating"))


def split(df: DataFrame, fraction: float = 0.2, seed: int = 42):
    """(train, validation) with exactly ceil(fraction * N) validation rows.

    The split table is checkpointed to the shared folder: model fitting
    reads its rows many times, and the checkpoint both cuts the lineage
    and fixes the rows if an executor is lost.
    """
    s = train_val_split(df, fraction, seed).checkpoint()
    return s.filter(F.col("split") == "train").drop("split"), s.filter(F.col("split") == "validation").drop("split")


def fit_scaler(train: DataFrame, width: int, col: str = "features"):
    """Per-entry mean and population std of the training rows (one job)."""
    r = train.agg(*[F.avg(F.col(col)[i]).alias(f"m{i}") for i in range(width)],
                  *[F.stddev_pop(F.col(col)[i]).alias(f"s{i}") for i in range(width)]).first()
    mean = np.array([r[f"m{i}"] or 0.0 for i in range(width)])
    std = np.array([r[f"s{i}"] or 0.0 for i in range(width)])
    return mean, std


def mean_label(train: DataFrame) -> float:
    return float(train.agg(F.avg("label")).first()[0])


# ------------------------------------------------------------ neural models
def first_model(kind: str, train: DataFrame, width: int, cfg: neural.TrainConfig | None = None) -> neural.Model:
    """An untrained network of ``kind`` with the scaler of the training rows."""
    mean, std = fit_scaler(train, width)
    model = neural.new_model(kind, width, mean, std, seed=(cfg or neural.TrainConfig()).seed)
    # Start the rating output at the training mean, so training learns
    # deviations from it rather than spending its first steps on the offset.
    out = model.nets["head" if kind == "autoencoder" else "net"][-1]
    out["b"] = np.full_like(out["b"], mean_label(train))
    return model


def train_network(kind: str, train: DataFrame, val: DataFrame, width: int,
                  cfg: neural.TrainConfig | None = None):
    """Fit a network of ``kind`` on (features, label) rows; (model, history)."""
    return neural.fit(train, val, first_model(kind, train, width, cfg), cfg)


def save_state(spark: SparkSession, path: str, state: neural.TrainState) -> None:
    """Store a run's state, to go on from with ``load_state``. States of earlier
    epochs stay, so one that fails half-way loses nothing."""
    spark.createDataFrame([(len(state.history), bytearray(state.to_bytes()))], "epoch int, state binary").write.mode("append").parquet(path)


def load_state(spark: SparkSession, path: str) -> neural.TrainState:
    """The state after the latest stored epoch."""
    return neural.TrainState.from_bytes(bytes(spark.read.parquet(path).orderBy(F.desc("epoch")).first().state))


def history_frame(spark: SparkSession, history: list[dict]) -> DataFrame:
    return spark.createDataFrame(pd.DataFrame(history)).select(
        F.col("epoch").cast("int"), "train_loss", "val_loss", "val_rmse", "val_mae", "lr")


# ------------------------------------------------------------ model store
def save_model(spark: SparkSession, path: str, model: neural.Model, run_id: str) -> None:
    """Append one row (kind, run_id, epoch, best_val_loss, model, saved_at)."""
    row = pd.DataFrame({"kind": [model.kind], "run_id": [run_id],
                        "best_epoch": [model.meta.get("best_epoch")],
                        "best_val_loss": [float(model.meta.get("best_val_loss", float("nan")))],
                        "model": [model.to_bytes()]})
    spark.createDataFrame(row, "kind string, run_id string, best_epoch int, best_val_loss double, model binary") \
        .withColumn("saved_at", F.current_timestamp()) \
        .write.mode("append").partitionBy("kind").parquet(path)


def best_models(spark: SparkSession, path: str) -> DataFrame:
    """Per kind, the stored row with the lowest validation loss."""
    stored = spark.read.parquet(path)
    best = F.min_by(F.struct("run_id", "best_epoch", "best_val_loss", "model", "saved_at"),
                    F.struct("best_val_loss", "run_id"))
    return stored.groupBy("kind").agg(best.alias("b")).select("kind", "b.*")


def load_model(spark: SparkSession, path: str, kind: str) -> neural.Model:
    row = best_models(spark, path).filter(F.col("kind") == kind).select("model").first()
    if row is None:
        raise KeyError(f"no stored model of kind {kind!r} under {path}")
    return neural.Model.from_bytes(bytes(row[0]))


# ------------------------------------------------------------ collaborative
def fit_collaborative(train: DataFrame, rank: int = 32, blocks: int | None = None, max_iter: int = 10, reg: float = 0.3,
                      seed: int = 42, user: str = "user_idx", item: str = "hotel_idx") -> tuple[ALSModel, float]:
    """Explicit-feedback ALS on (user, item, label) and the training mean.

    Factors are fitted to ratings minus the training mean, so the factor
    dot product models each pair's deviation from it; with the modest
    regularisation, authors with a single review stay near the mean
    instead of being overfitted. One of the ``rank`` factors is kept for that
    mean, which ``store_factors`` adds. ``blocks`` cuts each side into so many
    parts; by default as many as the session has shuffle partitions.
    """
    blocks = blocks or max(10, int(train.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    mean = mean_label(train)
    als = ALS(rank=rank - 1, numUserBlocks=blocks, numItemBlocks=blocks, maxIter=max_iter, regParam=reg, implicitPrefs=False, seed=seed,
              userCol=user, itemCol=item, ratingCol="_centred", coldStartStrategy="nan",
              nonnegative=False)
    model = als.fit(train.select(F.col(user).cast("int"), F.col(item).cast("int"),
                                 (F.col("label") - F.lit(mean)).alias("_centred")))
    return model, mean


def store_factors(model: ALSModel, path: str, mean: float) -> tuple[str, str]:
    """Write author and hotel factors whose dot product is the predicted rating:
    the last factor is the training mean for authors and 1 for hotels."""
    users, items = f"{path.rstrip('/')}/author_factors", f"{path.rstrip('/')}/hotel_factors"
    for factors, last, target in ((model.userFactors, mean, users), (model.itemFactors, 1.0, items)):
        factors.select("id", F.concat(F.col("features").cast("array<double>"), F.array(F.lit(float(last)))).alias("features")) \
            .write.mode("overwrite").parquet(target)
    return users, items


def predict_from_factors(rows: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                         mean: float, user: str = "user_idx", item: str = "hotel_idx") -> DataFrame:
    """Adds ``prediction`` = dot(user factors, item factors), or the
    training mean when either side has no factors. The joins are left to the planner."""
    fallback = mean
    u = user_factors.select(F.col("id").cast("long").alias(user), F.col("features").alias("_uf"))
    i = item_factors.select(F.col("id").cast("long").alias(item), F.col("features").alias("_if"))
    dot = F.aggregate(F.zip_with("_uf", "_if", lambda a, b: a.cast("double") * b.cast("double")),
                      F.lit(0.0), lambda s, x: s + x)
    return rows.join(u, user, "left").join(i, item, "left") \
        .withColumn("prediction", F.when(F.col("_uf").isNull() | F.col("_if").isNull(), F.lit(fallback))
                    .otherwise(dot)).drop("_uf", "_if")


def _top_scores(k: int, places: int | None):
    """pandas function over one (author block, hotel block) group."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        users = pdf[pdf["role"] == 0]
        items = pdf[pdf["role"] == 1]
        seen = pdf[pdf["role"] == 2]
        empty = pd.DataFrame({"author_id": pd.Series(dtype="int64"), "hotel_id": pd.Series(dtype="int64"),
                              "score": pd.Series(dtype="float64")})
        if users.empty or items.empty:
            return empty
        uid = users["id"].to_numpy(np.int64)
        iid = items["id"].to_numpy(np.int64)
        x, y = (np.vstack(side["vec"].to_numpy()).astype(np.float64) for side in (users, items))
        su, si = (pd.Index(ids).get_indexer(seen[column].to_numpy(np.int64)) for ids, column in ((uid, "id"), (iid, "other")))
        known = (su >= 0) & (si >= 0)
        key, slack = ((lambda s: -s), 0.0) if places is None else ((lambda s: -np.round(s, places)), 2 * 10.0 ** -places)
        rows, cols, scores = similarity.best_products(x, y, iid, k, key, slack, (su[known], si[known]))
        return pd.DataFrame({"author_id": uid[rows], "hotel_id": iid[cols], "score": scores})

    return run


def recommend(user_factors: DataFrame, item_factors: DataFrame, seen: DataFrame, k: int = 10,
              block_size: int | None = None, places: int | None = None) -> DataFrame:
    """(author_id, rank, hotel_id, score): the best k unseen hotels per author.
    Scores that are equal, after rounding to ``places`` if given, go by hotel id.

    ``seen`` holds (author_id, hotel_id) pairs to exclude. Authors and hotels
    are cut into hash blocks; every author row meets every hotel block once,
    and each seen pair is routed to the one group holding both ends. A group
    holds at most two blocks and the seen pairs between them.
    """
    n_users, n_items = user_factors.count(), item_factors.count()
    block_size = block_size or similarity.block_rows(n_users, n_items, 2048)
    nu, ni = max(1, math.ceil(n_users / block_size)), max(1, math.ceil(n_items / block_size))

    def block(c, n):
        return F.pmod(F.xxhash64(c), F.lit(n))

    def factors(df, role, copies):
        rows = df.select(F.lit(role).alias("role"), F.col("id").cast("long").alias("id"),
                         F.lit(None).cast("long").alias("other"),
                         F.col("features").cast("array<double>").alias("vec"),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))).alias("_c"))
        return rows

    users = factors(user_factors, 0, ni).withColumn("group", block("id", nu) * ni + F.col("_c")).drop("_c")
    items = factors(item_factors, 1, nu).withColumn("group", F.col("_c") * ni + block("id", ni)).drop("_c")
    pairs = seen.select(F.col("author_id").cast("long").alias("id"), F.col("hotel_id").cast("long").alias("other")) \
        .distinct().select(F.lit(2).alias("role"), "id", "other", F.lit(None).cast("array<double>").alias("vec"),
                           (block("id", nu) * ni + block("other", ni)).alias("group"))
    scored = users.unionByName(items).unionByName(pairs).groupBy("group") \
        .applyInPandas(_top_scores(k, places), "author_id long, hotel_id long, score double")
    key = F.col("score") if places is None else F.round("score", places)
    w = Window.partitionBy("author_id").orderBy(key.desc(), F.asc("hotel_id"))
    return scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k) \
        .select("author_id", F.col("rank").cast("int").alias("rank"), "hotel_id", "score")


# ------------------------------------------------------------ hotel forest
def profile_vectors(df: DataFrame, col: str = "profile") -> DataFrame:
    """``features`` as an ML vector with null entries as 0."""
    return df.withColumn("features", array_to_vector(F.transform(col, lambda x: F.coalesce(x, F.lit(0.0)))))


def fit_forest(training: DataFrame, trees: int = 100, seed: int = 42, depth: int = 10) -> RandomForestRegressionModel:
    rf = RandomForestRegressor(numTrees=trees, featureSubsetStrategy="all", seed=seed, maxDepth=depth,
                               labelCol="target", featuresCol="features")
    return rf.fit(profile_vectors(training))


def forest_scores(model: RandomForestRegressionModel, profiles: DataFrame) -> DataFrame:
    return model.transform(profile_vectors(profiles)).select("hotel_id", "prediction")
