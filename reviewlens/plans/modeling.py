"""Model jobs over a dataset folder: train, store, score, evaluate, explain.

Every job has the signature ``(spark, base) -> DataFrame``. Fitted models,
factor tables, histories and forests are written under a fresh folder of
the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.operators import features as _features
from reviewlens.operators import ids, items, neural
from reviewlens.operators import models as M
from reviewlens.operators.features import CONTENT_FEATURES
from reviewlens.operators.sampling import sample_exact
from reviewlens.plans import jobs
from reviewlens.session import run_folder

CONTENT_EPOCHS = 10
DEEP_FEATURES = items.PROFILE_FEATURES


# ------------------------------------------------------------ feature rows
def content_rows(spark: SparkSession, base: str) -> DataFrame:
    """(line_no, features[8], label) for clean reviews with a usable rating."""
    cf = _features.content_features(jobs._clean_texts(spark, base))
    return cf.filter(F.col("label").isNotNull()).withColumn("label", F.least(F.greatest("label", F.lit(1.0)), F.lit(5.0)))


def deep_rows(spark: SparkSession, base: str) -> DataFrame:
    """(line_no, features[14], label) for clean reviews with a usable rating: six
    imputed sub-ratings and eight sentiment scores."""
    return M.labelled(jobs.review_vectors(spark, base)).select("line_no", "features", "label")


# ------------------------------------------------------------ neural jobs
def _train_and_store(spark, kind, rows, width, cfg=None, run_id=None):
    train, val = M.split(rows)
    model, history = M.train_network(kind, train, val, width, cfg)
    folder = run_folder(spark, f"{kind}_model")
    M.save_model(spark, f"{folder}/models", model, run_id or kind)
    M.history_frame(spark, history).write.mode("overwrite").parquet(f"{folder}/history")
    return model, val, folder


def content_rating_model(spark, base):
    """Feed-forward d-128-64-1 regressor on the 8 content features."""
    rows = content_rows(spark, base)
    model, val, _ = _train_and_store(spark, "content", rows, len(CONTENT_FEATURES),
                                     neural.TrainConfig(max_epochs=CONTENT_EPOCHS))
    return neural.score(val.select("line_no", "features", "label"), model).select("line_no", "prediction")


def deep_rating_model(spark, base):
    """Deeper regressor with batch normalisation on 14 review features."""
    model, val, _ = _train_and_store(spark, "deep", deep_rows(spark, base), len(DEEP_FEATURES))
    return neural.score(val, model).select("line_no", "prediction")


def supervised_autoencoder(spark, base):
    """Autoencoder with a rating head; predictions and reconstruction error."""
    model, val, _ = _train_and_store(spark, "autoencoder", deep_rows(spark, base), len(DEEP_FEATURES))
    return neural.score(val, model, ("prediction", "reconstruction_error")) \
        .select("line_no", "prediction", "reconstruction_error")


def fit_with_validation(spark, base):
    """Per-epoch history of the content network with plateau halving,
    early stopping and best-weight restore."""
    train, val = M.split(content_rows(spark, base))
    _, history = M.train_network("content", train, val, len(CONTENT_FEATURES))
    folder = run_folder(spark, "fit_history")
    M.history_frame(spark, history).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def resume_training(spark, base, stop_after=3):
    """Train the content network, stop after some epochs, and go on from the stored
    state alone: the joined history, with the epochs of the second run marked."""
    cfg = neural.TrainConfig()
    folder = run_folder(spark, "training")
    train, val = M.split(content_rows(spark, base))
    start = neural.TrainState(M.first_model("content", train, len(CONTENT_FEATURES), cfg), cfg.lr)
    M.save_state(spark, f"{folder}/state", neural.train_on(train, val, start, cfg, stop_after))
    resumed = neural.train_on(*M.split(content_rows(spark, base)), M.load_state(spark, f"{folder}/state"), cfg)
    M.save_model(spark, f"{folder}/models", resumed.result(), "content-resumed")
    M.history_frame(spark, resumed.history).withColumn("resumed", F.col("epoch") > stop_after) \
        .select("epoch", "resumed", "train_loss", "val_loss", "val_rmse", "val_mae", "lr").write.parquet(f"{folder}/history")
    return spark.read.parquet(f"{folder}/history")


def model_store(spark, base):
    """Store content models from two seeds and reload the best per kind."""
    rows = content_rows(spark, base)
    train, val = M.split(rows)
    folder = run_folder(spark, "model_store")
    for seed in (42, 7):
        model, _ = M.train_network("content", train, val, len(CONTENT_FEATURES),
                                   neural.TrainConfig(max_epochs=CONTENT_EPOCHS, seed=seed))
        M.save_model(spark, folder, model, f"content-seed{seed}")
    return M.best_models(spark, folder).select("kind", "run_id", "best_epoch", "best_val_loss", "saved_at")


# ------------------------------------------------------------ collaborative
def interaction_rows(spark: SparkSession, base: str) -> DataFrame:
    """Interactions with the rating clipped into ``label``."""
    return M.labelled(ids.interactions(jobs._encoded(spark, base)))


def _collaborative(spark, base):
    train, val = M.split(interaction_rows(spark, base))
    model, mean = M.fit_collaborative(train)
    users, hotels = M.store_factors(model, run_folder(spark, "collaborative"), mean)
    pred = M.predict_from_factors(val, spark.read.parquet(users), spark.read.parquet(hotels), mean)
    return train, val, pred, mean


def collaborative_model(spark, base):
    """ALS (rank 32) predictions for the validation interactions."""
    return _collaborative(spark, base)[2].select("line_no", "prediction")


def collaborative_holdout_evaluation(spark, base):
    """Validation errors of ALS beside the training-mean predictor."""
    train, val, pred, mean = _collaborative(spark, base)
    e = F.col("prediction") - F.col("label")
    b = F.lit(mean) - F.col("label")
    return pred.agg(F.sqrt(F.avg(e * e)).alias("model_rmse"), F.avg(F.abs(e)).alias("model_mae"),
                    F.sqrt(F.avg(b * b)).alias("baseline_rmse"), F.avg(F.abs(b)).alias("baseline_mae")) \
        .select(F.lit(train.count()).cast("long").alias("n_train"), F.lit(val.count()).cast("long").alias("n_validation"),
                "model_rmse", "model_mae", "baseline_rmse", "baseline_mae")


def recommend_for_authors(spark, base, k=10):
    """Top k unreviewed hotels per author from ALS trained on all interactions."""
    rows = interaction_rows(spark, base)
    model, mean = M.fit_collaborative(rows)
    users, hotels = M.store_factors(model, run_folder(spark, "recommend"), mean)
    seen = rows.select(F.col("user_idx").alias("author_id"), F.col("hotel_idx").alias("hotel_id"))
    return M.recommend(spark.read.parquet(users), spark.read.parquet(hotels), seen, k)


# ------------------------------------------------------------ hybrid
def hybrid_model(spark, base):
    """Stacked fusion of collaborative and content scores.

    The training split is divided again: base models learn on 75% of it and
    the 2-128-1 fusion learns from their scores on the other 25%, so the
    fusion sees scores of rows its base models did not train on.
    """
    enc = jobs._encoded(spark, base)
    rows = M.labelled(_features.content_features(enc).join(
        enc.select("line_no", F.col("author_id").alias("user_idx"), F.col("hotel_id").alias("hotel_idx"), "rating"),
        "line_no").drop("label"))
    train, val = M.split(rows)
    base_train, fusion_train = M.split(train, 0.25, seed=43)
    folder = run_folder(spark, "hybrid")
    als, mean = M.fit_collaborative(base_train)
    users, hotels = M.store_factors(als, folder, mean)
    uf, hf = spark.read.parquet(users), spark.read.parquet(hotels)
    content, _ = M.train_network("content", base_train, fusion_train, len(CONTENT_FEATURES),
                                 neural.TrainConfig(max_epochs=CONTENT_EPOCHS))
    M.save_model(spark, f"{folder}/models", content, "hybrid-content")

    def base_scores(df):
        c = neural.score(df.select("line_no", "features", "label", "user_idx", "hotel_idx"), content) \
            .withColumnRenamed("prediction", "content_score")
        return M.predict_from_factors(c, uf, hf, mean).withColumnRenamed("prediction", "cf_score") \
            .withColumn("features", F.array("cf_score", "content_score"))

    fusion_rows, val_rows = base_scores(fusion_train), base_scores(val)
    f_train, f_val = M.split(fusion_rows, 0.2, seed=44)
    fusion, _ = M.train_network("fusion", f_train, f_val, 2, neural.TrainConfig(max_epochs=20))
    M.save_model(spark, f"{folder}/models", fusion, "hybrid-fusion")
    return neural.score(val_rows.select("line_no", "features", "label"), fusion).select("line_no", "prediction")


# ------------------------------------------------------------ hotel models
def _forest(spark, base):
    encoded = jobs._encoded(spark, base)
    run_folder(spark, "profiles")
    profiles = jobs.hotel_profiles(spark, base).checkpoint()
    training = items.hotel_training_set(profiles, items.hotel_targets(items.pair_ratings(encoded)))
    model = M.fit_forest(training)
    model.write().overwrite().save(run_folder(spark, "forest"))
    return M.forest_scores(model, profiles)


def hotel_forest_model(spark, base):
    """100-tree forest from hotel profile to hotel target, every hotel scored."""
    return _forest(spark, base)


def top_predicted_hotels(spark, base, k=5):
    """The k hotels with the highest forest prediction."""
    scores = _forest(spark, base)
    return scores.orderBy(F.desc("prediction"), F.asc("hotel_id")).limit(k) \
        .withColumn("rank", F.row_number().over(
            Window.orderBy(F.desc("prediction"), F.asc("hotel_id"))).cast("int")) \
        .select("rank", "hotel_id", "prediction")


# ------------------------------------------------------------ embeddings
def _autoencoder_and_vectors(spark, base):
    vectors = jobs.review_vectors(spark, base)
    run_folder(spark, "vectors")
    vectors = vectors.checkpoint()
    rows = M.labelled(vectors).select("line_no", "features", "label")
    train, val = M.split(rows)
    model, _ = M.train_network("autoencoder", train, val, len(DEEP_FEATURES))
    return model, vectors


def _hotel_embeddings(spark, base):
    model, vectors = _autoencoder_and_vectors(spark, base)
    width = len(DEEP_FEATURES)
    mean, std = model.mean, model.std
    z = [F.when(F.lit(float(s)) > 0, (F.coalesce(F.col("features")[i], F.lit(float(m))) - float(m)) / float(s if s else 1.0))
         .otherwise(F.lit(0.0)) for i, (m, s) in enumerate(zip(mean, std))]
    per_hotel = vectors.select("hotel_url", F.array(*z).alias("z")).groupBy("hotel_url") \
        .agg(*[F.avg(F.col("z")[i]).alias(f"m{i}") for i in range(width)]) \
        .select("hotel_url", F.array(*[f"m{i}" for i in range(width)]).alias("features"))
    per_hotel = jobs.with_hotel_ids(spark, base, per_hotel)
    # Already standardised: encode with an identity scaler.
    ident = neural.Model(model.kind, model.nets, np.zeros(width), np.ones(width))
    b = spark.sparkContext.broadcast(ident.to_bytes())

    def run(batches):
        m = neural.Model.from_bytes(b.value)
        for pdf in batches:
            x = np.vstack(pdf["features"].to_numpy()) if len(pdf) else np.zeros((0, width))
            yield pd.DataFrame({"hotel_id": pdf["hotel_id"].to_numpy(),
                                "embedding": list(m.encode(x)) if len(pdf) else []})

    return per_hotel.mapInPandas(run, "hotel_id long, embedding array<double>")


def hotel_embeddings(spark, base):
    """64-d encoder code of each hotel's mean standardised feature profile."""
    return _hotel_embeddings(spark, base)


def embedding_map(spark, base):
    """Two coordinates per hotel: unit-length embeddings projected on their
    first two principal components (a linear layout, computed by MLlib)."""
    emb = _hotel_embeddings(spark, base).withColumn("v", array_to_vector("embedding"))
    unit = Normalizer(inputCol="v", outputCol="u", p=2.0).transform(emb)
    pca = PCA(k=2, inputCol="u", outputCol="xy").fit(unit)
    xy = vector_to_array(F.col("xy"))
    return pca.transform(unit).select("hotel_id", F.coalesce(xy[0], F.lit(0.0)).alias("x"),
                                      F.coalesce(xy[1], F.lit(0.0)).alias("y"))


# ------------------------------------------------------------ attribution
def shapley_weights(width: int) -> tuple[np.ndarray, np.ndarray]:
    """All subsets of ``width`` features as a boolean table, and the matrix that
    turns the subsets' values into one Shapley value per feature."""
    subsets = (np.arange(2 ** width)[:, None] >> np.arange(width)) & 1 == 1
    size = subsets.sum(axis=1)
    share = np.array([math.factorial(s) * math.factorial(width - s - 1) / math.factorial(width) for s in range(width)])
    return subsets, np.where(subsets, share[np.maximum(size - 1, 0)][:, None], -share[np.minimum(size, width - 1)][:, None]).T


def subset_values(model: neural.Model, background: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Mean prediction over the background rows for each row of ``x`` and each subset
    of its features, the others taken from the background.

    Rows that agree in a subset's features share its value, so it is computed once for
    them, and background rows that agree in all other features share a prediction. The
    first layer is linear: each side's share of it is computed once, too.
    """
    first, *rest = ({k: v.astype(np.float32) if isinstance(v, np.ndarray) else v for k, v in layer.items()} for layer in model.nets["net"])
    width = x.shape[1]
    x, background = x.astype(np.float32), background.astype(np.float32)
    columns = [np.unique(c, return_inverse=True)[1] for c in x.T]
    alike = [np.zeros(len(x), np.int64)]  # for each subset, rows with equal features have equal numbers
    values = np.empty((len(x), 2 ** width))
    for subset in range(2 ** width):
        given = (subset >> np.arange(width)) & 1 == 1
        if subset:
            last = int(np.flatnonzero(given)[-1])
            alike.append(np.unique(alike[subset - 2 ** last] * len(x) + columns[last], return_inverse=True)[1])
        chosen = np.unique(alike[subset], return_index=True)[1]
        _, kinds, times = np.unique(np.where(given, 0, background), axis=0, return_index=True, return_counts=True)
        ours, others = x[chosen][:, given] @ first["W"][given], background[kinds][:, ~given] @ first["W"][~given] + first["b"]
        rows_at_once = max(1, 800 // len(others))
        found = [neural.forward(rest, (ours[at:at + rows_at_once, None] + others).reshape(-1, others.shape[1]))[0].reshape(-1, len(others)) @ (times / len(background))
                 for at in range(0, len(chosen), rows_at_once)]
        values[:, subset] = np.concatenate(found)[alike[subset]]
    return values


ROWS_EXPLAINED = 20_000  # reviews explained by one task, if there are many


def attributions(rows: DataFrame, model: neural.Model, background: np.ndarray) -> DataFrame:
    """(line_no, feature, attribution, prediction, base_value): exact Shapley values
    of ``features`` for each row's prediction.

    Features left out take their values from the background rows, averaged over
    these. With eight features there are only 256 subsets, so all are evaluated.
    Rows of similar lengths go to the same task, where more of them share values.
    The model and the background (a bounded sample) are broadcast.
    """
    sc = rows.sparkSession.sparkContext
    shared = sc.broadcast((model.to_bytes(), model.scale(background)))
    names = np.array(CONTENT_FEATURES)

    def run(batches):
        m, bg = neural.Model.from_bytes(shared.value[0]), shared.value[1]
        _, weights = shapley_weights(len(names))
        base = m.predict(bg).mean()
        for pdf in batches:
            if not len(pdf):
                continue
            x = m.scale(np.vstack(pdf["features"].to_numpy()))
            values, prediction = subset_values(m, bg, x), m.predict(x)
            values[:, 0], values[:, -1] = base, prediction
            found = np.where((x[:, None] == bg).all(axis=1), 0.0, values @ weights.T)
            each = lambda v: np.repeat(v, len(names))
            yield pd.DataFrame({"line_no": each(pdf["line_no"].to_numpy()), "feature": np.tile(names, len(pdf)),
                                "attribution": found.ravel(), "prediction": each(prediction), "base_value": base})

    lengths = [F.col("features")[names.tolist().index(name)] for name in ("text_length", "title_length")]
    tasks = max(4 * sc.defaultParallelism, rows.count() // ROWS_EXPLAINED)
    return rows.select("line_no", "features").repartitionByRange(tasks, *lengths, "line_no").sortWithinPartitions(*lengths, "line_no").mapInPandas(
        run, "line_no long, feature string, attribution double, prediction double, base_value double")


def _explained(spark, base, background_rows, seed):
    """The stored content model, its validation rows and background features."""
    rows = content_rows(spark, base)
    model, val, _ = _train_and_store(spark, "content", rows, len(CONTENT_FEATURES), neural.TrainConfig(max_epochs=CONTENT_EPOCHS))
    train = rows.join(val.select("line_no"), "line_no", "left_anti")
    sample = sample_exact(train, background_rows, seed).select("features").collect()
    return model, val, np.array([r.features for r in sample], dtype=np.float64)


def review_attributions(spark, base, background_rows=50, seed=42):
    """How much each feature moves each clean review's predicted rating."""
    model, _, background = _explained(spark, base, background_rows, seed)
    rows = _features.content_features(jobs._clean_texts(spark, base))
    return attributions(rows, model, background)


def feature_attribution(spark, base, background_rows=50, seed=42):
    """The ten features that move the content model's predictions for validation
    reviews most, by mean absolute attribution."""
    model, val, background = _explained(spark, base, background_rows, seed)
    ranked = attributions(val, model, background).groupBy("feature").agg(
        F.avg(F.abs("attribution")).alias("mean_abs_shap"), F.avg("attribution").alias("mean_shap"), F.count(F.lit(1)).alias("n_rows"))
    w = Window.orderBy(F.desc("mean_abs_shap"), F.asc("feature"))
    return ranked.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= 10)
