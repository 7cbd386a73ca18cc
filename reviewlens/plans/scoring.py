"""Rating models kept in a store: fitted once, then loaded to score any reviews.

A store is a folder with one sub-folder for each run of ``fit_rating_models``
and a table ``runs`` (kind, run_id, epoch, rmse), from which scoring takes the
best run of each kind. A run keeps all that its models need: the networks with
their scalers, the sub-rating means, and the factors by author and hotel key.
Nothing is fitted while scoring, so a review's predictions depend on no other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from reviewlens.functions.lexicon import Lexicon
from reviewlens.operators import clean, features, ids, items, neural
from reviewlens.operators import models as M
from reviewlens.operators.text import processed_tokens, with_sentiment
from reviewlens.plans import jobs
from reviewlens.session import run_folder
from reviewlens.sources import feed

KINDS = ("content", "deep", "autoencoder", "collaborative", "hybrid")
CONTENT = neural.TrainConfig(max_epochs=10)


def rating_features(cleaned: DataFrame, lex: Lexicon, means: list, key: str) -> DataFrame:
    """(key, hotel_url, author, rating, features, content_features) of clean reviews:
    what the models read, with missing sub-ratings filled from ``means``."""
    measured = clean.with_lengths(cleaned)
    scored = with_sentiment(processed_tokens(measured.select("*", *features.imputed_sub_ratings(measured, means)), lex), lex)
    return scored.select(key, "hotel_url", "author", "rating",
                         F.array(*[F.col(c).cast("double") for c in items.PROFILE_FEATURES]).alias("features"),
                         features.content_vector().alias("content_features"))


def _inputs(rows: DataFrame, column: str) -> DataFrame:
    return rows.select("line_no", F.col(column).alias("features"), "label")


def fit_rating_models(cleaned: DataFrame, lex: Lexicon, store: str, run_id: str) -> None:
    """Fit every kind of model on clean reviews and add the run to ``store``.

    The hybrid has a content network and factors of its own, fitted on three
    quarters of the training rows; its fusion layer learns from their scores of
    the other quarter.
    """
    spark, folder = cleaned.sparkSession, f"{store}/{run_id}"
    means = features.fit_sub_rating_means(cleaned)
    ids.with_ids(cleaned, rating_features(cleaned, lex, means, "line_no")).write.parquet(f"{folder}/reviews")
    rows = spark.read.parquet(f"{folder}/reviews")
    train, val = M.split(M.labelled(rows))
    base, rest = M.split(train, 0.25, seed=43)

    networks = {"content": M.train_network("content", _inputs(train, "content_features"), _inputs(val, "content_features"),
                                           len(features.CONTENT_FEATURES), CONTENT)[0]}
    for kind in ("deep", "autoencoder"):
        networks[kind] = M.train_network(kind, _inputs(train, "features"), _inputs(val, "features"), len(items.PROFILE_FEATURES))[0]
    part = M.train_network("content", _inputs(base, "content_features"), _inputs(rest, "content_features"), len(features.CONTENT_FEATURES), CONTENT)[0]

    factors, mean_ratings = {}, {}
    for name, known in (("collaborative", train), ("hybrid", base)):
        als, mean_ratings[name] = M.fit_collaborative(known, user="author_id", item="hotel_id")
        factors[name] = [spark.read.parquet(path) for path in M.store_factors(als, f"{folder}/{name}", mean_ratings[name])]
    for side, (key, number) in enumerate((("author", "author_id"), ("hotel_url", "hotel_id"))):
        table = rows.select(key, F.col(number).alias("id")).distinct()
        for name in factors:
            table = table.join(factors[name][side].withColumnRenamed("features", f"{name}_{key}"), "id", "left")
        table.drop("id").write.parquet(f"{folder}/{key}")

    scored = M.predict_from_factors(rest, *factors["hybrid"], mean_ratings["hybrid"], "author_id", "hotel_id") \
        .select("line_no", "label", F.col("prediction").alias("cf"), F.col("content_features").alias("features"))
    fused = neural.score(scored, part).select("line_no", "label", F.array("cf", "prediction").alias("features"))
    networks["hybrid"] = M.train_network("fusion", *M.split(fused, 0.2, seed=44), 2, neural.TrainConfig(max_epochs=20))[0]

    for kind, network in (*networks.items(), ("hybrid-content", part)):
        M.save_model(spark, f"{folder}/networks/{kind}", network, run_id)
    state = [(means, mean_ratings["collaborative"], mean_ratings["hybrid"])]
    spark.createDataFrame(state, "sub_rating_means array<double>, collaborative double, hybrid double").write.parquet(f"{folder}/state")

    error = (F.col("prediction") - F.col("label")) ** 2
    epochs = {kind: network.meta["best_epoch"] for kind, network in networks.items()} | {"collaborative": 10}
    measured = predict_run(val, folder, KINDS, ("line_no", "label")).groupBy("model").agg(F.sqrt(F.avg(error)).alias("rmse")).collect()
    _record(spark, store, [(r.model, run_id, epochs[r.model], r.rmse) for r in measured])


def _record(spark: SparkSession, store: str, runs: list[tuple]) -> None:
    spark.createDataFrame(runs, "kind string, run_id string, epoch int, rmse double").coalesce(1).write.mode("append").parquet(f"{store}/runs")


def best_runs(spark: SparkSession, store: str) -> DataFrame:
    """(kind, run_id, epoch, rmse) of the stored run with the lowest error, per kind."""
    best = F.min_by(F.struct("run_id", "epoch", "rmse"), F.struct("rmse", "run_id"))
    return spark.read.parquet(f"{store}/runs").groupBy("kind").agg(best.alias("best")).select("kind", "best.*")


def predict_run(rows: DataFrame, folder: str, kinds, keep: tuple[str, ...]) -> DataFrame:
    """(keep..., model, prediction) for each row of ``rating_features`` and each of ``kinds``,
    with the models of one run. All networks see a batch in the same pass."""
    spark = rows.sparkSession
    state = spark.read.parquet(f"{folder}/state").first()
    for key in ("author", "hotel_url"):
        rows = rows.join(spark.read.parquet(f"{folder}/{key}"), key, "left")

    def from_factors(name: str):
        product = F.aggregate(F.zip_with(f"{name}_author", f"{name}_hotel_url", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
        return F.coalesce(product, F.lit(state[name])).alias(name)

    given = rows.select(*keep, "features", "content_features", from_factors("collaborative"), from_factors("hybrid"))
    names = [n for n in ("content", "deep", "autoencoder", "hybrid", "hybrid-content") if n.partition("-")[0] in kinds]
    shared = spark.sparkContext.broadcast({n: M.load_model(spark, f"{folder}/networks/{n}", {"hybrid": "fusion", "hybrid-content": "content"}.get(n, n)).to_bytes()
                                           for n in names})

    def run(batches):
        networks = {n: neural.Model.from_bytes(b) for n, b in shared.value.items()}

        def predict(name, x):
            network = networks[name]
            return network.predict(network.scale(np.where(np.isnan(x), network.mean, x)))

        for pdf in batches:
            if not len(pdf):
                continue
            content, review = (np.vstack(pdf[c].to_numpy()).astype(np.float64) for c in ("content_features", "features"))
            for kind in kinds:
                if kind == "collaborative":
                    found = pdf["collaborative"].to_numpy()
                elif kind == "hybrid":
                    found = predict("hybrid", np.column_stack([pdf["hybrid"].to_numpy(), predict("hybrid-content", content)]))
                else:
                    found = predict(kind, content if kind == "content" else review)
                yield pdf[list(keep)].assign(model=kind, prediction=found)

    schema = StructType(given.select(*keep).schema.fields).add("model", StringType()).add("prediction", DoubleType())
    return given.mapInPandas(run, schema)


def predict_ratings(cleaned: DataFrame, lex: Lexicon, store: str, key: str = "line_no") -> DataFrame:
    """(key, model, prediction): unclipped ratings of clean reviews by the best
    stored model of each kind. An author or hotel that a model does not know gets
    the mean rating of its training rows from the collaborative model."""
    spark, kinds = cleaned.sparkSession, {}
    for row in best_runs(spark, store).where(F.col("kind").isin(*KINDS)).collect():
        kinds.setdefault(row.run_id, []).append(row.kind)
    found = None
    for run_id, its in sorted(kinds.items()):
        means = spark.read.parquet(f"{store}/{run_id}/state").first().sub_rating_means
        part = predict_run(rating_features(cleaned, lex, means, key), f"{store}/{run_id}", its, (key,))
        found = part if found is None else found.unionByName(part)
    return found


def fit_hotel_forest(spark: SparkSession, store: str, run_id: str) -> None:
    """Add a forest of hotel scores to a run; its error is that of the hotel's
    score as the prediction of each validation review."""
    folder = f"{store}/{run_id}"
    rows = spark.read.parquet(f"{folder}/reviews")
    items.hotel_profiles(rows).write.parquet(f"{folder}/hotels")
    forest = M.fit_forest(items.hotel_training_set(spark.read.parquet(f"{folder}/hotels"), items.hotel_targets(items.pair_ratings(rows))))
    forest.write().save(f"{folder}/forest")
    val = M.split(M.labelled(rows))[1]
    error = forest_predictions(val, folder).agg(F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2))).first()[0]
    _record(spark, store, [("forest", run_id, None, error)])


def forest_predictions(rows: DataFrame, folder: str) -> DataFrame:
    """(line_no, label, model, prediction) by the stored forest's score of the hotel."""
    forest = RandomForestRegressionModel.load(f"{folder}/forest")
    scores = M.forest_scores(forest, rows.sparkSession.read.parquet(f"{folder}/hotels"))
    return rows.join(scores, "hotel_id").select("line_no", "label", F.lit("forest").alias("model"), "prediction")


# ------------------------------------------------------------ jobs
def new_store(spark: SparkSession, base: str) -> str:
    """Path of a new store with one run fitted on the dataset's reviews."""
    store = run_folder(spark, "rating-models")
    fit_rating_models(jobs._clean_texts(spark, base), jobs.lexicon(spark, base), store, "first")
    return store


def score_reviews(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Every clean review scored by the five stored rating models; without a
    ``store``, one is made first."""
    store = store or new_store(spark, base)
    return predict_ratings(jobs._clean_texts(spark, base), jobs.lexicon(spark, base), store)


def score_new_reviews(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Each kept line of the feed scored by models that know only earlier reviews;
    without a ``store``, one is made from these first."""
    store = store or new_store(spark, base)
    kept = feed.classify(jobs._feed_table(spark, base)).where("outcome = 'kept'")
    return predict_ratings(clean.clean_reviews(kept), jobs.lexicon(spark, base), store, "feed_id")


def compare_stored_models(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Errors of the best stored model of each kind on the validation reviews of
    its run, beside the error stored with it."""
    if store is None:
        store = new_store(spark, base)
        fit_hotel_forest(spark, store, "first")
    best, found = best_runs(spark, store), None
    for row in best.collect():
        folder = f"{store}/{row.run_id}"
        val = M.split(M.labelled(spark.read.parquet(f"{folder}/reviews")))[1]
        part = forest_predictions(val, folder) if row.kind == "forest" else predict_run(val, folder, [row.kind], ("line_no", "label"))
        found = part if found is None else found.unionByName(part)
    error = F.col("prediction") - F.col("label")
    errors = found.groupBy(F.col("model").alias("kind")).agg(F.count(F.lit(1)).alias("n"), F.avg(error ** 2).alias("mse"), F.avg(F.abs(error)).alias("mae"))
    return errors.join(best.withColumnRenamed("rmse", "stored_rmse"), "kind").withColumn("rmse", F.sqrt("mse")) \
        .select(F.col("kind").alias("model"), F.row_number().over(Window.orderBy("rmse", "kind")).cast("int").alias("rank"),  # one row per kind
                "n", "epoch", "stored_rmse", "mse", "rmse", "mae")
