"""Model evaluation over logged predictions and training histories.

Error metrics, the mean-predictor yardstick, the side-by-side comparison,
residual densities, and per-run training summaries. All are aggregations
whose shuffles carry a handful of rows per model or run.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.text import clip_rating, usable_rating

# Model kinds that log predictions, in report column order.
MODELS = ("content", "deep", "collaborative", "hybrid", "autoencoder")
METRICS = ("mse", "rmse", "mae")
HISTORY_METRICS = ("train_loss", "val_loss", "val_rmse", "val_mae")


def _truth(reviews: DataFrame) -> DataFrame:
    return reviews.select("line_no", F.when(usable_rating("rating"), clip_rating("rating")).alias("truth"))


def scored_pairs(predictions: DataFrame, reviews: DataFrame) -> DataFrame:
    """(model, line_no, prediction, truth) with repeats removed and unusable
    pairs skipped."""
    dedup = predictions.select("line_no", "model", "prediction").distinct()
    return dedup.join(_truth(reviews), "line_no") \
                .filter(F.col("prediction").isNotNull() & F.col("truth").isNotNull())


def error_metrics(pairs: DataFrame, group: str = "model",
                  extra: dict[str, Column] | None = None) -> DataFrame:
    """n, mse, rmse, mae per group; ``extra`` adds caller-defined aggregates
    of ``prediction`` and ``truth``."""
    e = F.col("prediction") - F.col("truth")
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae")]
    aggs += [c.alias(name) for name, c in (extra or {}).items()]
    out = pairs.groupBy(group).agg(*aggs).withColumn("rmse", F.sqrt("mse"))
    return out.select(group, "n", "mse", "rmse", "mae", *(extra or {}).keys())


def regression_metrics(predictions: DataFrame, reviews: DataFrame) -> DataFrame:
    return error_metrics(scored_pairs(predictions, reviews))


def model_leaderboard(metrics: DataFrame) -> DataFrame:
    long = metrics.select("model", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS])))
    w = Window.partitionBy("metric").orderBy(F.asc("value"), F.asc("model"))
    return long.withColumn("rank", F.row_number().over(w).cast("int"))


def baseline_metrics(predictions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Errors of the constant mean predictor on the scored reviews."""
    scored = predictions.select("line_no").distinct().join(_truth(reviews), "line_no") \
                        .filter(F.col("truth").isNotNull())
    mean = scored.agg(F.avg("truth")).scalar()
    e = F.col("truth") - mean
    return scored.agg(F.count(F.lit(1)).alias("n"), F.avg("truth").alias("mean_truth"),
                      F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae")) \
                 .select("n", "mean_truth", "mse", F.sqrt("mse").alias("rmse"), "mae")


def prediction_comparison(predictions: DataFrame, reviews: DataFrame) -> DataFrame:
    wide = predictions.groupBy("line_no").pivot("model", list(MODELS)).agg(F.max("prediction"))
    return wide.join(_truth(reviews), "line_no", "left").select("line_no", "truth", *MODELS)


def residual_distribution(pairs: DataFrame, grid_points: int = 200) -> DataFrame:
    """Gaussian kernel density of residuals on a grid, per model.

    Each residual row contributes its kernel value to every grid point; the
    sums are combined per task before the shuffle, so the shuffle carries
    grid_points rows per model and task.
    """
    res = pairs.select("model", (F.col("prediction") - F.col("truth")).alias("r"))
    stats = res.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"), F.avg("r").alias("bias"), F.stddev_samp("r").alias("spread"),
        F.min("r").alias("lo"), F.max("r").alias("hi")) \
        .withColumn("h", F.col("spread") * F.pow(F.col("n").cast("double"), F.lit(-0.2))) \
        .withColumn("start", F.col("lo") - 3 * F.col("h")) \
        .withColumn("step", F.try_divide(F.col("hi") + 3 * F.col("h") - F.col("start"), F.lit(grid_points - 1)))
    idx = F.sequence(F.lit(0), F.lit(grid_points - 1))
    contrib = res.join(stats.select("model", "h", "start", "step"), "model") \
        .select("model", F.posexplode(F.transform(idx, lambda i: F.exp(
            -0.5 * F.pow(F.try_divide(F.col("start") + i * F.col("step") - F.col("r"), F.col("h")), 2)))).alias("point_idx", "k"))
    dens = contrib.groupBy("model", "point_idx").agg(F.sum("k").alias("ksum"))
    norm = math.sqrt(2 * math.pi)
    return dens.join(stats, "model").select(
        "model", F.col("point_idx").cast("int").alias("point_idx"),
        (F.col("start") + F.col("point_idx") * F.col("step")).alias("x"),
        F.try_divide(F.col("ksum"), F.col("n") * F.col("h") * F.lit(norm)).alias("density"),
        "bias", "spread")


def latest_epochs(history: DataFrame) -> DataFrame:
    """One row per (run_id, epoch): the one logged last."""
    w = Window.partitionBy("run_id", "epoch").orderBy(F.desc("logged_at"))
    return history.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def _usable(c: str) -> Column:
    return F.when(usable_rating(c), F.col(c))


def training_summary(history: DataFrame) -> DataFrame:
    h = latest_epochs(history)
    best = F.min(F.struct("val_loss", "epoch"))
    return h.groupBy("run_id").agg(
        F.first("model").alias("model"),
        F.count(F.lit(1)).alias("n_epochs"),
        F.max_by("train_loss", "epoch").alias("final_train_loss"),
        F.max_by("val_loss", "epoch").alias("final_val_loss"),
        best["val_loss"].alias("best_val_loss"),
        best["epoch"].cast("int").alias("best_epoch"),
        F.max_by("val_rmse", "epoch").alias("final_val_rmse"),
        F.min(_usable("val_rmse")).alias("min_val_rmse"),
        F.max_by("val_mae", "epoch").alias("final_val_mae"),
        F.min(_usable("val_mae")).alias("min_val_mae"))


def training_history_long(history: DataFrame) -> DataFrame:
    h = latest_epochs(history)
    long = h.select("run_id", "model", "epoch", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in HISTORY_METRICS])))
    return long.filter(F.col("value").isNotNull())


def best_run_per_model(summary: DataFrame) -> DataFrame:
    best = F.min(F.struct("best_val_loss", "run_id", "best_epoch"))
    return summary.groupBy("model").agg(best.alias("b")).select(
        "model", F.col("b.run_id").alias("run_id"), F.col("b.best_val_loss").alias("best_val_loss"),
        F.col("b.best_epoch").alias("best_epoch"))


# Reference SQL (DuckDB).
PAIRS_SQL = """pairs AS (
  SELECT p.model, p.line_no, p.prediction, least(greatest(r.rating, 1.0), 5.0) AS truth
  FROM (SELECT DISTINCT line_no, model, prediction FROM rating_predictions) p JOIN reviews r USING (line_no)
  WHERE p.prediction IS NOT NULL AND r.rating IS NOT NULL AND NOT isnan(r.rating))"""

METRICS_SQL = f"""{PAIRS_SQL},
metrics AS (SELECT model, count(*) AS n, avg((prediction - truth) ^ 2) AS mse,
                   sqrt(avg((prediction - truth) ^ 2)) AS rmse, avg(abs(prediction - truth)) AS mae
            FROM pairs GROUP BY model)"""

REGRESSION_METRICS_SQL = f"WITH {METRICS_SQL} SELECT model, n, mse, rmse, mae FROM metrics"

MODEL_LEADERBOARD_SQL = f"""WITH {METRICS_SQL},
long AS (UNPIVOT (SELECT model, mse, rmse, mae FROM metrics) ON mse, rmse, mae INTO NAME metric VALUE value)
SELECT model, metric, value, (row_number() OVER (PARTITION BY metric ORDER BY value, model))::INTEGER AS rank FROM long"""

BASELINE_METRICS_SQL = """WITH s AS (
  SELECT least(greatest(r.rating, 1.0), 5.0) AS truth
  FROM (SELECT DISTINCT line_no FROM rating_predictions) p JOIN reviews r USING (line_no)
  WHERE r.rating IS NOT NULL AND NOT isnan(r.rating)),
m AS (SELECT avg(truth) AS mu FROM s)
SELECT count(*) AS n, any_value(mu) AS mean_truth, avg((truth - mu) ^ 2) AS mse,
       sqrt(avg((truth - mu) ^ 2)) AS rmse, avg(abs(truth - mu)) AS mae FROM s, m"""

PREDICTION_COMPARISON_SQL = """SELECT p.line_no,
  CASE WHEN r.rating IS NOT NULL AND NOT isnan(r.rating) THEN least(greatest(r.rating, 1.0), 5.0) END AS truth,
""" + ",\n".join(f"  max(prediction) FILTER (WHERE model = '{m}') AS {m}" for m in MODELS) + """
FROM rating_predictions p LEFT JOIN reviews r USING (line_no)
GROUP BY p.line_no, r.rating"""

RESIDUAL_DISTRIBUTION_SQL = f"""WITH {PAIRS_SQL},
res AS (SELECT model, prediction - truth AS r FROM pairs),
st AS (SELECT model, count(*) AS n, avg(r) AS bias, stddev_samp(r) AS spread, min(r) AS lo, max(r) AS hi,
              stddev_samp(r) * pow(count(*), -0.2) AS h FROM res GROUP BY model),
grid AS (SELECT model, i AS point_idx, lo - 3 * h + i * (hi + 3 * h - (lo - 3 * h)) / 199 AS x, n, h, bias, spread
         FROM st, range(0, 200) t(i))
SELECT g.model, g.point_idx::INTEGER AS point_idx, g.x,
  sum(exp(-0.5 * ((g.x - res.r) / g.h) ^ 2)) / (g.n * g.h * sqrt(2 * pi())) AS density, g.bias, g.spread
FROM grid g JOIN res USING (model) GROUP BY g.model, g.point_idx, g.x, g.n, g.h, g.bias, g.spread"""

LATEST_SQL = """latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) AS r
                 FROM training_history) WHERE r = 1)"""

SUMMARY_SQL = f"""{LATEST_SQL},
summary AS (
  SELECT run_id, any_value(model) AS model, count(*) AS n_epochs,
    arg_max(train_loss, epoch) AS final_train_loss, arg_max(val_loss, epoch) AS final_val_loss,
    min(val_loss) AS best_val_loss,
    min(epoch) FILTER (WHERE val_loss = (SELECT min(val_loss) FROM latest l2 WHERE l2.run_id = latest.run_id))::INTEGER AS best_epoch,
    arg_max(val_rmse, epoch) AS final_val_rmse, min(val_rmse) FILTER (WHERE NOT isnan(val_rmse)) AS min_val_rmse,
    arg_max(val_mae, epoch) AS final_val_mae, min(val_mae) FILTER (WHERE NOT isnan(val_mae)) AS min_val_mae
  FROM latest GROUP BY run_id)"""

TRAINING_SUMMARY_SQL = f"WITH {SUMMARY_SQL} SELECT * FROM summary"

TRAINING_HISTORY_LONG_SQL = f"""WITH {LATEST_SQL}
SELECT run_id, model, epoch, metric, value FROM (
  UNPIVOT (SELECT run_id, model, epoch, train_loss, val_loss, val_rmse, val_mae FROM latest)
  ON train_loss, val_loss, val_rmse, val_mae INTO NAME metric VALUE value)"""

BEST_RUN_PER_MODEL_SQL = f"""WITH {SUMMARY_SQL}
SELECT model, run_id, best_val_loss, best_epoch FROM (
  SELECT *, row_number() OVER (PARTITION BY model ORDER BY best_val_loss, run_id) AS r FROM summary) WHERE r = 1"""
