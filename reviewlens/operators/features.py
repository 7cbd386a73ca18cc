"""Numeric review features: sub-ratings, content examples and their moments.

Dataset-wide statistics (imputation means, feature moments) are one
aggregation each, attached to the rows as scalar subqueries: no join, no
driver round trip, and Spark merges the subqueries into a single job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import usable_rating
from reviewlens.operators.activity import KNOWN_SUB_RATINGS, sub_rating_name
from reviewlens.operators.clean import CLEAN_REVIEWS_SQL, WS_SQL, with_lengths

# Feature names of the 8-entry content example, in vector order.
CONTENT_FEATURES = tuple(k.replace(" ", "_") for k in KNOWN_SUB_RATINGS) + ("text_length", "title_length")


def _sub(key: str) -> Column:
    v = F.try_element_at("property_dict", F.lit(key))
    return F.when(usable_rating(v), v)


def flatten_sub_ratings(clean: DataFrame) -> DataFrame:
    """Long form (line_no, column, value) for every clean review and every key
    that any clean review has. The keys reach the rows as one array, so no row
    is joined or shuffled."""
    keys = clean.select(F.explode(F.map_keys("property_dict")).alias("k")).distinct() \
        .agg(F.collect_list("k")).scalar()
    return clean.select("line_no", "property_dict", F.explode(keys).alias("k")).select(
        "line_no", F.concat(F.lit("rating_"), F.translate("k", " ", "_")).alias("column"),
        F.try_element_at("property_dict", F.col("k")).alias("value"))


def other_sub_ratings() -> Column:
    """The review's sub-ratings beside the six known ones, by key as written."""
    return F.coalesce(F.map_filter("property_dict", lambda k, v: ~k.isin(*KNOWN_SUB_RATINGS) & usable_rating(v)),
                      F.create_map().cast("map<string,double>"))


def fit_sub_rating_means(clean: DataFrame) -> list:
    """Dataset mean of each known sub-rating (None when never present):
    one aggregation, six numbers to the driver."""
    row = clean.agg(*[F.avg(_sub(k)).alias(f"m{i}") for i, k in enumerate(KNOWN_SUB_RATINGS)]).first()
    return [row[f"m{i}"] for i in range(len(KNOWN_SUB_RATINGS))]


def imputed_sub_ratings(clean: DataFrame, means: list | None = None) -> list[Column]:
    """The six known sub-ratings, missing values replaced by the fitted mean."""
    means = fit_sub_rating_means(clean) if means is None else means
    return [F.coalesce(_sub(k), F.lit(m).cast("double")).alias(sub_rating_name(k))
            for k, m in zip(KNOWN_SUB_RATINGS, means)]


def impute_sub_ratings(clean: DataFrame) -> DataFrame:
    return clean.select("line_no", *imputed_sub_ratings(clean))


def content_vector() -> Column:
    """The content example of a review with its lengths: zero-filled sub-ratings,
    then both lengths."""
    return F.array(*[F.coalesce(_sub(k), F.lit(0.0)) for k in KNOWN_SUB_RATINGS],
                   F.col("text_length").cast("double"), F.col("title_length").cast("double"))


def content_features(clean: DataFrame, transform=None) -> DataFrame:
    """(line_no, features[8], label): zero-filled sub-ratings and lengths.

    ``transform``, if given, is a ``DataFrame -> DataFrame`` callable applied
    to the result (for example a pandas UDF over ``features``); it must keep
    the three columns.
    """
    out = with_lengths(clean).select("line_no", content_vector().alias("features"),
                    F.when(usable_rating("rating"), F.col("rating")).alias("label"))
    return out.transform(transform) if transform is not None else out


def moments(df: DataFrame, col: str, names: tuple[str, ...]) -> DataFrame:
    """(feature, position, mean, std) of an array column, population std."""
    stats = df.agg(*[F.avg(F.col(col)[i]).alias(f"mean{i}") for i in range(len(names))],
                   *[F.stddev_pop(F.col(col)[i]).alias(f"std{i}") for i in range(len(names))])
    return stats.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("feature"), F.lit(i).alias("position"),
                 F.col(f"mean{i}").alias("mean"), F.col(f"std{i}").alias("std"))
        for i, n in enumerate(names)])))


def feature_moments(clean: DataFrame) -> DataFrame:
    return moments(content_features(clean), "features", CONTENT_FEATURES)


def standardize_with(df: DataFrame, col: str, stats: DataFrame, out: str = "z") -> DataFrame:
    """z = (x - mean) / std per entry, 0 where std is 0 (or undefined).

    ``stats`` is a moments table; its means and stds travel as two
    array-valued scalar subqueries.
    """
    ordered = stats.select(F.array_sort(F.collect_list(F.struct("position", "mean", "std"))).alias("s"))
    means = ordered.select(F.transform("s", lambda x: x["mean"])).scalar()
    stds = ordered.select(F.transform("s", lambda x: x["std"])).scalar()
    z = F.transform(col, lambda x, i: F.when(
        F.coalesce(F.element_at("_stds", i + 1), F.lit(0.0)) == 0, F.lit(0.0))
        .otherwise((x - F.element_at("_means", i + 1)) / F.element_at("_stds", i + 1)))
    return df.withColumn("_means", means).withColumn("_stds", stds) \
             .withColumn(out, z).drop("_means", "_stds")


def standardize(clean: DataFrame) -> DataFrame:
    cf = content_features(clean)
    return standardize_with(cf, "features", moments(cf, "features", CONTENT_FEATURES)).select("line_no", "z")


def describe_features(clean: DataFrame) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles, max of three columns."""
    df = with_lengths(clean)
    long = df.select(F.inline(F.array(
        F.struct(F.lit("rating").alias("feature"), F.when(usable_rating("rating"), F.col("rating")).alias("v")),
        F.struct(F.lit("text_length").alias("feature"), F.col("text_length").cast("double").alias("v")),
        F.struct(F.lit("title_length").alias("feature"), F.col("title_length").cast("double").alias("v")))))
    return long.filter(F.col("v").isNotNull()).groupBy("feature").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.percentile("v", F.lit(0.25)).alias("q25"), F.percentile("v", F.lit(0.5)).alias("q50"),
        F.percentile("v", F.lit(0.75)).alias("q75"), F.max("v").alias("max"))


# Reference SQL (DuckDB).
def _sql_sub(k: str) -> str:
    return f"CASE WHEN NOT isnan(property_dict['{k}']) THEN property_dict['{k}'] END"


_LEN_SQL = {c: f"length(coalesce(regexp_replace({c}, '^{WS_SQL}+|{WS_SQL}+$', '', 'g'), ''))::DOUBLE"
            for c in ("text", "title")}
CONTENT_VECTOR_SQL = "[" + ", ".join([f"coalesce({_sql_sub(k)}, 0.0)" for k in KNOWN_SUB_RATINGS]
                                     + [_LEN_SQL["text"], _LEN_SQL["title"]]) + "]"

IMPUTE_SUB_RATINGS_SQL = f"""WITH {CLEAN_REVIEWS_SQL},
m AS (SELECT {', '.join(f'avg({_sql_sub(k)}) AS m{i}' for i, k in enumerate(KNOWN_SUB_RATINGS))} FROM clean)
SELECT line_no, {', '.join(f'coalesce({_sql_sub(k)}, m{i}) AS {sub_rating_name(k)}' for i, k in enumerate(KNOWN_SUB_RATINGS))}
FROM clean, m"""

FLATTEN_SUB_RATINGS_SQL = f"""WITH {CLEAN_REVIEWS_SQL},
keys AS (SELECT DISTINCT unnest(map_keys(property_dict)) AS k FROM clean)
SELECT line_no, 'rating_' || replace(k, ' ', '_') AS "column", property_dict[k] AS value
FROM clean, keys"""

CONTENT_FEATURES_SQL = f"""WITH {CLEAN_REVIEWS_SQL}
SELECT line_no, {CONTENT_VECTOR_SQL} AS features,
  CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating END AS label FROM clean"""

FEATURE_MOMENTS_SQL = f"""WITH {CLEAN_REVIEWS_SQL},
f AS (SELECT {CONTENT_VECTOR_SQL} AS x FROM clean),
names AS (SELECT * FROM (VALUES {', '.join(f"('{n}', {i})" for i, n in enumerate(CONTENT_FEATURES))}) t(feature, position))
SELECT feature, position::INTEGER AS position, avg(x[position + 1]) AS mean, stddev_pop(x[position + 1]) AS std
FROM f, names GROUP BY feature, position"""

STANDARDIZE_SQL = f"""WITH {CLEAN_REVIEWS_SQL},
f AS (SELECT line_no, {CONTENT_VECTOR_SQL} AS x FROM clean),
e AS (SELECT line_no, i, x[i] AS v FROM f, range(1, 9) r(i)),
s AS (SELECT i, avg(v) AS m, stddev_pop(v) AS sd FROM e GROUP BY i)
SELECT line_no, list(CASE WHEN coalesce(sd, 0) = 0 THEN 0.0 ELSE (v - m) / sd END ORDER BY e.i) AS z
FROM e JOIN s USING (i) GROUP BY line_no"""

DESCRIBE_FEATURES_SQL = f"""WITH {CLEAN_REVIEWS_SQL},
long AS (
  SELECT 'rating' AS feature, rating AS v FROM clean WHERE rating IS NOT NULL AND NOT isnan(rating)
  UNION ALL SELECT 'text_length', {_LEN_SQL['text']} FROM clean
  UNION ALL SELECT 'title_length', {_LEN_SQL['title']} FROM clean)
SELECT feature, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM long GROUP BY feature"""
