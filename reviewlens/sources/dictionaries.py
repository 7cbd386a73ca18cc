"""Stored id dictionaries that grow batch by batch.

A dictionary is a table ``(key, id, batch)`` per kind ('hotel', 'author')
stored under ``<dataset>/dictionaries/kind=<kind>/batch=<b>``. Extending it
with a new batch reads only the batches before it, numbers the keys not yet
stored in order of first appearance in the batch, continuing after the
stored maximum, and overwrites just this batch's partition. Running the same
batch again therefore rewrites the same rows: an interrupted or repeated
batch never adds ids twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from reviewlens.operators.ids import dense_index

DICTIONARY_SCHEMA = StructType([
    StructField("key", StringType(), False),
    StructField("id", LongType(), False),
    StructField("batch", IntegerType(), False),
])


def dictionary_path(dataset: str, kind: str) -> str:
    return f"{dataset.rstrip('/')}/dictionaries/kind={kind}"


def load_dictionary(spark: SparkSession, dataset: str, kind: str,
                    before_batch: int | None = None) -> DataFrame:
    """Stored (key, id, batch) rows of one kind; empty when none exist."""
    path = dictionary_path(dataset, kind)
    try:
        df = spark.read.schema(DICTIONARY_SCHEMA).parquet(path)
    except Exception as e:  # a missing folder means an empty dictionary
        if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
            raise
        return spark.createDataFrame([], DICTIONARY_SCHEMA)
    if before_batch is not None:
        df = df.filter(F.col("batch") < F.lit(int(before_batch)))
    return df


def new_entries(stored: DataFrame, rows: DataFrame, key_col: str, order_col, batch: int) -> DataFrame:
    """(key, id, batch) for keys of ``rows`` missing from ``stored``.

    ``order_col`` is one column or a list (compared left to right). Ids continue at max(stored id) + 1, or 0, in order of
    each new key's first appearance. Only keys cross the shuffle, once each
    after a map-side minimum, so a key, file or arrival time holding a
    large share of the rows costs one record per task; the anti-join
    against the stored keys is planned by the optimizer.
    """
    cols = [order_col] if isinstance(order_col, str) else list(order_col)
    firsts = rows.filter(F.col(key_col).isNotNull()) \
        .groupBy(F.col(key_col).alias("key")).agg(F.min(F.struct(*cols)).alias("_first")) \
        .select("key", *[F.col(f"_first.{c}").alias(f"_o{i}") for i, c in enumerate(cols)])
    fresh = firsts.join(stored.select("key"), "key", "left_anti")
    start = stored.agg(F.coalesce(F.max("id") + 1, F.lit(0)).cast("long")).scalar()
    numbered = dense_index(fresh, [f"_o{i}" for i in range(len(cols))] + ["key"], "_rank", even=False)
    return numbered.select("key", (F.col("_rank") + start).cast("long").alias("id"),
                           F.lit(int(batch)).cast("int").alias("batch"))


def extend_dictionary(spark: SparkSession, dataset: str, kind: str, rows: DataFrame,
                      key_col: str, batch: int, order_col="line_no") -> DataFrame:
    """Store this batch's new keys for ``kind`` and return the full dictionary."""
    stored = load_dictionary(spark, dataset, kind, before_batch=batch)
    added = new_entries(stored, rows, key_col, order_col, batch)
    added.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("batch").parquet(dictionary_path(dataset, kind))
    return load_dictionary(spark, dataset, kind)


def apply_dictionary(rows: DataFrame, dictionary: DataFrame, key_col: str, id_col: str) -> DataFrame:
    """Attach ``id_col`` by joining on the key."""
    return rows.join(dictionary.select(F.col("key").alias(key_col), F.col("id").alias(id_col)),
                     key_col)


# Reference SQL (DuckDB): the first floor(N/2) clean reviews by line_no form
# batch 1. Batch-1 keys are numbered by first appearance and batch-2 keys
# continue after them, so every id equals the key's global first-seen rank.
from reviewlens.operators.clean import CLEAN_REVIEWS_SQL

ID_DICTIONARY_STORE_SQL = f"""WITH {CLEAN_REVIEWS_SQL},
pos AS (SELECT *, row_number() OVER (ORDER BY line_no) - 1 AS p, count(*) OVER () AS total FROM clean),
b AS (SELECT *, CASE WHEN p < total // 2 THEN 1 ELSE 2 END AS batch FROM pos),
firsts AS (SELECT 'hotel' AS kind, hotel_url AS key, min(line_no) AS f, min(batch) AS batch FROM b GROUP BY hotel_url
           UNION ALL SELECT 'author', author, min(line_no), min(batch) FROM b GROUP BY author)
SELECT kind, key, (row_number() OVER (PARTITION BY kind ORDER BY f) - 1)::BIGINT AS id, batch::INTEGER AS batch
FROM firsts"""
