"""Incremental, restartable ingestion of the delivered review feed.

The feed is read with Structured Streaming and each micro-batch is handled
in ``foreachBatch``:

1. lines are parsed once (VARIANT) and classified; rejects are written to
   the quarantine table, partitioned by batch id;
2. the batch's kept lines, in (arrived_at, file_name, line_in_file) order,
   extend the stored hotel and author dictionaries: keys not seen in
   earlier batches get the next ids in order of first appearance;
3. the id-encoded reviews are written to the review table, partitioned by
   batch id.

Every write overwrites only its own ``batch`` partition and dictionaries
read only earlier batches, so a micro-batch replayed after a failure or
restart rewrites exactly the same rows: nothing is repeated or lost and
ids never change. Progress (which input has been consumed) lives in the
stream checkpoint.

A second stream keeps a running count and mean rating per hotel in
Structured Streaming's state store and rewrites the (one row per hotel)
result table on every trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.text import strip_ws
from reviewlens.session import spread
from reviewlens.sources import dictionaries as D
from reviewlens.sources.feed import classify

STREAM_ORDER = ("arrived_at", "file_name", "line_in_file")


def _is_directory(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.getFileStatus(jpath).isDirectory()


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The delivered-feed table at ``path`` (a folder of Parquet files, a
    glob of such folders, or one Parquet file) as a streaming DataFrame."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if any(ch in path for ch in "*?[{") or _is_directory(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def _batch_rows(batch: DataFrame) -> DataFrame:
    """Classified lines with trimmed keys and their position in stream order."""
    c = classify(batch).withColumn("hotel_url", strip_ws("hotel_url")).withColumn("author", strip_ws("author"))
    return c


def process_batch(spark: SparkSession, dataset: str, batch: DataFrame, batch_id: int) -> None:
    """Quarantine, dictionary extension and review append for one batch."""
    c = _batch_rows(spread(batch, "feed_id")).persist()
    try:
        store_rejects(c, dataset, batch_id)
        kept = c.filter(F.col("outcome") == "kept").select("feed_id", "hotel_url", "author", "rating", *STREAM_ORDER)
        encoded = encode_keys(spark, dataset, kept, kept, int(batch_id) + 1)
        append_batch(encoded.select("feed_id", "hotel_id", "author_id", "rating"), f"{dataset}/reviews", batch_id)
    finally:
        c.unpersist()


def append_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's partition of the table at ``path``, replacing what an
    interrupted run of the same batch left there."""
    rows.withColumn("batch", F.lit(int(batch_id))).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("batch").parquet(path)


def store_rejects(classified: DataFrame, dataset: str, batch_id: int) -> None:
    """Add a batch's rejected lines, with their reasons, to the quarantine table."""
    rejects = classified.filter(F.col("outcome").isin("malformed", "missing_key")).select(
        "feed_id", "file_name", "line_in_file", F.col("outcome").alias("reason"),
        F.coalesce("missing_keys", F.array().cast("array<string>")).alias("missing"), "line")
    append_batch(rejects, f"{dataset}/quarantine", batch_id)


def encode_keys(spark: SparkSession, dataset: str, kept: DataFrame, rows: DataFrame, dictionary_batch: int) -> DataFrame:
    """``rows`` with hotel_id and author_id. Keys of ``kept`` that the stored
    dictionaries lack are added to them first, in stream order."""
    order = [*STREAM_ORDER, "feed_id"]
    for kind, key, id_col in (("hotel", "hotel_url", "hotel_id"), ("author", "author", "author_id")):
        rows = D.apply_dictionary(rows, D.extend_dictionary(spark, dataset, kind, kept, key, dictionary_batch, order), key, id_col)
    return rows


def run_ingest(spark: SparkSession, feed: DataFrame, dataset: str, available_now: bool = True):
    """Start the ingest stream over ``feed``; with ``available_now`` it
    consumes what is there, stops, and returns after the last batch."""
    writer = feed.writeStream.foreachBatch(lambda df, bid: process_batch(spark, dataset, df, bid)) \
        .option("checkpointLocation", f"{dataset}/_checkpoints/ingest")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def ingested_reviews(spark: SparkSession, dataset: str) -> DataFrame:
    return spark.read.parquet(f"{dataset}/reviews").select("feed_id", "hotel_id", "author_id", "rating")


def hotel_counts(feed: DataFrame) -> DataFrame:
    """Streaming aggregate: kept lines and mean JSON-number rating per hotel."""
    kept = _batch_rows(feed).filter(F.col("outcome") == "kept")
    return kept.groupBy(F.col("hotel_url").alias("hotel")).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("rating").alias("mean_rating"))


def run_hotel_counts(spark: SparkSession, feed: DataFrame, folder: str, available_now: bool = True):
    """Maintain the per-hotel result table under ``folder``/result.

    The running aggregate is Structured Streaming state (in the stream
    checkpoint); each trigger writes the complete, one-row-per-hotel
    result, replacing the previous version.
    """
    def write(df, batch_id):
        df.write.mode("overwrite").parquet(f"{folder}/result")

    writer = hotel_counts(feed).writeStream.outputMode("complete").foreachBatch(write) \
        .option("checkpointLocation", f"{folder}/_checkpoints/hotel_counts")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# Reference SQL (DuckDB): one uninterrupted pass over the whole feed.
from reviewlens.sources.feed import FEED_OUTCOME_SQL

_RATING_SQL = """CASE WHEN json_type(line, '$.rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
       THEN json_extract(line, '$.rating')::DOUBLE END"""

KEPT_FEED_SQL = f"""{FEED_OUTCOME_SQL},
kept AS (SELECT feed_id, h, a, {_RATING_SQL} AS rating,
                row_number() OVER (ORDER BY arrived_at, file_name, line_in_file, feed_id) AS pos
         FROM outcomes WHERE outcome = 'kept')"""

RESUMABLE_INGEST_SQL = f"""WITH {KEPT_FEED_SQL},
hid AS (SELECT h, row_number() OVER (ORDER BY min(pos)) - 1 AS hotel_id FROM kept GROUP BY h),
aid AS (SELECT a, row_number() OVER (ORDER BY min(pos)) - 1 AS author_id FROM kept GROUP BY a)
SELECT feed_id, hotel_id, author_id, rating FROM kept JOIN hid USING (h) JOIN aid USING (a)"""

FEED_HOTEL_COUNTS_SQL = f"""WITH {KEPT_FEED_SQL}
SELECT h AS hotel, count(*) AS n_reviews, avg(rating) AS mean_rating FROM kept GROUP BY h"""
