"""New deliveries for a dataset that is already prepared.

``plans.prepare.prepare`` leaves id dictionaries and sub-rating means beside its
shards. This stream gives newly delivered lines the same features: known hotels and
authors keep their ids, new ones get the next, and gaps take the stored means, which
deliveries never change. Nothing that was prepared before is read or written again.

Each micro-batch replaces its own partition of every table it writes, and reads only
the dictionary entries of earlier batches. A run that stops anywhere, inside a batch
too, therefore goes on as if it had never stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.lexicon import Lexicon
from reviewlens.operators.aspects import ASPECT_COLUMNS
from reviewlens.operators.clean import clean_reviews
from reviewlens.operators.text import SENTIMENT_COLUMNS
from reviewlens.plans import jobs
from reviewlens.plans.prepare import SUB_RATING_COLUMNS, prepare, review_features, stored_means
from reviewlens.session import run_folder, spread
from reviewlens.sources.feed import classify
from reviewlens.sources.shards import read_shards
from reviewlens.streaming.ingest import STREAM_ORDER, append_batch, encode_keys, feed_stream, store_rejects

PREPARED_BATCHES = 1  # dictionary batches that preparation itself wrote
FEATURES = ("hotel_id", "author_id", "rating", "review_date", "text_length", "title_length", *SUB_RATING_COLUMNS, *SENTIMENT_COLUMNS, *ASPECT_COLUMNS)


def extend_batch(spark: SparkSession, dataset: str, lex: Lexicon, means: list, batch: DataFrame, batch_id: int) -> None:
    """Quarantine a batch's rejected lines and append the features of the others."""
    lines = classify(spread(batch, "feed_id")).persist()
    try:
        store_rejects(lines, dataset, batch_id)
        kept = clean_reviews(lines.where("outcome = 'kept'"))
        keys = kept.select("feed_id", "hotel_url", "author", *STREAM_ORDER)
        encoded = encode_keys(spark, dataset, keys, review_features(kept, lex, means, "feed_id"), PREPARED_BATCHES + 1 + int(batch_id))
        append_batch(encoded.select("feed_id", *FEATURES), f"{dataset}/deliveries", batch_id)
    finally:
        lines.unpersist()


def extend_dataset(spark: SparkSession, feed: DataFrame, dataset: str, lex: Lexicon) -> None:
    """Process every line of the stream ``feed`` that earlier calls for the same
    ``dataset`` have not, then return."""
    means = stored_means(spark, dataset)
    feed.writeStream.foreachBatch(lambda batch, batch_id: extend_batch(spark, dataset, lex, means, batch, batch_id)) \
        .option("checkpointLocation", f"{dataset}/_checkpoints/deliveries").trigger(availableNow=True).start().awaitTermination()


def delivered_features(spark: SparkSession, dataset: str) -> DataFrame:
    """The feature rows that deliveries added, by feed_id."""
    return spark.read.parquet(f"{dataset}/deliveries").select("feed_id", *FEATURES)


def extend_prepared_dataset(spark: SparkSession, base: str, dataset: str | None = None) -> DataFrame:
    """The features of all lines of ``review_feed``, added to the prepared
    ``dataset``. Without one, the whole of ``reviews`` is prepared first."""
    lex = jobs.lexicon(spark, base)
    if dataset is None:
        dataset = run_folder(spark, "prepared")
        prepare(spark, spread(jobs._reviews(spark, base)), lex, dataset)
    extend_dataset(spark, feed_stream(spark, f"{base.rstrip('/')}/review_feed.parquet"), dataset, lex)
    return delivered_features(spark, dataset)


def all_features(spark: SparkSession, dataset: str) -> DataFrame:
    """Prepared and delivered rows together; line_no or feed_id says where a row is from."""
    return read_shards(spark, f"{dataset}/shards").select("line_no", *FEATURES) \
        .unionByName(delivered_features(spark, dataset), allowMissingColumns=True)
