"""Jobs over a dataset folder, one per published query.

Each job has the signature ``(spark, base) -> DataFrame``: it reads the
tables it needs from ``base`` and composes the operators. Nothing is
collected; the caller decides when to run, show or write the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.lexicon import Lexicon
from reviewlens.operators import activity, clean, ids
from reviewlens.operators import aspects as _aspects
from reviewlens.operators import evaluate as _evaluate
from reviewlens.operators import features as _features
from reviewlens.operators import items as _items
from reviewlens.operators import quality as _quality
from reviewlens.operators import sampling as _sampling
from reviewlens.operators import similarity as _similarity
from reviewlens.operators import text as _text
from reviewlens.session import run_folder, spread
from reviewlens.sources import dictionaries as _dicts
from reviewlens.sources import feed as _feed
from reviewlens.sources import reports as _reports
from reviewlens.sources import shards as _shards
from reviewlens.sources.tables import read_table
from reviewlens.streaming import ingest as _ingest


def _reviews(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "reviews")


# Cleaning
def trim_fields(spark, base):
    return clean.trim_fields(_reviews(spark, base))


def filter_identities(spark, base):
    return clean.filter_identities(_reviews(spark, base))


def clean_ratings(spark, base):
    return clean.clean_ratings(_reviews(spark, base))


def parse_dates(spark, base):
    return clean.parse_dates(_reviews(spark, base))


def text_lengths(spark, base):
    return clean.text_lengths(_reviews(spark, base))


# Activity
def review_counts(spark, base):
    return activity.review_counts(_reviews(spark, base))


def corpus_totals(spark, base):
    return activity.corpus_totals(_reviews(spark, base))


def activity_distribution(spark, base):
    return activity.activity_distribution(_reviews(spark, base))


def qualifying_entities(spark, base):
    return activity.qualifying_entities(_reviews(spark, base))


def filter_min_activity(spark, base):
    return activity.filter_min_activity(_reviews(spark, base)).select("line_no")


def top_entities(spark, base):
    return activity.top_entities(_reviews(spark, base))


def active_hotel_leaders(spark, base):
    return activity.active_hotel_leaders(_reviews(spark, base))


def hotel_rating_summary(spark, base):
    return activity.hotel_rating_summary(_reviews(spark, base))


# Ids
def encode_ids(spark, base):
    return ids.encode_ids(clean.clean_reviews(_reviews(spark, base)))


def compact_ids(spark, base):
    return ids.compact_ids(ids.with_ids(clean.clean_reviews(_reviews(spark, base))))


def interactions(spark, base):
    return ids.interactions(ids.with_ids(clean.clean_reviews(_reviews(spark, base))))


# Delivered feed


def _feed_table(spark, base):
    return spread(read_table(spark, base, "review_feed"), "feed_id")


def validate_reviews(spark, base):
    return _feed.validate_reviews(_feed_table(spark, base))


def read_reviews(spark, base):
    return _feed.read_reviews(_feed_table(spark, base))


def count_records(spark, base):
    return _feed.count_records(read_table(spark, base, "review_feed"))


def ingest_audit(spark, base):
    return _feed.ingest_audit(_feed_table(spark, base))


def feed_file_audit(spark, base):
    return _feed.feed_file_audit(_feed_table(spark, base))


def monthly_feed_volume(spark, base):
    return _feed.monthly_feed_volume(_feed_table(spark, base))


def merge_deliveries(spark, base):
    """The review corpus with the delivered reviews it lacks, written as a table."""
    merged = _quality.merge_deliveries(_reviews(spark, base), _feed_table(spark, base))
    return _reports.write_table(merged, run_folder(spark, "merged_reviews"))


# Features


def _clean(spark, base):
    return clean.clean_reviews(_reviews(spark, base))


def _clean_texts(spark, base):
    """Clean reviews for work on whole texts, spread over all cores."""
    return clean.clean_reviews(spread(_reviews(spark, base)))


def flatten_sub_ratings(spark, base):
    return _features.flatten_sub_ratings(_clean(spark, base))


def impute_sub_ratings(spark, base):
    return _features.impute_sub_ratings(_clean(spark, base))


def content_features(spark, base):
    return _features.content_features(_clean(spark, base))


def feature_moments(spark, base):
    return _features.feature_moments(_clean(spark, base))


def standardize(spark, base):
    return _features.standardize(_clean(spark, base))


def describe_features(spark, base):
    return _features.describe_features(_clean(spark, base))


# Sampling


def sample_exact(spark, base):
    return _sampling.sample_exact(_clean(spark, base)).select("line_no")


def train_val_split(spark, base):
    return _sampling.train_val_split(_clean(spark, base)).select("line_no", "split")


# Items


def _encoded(spark, base):
    return ids.with_ids(_clean(spark, base))


def pair_ratings(spark, base):
    return _items.pair_ratings(_encoded(spark, base))


def rating_matrix(spark, base):
    return _items.rating_matrix(_items.pair_ratings(_encoded(spark, base)))


def hotel_targets(spark, base):
    return _items.hotel_targets(_items.pair_ratings(_encoded(spark, base)))


# Evaluation of logged predictions and training histories


def _predictions(spark, base):
    return read_table(spark, base, "rating_predictions")


def _history(spark, base):
    return read_table(spark, base, "training_history")


def regression_metrics(spark, base):
    return _evaluate.regression_metrics(_predictions(spark, base), _reviews(spark, base))


def model_leaderboard(spark, base):
    return _evaluate.model_leaderboard(regression_metrics(spark, base))


def baseline_metrics(spark, base):
    return _evaluate.baseline_metrics(_predictions(spark, base), _reviews(spark, base))


def prediction_comparison(spark, base):
    return _evaluate.prediction_comparison(_predictions(spark, base), _reviews(spark, base))


def residual_distribution(spark, base):
    return _evaluate.residual_distribution(
        _evaluate.scored_pairs(_predictions(spark, base), _reviews(spark, base)))


def training_history_long(spark, base):
    return _evaluate.training_history_long(_history(spark, base))


def training_summary_table(spark, base):
    """Per-run summary, written as CSV with a header and read back."""
    return _reports.write_csv_summary(_evaluate.training_summary(_history(spark, base)),
                                      run_folder(spark, "training_summary"))


def best_run_per_model(spark, base):
    return _evaluate.best_run_per_model(_evaluate.training_summary(_history(spark, base)))


# Text


def lexicon(spark, base) -> Lexicon:
    t = {n: read_table(spark, base, n) for n in
         ("stop_words", "lemma_forms", "sentiment_lexicon", "sentiment_modifiers", "aspect_terms")}
    return Lexicon.from_union(t["stop_words"], t["lemma_forms"], t["sentiment_lexicon"],
                              t["sentiment_modifiers"], t["aspect_terms"])


def normalize_text(spark, base):
    return _text.normalize_text(_clean_texts(spark, base), lexicon(spark, base))


def raw_text_sentiment(spark, base):
    return _text.with_written_sentiment(_clean_texts(spark, base), lexicon(spark, base)).select("line_no", *_text.SENTIMENT_COLUMNS)


def sentiment_scores(spark, base):
    return _text.sentiment_scores(_clean_texts(spark, base), lexicon(spark, base))


def aspect_mentions(spark, base):
    return _aspects.aspect_mentions(_clean_texts(spark, base), lexicon(spark, base))


def aspect_phrases(spark, base):
    return _aspects.aspect_phrases(_clean_texts(spark, base), lexicon(spark, base))


def aspect_sentiment(spark, base):
    return _aspects.aspect_sentiment(_clean_texts(spark, base), lexicon(spark, base))


def hotel_aspect_sentiment(spark, base):
    return _aspects.hotel_aspect_sentiment(_clean_texts(spark, base), lexicon(spark, base))


def _processed(spark, base):
    return _text.processed_tokens(_clean_texts(spark, base), lexicon(spark, base))


def tfidf_vocabulary(spark, base):
    return _text.tfidf_vocabulary(_processed(spark, base))


def tfidf(spark, base):
    p = _processed(spark, base)
    return _text.tfidf(p, _text.tfidf_vocabulary(p))


def quarantine_rejects(spark, base):
    """Rejected delivered lines, written to a quarantine table."""
    rejects = _feed.quarantine_rejects(_feed_table(spark, base))
    return _reports.write_table(rejects, run_folder(spark, "quarantine"))


# Reports
def corpus_report(spark, base):
    """One-row corpus profile, written as one JSON document."""
    return _reports.write_json_report(activity.corpus_profile(_reviews(spark, base)),
                                      run_folder(spark, "corpus_report"))


def active_subset_report(spark, base):
    """Raw-input statistics of the active-subset preparation, as JSON."""
    return _reports.write_json_report(activity.unfiltered_statistics(_reviews(spark, base)),
                                      run_folder(spark, "active_subset_report"))


# Shards
SHARD_COLUMNS = ("line_no", "hotel_url", "author", "rating")


def _written_shards(spark, base, chunk_size=_shards.DEFAULT_CHUNK_SIZE):
    path = run_folder(spark, "shards")
    _shards.write_shards(_clean(spark, base).select(*SHARD_COLUMNS), path, chunk_size)
    return path


def write_shards(spark, base, chunk_size=_shards.DEFAULT_CHUNK_SIZE):
    path = _written_shards(spark, base, chunk_size)
    return _shards.read_shards(spark, path).select("line_no", "shard")


def read_shards(spark, base, shard=None, chunk_size=_shards.DEFAULT_CHUNK_SIZE):
    path = _written_shards(spark, base, chunk_size)
    return _shards.read_shards(spark, path, shard).select("line_no", "shard", "hotel_url", "author", "rating")


def shard_manifest(spark, base, chunk_size=_shards.DEFAULT_CHUNK_SIZE):
    return _shards.read_manifest(spark, _written_shards(spark, base, chunk_size))


def dataset_status(spark, base, chunk_size=_shards.DEFAULT_CHUNK_SIZE):
    return _shards.dataset_status(shard_manifest(spark, base, chunk_size))


def shard_offsets(spark, base, chunk_size=_shards.DEFAULT_CHUNK_SIZE):
    return _shards.shard_offsets(shard_manifest(spark, base, chunk_size))


def rows_by_number(spark, base, chunk_size=_shards.DEFAULT_CHUNK_SIZE):
    """Stored reviews whose row numbers are the line numbers of the logged predictions."""
    numbers = read_table(spark, base, "rating_predictions").select(F.col("line_no").alias("row_number"))
    return _shards.rows_by_number(spark, _written_shards(spark, base, chunk_size), numbers) \
        .select("row_number", "shard", "position", "line_no", "hotel_url", "author", "rating")


def merge_counts(spark, base, chunk_size=_shards.DEFAULT_CHUNK_SIZE):
    path = _written_shards(spark, base, chunk_size)
    return _shards.merge_counts(_shards.shard_counts(_shards.read_shards(spark, path)))


def training_batches(spark, base, chunk_size=_shards.DEFAULT_CHUNK_SIZE, batch_size=64, seed=42):
    path = _written_shards(spark, base, chunk_size)
    return _sampling.training_batches(_shards.read_shards(spark, path), batch_size, seed) \
        .select("line_no", "shard", "batch", "position")


# Stored dictionaries
def id_dictionary_store(spark, base):
    """Clean reviews in two batches (first half by line_no, then the rest);
    each batch extends the stored hotel and author dictionaries."""
    rows = _clean(spark, base).select("line_no", "hotel_url", "author")
    n = rows.count()
    numbered = ids.dense_index(rows, ["line_no"], "_pos")
    batches = numbered.withColumn("batch", F.when(F.col("_pos") < n // 2, 1).otherwise(2))
    dataset = run_folder(spark, "dataset")
    out = None
    for b in (1, 2):
        part = batches.filter(F.col("batch") == b)
        for kind, col in (("hotel", "hotel_url"), ("author", "author")):
            d = _dicts.extend_dictionary(spark, dataset, kind, part, col, b)
            if b == 2:
                d = d.select(F.lit(kind).alias("kind"), "key", "id", "batch")
                out = d if out is None else out.unionByName(d)
    return out


# Hotel profiles and similarity
def review_vectors(spark, base):
    """(line_no, hotel_url, rating, features) of every clean review, with the 14
    entries of its profile vector."""
    return _items.review_vectors(_clean_texts(spark, base), lexicon(spark, base)).select("line_no", "hotel_url", "rating", "features")


def with_hotel_ids(spark, base, hotels):
    """``hotels``, one row for each hotel_url, with hotel_id in its place. Reviews are
    aggregated by hotel_url first, so that none of them is joined with its id."""
    known = ids.first_seen_dictionary(_clean(spark, base), "hotel_url").select(F.col("key").alias("hotel_url"), F.col("id").alias("hotel_id"))
    return hotels.join(known, "hotel_url").select("hotel_id", *(c for c in hotels.columns if c != "hotel_url"))


def hotel_profiles(spark, base):
    return with_hotel_ids(spark, base, _items.hotel_profiles(review_vectors(spark, base), key="hotel_url"))


def hotel_training_set(spark, base):
    profiles = hotel_profiles(spark, base)
    return _items.hotel_training_set(profiles, _items.hotel_targets(_items.pair_ratings(_encoded(spark, base))))


def _hotel_unit_vectors(spark, base):
    """Standardised unit profiles. The profile table (one row per hotel) is
    checkpointed to the shared folder first, which cuts the long text and
    id lineage before the search reads it several times."""
    run_folder(spark, "profiles")
    profiles = hotel_profiles(spark, base).checkpoint()
    return _similarity.standardized_unit_vectors(profiles, width=len(_items.PROFILE_FEATURES))


def similar_hotels(spark, base, k=5):
    return _similarity.nearest_exact(_hotel_unit_vectors(spark, base), k)


def similar_hotels_approx(spark, base, k=5):
    return _similarity.nearest_approx(_hotel_unit_vectors(spark, base), k)


# Streaming
def resumable_ingest(spark, base):
    """Ingest the delivered feed as a stream; returns the ingested reviews."""
    dataset = run_folder(spark, "stream_dataset")
    _ingest.run_ingest(spark, _ingest.feed_stream(spark, f"{base.rstrip('/')}/review_feed.parquet"), dataset)
    return _ingest.ingested_reviews(spark, dataset)


def feed_hotel_counts_stream(spark, base):
    """Per-hotel running count and mean rating maintained by a stream."""
    folder = run_folder(spark, "hotel_counts")
    _ingest.run_hotel_counts(spark, _ingest.feed_stream(spark, f"{base.rstrip('/')}/review_feed.parquet"), folder)
    return spark.read.parquet(f"{folder}/result")


# Quality and trends
def duplicate_reviews(spark, base):
    return _quality.duplicate_reviews(_reviews(spark, base))


def hotel_rating_trend(spark, base):
    return _quality.hotel_rating_trend(_reviews(spark, base))


def author_rating_bias(spark, base):
    return _quality.author_rating_bias(_reviews(spark, base))
