"""Each corpus operator applied to its whole table: (spark, dataset folder) -> DataFrame.

Tokenizer files lie in the folder that the environment variable TOKENIZER_DIR
names, on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import jaccard_join, mixing, perplexity_rules, pivot_search, quality_model, secret_scan, token_records, unigram_pieces, warc, word_merges
from reviewlens.sources.tables import read_table


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Each document's shingle count and near-duplicate group."""
    return jaccard_join.near_duplicate_groups(read_table(spark, base, "documents"))


def token_file(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as token records, and what reading them back gives."""
    index = token_records.write_token_records(read_table(spark, base, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_records.record_checksums(index)


def secrets(spark: SparkSession, base: str) -> DataFrame:
    """All secrets of each document, with a network trained on the patterns' findings."""
    docs = read_table(spark, base, "documents")
    return secret_scan.scan_secrets(docs, secret_scan.train_on_findings(secret_scan.labelled_findings(docs)))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Each document's quality; a fifth of the ids is held out from training."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality_model.train_quality_model(docs.where(~held_out), labels.where(~held_out))
    return quality_model.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all."""
    return pivot_search.top_matches(read_table(spark, base, "embeddings"), F.col("vec_id") % 50 == 0)


def pieces(spark: SparkSession, base: str) -> DataFrame:
    """Each document's unigram pieces, decoded again as a check."""
    model = unigram_pieces.UnigramModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return unigram_pieces.encode_pieces(read_table(spark, base, "documents"), model)


def web_archive(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages, normalise the archives, and what reading them back gives."""
    written = warc.write_archives(read_table(spark, base, "pages"))
    return warc.read_archives(warc.normalise_archives(warc.with_revisits(written)))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document the mix takes."""
    return mixing.mix_sources(read_table(spark, base, "documents")) \
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Each document's counts and the verdict of rules and perplexity bands."""
    return perplexity_rules.apply_quality_rules(read_table(spark, base, "documents"))


def merged_words(spark: SparkSession, base: str) -> DataFrame:
    """Digests of each document's word BPE ids and of the text they decode to."""
    encoded = word_merges.encode_merges(read_table(spark, base, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
