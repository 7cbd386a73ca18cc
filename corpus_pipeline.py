"""A text corpus made ready for training, in five stages.

Each stage takes (spark, docs, dataset folder). ``run`` writes what a stage
returns to the cluster's shared folder and gives it to the next one.

Documents need a doc_id, text and source; further columns may have any names and
stay as they are until the last stage. A null text counts as empty and stays null.
Rows that repeat a doc_id share that document's fate, and an empty table passes
through all stages but the first, which needs labelled texts to learn from.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import jaccard_join, mixing, quality_model, secret_scan, unigram_pieces
from reviewlens.llm.components import stored
from reviewlens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality_model.train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return quality_model.keep_good(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each near-duplicate group."""
    first = jaccard_join.near_duplicate_groups(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    return secret_scan.redact_secrets(docs, secret_scan.train_on_findings(secret_scan.labelled_findings(docs)))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    copies = max(docs.columns, key=len) + "_copies"  # no column of the documents has this name
    taken = mixing.mix_sources(docs).where("copies > 0").select("doc_id", F.col("copies").alias(copies)).dropDuplicates(["doc_id"])
    return docs.join(taken, "doc_id").withColumn(copies, F.explode(F.sequence(F.lit(1).cast("long"), copies))).select(*docs.columns)


def to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each document."""
    model = unigram_pieces.UnigramModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return unigram_pieces.encode_pieces(docs, model)


STAGES = [("quality", keep_good), ("near duplicates", drop_copies), ("secrets", hide_secrets), ("mix", mix), ("pieces", to_pieces)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
