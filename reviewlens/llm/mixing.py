"""Mixing sources to target weights, with pivotal rounding of copy numbers.

Each document of a source should be taken target / size of the source times. The
whole part is certain; what remains is a probability. Pivotal rounding lets two
documents of a source trade words until one of them is taken fully or not at
all, so the words that the source gives stay the same at every step, and the
chance of every document stays what it was. Blocks of documents do this in
parallel and each leaves one undecided document; these meet in further blocks,
level by level, until one is left for each source.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.components import stored

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """(source, source_size, n_docs, target) per source of (source, size) rows.

    Sources in code-point order, null last, have the ``weights`` in turn and
    share the sum of all sizes by them. No target exceeds ``most`` times the
    source's size; what is cut off goes to the others by weight. The windows
    hold one row for each source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    all_rows = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Sources that reach their limit first come first; level is the share per weight that the rest would get.
    by_limit = Window.orderBy("full_at", "source").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(by_limit), F.lit(0.0))
    return sources.withColumn("weight", weight).withColumn("limit", most * F.col("source_size")) \
        .withColumn("full_at", F.col("limit") / F.col("weight")) \
        .withColumn("level", (F.sum("source_size").over(all_rows) - before("limit")) / (F.sum("weight").over(all_rows) - before("weight"))) \
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(all_rows)["level"]) \
        .select("source", "source_size", "n_docs", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")).alias("target"))


def settle(sizes: np.ndarray, chances: np.ndarray, draws: np.ndarray) -> int:
    """Round ``chances`` in place by pivotal steps that keep sum(sizes * chances);
    returns the index of the one left undecided, or -1."""
    held = -1
    for i, draw in enumerate(draws):
        if not 0 < chances[i] < 1:
            continue
        if held < 0:
            held = i
            continue
        a, b, p, q = sizes[held], sizes[i], chances[held], chances[i]
        give, take = min(p * a, (1 - q) * b), min(q * b, (1 - p) * a)
        if draw * (give + take) < take:  # the held document gives words to the other
            p, q = (0.0, q + give / b) if p * a <= (1 - q) * b else (p - give / a, 1.0)
        else:
            p, q = (p + take / a, 0.0) if q * b <= (1 - p) * a else (1.0, q - take / b)
        chances[held], chances[i] = min(max(p, 0.0), 1.0), min(max(q, 0.0), 1.0)
        held = held if 0 < chances[held] < 1 else i if 0 < chances[i] < 1 else -1
    return held


def _settler(seed: int, level: int, last: bool):
    def run(key, table):
        table = table.sort_by("doc_id")
        source, block = (k.as_py() for k in key)
        rnd = np.random.default_rng([seed, level, block, zlib.crc32(repr(source).encode())])
        chances = table["chance"].to_numpy().copy()
        left = settle(table["size"].to_numpy().astype(float), chances, rnd.random(len(chances)))
        if last and left >= 0:
            chances[left] = float(rnd.random() < chances[left])
        return table.drop_columns("block").set_column(table.column_names.index("chance"), "chance", pa.array(chances))
    return run


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0, seed: int = 0, block: int = 4096,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) per row of ``docs``.

    size is the number of words, 0 for null and empty texts. Each source gives
    its target within the size of one document. A text without words is taken
    as often as its source's ratio says, rounded by a hash of its id. The result
    depends only on the rows and ``seed``. Ids must be unique.
    """
    sizes = stored(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                               F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    targets = stored(source_targets(sizes, weights, most), "targets")
    ratio = F.least(F.coalesce(F.try_divide("target", F.col("source_size").cast("double")), F.lit(1.0)), F.lit(float(most)))
    by_hash = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    rows = sizes.withColumnRenamed("source", "s").join(targets, F.col("s").eqNullSafe(F.col("source"))).drop("s") \
        .withColumn("whole", F.floor(ratio).cast("long")).withColumn("chance", ratio - F.floor(ratio)) \
        .withColumn("chance", F.when(F.col("size") > 0, F.col("chance")).otherwise((by_hash < F.col("chance")).cast("double")))
    columns = "doc_id long, size long, source string, source_size long, n_docs long, target double, whole long, chance double"
    rows = rows.select(*(c.split()[0] for c in columns.split(", ")))
    most_docs = targets.agg(F.max("n_docs")).first()[0] or 0
    decided, level = [], 0
    while most_docs:
        blocks = -(-most_docs // block)
        number = F.pmod(F.xxhash64("doc_id", F.lit(level)), F.ceil(F.least("n_docs", F.lit(most_docs)) / block)).cast("long")
        rows = stored(rows.withColumn("block", number).groupBy("source", "block").applyInArrow(_settler(seed, level, blocks == 1), columns), "rounding")
        decided.append(rows.where("chance in (0, 1)"))
        rows, level = rows.where("chance not in (0, 1)"), level + 1
        most_docs = blocks if blocks > 1 else 0  # each block left one document at most
    for part in decided[1:]:
        decided[0] = decided[0].unionByName(part)
    return (decided or [rows])[0].select("doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("chance").cast("long")).alias("copies"))
