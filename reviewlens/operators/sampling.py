"""Seeded exact sampling, hold-out splits and training batches.

Randomness comes from a hash of (seed, line_no), so the same input and seed
choose the same rows whatever the partitioning, and no row order is needed.
The hash is the first 60 bits of MD5, which both Spark and SQL engines
compute the same way, so a chosen sample can be checked in SQL.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sample_hash(seed: int, key: str = "line_no") -> Column:
    """Uniform 60-bit integer from MD5 of ``'<seed>:<key>'``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


_RANGE_BITS = 16  # hash ranges counted to find a cut-off: 2 ** 16


def hash_cut(df: DataFrame, n, seed: int, key: str = "line_no") -> tuple[int, int] | None:
    """The largest (hash, key) among the ``n`` smallest, None if there is none.
    ``n`` is a number or a function of the number of rows.

    Rows are counted per hash range, then only the range that holds the
    cut-off is ordered. Both passes read the key alone.
    """
    hashed = df.select(sample_hash(seed, key).alias("h"), F.col(key).alias("k"))
    place = F.shiftright("h", 60 - _RANGE_BITS)
    counts = sorted(hashed.groupBy(place.alias("r")).count().collect())  # at most 2 ** 16 rows
    total = sum(c for _, c in counts)
    left = min(n(total) if callable(n) else int(n), total)
    if left <= 0:
        return None
    for r, c in counts:
        if left <= c:
            break
        left -= c
    last = hashed.where(place == r).orderBy("h", "k").limit(left).agg(F.max(F.struct("h", "k")).alias("m")).first().m
    return last.h, last.k


def flag_smallest(df: DataFrame, n, seed: int, flag: str = "chosen",
                  key: str = "line_no") -> DataFrame:
    """Flag the ``n`` rows with the smallest (hash, key), i.e. a uniform
    sample of exactly min(n, N) rows without replacement. Keys must be unique.
    No row is shuffled: each is compared with the cut-off."""
    cut = hash_cut(df, n, seed, key)
    if cut is None:
        return df.withColumn(flag, F.lit(False))
    h = sample_hash(seed, key)
    return df.withColumn(flag, (h < cut[0]) | ((h == cut[0]) & (F.col(key) <= cut[1])))


def sample_exact(df: DataFrame, n: int = 2_000_000, seed: int = 42) -> DataFrame:
    """Exactly min(n, N) rows, in line_no order."""
    return flag_smallest(df, n, seed).filter("chosen").drop("chosen").orderBy("line_no")


def validation_size(n_rows: int, fraction: float) -> int:
    """ceil(fraction * n_rows) computed exactly (no float round-up)."""
    return ceil(Fraction(str(fraction)) * n_rows)


def train_val_split(df: DataFrame, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split``: exactly ceil(fraction * N) rows are 'validation'."""
    return flag_smallest(df, lambda rows: validation_size(rows, fraction), seed, "_val") \
        .withColumn("split", F.when(F.col("_val"), "validation").otherwise("train")).drop("_val")


def training_batches(sharded: DataFrame, batch_size: int = 64, seed: int = 42) -> DataFrame:
    """Seeded order within each shard, cut into batches of ``batch_size``.

    The window is per shard, so one task holds at most one shard (bounded by
    the shard size the data was written with).
    """
    w = Window.partitionBy("shard").orderBy(sample_hash(seed), F.col("line_no"))
    return sharded.withColumn("position", (F.row_number().over(w) - 1).cast("long")) \
                  .withColumn("batch", F.floor(F.col("position") / F.lit(batch_size)).cast("long"))


# Reference SQL (DuckDB): the same MD5 order.
from reviewlens.operators.clean import CLEAN_REVIEWS_SQL

SAMPLE_ORDER_SQL = "substr(md5('42:' || line_no::VARCHAR), 1, 15), line_no"

SAMPLE_EXACT_SQL = f"""WITH {CLEAN_REVIEWS_SQL}
SELECT line_no FROM (SELECT line_no, row_number() OVER (ORDER BY {SAMPLE_ORDER_SQL}) AS r FROM clean)
WHERE r <= 2000000"""

TRAIN_VAL_SPLIT_SQL = f"""WITH {CLEAN_REVIEWS_SQL}
SELECT line_no, CASE WHEN r <= ceil(0.2 * (SELECT count(*) FROM clean)) THEN 'validation' ELSE 'train' END AS split
FROM (SELECT line_no, row_number() OVER (ORDER BY {SAMPLE_ORDER_SQL}) AS r FROM clean)"""
