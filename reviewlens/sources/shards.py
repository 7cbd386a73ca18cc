"""Numbered shards of a review table, their manifest and readers.

A sharded dataset is one folder of Parquet (or JSON) files partitioned by
``shard``: rows are numbered 0, 1, 2, ... in ``line_no`` order and shard
``k`` holds numbers ``[k * chunk_size, (k + 1) * chunk_size)``. Numbering
uses ``dense_index`` (range buckets plus a running sum of bucket sizes), so
no step ever sends all rows to one task; a shard is written by one task and
is bounded by ``chunk_size`` rows.

The manifest (one row per shard: rows, columns, types, bytes, write time) is
computed from the written files' metadata and stored beside the shards in
``<path>/_manifest``; Spark skips folders starting with ``_`` when it reads
the shards themselves.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlens.operators.ids import dense_index

MANIFEST_DIR = "_manifest"
SCHEMA_DIR = "_schema"
DEFAULT_CHUNK_SIZE = 1_000_000


def assign_shards(df: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE,
                  order_col: str = "line_no") -> DataFrame:
    """Add ``shard`` = floor(position / chunk_size), position by ``order_col``."""
    if chunk_size < 1:
        raise ValueError("chunk_size must be at least 1")
    numbered = dense_index(df, [order_col], "_pos")
    return numbered.withColumn("shard", F.floor(F.col("_pos") / F.lit(chunk_size)).cast("long")) \
                   .drop("_pos")


def write_shards(df: DataFrame, path: str, chunk_size: int = DEFAULT_CHUNK_SIZE,
                 mode: str = "overwrite", fmt: str = "parquet",
                 order_col: str = "line_no") -> str:
    """Write ``df`` as numbered shards under ``path`` and store the manifest.

    ``mode="overwrite"`` replaces everything under ``path`` (static
    partition overwrite), so no shard of an earlier write survives.
    Each shard goes to one task, sorted by ``order_col`` inside its files.
    """
    sharded = assign_shards(df, chunk_size, order_col)
    writer = sharded.repartition("shard").sortWithinPartitions(order_col).write \
        .mode(mode).option("partitionOverwriteMode", "static").partitionBy("shard")
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "json":
        writer.json(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    spark = df.sparkSession
    spark.createDataFrame([(sharded.schema.json(),)], "schema string") \
        .write.mode("overwrite").text(f"{path.rstrip('/')}/{SCHEMA_DIR}")
    manifest = shard_manifest(read_shards(spark, path, fmt=fmt, schema=sharded.schema))
    manifest.coalesce(1).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{MANIFEST_DIR}")
    return path


def read_shards(spark: SparkSession, path: str, shard: int | None = None,
                fmt: str = "parquet", schema=None) -> DataFrame:
    """All shards, or one; the shard filter prunes partitions at the scan.

    Column types come from the schema stored with the shards, so a dataset
    without rows can be read too.
    """
    if schema is None:
        stored = spark.read.text(f"{path.rstrip('/')}/{SCHEMA_DIR}").where("value <> ''").first()[0]
        schema = StructType.fromJson(json.loads(stored))
    reader = spark.read.schema(schema)
    df = reader.parquet(path) if fmt == "parquet" else reader.json(path)
    if shard is not None:
        df = df.filter(F.col("shard") == F.lit(int(shard)))
    return df


def shard_manifest(shards: DataFrame) -> DataFrame:
    """(chunk_index, n_reviews, columns, dtypes, file_size, written_at).

    Rows are counted per file first, so file sizes add once per file.
    """
    data_cols = [f for f in shards.schema.fields if f.name != "shard"]
    columns = F.array(*[F.lit(f.name) for f in data_cols])
    dtypes = F.map_from_arrays(columns, F.array(*[F.lit(f.dataType.simpleString()) for f in data_cols]))
    per_file = shards.select("shard", F.col("_metadata.file_path").alias("file"),
                             F.col("_metadata.file_size").alias("size"),
                             F.col("_metadata.file_modification_time").alias("mtime")) \
        .groupBy("shard", "file").agg(F.count(F.lit(1)).alias("n"), F.max("size").alias("size"),
                                      F.max("mtime").alias("mtime"))
    return per_file.groupBy("shard").agg(
        F.sum("n").alias("n_reviews"), F.sum("size").alias("file_size"),
        F.max("mtime").alias("written_at")) \
        .select(F.col("shard").cast("long").alias("chunk_index"), "n_reviews",
                columns.alias("columns"), dtypes.alias("dtypes"), "file_size", "written_at")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path.rstrip('/')}/{MANIFEST_DIR}")


def dataset_status(manifest: DataFrame) -> DataFrame:
    """One row: shard count, rows, last shard, next shard, bytes."""
    return manifest.agg(
        F.count(F.lit(1)).alias("n_shards"),
        F.coalesce(F.sum("n_reviews"), F.lit(0)).cast("long").alias("total_reviews"),
        F.max("chunk_index").alias("last_shard"),
        F.coalesce(F.max("chunk_index") + 1, F.lit(0)).cast("long").alias("next_shard"),
        F.coalesce(F.sum("file_size"), F.lit(0)).cast("long").alias("total_bytes"))


def shard_offsets(manifest: DataFrame) -> DataFrame:
    """Half-open global row range per shard; ``total`` on every row.

    The window has no partition key, but the manifest holds one row per
    shard (rows / chunk_size), so the single task sees a small table.
    """
    running = Window.orderBy("chunk_index").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    return manifest.select(
        F.col("chunk_index").alias("shard"),
        (F.sum("n_reviews").over(running) - F.col("n_reviews")).cast("long").alias("start_idx"),
        F.sum("n_reviews").over(running).cast("long").alias("end_idx"),
        F.sum("n_reviews").over(everything).cast("long").alias("total"))


def rows_by_number(spark: SparkSession, path: str, numbers: DataFrame, number_col: str = "row_number",
                   order_col: str = "line_no") -> DataFrame:
    """The stored rows with the given numbers, counted from 0 over all shards in
    order: row_number, shard, position (within the shard) and the row's columns.

    A number comes back once, however often it is asked for; numbers that no row
    has give none. Only shards that hold a wanted row are read, and only their
    shard and order columns are numbered, each shard in its own task.
    """
    ranges = shard_offsets(read_manifest(spark, path)).select("shard", "start_idx", "end_idx")  # one row per shard
    wanted = numbers.select(F.col(number_col).cast("long").alias("row_number")).distinct()
    located = wanted.join(F.broadcast(ranges), (F.col("row_number") >= F.col("start_idx")) & (F.col("row_number") < F.col("end_idx"))) \
        .select("row_number", "shard", (F.col("row_number") - F.col("start_idx")).alias("position"))
    needed = [r.shard for r in located.select("shard").distinct().collect()]
    rows = read_shards(spark, path).where(F.col("shard").isin(needed))
    place = F.row_number().over(Window.partitionBy("shard").orderBy(order_col)) - 1
    found = rows.select("shard", order_col, place.cast("long").alias("position")).join(located, ["shard", "position"])
    return found.join(rows, ["shard", order_col]).select("row_number", "shard", "position", *(c for c in rows.columns if c != "shard"))


def shard_counts(shards: DataFrame, keys=(("hotel", "hotel_url"), ("author", "author"))) -> DataFrame:
    """(shard, kind, key, n): per-shard key counts, as a profiler stores them."""
    parts = [shards.filter(F.col(c).isNotNull())
             .groupBy("shard", F.col(c).alias("key")).agg(F.count(F.lit(1)).alias("n"))
             .select("shard", F.lit(kind).alias("kind"), "key", "n") for kind, c in keys]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_counts(counts: DataFrame) -> DataFrame:
    """(kind, key, n, n_shards): stored per-shard counts added up."""
    return counts.groupBy("kind", "key").agg(
        F.sum("n").cast("long").alias("n"), F.count(F.lit(1)).alias("n_shards"))


# Reference SQL (DuckDB) over the clean reviews, default chunk size.
from reviewlens.operators.clean import CLEAN_REVIEWS_SQL

SHARDED_SQL = f"""{CLEAN_REVIEWS_SQL},
sharded AS (SELECT line_no, hotel_url, author, rating,
                   ((row_number() OVER (ORDER BY line_no) - 1) // 1000000)::BIGINT AS shard FROM clean)"""

WRITE_SHARDS_SQL = f"WITH {SHARDED_SQL} SELECT line_no, shard FROM sharded"

READ_SHARDS_SQL = f"WITH {SHARDED_SQL} SELECT line_no, shard, hotel_url, author, rating FROM sharded"

SHARD_OFFSETS_SQL = f"""WITH {SHARDED_SQL},
sizes AS (SELECT shard, count(*) AS n FROM sharded GROUP BY shard)
SELECT shard, (sum(n) OVER (ORDER BY shard) - n)::BIGINT AS start_idx, (sum(n) OVER (ORDER BY shard))::BIGINT AS end_idx,
       (sum(n) OVER ())::BIGINT AS total FROM sizes"""

ROWS_BY_NUMBER_SQL = f"""WITH {SHARDED_SQL},
numbered AS (SELECT row_number() OVER (ORDER BY line_no) - 1 AS row_number, * FROM sharded)
SELECT row_number, shard, row_number - shard * 1000000 AS position, line_no, hotel_url, author, rating
FROM numbered WHERE row_number IN (SELECT line_no FROM rating_predictions)"""

MERGE_COUNTS_SQL = f"""WITH {SHARDED_SQL},
per AS (SELECT shard, 'hotel' AS kind, hotel_url AS key, count(*) AS n FROM sharded GROUP BY shard, hotel_url
        UNION ALL SELECT shard, 'author', author, count(*) FROM sharded GROUP BY shard, author)
SELECT kind, key, sum(n)::BIGINT AS n, count(*) AS n_shards FROM per GROUP BY kind, key"""
