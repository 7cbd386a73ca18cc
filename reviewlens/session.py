"""Session settings the jobs are written for, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings the library relies on: UTC timestamps, adaptive execution (runtime
# broadcast of small join sides, skew-join splitting of hot keys, partition
# coalescing) and duplicate JSON keys resolved last-wins.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Keep CPU-heavy stages (text, kernels) spread over the cores when the
    # shuffled data is small; large inputs have large partitions anyway.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "reviewlens",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    When the setting is unset in a local session, a fresh folder under the
    system temp directory serves instead. On a cluster the machines could not
    share such a folder, so an unset setting is an error there.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reviewlens-"))
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique sub-folder of the shared folder for one job's output."""
    return os.path.join(shared_folder(spark), f"{name}-{uuid.uuid4().hex[:12]}")


ROWS_A_PART = 100_000  # rows of a table that lies in few row groups go to parts of about this size


def spread(df, key: str = "line_no"):
    """Hash-repartition the scan ``df`` by ``key`` when fewer splits than the
    session's parallelism hold its rows, so CPU-heavy per-row work (tokenising,
    JSON parsing, scoring) uses every core. Other inputs are returned unchanged,
    without a shuffle.

    A large Parquet file is cut into many splits, but a row group belongs to just
    one of them, so most may be empty. Counting the rows of each split reads no column.

    Give it a table as read, without joins or aggregations: counting the
    partitions of such a frame would run them."""
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target, key)
    splits = df.groupBy(F.spark_partition_id()).count()
    total, largest = splits.agg(F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.max("count"), F.lit(0))).first()
    if 4 * largest * target <= 5 * total:  # the largest split has at most a quarter more than a core's share
        return df
    return df.repartition(max(target, total // ROWS_A_PART), key)
