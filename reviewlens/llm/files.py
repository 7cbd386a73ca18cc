"""Binary files in a folder that all machines of a cluster share."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def open_file(path: str, mode: str = "rb"):
    """A file for reading (``rb``, with random access) or writing (``wb``).
    ``path`` is local or a URI that pyarrow knows, such as file, hdfs or s3."""
    system, name = fs.FileSystem.from_uri(path)
    return system.open_input_file(name) if mode == "rb" else system.open_output_stream(name, compression=None)


def make_folder(path: str) -> str:
    system, name = fs.FileSystem.from_uri(path)
    system.create_dir(name, recursive=True)
    return path


def task_file(folder: str, suffix: str) -> str:
    """A name of its own for each attempt of a task, ordered by partition. A
    table that lists the files names those of the attempts that succeeded."""
    return f"{folder}/part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}{suffix}"


def dealt_by_bytes(index: DataFrame, share: int = 16 << 20) -> DataFrame:
    """The rows of an offset index (file, offset, size) dealt out so that a task
    reads about ``share`` bytes of neighbouring records. The rows themselves are
    small, so Spark would otherwise give them all to a few tasks."""
    total = index.agg(F.sum("size")).first()[0] or 0
    return index.repartition(int(total // share) * 2 + 1, "file", F.floor(F.col("offset") / share))
