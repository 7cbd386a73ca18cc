"""Text files of JSON lines, each line with its place."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.sources.reports import write_table


def read_lines(spark: SparkSession, folder: str, landing: str) -> DataFrame:
    """(file_name, line_number, line_no, line) of all files below ``folder``.

    file_name is relative to the folder, line_number counts from 1 in the file,
    line_no from 1 over all files in order of their names. Blank lines count.

    Large files are read in splits. The lines are written to ``landing`` with their
    order inside the split; the sizes of earlier splits then give their numbers, so
    no text is sorted or shuffled.
    """
    root = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", folder).rstrip("/")
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    name = F.substring(path, F.instr(path, root + "/") + F.lit(len(root) + 1), F.length(path))
    lines = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
    landed = write_table(lines.select(name.alias("file_name"), F.col("_metadata.file_block_start").alias("split"),
                                      F.monotonically_increasing_id().alias("at"), F.col("value").alias("line")), landing)
    # One row per split of a file.
    splits = landed.groupBy("file_name", "split").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    earlier = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    splits = splits.select("file_name", "split", "first", earlier(Window.partitionBy("file_name").orderBy("split")).alias("in_file"),
                           earlier(Window.orderBy("file_name", "split")).alias("in_all"))
    place = F.col("at") - F.col("first") + 1
    return landed.join(splits, ["file_name", "split"]).select(
        "file_name", (F.col("in_file") + place).alias("line_number"), (F.col("in_all") + place).alias("line_no"), "line")
