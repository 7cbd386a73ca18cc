"""How texts reach the tasks, and their trimming."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from reviewlens.functions.text import WHITE_SPACE_CLASS, strip_ws
from reviewlens.session import spread


def busy(df):
    return df.select(F.spark_partition_id()).distinct().count()


def test_one_row_group_in_many_splits_is_spread(spark, tmp_path):
    path = str(tmp_path / "rows.parquet")
    pq.write_table(pa.table({"line_no": range(50_000)}), path, row_group_size=50_000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10k")
    try:
        rows = spark.read.parquet(path)
        assert rows.rdd.getNumPartitions() > 4 and busy(rows) == 1
        assert busy(spread(rows)) == 4 and spread(rows).agg(F.count_distinct("line_no")).first()[0] == 50_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_evenly_filled_splits_stay_as_they_are(spark, tmp_path):
    path = str(tmp_path / "rows.parquet")
    spark.range(8000).select(F.col("id").alias("line_no")).repartition(8).write.parquet(path)
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", "128m")
    try:
        rows = spark.read.parquet(path)
        assert spread(rows) is rows
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", before)


def test_trimming_takes_every_white_space_character(spark):
    code = [i for i in range(0x10000) if not 0xD800 <= i < 0xE000]
    texts = spark.createDataFrame([(chr(i) + " a b" + chr(i),) for i in code] + [(None,), ("",), (" 　",)], "t string")
    by_class = F.regexp_replace("t", f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")
    assert texts.where(~strip_ws("t").eqNullSafe(by_class)).count() == 0
