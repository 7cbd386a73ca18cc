"""Stored shards of any size, dates in any session zone, and kept weights."""

import datetime

from pyspark.sql import functions as F
from reviewlens.sources import shards


def test_shards_without_rows_and_their_types(spark, tmp_path):
    df = spark.range(5).select(F.col("id").alias("line_no"), F.lit("x").alias("hotel_url"))
    for rows, expected in ((df, (3, 5, 2, 3)), (df.limit(0), (0, 0, None, 0))):
        path = shards.write_shards(rows, str(tmp_path / str(expected[0])), chunk_size=2)
        back = shards.read_shards(spark, path)
        assert dict(back.dtypes)["shard"] == "bigint" and back.count() == expected[1]
        status = shards.dataset_status(shards.read_manifest(spark, path)).first()
        assert (status.n_shards, status.total_reviews, status.last_shard, status.next_shard) == expected


class _Model:
    def __init__(self):
        self.meta = {}

    def to_bytes(self):
        return b""

    @classmethod
    def from_bytes(cls, _):
        return cls()


def test_rows_by_number_reads_only_the_shards_it_needs(spark, tmp_path):
    df = spark.range(100).select((F.col("id") * 3).alias("line_no"), F.concat(F.lit("h"), "id").alias("hotel_url"))
    path = shards.write_shards(df, str(tmp_path / "numbered"), chunk_size=10)
    numbers = spark.createDataFrame([(25,), (25,), (29,), (71,), (-1,), (100,), (None,)], "row_number long")
    got = shards.rows_by_number(spark, path, numbers)
    assert sorted(map(tuple, got.collect())) == [(25, 2, 5, 75, "h25"), (29, 2, 9, 87, "h29"), (71, 7, 1, 213, "h71")]
    files = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(shard" in files or "shard#" in files and " IN (2,7)" in files
    everything = shards.rows_by_number(spark, path, spark.range(100).withColumnRenamed("id", "row_number"))
    assert everything.where("hotel_url = concat('h', row_number)").count() == everything.count() == 100
    assert shards.rows_by_number(spark, path, numbers.limit(0)).collect() == []
