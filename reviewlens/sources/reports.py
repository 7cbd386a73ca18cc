"""Report sinks: one-row JSON documents, CSV summaries and quarantine tables.

Every writer returns the table read back with the schema it was written
with, so callers see exactly what is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_json_report(report: DataFrame, path: str) -> DataFrame:
    """Write a (small) report as one JSON document and read it back."""
    report.repartition(1).write.mode("overwrite").json(path)
    return report.sparkSession.read.schema(report.schema).json(path)


def write_csv_summary(summary: DataFrame, path: str) -> DataFrame:
    """Write a flat summary as CSV with a header row and read it back."""
    summary.repartition(1).write.mode("overwrite").option("header", True).csv(path)
    return summary.sparkSession.read.schema(summary.schema).option("header", True).csv(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write rows as Parquet (in parallel, one file per task) and read them back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
