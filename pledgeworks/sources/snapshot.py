"""Stage tables written as Parquet and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path``, replacing what a previous run left there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def snapshot(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and return the written table, which cuts the lineage."""
    write_table(df, path)
    return spark.read.parquet(path)
