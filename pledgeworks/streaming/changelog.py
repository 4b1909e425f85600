"""Keyed result tables kept as a change log of micro-batches.

A streaming aggregation in update mode emits, per micro-batch, the new full
value of every key that changed. Each batch is written to its own
``batch_id=N`` partition with dynamic partition overwrite, so a batch that
is replayed after a failure replaces its own output instead of adding to it.
The current table is the newest row of each key across the log; reading it
is one aggregation with partial (map-side) combine, so a key that changes in
many batches never gathers its history in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write the changed rows of micro-batch ``batch_id`` below ``path``, replacing a replay."""
    (batch.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COLUMN).parquet(path))


def read_log(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The log's rows; with ``schema`` (all but the batch id) also while no batch has written any."""
    reader = spark.read.schema(f"{schema}, {BATCH_COLUMN} bigint") if schema else spark.read
    return reader.parquet(path)


def latest(log: DataFrame, keys: list[str]) -> DataFrame:
    """The newest row of each key: the one written by the highest batch id."""
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    newest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row"))
    return newest.select(*keys, "_row.*")
