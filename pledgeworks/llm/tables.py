"""Paths of the tables in a data folder, and intermediate tables in the shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` (one Parquet dataset) of ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared working folder and read back.

    This cuts the lineage, and the rows survive the loss of any executor.
    """
    spark = df.sparkSession
    path = work_path(spark, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_key(id_: Column, text: Column) -> Column:
    """Names a row by its id and a hash of its text.

    Rows that share an id, or have none, are told apart by what they say; rows
    that repeat both have one key.
    """
    return F.struct(id_.alias("id"), F.xxhash64(text.cast("string")).alias("text"))


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``row, text`` of every row: its ``row_key`` and its text."""
    return docs.select(row_key(F.col(id_col), F.col(text_col)).alias("row"), F.col(text_col).cast("string").alias("text"))


def without(docs: DataFrame, rows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` without the rows whose key is in ``rows`` (column ``row``, a saved table).

    ``rows`` grows with the documents, so it is not broadcast; a hashed join spares the texts a sort.
    """
    return docs.join(rows.hint("shuffle_hash"), row_key(docs[id_col], docs[text_col]) == rows["row"], "left_anti")


def text_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about ``limit`` bytes of text each.

    A text longer than the limit gets a slice of its own, never a cut.
    """
    for batch in batches:
        offsets = text_buffers(batch.column(column))[1]
        start = 0
        while start < batch.num_rows:
            end = int(offsets.searchsorted(offsets[start] + limit, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def text_buffers(column: pa.Array):
    """``(bytes, offsets)`` of a text column: row i is ``bytes[offsets[i]:offsets[i + 1]]``; null is empty."""
    import numpy as np

    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]
