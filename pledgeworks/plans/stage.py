"""Stage tables shared by the jobs: written once per input version, then read.

The typed export, the prepared table and the modelling table feed dozens of
reports. Each is written as Parquet below the shared working folder, under
a fingerprint of the input files (paths, sizes and modification times), so
a report reads a short, materialised plan instead of re-deriving the whole
cleaning chain in every branch, and a changed input gets a fresh stage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..session import work_path
from ..sources.snapshot import write_table


# Layout version of all stage tables and outputs; raise it when a job's result changes, and old ones are no longer read.
LAYOUT = "v3"


def file_stamps(spark: SparkSession, path: str) -> dict[str, str]:
    """The files of the table at ``path``, each with its size and modification time; none if it is missing."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stamps: dict[str, str] = {}
    if fs.exists(hpath):
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            st = files.next()
            stamps[st.getPath().toString()] = f"{st.getLen()}:{st.getModificationTime()}"
    return stamps


def _fs_fingerprint(spark: SparkSession, path: str) -> str:
    return "|".join(f"{name}:{stamp}" for name, stamp in sorted(file_stamps(spark, path).items())) or f"{path}:missing"


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Short digest of the listed inputs' files, sizes and modification times."""
    text = "\n".join(_fs_fingerprint(spark, p) for p in paths)
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` to its end."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def stage_path(spark: SparkSession, inputs: list[str], name: str) -> str:
    """Where stage ``name`` of these inputs lies."""
    return work_path(spark, "stage", LAYOUT, fingerprint(spark, inputs), name)


def output_path(spark: SparkSession, inputs: list[str], name: str) -> str:
    """Where a job's saved output lies: apart for each version of its inputs, so two data folders never share one."""
    return work_path(spark, "output", LAYOUT, fingerprint(spark, inputs), name)


def stage_table(spark: SparkSession, name: str, inputs: list[str],
                build: Callable[[], DataFrame]) -> DataFrame:
    """Read stage ``name`` for these inputs, building and writing it first if needed."""
    path = stage_path(spark, inputs, name)
    if not is_written(spark, path):
        write_table(build(), path)
    return spark.read.parquet(path)
