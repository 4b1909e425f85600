"""Session construction and the shared working folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (deduplication keys, per-id aggregates) outgrows executor memory
    # on large inputs; RocksDB keeps it on local disk with changelog checkpoints.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "pledgeworks",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with adaptive execution and skew-join splitting on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Every executor must be able to reach it, so jobs write their stage
    tables and streaming checkpoints below it rather than to a local path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        opt = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = opt.get() if opt.isDefined() else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "the cluster before running jobs that write stage tables")
    return str(root).rstrip("/")


# Session setting that gives a run its own working folder below the shared one,
# so its stage tables are built afresh instead of read from earlier runs.
RUN_SETTING = "pledgeworks.run"


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, for the named job and table."""
    run = spark.conf.get(RUN_SETTING, None)
    scope = ["pledgeworks", f"run={run}"] if run else ["pledgeworks"]
    return "/".join([checkpoint_root(spark), *scope, *parts])
