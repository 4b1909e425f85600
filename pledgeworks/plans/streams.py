"""Streaming jobs: campaign states, validated campaigns and daily launches.

Each job streams the table's files with an ``availableNow`` trigger, so one
call processes everything that has arrived and stops; calling it again
restarts from the checkpoint and only processes new files. Checkpoints and
result change logs live below the shared working folder, keyed by where
the table's folder lies, so files that arrive later continue the same stream.
A table stored as one file has no later files: if that file changes, it is a new
source.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ..session import work_path
from ..sources.campaigns import RAW_COLUMNS
from ..sources.snapshot import snapshot, write_table
from ..streaming import states, validated
from ..streaming.files import is_folder
from .stage import fingerprint
from .tables import ingested, table_path


# Layout version of the streams' state and logs; a new layout starts new checkpoints.
LAYOUT = "v5"


def _paths(spark: SparkSession, source: str, name: str) -> dict[str, str]:
    key = hashlib.sha256(source.encode()).hexdigest()[:16] if is_folder(spark, source) else fingerprint(spark, [source])
    root = work_path(spark, "streams", LAYOUT, key, name)
    return {"root": root, "checkpoint": f"{root}/checkpoint", "log": f"{root}/log",
            "launches": f"{root}/launches"}


def stream_campaign_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest observed state, pledge and backers per campaign id, kept by a stream."""
    source = table_path(data_dir, "campaign_updates")
    p = _paths(spark, source, "campaign_states")
    states.start_campaign_states(spark, source, p["log"], p["checkpoint"]).awaitTermination()
    return states.read_campaign_states(spark, p["log"])


def stream_validated_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, validated campaigns, one row per valid id, kept by a stream."""
    source = table_path(data_dir, "campaigns")
    p = _paths(spark, source, "validated_campaigns")
    validated.start_validated_campaigns(spark, source, p["log"], p["checkpoint"]).awaitTermination()
    return validated.read_validated(spark, p["log"])


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bad or conflicting row of the export with its reasons, kept by a stream.

    Rows that only the stream or only the batch ingest keeps out are written beside it; there should be none.
    """
    source = table_path(data_dir, "campaigns")
    p = _paths(spark, source, "quarantine")
    validated.start_distinct_rows(spark, source, p["log"], p["checkpoint"]).awaitTermination()
    # Both are read several times, and each reading would go through the whole table again.
    flagged = snapshot(spark, validated.read_flagged_rows(spark, p["log"]), f"{p['root']}/flagged")
    batch = snapshot(spark, ingested(spark, data_dir)[1].select(*RAW_COLUMNS), f"{p['root']}/batch")
    ours = flagged.select(*RAW_COLUMNS)
    write_table(ours.exceptAll(batch).unionByName(batch.exceptAll(ours)), f"{p['root']}/differences")
    return flagged


def stream_daily_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launches per day and main category of the valid campaigns, kept by a stream."""
    source = table_path(data_dir, "campaigns")
    p = _paths(spark, source, "daily_launches")
    validated.start_validated_campaigns(spark, source, p["log"], p["checkpoint"],
                                        launches_log=p["launches"]).awaitTermination()
    return validated.read_daily_launches(spark, p["launches"])
