"""Latest known state of each campaign from the crawler observations, as a stream.

The observations are read as a file stream in arrival order. Exact repeats
are dropped by a streaming deduplication on the whole row (its state is
spread over the shuffle partitions by the hash of the row, so a campaign
observed very often is not held by one task). The distinct observations
are then folded per campaign into a fixed-size aggregate (count, first and
last scrape time, and the largest observation under the ordering of
:func:`observation_order`), so the state per campaign does not grow with
its observations and late rows simply update their campaign's aggregate.
Changed campaigns of every micro-batch go to a change log; the checkpoint
holds offsets and state, so a stopped query restarts without loss or double
counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.updates import UPDATES_SCHEMA, distinct_observations
from . import changelog
from .files import file_stream

STATE_COLUMNS = ["campaign_id", "n_obs", "first_scraped_at", "last_scraped_at", "state", "pledged", "backers"]


def read_updates_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    return file_stream(spark, UPDATES_SCHEMA, path, files_per_batch)


def _latest_key():
    # Struct order: scrape time, then arrival, pledge and backers; nulls sort first,
    # so a present value wins over a missing one. The state breaks exact ties.
    return F.struct("scraped_at", "received_at", "pledged", "backers", "state")


def fold_observations(distinct: DataFrame) -> DataFrame:
    """Per campaign: distinct observation count, scrape span and the latest observation."""
    agg = distinct.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.min("scraped_at").alias("first_scraped_at"),
        F.max("scraped_at").alias("last_scraped_at"),
        F.max(_latest_key()).alias("_last"),
    )
    return agg.select("campaign_id", "n_obs", "first_scraped_at", "last_scraped_at",
                      F.col("_last.state").alias("state"), F.col("_last.pledged").alias("pledged"),
                      F.col("_last.backers").alias("backers"))


def campaign_states(updates: DataFrame) -> DataFrame:
    """The per-campaign state of a batch or streaming frame of observations."""
    return fold_observations(distinct_observations(updates))


def start_campaign_states(spark: SparkSession, source: str, out: str, checkpoint: str,
                          files_per_batch: int | None = None, available_now: bool = True):
    """Start the stream from ``source`` into the change log at ``out``; returns the query."""
    states = campaign_states(read_updates_stream(spark, source, files_per_batch))
    writer = (states.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: changelog.write_batch(batch, batch_id, out)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_campaign_states(spark: SparkSession, out: str) -> DataFrame:
    """The current per-campaign states held by the change log at ``out``."""
    return changelog.latest(changelog.read_log(spark, out), ["campaign_id"]).select(*STATE_COLUMNS)
