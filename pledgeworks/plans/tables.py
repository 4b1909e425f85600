"""Where the raw tables live inside a data folder, and the campaign constants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..sources.campaigns import ingest, read_campaigns
from ..sources.rates import load_rates
from ..sources.updates import read_updates

# The corrupt country value of the export.
SENTINEL_COUNTRY = 'N,0"'
# Launch day that marks a missing launch time.
EPOCH_DAY = dt.date(1970, 1, 1)
# The day of the export; campaigns ending later were still running.
EXPORT_DAY = dt.date(2018, 1, 2)
EXPORT_TIME = dt.datetime(2018, 1, 2, 0, 0, 0)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` (one Parquet dataset) inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_campaigns(spark, table_path(data_dir, "campaigns"))


def ingested(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(campaigns, quarantine)`` of the export in ``data_dir``."""
    return ingest(raw_campaigns(spark, data_dir))


def ingested_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingested(spark, data_dir)[0]


def rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_rates(spark, table_path(data_dir, "fx_rates"))


def updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_updates(spark, table_path(data_dir, "campaign_updates"))
