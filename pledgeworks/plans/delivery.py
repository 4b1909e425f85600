"""Import a delivery as users receive it: the campaign export and the exchange-rate sheet as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.lookup import convert_by_month
from ..sources.campaigns import RAW_COLUMNS, ingest, read_campaigns_csv
from ..sources.rates import rates_long, read_rate_sheet_csv
from ..sources.snapshot import snapshot, write_table


def import_csv_delivery(spark: SparkSession, campaigns_csv: str, rates_csv: str, out: str) -> DataFrame:
    """Typed campaigns with their rate and USD amounts; rows that cannot be typed go to ``out``/quarantine with a reason."""
    campaigns, bad = ingest(read_campaigns_csv(spark, campaigns_csv))
    write_table(bad, f"{out}/quarantine")
    rates = rates_long(read_rate_sheet_csv(spark, rates_csv))
    priced = convert_by_month(campaigns, rates, "deadline", "currency", {"goal_usd": "goal", "pledged_usd": "pledged"})
    return snapshot(spark, priced.select(*RAW_COLUMNS, "rate", "goal_usd", "pledged_usd"), f"{out}/campaigns")
