"""Tests of the models on campaigns launched after all those they learned from."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.effects import fit_effects, predict_effects
from ..operators.joins import join_rows
from ..operators.tree import fit_tree, numeric_view
from .modelling import FEATURES, FIXED_LAMBDA, LABEL, TREE_SPEC, modelling_rows
from .prepare import prepared_campaigns
from .stage import stage_path, stage_table
from .tables import table_path

#: Too shallow to need pruning, which would have to be tuned anew for each year.
SPEC = replace(TREE_SPEC, max_depth=8, min_leaf=20)
#: Years fitted at the same time, as concurrent Spark jobs.
PARALLELISM = 3


def backtest(rows: DataFrame, year: int, model_path: str) -> DataFrame:
    """Errors in ``year`` of models that learned from the campaigns that had ended before it; no row without both.

    ``rows`` are modelling rows with ``start_date`` and ``end_date``.
    """
    spark = rows.sparkSession
    train = rows.where(F.col("end_date") < F.make_date(F.lit(year), F.lit(1), F.lit(1)))
    test = rows.where(F.year("start_date") == year)
    n_train, mean = train.agg(F.count("*"), F.avg(LABEL)).first()
    models = ["naive_mean", "effects_16", "tree", "ensemble"]
    if not n_train:
        return spark.createDataFrame([], "year int, n_train bigint, n_test bigint, " + ", ".join(f"rmse_{m} double" for m in models))
    effects = predict_effects(fit_effects(train, FEATURES, LABEL, [FIXED_LAMBDA]), test, prefix="e", unseen=0.0)
    scored = fit_tree(train, SPEC, model_path).transform(numeric_view(effects, SPEC)).select(
        LABEL, F.lit(mean).alias("naive_mean"), F.col("e_0").alias("effects_16"), F.col("prediction").alias("tree"))
    scored = scored.withColumn("ensemble", (F.col("effects_16") + F.col("tree")) / 2)
    errors = [F.sqrt(F.avg(F.pow(F.col(m) - F.col(LABEL), 2))).alias(f"rmse_{m}") for m in models]
    return scored.agg(F.count("*").alias("n_test"), *errors).where("n_test > 0").select(
        F.lit(year).alias("year"), F.lit(n_train).cast("bigint").alias("n_train"), "n_test", *[f"rmse_{m}" for m in models])


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the study's models in each calendar year, learned from the years before."""
    inputs = [table_path(data_dir, "campaigns"), table_path(data_dir, "fx_rates")]

    def build() -> DataFrame:
        dates = prepared_campaigns(spark, data_dir).select("id", "start_date", "end_date")
        rows = stage_table(spark, "dated_modelling", inputs, lambda: join_rows(modelling_rows(spark, data_dir), dates, "id"))
        years = [r[0] for r in rows.select(F.year("start_date")).distinct().orderBy(F.year("start_date")).collect()]
        with ThreadPoolExecutor(max_workers=PARALLELISM) as pool:
            parts = list(pool.map(lambda year: backtest(rows, year, stage_path(spark, inputs, f"backtest/{year}")), years))
        out = backtest(rows.where("false"), 0, "") if not parts else parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    return stage_table(spark, "backtest_by_year", inputs, build)
