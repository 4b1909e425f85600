"""Which pairs of features say more together than the additive model lets them."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.effects import NULL_LEVEL, level_of, pair_sums
from ..operators.joins import join_rows
from .modelling import FEATURES, FIXED_LAMBDA, LABEL, modelling_rows, sequential_effects_predict


def joint_effects(rows: DataFrame, features: list[str], residual: str, lam: float = FIXED_LAMBDA) -> DataFrame:
    """``feature_a, feature_b, n_cells, rmse`` for each pair of features, named in alphabetical order.

    A cell holds the rows that agree in both features. Each row is corrected by the sum of its
    cell's other residuals over their number plus ``lam``. For a cell with n residuals, sum s and
    sum of squares q, the squared errors left after that add up to ``((n + lam)^2 q - 2 (n + lam) s^2 + n s^2) / (n - 1 + lam)^2``,
    so one aggregation over the cells serves all pairs, and no row is visited twice.
    """
    features = sorted(features)
    base = rows.select(*[F.coalesce(level_of(f), F.lit(NULL_LEVEL)).alias(f"l{j}") for j, f in enumerate(features)], residual)
    levels = base.agg(*[F.sort_array(F.collect_set(f"l{j}")) for j in range(len(features))]).first()
    names = rows.sparkSession.createDataFrame([(i, *pair) for i, pair in enumerate(combinations(features, 2))], "pair int, feature_a string, feature_b string")
    sums = pair_sums(base, list(levels), residual).join(F.broadcast(names), "pair").withColumnRenamed("c", "n")
    n, s2, shrunk = F.col("n"), F.col("s") * F.col("s"), F.col("n") + lam
    left = F.when(n == 1, F.col("q")).otherwise((shrunk * shrunk * F.col("q") - 2 * shrunk * s2 + n * s2) / F.pow(shrunk - 1, F.lit(2)))
    return sums.groupBy("feature_a", "feature_b").agg(
        F.count("*").alias("n_cells"), F.sqrt(F.greatest(F.lit(0.0), F.sum(left)) / F.sum("n")).alias("rmse"))


def screen_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the joint effect of each pair of features would lower the error that the 16-feature model leaves."""
    fitted = sequential_effects_predict(spark, data_dir).where("pred_16 is not null").select("id", (F.col(LABEL) - F.col("pred_16")).alias("residual"))
    rows = join_rows(modelling_rows(spark, data_dir).select("id", *FEATURES), fitted, "id")
    rmse_16 = fitted.agg(F.sqrt(F.avg(F.col("residual") * F.col("residual")))).first()[0]
    return joint_effects(rows, FEATURES, "residual").select("feature_a", "feature_b", "n_cells", F.lit(rmse_16).cast("double").alias("rmse_16"), "rmse")
