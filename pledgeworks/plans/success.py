"""The chance that a campaign reaches its goal, from what its creator chooses before launch."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import join_rows
from ..sources.snapshot import snapshot, write_table
from .modelling import FEATURES, outer_split
from .prepare import prepared_campaigns
from .stage import output_path
from .tables import table_path

#: The fine goal class has thousands of levels; the goal itself says the same in one number.
LEVELS = [f for f in FEATURES if f != "goal_log_class"]
#: Forecasts stay this far from 0 and 1.
MARGIN = 1e-6


def _as_text(rows: DataFrame) -> DataFrame:
    return rows.withColumns({f: F.col(f).cast("string") for f in LEVELS})


def fit_success(train: DataFrame) -> PipelineModel:
    """Logistic regression of ``goal_reached`` on the log goal, its square and the levels of all other features; new levels count as one more."""
    index = StringIndexer(inputCols=LEVELS, outputCols=[f"{f}_index" for f in LEVELS], handleInvalid="keep", stringOrderType="alphabetAsc")
    encode = OneHotEncoder(inputCols=index.getOutputCols(), outputCols=[f"{f}_levels" for f in LEVELS], handleInvalid="keep", dropLast=False)
    assemble = VectorAssembler(inputCols=["goal_log", "goal_log_2", *encode.getOutputCols()], outputCol="features")
    # Unscaled, so the levels of few campaigns are held back most.
    fit = LogisticRegression(labelCol="reached", regParam=0.01, standardization=False, maxIter=50)
    return Pipeline(stages=[index, encode, assemble, fit]).fit(_ready(train).withColumn("reached", F.col("goal_reached").cast("double")))


def _ready(rows: DataFrame) -> DataFrame:
    return _as_text(rows).withColumn("goal_log_2", F.col("goal_log") * F.col("goal_log"))


def chances(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``id, goal_reached, p_reached`` of each row."""
    p = vector_to_array("probability")[1]
    return model.transform(_ready(rows)).select("id", "goal_reached", F.least(F.lit(1 - MARGIN), F.greatest(F.lit(MARGIN), p)).alias("p_reached"))


def predict_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each held-out campaign's chance of reaching its goal; the log loss is written beside that of a constant guess."""
    inputs = [table_path(data_dir, "campaigns"), table_path(data_dir, "fx_rates")]
    at = lambda name: output_path(spark, inputs, f"predict_success/{name}")
    # Training goes over the rows many times, so they are joined with their outcome once.
    rows = snapshot(spark, join_rows(outer_split(spark, data_dir).select("id", "split", "goal_log", *LEVELS),
                                     prepared_campaigns(spark, data_dir).select("id", "goal_reached"), "id"), at("rows"))
    train = rows.where("split = 'train'")
    model = fit_success(train)
    model.write().overwrite().save(at("model"))
    out = snapshot(spark, chances(model, rows.where("split = 'test'")), at("forecasts"))
    share = train.agg(F.avg(F.col("goal_reached").cast("double"))).first()[0]
    constant = F.least(F.lit(1 - MARGIN), F.greatest(F.lit(MARGIN), F.lit(share).cast("double")))
    loss = lambda p: -F.avg(F.log(F.when(F.col("goal_reached"), p).otherwise(1 - p)))
    write_table(out.agg(loss(F.col("p_reached")).alias("log_loss"), loss(constant).alias("log_loss_of_constant")), at("errors"))
    return out
