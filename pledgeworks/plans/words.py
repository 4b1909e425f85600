"""What the words in campaign names go along with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import name_words
from ..operators.intervals import median_ci
from .prepare import prepared_campaigns


def word_profile(rows: DataFrame) -> DataFrame:
    """``word, n, pct_reached, median, ci_low, ci_high`` for each word of the names.

    A campaign counts once for each word, however often its name holds it. Words are
    counted and ranked by distributed aggregates, so one that half the names hold is no burden to a single task.
    """
    words = rows.select(F.explode(F.array_distinct(name_words("name"))).alias("word"), "goal_reached", "pledged_usd")
    counts = words.groupBy("word").agg(
        F.count("*").alias("n"), F.try_divide(100.0 * F.count_if("goal_reached"), F.count("goal_reached")).alias("pct_reached"))
    money = median_ci(words, ["word"], "pledged_usd").drop("n")
    return counts.join(money, "word", "left").select("word", "n", "pct_reached", "median", "ci_low", "ci_high")


def name_word_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many campaigns carry each word in their name, how often they reach their goal, and their median pledge."""
    return word_profile(prepared_campaigns(spark, data_dir))
