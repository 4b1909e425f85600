"""Data-quality operators: shapes, null profiles, key checks and row rules.

Each returns a small DataFrame of findings and never stops the run, so a
report can be written even when checks fail. All counts are computed in
one aggregate per table where possible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, n_rows, n_columns`` for each named table, rows as stored."""
    out = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).cast("long").alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"))
        out = one if out is None else out.unionByName(one)
    return out


def null_profile(df: DataFrame, table_name: str, missing: dict[str, Column] | None = None) -> DataFrame:
    """``table_name, column_name, n_rows, n_null, has_null`` for every column.

    ``missing`` overrides, per column, the predicate that counts as missing
    (for instance null tokens in text columns); the default is ``isNull``.
    """
    missing = missing or {}
    preds = {c: missing.get(c, F.col(c).isNull()) for c in df.columns}
    one = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count_if(p).alias(c) for c, p in preds.items()])
    long = one.unpivot(["__n"], list(preds), "column_name", "n_null")
    return long.select(F.lit(table_name).alias("table_name"), "column_name",
                       F.col("__n").cast("long").alias("n_rows"), F.col("n_null").cast("long"),
                       (F.col("n_null") > 0).alias("has_null"))


def key_check(df: DataFrame, column: str, label: str) -> DataFrame:
    """Whether ``column`` identifies rows; a null counts as one value when present."""
    agg = df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(column).alias("_d"),
                 F.max(F.col(column).isNull().cast("int")).alias("_has_null"))
    return agg.select(F.lit(label).alias("column_name"), F.col("n_rows").cast("long"),
                      (F.col("_d") + F.coalesce(F.col("_has_null"), F.lit(0))).cast("long").alias("n_distinct")
                      ).withColumn("is_key", F.col("n_distinct") == F.col("n_rows"))


def rule_report(df: DataFrame, rules: dict[str, tuple[list[str], Column]]) -> DataFrame:
    """``rule, n_checked, n_failed, n_unknown, holds`` for each row rule.

    A rule is checked on rows whose inputs are all non-null; a null input
    makes the row unknown, never a failure.
    """
    aggs = []
    for name, (inputs, pred) in rules.items():
        known = F.lit(True)
        for c in inputs:
            known = known & F.col(c).isNotNull()
        aggs += [F.count_if(known).alias(f"{name}__c"), F.count_if(known & ~pred).alias(f"{name}__f"),
                 F.count_if(~known).alias(f"{name}__u")]
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(n).alias("rule"), F.col(f"{n}__c").alias("c"), F.col(f"{n}__f").alias("f"),
                              F.col(f"{n}__u").alias("u")) for n in rules])
    return one.select(F.explode(rows).alias("r")).select(
        "r.rule", F.col("r.c").cast("long").alias("n_checked"), F.col("r.f").cast("long").alias("n_failed"),
        F.col("r.u").cast("long").alias("n_unknown"), (F.col("r.f") == 0).alias("holds"))
