"""Modelling jobs: snapshot, splits, effects models, trees, ensemble and scores.

The target is ``pledged_log = log10(1 + pledged_usd)``. Splits, fitted
tables and search traces are written below the shared working folder as
stage tables keyed by the input fingerprint, so the reports that share
them (predictions, leaderboards, the final ensemble) fit each model once.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.binning import fine_class
from ..functions.maths import log1p10
from ..operators.branches import holdout_errors, predict_tree, pruned_costs, pruned_tree, read_bins, save_tree
from ..operators.effects import fit_effects, holdout_rmse, holdout_sse, level_stats, predict_effects, solve_effects
from ..operators.evaluation import backtransformed_mae as mae_of
from ..operators.evaluation import ks_excess as excess_of
from ..operators.evaluation import ks_normality as ks_of
from ..operators.evaluation import residual_density as density_of
from ..operators.evaluation import rmse_by
from ..operators.joins import join_rows
from ..operators.quantiles import exact_median
from ..operators.ranks import rank_levels as order_levels
from ..operators.search import line_search
from ..operators.splitting import cover_levels as cover, feature_levels, split_rows, stratified_split as split_by_strata
from ..operators.tree import NodeTable, TreeSpec, splits
from ..sources.snapshot import snapshot, write_table
from .prepare import prepared_campaigns
from .stage import is_written, output_path, stage_path, stage_table
from .tables import table_path

MODEL_COLUMNS = ["id", "name_nb_char", "name_nb_word", "name_spec_char", "name_lcase", "main_category",
                 "true_category", "diff_cat", "time_span", "start_wday", "end_wday", "start_day", "end_day",
                 "start_month", "end_month", "country", "goal_usd", "pledged_usd"]
# The 16 features of the additive model, in step order.
FEATURES = ["true_category", "time_span", "main_category", "goal_log_class", "name_nb_word", "name_nb_char",
            "country", "start_month", "end_month", "start_wday", "name_lcase", "start_day", "name_spec_char",
            "diff_cat", "end_day", "end_wday"]
LABEL = "pledged_log"
SEED = 2486
INNER_SEED = 1
HOLDOUT = 0.1
FIXED_LAMBDA = 5.0
# The tree's 15 predictors: the model columns without name_nb_char and the logs.
TREE_SPEC = TreeSpec(
    label=LABEL,
    numeric=["name_nb_word", "name_spec_char", "name_lcase", "diff_cat", "time_span", "start_wday", "end_wday",
             "start_day", "end_day", "start_month", "end_month", "goal_usd"],
    categorical=["main_category", "true_category", "country"])
CP_GRID = [i * 0.001 / 99 for i in range(100)]
TREE_RESAMPLES = 25


def _inputs(data_dir: str) -> list[str]:
    return [table_path(data_dir, "campaigns"), table_path(data_dir, "fx_rates")]


def _stage(spark: SparkSession, data_dir: str, name: str, build) -> DataFrame:
    return stage_table(spark, name, _inputs(data_dir), build)


def _stage_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    return stage_path(spark, _inputs(data_dir), name)


def _output(spark: SparkSession, data_dir: str, name: str) -> str:
    return output_path(spark, _inputs(data_dir), name)


# ---------------------------------------------------------------- tables and splits

def goal_features(rows: DataFrame) -> DataFrame:
    """Adds the log goal and its fine class."""
    return rows.withColumn("goal_log", log1p10("goal_usd")).withColumn("goal_log_class", fine_class("goal_log"))


def build_modelling(prepared: DataFrame) -> DataFrame:
    """Model features with log goal and pledge and the fine goal class."""
    rows = goal_features(prepared.where(F.col("goal_usd").isNotNull() & F.col("pledged_usd").isNotNull()).select(*MODEL_COLUMNS))
    return rows.withColumn("pledged_log", log1p10("pledged_usd")).select(*MODEL_COLUMNS, "goal_log", "pledged_log", "goal_log_class")


def modelling_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage(spark, data_dir, "modelling", lambda: build_modelling(prepared_campaigns(spark, data_dir)))


def modelling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the modelling snapshot and return it as reloaded from disk."""
    out = _output(spark, data_dir, "modelling_table")
    write_table(modelling_rows(spark, data_dir), out)
    return spark.read.parquet(out)


def rank_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main categories and countries ordered by their mean log pledge, with positions."""
    return order_levels(modelling_rows(spark, data_dir), ["main_category", "country"], LABEL)


def strata_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage(spark, data_dir, "split_strata", lambda: split_by_strata(
        modelling_rows(spark, data_dir), "id", LABEL, HOLDOUT, SEED))


def outer_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling rows with their ``split`` into train and test."""
    return _stage(spark, data_dir, "rows_outer", lambda: cover(
        split_rows(modelling_rows(spark, data_dir), "id", LABEL, HOLDOUT, SEED).drop("stratum"), FEATURES))


def inner_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling rows, with the training rows of the outer split parted into train and validation."""
    def build():
        outer = outer_split(spark, data_dir)
        train = split_rows(rows_of(outer, "train"), "id", LABEL, HOLDOUT, INNER_SEED, test_label="validation").drop("stratum")
        return cover(train, FEATURES, test_label="validation").unionByName(outer.where(F.col("split") == "test"))
    return _stage(spark, data_dir, "rows_inner", build)


def rows_of(split: DataFrame, label: str) -> DataFrame:
    """The rows of one part of a split."""
    return split.where(F.col("split") == label).drop("split")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 10% holdout of the modelling rows, stratified on quartiles of the log pledge."""
    return strata_split(spark, data_dir)


def cover_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final outer split: holdout rows with an unseen feature value moved to training."""
    return outer_split(spark, data_dir).select("id", "split")


def nested_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner train and validation rows inside the outer training rows; writes the size ratios."""
    inner = inner_split(spark, data_dir).select("id", "split")
    counts = inner.groupBy("split").count()
    ratios = counts.agg(
        F.try_divide(F.sum(F.when(F.col("split") == "test", F.col("count"))),
                     F.sum(F.when(F.col("split") != "test", F.col("count")))).alias("test_to_train"),
        F.try_divide(F.sum(F.when(F.col("split") == "validation", F.col("count"))),
                     F.sum(F.when(F.col("split") == "train", F.col("count")))).alias("validation_to_train"))
    write_table(ratios, _output(spark, data_dir, "nested_split/ratios"))
    return inner


# ---------------------------------------------------------------- baselines and effects

def baseline_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median of the raw and logged pledge, scored in-sample."""
    rows = modelling_rows(spark, data_dir)
    long = rows.select(F.explode(F.array(
        F.struct(F.lit("pledged_usd").alias("target"), F.col("pledged_usd").alias("y")),
        F.struct(F.lit("pledged_log").alias("target"), F.col("pledged_log").alias("y")))).alias("t")
    ).select("t.target", "t.y")
    med = exact_median(long, ["target"], "y", "med").drop("n")
    mean = long.groupBy("target").agg(F.avg("y").alias("avg"))
    consts = med.join(mean, "target").select("target", F.explode(F.array(
        F.struct(F.lit("avg").alias("kind"), F.col("avg").alias("prediction")),
        F.struct(F.lit("med").alias("kind"), F.col("med").alias("prediction")))).alias("c")
    ).select("target", "c.kind", "c.prediction")
    scored = long.join(F.broadcast(consts), "target").groupBy("target", "kind", "prediction").agg(
        F.sqrt(F.avg(F.pow(F.col("y") - F.col("prediction"), 2))).alias("rmse"))
    name = F.concat(F.lit("naive_"), F.col("kind"), F.when(F.col("target") == "pledged_log", F.lit("_log"))
                    .otherwise(F.lit("")))
    return scored.select(name.alias("model"), "target", "prediction", "rmse")


def single_effects_table(rows: DataFrame, lam: float) -> DataFrame:
    """``feature, level, n, effect, mu`` of every single-feature model at ``lam``."""
    mu = rows.agg(F.avg(LABEL)).first()[0]
    long = feature_levels(rows, [LABEL], FEATURES)
    return long.groupBy("feature", "level").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        (F.sum(F.col(LABEL) - F.lit(mu)) / (F.count(F.lit(1)) + F.lit(float(lam)))).alias("effect")
    ).withColumn("mu", F.lit(float(mu)))


def single_effect_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrunken level effects of each of the 16 features alone (lambda 5, all rows)."""
    return single_effects_table(modelling_rows(spark, data_dir), FIXED_LAMBDA)


def _full_fit(spark: SparkSession, data_dir: str):
    return fit_effects(modelling_rows(spark, data_dir), FEATURES, LABEL, [FIXED_LAMBDA])


def sequential_effects_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered 16-feature effects at lambda 5 on all rows; the effect tables are saved."""
    def build():
        return _full_fit(spark, data_dir).effects_long(spark, 0)
    effects = _stage(spark, data_dir, "effects_all_rows", build)
    return effects


def _predictions_in_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    def build():
        rows = modelling_rows(spark, data_dir)
        fit = _full_fit(spark, data_dir)
        p8 = predict_effects(fit, rows.select("id", LABEL, *FEATURES), 8, "p8")
        p16 = predict_effects(fit, p8, 16, "p16")
        return p16.select("id", LABEL, F.col("p8_0").alias("pred_8"), F.col("p16_0").alias("pred_16"))
    return _stage(spark, data_dir, "predictions_all_rows", build)


def sequential_effects_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample predictions of the 8- and 16-feature effects models."""
    return _predictions_in_sample(spark, data_dir)


# ---------------------------------------------------------------- lambda search

def effects_walk(train: DataFrame, test: DataFrame, steps: int = 16, features: list[str] | None = None):
    """Line search of the effects model's lambda on ``test`` error.

    Two passes over the data give the training and holdout statistics; every
    candidate lambda is then solved and scored from them. Holdout rows with
    a level never seen in training would get no prediction, so they are
    scored on Spark instead when present.
    """
    features = features or FEATURES[:steps]
    mu = train.agg(F.avg(LABEL)).first()[0]
    st = level_stats(train, features, LABEL, mu)
    sv = level_stats(test, features, LABEL, mu, levels=st.levels)
    floor_n = min(float(x.min()) for x in st.n)

    def evaluate(lams: list[float]) -> dict[float, float]:
        ok = [x for x in lams if floor_n + x > 0]
        out = {x: math.inf for x in lams if x not in ok}
        if ok:
            if sv.unseen:
                fit = fit_effects(train, features, LABEL, ok, stats=st)
                out.update(dict(zip(ok, holdout_rmse(fit, test, LABEL))))
            else:
                sse = holdout_sse(sv, solve_effects(st, ok, len(features)))
                out.update({x: math.sqrt(max(e, 0.0) / sv.rows) for x, e in zip(ok, sse)})
        return out

    return line_search(evaluate, lookahead=6)


def _walk_rows(result) -> list[tuple]:
    return [(i, float(x), None if math.isinf(e) else float(e), i == result.chosen)
            for i, (x, e) in enumerate(result.points)]


WALK_SCHEMA = "iteration int, lambda double, rmse double, chosen boolean"


def _walk_stage(spark: SparkSession, data_dir: str, name: str, train_fn, test_fn, steps: int = 16) -> DataFrame:
    def build():
        result = effects_walk(train_fn(), test_fn(), steps)
        return spark.createDataFrame(_walk_rows(result), WALK_SCHEMA)
    return _stage(spark, data_dir, name, build)


def outer_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    split = outer_split(spark, data_dir)
    return _walk_stage(spark, data_dir, "walk_outer", lambda: rows_of(split, "train"),
                       lambda: rows_of(split, "test"))


def inner_walk(spark: SparkSession, data_dir: str, steps: int = 16) -> DataFrame:
    split = inner_split(spark, data_dir)
    return _walk_stage(spark, data_dir, f"walk_inner_{steps}", lambda: rows_of(split, "train"),
                       lambda: rows_of(split, "validation"), steps)


def chosen_lambda(walk: DataFrame) -> float:
    """The walk's choice; if it never turned within its points, the best point it saw."""
    best = walk.where("rmse is not null").orderBy(F.desc("chosen"), "rmse", "iteration").select("lambda").first()
    return float(best[0])


def tune_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-halving search of lambda for the 16-feature model on the outer holdout."""
    return outer_walk(spark, data_dir)


def single_feature_walk(stats_train: dict, stats_val: dict):
    """Exact holdout error of a single-feature model for any lambda, from level sums."""
    levels = list(stats_val)
    n_t = np.array([stats_train.get(lv, (0, 0.0))[0] for lv in levels], dtype=float)
    s_t = np.array([stats_train.get(lv, (0, 0.0))[1] for lv in levels], dtype=float)
    seen = n_t > 0
    n_v = np.array([stats_val[lv][0] for lv in levels], dtype=float)
    s_v = np.array([stats_val[lv][1] for lv in levels], dtype=float)
    q_v = np.array([stats_val[lv][2] for lv in levels], dtype=float)
    floor_n = float(min(n for n, _ in stats_train.values()))

    def evaluate(lams: list[float]) -> dict[float, float]:
        out = {}
        for lam in lams:
            if floor_n + lam <= 0:
                out[lam] = math.inf
                continue
            b = np.where(seen, s_t / np.where(seen, n_t + lam, 1.0), 0.0)
            sse = (q_v - 2 * b * s_v + n_v * b * b)[seen].sum()
            out[lam] = math.sqrt(sse / n_v[seen].sum()) if n_v[seen].sum() > 0 else math.inf
        return out

    return line_search(evaluate, lookahead=0)


def _level_sums(rows: DataFrame, mu: float) -> dict[str, dict]:
    long = feature_levels(rows, [LABEL], FEATURES)
    r = F.col(LABEL) - F.lit(float(mu))
    agg = long.groupBy("feature", "level").agg(F.count(F.lit(1)).alias("n"), F.sum(r).alias("s"),
                                               F.sum(r * r).alias("q"))
    out: dict[str, dict] = {f: {} for f in FEATURES}
    for row in agg.collect():
        out[row["feature"]][row["level"]] = (int(row["n"]), float(row["s"]), float(row["q"]))
    return out


def screen_table(spark: SparkSession, data_dir: str) -> DataFrame:
    def build():
        split = inner_split(spark, data_dir)
        train = rows_of(split, "train")
        val = rows_of(split, "validation")
        mu = train.agg(F.avg(LABEL)).first()[0]
        st, sv = _level_sums(train, mu), _level_sums(val, mu)
        rows = []
        for f in FEATURES:
            res = single_feature_walk({k: v[:2] for k, v in st[f].items()}, sv[f])
            rows.append((f, res.value, res.error))
        ranked = sorted(rows, key=lambda r: (math.inf if r[2] is None else r[2], r[0]))
        out = [(f, lam, err, i + 1, i < 8) for i, (f, lam, err) in enumerate(ranked)]
        return spark.createDataFrame(out, "feature string, lambda double, rmse double, rank int, in_top8 boolean")
    return _stage(spark, data_dir, "screen", build)


def screen_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each single-feature model on the inner split and rank the 16 features."""
    return screen_table(spark, data_dir)


# ---------------------------------------------------------------- trees

def poisson_weight(key: str, seed: int, b: int) -> F.Column:
    """A Poisson(1) bootstrap weight drawn from a seeded hash of the row key."""
    h = F.xxhash64(F.lit(seed), F.lit(b), F.col(key))
    u = h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))
    expr, cdf, p = None, 0.0, math.exp(-1.0)
    for k in range(12):
        cdf += p
        expr = F.when(u < cdf, F.lit(k)) if expr is None else expr.when(u < cdf, F.lit(k))
        p = p / (k + 1)
    return expr.otherwise(F.lit(12)).cast("double")


def tune_tree(train: DataFrame, resamples: int = TREE_RESAMPLES, seed: int = SEED) -> list[tuple[float, float]]:
    """Mean out-of-bag RMSE of each ``cp`` over bootstrap resamples (Poisson weights), whose trees grow in the same passes."""
    scores = holdout_errors(train, TREE_SPEC, "id", [poisson_weight("id", seed, b) for b in range(resamples)], CP_GRID).mean(axis=0)
    return list(zip(CP_GRID, scores.tolist()))


class FittedTree:
    """A saved tree pruned at the chosen complexity."""

    def __init__(self, spark: SparkSession, path: str, cp: float):
        self.bins = read_bins(spark, path, TREE_SPEC)
        self.nodes = pruned_tree(spark.read.parquet(f"{path}/nodes"), cp, TREE_SPEC.min_split)
        self.cp = cp
        self.leaves = self.nodes.leaves()

    def predict(self, spark: SparkSession, rows: DataFrame) -> DataFrame:
        """``id, leaf`` (pruned node id) and ``prediction`` for each row."""
        return predict_tree(self.nodes, self.bins, rows, "id")


def _tuned_tree(spark: SparkSession, data_dir: str, name: str, train_fn) -> tuple[FittedTree, DataFrame]:
    """Tune ``cp`` by resampling, refit on all the training rows, and keep both on disk."""
    scores = _stage(spark, data_dir, f"{name}_cp", lambda: spark.createDataFrame(tune_tree(train_fn()), "cp double, rmse double"))
    ordered = sorted(scores.collect(), key=lambda r: (r["rmse"], -r["cp"]))
    path = f"{_stage_dir(spark, data_dir, name)}/grown"
    if not is_written(spark, f"{path}/nodes"):
        save_tree(train_fn(), TREE_SPEC, "id", path)
    return FittedTree(spark, path, float(ordered[0]["cp"])), scores


def outer_tree(spark: SparkSession, data_dir: str) -> FittedTree:
    split = outer_split(spark, data_dir)
    return _tuned_tree(spark, data_dir, "tree_outer", lambda: rows_of(split, "train"))[0]


def outer_tree_scores(spark: SparkSession, data_dir: str) -> tuple[FittedTree, DataFrame]:
    split = outer_split(spark, data_dir)
    return _tuned_tree(spark, data_dir, "tree_outer", lambda: rows_of(split, "train"))


def inner_tree(spark: SparkSession, data_dir: str) -> FittedTree:
    split = inner_split(spark, data_dir)
    return _tuned_tree(spark, data_dir, "tree_inner", lambda: rows_of(split, "train"))[0]


def _grown_outer(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    """The nodes of the unpruned tree on the outer training rows, and where it is saved."""
    path = f"{_stage_dir(spark, data_dir, 'tree_outer')}/grown"
    if not is_written(spark, f"{path}/nodes"):
        split = outer_split(spark, data_dir)
        save_tree(rows_of(split, "train"), TREE_SPEC, "id", path)
    return spark.read.parquet(f"{path}/nodes"), path


def split_rule(t: NodeTable, i: int) -> tuple[str, str]:
    """The feature of a split, and which rows go left."""
    return rule_of(int(t.feature[i]), t.threshold[i])


def rule_of(feature: int, to: list[float]) -> tuple[str, str]:
    name = TREE_SPEC.feature_names[feature]
    return name, f"{name} <= {to[0]!r}" if name in TREE_SPEC.numeric else f"{name} in {sorted(to)!r}"


def regression_tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The least-squares tree on the outer training rows, as a node table: 20 rows to split, 7 in a leaf."""
    nodes, _ = _grown_outer(spark, data_dir)
    rule = F.udf(lambda feature, to: None if to is None else rule_of(feature, list(to)), "feature string, rule string")
    inner = F.col("left") >= 0
    child = lambda c: F.when(inner, F.col(c)).alias(c)
    return nodes.withColumn("_rule", rule("feature", "sides")).select(
        "node", child("left"), child("right"), (~inner).alias("is_leaf"), "_rule.feature", "_rule.rule", "n", (F.col("s") / F.col("n")).alias("prediction"),
        (F.col("ss") - F.col("s") * F.col("s") / F.col("n")).alias("sse"))


def tree_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf count and training SSE of the grown tree pruned at each of 100 cp values."""
    nodes, _ = _grown_outer(spark, data_dir)
    leaves, sse = pruned_costs(nodes, CP_GRID, TREE_SPEC.min_split)
    return spark.createDataFrame([(cp, int(n), float(e)) for cp, n, e in zip(CP_GRID, leaves, sse)], "cp double, n_leaves int, train_sse double")


def tree_tune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resampled error of each cp, the chosen cp marked, for the tree refitted on all training rows."""
    tree, scores = outer_tree_scores(spark, data_dir)
    return scores.select("cp", "rmse", (F.col("cp") == F.lit(tree.cp)).alias("chosen"),
                         F.lit(len(tree.leaves)).alias("n_leaves_chosen"))


def tree_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf and predicted log pledge of each outer holdout row from the tuned tree."""
    split = outer_split(spark, data_dir)
    return outer_tree(spark, data_dir).predict(spark, rows_of(split, "test"))


def tree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per predictor of the tuned tree: its split rules by what they gain, and its share of all gains."""
    tree = outer_tree(spark, data_dir)
    t, sse, gains = tree.nodes, tree.nodes.sse(), {}
    for i in splits(t, tree.leaves):
        name, rule = split_rule(t, i)
        gains.setdefault(name, []).append((float(sse[i] - sse[t.left[i]] - sse[t.right[i]]), i, rule))
    sums = {name: sum(g for g, _, _ in found) for name, found in gains.items()}
    rows = [(name, len(gains[name]), sums[name], sums[name] / (sum(sums.values()) or 1.0), place, len(tree.leaves), tree.cp,
             [{"node": i, "rule": rule, "sse_reduction": g} for g, i, rule in sorted(gains[name], reverse=True)])
            for place, name in enumerate(sorted(sums, key=lambda n: (-sums[n], n)), 1)]
    return spark.createDataFrame(rows, "feature string, n_splits int, sse_reduction double, importance double, rank int, n_leaves int, "
                                       "cp double, splits array<struct<node: int, rule: string, sse_reduction: double>>")


# ---------------------------------------------------------------- evaluation

MODELS_IN_SAMPLE = ["naive_mean", "naive_median", "effects_8", "effects_16"]


def _residuals_in_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    def build():
        preds = _predictions_in_sample(spark, data_dir)
        med = exact_median(preds, [], LABEL, "med").select("med").scalar()
        mean = preds.agg(F.avg(LABEL)).scalar()
        models = F.array(*[F.struct(F.lit(m).alias("model"), p.alias("p")) for m, p in (
            ("naive_mean", mean), ("naive_median", med), ("effects_8", F.col("pred_8")),
            ("effects_16", F.col("pred_16")))])
        return preds.select("id", LABEL, F.explode(models).alias("m")).select(
            "id", "m.model", (F.col("m.p") - F.col(LABEL)).alias("residual"))
    return _stage(spark, data_dir, "residuals_all_rows", build)


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction minus actual of each in-sample model for every modelling row."""
    return _residuals_in_sample(spark, data_dir)


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root mean squared error of each in-sample model."""
    return rmse_by(_residuals_in_sample(spark, data_dir), ["model"])


def ks_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kolmogorov-Smirnov distance of each model's scaled residuals to N(0, 1)."""
    return ks_of(_residuals_in_sample(spark, data_dir), ["model"])


def ks_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model's KS distance exceeds the 5% critical value, in percent."""
    return excess_of(ks_normality(spark, data_dir)).select("model", "n", "ks", "crit", "excess_pct")


def leaderboard(res: DataFrame) -> DataFrame:
    """``model, rmse, ks, ks_excess_pct, rank`` (rank 1 plus strictly better models)."""
    r = rmse_by(res, ["model"]).select("model", "rmse")
    k = excess_of(ks_of(res, ["model"])).select("model", "ks", F.col("excess_pct").alias("ks_excess_pct"))
    board = r.join(k, "model", "left")
    return board.withColumn("rank", F.rank().over(Window.orderBy("rmse")).cast("int"))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample models ranked by RMSE with their KS distance and excess."""
    return leaderboard(_residuals_in_sample(spark, data_dir))


def backtransformed_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute log error of each model and ``10^mae - 1``, a typical ratio of miss."""
    return mae_of(_residuals_in_sample(spark, data_dir), ["model"])


def residual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of each model's residuals beside the matching normal curve."""
    return density_of(_residuals_in_sample(spark, data_dir), ["model"])


# ---------------------------------------------------------------- ensembles

def _effects_predictions(spark: SparkSession, data_dir: str, train: DataFrame, rows: DataFrame, lam: float,
                         steps: int = 16, save: str | None = None) -> DataFrame:
    """Predictions of the effects model fitted on ``train``; its level effects are written as output ``save``."""
    fit = fit_effects(train, FEATURES[:steps], LABEL, [lam])
    if save:
        write_table(fit.effects_long(spark, 0), _output(spark, data_dir, save))
    return predict_effects(fit, rows.select("id", LABEL, *FEATURES[:steps]), steps, "p").select(
        "id", LABEL, F.col("p_0").alias("pred"))


def ensemble_table(spark: SparkSession, data_dir: str) -> DataFrame:
    def build():
        split = outer_split(spark, data_dir)
        train, test = rows_of(split, "train"), rows_of(split, "test")
        eff = _effects_predictions(spark, data_dir, train, test, chosen_lambda(outer_walk(spark, data_dir)))
        tree = outer_tree(spark, data_dir).predict(spark, test).select("id", F.col("prediction").alias("pred_tree"))
        out = join_rows(eff, tree, "id", "left").select(
            "id", F.col("pred").alias("pred_16"), "pred_tree",
            ((F.col("pred") + F.col("pred_tree")) / 2).alias("pred_ensemble"))
        return out
    return _stage(spark, data_dir, "ensemble_outer", build)


def ensemble_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the 16-feature effects and tree predictions for each outer holdout row."""
    return ensemble_table(spark, data_dir)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit every model on the inner training rows and rank them on the inner holdout."""
    def build():
        split = inner_split(spark, data_dir)
        train, val = rows_of(split, "train"), rows_of(split, "validation")
        mean = train.agg(F.avg(LABEL)).scalar()
        med = exact_median(train, [], LABEL, "med").select("med").scalar()
        parts = [val.select("id", F.lit("naive_mean").alias("model"), (mean - F.col(LABEL)).alias("residual"),
                            F.lit(None).cast("double").alias("lambda")),
                 val.select("id", F.lit("naive_median").alias("model"), (med - F.col(LABEL)).alias("residual"),
                            F.lit(None).cast("double").alias("lambda"))]
        screen = screen_table(spark, data_dir).collect()
        mu = train.agg(F.avg(LABEL)).first()[0]
        singles = single_effects_table(train, 0.0).select("feature", "level", "n")
        sums = feature_levels(train, [LABEL], FEATURES).groupBy(
            "feature", "level").agg(F.sum(F.col(LABEL) - F.lit(mu)).alias("s"))
        singles = singles.join(sums, ["feature", "level"])
        lam_of = {r["feature"]: r["lambda"] for r in screen}
        unchosen = [f for f, lam in lam_of.items() if lam is None]
        if unchosen:
            # An error that keeps falling (a feature with no signal) never turns
            # the walk within its 200 points; score such a model at its best point.
            st, sv = _level_sums(train, mu), _level_sums(val, mu)
            for f in unchosen:
                lam_of[f] = single_feature_walk({k: v[:2] for k, v in st[f].items()}, sv[f]).best_seen
        lam_map = F.create_map(*[x for f, lam in lam_of.items() for x in (F.lit(f), F.lit(lam))])
        eff = singles.select("feature", "level", (F.col("s") / (F.col("n") + lam_map[F.col("feature")])).alias("b"))
        eff = snapshot(spark, eff, _output(spark, data_dir, "compare_models/single_effects"))
        vlong = feature_levels(val, ["id", LABEL], FEATURES)
        single_res = vlong.join(eff, ["feature", "level"], "left").select(
            "id", F.concat(F.lit("effect_"), F.col("feature")).alias("model"),
            (F.lit(mu) + F.col("b") - F.col(LABEL)).alias("residual"),
            lam_map[F.col("feature")].alias("lambda"))
        parts.append(single_res)
        lams = {}
        for steps in (8, 16):
            lams[steps] = chosen_lambda(inner_walk(spark, data_dir, steps))
            p = _effects_predictions(spark, data_dir, train, val, lams[steps], steps, save=f"compare_models/effects_{steps}")
            parts.append(p.select("id", F.lit(f"effects_{steps}").alias("model"),
                                  (F.col("pred") - F.col(LABEL)).alias("residual"), F.lit(lams[steps]).alias("lambda")))
        tree = join_rows(inner_tree(spark, data_dir).predict(spark, val), val.select("id", LABEL), "id")
        parts.append(tree.select("id", F.lit("tree").alias("model"), (F.col("prediction") - F.col(LABEL)).alias("residual"),
                                 F.lit(None).cast("double").alias("lambda")))
        e16 = parts[-2].select("id", F.col("residual").alias("r16"))
        ens = join_rows(tree, e16, "id").select("id", F.lit("ensemble").alias("model"),
                                          ((F.col("r16") + F.col("prediction") - F.col(LABEL)) / 2).alias("residual"),
                                          F.lit(None).cast("double").alias("lambda"))
        parts.append(ens)
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        # Written once: the scores below read the residuals several times.
        res = _stage(spark, data_dir, "compare_residuals", lambda: union)
        lam_table = res.groupBy("model").agg(F.first("lambda", ignorenulls=True).alias("lambda"))
        return leaderboard(res.drop("lambda")).join(lam_table, "model")
    return _stage(spark, data_dir, "compare_models", build).select(
        "model", "rmse", "ks", "ks_excess_pct", "rank", "lambda")


def final_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit on all outer training rows, average effects and tree, score the outer holdout."""
    def build():
        split = outer_split(spark, data_dir)
        train, test = rows_of(split, "train"), rows_of(split, "test")
        lam = chosen_lambda(inner_walk(spark, data_dir, 16))
        eff = _effects_predictions(spark, data_dir, train, test, lam, save="final_ensemble/effects").select("id", LABEL, F.col("pred").alias("e"))
        tree = outer_tree(spark, data_dir).predict(spark, test).select("id", F.col("prediction").alias("t"))
        both = join_rows(eff, tree, "id", "left")
        write_table(both, _output(spark, data_dir, "final_ensemble/test_predictions"))
        long = both.select("id", F.explode(F.array(
            F.struct(F.lit("effects_16").alias("model"), (F.col("e") - F.col(LABEL)).alias("residual")),
            F.struct(F.lit("tree").alias("model"), (F.col("t") - F.col(LABEL)).alias("residual")),
            F.struct(F.lit("ensemble").alias("model"), ((F.col("e") + F.col("t")) / 2 - F.col(LABEL)).alias("residual"))
        )).alias("m")).select("id", "m.model", "m.residual")
        n_train, n_test = train.count(), test.count()
        scores = rmse_by(long, ["model"]).join(mae_of(long, ["model"]), "model")
        return scores.select("model", F.lit(n_train).cast("long").alias("n_train"),
                             F.lit(n_test).cast("long").alias("n_test"), F.col("n").alias("n_scored"), "rmse",
                             "mae_ratio", F.when(F.col("model") == "effects_16", F.lit(lam)).alias("lambda"))
    return _stage(spark, data_dir, "final_ensemble", build)
