"""Model jobs: isolation forest, boosted trees, the stacked bundle, cross-validation,
tuning, contributions and robustness checks. Each takes ``(spark, root)``.

Fitted models are stored under the session's shared checkpoint folder, keyed by
the data folder and parameters, so the jobs of one session fit each model once
and later jobs load it, as a serving system loads a trained bundle.
"""

from __future__ import annotations

import json
import math
import os

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.ranking import exact_quantiles, global_rank
from ledgerlens.functions.stats import wilson_bounds
from ledgerlens.operators import evaluation as ev
from ledgerlens.operators import boosting, gbt, iforest
from ledgerlens.operators.features import FEATURE_COLUMNS
from ledgerlens.plans import inputs
from ledgerlens.plans.evaluation_jobs import fold_bounds, stored_time_split
from ledgerlens.sources import stores

MODEL_COLUMNS = FEATURE_COLUMNS + ["if_anomaly_score"]
TRAIN, VAL = 0.7, 0.15
CAPACITY = 0.02


def _store_dir(spark: SparkSession, root: str, *parts: object) -> str:
    return inputs.store_dir(spark, root, *parts)


def feature_rows(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    """Feature rows with label, timestamp and customer, ranked by (timestamp, id); stored once per session."""
    path = _store_dir(spark, root, "ranked_features")
    if not stores.exists(spark, path):
        feats = inputs.stored_features(spark, root, carry=["timestamp", "customer_id", "is_anomalous"])
        ranked = global_rank(feats, ["timestamp", "transaction_id"], "_r", stored=True).withColumn(
            "label", F.coalesce(F.col("is_anomalous"), F.lit(False))).drop("is_anomalous")
        ranked.write.mode("overwrite").parquet(path)
    df = spark.read.parquet(path)
    return df, df.count()


def split_col(n: int, train: float = TRAIN, val: float = VAL) -> F.Column:
    n_train, n_val = int(n * float(train)), int(n * float(val))
    return (F.when(F.col("_r") < n_train, "train").when(F.col("_r") < n_train + n_val, "validation")
            .otherwise("test"))


# ---------------------------------------------------------------- isolation forest

def _forest_nodes(spark: SparkSession, root: str, train_frac: float = TRAIN, n_trees: int = 200, seed: int = 42) -> pd.DataFrame:
    path = _store_dir(spark, root, "forest", train_frac, n_trees, seed)
    if not stores.exists(spark, path):
        rows, n = feature_rows(spark, root)
        train = rows.where(F.col("_r") < int(n * train_frac))
        iforest.fit_forest(train.select("transaction_id", *_as_doubles(train)),
                           FEATURE_COLUMNS, n_trees=n_trees, seed=seed).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).toPandas()


def _as_doubles(df: DataFrame) -> list[F.Column]:
    types = dict(df.dtypes)
    return [F.coalesce((F.col(c).cast("int") if types[c] == "boolean" else F.col(c)).cast("double"), F.lit(0.0)).alias(c)
            for c in FEATURE_COLUMNS]


def iforest_fit(spark: SparkSession, root: str) -> DataFrame:
    """Node table of 200 isolation trees fitted on the training period (saved with the models)."""
    nodes = _forest_nodes(spark, root)
    return spark.createDataFrame(nodes, iforest.NODE_SCHEMA)


def _with_forest_score(spark: SparkSession, root: str, rows: DataFrame, train_frac: float = TRAIN) -> DataFrame:
    nodes = _forest_nodes(spark, root, train_frac)
    numeric = rows.select("*", *[c.alias(f"_x_{i}") for i, c in enumerate(_as_doubles(rows))])
    names = [f"_x_{i}" for i in range(len(FEATURE_COLUMNS))]
    renamed = nodes.assign(feature=nodes["feature"].map(lambda f: f"_x_{FEATURE_COLUMNS.index(f)}" if isinstance(f, str) else f))
    return iforest.score_forest(numeric, renamed, names).drop(*names)


def iforest_score(spark: SparkSession, root: str) -> DataFrame:
    """Anomaly score of every feature row from the fitted forest."""
    rows, _ = feature_rows(spark, root)
    return _with_forest_score(spark, root, rows.select("transaction_id", *FEATURE_COLUMNS)).select(
        "transaction_id", "if_anomaly_score")


def stacked_rows(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    """Ranked feature rows with the forest score as the 19th input, stored once per session."""
    path = _store_dir(spark, root, "stacked_rows")
    if not stores.exists(spark, path):
        rows, _ = feature_rows(spark, root)
        _with_forest_score(spark, root, rows).write.mode("overwrite").parquet(path)
    df = spark.read.parquet(path)
    return df, df.count()


# ---------------------------------------------------------------- boosted trees

def _fit_cached(spark: SparkSession, root: str, train: DataFrame, params: gbt.GbtParams, tag: str) -> GBTClassificationModel:
    path = _store_dir(spark, root, "gbt", tag, params)
    if stores.exists(spark, os.path.join(path, "metadata"), "text"):
        return GBTClassificationModel.load(path)
    return gbt.fit_gbt(train, MODEL_COLUMNS, params, path=path)


def gbt_model(spark: SparkSession, root: str, params: gbt.GbtParams = gbt.GbtParams()) -> GBTClassificationModel:
    rows, n = stacked_rows(spark, root)
    return _fit_cached(spark, root, rows.where(F.col("_r") < int(n * TRAIN)), params, "train")


def gbt_fit(spark: SparkSession, root: str, params: gbt.GbtParams = gbt.GbtParams()) -> DataFrame:
    """Fit boosted trees on the training split (saved); report the weighted training log-loss per round."""
    rows, n = stacked_rows(spark, root)
    train = rows.where(F.col("_r") < int(n * TRAIN))
    model = _fit_cached(spark, root, train, params, "train")
    losses = gbt.train_log_loss(model, train, MODEL_COLUMNS)
    return spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(losses)], "round int, train_log_loss double")


def gbt_predict(spark: SparkSession, root: str) -> DataFrame:
    """Probability of the anomalous class for every feature row."""
    rows, _ = stacked_rows(spark, root)
    return gbt.predict(gbt_model(spark, root), rows, MODEL_COLUMNS).select("transaction_id", "anomaly_probability")


# ---------------------------------------------------------------- bundle

def _bundle_threshold(spark: SparkSession, root: str, model: GBTClassificationModel) -> float:
    """Capacity threshold: the 0.98 quantile of the model's scores on the validation split."""
    rows, n = stacked_rows(spark, root)
    val = gbt.predict(model, rows.where(split_col(n) == "validation"), MODEL_COLUMNS)
    q = exact_quantiles(val.withColumn("_all", F.lit(1)), ["_all"], "anomaly_probability", [1.0 - CAPACITY]).collect()
    return float(q[0]["quantile"])


def save_bundle(spark: SparkSession, root: str, path: str) -> dict:
    """Write forest nodes, boosted model, threshold, input order and metadata under ``path``."""
    model = gbt_model(spark, root)
    nodes = _forest_nodes(spark, root)
    spark.createDataFrame(nodes, iforest.NODE_SCHEMA).write.mode("overwrite").parquet(os.path.join(path, "forest"))
    model.write().overwrite().save(os.path.join(path, "gbt"))
    meta = {"threshold": _bundle_threshold(spark, root, model), "columns": MODEL_COLUMNS,
            "forest_columns": FEATURE_COLUMNS, "capacity": CAPACITY, "train_fraction": TRAIN, "params": repr(gbt.GbtParams())}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(
        os.path.join(path, "metadata"))
    return meta


def load_bundle(spark: SparkSession, path: str) -> tuple[pd.DataFrame, GBTClassificationModel, dict]:
    nodes = spark.read.parquet(os.path.join(path, "forest")).toPandas()
    model = GBTClassificationModel.load(os.path.join(path, "gbt"))
    meta = json.loads(spark.read.text(os.path.join(path, "metadata")).first()[0])
    return nodes, model, meta


def score_with_bundle(rows: DataFrame, bundle: tuple[pd.DataFrame, GBTClassificationModel, dict]) -> DataFrame:
    """Forest score as 19th input, boosted probability and flag at the stored threshold."""
    nodes, model, meta = bundle
    numeric = rows.select("*", *[c.alias(f"_x_{i}") for i, c in enumerate(_as_doubles(rows))])
    names = [f"_x_{i}" for i in range(len(FEATURE_COLUMNS))]
    renamed = nodes.assign(feature=nodes["feature"].map(lambda f: f"_x_{FEATURE_COLUMNS.index(f)}" if isinstance(f, str) else f))
    with_if = iforest.score_forest(numeric, renamed, names).drop(*names)
    scored = gbt.predict(model, with_if, meta["columns"])
    return scored.withColumn("is_flagged", F.col("anomaly_probability") >= F.lit(meta["threshold"]))


def bundle_path(spark: SparkSession, root: str) -> str:
    path = _store_dir(spark, root, "bundle")
    if not stores.exists(spark, os.path.join(path, "metadata"), "text"):
        save_bundle(spark, root, path)
    return path


def test_rows(spark: SparkSession, root: str) -> DataFrame:
    """Features of the latest 15% of the clean ledger. The cut is over all its rows, also those without features."""
    test = stored_time_split(spark, root).where("split = 'test'").select("transaction_id")
    return inputs.stored_features(spark, root).join(test, "transaction_id", "left_semi")


def package_model_bundle(spark: SparkSession, root: str) -> DataFrame:
    """Save the bundle, reload it and score the test split with both; scores must match."""
    path = _store_dir(spark, root, "bundle_roundtrip")
    meta = save_bundle(spark, root, path)
    test = test_rows(spark, root)
    before_model = gbt_model(spark, root)
    before = score_with_bundle(test, (_forest_nodes(spark, root), before_model, meta)).select(
        "transaction_id", F.col("anomaly_probability").alias("score_before"), F.col("is_flagged").alias("flag_before"))
    after = score_with_bundle(test, load_bundle(spark, path)).select(
        "transaction_id", F.col("anomaly_probability").alias("score_after"), F.col("is_flagged").alias("flag_after"))
    return before.join(after, "transaction_id").select("transaction_id", "score_before", "score_after", "flag_before",
                                                       "flag_after")


def stacked_score(spark: SparkSession, root: str) -> DataFrame:
    """Score every feature row with the stored bundle."""
    rows, _ = feature_rows(spark, root)
    scored = score_with_bundle(rows.select("transaction_id", *FEATURE_COLUMNS), load_bundle(spark, bundle_path(spark, root)))
    return scored.select("transaction_id", "if_anomaly_score", "anomaly_probability", "is_flagged")


def batch_score_flagged(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flagged test-split transactions with their features as JSON; exported with the served customer columns."""
    scored = score_with_bundle(test_rows(spark, root), load_bundle(spark, bundle_path(spark, root))).where("is_flagged").select(
        "transaction_id", F.to_json(F.struct(*FEATURE_COLUMNS), {"ignoreNullFields": "false"}).alias("features"), "anomaly_probability", "is_flagged")
    led = inputs.ledger(spark, root)
    out_rows = scored.join(led, "transaction_id").select(*led.columns, "features", "anomaly_probability", "is_flagged")
    target = out or _store_dir(spark, root, "export")
    out_rows.write.mode("overwrite").parquet(os.path.join(target, "flagged"))
    inputs.served_customers(spark, root).write.mode("overwrite").parquet(os.path.join(target, "customers"))
    return spark.read.parquet(os.path.join(target, "flagged"))


# ---------------------------------------------------------------- contributions

def tree_shap(spark: SparkSession, root: str) -> DataFrame:
    """Exact log-odds contributions of the boosted model for flagged test rows, with the base value."""
    model = gbt_model(spark, root)
    trees, weights = gbt.load_trees(model, _store_dir(spark, root, "gbt_nodes"))
    rows, n = stacked_rows(spark, root)
    flagged_ids = stacked_score(spark, root).where("is_flagged").select("transaction_id")
    test = rows.where(split_col(n) == "test").join(flagged_ids, "transaction_id", "left_semi")
    return gbt.tree_contributions(test, MODEL_COLUMNS, trees, weights)


# ---------------------------------------------------------------- cross-validation and tuning

def _train_rows(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    rows, n = stacked_rows(spark, root)
    n_train = int(n * TRAIN)
    return rows.where(F.col("_r") < n_train), n_train


def cross_validate(train: DataFrame, n: int, params: gbt.GbtParams, path: str, folds: int = 4) -> tuple[list[tuple], DataFrame]:
    """Per fold (fold, n_train, n_test, AP) and the out-of-fold scores; one job fits all folds. Their models are saved under ``path``.

    ``train`` carries the dense rank ``_r`` (0 .. n-1), so a fold's sizes are its rank bounds.
    """
    bounds = fold_bounds(n, folds)
    sample = boosting.labelled_sample(train, MODEL_COLUMNS, rank_col="_r")
    nodes_path = os.path.join(path, "nodes")
    boosting.fitted_nodes(train.sparkSession, sample, [boosting.Fit(params, lo) for _, lo, _ in bounds]).write.mode("overwrite").parquet(nodes_path)
    nodes, oof = train.sparkSession.read.parquet(nodes_path), None
    for k, (fold, lo, hi) in enumerate(bounds):
        model = boosting.save_as_spark_model(nodes.where(F.col("fit") == k), len(MODEL_COLUMNS), os.path.join(path, f"fold-{fold}"))
        part = gbt.predict(model, train.where((F.col("_r") >= lo) & (F.col("_r") < hi)), MODEL_COLUMNS).select(
            "transaction_id", F.lit(fold).alias("fold"), "anomaly_probability", "label")
        oof = part if oof is None else oof.unionByName(part)
    oof = oof.checkpoint()
    aps = {r["fold"]: r["average_precision"] for r in ev.average_precision(oof.withColumnRenamed("anomaly_probability", "score"), ["fold"]).collect()}
    return [(fold, lo, hi - lo, float(aps.get(fold) or 0.0)) for fold, lo, hi in bounds], oof


def stored_cross_validation(spark: SparkSession, root: str, params: gbt.GbtParams) -> tuple[list[tuple], DataFrame]:
    """``cross_validate`` on the training split, stored once per session and parameter set.

    Per-fold results and out-of-fold scores are written together, so fold scores,
    out-of-fold predictions and the stacked model's thresholds share one set of fits.
    """
    path = _store_dir(spark, root, "cross_validation", params)
    folds_path, oof_path = os.path.join(path, "folds"), os.path.join(path, "oof")
    if not stores.exists(spark, folds_path):
        train, n = _train_rows(spark, root)
        per, oof = cross_validate(train, n, params, path)
        oof.write.mode("overwrite").parquet(oof_path)
        spark.createDataFrame(per, "fold int, n_train long, n_test long, average_precision double") \
            .write.mode("overwrite").parquet(folds_path)
    per = [tuple(r) for r in spark.read.parquet(folds_path).orderBy("fold").collect()]
    return per, spark.read.parquet(oof_path)


def cv_score(spark: SparkSession, root: str, params: gbt.GbtParams = gbt.GbtParams()) -> DataFrame:
    """Average precision per expanding fold inside the training split, plus the mean and deviation (fold -1)."""
    per, _ = stored_cross_validation(spark, root, params)
    aps = np.array([p[3] for p in per])
    rows = [(f, int(a), int(b), ap, None) for f, a, b, ap in per]
    rows.append((-1, None, None, float(aps.mean()), float(aps.std())))
    return spark.createDataFrame(rows, "fold int, n_train long, n_test long, average_precision double, std double")


def oof_predictions(spark: SparkSession, root: str, params: gbt.GbtParams = gbt.GbtParams()) -> DataFrame:
    """Scores of each fold's test block from the model trained on that fold's earlier rows."""
    _, oof = stored_cross_validation(spark, root, params)
    return oof.select("transaction_id", "fold", "anomaly_probability")


def sample_params(n_trials: int, seed: int = 42, rounds: tuple[int, int] = (100, 500)) -> list[gbt.GbtParams]:
    """Seeded random search over rounds, learning rate (log scale), leaves, depth and leaf size."""
    rng = np.random.default_rng(seed)
    out = []
    for _ in range(n_trials):
        out.append(gbt.GbtParams(rounds=int(rng.integers(rounds[0], rounds[1] + 1)),
                                 learning_rate=float(math.exp(rng.uniform(math.log(0.01), math.log(0.2)))),
                                 leaves=int(rng.integers(15, 128)), depth=int(rng.integers(3, 11)),
                                 min_leaf_rows=int(rng.integers(5, 101))))
    return out


TRIAL_SCHEMA = "trial int, rounds int, learning_rate double, leaves int, depth int, min_leaf_rows int, mean_ap double"


def tune(spark: SparkSession, root: str, n_trials: int = 30, folds: int = 4, rounds: tuple[int, int] = (100, 500),
         seed: int = 42) -> tuple[list[tuple], gbt.GbtParams]:
    """Seeded search; one job fits and tests every (trial, fold). Trials are stored and reused by later jobs.

    Returns ``[(trial, params, mean_ap)]`` and the best parameters (highest mean AP, lowest trial on ties).
    """
    path = _store_dir(spark, root, "tuning_trials", n_trials, folds, rounds, seed)
    if not stores.exists(spark, path):
        train, n = _train_rows(spark, root)
        params, bounds = sample_params(n_trials, seed, rounds), fold_bounds(n, folds)
        # The longest fits start first, so that none is left to run alone at the end.
        tasks = sorted(((k, lo, hi) for k in range(n_trials) for _, lo, hi in bounds), key=lambda t: -params[t[0]].rounds * params[t[0]].leaves * t[1])
        aps = boosting.precision_of_fits(spark, boosting.labelled_sample(train, MODEL_COLUMNS, rank_col="_r"),
                                         [boosting.Fit(params[k], lo, hi) for k, lo, hi in tasks])
        mean = [float(np.mean([ap for (i, _, _), ap in sorted(zip(tasks, aps)) if i == k])) for k in range(n_trials)]
        spark.createDataFrame([(k, p.rounds, p.learning_rate, p.leaves, p.depth, p.min_leaf_rows, mean[k])
                               for k, p in enumerate(params)], TRIAL_SCHEMA).write.mode("overwrite").parquet(path)
    trials = [(r["trial"], gbt.GbtParams(rounds=r["rounds"], learning_rate=r["learning_rate"], leaves=r["leaves"],
                                         depth=r["depth"], min_leaf_rows=r["min_leaf_rows"]), r["mean_ap"])
              for r in spark.read.parquet(path).orderBy("trial").collect()]
    best = max(trials, key=lambda t: (t[2], -t[0]))
    return trials, best[1]


def tune_gbt(spark: SparkSession, root: str, n_trials: int = 30, rounds: tuple[int, int] = (100, 500)) -> DataFrame:
    """Trials of the seeded search with their mean cross-validated AP; the best is marked."""
    trials, _ = tune(spark, root, n_trials, rounds=rounds)
    best_mean = max(t[2] for t in trials)
    best_trial = min(t[0] for t in trials if t[2] == best_mean)
    rows = [(i, p.rounds, p.learning_rate, p.leaves, p.depth, p.min_leaf_rows, ap, i == best_trial) for i, p, ap in trials]
    return spark.createDataFrame(rows, TRIAL_SCHEMA + ", best boolean")


# ---------------------------------------------------------------- pipelines

def _capacity_rows(scored: DataFrame, capacity: float) -> tuple[int, int, int, int, int]:
    n = scored.count()
    flags = ev.top_capacity(scored.select("transaction_id", "score", "label"), capacity)
    r = flags.agg(F.count_if("flagged").alias("f"), F.count_if(F.col("flagged") & F.col("label")).alias("tp"),
                  F.count_if(F.col("label")).alias("p")).first()
    return n, r["f"], r["tp"], r["f"] - r["tp"], r["p"] - r["tp"]


def train_baseline_forest(spark: SparkSession, root: str, test_size: float = 0.2, capacity: float = CAPACITY) -> DataFrame:
    """Isolation forest on the first 80% by time; capacity metrics and AP on the last 20%."""
    rows, n = feature_rows(spark, root)
    cut = int(n * (1.0 - test_size))
    test = rows.where(F.col("_r") >= cut)
    scored = _with_forest_score(spark, root, test, 1.0 - test_size).select(
        "transaction_id", F.col("if_anomaly_score").alias("score"), "label", "timestamp", "_r").checkpoint()
    n_test, f, tp, fp, fn = _capacity_rows(scored, capacity)
    ap = ev.average_precision(scored.withColumn("_all", F.lit(1)), ["_all"]).first()["average_precision"]
    first_ts = scored.where(F.col("_r") == cut).first()["timestamp"]
    p = tp / f if f else 0.0
    r = tp / (tp + fn) if tp + fn else 0.0
    f1 = 2 * p * r / (p + r) if p + r else 0.0
    return spark.createDataFrame([(n_test, f, tp, fp, fn, p, r, f1, float(ap), first_ts)],
                                 "n_test long, n_flagged long, tp long, fp long, fn long, precision double, recall double, "
                                 "f1 double, average_precision double, first_test_timestamp timestamp")


def train_stacked_model(spark: SparkSession, root: str, n_trials: int = 30, rounds: tuple[int, int] = (100, 500),
                        capacity: float = CAPACITY) -> DataFrame:
    """Stacked model end to end: tune on expanding folds, refit, thresholds out of fold, validation and test metrics."""
    rows, n = stacked_rows(spark, root)
    trials, best = tune(spark, root, n_trials, rounds=rounds)
    train, n_train = _train_rows(spark, root)
    _, oof = stored_cross_validation(spark, root, best)
    oof_scored = oof.select("transaction_id", F.col("anomaly_probability").alias("score"), "label")
    grid = [("candidate", float(t)) for t in exact_quantiles(oof_scored.withColumn("_all", F.lit(1)), ["_all"], "score",
                                                            ev.grid_levels()).select("quantile").distinct().toPandas()["quantile"]]
    cap_t = float(exact_quantiles(oof_scored.withColumn("_all", F.lit(1)), ["_all"], "score", [1.0 - capacity]).first()["quantile"])
    chosen = ev.select_threshold_from_grid(oof_scored, grid + [("capacity", cap_t)]).first()["chosen_threshold"]
    path = _store_dir(spark, root, "stacked_model", best)
    model = gbt.fit_gbt(train, MODEL_COLUMNS, best, path=os.path.join(path, "gbt"))
    spark.createDataFrame([(json.dumps({"capacity_threshold": cap_t, "chosen_threshold": chosen, "columns": MODEL_COLUMNS,
                                        "params": repr(best), "trials": [(t[0], repr(t[1]), t[2]) for t in trials]}),)],
                          "meta string").write.mode("overwrite").text(os.path.join(path, "metadata"))
    split = split_col(n)
    scored = gbt.predict(model, rows.where(split != "train"), MODEL_COLUMNS).withColumn("_split", split).checkpoint()
    out = []
    for name in ("validation", "test"):
        part = scored.where(F.col("_split") == name)
        for kind, t in (("capacity", cap_t), ("chosen", chosen)):
            r = ev.rates_at_threshold(part.select(F.col("anomaly_probability").alias("score"), "label"), t)
            out.append(r.select(F.lit(name).alias("split"), F.lit(kind).alias("threshold_kind"), "threshold",
                                F.lit(part.count()).cast("long").alias("n_rows"), "n_flagged", "tp", "fp", "precision",
                                "recall", "fp_rate"))
    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o)
    low, high = wilson_bounds(F.col("tp"), F.col("n_flagged"))
    return res.select("split", "threshold_kind", "threshold", "n_rows", "n_flagged", "tp", "fp", "precision", "recall",
                      "fp_rate", low.alias("precision_low"), high.alias("precision_high"))
