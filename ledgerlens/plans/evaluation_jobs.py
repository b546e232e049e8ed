"""Evaluation jobs over stored model scores, the clean ledger and customers.

Each takes ``(spark, root)``; parameters have the defaults a monitoring run uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ranking import global_rank
from ledgerlens.functions.stats import safe_div, wilson_bounds
from ledgerlens.operators import evaluation as ev
from ledgerlens.operators.features import FEATURE_COLUMNS
from ledgerlens.plans import inputs
from ledgerlens.session import scratch_path
from ledgerlens.sources import stores
from ledgerlens.sources.clean import latest_scores, norm

UTC = dt.timezone.utc
PSI_SPLIT = dt.datetime(2025, 5, 1, tzinfo=UTC)


def _models(spark: SparkSession, root: str) -> list[str]:
    return sorted(r[0] for r in inputs.table(spark, root, "model_scores").select("model_version").distinct().collect())


def threshold_grid(spark: SparkSession, root: str, model_version: str = "stacked_v7", capacity: float = 0.02) -> DataFrame:
    """Candidate thresholds (distinct score quantiles 0.80-0.999) and the capacity threshold of one model."""
    scores = latest_scores(inputs.table(spark, root, "model_scores"), model_version)
    return ev.threshold_grid(scores, capacity)


def select_threshold(spark: SparkSession, root: str, model_version: str = "stacked_v7", capacity: float = 0.02) -> DataFrame:
    """Candidate with the lowest false-positive rate keeping the capacity threshold's recall, z-tested."""
    grid = [(r["kind"], r["threshold"]) for r in threshold_grid(spark, root, model_version, capacity).collect()]
    return ev.select_threshold_from_grid(inputs.scored(spark, root, model_version), grid)


def wilson_interval(spark: SparkSession, root: str) -> DataFrame:
    """Share of true-positive latest verdicts among scored transactions per model, with Wilson bounds."""
    fb = inputs.table(spark, root, "analyst_feedback")
    latest = fb.groupBy("transaction_id").agg(
        F.max_by(norm("verdict"), F.struct("submitted_at", "feedback_id")).alias("verdict"))
    decided = latest.where(F.col("verdict").isin("true_positive", "false_positive"))
    pairs = inputs.table(spark, root, "model_scores").select("transaction_id", "model_version").distinct()
    models = pairs.select("model_version").distinct()
    agg = pairs.join(decided, "transaction_id").groupBy("model_version").agg(
        F.count_if(F.col("verdict") == "true_positive").alias("count"), F.count(F.lit(1)).alias("n"))
    full = models.join(agg, "model_version", "left").select(
        "model_version", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    low, high = wilson_bounds(F.col("count"), F.col("n"))
    return full.select("model_version", "count", "n", safe_div(F.col("count"), F.col("n")).alias("share"),
                       low.alias("low"), high.alias("high"))


def capacity_for_recall(spark: SparkSession, root: str, target_recall: float = 0.8) -> DataFrame:
    """Smallest review capacity reaching the target recall, per model."""
    return ev.capacity_for_recall(inputs.scored(spark, root), ["model_version"], target_recall)


def rates_at_threshold(spark: SparkSession, root: str, model_version: str = "stacked_v7", threshold: float = 0.5) -> DataFrame:
    return ev.rates_at_threshold(inputs.scored(spark, root, model_version), threshold)


def threshold_sweep(spark: SparkSession, root: str, model_version: str = "stacked_v7",
                    thresholds: list[float] | None = None) -> DataFrame:
    thresholds = thresholds or [i / 100 for i in range(101)]
    return ev.threshold_sweep(inputs.scored(spark, root, model_version), thresholds)


def top_capacity(spark: SparkSession, root: str, model_version: str = "stacked_v7", capacity: float = 0.02) -> DataFrame:
    """Exactly the top capacity share of one model's latest scores, flagged."""
    scores = latest_scores(inputs.table(spark, root, "model_scores"), model_version).select("transaction_id", "score")
    return ev.top_capacity(scores, capacity).select("transaction_id", "score", "rank", "flagged")


def metrics_at_capacity(spark: SparkSession, root: str, capacity: float = 0.02) -> DataFrame:
    """Capacity metrics and average precision, one row per model."""
    parts = []
    for m in _models(spark, root):
        parts.append(ev.metrics_at_capacity(inputs.scored(spark, root, m).select("transaction_id", "score", "label"),
                                            capacity).select(F.lit(m).alias("model_version"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def average_precision(spark: SparkSession, root: str) -> DataFrame:
    return ev.average_precision(inputs.scored(spark, root), ["model_version"])


def _fair_rows(spark: SparkSession, root: str, threshold: float) -> DataFrame:
    return inputs.scored_with_customers(spark, root, "stacked_v7", threshold)


def flag_rate_by_group(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    return ev.flag_rate_by_group(_fair_rows(spark, root, threshold), "segment")


def parity_tests(spark: SparkSession, root: str, reference: str = "retail", threshold: float = 0.5) -> DataFrame:
    return ev.parity_tests(_fair_rows(spark, root, threshold), reference, "segment")


def performance_by_group(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    return ev.performance_by_group(_fair_rows(spark, root, threshold), "declared_risk_rating")


FAIRNESS_DIMENSIONS = {"segment": "retail", "declared_risk_rating": "low", "country_bucket": "standard_country"}


def fairness_report(spark: SparkSession, root: str, threshold: float = 0.5, out: str | None = None) -> DataFrame:
    """Group metrics for segment, risk rating and country bucket; the report is also written as JSON."""
    report = ev.fairness_report(_fair_rows(spark, root, threshold), FAIRNESS_DIMENSIONS)
    report.coalesce(1).write.mode("overwrite").json(out or scratch_path(spark, "fairness_report"))
    return report


def psi(spark: SparkSession, root: str) -> DataFrame:
    """PSI of each model's latest scores: scored before 2025-05-01 against the rest."""
    s = latest_scores(inputs.table(spark, root, "model_scores"))
    long = s.select(F.col("model_version").alias("column"), F.col("score").alias("value"), "scored_at")
    early = F.col("scored_at") < F.lit(PSI_SPLIT)
    base, cur = long.where(early).drop("scored_at"), long.where(~early).drop("scored_at")
    counts = long.groupBy("column").agg(F.count_if(early).alias("n_expected"), F.count_if(~early).alias("n_actual"))
    res = ev.psi_by_column(base, cur)
    return (counts.join(res, "column", "left")
            .select(F.col("column").alias("model_version"), F.coalesce("psi", F.lit(0.0)).alias("psi"),
                    F.coalesce("n_bins", F.lit(0)).cast("int").alias("n_bins"), "n_expected", "n_actual"))


def _month(col: str, year: int, month: int):
    lo = dt.datetime(year, month, 1, tzinfo=UTC)
    hi = dt.datetime(year + (month == 12), month % 12 + 1, 1, tzinfo=UTC)
    return (F.col(col) >= F.lit(lo)) & (F.col(col) < F.lit(hi))


def psi_report(spark: SparkSession, root: str) -> DataFrame:
    """PSI of amount, cross-border flag, label and hour between April and June 2025, ranked."""
    led = inputs.ledger(spark, root).withColumn("hour_of_day", F.hour("timestamp"))
    cols = ["amount", "is_cross_border", "is_anomalous", "hour_of_day"]
    base = ev.unpivot_numeric(led.where(_month("timestamp", 2025, 4)), cols)
    cur = ev.unpivot_numeric(led.where(_month("timestamp", 2025, 6)), cols)
    res = ev.psi_by_column(base, cur)
    w = Window.orderBy(F.col("psi").desc(), F.col("column"))
    return res.select(F.row_number().over(w).alias("rank"), "column", "psi", "n_bins",
                      ev.stability_status(F.col("psi")).alias("status"))


def drift_report(spark: SparkSession, root: str, train: float = 0.7, val: float = 0.15) -> DataFrame:
    """PSI of each model input and of the stacked score, training period against test period."""
    feats = inputs.stored_features(spark, root, carry=["timestamp"])
    n = feats.count()
    ranked = global_rank(feats, ["timestamp", "transaction_id"], "_r", stored=True)
    scores = latest_scores(inputs.table(spark, root, "model_scores"), "stacked_v7").select("transaction_id", "score")
    rows = ranked.join(scores, "transaction_id", "left").checkpoint()
    cols = FEATURE_COLUMNS + ["score"]
    base = ev.unpivot_numeric(rows.where(F.col("_r") < int(n * train)), cols)
    cur = ev.unpivot_numeric(rows.where(F.col("_r") >= int(n * (train + val))), cols)
    res = ev.psi_by_column(base, cur)
    # A column without baseline values (the score before scoring began) has no bins: PSI 0.
    names = spark.createDataFrame([(c,) for c in cols], "column string")
    full = names.join(res, "column", "left").select(
        "column", F.coalesce("psi", F.lit(0.0)).alias("psi"), F.coalesce("n_bins", F.lit(0)).cast("int").alias("n_bins"))
    return full.select("column", "psi", "n_bins", ev.stability_status(F.col("psi")).alias("status"))


def _ranked_ledger(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    led = inputs.ledger(spark, root).select("transaction_id", "timestamp").checkpoint()
    n = led.count()
    return global_rank(led, ["timestamp", "transaction_id"], "rank", stored=True), n


def time_split(spark: SparkSession, root: str, train: float = 0.7, val: float = 0.15) -> DataFrame:
    """Train, validation and test by row count in time order."""
    ranked, n = _ranked_ledger(spark, root)
    n_train, n_val = int(n * float(train)), int(n * float(val))
    split = (F.when(F.col("rank") < n_train, "train").when(F.col("rank") < n_train + n_val, "validation")
             .otherwise("test"))
    return ranked.select("transaction_id", "rank", split.alias("split"))


def stored_time_split(spark: SparkSession, root: str) -> DataFrame:
    """``time_split`` of the whole clean ledger, computed once per session."""
    path = inputs.store_dir(spark, root, "time_split")
    if not stores.exists(spark, path):
        time_split(spark, root).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def holdout_split(spark: SparkSession, root: str, test_size: float = 0.2) -> DataFrame:
    """Two-way time split holding out the latest share; the first test timestamp on every row."""
    ranked, n = _ranked_ledger(spark, root)
    cut = int(n * (1.0 - float(test_size)))
    first = ranked.where(F.col("rank") == cut).select(F.col("timestamp").alias("first_test_ts"))
    return (ranked.withColumn("_k", F.lit(1)).join(F.broadcast(first.withColumn("_k", F.lit(1))), "_k", "left")
            .select("transaction_id", F.when(F.col("rank") < cut, "train").otherwise("test").alias("split"),
                    "first_test_ts"))


def fold_bounds(n: int, folds: int = 4, min_train: float = 0.4) -> list[tuple[int, int, int]]:
    """(fold, test start, test end exclusive) of expanding-window folds; error if a fold would be empty."""
    s = int(n * min_train)
    f = (n - s) // folds
    if f == 0:
        raise ValueError("too few rows for the requested folds")
    return [(i, s + i * f, n if i == folds - 1 else s + (i + 1) * f) for i in range(folds)]


def expanding_folds(spark: SparkSession, root: str, folds: int = 4, min_train: float = 0.4) -> DataFrame:
    """Per fold, training rows (all earlier) and test rows (the next block)."""
    ranked, n = _ranked_ledger(spark, root)
    bounds = fold_bounds(n, folds, min_train)
    # One row per fold: bounded by the fold count.
    fb = F.broadcast(spark.createDataFrame(bounds, "fold int, _lo long, _hi long"))
    rows = ranked.withColumn("_k", F.lit(1)).join(fb.withColumn("_k", F.lit(1)), "_k")
    role = F.when(F.col("rank") < F.col("_lo"), "train").when(F.col("rank") < F.col("_hi"), "test")
    return rows.select("fold", "transaction_id", role.alias("role")).where(F.col("role").isNotNull())


def sample_n(spark: SparkSession, root: str, n: int = 25, seed: int = 42) -> DataFrame:
    """Seeded sample of at most n clean transactions: the n smallest hashes of (id, seed)."""
    led = inputs.ledger(spark, root).select("transaction_id")
    return led.orderBy(F.xxhash64("transaction_id", F.lit(seed)), "transaction_id").limit(n)


def effort_reduction_check(spark: SparkSession, root: str, capacity: float = 0.02) -> DataFrame:
    """Baseline against tuned scores at equal capacity: false positives avoided and review effort saved."""
    base = inputs.scored(spark, root, "forest_v3").select("transaction_id", F.col("score").alias("_sb"), "label")
    tuned = inputs.scored(spark, root, "stacked_v7").select("transaction_id", F.col("score").alias("_st"))
    both = base.join(tuned, "transaction_id").checkpoint()
    n = both.count()
    k = ev.capacity_count(n, capacity)

    def flags(score: str) -> DataFrame:
        return ev.top_capacity(both.select("transaction_id", F.col(score).alias("score"), "label"), capacity)

    def pr(df: DataFrame, tag: str) -> DataFrame:
        lab = F.coalesce(F.col("label"), F.lit(False))
        a = df.agg(F.count_if(F.col("flagged") & lab).alias("_tp"), F.count_if("flagged").alias("_f"),
                   F.count_if(lab).alias("_p"))
        return a.select(safe_div(F.col("_tp"), F.col("_f")).alias(f"precision_{tag}"),
                        safe_div(F.col("_tp"), F.col("_p")).alias(f"recall_{tag}"))

    pb, pt = pr(flags("_sb"), "baseline"), pr(flags("_st"), "tuned")
    target = pb.collect()[0]["recall_baseline"]
    cap = ev.capacity_for_recall(both.select("transaction_id", F.col("_st").alias("score"), "label")
                                 .withColumn("_all", F.lit(1)), ["_all"], target).select(F.col("capacity").alias("tuned_capacity"))
    out = pb.withColumn("_k", F.lit(1)).join(pt.withColumn("_k", F.lit(1)), "_k").join(cap.withColumn("_k", F.lit(1)), "_k")
    fp_red = F.when(F.col("precision_baseline") == 1, F.lit(0.0)).otherwise(
        F.lit(1.0) - (F.lit(1.0) - F.col("precision_tuned")) / (F.lit(1.0) - F.col("precision_baseline")))
    return out.select(F.lit(n).cast("long").alias("n"), F.lit(k).cast("long").alias("k"), "precision_baseline",
                      "recall_baseline", "precision_tuned", "recall_tuned", fp_red.alias("fp_reduction"),
                      "tuned_capacity", (F.lit(1.0) - F.col("tuned_capacity") / F.lit(capacity)).alias("effort_reduction"))


def review_queue(spark: SparkSession, root: str, threshold: float = 0.5, limit: int = 50) -> DataFrame:
    """The investigator's page: flagged stacked-model transactions by descending score."""
    limit = max(1, min(int(limit), 500))
    s = latest_scores(inputs.table(spark, root, "model_scores"), "stacked_v7").where(F.col("score") >= threshold)
    rows = s.join(inputs.ledger(spark, root).select("transaction_id", "customer_id", "amount"), "transaction_id")
    top = rows.orderBy(F.col("score").desc(), "transaction_id").limit(limit)
    w = Window.orderBy(F.col("score").desc(), "transaction_id")
    return top.select(F.row_number().over(w).alias("rank"), "transaction_id", "customer_id", "amount", "score")



def review_queue_explained(spark: SparkSession, root: str, threshold: float = 0.5, limit: int = 50) -> DataFrame:
    """The review queue with each transaction's rule-based reason: which to open first, and why."""
    from ledgerlens.operators.explain import rule_explanation
    queue = review_queue(spark, root, threshold, limit)
    feats = inputs.stored_features(spark, root).join(queue.select("transaction_id"), "transaction_id", "left_semi")
    reasons = rule_explanation(feats).select("transaction_id", F.col("typology").alias("reason_typology"),
                                             F.col("explanation").alias("reason"))
    return (queue.join(reasons, "transaction_id", "left").orderBy("rank")
            .select("rank", "transaction_id", "customer_id", "amount", "score", "reason_typology", "reason"))
