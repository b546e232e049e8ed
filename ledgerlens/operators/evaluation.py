"""Model evaluation over scored tables: capacity flags, precision/recall, thresholds,
average precision, fairness by group and population stability.

A scored table has ``transaction_id``, ``score`` (double) and ``label`` (boolean),
plus optional group columns such as ``model_version``. Global orders use the
range-cut ranking in ``functions.ranking``; threshold sweeps bucket each score
once and accumulate over the (small) bucket table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ranking import exact_quantiles, join_group_values, global_rank, grouped_running_sums
from ledgerlens.functions.stats import safe_div, two_proportion_z, wilson_bounds

PSI_FLOOR = 1e-4
DECILES = [i / 10 for i in range(11)]


def capacity_count(n: int, capacity: float) -> int:
    """Exactly max(1, round-half-even(n * capacity)) rows are reviewed."""
    return max(1, round(float(n) * float(capacity)))


def top_capacity(scored: DataFrame, capacity: float = 0.02) -> DataFrame:
    """Rank by score descending (ties by id) and flag exactly the top capacity share."""
    base = scored.select("transaction_id", "score", (-F.col("score")).alias("_neg"), *[c for c in scored.columns
                                                                                       if c not in ("transaction_id", "score")]).checkpoint()
    n = base.count()
    k = capacity_count(n, capacity)
    ranked = global_rank(base, ["_neg", "transaction_id"], "_r", stored=True)
    return ranked.select(*[c for c in scored.columns], (F.col("_r") + 1).alias("rank"),
                         (F.col("_r") < k).alias("flagged"))


def metrics_at_capacity(scored: DataFrame, capacity: float = 0.02) -> DataFrame:
    """n, flagged, tp, fp, fn, precision, recall, F1 of top-capacity flags, with average precision."""
    flags = top_capacity(scored, capacity)
    lab = F.coalesce(F.col("label"), F.lit(False))
    counts = flags.agg(
        F.count(F.lit(1)).alias("n"), F.count_if("flagged").alias("n_flagged"),
        F.count_if(F.col("flagged") & lab).alias("tp"), F.count_if(F.col("flagged") & ~lab).alias("fp"),
        F.count_if(~F.col("flagged") & lab).alias("fn"))
    p = safe_div(F.col("tp"), F.col("n_flagged"))
    r = safe_div(F.col("tp"), F.col("tp") + F.col("fn"))
    ap = average_precision(scored.withColumn("_all", F.lit(1)), ["_all"]).select("average_precision")
    out = counts.select("*", p.alias("precision"), r.alias("recall"), safe_div(2 * p * r, p + r).alias("f1"))
    return out.withColumn("_k", F.lit(1)).join(ap.withColumn("_k", F.lit(1)), "_k").drop("_k")


def average_precision(scored: DataFrame, group_cols: list[str]) -> DataFrame:
    """AP per group: sum over distinct scores (descending) of recall gained times precision."""
    lab = F.coalesce(F.col("label"), F.lit(False)).cast("long")
    per_score = scored.groupBy(*group_cols, (-F.col("score")).alias("_neg")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(lab).alias("_p"))
    cum = grouped_running_sums(per_score, group_cols, ["_neg"], ["_n", "_p"])
    return cum.groupBy(*group_cols).agg(
        F.sum("_n").alias("n"), F.sum("_p").alias("n_positive"),
        F.sum(F.col("_p") * F.col("_p_cum") / F.col("_n_cum")).alias("_s")
    ).select(*group_cols, "n", "n_positive", safe_div(F.col("_s"), F.col("n_positive")).alias("average_precision"))


def capacity_for_recall(scored: DataFrame, group_cols: list[str], target_recall: float = 0.8) -> DataFrame:
    """Smallest k/n whose top-k scores (ties by id) reach the target recall; 0 without positives."""
    lab = F.coalesce(F.col("label"), F.lit(False)).cast("long")
    rows = scored.select(*group_cols, (-F.col("score")).alias("_neg"), "transaction_id",
                         F.lit(1).cast("long").alias("_n"), lab.alias("_p"))
    cum = grouped_running_sums(rows, group_cols, ["_neg", "transaction_id"], ["_n", "_p"])
    totals = rows.groupBy(*group_cols).agg(F.sum("_n").alias("n"), F.sum("_p").alias("_pos"))
    reach = cum.join(totals, group_cols).where(
        (F.col("_pos") > 0) & (F.col("_p_cum") / F.col("_pos") >= target_recall))
    k = reach.groupBy(*group_cols).agg(F.min("_n_cum").alias("_k"))
    out = totals.join(k, group_cols, "left")
    cap = (F.when(F.col("_pos") == 0, F.lit(0.0)).when(F.col("_k").isNull(), F.lit(1.0))
           .otherwise(F.col("_k") / F.col("n")))
    kk = F.when(F.col("_pos") == 0, F.lit(0)).when(F.col("_k").isNull(), F.col("n")).otherwise(F.col("_k"))
    return out.select(*group_cols, "n", kk.cast("long").alias("k"), cap.alias("capacity"))


def _rates(n_flagged: Column, tp: Column, positives: Column, n_negative: Column) -> list[Column]:
    fp = n_flagged - tp
    return [n_flagged.alias("n_flagged"), tp.alias("tp"), fp.alias("fp"), n_negative.alias("n_negative"),
            safe_div(tp, n_flagged).alias("precision"), safe_div(tp, positives).alias("recall"),
            safe_div(fp, n_negative).alias("fp_rate")]


def rates_at_threshold(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Flag counts and rates at ``score >= threshold``."""
    lab = F.coalesce(F.col("label"), F.lit(False))
    flag = F.col("score") >= F.lit(threshold)
    agg = scored.agg(F.count_if(flag).alias("_f"), F.count_if(flag & lab).alias("_tp"),
                     F.count_if(lab).alias("_pos"), F.count_if(~lab).alias("_neg"))
    return agg.select(F.lit(float(threshold)).alias("threshold"),
                      *_rates(F.col("_f"), F.col("_tp"), F.col("_pos"), F.col("_neg")))


def _bucket_index(score: Column, thresholds: list[float]) -> Column:
    """Number of thresholds <= score (binary search over the sorted list)."""

    def build(lo: int, hi: int) -> Column:
        if lo >= hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(score < F.lit(thresholds[mid]), build(lo, mid)).otherwise(build(mid + 1, hi))

    return build(0, len(thresholds))


def threshold_sweep(scored: DataFrame, thresholds: list[float]) -> DataFrame:
    """Rates at every threshold in one pass: each score is bucketed once, then buckets accumulate."""
    ts = sorted({float(t) for t in thresholds})
    lab = F.coalesce(F.col("label"), F.lit(False))
    buckets = scored.groupBy(_bucket_index(F.col("score"), ts).alias("_b")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(lab).alias("_tp"))
    totals = scored.agg(F.count_if(lab).alias("_pos"), F.count_if(~lab).alias("_neg"))
    # One row per threshold: the table is as long as the threshold list.
    grid = F.broadcast(buckets.sparkSession.createDataFrame([(i + 1, t) for i, t in enumerate(ts)], "_b int, threshold double"))
    above = Window.orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full = grid.join(buckets, "_b", "left").select(
        "_b", "threshold", F.sum(F.coalesce("_n", F.lit(0))).over(above).alias("_f"),
        F.sum(F.coalesce("_tp", F.lit(0))).over(above).alias("_t"))
    out = full.withColumn("_k", F.lit(1)).join(totals.withColumn("_k", F.lit(1)), "_k")
    return out.select("threshold", *_rates(F.col("_f"), F.col("_t"), F.col("_pos"), F.col("_neg"))) \
        .withColumn("n_flagged", F.col("n_flagged").cast("long")).withColumn("tp", F.col("tp").cast("long")) \
        .withColumn("fp", F.col("fp").cast("long"))


def grid_levels(low: float = 0.80, high: float = 0.999, count: int = 60) -> list[float]:
    """Evenly spaced quantile levels, both ends included (start + i * step, last exactly ``high``)."""
    step = (high - low) / (count - 1)
    return [low + i * step for i in range(count - 1)] + [high]


def threshold_grid(scored: DataFrame, capacity: float = 0.02) -> DataFrame:
    """Distinct candidate thresholds from score quantiles, plus the capacity threshold."""
    levels = grid_levels() + [1.0 - capacity]
    q = exact_quantiles(scored.withColumn("_all", F.lit(1)), ["_all"], "score", levels)
    cap_level = len(levels) - 1
    cands = q.where(F.col("level") < cap_level).select(F.lit("candidate").alias("kind"), F.col("quantile").alias("threshold")).distinct()
    cap = q.where(F.col("level") == cap_level).select(F.lit("capacity").alias("kind"), F.col("quantile").alias("threshold"))
    return cands.unionByName(cap)


def select_threshold(scored: DataFrame, capacity: float = 0.02, alpha: float = 0.05) -> DataFrame:
    """Lowest false-positive rate among candidates keeping the capacity threshold's recall, with a z-test."""
    grid = [(r["kind"], r["threshold"]) for r in threshold_grid(scored, capacity).collect()]
    return select_threshold_from_grid(scored, grid, alpha)


def select_threshold_from_grid(scored: DataFrame, grid: list[tuple[str, float]], alpha: float = 0.05) -> DataFrame:
    """``select_threshold`` with a precomputed grid of (kind, threshold) pairs."""
    cands = sorted({t for k, t in grid if k == "candidate"})
    base_t = [t for k, t in grid if k == "capacity"][0]
    sweep = threshold_sweep(scored, cands + [base_t])
    base = sweep.where(F.col("threshold") == F.lit(base_t)).select(
        F.col("threshold").alias("baseline_threshold"), F.col("fp_rate").alias("baseline_fp_rate"),
        F.col("recall").alias("baseline_recall"), F.col("fp").alias("_bfp"), F.col("n_negative").alias("_bneg"))
    cand = sweep.where(F.col("threshold").isin(cands)).withColumn("_k", F.lit(1)).join(base.withColumn("_k", F.lit(1)), "_k")
    eligible = cand.withColumn("_ok", F.col("recall") >= F.col("baseline_recall"))
    any_ok = F.max(F.col("_ok").cast("int")).over(Window.partitionBy("_k"))
    ranked = eligible.withColumn("_any", any_ok).where(F.col("_ok") | (F.col("_any") == 0)) \
        .withColumn("_r", F.row_number().over(Window.partitionBy("_k").orderBy("fp_rate", "threshold")))
    chosen = ranked.where(F.col("_r") == 1)
    z, p = two_proportion_z(F.col("fp"), F.col("n_negative"), F.col("_bfp"), F.col("_bneg"))
    return chosen.select(
        "baseline_threshold", F.col("threshold").alias("chosen_threshold"), "baseline_fp_rate",
        F.col("fp_rate").alias("chosen_fp_rate"), "baseline_recall", F.col("recall").alias("chosen_recall"),
        z.alias("z"), p.alias("p_value"),
        F.coalesce((p < alpha) & (F.col("fp_rate") < F.col("baseline_fp_rate")), F.lit(False)).alias("significant"))


# ---------------------------------------------------------------- fairness by group

def flag_rate_by_group(rows: DataFrame, group_col: str = "group") -> DataFrame:
    """Size, flagged count, flag rate and 95% Wilson bounds per non-null group."""
    agg = rows.where(F.col(group_col).isNotNull()).groupBy(group_col).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("flagged").alias("n_flagged"))
    low, high = wilson_bounds(F.col("n_flagged"), F.col("n"))
    return agg.select(F.col(group_col).alias("group"), "n", "n_flagged",
                      safe_div(F.col("n_flagged"), F.col("n")).alias("flag_rate"),
                      low.alias("wilson_low"), high.alias("wilson_high"))


def parity_tests(rows: DataFrame, reference: str, group_col: str = "group", alpha: float = 0.05) -> DataFrame:
    """Flag-rate difference and pooled z-test of each group against the reference group."""
    rates = flag_rate_by_group(rows, group_col)
    ref = rates.where(F.col("group") == reference).select(
        F.col("n").alias("_rn"), F.col("n_flagged").alias("_rf"), F.col("flag_rate").alias("_rr"))
    if ref.limit(1).count() == 0:
        raise ValueError(f"reference group {reference!r} is absent")
    others = rates.where(F.col("group") != reference).withColumn("_k", F.lit(1)) \
        .join(F.broadcast(ref.withColumn("_k", F.lit(1))), "_k")
    z, p = two_proportion_z(F.col("n_flagged"), F.col("n"), F.col("_rf"), F.col("_rn"))
    return others.select("group", (F.col("flag_rate") - F.col("_rr")).alias("rate_diff"), z.alias("z"),
                         p.alias("p_value"), F.coalesce(p < alpha, F.lit(False)).alias("significant"))


def performance_by_group(rows: DataFrame, group_col: str = "group") -> DataFrame:
    """True anomaly rate, flag rate, precision and recall per non-null group."""
    lab = F.coalesce(F.col("label"), F.lit(False))
    agg = rows.where(F.col(group_col).isNotNull()).groupBy(group_col).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(lab).alias("_pos"), F.count_if("flagged").alias("_f"),
        F.count_if(F.col("flagged") & lab).alias("_tp"))
    return agg.select(F.col(group_col).alias("group"), "n", safe_div(F.col("_pos"), F.col("n")).alias("true_rate"),
                      safe_div(F.col("_f"), F.col("n")).alias("flag_rate"),
                      safe_div(F.col("_tp"), F.col("_f")).alias("precision"),
                      safe_div(F.col("_tp"), F.col("_pos")).alias("recall"))


def fairness_report(rows: DataFrame, dimensions: dict[str, str], alpha: float = 0.05) -> DataFrame:
    """All group metrics for several dimensions in one aggregate.

    ``rows`` has ``flagged``, ``label`` and one column per dimension; ``dimensions``
    maps each dimension column to its reference group.
    """
    lab = F.coalesce(F.col("label"), F.lit(False))
    long = rows.select(F.col("flagged"), lab.alias("_lab"), F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("group")) for d in dimensions
    ])).alias("_d")).select("_d.*", "flagged", "_lab").where(F.col("group").isNotNull())
    agg = long.groupBy("dimension", "group").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("flagged").alias("n_flagged"), F.count_if("_lab").alias("_pos"),
        F.count_if(F.col("flagged") & F.col("_lab")).alias("_tp"))
    refs = F.broadcast(rows.sparkSession.createDataFrame(list(dimensions.items()), "dimension string, _ref string"))
    with_ref = agg.join(refs, "dimension")
    ref_rows = with_ref.where(F.col("group") == F.col("_ref")).select(
        "dimension", F.col("n").alias("_rn"), F.col("n_flagged").alias("_rf"))
    full = with_ref.join(ref_rows, "dimension", "left")
    low, high = wilson_bounds(F.col("n_flagged"), F.col("n"))
    z, p = two_proportion_z(F.col("n_flagged"), F.col("n"), F.col("_rf"), F.col("_rn"))
    is_other = (F.col("group") != F.col("_ref")) & F.col("_rn").isNotNull()
    rate = safe_div(F.col("n_flagged"), F.col("n"))
    return full.select(
        "dimension", "group", "n", "n_flagged", rate.alias("flag_rate"), low.alias("wilson_low"),
        high.alias("wilson_high"), safe_div(F.col("_pos"), F.col("n")).alias("true_rate"),
        safe_div(F.col("_tp"), F.col("n_flagged")).alias("precision"),
        safe_div(F.col("_tp"), F.col("_pos")).alias("recall"),
        F.when(is_other, rate - F.col("_rf") / F.col("_rn")).alias("rate_diff"),
        F.when(is_other, z).alias("z"), F.when(is_other, p).alias("p_value"),
        F.when(is_other, F.coalesce(p < alpha, F.lit(False))).alias("significant"))


# ---------------------------------------------------------------- population stability

def psi_by_column(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """PSI per column of two long tables (``column``, ``value`` double).

    Edges are the distinct baseline deciles (linear interpolation); the outer edges
    become -inf and +inf, bins are closed on the left, and a zero share becomes 1e-4
    without renormalising. Returns column, psi, n_bins.
    """
    base = baseline.where(F.col("value").isNotNull() & ~F.isnan("value"))
    cur = current.where(F.col("value").isNotNull() & ~F.isnan("value"))
    q = exact_quantiles(base, ["column"], "value", DECILES)
    edges = q.groupBy("column").agg(F.array_sort(F.array_distinct(F.collect_list("quantile"))).alias("_e"))
    # Inner edges only: the outer two are replaced by infinities.
    edges = edges.select("column", F.slice("_e", 2, F.greatest(F.size("_e") - 2, F.lit(0))).alias("_inner"),
                         (F.size("_e") - 1).alias("n_bins")).checkpoint()

    def binned(df: DataFrame, side: str) -> DataFrame:
        b = F.size(F.filter("_inner", lambda e: e <= F.col("value")))
        return (join_group_values(df, edges, ["column"]).where(F.col("n_bins") > 0).groupBy("column", b.alias("bin"))
                .agg(F.count(F.lit(1)).alias(f"_{side}")))

    totals_b = base.groupBy("column").agg(F.count(F.lit(1)).alias("_nb"))
    totals_c = cur.groupBy("column").agg(F.count(F.lit(1)).alias("_nc"))
    frame = edges.where(F.col("n_bins") > 0).select("column", F.explode(F.sequence(F.lit(0), F.col("n_bins") - 1)).alias("bin"))
    full = (frame.join(binned(base, "b"), ["column", "bin"], "left").join(binned(cur, "c"), ["column", "bin"], "left")
            .join(totals_b, "column", "left").join(totals_c, "column", "left"))

    def share(cnt: str, tot: str) -> Column:
        s = safe_div(F.coalesce(F.col(cnt), F.lit(0)).cast("double"), F.col(tot).cast("double"))
        return F.when(s == 0, F.lit(PSI_FLOOR)).otherwise(s)

    e, a = share("_b", "_nb"), share("_c", "_nc")
    per_bin = full.select("column", ((a - e) * F.log(a / e)).alias("_term"))
    psi = per_bin.groupBy("column").agg(F.sum("_term").alias("psi"))
    return (edges.select("column", "n_bins").join(psi, "column", "left")
            .select("column", F.coalesce("psi", F.lit(0.0)).alias("psi"), F.col("n_bins").cast("int")))


def stability_status(psi: Column) -> Column:
    """stable below 0.1, moderate_shift below 0.25, else significant_shift."""
    return F.when(psi < 0.1, "stable").when(psi < 0.25, "moderate_shift").otherwise("significant_shift")


def unpivot_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Long (column, value double) table of the given columns, booleans as 0/1."""
    types = dict(df.dtypes)
    vals = [F.struct(F.lit(c).alias("column"),
                     (F.col(c).cast("int") if types[c] == "boolean" else F.col(c)).cast("double").alias("value"))
            for c in columns]
    return df.select(F.explode(F.array(*vals)).alias("_u")).select("_u.*")
