"""Statistics, ranks and evaluation metrics on small tables with known answers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.ranking import exact_group_median_mad, exact_quantiles, global_rank, grouped_running_sums
from ledgerlens.functions.stats import erfc, two_proportion_z, wilson_bounds
from ledgerlens.operators import evaluation as ev
from ledgerlens.plans.evaluation_jobs import fold_bounds


def scored(spark, scores, labels):
    rows = [(f"T{i:03d}", float(s), bool(y)) for i, (s, y) in enumerate(zip(scores, labels))]
    return spark.createDataFrame(rows, "transaction_id string, score double, label boolean")


def test_erfc_matches_math(spark):
    xs = [0.0, 0.3, 1.0, 2.5, 4.0, 5.9, 6.1, 9.0]
    got = [r[0] for r in spark.createDataFrame([(x,) for x in xs], "x double").select(erfc(F.col("x"))).collect()]
    for x, g in zip(xs, got):
        assert g == pytest.approx(math.erfc(x), abs=1e-14)


def test_wilson_and_ztest_known_values(spark):
    df = spark.createDataFrame([(12, 80, 90, 300, 45, 250), (0, 0, 40, 500, 42, 500)],
                               "c long, n long, c1 long, n1 long, c2 long, n2 long")
    low, high = wilson_bounds(F.col("c"), F.col("n"))
    z, p = two_proportion_z(F.col("c1"), F.col("n1"), F.col("c2"), F.col("n2"))
    r = df.select(low.alias("lo"), high.alias("hi"), z.alias("z"), p.alias("p")).collect()
    assert r[0]["lo"] == pytest.approx(0.087940, abs=1e-6) and r[0]["hi"] == pytest.approx(0.244132, abs=1e-6)
    assert r[1]["lo"] == 0.0 and r[1]["hi"] == 0.0
    assert r[0]["z"] == pytest.approx(3.256134, abs=1e-5) and r[0]["p"] == pytest.approx(0.001129, abs=1e-6)
    assert r[1]["p"] == pytest.approx(0.817691, abs=1e-6)


def test_zero_pooled_variance_gives_null(spark):
    df = spark.createDataFrame([(0, 10, 0, 10)], "a long, b long, c long, d long")
    z, p = two_proportion_z(F.col("a"), F.col("b"), F.col("c"), F.col("d"))
    r = df.select(z.alias("z"), p.alias("p")).first()
    assert r["z"] is None and r["p"] is None


def test_capacity_metrics_and_average_precision(spark):
    df = scored(spark, [.95, .6, .4, .35, .3, .12], [0, 1, 0, 0, 1, 0])
    m = ev.metrics_at_capacity(df, 0.5).first()
    assert (m["n_flagged"], m["tp"], m["precision"], m["recall"]) == (3, 1, pytest.approx(1 / 3), 0.5)
    assert m["average_precision"] == pytest.approx((1 / 2 + 2 / 5) / 2)


def test_rates_at_threshold(spark):
    r = ev.rates_at_threshold(scored(spark, [.72, .66, .5, .45, .21, .15], [1, 0, 1, 1, 0, 0]), 0.5).first()
    assert (r["n_flagged"], r["tp"], r["fp"], r["recall"]) == (3, 2, 1, pytest.approx(2 / 3))


def test_capacity_for_recall(spark):
    df = scored(spark, list(range(40, 0, -1)), [1] * 25 + [0] * 15).withColumn("_g", F.lit(1))
    assert ev.capacity_for_recall(df, ["_g"], 7 / 25).first()["capacity"] == pytest.approx(7 / 40)
    assert ev.capacity_for_recall(df, ["_g"], 1.0).first()["capacity"] == pytest.approx(25 / 40)
    none = scored(spark, [.5, .4], [0, 0]).withColumn("_g", F.lit(1))
    assert ev.capacity_for_recall(none, ["_g"], 0.8).first()["capacity"] == 0.0


def test_top_capacity_counts_and_ties(spark):
    df = scored(spark, [0.5] * 125, [0] * 125)
    flags = ev.top_capacity(df, 0.02)
    flagged = sorted(r["transaction_id"] for r in flags.where("flagged").collect())
    assert flagged == ["T000", "T001"]           # 125 * 0.02 = 2.5 rounds to even 2; ties go by id


def test_global_rank_is_exact_across_ranges(spark):
    rows = [(f"K{i:05d}", float(i % 7)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id string, v double")
    ranked = global_rank(df, ["v", "id"], "r", rows_per_range=100).collect()
    expect = {k: i for i, (k, _) in enumerate(sorted(rows, key=lambda x: (x[1], x[0])))}
    assert all(r["r"] == expect[r["id"]] for r in ranked)


def test_grouped_running_sums_across_ranges(spark):
    rows = [(g, float(i), 1) for g in ("a", "b") for i in range(300)]
    df = spark.createDataFrame(rows, "g string, v double, one int")
    out = grouped_running_sums(df, ["g"], ["v"], ["one"], rows_per_range=50).collect()
    assert all(r["one_cum"] == int(r["v"]) + 1 for r in out)


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(1)
    vals = np.round(rng.normal(size=501), 3)
    df = spark.createDataFrame([(float(v),) for v in vals], "x double").withColumn("g", F.lit(1))
    levels = [0.0, 0.1, 0.5, 0.98, 1.0]
    got = {r["level"]: r["quantile"] for r in exact_quantiles(df, ["g"], "x", levels).collect()}
    for i, q in enumerate(levels):
        assert got[i] == pytest.approx(float(np.quantile(vals, q)), abs=1e-12)


def test_median_and_mad(spark):
    df = spark.createDataFrame([("g", v) for v in (1.0, 2.0, 3.0, 4.0, 100.0, 100.0)], "g string, x double")
    r = exact_group_median_mad(df, "g", "x").first()
    assert r["median"] == 3.5 and r["mad"] == pytest.approx(np.median(np.abs(np.array([1, 2, 3, 4, 100, 100]) - 3.5)))


def test_psi_edges(spark):
    rng = np.random.default_rng(0)
    base = spark.createDataFrame([("x", float(v)) for v in rng.normal(size=5000)], "column string, value double")
    same = spark.createDataFrame([("x", float(v)) for v in rng.normal(size=5000)], "column string, value double")
    moved = spark.createDataFrame([("x", float(v)) for v in rng.normal(3, 1, size=5000)], "column string, value double")
    assert ev.psi_by_column(base, same).first()["psi"] < 0.05
    assert ev.psi_by_column(base, moved).first()["psi"] > 0.25
    const = spark.createDataFrame([("c", 1.0)] * 50, "column string, value double")
    r = ev.psi_by_column(const, const).first()
    assert r["psi"] == 0.0 and r["n_bins"] == 0
    flags = spark.createDataFrame([("f", float(i % 20 == 0)) for i in range(1000)], "column string, value double")
    assert ev.psi_by_column(flags, flags).first()["n_bins"] == 1


def test_fold_sizes():
    assert [(lo, hi) for _, lo, hi in fold_bounds(200)] == [(80, 110), (110, 140), (140, 170), (170, 200)]
    with pytest.raises(ValueError):
        fold_bounds(3)


def test_effort_reduction_style_selection(spark):
    df = scored(spark, list(np.linspace(1, 0, 100)), [1, 0] + [0] * 8 + [1] * 8 + [0] * 82)
    sel = ev.select_threshold(df, 0.02).first()
    assert sel["chosen_recall"] >= sel["baseline_recall"]
