"""Isolation forest laws, boosted trees and exact TreeSHAP."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.leaves import LeafFinder
from ledgerlens.operators import boosting, iforest
from ledgerlens.plans import generation_jobs


def frame(spark, n=500, seed=0):
    rng = np.random.default_rng(seed)
    a, b = rng.normal(size=n), rng.normal(size=n)
    rows = [(f"R{i:04d}", float(x), float(y), bool(x > 0)) for i, (x, y) in enumerate(zip(a, b))]
    return spark.createDataFrame(rows, "transaction_id string, a double, b double, label boolean")


def test_forest_laws(spark):
    df = frame(spark)
    nodes = iforest.fit_forest(df, ["a", "b"], n_trees=20, psi=64, seed=7).toPandas()
    assert nodes["tree"].nunique() == 20
    for _, t in nodes.groupby("tree"):
        internal = t[~t["is_leaf"]]
        assert (internal["left"] >= 0).all() and (internal["right"] >= 0).all()
        assert t[t["is_leaf"]]["size"].sum() == 64
    again = iforest.fit_forest(df, ["a", "b"], n_trees=20, psi=64, seed=7).toPandas()
    cols = ["tree", "node", "feature", "cut", "left", "right"]
    a = nodes.sort_values(["tree", "node"])[cols].reset_index(drop=True)
    b = again.sort_values(["tree", "node"])[cols].reset_index(drop=True)
    assert a.equals(b)
    scored = iforest.score_forest(df, nodes, ["a", "b"]).toPandas()
    s = scored["if_anomaly_score"].to_numpy()
    assert np.isfinite(s).all() and (s > 0).all() and (s <= 1).all()
    far = np.hypot(scored["a"], scored["b"]) > 2.5
    assert s[far].mean() > s[~far].mean()


def _brute_force_shapley(x, tree, n_features):
    """Path-dependent Shapley values by enumerating feature subsets."""
    def expect(node, subset):
        if tree.left[node] < 0:
            return tree.value[node]
        f = tree.feature[node]
        if f in subset:
            child = tree.left[node] if x[f] <= tree.threshold[node] else tree.right[node]
            return expect(child, subset)
        lc, rc = tree.left[node], tree.right[node]
        return (tree.cover[lc] * expect(lc, subset) + tree.cover[rc] * expect(rc, subset)) / tree.cover[node]

    phi = np.zeros(n_features)
    feats = list(range(n_features))
    for i in feats:
        others = [f for f in feats if f != i]
        for k in range(len(others) + 1):
            for s in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(n_features - k - 1) / math.factorial(n_features)
                phi[i] += w * (expect(0, set(s) | {i}) - expect(0, set(s)))
    return phi


def test_trees_grow_best_first_within_all_limits(spark):
    """Against a plain version that counts every split by hand."""
    rng = np.random.default_rng(4)
    x, y = np.round(rng.normal(size=(300, 3)), 1), rng.random(300) < 0.3
    params = boosting.GbtParams(rounds=3, learning_rate=0.3, leaves=6, depth=3, min_leaf_rows=12)
    trees, edges, _ = boosting.fit_trees(boosting.Sample(x, y, np.arange(300), np.ones(300)), boosting.Fit(params))
    margin, weight = np.zeros(300), np.where(y, 150 / y.sum(), 150 / (~y).sum())
    for number, nodes in enumerate(trees):
        p = 1 / (1 + np.exp(-margin))
        g, h = weight * (p - y), weight * p * (1 - p)

        def quality(rows):
            return g[rows].sum() ** 2 / (h[rows].sum() + boosting.SHRINK)

        def best(rows):
            found = [(quality(left) + quality(right) - quality(rows), f, b) for f in range(3) for b, e in enumerate(edges[f])
                     for left, right in [(rows[x[rows, f] <= e], rows[x[rows, f] > e])] if min(len(left), len(right)) >= 12]
            return max(found, key=lambda s: s[0], default=(0.0, 0, 0))
        leaves = [(best(np.arange(300)), np.arange(300), 0)]
        while len(leaves) < 6 and any(s[0] > 1e-9 and d < 3 for s, _, d in leaves):
            k = max((k for k, (_, _, d) in enumerate(leaves) if d < 3), key=lambda k: leaves[k][0][0])
            (_, f, b), rows, depth = leaves.pop(k)
            goes = x[rows, f] <= edges[f][b]
            leaves += [(best(side), side, depth + 1) for side in (rows[goes], rows[~goes])]
        for _, rows, _ in leaves:
            margin[rows] -= (0.3 if number else 1.0) * g[rows].sum() / (h[rows].sum() + boosting.SHRINK)
        assert sum(n[2] < 0 for n in nodes) == len(leaves) <= 6
    binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T)])
    assert np.allclose(sum(boosting.tree_values(nodes, binned) for nodes in trees), margin)


def test_sample_is_bounded_by_class_and_weighted(spark, monkeypatch):
    monkeypatch.setattr(boosting, "MOST_NORMAL", 200)
    df = frame(spark, 1000)
    sample = boosting.labelled_sample(df, ["a", "b"])
    positives = df.where("label").count()
    assert sample.label.sum() == positives and 140 < (~sample.label).sum() < 260
    assert sample.stands_for[~sample.label][0] == pytest.approx((1000 - positives) / 200)
    again = boosting.labelled_sample(df.repartition(7), ["a", "b"])
    assert (again.x == sample.x).all() and (again.label == sample.label).all()


def test_scores_do_not_depend_on_partitioning(spark):
    df = frame(spark, 300)
    nodes = iforest.fit_forest(df, ["a", "b"], n_trees=10, psi=32, seed=1).toPandas()
    a = iforest.score_forest(df, nodes, ["a", "b"]).select("transaction_id", "if_anomaly_score")
    b = iforest.score_forest(df.repartition(7), nodes, ["a", "b"]).select("transaction_id", "if_anomaly_score")
    assert sorted(a.collect()) == sorted(b.collect())


def test_ranked_rows_are_spread_over_many_ranges(spark):
    """A range is one task in every job that reads the ranked table."""
    from ledgerlens.functions import ranking

    rows = spark.range(200_000).select(((F.col("id") * 7919) % 200_000).alias("k"))
    ranged, n = ranking.range_ids(rows, ["k"])
    sizes = [r["count"] for r in ranged.groupBy("_range").count().collect()]
    assert n == len(sizes) == 10 and max(sizes) < 60_000
    assert ranking.global_rank(rows, ["k"]).where("rank != k").count() == 0


def test_histograms_of_few_and_many_rows():
    """Small nodes are counted in another way than large ones."""
    import numpy as np

    from ledgerlens.operators import boosting
    rng = np.random.default_rng(6)
    binned = rng.integers(0, boosting.BINS, (5, 2 * boosting.FEW_ROWS))
    gradient, curvature = rng.normal(size=(2, binned.shape[1]))
    grower = boosting.TreeGrower(binned, boosting.GbtParams())
    for rows in (np.arange(binned.shape[1]), np.arange(0, binned.shape[1], 3)):
        found = grower.histogram(rows, gradient, curvature)
        for i, b in ((0, 0), (2, 17), (4, boosting.BINS - 1)):
            inside = rows[binned[i, rows] == b]
            assert np.allclose(found[:, i, b], [gradient[inside].sum(), curvature[inside].sum(), len(inside)])


@pytest.mark.parametrize("size", [20, 700])
def test_leaves_found_for_a_batch_are_those_that_single_rows_walk_to(size):
    rng = np.random.default_rng(size)
    left, right, feature, cut = (np.full(2 * size + 1, -1), np.full(2 * size + 1, -1), rng.integers(0, 3, 2 * size + 1),
                                 np.round(rng.uniform(0, 1, 2 * size + 1), 2))
    free, used = [0], 1
    for _ in range(size):
        node = free.pop(int(rng.integers(len(free))))
        left[node], right[node] = used, used + 1
        free, used = [*free, used, used + 1], used + 2
    rows = np.round(rng.uniform(0, 1, (501, 3)), 2)
    rows[::50, 1] = np.nan
    finder = LeafFinder([(left, right, feature, cut)], 3)
    found = finder.leaves[0][next(finder.find(list(rows.T)))]
    for row, leaf in zip(rows, found):
        node = 0
        while left[node] >= 0:
            node = left[node] if row[feature[node]] < cut[node] else right[node]
        assert node == leaf


def test_transactions_are_scored_once_for_their_prompts(spark, monkeypatch):
    scored = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def score(transaction_id):
        scored.add(1)
        return transaction_id

    flagged = spark.createDataFrame([("a",), ("b",)], "transaction_id string").select(score("transaction_id").alias("transaction_id"))
    monkeypatch.setattr(generation_jobs, "flagged_rows", lambda *_: flagged)
    monkeypatch.setattr(generation_jobs, "prompts_for", lambda _, __, rows: rows.union(rows).withColumn("prompt", F.lit("why?")))
    assert sorted(r["transaction_id"] for r in generation_jobs.build_prompts(spark, "").collect()) == ["a", "a", "b", "b"]
    assert scored.value == 2
