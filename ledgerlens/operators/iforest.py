"""Isolation forest (Liu, Ting and Zhou, 2008) fitted and applied on Spark.

Fitting: each tree draws ``min(psi, n)`` rows without replacement: the candidate
rows of a tree with the smallest hashed keys (see ``draw_tree_samples``). A cheap
filter keeps about four times ``psi`` candidates per tree, so no task ever sees
more than a few thousand rows. Each tree is then grown
by its own pandas task. The forest is a node table of at most
``trees * (2 * psi - 1)`` rows, which bounds what scoring broadcasts.

Scoring: a pandas function finds the leaf of every row in every tree (``functions.leaves``);
the score is ``2 ** (-mean path length / c(psi))``.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.leaves import LeafFinder
from ledgerlens.session import ship_package

EULER_GAMMA = 0.5772156649
NODE_SCHEMA = "tree int, node int, feature string, cut double, left int, right int, is_leaf boolean, size long"


def c_factor(m: float) -> float:
    """Average path length of an unsuccessful search in a binary tree of m points."""
    if m <= 1:
        return 0.0
    if m == 2:
        return 1.0
    return 2.0 * (math.log(m - 1.0) + EULER_GAMMA) - 2.0 * (m - 1.0) / m


def _c_vec(m: np.ndarray) -> np.ndarray:
    out = np.zeros_like(m, dtype=float)
    big = m > 2
    out[m == 2] = 1.0
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    return out


def _unit_hash(*cols) -> F.Column:
    return F.shiftrightunsigned(F.xxhash64(*cols), 11).cast("double") / float(2 ** 53)


def draw_tree_samples(rows: DataFrame, id_col: str, n_trees: int, psi: int, seed: int) -> tuple[DataFrame, int]:
    """(tree, row) pairs: for each tree ``min(psi, n)`` rows drawn without replacement.

    Every row gets a few candidate slots; a slot names a tree and a uniform key, both
    hashed from (row id, slot, seed). A filter on the key keeps about four times ``psi``
    candidates per tree, and each tree takes its ``psi`` candidates with the smallest
    keys: a uniform sample without replacement that costs a few hashes per row however
    many trees there are. A short tree (rare) doubles the bound and draws again. Small
    tables make every row a candidate for every tree. The picked pairs (at most
    ``n_trees * psi`` rows) are stored once, since the check and the fit both read them.
    """
    n = rows.count()
    size = min(psi, n)
    if n <= 4 * psi:
        slots, bound = n_trees, 1.0
    else:
        slots = max(1, math.ceil(4.0 * psi * n_trees / n))
        bound = min(1.0, (4.0 * psi + 64.0) * n_trees / (n * slots))
    while True:
        if slots == n_trees and bound >= 1.0:
            pairs = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))).alias("tree")) \
                .withColumn("u", _unit_hash(F.col(id_col), F.col("tree"), F.lit(seed)))
        else:
            cand = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("_slot")).select(
                "*", F.pmod(F.xxhash64(F.col(id_col), F.col("_slot"), F.lit(seed), F.lit("tree")), F.lit(n_trees))
                .cast("int").alias("tree"),
                _unit_hash(F.col(id_col), F.col("_slot"), F.lit(seed)).alias("u")).where(F.col("u") < F.lit(bound))
            # Two slots of one row may name the same tree: keep that row once, with its smaller key.
            w_dup = Window.partitionBy("tree", id_col).orderBy("u")
            pairs = cand.withColumn("_d", F.row_number().over(w_dup)).where(F.col("_d") == 1).drop("_d", "_slot")
        w = Window.partitionBy("tree").orderBy("u", id_col)
        picked = pairs.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= size).drop("_k", "u").checkpoint()
        counts = picked.groupBy("tree").count().collect()
        if len(counts) == n_trees and min(r["count"] for r in counts) == size:
            return picked, size
        if bound >= 1.0:
            if slots >= n_trees:
                return picked, size
            slots = min(n_trees, slots * 2)
        bound = min(1.0, bound * 2)


def _grow(x: np.ndarray, features: list[str], max_depth: int, rng: np.random.Generator, tree: int) -> list[tuple]:
    nodes: list[list] = []

    def build(idx: np.ndarray, depth: int) -> int:
        node = len(nodes)
        nodes.append([tree, node, None, float("nan"), -1, -1, True, int(len(idx))])
        if depth >= max_depth or len(idx) <= 1:
            return node
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            return node
        j = int(usable[rng.integers(usable.size)])
        cut = float(rng.uniform(lo[j], hi[j]))
        left_mask = sub[:, j] < cut
        nodes[node][2], nodes[node][3], nodes[node][6] = features[j], cut, False
        nodes[node][4] = build(idx[left_mask], depth + 1)
        nodes[node][5] = build(idx[~left_mask], depth + 1)
        return node

    build(np.arange(x.shape[0]), 0)
    return [tuple(n) for n in nodes]


def fit_forest(rows: DataFrame, features: list[str], id_col: str = "transaction_id", n_trees: int = 200,
               psi: int = 256, seed: int = 42) -> DataFrame:
    """Node table of an isolation forest fitted on ``rows`` (numeric feature columns, no labels)."""
    cols = [F.col(c).cast("double").alias(c) for c in features]
    base = rows.select(F.col(id_col), *cols)
    samples, size = draw_tree_samples(base, id_col, n_trees, psi, seed)
    max_depth = int(math.ceil(math.log2(max(size, 2))))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        pdf = pdf.sort_values(id_col)
        rng = np.random.default_rng([seed, tree])
        out = _grow(pdf[features].to_numpy(dtype=float), features, max_depth, rng, tree)
        return pd.DataFrame(out, columns=["tree", "node", "feature", "cut", "left", "right", "is_leaf", "size"])

    ship_package(samples.sparkSession)
    return samples.groupBy("tree").applyInPandas(grow, NODE_SCHEMA)


class Forest:
    """A fitted forest (small: bounded by trees x nodes).

    Each leaf stores its full path length: its depth plus c(size) for the points
    left unseparated below it.
    """

    def __init__(self, nodes: pd.DataFrame, features: list[str]):
        self.features = list(features)
        number = {f: i for i, f in enumerate(self.features)}
        trees = []
        for _, tree in nodes.sort_values(["tree", "node"]).groupby("tree"):
            leaf = tree["is_leaf"].to_numpy(dtype=bool)
            left, right = (np.where(leaf, -1, tree[side].to_numpy()) for side in ("left", "right"))
            feature = np.array([0 if lf else number[f] for f, lf in zip(tree["feature"], leaf)], dtype=np.intp)
            trees.append((left, right, feature, tree["cut"].to_numpy(dtype=float), tree["size"].to_numpy(dtype=float)))
        self.finder = LeafFinder([tree[:4] for tree in trees], len(self.features))
        paths = []
        for (left, right, _, _, size), leaves in zip(trees, self.finder.leaves):
            depth = np.zeros(len(left))
            for node in np.flatnonzero(left >= 0):  # a node comes before its children
                depth[[left[node], right[node]]] = depth[node] + 1
            paths.append((depth + _c_vec(size))[leaves])
        self.path = np.concatenate(paths)
        self.first = np.cumsum([0, *map(len, paths[:-1])])
        self.psi = float(max(size[0] for *_, size in trees))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Scores of a batch."""
        leaf = np.stack(list(self.finder.find(list(np.ascontiguousarray(x.T)))))
        mean = self.path[np.ascontiguousarray(leaf.T) + self.first].sum(axis=1) / len(self.first)
        return np.power(2.0, -mean / c_factor(self.psi))


def score_forest(rows: DataFrame, nodes: pd.DataFrame, features: list[str], out_col: str = "if_anomaly_score") -> DataFrame:
    """Add the anomaly score (higher is more anomalous) to every row."""
    ship_package(rows.sparkSession)
    bc = rows.sparkSession.sparkContext.broadcast(Forest(nodes, features))

    @F.pandas_udf("double")
    def score(*inputs: pd.Series) -> pd.Series:
        return pd.Series(bc.value.score(np.stack([c.to_numpy(dtype=float) for c in inputs], axis=1)))

    # Only the inputs go to Python.
    return rows.withColumn(out_col, score(*[F.col(f) for f in bc.value.features]))
