"""Boosted trees grown best-first on gradient histograms, many models in one Spark job.

A model is fitted on a bounded sample of labelled rows (``MOST_NORMAL``, ``MOST_ANOMALOUS``), drawn by a hash of
the row, so it is the same on every run; tables below the bounds are used whole. The sample is
sent to all executors once, as one byte per input, and each task fits one model of the job. Thus a search over
parameters and time folds takes one job, whose length shrinks with the number of executors.

Each tree has a queue of leaves with their best split. The leaf that gains most is split next, until the leaf budget is
spent. Only the smaller child's histogram is counted; its sibling's is the difference to the parent's.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import ship_package

#: Labelled rows that a model is fitted on, at most, by class.
MOST_NORMAL, MOST_ANOMALOUS = 250_000, 50_000
BINS = 64
#: Nodes with fewer rows have the histograms of all inputs counted at once; for larger ones it is faster input by input.
FEW_ROWS = 2000
#: Added to the sum of second derivatives of a leaf.
SHRINK = 1.0
NODE_SCHEMA = "fit int, tree int, node int, feature int, threshold double, left int, right int, value double, gain double, cover long"


@dataclass(frozen=True)
class GbtParams:
    """Boosting rounds, learning rate, leaf budget, depth cap and minimum rows per leaf."""
    rounds: int = 300
    learning_rate: float = 0.05
    leaves: int = 31
    depth: int = 10
    min_leaf_rows: int = 20


@dataclass(frozen=True)
class Fit:
    """A model to fit: on the sampled rows of rank below ``train_end`` (None: all), tested on those up to ``test_end``."""
    params: GbtParams
    train_end: int | None = None
    test_end: int | None = None


@dataclass
class Sample:
    """Inputs (rows x inputs), labels, ranks in time, and how many rows of the table each row stands for."""
    x: np.ndarray
    label: np.ndarray
    rank: np.ndarray
    stands_for: np.ndarray


def bin_edges(column: np.ndarray, bins: int = BINS) -> np.ndarray:
    """Values that part a column into at most ``bins`` groups of about equal size; a row is left of an edge if not above it."""
    edges = np.unique(np.quantile(column, np.arange(1, bins) / bins, method="lower"))
    return edges[edges < column.max()]


class TreeGrower:
    """Grows trees on binned rows: one column of bins per input."""

    def __init__(self, binned: np.ndarray, params: GbtParams):
        self.binned, self.params = binned, params
        inputs, self.n = binned.shape
        self.shape = (inputs, BINS)
        self.columns = binned.astype(np.uint8)

    def histogram(self, rows: np.ndarray, gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
        """Sums of gradients, second derivatives and rows by input and bin."""
        sums, (inputs, bins) = np.empty((3, *self.shape)), self.shape
        weights = gradient[rows], curvature[rows], None
        if len(rows) < FEW_ROWS:  # counted together
            cells = (self.columns[:, rows] + np.arange(inputs)[:, None] * bins).ravel()
            return np.stack([np.bincount(cells, None if w is None else np.tile(w, inputs), inputs * bins) for w in weights]).reshape(sums.shape)
        for i, column in enumerate(self.columns):
            binned = column[rows]
            for total, weight in zip(sums, weights):
                total[i] = np.bincount(binned, weight, bins)
        return sums

    def best_split(self, histogram: np.ndarray) -> tuple[float, int, int]:
        """Highest gain with its input and last bin on the left; no gain if a side would have too few rows."""
        total = histogram[:, :1].sum(2, keepdims=True)
        left = histogram.cumsum(2)[:, :, :-1]
        right = total - left
        gain = left[0] ** 2 / (left[1] + SHRINK) + right[0] ** 2 / (right[1] + SHRINK)
        gain[(left[2] < self.params.min_leaf_rows) | (right[2] < self.params.min_leaf_rows)] = -np.inf
        best = int(gain.argmax())
        return float(gain.flat[best] - total[0, 0, 0] ** 2 / (total[1, 0, 0] + SHRINK)), *divmod(best, self.shape[1] - 1)

    def grow(self, gradient: np.ndarray, curvature: np.ndarray, rate: float) -> tuple[list[list], dict[int, np.ndarray]]:
        """Nodes [input, bin, left, right, value, gain, rows] and the rows of every leaf; values are ``rate`` times the best step."""
        nodes, leaf_rows, queue = [], {}, []

        def add(rows: np.ndarray, histogram: np.ndarray | None, depth: int) -> int:
            node = len(nodes)
            value = -rate * gradient[rows].sum() / (curvature[rows].sum() + SHRINK)
            nodes.append([-1, -1, -1, -1, float(value), -1.0, len(rows)])
            leaf_rows[node] = rows
            if histogram is not None and depth < self.params.depth and len(rows) >= 2 * self.params.min_leaf_rows:
                gain, column, last = self.best_split(histogram)
                if gain > 1e-9:
                    heapq.heappush(queue, (-gain, node, column, last, depth, histogram))
            return node

        rows = np.arange(self.n)
        add(rows, self.histogram(rows, gradient, curvature), 0)
        while queue and len(leaf_rows) < self.params.leaves:
            gain, node, column, last, depth, histogram = heapq.heappop(queue)
            rows = leaf_rows.pop(node)
            goes_left = self.binned[column, rows] <= last
            sides = [rows[goes_left], rows[~goes_left]]
            parts: list[np.ndarray | None] = [None, None]
            if len(leaf_rows) + 2 < self.params.leaves and depth + 1 < self.params.depth:
                small = int(len(sides[1]) < len(sides[0]))
                parts[small] = self.histogram(sides[small], gradient, curvature)
                parts[1 - small] = histogram - parts[small]
            left, right = (add(side, part, depth + 1) for side, part in zip(sides, parts))
            nodes[node][:4], nodes[node][5] = [column, last, left, right], -gain
        return nodes, leaf_rows


def tree_values(nodes: list[list], binned: np.ndarray) -> np.ndarray:
    """The value of the leaf that each binned row falls into."""
    column, last, left, right, value = (np.array([n[i] for n in nodes]) for i in range(5))
    at, rows = np.zeros(binned.shape[1], dtype=np.int64), np.arange(binned.shape[1])
    while len(rows := rows[left[at[rows]] >= 0]):
        here = at[rows]
        at[rows] = np.where(binned[column[here], rows] <= last[here], left[here], right[here])
    return value[at]


def average_precision(score: np.ndarray, label: np.ndarray, weight: np.ndarray) -> float:
    """Precision weighted by the recall gained over distinct scores; 0 without positive rows."""
    order = np.argsort(-score, kind="stable")
    found, seen = np.cumsum((weight * label)[order]), np.cumsum(weight[order])
    ends = np.flatnonzero(np.append(np.diff(score[order]) != 0, True)) if len(order) else order
    found, seen = found[ends], seen[ends]
    return float((np.diff(found, prepend=0.0) * found / seen).sum() / found[-1]) if len(found) and found[-1] else 0.0


def fit_trees(sample: Sample, fit: Fit) -> tuple[list[list[list]], list[np.ndarray], float | None]:
    """Trees, bin edges and, if the fit has test rows, their average precision.

    Both classes weigh the same in sum. Rows start at even odds; each tree follows the gradient of the log-loss. The first
    tree counts in full, the others by the learning rate.
    """
    end = np.inf if fit.train_end is None else fit.train_end
    train = sample.rank < end
    test = ~train & (sample.rank < (end if fit.test_end is None else fit.test_end))
    x, y = sample.x[train], sample.label[train].astype(float)
    if not len(x):
        return [], [], 0.0
    edges = [bin_edges(c) for c in x.T]
    binned, unseen = (np.stack([np.searchsorted(e, c) for e, c in zip(edges, part.T)]).astype(np.int32) for part in (x, sample.x[test]))
    weight = np.ones(len(y))
    for value in (0.0, 1.0):
        weight[y == value] = len(y) / (2 * max(1, (y == value).sum()))
    grower, margin, score, trees = TreeGrower(binned, fit.params), np.zeros(len(y)), np.zeros(test.sum()), []
    for number in range(fit.params.rounds):
        p = 1 / (1 + np.exp(-margin))
        nodes, leaf_rows = grower.grow(weight * (p - y), weight * p * (1 - p), fit.params.learning_rate if number else 1.0)
        for node, rows in leaf_rows.items():
            margin[rows] += nodes[node][4]
        trees.append(nodes)
        if len(score):
            score += tree_values(nodes, unseen)
    return trees, edges, average_precision(score, sample.label[test].astype(float), sample.stands_for[test]) if fit.test_end is not None else None


def labelled_sample(rows: DataFrame, columns: list[str], label_col: str = "label", rank_col: str | None = None) -> Sample:
    """The rows that models are fitted on: all, or as many of a class as its bound allows.

    A missing input counts as 0 and a missing label as normal.
    """
    label, types = F.coalesce(F.col(label_col).cast("boolean"), F.lit(False)), dict(rows.dtypes)
    counts = {r[0]: r[1] for r in rows.groupBy(label.alias("y")).count().collect()}
    share = {y: min(1.0, most / max(1, counts.get(y, 0))) for y, most in ((False, MOST_NORMAL), (True, MOST_ANOMALOUS))}
    chance = F.pmod(F.xxhash64(*rows.columns), F.lit(2 ** 31)) / 2 ** 31
    inputs = [F.coalesce((F.col(c).cast("int") if types[c] == "boolean" else F.col(c)).cast("double"), F.lit(0.0)).alias(f"x{i}")
              for i, c in enumerate(columns)]
    drawn = rows.where(chance < F.when(label, share[True]).otherwise(share[False])).select(
        label.alias("y"), (F.col(rank_col) if rank_col else F.lit(0)).cast("long").alias("r"), *inputs).toPandas()
    drawn = drawn.sort_values(["r", *[f"x{i}" for i in range(len(columns))], "y"])  # the order of rows decides how sums are rounded
    y = drawn["y"].to_numpy(dtype=bool)
    return Sample(drawn[[f"x{i}" for i in range(len(columns))]].to_numpy(dtype=float), y, drawn["r"].to_numpy(),
                  np.where(y, 1 / share[True], 1 / share[False]))


def _on_executors(spark: SparkSession, sample: Sample, fits: list[Fit], rows_of, schema: str) -> DataFrame:
    """One task per fit; ``rows_of(number, trees, edges, precision)`` makes its result."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(sample)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number in batch["id"]:
                yield rows_of(int(number), *fit_trees(shared.value, fits[number]))

    return spark.range(0, len(fits), 1, max(1, len(fits))).mapInPandas(run, schema)


def precision_of_fits(spark: SparkSession, sample: Sample, fits: list[Fit]) -> list[float]:
    """Average precision of each fit on its own test rows."""
    found = _on_executors(spark, sample, fits, lambda k, trees, edges, ap: pd.DataFrame({"fit": [k], "ap": [ap]}), "fit int, ap double")
    return [r["ap"] for r in sorted(found.collect(), key=lambda r: r["fit"])]


def fitted_nodes(spark: SparkSession, sample: Sample, fits: list[Fit]) -> DataFrame:
    """The nodes of all trees of all fits, with thresholds in units of the inputs."""
    def rows_of(number, trees, edges, _):
        return pd.DataFrame([(number, t, i, n[0], float(edges[n[0]][n[1]]) if n[0] >= 0 else 0.0, *n[2:])
                             for t, nodes in enumerate(trees) for i, n in enumerate(nodes)], columns=[c.split()[0] for c in NODE_SCHEMA.split(", ")])

    return _on_executors(spark, sample, fits, rows_of, NODE_SCHEMA)


def save_as_spark_model(nodes: DataFrame, inputs: int, path: str) -> GBTClassificationModel:
    """Save one fit's nodes as a Spark ML model and load it, so that rows are scored inside the JVM.

    Spark's probability is ``sigmoid(2 * margin)``, hence half of each leaf's log-odds.
    """
    spark = nodes.sparkSession
    is_leaf = F.col("left") < 0
    split = F.struct(F.col("feature").alias("featureIndex"), F.when(is_leaf, F.array().cast("array<double>")).otherwise(F.array("threshold"))
                     .alias("leftCategoriesOrThreshold"), F.lit(-1).alias("numCategories"))
    nodes.select(F.col("tree").alias("treeID"), F.struct(
        F.col("node").alias("id"), (F.col("value") / 2).alias("prediction"), F.lit(0.0).alias("impurity"), F.array(F.col("cover").cast("double"), F.lit(0.0), F.lit(0.0))
        .alias("impurityStats"), F.col("cover").alias("rawCount"), "gain", F.col("left").alias("leftChild"), F.col("right").alias("rightChild"),
        split.alias("split")).alias("nodeData")).write.mode("overwrite").parquet(os.path.join(path, "data"))
    trees = spark.read.parquet(os.path.join(path, "data")).agg(F.max("treeID")).first()[0] + 1

    def metadata(kind: str, uid: str, **more) -> str:
        return json.dumps({"class": f"org.apache.spark.ml.{kind}", "timestamp": 0, "sparkVersion": spark.version, "uid": uid,
                           "paramMap": {"featuresCol": "features", "labelCol": "_y"}, "defaultParamMap": {"predictionCol": "prediction", "impurity": "variance"}, **more})

    tree = metadata("regression.DecisionTreeRegressionModel", "tree")
    spark.createDataFrame([(t, tree, 1.0) for t in range(trees)], "_1 int, _2 string, _3 double").coalesce(1) \
        .write.mode("overwrite").parquet(os.path.join(path, "treesMetadata"))
    model = metadata("classification.GBTClassificationModel", "boosted_trees", numFeatures=inputs, numTrees=trees)
    spark.createDataFrame([(model,)], "value string").coalesce(1).write.mode("overwrite").text(os.path.join(path, "metadata"))
    return GBTClassificationModel.load(path)
