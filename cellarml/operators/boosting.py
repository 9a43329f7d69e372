"""One-vs-rest boosted trees whose classes grow side by side.

MLlib fits a boosted model for every class on its own, which reads the whole table once per
class, round and level.  Here one pass serves all classes: the rows are binned once and kept
as blocks of small integers, every task sums its blocks' residuals by class, node, feature and
bin, and the sums of a node meet in one group that finds the node's best split.  Candidate
splits, gains and residuals are those of MLlib's ``GBTClassifier``, so its models
come out, up to rounding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, SparkContext, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 32
# Candidate splits come from about so many rows, drawn as MLlib draws them for seed 42.
SPLIT_ROWS = 10_000
SPLIT_SEED = 444206279
# Rows summed at a time, so that their columns stay in the processor's cache.
CHUNK = 1 << 15
# Levels whose nodes are compared with all rows.
SHALLOW = 6
# Residuals that vary less are equal up to rounding.
LEAST_VARIANCE = 2.0**-52


@dataclass
class Tree:
    """A binary tree by node number: node i has the children 2i + 1 and 2i + 2.  Rows whose bin of
    ``feature`` is at most ``bin`` go left; leaves have the feature -1."""

    feature: np.ndarray
    bin: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    stats: dict[int, np.ndarray] = field(default_factory=dict)

    @classmethod
    def of_depth(cls, depth: int) -> Tree:
        n = 2 ** (depth + 1) - 1
        return cls(np.full(n, -1), np.zeros(n, np.int64), np.zeros(n), np.zeros(n))

    def nodes(self, bins: np.ndarray, depth: int) -> np.ndarray:
        """The node that each row, a column of `bins`, reaches in `depth` steps.  Below a leaf it keeps left."""
        n, shallow = bins.shape[1], min(depth, SHALLOW)
        # Near the root a node compares all rows at once, which is faster than looking up each row's node.
        steps, here = np.zeros(n, np.uint8), {0: np.ones(n, bool)}
        for _ in range(shallow):
            steps <<= 1
            below = {}
            for node, rows in here.items():
                if self.feature[node] >= 0:
                    right = bins[self.feature[node]] > np.uint8(self.bin[node])
                    right &= rows
                    steps |= right.view(np.uint8)
                    below[2 * node + 2] = right
                    rows = rows ^ right
                below[2 * node + 1] = rows
            here = below
        at = steps.astype(np.int64)
        at += 2**shallow - 1
        if depth > shallow:
            row, cells = np.arange(n), bins.ravel()
            start = np.maximum(self.feature, 0) * n
            last = np.where(self.feature < 0, BINS, self.bin).astype(np.uint8)
            for _ in range(shallow, depth):
                right = cells.take(start.take(at) + row) > last.take(at)
                at *= 2
                at += 1
                at += right
        return at

    def open(self, node: int) -> bool:
        """Whether the node exists: it is the root or its parent was split."""
        return node == 0 or self.feature[(node - 1) // 2] >= 0

    def reached(self) -> np.ndarray:
        """The value of every node; nodes below a leaf have the leaf's."""
        value = self.value.copy()
        for node in range(1, len(value)):
            if not self.open(node):
                value[node] = value[(node - 1) // 2]
        return value


def _split_points(values: np.ndarray, expected: float) -> np.ndarray:
    """At most BINS - 1 thresholds that cut the drawn values into bins of similar size."""
    found, counts = np.unique(values[values != 0], return_counts=True)
    counts = counts.astype(float)
    zeros = expected - counts.sum()
    if len(found) and zeros > 2.0**-52 * counts.sum() * 100:
        at = np.searchsorted(found, 0.0)
        found, counts = np.insert(found, at, 0.0), np.insert(counts, at, zeros)
    middles = (found[:-1] + found[1:]) / 2
    if len(middles) < BINS:
        return middles
    stride = target = expected / BINS
    points, total = [], np.cumsum(counts)
    for i, middle in enumerate(middles):
        if abs(total[i] - target) < abs(total[i + 1] - target):
            points.append(middle)
            target += stride
    return np.array(points)


def candidate_splits(table: DataFrame, features: str, n_rows: int) -> list[np.ndarray]:
    """Thresholds of every feature."""
    share = min(1.0, SPLIT_ROWS / max(n_rows, 1))
    drawn = table.select(vector_to_array(features).alias("x"))
    if share < 1:
        rows = drawn._jdf.rdd().sample(False, share, SPLIT_SEED)
        session = table.sparkSession
        drawn = DataFrame(session._jsparkSession.createDataFrame(rows, drawn._jdf.schema()), session)
    values = np.array([r[0] for r in drawn.collect()])
    return [_split_points(column, share * n_rows) for column in values.T]


def _residuals(margin: np.ndarray | None, own: np.ndarray) -> np.ndarray:
    """What the next tree is fitted to, by the logistic loss; the first is fitted to the labels."""
    sign = np.where(own, 1.0, -1.0)
    return sign if margin is None else 4.0 * sign / (1.0 + np.exp(2.0 * sign * margin))


def _sums(block: tuple, trees: list[Tree], level: int) -> Iterator[tuple]:
    """Per class and open node of a level: rows, residuals and squared residuals by feature and bin.

    Features are summed in pairs, by both bins at once, which halves the passes over the rows.  Levels
    with many nodes would need too many sums for that and take one feature at a time."""
    bins, labels, margins = block
    n_features, first = len(bins), 2**level - 1
    columns, cells = bins, BINS
    if level <= SHALLOW:
        columns, cells = bins[::2].astype(np.uint16) * BINS, BINS * BINS
        columns[: n_features // 2] += bins[1::2]
    width = (first + 1) * cells
    step = max(CHUNK, 2 * width)
    for k, tree in enumerate(trees):
        found = np.zeros((3, len(columns), width))
        for start in range(0, len(labels), step):
            part = slice(start, start + step)
            residual = _residuals(None if margins is None else margins[k, part], labels[part] == k)
            square = residual * residual
            slot = (tree.nodes(bins[:, part], level) - first) * cells
            for i, codes in enumerate(columns[:, part]):
                at = slot + codes
                found[0, i] += np.bincount(at, minlength=width)
                found[1, i] += np.bincount(at, residual, width)
                found[2, i] += np.bincount(at, square, width)
        sums = found.reshape(3, len(columns), first + 1, -1, BINS)
        if level <= SHALLOW:
            sums = np.stack([sums.sum(4), sums.sum(3)], 2)
        sums = sums.reshape(3, -1, first + 1, BINS)[:, :n_features]
        for i in range(first + 1):
            if tree.open(first + i) and sums[0, 0, i].any():
                yield (k, first + i), sums[:, :, i]


def _variance(stats: np.ndarray) -> np.ndarray:
    n, total, squares = stats
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(n > 0, (squares - total * total / n) / n, 0.0)


def _best_split(parts, own: np.ndarray | None) -> tuple:
    """Gain, feature and bin of a node's best split, and what each child then holds: rows, residuals and
    squares.  Parts are added in the order of their partitions, so that a rerun gives the same bits."""
    sums = sum(p for _, p in sorted(parts, key=lambda p: p[0])).cumsum(2)
    left, whole = sums[:, :, :-1], sums[:, :, -1:]
    right = whole - left
    own = left[:, 0, 0] + right[:, 0, 0] if own is None else own
    n = left[0] + right[0]
    gain = _variance(own) - left[0] / n * _variance(left) - right[0] / n * _variance(right)
    gain[(left[0] == 0) | (right[0] == 0)] = -1.0
    f, b = np.unravel_index(gain.argmax(), gain.shape)
    return own, gain[f, b], int(f), int(b), (left[:, f, b], right[:, f, b])


def _grow(blocks: RDD, n_classes: int, depth: int) -> list[Tree]:
    """One tree for each class, fitted to the residuals of the blocks' margins."""
    trees = [Tree.of_depth(depth) for _ in range(n_classes)]
    groups = min(blocks.getNumPartitions(), blocks.context.defaultParallelism)
    for level in range(depth):

        def sums(number, some, trees=trees, level=level):
            for block in some:
                for node, found in _sums(block, trees, level):
                    yield node, (number, found)

        def best(item, stats=[t.stats for t in trees]):
            (k, node), parts = item
            return k, node, _best_split(parts, stats[k].get(node))

        found = blocks.mapPartitionsWithIndex(sums).groupByKey(groups).map(best).collect()
        grown = False
        for k, node, (own, gain, feature, cut, children) in found:
            tree = trees[k]
            tree.stats[node] = own
            if node == 0:
                tree.value[0] = own[1] / own[0]
            if gain <= 0 or _variance(own) < LEAST_VARIANCE and node:
                continue
            tree.feature[node], tree.bin[node], tree.gain[node] = feature, cut, gain
            for child, stats in enumerate(children, 2 * node + 1):
                tree.value[child], tree.stats[child] = stats[1] / stats[0], stats
            grown = True
        if not grown:
            break
    return trees


def _models(gbt: GBTClassifier, forests: list[list[Tree]], weights: list[float], splits: list[np.ndarray]) -> list:
    """MLlib's models of the grown trees."""
    context = SparkContext.getOrCreate()
    spark, array = context._jvm.org.apache.spark, context._gateway.new_array
    # Looking a class up by its name asks the JVM for every part of the name: do that once.
    leaf, inner, cut = spark.ml.tree.LeafNode, spark.ml.tree.InternalNode, spark.ml.tree.ContinuousSplit
    variance = spark.mllib.tree.impurity.VarianceCalculator
    tree_class = spark.ml.regression.DecisionTreeRegressionModel
    model_class = spark.ml.classification.GBTClassificationModel
    double, buffer = context._jvm.double, context._jvm.java.nio.ByteBuffer

    def doubles(values):
        found = array(double, len(values))
        buffer.wrap(np.asarray(values, ">f8").tobytes()).asDoubleBuffer().get(found)
        return found

    def java_node(tree: Tree, node: int = 0):
        stats, value = tree.stats[node], float(tree.value[node])
        calculator, impurity, feature = variance(doubles(stats), int(stats[0])), float(_variance(stats)), int(tree.feature[node])
        if feature < 0:
            return leaf(value, impurity, calculator)
        children = [java_node(tree, child) for child in (2 * node + 1, 2 * node + 2)]
        split = cut(feature, float(splits[feature][tree.bin[node]]))
        return inner(value, impurity, float(tree.gain[node]), *children, split, calculator)

    models = []
    for trees in forests:
        own = gbt.copy()
        java_trees = array(tree_class, len(trees))
        for i, tree in enumerate(trees):
            java_trees[i] = tree_class(f"{own.uid}_{i}", java_node(tree), len(splits))
        java_model = model_class(own.uid, java_trees, doubles(weights), len(splits), 2)
        models.append(own._copyValues(GBTClassificationModel(java_model)))
    return models


def fit_one_vs_rest(
    table: DataFrame, gbt: GBTClassifier, label: str, n_classes: int, at_once: int
) -> list[GBTClassificationModel]:
    """A boosted model for each class 0, 1, ... of the column `label` against the others, with the
    depth, rounds and step of `gbt`.  ``at_once`` classes share a pass; a block keeps one margin for each of them."""
    features, depth, step = gbt.getFeaturesCol(), gbt.getMaxDepth(), gbt.getStepSize()
    weights = [1.0] + [step] * (gbt.getMaxIter() - 1)
    table = table.select(features, label).persist(StorageLevel.MEMORY_AND_DISK)
    splits = candidate_splits(table, features, table.count())

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, labels = [], []
        for batch in batches:
            x = batch.column(0).flatten().to_numpy().reshape(-1, len(splits))
            bins.append(np.array([np.searchsorted(s, c) for s, c in zip(splits, x.T, strict=True)], np.uint8))
            labels.append(batch.column(1).to_numpy().astype(np.int16))
        if bins:
            block = np.concatenate(bins, 1).tobytes(), np.concatenate(labels).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([b], pa.binary()) for b in block], ["bins", "labels"])

    def opened(row) -> tuple:
        labels = np.frombuffer(row[1], np.int16)
        return np.frombuffer(row[0], np.uint8).reshape(-1, len(labels)), labels, None

    rows = table.select(vector_to_array(features), label).mapInArrow(binned, "bins binary, labels binary")
    blocks = rows.rdd.map(opened).persist(StorageLevel.MEMORY_AND_DISK)
    blocks.count()
    table.unpersist()
    models = []
    for first in range(0, n_classes, at_once):
        own, rounds = min(at_once, n_classes - first), []
        before = current = blocks.map(lambda b, first=first: (b[0], b[1] - first, None))
        for weight in weights:
            trees = _grow(current, own, depth)
            rounds.append(trees)
            before.unpersist()  # growing the trees has kept the margins that came of it
            before = current
            # Every later task carries these trees along: leave out what only growing needs.
            bare = [replace(tree, stats={}) for tree in trees]
            advance = partial(_advanced, trees=bare, weight=weight, depth=depth)
            current = current.map(advance).persist(StorageLevel.MEMORY_AND_DISK)
        before.unpersist()
        current.unpersist()
        models += _models(gbt, [[trees[k] for trees in rounds] for k in range(own)], weights, splits)
    blocks.unpersist()
    return models


def _advanced(block: tuple, trees: list[Tree], weight: float, depth: int) -> tuple:
    """The block with its margins after a round."""
    bins, labels, margins = block
    margins = np.zeros((len(trees), len(labels))) if margins is None else margins.copy()
    values = [weight * tree.reached() for tree in trees]
    for start in range(0, len(labels), CHUNK):
        part = slice(start, start + CHUNK)
        for k, tree in enumerate(trees):
            margins[k, part] += values[k].take(tree.nodes(bins[:, part], depth))
    return bins, labels, margins
