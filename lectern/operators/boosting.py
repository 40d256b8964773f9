"""Gradient-boosted regression trees for tables of many millions of lines."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import Estimator
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame

#: Lines whose numbers give the thresholds; all lines train the trees.
THRESHOLD_LINES = 100_000
#: Lines in a task, where that takes more tasks than there are cores.
TASK_LINES = 5_000_000
#: Weight of each tree after the first, on twice the mean residual (the slope of the squared error).
STEP = 0.1


def thresholds(values: np.ndarray, bins: int) -> np.ndarray:
    """At most ``bins - 1`` numbers that part ``values`` evenly, each halfway between two neighbouring values."""
    distinct, counts = np.unique(values, return_counts=True)
    between = (distinct[:-1] + distinct[1:]) / 2
    if len(between) < bins:
        return between
    stride = len(values) / bins
    found, target, below = [], stride, np.cumsum(counts)
    for i in range(len(between)):
        if abs(below[i] - target) < abs(below[i + 1] - target):
            found.append(between[i])
            target += stride
    return np.array(found)


class Tree:
    """A tree of fixed depth: node i has the children 2i + 1 and 2i + 2; a node without a split sends all its lines left."""

    def __init__(self, depth: int, bins: int):
        self.feature = np.full(2**depth - 1, -1)
        self.left = np.ones((2**depth - 1, bins), dtype=bool)
        self.value = np.zeros(2 ** (depth + 1) - 1)

    def nodes(self, bins: np.ndarray, level: int) -> np.ndarray:
        """The node at ``level`` that each line reaches; ``bins`` has a row per feature."""
        n, width = bins.shape[1], self.left.shape[1]
        flat, lines, left = bins.ravel(), np.arange(n), self.left.ravel()
        starts = np.maximum(self.feature, 0) * n
        node = np.zeros(n, dtype=np.intp)
        for _ in range(level):
            node = 2 * node + 2 - left[node * width + flat[starts[node] + lines]]
        return node

    def split(self, node: int, counts: np.ndarray, sums: np.ndarray, categories: int) -> None:
        """Split ``node`` where the squared error falls most, given its lines and their residuals by feature and bin.

        The first ``categories`` features have no order of their own: their values are ordered by mean residual.
        """
        self.value[2 * node + 1] = self.value[node]
        n, total, best = counts[0].sum(), sums[0].sum(), 0.0
        for feature, (count, residual) in enumerate(zip(counts, sums, strict=True)):
            order = np.arange(len(count))
            if feature < categories:
                order = np.argsort(np.divide(residual, count, out=np.full(len(count), np.inf), where=count > 0), kind="stable")
            n_left, left = np.cumsum(count[order])[:-1], np.cumsum(residual[order])[:-1]
            parts = (n_left > 0) & (n_left < n)
            if not parts.any():
                continue
            n_left, left, at = n_left[parts], left[parts], np.flatnonzero(parts)
            gain = left**2 / n_left + (total - left) ** 2 / (n - n_left) - total**2 / n
            k = int(np.argmax(gain))
            if gain[k] > best:
                best, self.feature[node] = gain[k], feature
                self.left[node] = False
                self.left[node, order[: at[k] + 1]] = True
                self.value[2 * node + 1 : 2 * node + 3] = left[k] / n_left[k], (total - left[k]) / (n - n_left[k])

    def sql(self, names: list[str], cuts: list[np.ndarray | None], node: int = 0) -> str:
        """The tree from ``node`` on as a SQL expression of the features; ``cuts`` is None for a category."""
        if node >= len(self.feature) or self.feature[node] < 0:
            return _double(self.value[node])
        name, cut, goes = names[self.feature[node]], cuts[self.feature[node]], np.flatnonzero(self.left[node])
        test = f"{name} IN ({', '.join(map(_double, goes))})" if cut is None else f"{name} <= {_double(cut[goes[-1]])}"
        return f"IF({test}, {self.sql(names, cuts, 2 * node + 1)}, {self.sql(names, cuts, 2 * node + 2)})"


def _double(value: float) -> str:
    return f"double('{float(value)!r}')"


class BoostedTrees(Estimator):
    """The trees that Spark ML's ``GBTRegressor`` grows, several times faster on large tables.

    Each line is kept as its residual and the numbers of its bins, a byte or two per feature, in blocks
    cached on the executors. A pass adds up lines and residuals by node and bin for one level of a tree;
    only these sums reach the driver. ``categories`` are columns of indexes, ``numbers`` columns without
    missing values. The model is a ``SQLTransformer`` that adds ``prediction``.
    """

    def __init__(self, categories: list[str], numbers: list[str], label: str, max_iter: int, max_depth: int, max_bins: int, seed: int):
        super().__init__()
        self.categories, self.numbers, self.label = categories, numbers, label
        self.max_iter, self.max_depth, self.max_bins, self.seed = max_iter, max_depth, max_bins, seed

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        names, label, categories, depth = [*self.categories, *self.numbers], self.label, len(self.categories), self.max_depth
        n = dataset.count()
        some = dataset.select(*self.numbers)
        some = (some.sample(THRESHOLD_LINES / n, self.seed) if n > THRESHOLD_LINES else some).toArrow()
        cuts = [None] * categories + [thresholds(some[c].to_numpy(), self.max_bins) for c in self.numbers]
        values = [len(dataset.schema[c].metadata["ml_attr"]["vals"]) for c in self.categories]
        width = max(values + [len(cut) + 1 for cut in cuts[categories:]])
        kind = np.min_scalar_type(width)

        def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                columns = [batch[c].to_numpy(zero_copy_only=False) for c in names]
                bins = [(v if cut is None else np.searchsorted(cut, v)).astype(kind) for v, cut in zip(columns, cuts, strict=True)]
                residual = batch[label].to_numpy(zero_copy_only=False).astype(float)
                yield pa.RecordBatch.from_pydict({"bins": [np.stack(bins).tobytes()], "residual": [residual.tobytes()]})

        def unpack(row) -> tuple[np.ndarray, np.ndarray]:
            return np.frombuffer(row["bins"], kind).reshape(len(names), -1), np.frombuffer(row["residual"])

        def add_up(blocks: Iterable[tuple[np.ndarray, np.ndarray]], tree: Tree, level: int) -> Iterator[np.ndarray]:
            sums = np.zeros((2, len(names), width << level))
            for bins, residual in blocks:
                start = (tree.nodes(bins, level) - (2**level - 1)) * width
                for feature, row in enumerate(bins):
                    at = start + row
                    sums[0, feature] += np.bincount(at, minlength=width << level)
                    sums[1, feature] += np.bincount(at, residual, width << level)
            yield sums.reshape(2, len(names), -1, width)

        tasks = max(dataset.sparkSession.sparkContext.defaultParallelism, n // TASK_LINES)
        packed = dataset.select(*names, label).mapInArrow(pack, "bins binary, residual binary").repartition(tasks)
        blocks = packed.rdd.map(unpack).persist(StorageLevel.MEMORY_AND_DISK)
        trees, before = [], None
        for i in range(self.max_iter):
            tree = Tree(depth, width)
            for level in range(depth):
                sums = blocks.mapPartitions(lambda part, tree=tree, level=level: add_up(part, tree, level)).reduce(np.add)
                if before:
                    before.unpersist()
                    before = None
                if level == 0:
                    tree.value[0] = sums[1, 0].sum() / n
                for k in range(2**level):
                    tree.split(2**level - 1 + k, *sums[:, :, k], categories)
            tree.value *= 2 * STEP if trees else 1.0
            trees.append(tree)
            if len(trees) < self.max_iter:
                before = blocks
                blocks = before.map(lambda b, tree=tree: (b[0], b[1] - tree.value[tree.nodes(b[0], depth)])).persist(StorageLevel.MEMORY_AND_DISK)
        blocks.unpersist()
        # Added up by a higher-order function, the trees are evaluated as they stand: as generated code they pass Java's limit for a method.
        values = ", ".join(t.sql(names, cuts) for t in trees)
        return SQLTransformer(statement=f"SELECT *, aggregate(array({values}), 0D, (sum, value) -> sum + value) AS prediction FROM __THIS__")
