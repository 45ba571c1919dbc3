"""A random forest of regression trees, grown by nodes.

Every feature is cut into at most ``max_bins`` ranges.  Each tree sees a row as
often as a Poisson draw says, which depends on the row's key and the seed alone.

A node with many rows is split by the weights and sums of its ranges: tasks add
them up over their own rows, and the best cut of a node is found where its sums
meet.  Once a node is down to ``NODE_ROWS`` rows, these go to one task that grows
the rest of the branch.  So no task holds more rows of a node than that, and the
driver receives splits and leaves, never rows.

Nodes are numbered from 1, with children ``2 * n`` and ``2 * n + 1``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint_root
from .averaging import tables_by_block

NODE_ROWS = 1 << 20
TASK_ROWS = 200_000
LEAST_GAIN = 1e-10
_POISSON = np.array([sum(math.exp(-1) / math.factorial(j) for j in range(i + 1)) for i in range(12)])
_TRIED = {"all": lambda n: n, "sqrt": math.sqrt, "log2": math.log2, "onethird": lambda n: n / 3}


def _mixed(values: np.ndarray, number: int) -> np.ndarray:
    """Even draws from 0 to 1 that depend on each value and ``number``."""
    z = values.astype(np.uint64) + np.uint64((number + 1) * 0x9E3779B97F4A7C15 % 2**64)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((z ^ (z >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53


def _bag(keys: np.ndarray, tree: int) -> np.ndarray:
    """How often ``tree`` sees each row."""
    return _POISSON.searchsorted(_mixed(keys, tree), side="right").astype(np.uint8)


@dataclass
class Splitter:
    """What decides the splits of all nodes."""
    features: int
    bins: int
    depth: int
    min_leaf: int
    tried: int
    seed: int

    def best(self, nodes: np.ndarray, tree: int, sums) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Feature, cut and gain of each node's best split; ``sums(f)`` gives weights and target sums by node and range."""
        gain, rows = np.full(len(nodes), LEAST_GAIN), np.arange(len(nodes))
        feature, cut = np.full(len(nodes), -1), np.zeros(len(nodes), int)
        if self.tried < self.features:
            draws = np.stack([_mixed(nodes * self.features + f, self.seed + tree) for f in range(self.features)], axis=1)
            tried = draws.argsort(axis=1).argsort(axis=1) < self.tried
        for f in range(self.features):
            weight, total = (part.cumsum(axis=1) for part in sums(f))
            left, right = weight[:, :-1], weight[:, -1:] - weight[:, :-1]
            below, above = total[:, :-1], total[:, -1:] - total[:, :-1]
            gains = below**2 / np.maximum(left, 1) + above**2 / np.maximum(right, 1) - total[:, -1:]**2 / weight[:, -1:]
            gains[(left < self.min_leaf) | (right < self.min_leaf)] = 0
            if self.tried < self.features:
                gains[~tried[:, f]] = 0
            at = gains.argmax(axis=1)
            better = gains[rows, at] > gain
            gain[better], feature[better], cut[better] = gains[rows, at][better], f, at[better]
        return feature, cut, gain

    def add_up(self, sums: np.ndarray, x: np.ndarray, at: np.ndarray, weight: np.ndarray, product: np.ndarray) -> None:
        """Fill ``sums``, weights and target sums by feature, node and range."""
        nodes = sums.shape[2]
        first, cells = at * self.bins, np.empty(len(at), np.int64)
        for f in range(self.features):
            np.add(first, x[f], out=cells)
            for part, of in zip(sums, (weight, product)):
                part[f] = np.bincount(cells, of, nodes * self.bins).reshape(nodes, self.bins)

    def grow(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray, root: int, tree: int) -> tuple[list, list]:
        """Splits (node, feature, cut, gain) and leaves (node at full depth, value) of the branch below ``root``.

        Of the two sides of a split only the one with fewer rows is added up; the other has the rest of their node's sums.
        """
        nodes, at, product = np.array([root]), np.zeros(len(y), int), weight * y
        rows, flat = np.arange(len(y)), x.ravel()
        levels = self.depth - root.bit_length() + 1
        sums = np.empty((2, self.features, 1, self.bins))
        self.add_up(sums, x, at, weight, product)
        splits, leaves = [], []
        for left in range(levels, -1, -1):
            mean = np.bincount(at, product, len(nodes)) / np.bincount(at, weight, len(nodes))
            feature, cut, gain = self.best(nodes, tree, lambda f: sums[:, f]) if left else (np.full(len(nodes), -1), None, None)
            split = feature >= 0
            leaves.append((nodes[~split] << left, mean[~split]))
            if not split.any():
                break
            splits.append((nodes[split], feature[split], cut[split], gain[split]))
            kept, n = np.flatnonzero(split[at]), int(split.sum())
            if len(kept) < len(at):
                rows, product, weight, at = rows[kept], product[kept], weight[kept], at[kept]
            above = flat[(feature * len(y))[at] + rows] > cut[at]
            at = (np.cumsum(split) - 1)[at]
            # nodes below are in the order: sides with fewer rows, then all others
            fewer = 2 * np.bincount(at, above, n) < np.bincount(at, minlength=n)
            other = fewer[at] != above
            nodes = np.concatenate([2 * nodes[split] + fewer, 2 * nodes[split] + ~fewer])
            if left > 1:
                whole, some = sums[:, :, split], np.flatnonzero(~other)
                sums = np.empty((2, self.features, 2 * n, self.bins))
                self.add_up(sums[:, :, :n], x[:, rows[some]], at[some], weight[some], product[some])
                np.subtract(whole, sums[:, :, :n], out=sums[:, :, n:])
            at = at + n * other
        return [np.concatenate(part) for part in zip(*splits)] if splits else [np.zeros(0)] * 4, [
            np.concatenate(part) for part in zip(*leaves)]


def _descend(feature: np.ndarray, cut: np.ndarray, x: np.ndarray, levels: int) -> np.ndarray:
    """The node that each row reaches after at most ``levels`` splits of a tree; -1 marks nodes without a split."""
    node, rows = np.ones(x.shape[1], int), np.arange(x.shape[1])
    for _ in range(levels):
        by = feature[node]
        node = np.where(by >= 0, 2 * node + (x[by, rows] > cut[node]), node)
    return node


def _ranges(columns: list[np.ndarray], edges: list[np.ndarray]) -> np.ndarray:
    """The range of every value, by feature; missing values are in the last one."""
    return np.stack([e.searchsorted(c).astype(np.uint8) for c, e in zip(columns, edges)])


def full_depth(first: np.ndarray, cut: np.ndarray, flat: np.ndarray, n: int) -> np.ndarray:
    """The node at full depth that each of ``n`` rows reaches; ``first`` is where a node's feature begins in ``flat``."""
    node, rows = np.ones(n, np.int64), np.arange(n)
    for _ in range(len(first).bit_length() - 1):
        node = 2 * node + (flat[first[node] + rows] > cut[node])
    return node


@dataclass
class ForestModel:
    """Trees as arrays by node; a row that has no split left goes on to the left until full depth, where values are."""
    features: tuple
    edges: list[np.ndarray]
    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    importance: np.ndarray

    def predict_array(self, columns: list[np.ndarray]) -> np.ndarray:
        x = _ranges(columns, self.edges)
        n, full = x.shape[1], self.feature.shape[1]
        flat, total = x.ravel(), np.zeros(n)
        for feature, cut, value in zip(self.feature, self.cut, self.value):
            total += value[full_depth(np.maximum(feature, 0).astype(np.int64) * n, cut, flat, n) - full]
        return total / len(self.value)

    def predict(self, df: DataFrame, out: str = "pred") -> DataFrame:
        model = self

        @F.pandas_udf(T.DoubleType())
        def score(*columns: pd.Series) -> pd.Series:
            return pd.Series(model.predict_array([c.to_numpy(dtype=np.float64) for c in columns]))

        return df.withColumn(out, score(*[F.col(c).cast("double") for c in self.features]))


def unpacked(batch: pa.RecordBatch, features: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    x = np.frombuffer(b"".join(batch.column("x").to_pylist()), np.uint8).reshape(-1, features).T
    return batch.column("key").to_numpy(), np.ascontiguousarray(x), batch.column("y").to_numpy().astype(np.float64)


@dataclass
class Binned:
    """Training rows with their features as ranges (``key, y, x``); ``y`` has mean 0 and deviation 1."""
    rows: DataFrame
    edges: list[np.ndarray]
    count: int
    mean: float
    scale: float


def binned(train: DataFrame, features: tuple, target: str, max_bins: int, seed: int, key: str) -> Binned:
    data = train.select(F.xxhash64(F.lit(seed), key).alias("key"), F.col(target).cast("double").alias("y"),
                        *[F.col(c).cast("double").alias(f"f{i}") for i, c in enumerate(features)])
    count, mean, scale = data.agg(F.count("y"), F.avg("y"), F.stddev_pop("y")).first()
    if not count:
        raise ValueError("no training rows")
    scale = scale or 1.0
    names = [f"f{i}" for i in range(len(features))]
    edges = [np.unique(q) for q in data.approxQuantile(names, [i / max_bins for i in range(1, max_bins)], 0.001)]

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _ranges([batch.column(c).to_numpy(zero_copy_only=False) for c in names], edges).T
            y = (batch.column("y").to_numpy(zero_copy_only=False) - mean) / scale
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(y, pa.float32()), pa.array([r.tobytes() for r in x], pa.binary())],
                                             ["key", "y", "x"])

    return Binned(data.mapInArrow(pack, "key long, y float, x binary"), edges, count, mean, scale)


def fit_forest(train: DataFrame, features, target: str = "redshift", trees: int = 150, min_leaf: int = 2, max_depth: int = 12,
               max_bins: int = 32, seed: int = 42, subset: str = "all", key: str = "objid", node_rows: int = NODE_ROWS) -> ForestModel:
    """Grow ``trees`` trees of at most ``max_depth`` splits in a row, with at least ``min_leaf`` rows in a leaf.

    ``subset`` says how many features are tried at a split: all, sqrt, log2 or onethird of them.
    """
    features = tuple(features)
    n = len(features)
    data = binned(train, features, target, max_bins, seed, key)
    checkpoint_root(train.sparkSession)
    rows = data.rows.checkpoint(eager=True)
    rule = Splitter(n, max_bins, max_depth, min_leaf, max(1, math.ceil(_TRIED[subset](n))), seed)
    full = 1 << max_depth
    feature, cut = np.full((trees, full), -1, np.int16), np.full((trees, full), 255, np.uint8)
    value, gains = np.zeros((trees, full)), np.zeros((trees, n))
    # nodes still to split: tree, node and weight
    wide, branches, level = [(t, 1, data.count) for t in range(trees)], [], 0
    while wide:
        branches += [(t, node, weight) for t, node, weight in wide if weight <= node_rows]
        wide = [(t, node, weight) for t, node, weight in wide if weight > node_rows]
        if not wide:
            break
        below = []
        for i, by, at, gain, weights, means in _split_wide(rows, rule, feature, cut, wide, level):
            t, node, _ = wide[i]
            if by < 0:
                value[t, (node << (max_depth - level)) - full] = means[0]
                continue
            feature[t, node], cut[t, node] = by, at
            gains[t, by] += gain
            if level + 1 < max_depth:
                below += [(t, 2 * node + side, weight) for side, weight in enumerate(weights)]
            else:
                value[t, 2 * node - full:2 * node - full + 2] = means
        wide, level = sorted(below), level + 1
    for tree, nodes, by, at, gain, ends, values in _grow_branches(rows, rule, feature.copy(), cut.copy(), branches, level):
        feature[tree, nodes], cut[tree, nodes] = by, at
        np.add.at(gains[tree], by, gain)
        value[tree, ends - full] = values
    shares = gains / np.maximum(gains.sum(axis=1, keepdims=True), 1e-300)
    return ForestModel(features, data.edges, feature, cut, value * data.scale + data.mean, shares.sum(axis=0) / max(shares.sum(), 1e-300))


def _places(nodes: list[tuple], shape: tuple) -> np.ndarray:
    """The position in ``nodes`` of every tree's nodes, else -1."""
    places = np.full((shape[0], 2 * shape[1]), -1, np.int32)
    for i, (tree, node, _) in enumerate(nodes):
        places[tree, node] = i
    return places


def _split_wide(rows: DataFrame, rule: Splitter, feature: np.ndarray, cut: np.ndarray, wide: list[tuple], level: int) -> Iterator[tuple]:
    """The best split of nodes with many rows: position, feature, cut, gain, and the weights and means of its sides."""
    places = _places(wide, feature.shape)
    trees = sorted({tree for tree, *_ in wide})
    size = rule.features * rule.bins

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, len(wide) * size))
        for batch in batches:
            key, x, y = unpacked(batch, rule.features)
            for tree in trees:
                place, weight = places[tree, _descend(feature[tree], cut[tree], x, level)], _bag(key, tree)
                kept = np.flatnonzero((place >= 0) & (weight > 0))
                if not len(kept):
                    continue
                first = place[kept].min()
                cells = (place[kept] - first).astype(np.int64) * size
                of_row = weight[kept].astype(np.float64)
                both = list(zip(sums, (of_row, of_row * y[kept])))
                for f in range(rule.features):
                    at = cells + (f * rule.bins + x[f, kept].astype(np.int64))
                    for part, of in both:
                        found = np.bincount(at, of)
                        part[first * size:first * size + len(found)] += found
        found = np.flatnonzero(sums[0].reshape(len(wide), -1).any(axis=1))
        for i in found:
            yield pa.RecordBatch.from_arrays([pa.array([i]), *(pa.array([part[i * size:(i + 1) * size].tolist()]) for part in sums)],
                                             ["place", "weight", "total"])

    def choose(table: pa.Table) -> pa.Table:
        i = table["place"][0].as_py()
        # sums are taken in a fixed order, so that reruns agree
        weight, total = (np.sort(np.stack([np.asarray(r) for r in table[c].to_pylist()]), axis=0).sum(axis=0).reshape(
            rule.features, 1, rule.bins) for c in ("weight", "total"))
        tree, node, _ = wide[i]
        by, at, gain = (part[0].item() for part in rule.best(np.array([node]), tree, lambda f: (weight[f], total[f])))
        sides = [slice(at + 1), slice(at + 1, None)] if by >= 0 else [slice(None)]
        weights, totals = (np.array([part[by, 0, side].sum() for side in sides]) for part in (weight, total))
        return pa.table({"place": [i], "feature": [by], "cut": [at], "gain": [gain], "weights": [weights.tolist()],
                         "means": [(totals / weights).tolist()]})

    summed = rows.mapInArrow(add_up, "place long, weight array<double>, total array<double>")
    found = summed.groupBy("place").applyInArrow(
        choose, "place long, feature long, cut long, gain double, weights array<double>, means array<double>").toArrow()
    yield from zip(*(column.to_pylist() for column in found.columns))


def _grow_branches(rows: DataFrame, rule: Splitter, feature: np.ndarray, cut: np.ndarray, branches: list[tuple], level: int) -> Iterator[tuple]:
    """Tree, splits and leaves of every branch whose rows fit in one task."""
    places = _places(branches, feature.shape)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, x, y = unpacked(batch, rule.features)
            for tree in range(len(feature)):
                place, weight = places[tree, _descend(feature[tree], cut[tree], x, level)], _bag(key, tree)
                kept = np.flatnonzero((place >= 0) & (weight > 0))
                if len(kept):
                    kept = kept[np.argsort(place[kept], kind="stable")]
                    starts = np.flatnonzero(np.diff(place[kept], prepend=-1))
                    parts = np.split(kept, starts[1:])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(place[kept[starts]], pa.int64()), pa.array([int(key[p[0]]) for p in parts]),
                         *(pa.array([of(p).tobytes() for p in parts], pa.binary()) for of in (
                             lambda p: x[:, p], lambda p: y[p].astype(np.float32), lambda p: weight[p]))],
                        ["block", "first", "x", "y", "weight"])

    def grow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables_by_block(batches):
            tree, root, _ = branches[table["block"][0].as_py()]
            y, weight = (np.frombuffer(b"".join(table[c].to_pylist()), kind) for c, kind in (("y", np.float32), ("weight", np.uint8)))
            x = np.concatenate([np.frombuffer(part, np.uint8).reshape(rule.features, -1) for part in table["x"].to_pylist()], axis=1)
            splits, leaves = rule.grow(x, y.astype(np.float64), weight.astype(np.float64), root, tree)
            yield pa.RecordBatch.from_arrays(
                [pa.array([tree]), *(pa.array([part.astype(kind)]) for part, kind in zip(
                    [*splits, *leaves], (np.int32, np.int32, np.int32, np.float32, np.int32, np.float64)))],
                ["tree", "node", "feature", "cut", "gain", "leaf", "value"])

    cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks = max(1, min(len(branches), max(cores, int(sum(weight for *_, weight in branches) // TASK_ROWS))))
    dealt = rows.mapInArrow(deal, "block long, first long, x binary, y binary, weight binary")
    grown = (dealt.repartitionById(tasks, F.pmod("block", F.lit(tasks)).cast("int")).sortWithinPartitions("block", "first")
             .mapInArrow(grow, "tree long, node array<int>, feature array<int>, cut array<int>, gain array<float>, leaf array<int>, value array<double>")
             .toArrow())
    for batch in grown.to_batches():
        parts = [column.flatten().to_numpy() for column in batch.columns[1:]]
        offsets = [column.offsets.to_numpy() - column.offsets[0].as_py() for column in batch.columns[1:]]
        for i, tree in enumerate(batch.column("tree").to_pylist()):
            yield tree, *(part[o[i]:o[i + 1]] for part, o in zip(parts, offsets))
