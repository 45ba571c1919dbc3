"""Gradient-boosted regression trees that learn from blocks of rows side by side.

Boosting takes hundreds of steps that each need the one before, so steps over the
whole table would leave a cluster waiting for most of the time.  Rows are dealt
to blocks by a hash of their key instead.  Each block boosts trees on its own rows
in one task and stops by its own held-back rows; the prediction is the mean of
all blocks.  Every row teaches one block, and there are at most ``MOST_BLOCKS``
of them, so predicting a row takes the same time however many rows were learned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .averaging import tables_by_block
from .forest import ForestModel, Splitter, binned, full_depth, unpacked

BLOCK_ROWS = 1 << 14
MOST_BLOCKS = 16


def boost(x: np.ndarray, y: np.ndarray, held: np.ndarray, rule: Splitter, max_iter: int, rate: float,
          least: float, tol: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features and cuts by tree and node, values by tree and leaf, and the gain of each feature.

    Boosting stops once the squared error of ``held`` rows falls by less than ``tol`` of itself, or of ``least``.
    """
    full, n = 1 << rule.depth, len(y)
    flat, left, learns = x.ravel(), y.copy(), ~held if held.any() and not held.all() else np.ones(n, bool)
    seen, weight = np.ascontiguousarray(x[:, learns]), np.ones(learns.sum())
    trees, gains, best = [], np.zeros(rule.features), np.inf
    for number in range(max_iter):
        feature, cut, value = np.full(full, -1, np.int16), np.full(full, 255, np.uint8), np.zeros(full)
        (nodes, by, at, gain), (ends, means) = rule.grow(seen, left[learns], weight, 1, number)
        nodes, by = nodes.astype(int), by.astype(int)
        feature[nodes], cut[nodes] = by, at
        # the first tree counts in full, and later ones go along the slope of the squared error
        value[ends - full] = means * (2 * rate if number else 1)
        left -= value[full_depth(np.maximum(feature, 0).astype(np.int64) * n, cut, flat, n) - full]
        if not learns.all():
            error = np.mean(left[~learns] ** 2)
            if trees and best - error < tol * max(error, least):
                break
            best = error
        np.add.at(gains, by, gain)
        trees.append((feature, cut, value))
        if not len(nodes):
            break
    return *(np.stack(part) for part in zip(*trees)), gains


def fit_boosted(train: DataFrame, features, target: str = "redshift", max_iter: int = 300, rate: float = 0.1,
                max_bins: int = 255, max_depth: int = 5, validation_fraction: float = 0.1, tol: float = 0.001,
                seed: int = 42, key: str = "objid", block_rows: int = BLOCK_ROWS) -> ForestModel:
    """Gradient-boosted trees on features binned to ``max_bins`` values, with early stopping.

    A seeded ``validation_fraction`` of the training rows (chosen by a hash of
    ``key``, so independent of partitioning) is held back; boosting stops once
    its error no longer improves by ``tol``.
    """
    features = tuple(features)
    data = binned(train, features, target, max_bins, seed, key)
    blocks = min(MOST_BLOCKS, max(1, data.count // block_rows))
    rule = Splitter(len(features), max_bins, max_depth, 1, len(features), seed)
    least = 0.01 / data.scale**2

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables_by_block(batches):
            keys, x, y = unpacked(table.combine_chunks().to_batches()[0], rule.features)
            held = np.abs(keys) % 1000 < int(validation_fraction * 1000)
            parts = boost(x, y, held, rule, max_iter, rate, least, tol)
            yield pa.RecordBatch.from_arrays(
                [table["block"].chunk(0)[:1], *(pa.array([part.ravel().astype(float)]) for part in parts)], ["block", "feature", "cut", "value", "gain"])

    dealt = data.rows.withColumn("block", F.pmod(F.xxhash64(F.lit(seed + 1), "key"), F.lit(blocks)))
    fitted = (dealt.repartitionById(blocks, F.col("block").cast("int")).sortWithinPartitions("block", "key", "y", "x")
              .mapInArrow(learn, "block long, feature array<double>, cut array<double>, value array<double>, gain array<double>")
              .toArrow().sort_by("block"))
    feature, cut, value = (np.concatenate([np.asarray(r) for r in fitted[c].to_pylist()]).reshape(-1, 1 << max_depth)
                           for c in ("feature", "cut", "value"))
    gains = np.sum(fitted["gain"].to_pylist(), axis=0)
    # a forest's prediction is the mean of its trees, a block's is their sum
    value = value * data.scale * len(value) / fitted.num_rows + data.mean
    return ForestModel(features, data.edges, feature.astype(np.int16), cut.astype(np.uint8), value, gains / max(gains.sum(), 1e-300))
