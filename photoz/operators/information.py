"""Mutual information from nearest neighbours, which needs no bins.

Where two variables depend on each other, the nearest neighbours of a point in
both lie closer than their separate distributions suggest.  The estimate compares
the distance to the ``k``-th neighbour in both with the number of points within it
in each (Kraskov, Stoegbauer and Grassberger, 2004).

Neighbours are sought in seeded blocks of about ``BLOCK`` rows, side by side, and the
blocks' estimates are averaged by size: every row takes part, and work grows in
proportion to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

BLOCK = 2000


def block_information(x: np.ndarray, y: np.ndarray, k: int = 3) -> float:
    """The estimate for one block; not below 0, and 0 for ``k`` rows or fewer."""
    n = len(x)
    if n <= k:
        return 0.0
    draw = np.random.default_rng(n)
    spread = []
    for values in (x, y):
        scale = values.std() or 1.0
        spread.append(values / scale + 1e-10 * max(1.0, abs(values / scale).mean()) * draw.normal(size=n))  # parts equal values
    apart = np.maximum(*(np.abs(v[:, None] - v) for v in spread))
    reach = np.partition(apart, k, axis=1)[:, k]  # a point is its own nearest
    digamma = np.concatenate([[0.0], np.cumsum(1 / np.arange(1, n + 1))]) - np.euler_gamma  # of 1, 2, 3, ...
    total = digamma[k - 1] + digamma[n - 1]
    for values in spread:
        order = np.sort(values)
        inside = np.searchsorted(order, values + reach, "left") - np.searchsorted(order, values - reach, "right")
        total -= digamma[np.maximum(inside, 1) - 1].mean()
    return max(float(total), 0.0)


def nearest_neighbour_information(rows: DataFrame, features: Sequence[str], target: str, key: str, k: int = 3) -> DataFrame:
    """``feature, mi`` in nats for each of ``features`` with ``target``; rows must be complete."""
    ship_package(rows.sparkSession)
    blocks = max(1, round(rows.count() / BLOCK))

    def estimate(block: pd.DataFrame) -> pd.DataFrame:
        y = block[target].to_numpy(float)
        return pd.DataFrame({"feature": list(features), "n": len(block),
                             "mi": [block_information(block[f].to_numpy(float), y, k) for f in features]})

    dealt = rows.select(key, *features, target).withColumn("_block", F.pmod(F.xxhash64(key), F.lit(blocks)))
    found = dealt.groupBy("_block").applyInPandas(estimate, "feature string, n long, mi double")
    return found.groupBy("feature").agg((F.sum(F.col("mi") * F.col("n")) / F.sum("n")).alias("mi"))
