"""Regressors of redshift and out-of-fold prediction on shared folds.

Every fitter takes a training DataFrame (features as columns plus the
target) and returns a *model*: an object with ``predict(df) -> DataFrame``
that adds a ``pred`` column.  Least squares is solved exactly by a distributed
QR; forests live in :mod:`photoz.operators.forest`, boosted trees in
:mod:`photoz.operators.boosting`, the neural regressor in :mod:`photoz.operators.mlp`.

``cross_val_predict`` gives every row exactly one prediction per model, from
a model fitted without that row's fold.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .boosting import fit_boosted
from .features import standardize_columns
from .forest import ForestModel, fit_forest

TARGET = "redshift"


# ---------------------------------------------------------------- least squares

def _qr_blocks(cols, target):
    names = list(cols) + [target]

    def block(batches):
        r = None
        for pdf in batches:
            if pdf.empty:
                continue
            a = np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy(dtype=np.float64) for c in names])
            stacked = a if r is None else np.vstack([r, a])
            r = np.linalg.qr(stacked, mode="r")
        if r is not None:
            yield pd.DataFrame({"row": [x.tolist() for x in r]})
    return block


def _merge_blocks(batches):
    """Stack triangular factors of one partition and reduce them to one."""
    rows = [np.array(r, dtype=np.float64) for pdf in batches for r in pdf["row"]]
    if rows:
        r = np.linalg.qr(np.vstack(rows), mode="r")
        yield pd.DataFrame({"row": [x.tolist() for x in r]})


@dataclass
class LinearModel:
    features: tuple
    coef: np.ndarray
    intercept: float
    means: np.ndarray | None = None
    scales: np.ndarray | None = None

    def predict(self, df: DataFrame, out: str = "pred") -> DataFrame:
        expr = F.lit(float(self.intercept))
        for i, c in enumerate(self.features):
            x = F.col(c)
            if self.means is not None:
                x = (x - F.lit(float(self.means[i]))) / F.lit(float(self.scales[i]))
            expr = expr + F.lit(float(self.coef[i])) * x
        return df.withColumn(out, expr)


def fit_linear(train: DataFrame, features, target: str = TARGET, standardise: bool = True,
               merge_width: int = 64) -> LinearModel:
    """Ordinary least squares (with intercept, no penalty) by tall-skinny QR.

    Each partition reduces its rows to one small triangular factor of
    ``[1, X, y]`` inside a pandas batch; only those (p+2)-wide factors reach
    the driver, which finishes with one more QR and a triangular solve (with
    more than ``merge_width`` partitions, factors are first merged on
    ``merge_width`` executors, so the driver receives a bounded amount).  This
    is the numerically stable least-squares solution (no normal equations), so
    nearly collinear features such as magnitudes and their colours do not
    lose precision.  With ``standardise`` the features are first centred and
    scaled by the training rows' mean and population standard deviation.
    """
    features = tuple(features)
    means = scales = None
    data = train.select(*features, target)
    if standardise:
        data, means, scales = standardize_columns(data, features)
    blocks = data.mapInPandas(_qr_blocks(features, target), "row array<double>")
    if blocks.rdd.getNumPartitions() > merge_width:
        blocks = blocks.coalesce(merge_width).mapInPandas(_merge_blocks, "row array<double>")
    blocks = blocks.collect()
    if not blocks:
        raise ValueError("no training rows")
    stacked = np.array([b["row"] for b in blocks], dtype=np.float64)
    r = np.linalg.qr(stacked, mode="r")
    p = len(features) + 1
    sol, *_ = np.linalg.lstsq(r[:p, :p], r[:p, p], rcond=None)
    return LinearModel(features, sol[1:], float(sol[0]), means, scales)


# ---------------------------------------------------------------- trees

def feature_importances(model: ForestModel) -> list:
    """(feature, importance) pairs of a fitted forest or boosted model."""
    return list(zip(model.features, (float(v) for v in model.importance)))


# ---------------------------------------------------------------- out of fold

def side_by_side(spark: SparkSession, jobs: list[Callable[[], object]]) -> list:
    """The results of ``jobs`` in their order.

    They run at the same time: a fit takes many short steps that leave most of a cluster idle.
    """
    if not jobs:
        return []
    with ThreadPool(len(jobs)) as pool:
        return pool.map(lambda job: job(), map(inheritable_thread_target(spark), jobs), chunksize=1)


def cross_val_predict(folded: DataFrame, fitter, model_name: str, features, target: str = TARGET,
                      fold_col: str = "fold", key: str = "objid", train_filter=None,
                      score_filter=None) -> DataFrame:
    """Out-of-fold predictions: one row per scored row, from a model blind to its fold.

    ``train_filter`` / ``score_filter`` are optional boolean columns that
    restrict which rows train and which are scored (e.g. leaving hard
    galaxies out of training only).  Folds are read from ``fold_col``; the
    list of folds is the distinct values (at most k rows on the driver).
    """
    folds = sorted(r[0] for r in folded.select(fold_col).distinct().collect())

    def predicted(f) -> DataFrame:
        train = folded.where(F.col(fold_col) != f)
        if train_filter is not None:
            train = train.where(train_filter)
        test = folded.where(F.col(fold_col) == f)
        if score_filter is not None:
            test = test.where(score_filter)
        model = fitter(train)
        pred = model.predict(test.select(key, fold_col, target, *features))
        return pred.select(key, F.lit(model_name).alias("model"), F.col(fold_col).cast("int").alias("fold"), target, "pred")

    parts = side_by_side(folded.sparkSession, [partial(predicted, f) for f in folds])
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
