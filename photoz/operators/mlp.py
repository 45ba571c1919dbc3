"""A multilayer perceptron regressor trained data-parallel on Spark.

MLlib has no neural regressor.  Blocks of rows learn side by side and their
weights are averaged after each pass (:mod:`photoz.operators.averaging`).

Inputs and the target are standardised on the training rows, so the
network starts near the mean redshift; predictions are scaled back.

A seeded share of the training rows, chosen by a hash of the key, is held
back; training stops after ``patience`` rounds without improvement, keeping the
best weights.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import averaging
from .features import apply_scaler, fit_scaler


def init_params(sizes, seed: int):
    rng = np.random.default_rng(seed)
    params = []
    for a, b in zip(sizes[:-1], sizes[1:]):
        bound = np.sqrt(6.0 / (a + b))
        params.append(rng.uniform(-bound, bound, size=(a, b)))
        params.append(np.zeros(b))
    return params


def forward(params, x):
    """Activations of every layer (ReLU hidden layers, linear output)."""
    acts = [x]
    h = x
    n_layers = len(params) // 2
    for i in range(n_layers):
        h = h @ params[2 * i] + params[2 * i + 1]
        if i < n_layers - 1:
            h = np.maximum(h, 0.0)
        acts.append(h)
    return acts


def _logsumexp(a, axis=1):
    m = a.max(axis=axis, keepdims=True)
    return (m + np.log(np.exp(a - m).sum(axis=axis, keepdims=True)))[:, 0]


def mixture_parts(out, k: int):
    """Network outputs to mixture weights (softmax), means and widths (softplus + 1e-4)."""
    a, mu, s = out[:, :k], out[:, k:2 * k], out[:, 2 * k:3 * k]
    log_pi = a - _logsumexp(a)[:, None]
    sigma = np.logaddexp(0.0, s) + 1e-4
    return log_pi, mu, sigma, s


def output_loss(out, y, loss: str, k: int):
    """Per-row loss and its gradient with respect to the network outputs.

    ``mse``: half the squared error of a single output.  ``mdn``: negative
    log-likelihood of ``y`` under a ``k``-component Gaussian mixture.
    """
    if loss == "mse":
        diff = out[:, 0] - y
        return 0.5 * diff ** 2, diff[:, None]
    log_pi, mu, sigma, s = mixture_parts(out, k)
    z = (y[:, None] - mu) / sigma
    lw = log_pi - 0.5 * math.log(2 * math.pi) - np.log(sigma) - 0.5 * z ** 2
    lse = _logsumexp(lw)
    gamma = np.exp(lw - lse[:, None])
    d_a = np.exp(log_pi) - gamma
    d_mu = -gamma * z / sigma
    d_sigma = gamma * (1.0 - z ** 2) / sigma
    d_s = d_sigma / (1.0 + np.exp(-s))
    return -lse, np.concatenate([d_a, d_mu, d_s], axis=1)


def gradients(params, x, y, l2: float, loss: str = "mse", k: int = 1):
    """Gradients of the mean loss plus ``l2 / 2 * sum(W^2) / n``."""
    acts = forward(params, x)
    n = len(x)
    delta = output_loss(acts[-1], y, loss, k)[1] / n
    grads = [None] * len(params)
    n_layers = len(params) // 2
    for i in reversed(range(n_layers)):
        w = params[2 * i]
        grads[2 * i] = acts[i].T @ delta + l2 * w / n
        grads[2 * i + 1] = delta.sum(axis=0)
        if i > 0:
            delta = (delta @ w.T) * (acts[i] > 0)
    return grads


@dataclass
class MLPModel:
    features: tuple
    params: list
    means: np.ndarray
    scales: np.ndarray
    y_mean: float = 0.0
    y_scale: float = 1.0
    rounds: int = 0
    best_val: float = float("nan")
    loss: str = "mse"
    k: int = 1

    def predict_array(self, x: np.ndarray) -> np.ndarray:
        z = (x - self.means) / self.scales
        return forward(self.params, z)[-1][:, 0] * self.y_scale + self.y_mean

    def mixture_array(self, x: np.ndarray) -> np.ndarray:
        """Raw mixture rows: k weights, k means and k widths in target units."""
        z = (x - self.means) / self.scales
        log_pi, mu, sigma, _ = mixture_parts(forward(self.params, z)[-1], self.k)
        return np.concatenate([np.exp(log_pi), mu * self.y_scale + self.y_mean, sigma * self.y_scale], axis=1)

    def predict(self, df: DataFrame, out: str = "pred") -> DataFrame:
        model = self

        @F.pandas_udf(T.DoubleType())
        def score(*cols: pd.Series) -> pd.Series:
            x = np.column_stack([c.to_numpy(dtype=np.float64) for c in cols])
            return pd.Series(model.predict_array(x))

        return df.withColumn(out, score(*[F.col(c) for c in self.features]))


def fit_mlp(train: DataFrame, features, target: str = "redshift", layers=(128, 64, 32), l2: float = 1e-4,
            batch: int = 1024, rate: float = 1e-3, max_epochs: int = 100, patience: int = 12,
            validation_fraction: float = 0.1, seed: int = 42, key: str = "objid",
            batches_per_block: int = 8, loss: str = "mse", k: int = 1) -> MLPModel:
    """Fit a standardised MLP of ``target``; see the module notes for the scheme.

    ``loss='mdn'`` trains a ``k``-component mixture-density output instead of
    a single regression output.
    """
    features = tuple(features)
    means, scales = fit_scaler(train, features)
    (y_mean,), (y_scale,) = fit_scaler(train, [target])
    held = (F.abs(F.xxhash64(F.lit(seed + 1), F.col(key))) % 1000) < int(validation_fraction * 1000)
    data = apply_scaler(train.select(key, *features, target), [*features, target], [*means, y_mean], [*scales, y_scale])
    # single precision halves the time of a pass, and averaged weights stay in double
    rows = data.select(F.col(key).alias("key"), F.array(*features).cast("array<float>").alias("x"), F.col(target).alias("y"), held.alias("held"))

    def losses(params, x, y):
        return output_loss(forward(params, x)[-1], y, loss, k)[0]

    def slopes(params, x, y):
        return gradients(params, x, y, l2, loss, k)

    start = init_params([len(features), *layers, 3 * k if loss == "mdn" else 1], seed)
    fitted = averaging.train(rows, start, losses, slopes, block_rows=batch * batches_per_block, batch=batch, rate=rate,
                             max_rounds=max_epochs, patience=patience, seed=seed)
    return MLPModel(features, fitted.params, means, scales, float(y_mean), float(y_scale), fitted.rounds, float(fitted.loss),
                    loss, k)
