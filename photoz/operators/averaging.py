"""Train a network on all rows of a table: blocks learn side by side and their weights are averaged.

Rows are dealt to blocks of about ``block_rows`` by a hash of their key.  In each
round every block starts from the common weights, makes one pass of mini-batches
with Adam over its own rows, and the new weights (and Adam's moments) are averaged
by row count.  Blocks do not depend on the cluster, and sums are taken in a
fixed order, so the same rows give the same network anywhere.

Rows never leave their task, which holds one block at a time.  Weights are summed
on the executors, in two steps where there are many; the driver receives one set per round.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root

LEAST_TASKS = 64
Weights = list[np.ndarray]


@dataclass
class Fitted:
    params: Weights
    rounds: int
    loss: float


def flat(params: Weights) -> np.ndarray:
    return np.concatenate([p.ravel() for p in params])


def unflat(values: np.ndarray, like: Weights) -> Weights:
    cuts = np.cumsum([p.size for p in like])[:-1]
    return [part.reshape(p.shape) for part, p in zip(np.split(values, cuts), like)]


def adam_step(params: Weights, first: Weights, second: Weights, grads: Weights, step: float, rate: float) -> None:
    """One update in place; ``step`` counts from 1."""
    for p, m, v, g in zip(params, first, second, grads):
        m += 0.1 * (g - m)
        v += 0.001 * (g * g - v)
        p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def tables_by_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by block, as one table per block."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        ids = batch.column("block").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(ids)) + 1).tolist(), len(ids)]
        for start, end in zip(cuts, cuts[1:]):
            if held and held[0].column("block")[0].as_py() != ids[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the totals of all rows in their order."""
    block, total = None, 0.0
    for batch in batches:
        for values in np.split(batch.column("total").flatten().to_numpy(), batch.num_rows) if batch.num_rows else ():
            total = total + values
            block = batch.column("block")[0].as_py() if block is None else block
    if block is not None:
        yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([total.tolist()])], ["block", "total"])


def _numbers(x: pa.Array) -> np.ndarray:
    return x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1)


def train(rows: DataFrame, params: Weights, losses: Callable[[Weights, np.ndarray, np.ndarray], np.ndarray],
          gradients: Callable[[Weights, np.ndarray, np.ndarray], Weights], *, block_rows: int, batch: int, rate: float,
          max_rounds: int, patience: int, seed: int, vary: Callable[[np.ndarray, np.random.Generator], np.ndarray] | None = None,
          unpack: Callable[[pa.Array], np.ndarray] = _numbers) -> Fitted:
    """Minimise the mean of ``losses`` over ``rows``: ``key``, ``x`` (an array), ``y`` and ``held``.

    Rows that are ``held`` only tell when to stop: after ``patience`` rounds without a
    lower loss on them the best weights so far are returned.  Without held rows all
    ``max_rounds`` are used.  ``vary`` may change each mini-batch at random.
    ``unpack`` turns a block's ``x`` into a matrix, so that rows can be kept in a smaller form.
    """
    count = rows.count()
    blocks = max(1, count // block_rows)
    # every task sends one set of weights a round, so there are far fewer tasks than blocks on large tables
    tasks = min(blocks, max(LEAST_TASKS, 4 * math.isqrt(blocks)))
    checkpoint_root(rows.sparkSession)
    dealt = rows.withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(blocks)))
    dealt = (dealt.repartitionById(tasks, F.pmod("block", F.lit(tasks)).cast("int")).sortWithinPartitions("block", "key")
             .select("block", "x", "y", "held").checkpoint(eager=True))
    size = sum(p.size for p in params)
    state = np.concatenate([flat(params), np.zeros(2 * size + 1)])  # weights, both moments, steps made
    best = Fitted(params, 0, float("inf"))
    since = 0

    def learn(state: np.ndarray, number: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, block = np.zeros(len(state) + 3), None
            for table in tables_by_block(batches):
                block = table["block"][0].as_py()
                x = unpack(pa.concat_arrays(table["x"].chunks))
                y, held = table["y"].to_numpy().astype(x.dtype), table["held"].to_numpy()
                now, first, second = (unflat(part.astype(x.dtype), params) for part in np.split(state[:-1], 3))
                watched = np.flatnonzero(held)
                for start in range(0, len(watched), batch):
                    some = watched[start:start + batch]
                    total[-2:] += losses(now, x[some], y[some]).sum(dtype=np.float64), len(some)
                draw, steps = np.random.default_rng([seed, number, block]), state[-1]
                order = draw.permutation(np.flatnonzero(~held))
                for start in range(0, len(order), batch):
                    some = order[start:start + batch]
                    steps += 1
                    seen = vary(x[some], draw) if vary else x[some]
                    adam_step(now, first, second, gradients(now, seen, y[some]), steps, rate)
                total[:-3] += len(order) * np.concatenate([flat(now), flat(first), flat(second), [steps]])
                total[-3] += len(order)
            if block is not None:
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([total.tolist()])], ["block", "total"])
        return run

    for number in range(max_rounds):
        parts = dealt.mapInArrow(learn(state, number), "block long, total array<double>")
        for adders in sorted({math.isqrt(tasks), 1} if tasks > 8 else {1} if tasks > 1 else {}, reverse=True):
            parts = (parts.repartitionById(adders, F.pmod("block", F.lit(adders)).cast("int")).sortWithinPartitions("block")
                     .mapInArrow(_add, parts.schema))
        summed = next(iter(parts.toArrow().to_batches()), None)
        if summed is None:
            break
        *total, learned, loss, held = summed.column("total").flatten().to_numpy()
        if held:
            if loss / held < best.loss - 1e-9:
                best, since = Fitted(unflat(state[:size], params), number, loss / held), 0
            else:
                since += 1
        if since >= patience or not learned:
            break
        state = np.array(total) / learned
        if not held:
            best = Fitted(unflat(state[:size], params), number + 1, float("nan"))
    return best
