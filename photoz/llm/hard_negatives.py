"""Hard negatives for anchor vectors: candidates of another label that score almost as high as a positive.

All rows are scored against a set of anchors, in tiles.  A tile of whole-number
scores comes from Strassen's multiplication, whose additions are exact.  Each
task keeps only a short heap per anchor while it streams its candidates; the
heaps of all tasks merge into the final ones.  Negatives need the scores of the
positives, so candidates are scored twice: first for the positives, then for
the window below each of them.

Anchors travel to the tasks in parts of at most ``PART_VALUES`` vector components,
with one pass over the candidates per part, so neither the driver nor a task
ever holds more than one part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from photoz.llm.storage import Tables
from photoz.session import ship_package

LEAF = 32
TILE_ANCHORS, TILE_CANDIDATES = 256, 2048
PART_VALUES = 2_000_000
LOWEST = np.iinfo(np.int64).min


def _leaf_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Plain product; through floating point, which is much faster, where every sum stays below 2**53."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2.0**53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def strassen(a: np.ndarray, b: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """The product of two int64 matrices by seven half-sized products, down to sides of ``leaf``.

    Odd sides are padded with zeros.  Sums wrap at 64 bits, so the result is exact
    whenever it fits in 64 bits, whatever the steps on the way.
    """
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= leaf:
        return _leaf_product(a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    p1 = strassen(a11 + a22, b11 + b22, leaf)
    p2 = strassen(a21 + a22, b11, leaf)
    p3 = strassen(a11, b12 - b22, leaf)
    p4 = strassen(a22, b21 - b11, leaf)
    p5 = strassen(a11 + a12, b22, leaf)
    p6 = strassen(a21 - a11, b11 + b12, leaf)
    p7 = strassen(a12 - a22, b21 + b22, leaf)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:rows, :columns]


class Vectors(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray

    def part(self, start: int, size: int) -> Vectors:
        return Vectors(*(v[start:start + size] for v in self))


def _vectors(batch: pa.RecordBatch | pa.Table, width: int) -> Vectors:
    values = batch.column("vector")
    values = (values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values).flatten()
    return Vectors(batch.column("id").to_numpy(), batch.column("label").to_numpy(), values.to_numpy(zero_copy_only=False).reshape(-1, width))


class Heaps:
    """For each row the ``size`` best candidates so far: highest score first, then smallest id."""

    def __init__(self, rows: int, size: int):
        self.size = size
        self.row, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))
        self.worst = np.full(rows, LOWEST)

    def push(self, rows: np.ndarray, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        """Offer candidates ``ids`` to the heaps ``rows``, where ``allowed``."""
        scores = np.where(allowed, scores, LOWEST)
        least = self.worst[rows]
        if scores.shape[1] > self.size:
            least = np.maximum(least, np.partition(scores, -self.size, axis=1)[:, -self.size])
        at, column = np.nonzero((scores >= least[:, None]) & allowed)
        row = np.concatenate([self.row, rows[at]])
        score = np.concatenate([self.score, scores[at, column]])
        known = np.concatenate([self.id, ids[column]])
        order = np.lexsort((known, ~score, row))
        row = row[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        best = order[place < self.size]
        self.row, self.score, self.id = row[place < self.size], score[best], known[best]
        full = place == self.size - 1
        self.worst[row[full]] = score[order[full]]


def _best(df: DataFrame, by: list[str], size: int) -> DataFrame:
    """Merge heaps: the ``size`` best rows of each group with their rank from 1."""
    order = Window.partitionBy(*by).orderBy(F.col("score").desc(), "id")
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def _scan(candidates: DataFrame, anchors: Vectors, rows: int, size: int,
          offer: Callable[[Heaps, slice, np.ndarray, Vectors], None]) -> DataFrame:
    """Stream all candidates past the anchors; ``offer(heaps, tile, scores, candidates)`` fills ``rows`` heaps."""
    width = anchors.values.shape[1]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = Heaps(rows, size)
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_CANDIDATES):
                some = _vectors(batch.slice(start, TILE_CANDIDATES), width)
                for first in range(0, len(anchors.ids), TILE_ANCHORS):
                    tile = slice(first, first + TILE_ANCHORS)
                    offer(heaps, tile, strassen(anchors.values[tile], some.values.T), some)
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (heaps.row, heaps.score, heaps.id)], ["row", "score", "id"])

    return candidates.mapInArrow(run, "row long, score long, id long")


def _mine_part(candidates: DataFrame, anchors: Vectors, positives: int, negatives: int, percent: int) -> DataFrame:
    """Hard negatives of one part of the anchors."""
    def offer_positives(heaps: Heaps, tile: slice, scores: np.ndarray, some: Vectors) -> None:
        allowed = (anchors.labels[tile, None] == some.labels) & (anchors.ids[tile, None] != some.ids)
        heaps.push(np.arange(len(anchors.ids))[tile], scores, allowed, some.ids)

    found = _best(_scan(candidates, anchors, len(anchors.ids), positives, offer_positives), ["row"], positives)
    pairs = found.orderBy("row", "rank").toArrow()
    anchor, high, positive = (pairs.column(c).to_numpy() for c in ("row", "score", "id"))
    low = -(-high * percent // 100)

    def offer_negatives(heaps: Heaps, tile: slice, scores: np.ndarray, some: Vectors) -> None:
        rows = np.arange(*np.searchsorted(anchor, [tile.start, tile.stop]))
        scores = scores[anchor[rows] - tile.start]
        allowed = anchors.labels[anchor[rows], None] != some.labels
        allowed &= (scores >= low[rows, None]) & (scores <= high[rows, None])
        heaps.push(rows, scores, allowed, some.ids)

    mined = _best(_scan(candidates, anchors, len(anchor), negatives, offer_negatives), ["row"], negatives)
    named = candidates.sparkSession.createDataFrame(pa.table({
        "row": np.arange(len(anchor)), "anchor_id": anchors.ids[anchor], "positive_id": positive, "positive_score": high}))
    return mined.join(named, "row").select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                                           F.col("score").alias("negative_score"))


def mine_hard_negatives(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, the best rows of other labels
    that score between ``percent`` of the positive's score and all of it.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``, an array of whole numbers; the condition
    ``anchors`` picks the anchors among them.  Scores are inner products, ties go
    to the smaller id.  Rows with a null id, label, vector or component take no part,
    empty vectors neither, and vectors of different lengths are not compared.  Rows
    that repeat an id are rows of their own, but not each other's partners.

    Returns one row per anchor, positive and ``rank`` from 1; an anchor without
    positives and a positive without negatives give none.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    tables = Tables(spark, "hard_negatives")
    whole = vectors.where("vec_id is not null and label is not null and size(vector) > 0").where(F.forall("vector", F.isnotnull))
    rows = tables.save(whole.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                                    F.col("vector").cast("array<long>").alias("vector"), F.expr(anchors).alias("anchor")), "rows")
    result = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for width, count in rows.where("anchor").groupBy(F.size("vector")).count().collect():
        candidates = rows.where(F.size("vector") == width)
        parts = -(-count * width // PART_VALUES)
        for part in range(parts):
            chosen = candidates.where("anchor").where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).orderBy("id")
            some = _vectors(chosen.select("id", "label", "vector").toArrow(), width)
            mined = _mine_part(candidates.drop("anchor"), some, positives, negatives, percent)
            result = result.union(tables.save(mined, f"mined_{width}_{part}"))
    return result
