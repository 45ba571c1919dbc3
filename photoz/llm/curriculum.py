"""Mix sources to target weights that change in the course of training.

Each source has a schedule: its weight at some moments between the start (0) and
the end (1) of training, with straight lines between them.  The area under the
line is the source's share of the mix.  The words that a source has delivered by
a moment follow the same area, so inverting it tells when each word of
the source is due, and with it where each document belongs.  Sorting all
documents by these positions gives the training order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from photoz.operators.ranking import global_rank
from photoz.session import ship_package

BUCKET_ROWS = 10_000

Schedule = Sequence[tuple[float, float]]


class Demand:
    """The running integral of a schedule and its inverse."""

    def __init__(self, schedule: Schedule):
        self.times, self.weights = np.array(sorted(schedule), float).T
        steps = np.diff(self.times) * (self.weights[1:] + self.weights[:-1]) / 2
        self.areas = np.concatenate([[0.0], np.cumsum(steps)])
        self.total = float(self.areas[-1])

    def when(self, share: np.ndarray) -> np.ndarray:
        """The moment by which each ``share`` of the whole demand has been met."""
        area = np.clip(share, 0, 1) * self.total
        piece = np.clip(np.searchsorted(self.areas, area, "right") - 1, 0, len(self.times) - 2)
        rest, start = area - self.areas[piece], self.weights[piece]
        slope = (self.weights[piece + 1] - start) / (self.times[piece + 1] - self.times[piece])
        # start * t + slope * t**2 / 2 = rest, in the form that also holds for a slope of 0
        root = start + np.sqrt(np.maximum(start**2 + 2 * slope * rest, 0))
        return self.times[piece] + np.divide(2 * rest, root, out=np.zeros_like(rest), where=root > 0)


def share_out(budget: float, weights: Sequence[float], limits: Sequence[float]) -> list[float]:
    """Share ``budget`` by ``weights``; what is above a limit goes to the others by weight, until none is above."""
    targets, open_ = np.zeros(len(weights)), np.array(weights, float) > 0
    weights, limits = np.array(weights, float), np.array(limits, float)
    while open_.any():
        targets[open_] = (budget - targets[~open_].sum()) * weights[open_] / weights[open_].sum()
        above = open_ & (targets > limits)
        if not above.any():
            break
        targets[above] = limits[above]
        open_ &= ~above
    return targets.tolist()


def source_sizes(sized: DataFrame) -> list[tuple[str | None, int]]:
    """Sources by code point, null last, with their summed ``size``; as many rows as the mix has sources."""
    found = [(r["source"], r["size"]) for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()]
    return sorted(found, key=lambda s: (s[0] is None, s[0] or ""))


def place_in_training(sized: DataFrame, schedules: Mapping[str | None, Schedule], share: float = 1.5, most: float = 2,
                      seed: int = 42) -> DataFrame:
    """Decide how many words of each document the mix takes, and when.

    ``sized`` has ``doc_id, source, size`` and ``schedules`` a schedule per source
    (one without a schedule is left out).  The mix has ``share`` times the
    words of all documents, and takes each document ``most`` times at most.

    Within a source, documents come in a seeded order and start anew when all
    were taken; the last one is cut where the source's target is reached.  Returns
    one row per document and pass, and one with ``taken`` 0 for a document that is
    not taken: ``doc_id, source, size, source_size, target, pass, taken,
    position`` (from 0 to 1; null if nothing is taken).  Null sizes count as 0.
    """
    spark = sized.sparkSession
    ship_package(spark)
    sized = sized.select("doc_id", F.col("source").cast("string").alias("source"), F.coalesce("size", F.lit(0)).cast("long").alias("size"))
    sizes = source_sizes(sized)
    demands = [Demand(schedules.get(source, [(0, 0), (1, 0)])) for source, _ in sizes]
    targets = share_out(share * sum(size for _, size in sizes), [d.total for d in demands], [most * size for _, size in sizes])
    plan = spark.createDataFrame([(i, source, size, target) for i, ((source, size), target) in enumerate(zip(sizes, targets))],
                                 "number int, of string, source_size long, target double")

    # running sums per source: within buckets of a seeded order, which stay small however large the source is, and over their totals
    buckets = max(1, sized.count() // BUCKET_ROWS)
    at = ["number", "bucket"]
    dealt = (sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumn("order", F.xxhash64(F.lit(seed), "doc_id")).withColumn("bucket", F.pmod("order", F.lit(buckets))))
    totals = dealt.groupBy(*at).agg(F.sum("size").alias("words")).select(*at, (F.sum("words").over(
        Window.partitionBy("number").orderBy("bucket")) - F.col("words")).alias("before"))
    inside = F.sum("size").over(Window.partitionBy(*at).orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1))
    start = F.col("before") + F.coalesce(inside, F.lit(0))
    passes = dealt.join(totals, at).withColumn("start", start).withColumn(
        "pass", F.explode(F.sequence(F.lit(0), F.lit(max(int(np.ceil(most)) - 1, 0)))))
    due = F.col("start") + F.col("pass") * F.col("source_size")
    taken = F.greatest(F.least(F.floor("target") - due, "size"), F.lit(0)).cast("long")
    passes = passes.withColumn("due", F.try_divide(due, "target")).withColumn("taken", taken).where("taken > 0 or pass = 0")

    def moment(number: pd.Series, due: pd.Series) -> pd.Series:
        out = np.empty(len(due))
        for n in number.unique():
            out[number == n] = demands[n].when(due[number == n].to_numpy())
        return pd.Series(out)

    position = F.when(F.col("taken") > 0, F.pandas_udf(moment, "double")("number", F.coalesce("due", F.lit(0.0))))
    return passes.withColumn("position", position).select("doc_id", "source", "size", "source_size", "target", "pass", "taken", "position")


def training_order(placed: DataFrame) -> DataFrame:
    """Range-sort by position and number what the mix takes from 0 in ``place``; the rest comes last, without a number."""
    order = [F.col("position").asc_nulls_last(), "source", "doc_id", "pass", "size"]
    return global_rank(placed, order, "place").withColumn("place", F.when(F.col("taken") > 0, F.col("place")))


def mixed_texts(docs: DataFrame, placed: DataFrame) -> DataFrame:
    """The documents in training order with all their columns, repeated as often as the mix takes them.

    ``taken`` tells how many words of this copy belong to the mix and ``position`` where it comes.
    """
    copies = placed.where("taken > 0").select(F.col("doc_id").alias("_placed"), "taken", "position")
    plain = docs.select([c for c in docs.columns if c not in ("taken", "position")])
    return plain.join(copies, plain["doc_id"] == copies["_placed"]).drop("_placed").orderBy("position", "doc_id")
