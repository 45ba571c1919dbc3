"""Exact grouped percentiles by counting in narrowing ranges of values.

Spark's ``median``/``percentile`` aggregates keep every distinct value of a
group in one buffer.  Here each wanted rank has a range of values that holds it.
While a range holds more than ``gather`` values, its values are counted in equal
bins and the range shrinks to the bin with the rank.  Nothing is sorted or collected
until a range is down to ``gather`` values, so a group may be of any size, and
only counts are shuffled.  Percentiles interpolate linearly between
order statistics (rank ``p * (n - 1)``), so ``p = 0.5`` is the median with the
middle mean for even counts.  NULL and NaN values are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import checkpoint_root

GATHER = 50_000
BINS = 1000
SMALL_ROWS = 50_000


def join_groups(rows: DataFrame, groups: DataFrame, keys, count: int | None = None) -> DataFrame:
    """Add the columns of ``groups`` by its keys, where NULL is a group like any other.

    Groups may hold very many rows each, so a table of at most ``SMALL_ROWS`` groups is sent to
    the rows instead of shuffling them; ``count`` is its number of rows, if known.
    """
    keys = list(keys)
    count = groups.count() if count is None else count
    right = groups.select(*[F.col(k).alias(f"_key_{k}") for k in keys], *[c for c in groups.columns if c not in keys])
    same = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys]
    return rows.join(F.broadcast(right) if count <= SMALL_ROWS else right, same).drop(*[f"_key_{k}" for k in keys])


def _narrowed(vals: DataFrame, ranks: DataFrame, keys: list[str], count: int) -> DataFrame:
    """``ranks`` with each range cut down to the bin that holds its rank."""
    ranges = ranks.select(*keys, "_lo", "_hi").distinct()
    v, lo, hi = F.col("_v"), F.col("_lo"), F.col("_hi")
    width = hi / 2 - lo / 2
    inner = F.when(width < float("inf"), F.least(F.floor((v / 2 - lo / 2) / width * BINS), F.lit(BINS - 1))).otherwise(0)
    bin_ = F.when(v == lo, -1).when(v == hi, BINS).otherwise(inner)  # ends have bins of their own, so ranges always shrink
    counted = (join_groups(vals, ranges, keys, count).where((v >= lo) & (v <= hi)).groupBy(*keys, "_lo", "_hi", bin_.alias("_bin"))
               .agg(F.count("*").alias("_in"), F.min("_v").alias("_from"), F.max("_v").alias("_to")))
    upto = F.sum("_in").over(Window.partitionBy(*keys, "_lo", "_hi").orderBy("_bin"))
    bins = counted.withColumn("_before", upto - F.col("_in")).withColumnsRenamed({"_lo": "_l", "_hi": "_h"})
    at = F.col("_rank") - F.col("_below")
    held = join_groups(ranks.drop("_inside"), bins, keys, count * BINS).where(
        (F.col("_l") == lo) & (F.col("_h") == hi) & (at >= F.col("_before")) & (at < F.col("_before") + F.col("_in")))
    return held.select(*keys, "_n", "_rank", (F.col("_below") + F.col("_before")).alias("_below"), F.col("_in").alias("_inside"),
                       F.col("_from").alias("_lo"), F.col("_to").alias("_hi"))


def exact_percentiles(df: DataFrame, keys, value: str, probs=(0.5,), names=None, gather: int = GATHER) -> DataFrame:
    """One row per group: ``keys`` plus one column per probability.

    ``names`` default to ``p0, p1, ...``.  Groups with no valid values are
    absent; add them back with a join where a NULL is wanted.
    """
    keys = list(keys)
    names = list(names) if names else [f"p{i}" for i in range(len(probs))]
    if not keys:
        return exact_percentiles(df.withColumn("_all", F.lit(0)), ["_all"], value, probs, names, gather).drop("_all")
    checkpoint_root(df.sparkSession)
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    place = [(F.col("_n") - 1) * F.lit(float(p)) for p in probs]
    sizes = vals.groupBy(*keys).agg(F.count("*").alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    if (sizes.agg(F.max("_n")).first()[0] or 0) <= gather:  # every group is a range that is small enough
        whole = vals.groupBy(*keys).agg(F.array_sort(F.collect_list("_v")).alias("_a"), F.count("*").alias("_n"))
        low, high = ([F.get("_a", f(h).cast("int")) for h in place] for f in (F.floor, F.ceil))
        return whole.select(*keys, *[(a + (h - F.floor(h)) * (b - a)).alias(name) for a, b, h, name in zip(low, high, place, names)])
    wanted = F.array_distinct(F.array(*[f(h) for h in place for f in (F.floor, F.ceil)]))
    ranks = sizes.select("*", F.explode(wanted).alias("_rank"), F.lit(0).cast("long").alias("_below"), F.col("_n").alias("_inside"))
    while True:
        ranks = ranks.checkpoint()
        wide = F.when(F.col("_lo") < F.col("_hi"), F.col("_inside"))
        count, largest = ranks.agg(F.count("*"), F.max(wide)).first()
        if (largest or 0) <= gather:
            break
        ranks = _narrowed(vals, ranks, keys, count)
    ranges = ranks.where("_lo < _hi").select(*keys, "_lo", "_hi").distinct()
    lists = (join_groups(vals, ranges, keys, count).where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
             .groupBy(*keys, F.col("_lo").alias("_l"), F.col("_hi").alias("_h")).agg(F.array_sort(F.collect_list("_v")).alias("_a")))
    at = F.get("_a", (F.col("_rank") - F.col("_below")).cast("int"))
    found = (join_groups(ranks, lists, keys, count).where("_l = _lo and _h = _hi").select(*keys, "_n", "_rank", at.alias("_x"))
             .union(ranks.where("_lo = _hi").select(*keys, "_n", "_rank", "_lo")))
    outs = []
    for h, name in zip(place, names):
        low, high = (F.max(F.when(F.col("_rank") == f(h), F.col("_x"))) for f in (F.floor, F.ceil))
        outs.append((low + F.max(h - F.floor(h)) * (high - low)).alias(name))
    return found.groupBy(*keys).agg(*outs)


def exact_median(df: DataFrame, keys, value: str, name: str = "median", gather: int = GATHER) -> DataFrame:
    """Exact grouped median (middle mean for even counts)."""
    return exact_percentiles(df, keys, value, (0.5,), (name,), gather)
