"""Dense global ranks, seeded shuffles, exact samples, folds and splits.

A window without ``PARTITION BY`` sorts everything in one task, and
``monotonically_increasing_id`` leaves gaps.  :func:`global_rank` instead
range-partitions on the sort key, materialises the sorted rows once (range
bounds are sampled, so a recomputation could move rows between partitions),
counts rows per partition, and adds each partition's offset to the row's
position inside it.  The only data brought to the driver is one count per
partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def _as_cols(order):
    return [F.col(c) if isinstance(c, str) else c for c in order]


def global_rank(df: DataFrame, order, rank_col: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 0..N-1 in ``order``, which must be a total order.

    The sort runs on ``num_partitions`` range partitions (default: the
    session's shuffle partition count), so no task holds more than its share.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = _as_cols(order)
    ordered = (df.repartitionByRange(n_parts, *cols)
                 .sortWithinPartitions(*cols)
                 .withColumn("_rk_pid", F.spark_partition_id())
                 .withColumn("_rk_pos", F.monotonically_increasing_id()
                             - F.shiftleft(F.col("_rk_pid").cast("long"), 33)))
    ordered = ordered.checkpoint(eager=True)
    counts = {r["_rk_pid"]: r["n"] for r in
              ordered.groupBy("_rk_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = [], 0
    for pid in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(pid, 0)
    if not offsets:
        return ordered.drop("_rk_pid", "_rk_pos").withColumn(rank_col, F.lit(None).cast("long"))
    offset_arr = F.array(*[F.lit(o).cast("long") for o in offsets])
    return (ordered
            .withColumn(rank_col, F.element_at(offset_arr, F.col("_rk_pid") + 1) + F.col("_rk_pos"))
            .drop("_rk_pid", "_rk_pos"))


def seeded_key(seed: int, key) -> Column:
    """A reproducible pseudo-random sort key: md5 of ``"<seed>:<key>"``.

    It depends only on the seed and the key value, never on row order or
    partitioning.
    """
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))


def seeded_rank(df: DataFrame, key: str, seed: int = 42, rank_col: str = "perm") -> DataFrame:
    """A seeded random permutation rank 0..N-1 over rows unique on ``key``."""
    return global_rank(df, [seeded_key(seed, key), F.col(key)], rank_col)


def sample_n(df: DataFrame, n: int, key: str, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, N)`` rows drawn uniformly without replacement.

    Rows must be unique on ``key``.  The draw is the first ``n`` rows of a
    seeded shuffle, so it is repeatable and independent of partitioning, and
    a smaller draw with the same seed lies inside a larger one.
    """
    ranked = seeded_rank(df, key, seed, "_sample_rank")
    return ranked.where(F.col("_sample_rank") < n).drop("_sample_rank")


def assign_folds(df: DataFrame, key: str, k: int = 3, seed: int = 42,
                 fold_col: str = "fold") -> DataFrame:
    """Shuffled K-fold labels whose sizes differ by at most one."""
    ranked = seeded_rank(df, key, seed, "_fold_rank")
    return ranked.withColumn(fold_col, (F.col("_fold_rank") % k).cast("int")).drop("_fold_rank")


def split(df: DataFrame, key: str, fractions=(0.7, 0.3), names=("train", "test"),
          seed: int = 42, split_col: str = "split") -> DataFrame:
    """Seeded split by fixed fractions.

    Split ``j`` takes seeded ranks in ``[round(N*c_(j-1)), round(N*c_j))`` where
    ``c`` are the cumulative fractions, so every count is the floor or ceiling
    of ``fraction * N`` and the counts sum to ``N``.
    """
    if len(fractions) != len(names):
        raise ValueError("one name per fraction")
    total = float(sum(fractions))
    ranked = seeded_rank(df, key, seed, "_split_rank")
    size = ranked.count()
    bounds, acc = [], 0.0
    for f in fractions:
        acc += f / total
        bounds.append(int(size * acc + 0.5))
    bounds[-1] = size
    expr = None
    for name, b in zip(names, bounds):
        cond = F.col("_split_rank") < b
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return ranked.withColumn(split_col, expr).drop("_split_rank")
