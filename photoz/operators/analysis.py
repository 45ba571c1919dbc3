"""Distribution and dependence summaries as tables: histograms, hexbins,
pair densities, correlations, standardised mean differences and mutual
information.  Every summary is one or two aggregations with map-side partial
aggregation; only fixed-size results (bins, feature pairs) reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def histogram(df: DataFrame, value: str, bins: int, lo: float, hi: float, by=(),
              lo_col=None, hi_col=None) -> DataFrame:
    """Equal-width histogram per group, every bin present (empty bins count 0).

    Bin ``i`` covers ``[lo + i*w, lo + (i+1)*w)``; the last bin also holds
    ``hi`` (equal bounds put it in bin 0, without a density); values outside are not counted.  ``density = count / (n_in_range * w)``.
    ``lo_col``/``hi_col`` name per-group bound columns of ``df`` instead of
    fixed bounds.
    """
    by = list(by)
    lo_c = F.col(lo_col) if lo_col else F.lit(float(lo))
    hi_c = F.col(hi_col) if hi_col else F.lit(float(hi))
    width = (hi_c - lo_c) / F.lit(float(bins))
    v = F.col(value)
    b = F.when((v == hi_c) & (width > 0), F.lit(bins - 1)).otherwise(F.coalesce(F.floor(F.try_divide(v - lo_c, width)), F.lit(0)).cast("int"))
    bounds = [lo_col, hi_col] if lo_col else []
    rows = (df.where(v.isNotNull() & ~F.isnan(v) & (v >= lo_c) & (v <= hi_c))
              .select(*by, *bounds, b.alias("bin")))
    counts = rows.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("count"))
    groups = df.select(*by, *bounds).distinct() if (by or bounds) else df.sparkSession.range(1).select()
    spine = groups.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    full = spine.join(counts, [*by, "bin"], "left").fillna(0, ["count"])
    totals = counts.groupBy(*by).agg(F.sum("count").alias("_n_in"))
    if by:
        full = full.join(totals, by, "left")
    else:
        full = full.withColumn("_k", F.lit(1)).join(totals.withColumn("_k", F.lit(1)), "_k", "left").drop("_k")
    return full.select(
        *by, "bin",
        (lo_c + F.col("bin") * width).alias("lo"),
        (lo_c + (F.col("bin") + 1) * width).alias("hi"),
        F.col("count").cast("long").alias("count"),
        F.try_divide(F.col("count"), F.col("_n_in") * width).alias("density"))


def correlation_long(df: DataFrame, cols, pairs, symmetric: bool = False, diagonal=None) -> DataFrame:
    """Pearson r for the given column pairs in one aggregation pass.

    Returns (a, b, r) rows; r is NULL when either column is constant.  Every
    pair is an aggregate of its own over the same rows, so no row is copied and
    each partition ships one small buffer.  With ``symmetric`` each pair is also
    returned as (b, a); ``diagonal`` is a value emitted as (c, c) for every
    column in ``cols``.
    """
    pairs = list(pairs)
    used = sorted({c for pair in pairs for c in pair})
    wide = df.select(*[F.col(c).cast("double").alias(c) for c in used]).agg(
        *[F.stddev_pop(c).alias(f"sd_{c}") for c in used],
        *[F.corr(a, b).alias(f"r_{i}") for i, (a, b) in enumerate(pairs)])
    r = wide.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"),
                 F.when((F.col(f"sd_{a}") > 0) & (F.col(f"sd_{b}") > 0), F.col(f"r_{i}")).alias("r"))
        for i, (a, b) in enumerate(pairs)])))
    if symmetric:
        r = r.unionByName(r.select(F.col("b").alias("a"), F.col("a").alias("b"), "r"))
    if diagonal is not None:
        spark = df.sparkSession
        diag = spark.createDataFrame([(c, c, float(diagonal)) for c in cols], "a string, b string, r double")
        r = r.unionByName(diag)
    return r


SQRT_2PI = math.sqrt(2.0 * math.pi)


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per value of ``col`` (NULL included) and each value's share of all rows."""
    from pyspark.sql.window import Window
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.withColumn("share", F.col("n") / total)
