"""Feature and hard-set analysis jobs: correlations, standardised mean
differences, group medians, contrast histograms, hexbins, pair densities and
mutual information.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ..functions.columns import FEATURES, present
from ..operators.analysis import correlation_long, histogram
from ..operators.metrics import hard_flag
from ..operators.information import nearest_neighbour_information
from ..operators.quantiles import exact_percentiles
from .catalog import frozen_catalog
from .common import table
from .features import training_table

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _rank_by_abs(df: DataFrame, value: str, name: str, rank_col: str = "rank") -> DataFrame:
    # The ranked table has one row per feature or column (tens of rows), so a
    # single ordered window is bounded.
    w = Window.orderBy(F.col(value).isNull(), F.abs(F.col(value)).desc(), F.col(name))
    return df.withColumn(rank_col, F.row_number().over(w).cast("int"))


def redshift_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of each training feature with redshift, ranked by |r|."""
    train = training_table(spark, data_dir)
    r = correlation_long(train, FEATURES, [(f, "redshift") for f in FEATURES])
    return _rank_by_abs(r.select(F.col("a").alias("feature"), "r"), "r", "feature")


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """|r| for every ordered pair of training features; 1 on the diagonal."""
    train = training_table(spark, data_dir)
    pairs = [(a, b) for i, a in enumerate(FEATURES) for b in FEATURES[i + 1:]]
    r = correlation_long(train, FEATURES, pairs, symmetric=True, diagonal=1.0)
    return r.select(F.col("a").alias("feature_a"), F.col("b").alias("feature_b"), F.abs("r").alias("abs_r"))


def hard_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows with stored predictions, flagged hard when every model is an outlier."""
    oof = table(spark, data_dir, "oof_predictions")
    flags = oof.select("objid", hard_flag().alias("hard"))
    return frozen_catalog(spark, data_dir).join(flags, "objid")


def _numeric_columns(df: DataFrame, skip) -> list:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC) and f.name not in skip]


def hard_set_smd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised mean difference of hard against normal galaxies per numeric column."""
    pop = hard_population(spark, data_dir)
    cols = _numeric_columns(pop, {"objid", "idx", "perm"})
    # Wide decimals (spectrum ids near 2^63) differ in digits a double cannot
    # hold, so they are shifted by their minimum in exact decimal arithmetic
    # first; the difference of means and the deviation do not change.
    decimals = [c for c in cols if isinstance(pop.schema[c].dataType, T.DecimalType)]
    shifts = pop.agg(*[F.min(c).alias(c) for c in decimals]).first() if decimals else {}
    aggs = []
    for c in cols:
        shift = shifts[c] if c in decimals and shifts[c] is not None else None
        v = (F.col(c) - F.lit(shift)).cast("double") if shift is not None else F.col(c).cast("double")
        v = F.when(~F.isnan(v), v)
        base = F.lit(float(shift)) if shift is not None else F.lit(0.0)
        aggs += [(base + F.avg(F.when(F.col("hard"), v))).alias(f"h_{c}"),
                 (base + F.avg(F.when(~F.col("hard"), v))).alias(f"m_{c}"),
                 F.stddev_samp(F.when(~F.col("hard"), v)).alias(f"s_{c}"),
                 (F.avg(F.when(F.col("hard"), v)) - F.avg(F.when(~F.col("hard"), v))).alias(f"d_{c}")]
    wide = pop.agg(*aggs)
    arr = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"h_{c}").alias("mean_hard"),
                             F.col(f"m_{c}").alias("mean_normal"), F.col(f"s_{c}").alias("sd_normal"),
                             F.col(f"d_{c}").alias("diff"))
                    for c in cols])
    long = wide.select(F.inline(arr))
    sd = F.col("sd_normal")
    ok = F.col("mean_hard").isNotNull() & sd.isNotNull() & (sd > 0) & ~F.isnan(sd) & (sd != F.lit(float("inf")))
    smd = F.col("diff") / sd
    out = (long.where(ok).withColumn("smd", smd).drop("diff")
               .where(~F.isnan("smd") & (F.abs("smd") != F.lit(float("inf")))))
    return _rank_by_abs(out, "smd", "column")


INSTRUMENT = ("run", "rerun", "camcol", "field", "plate", "mjd", "fiberID")
LABEL = ("redshift", "zWarning", "specObjID", "class", "subClass")
MAGNITUDE_PREFIXES = ("modelMag", "cModelMag", "psfMag", "dered", "petroMag", "extinction")


def family_of(column):
    c = F.col(column)
    mag = None
    for p in MAGNITUDE_PREFIXES:
        m = c.startswith(p)
        mag = m if mag is None else mag | m
    return (F.when(c.contains("Err"), "error").when(c.isin(*INSTRUMENT), "instrument")
             .when(c.isin(*LABEL), "label").when(mag, "magnitude").otherwise("other"))


def discriminator_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard-versus-normal discriminators grouped by column family."""
    smd = hard_set_smd(spark, data_dir).withColumn("family", family_of("column"))
    return smd.groupBy("family").agg(
        F.count(F.lit(1)).alias("n_columns"),
        F.count_if(F.col("rank") <= 5).alias("n_in_top5"),
        F.min("rank").alias("best_rank"),
        F.max(F.abs("smd")).alias("max_abs_smd"))


def hard_group_medians(spark: SparkSession, data_dir: str,
                       cols=("dered_r", "modelMagErr_r", "petroR50_r", "redshift")) -> DataFrame:
    """Exact medians of key columns for hard and normal galaxies, and their ratio."""
    pop = hard_population(spark, data_dir)
    arr = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in cols])
    long = pop.select("hard", F.inline(arr))
    med = exact_percentiles(long, ["column", "hard"], "v", (0.5,), ("median",))
    wide = med.groupBy("column").agg(F.max(F.when(F.col("hard"), F.col("median"))).alias("median_hard"),
                                     F.max(F.when(~F.col("hard"), F.col("median"))).alias("median_normal"))
    names = spark.createDataFrame([(c,) for c in cols], "column string")
    out = names.join(wide, "column", "left")
    return out.withColumn("ratio", F.when(F.col("median_normal") != 0,
                                          F.col("median_hard") / F.col("median_normal")))


def contrast_histograms(spark: SparkSession, data_dir: str, bins: int = 39) -> DataFrame:
    """Hard and normal densities of a few columns on shared bins (1st to 99th percentile)."""
    pop = hard_population(spark, data_dir)
    values = {"dered_r": present("dered_r"), "modelMagErr_r": present("modelMagErr_r"),
              "g_r": present("dered_g") - present("dered_r")}
    arr = F.array(*[F.struct(F.lit(c).alias("column"), v.alias("v")) for c, v in values.items()])
    long = pop.select(F.when(F.col("hard"), "hard").otherwise("normal").alias("group"), F.inline(arr)) \
              .where(F.col("v").isNotNull())
    pct = exact_percentiles(long, ["column", "group"], "v", (0.01, 0.99), ("q01", "q99"))
    bounds = pct.groupBy("column").agg(F.min("q01").alias("lo"), F.max("q99").alias("hi"))
    rows = long.join(bounds, "column")
    hist = histogram(rows, "v", bins, None, None, by=["column", "group"], lo_col="lo", hi_col="hi")
    return hist.select("column", "group", "bin", "lo", "hi", "count", "density")


def colour_redshift_hexbin(spark: SparkSession, data_dir: str, gridsize: int = 30) -> DataFrame:
    """Counts in hexagonal cells of g-r against redshift; a constant column spans one cell."""
    train = training_table(spark, data_dir).select(F.col("g_r").alias("x"), F.col("redshift").alias("y"))
    ext = train.agg(F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"))
    pts = train.withColumn("_k", F.lit(1)).join(F.broadcast(ext.withColumn("_k", F.lit(1))), "_k")
    sx = (F.col("x1") - F.col("x0")) / F.lit(float(gridsize))
    sy = (F.col("y1") - F.col("y0")) / F.lit(gridsize / math.sqrt(3.0))
    ix = F.when(sx > 0, F.try_divide(F.col("x") - F.col("x0"), sx)).otherwise(0.0)
    iy = F.when(sy > 0, F.try_divide(F.col("y") - F.col("y0"), sy)).otherwise(0.0)
    pts = pts.select("x0", "y0", sx.alias("sx"), sy.alias("sy"), ix.alias("ix"), iy.alias("iy"))
    i1, j1 = F.floor(F.col("ix") + 0.5), F.floor(F.col("iy") + 0.5)
    i2, j2 = F.floor("ix") + 0.5, F.floor("iy") + 0.5
    d1 = F.pow(F.col("ix") - i1, 2) + F.pow(F.col("iy") - j1, 2)
    d2 = F.pow(F.col("ix") - i2, 2) + F.pow(F.col("iy") - j2, 2)
    first = d1 <= d2
    cx = F.col("x0") + F.when(first, i1).otherwise(i2) * F.col("sx")
    cy = F.col("y0") + F.when(first, j1).otherwise(j2) * F.col("sy")
    return pts.select(cx.alias("centre_x"), cy.alias("centre_y")).groupBy("centre_x", "centre_y").agg(
        F.count(F.lit(1)).alias("count"))


PAIR_COLUMNS = ("g_r", "u_g", "r_i", "dered_r", "redshift")


def pair_density(spark: SparkSession, data_dir: str, cols=PAIR_COLUMNS, bins: int = 20) -> DataFrame:
    """2-D bin counts per column pair and a Gaussian KDE per column at its bin centres.

    A constant column has all its rows in bin 0 and no density.
    """
    cols = sorted(cols)
    train = training_table(spark, data_dir).select(*cols)
    stats = train.agg(*[F.min(c).alias(f"lo_{c}") for c in cols], *[F.max(c).alias(f"hi_{c}") for c in cols],
                      *[F.stddev_samp(c).alias(f"sd_{c}") for c in cols], F.count(F.lit(1)).alias("n")).first()

    def bin_of(c):
        lo, hi = stats[f"lo_{c}"], stats[f"hi_{c}"]
        if lo == hi:
            return F.when(F.col(c).isNotNull(), 0)
        return F.when(F.col(c) == hi, bins - 1).otherwise(F.floor((F.col(c) - lo) / ((hi - lo) / bins)).cast("int"))

    # Rows are counted per cell of all columns first, so only cells are copied to the pairs.
    cells = train.select(*[bin_of(c).alias(f"b_{c}") for c in cols]).groupBy(*[f"b_{c}" for c in cols]).count()
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    arr = F.array(*[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                             F.col(f"b_{a}").alias("bin_a"), F.col(f"b_{b}").alias("bin_b")) for a, b in pairs])
    counts = (cells.select("count", F.inline(arr)).groupBy("col_a", "col_b", "bin_a", "bin_b")
              .agg(F.sum("count").alias("count"))
              .withColumn("density", F.lit(None).cast("double")))

    def density(c, i):
        lo, hi, sd = (stats[f"{x}_{c}"] for x in ("lo", "hi", "sd"))
        if not sd:
            return F.lit(None).cast("double")
        h = sd * stats["n"] ** -0.2
        away = (F.col(c) - (lo + (i + 0.5) * (hi - lo) / bins)) / h
        return F.avg(F.exp(away * away / -2.0)) / (h * math.sqrt(2 * math.pi))

    centres = [(c, i) for c in cols for i in range(bins)]
    wide = train.agg(F.count(F.lit(1)), *[density(c, i).alias(f"k_{c}_{i}") for c, i in centres])
    kde = wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("col_a"), F.lit(None).cast("string").alias("col_b"), F.lit(i).alias("bin_a"),
                 F.lit(None).cast("int").alias("bin_b"), F.lit(None).cast("long").alias("count"),
                 F.col(f"k_{c}_{i}").alias("density")) for c, i in centres])))
    return counts.select("col_a", "col_b", F.col("bin_a").cast("int"), F.col("bin_b").cast("int"),
                         "count", "density").unionByName(kde)


def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mutual information (nats) of each training feature with redshift, which also sees nonlinear dependence."""
    found = nearest_neighbour_information(training_table(spark, data_dir), FEATURES, "redshift", "objid")
    return _rank_by_abs(found, "mi", "feature")
