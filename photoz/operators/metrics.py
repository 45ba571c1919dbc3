"""Photo-z error metrics and the outlier study over out-of-fold predictions.

``dz = (pred - z) / (1 + z)``; a prediction is an outlier when
``abs(dz) > threshold`` (strictly).  The headline scatter is
``sigma_mad = 1.4826 * median(abs(dz - median(dz)))`` with exact medians.
All metrics pool the rows of a group; per-fold summaries average fold metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .quantiles import exact_median, join_groups

MODELS = ("HGB", "RF", "MLP")
OUTLIER_THRESHOLD = 0.05
MAD_SCALE = 1.4826


def dz_expr(pred="pred", z="redshift"):
    return (F.col(pred) - F.col(z)) / (F.lit(1.0) + F.col(z))


def oof_long(oof: DataFrame, models=MODELS) -> DataFrame:
    """Wide ``pred_<model>`` columns to one row per (objid, model)."""
    pairs = F.array(*[F.struct(F.lit(m).alias("model"), F.col(f"pred_{m}").cast("double").alias("pred"))
                      for m in models])
    return (oof.select("objid", "redshift", "fold", F.inline(pairs))
               .select("objid", "model", "redshift", "fold", "pred"))


def residuals(df: DataFrame, threshold: float = OUTLIER_THRESHOLD,
              pred: str = "pred", z: str = "redshift") -> DataFrame:
    """Add ``dz``, ``abs_err`` (not normalised) and ``outlier``."""
    return (df.withColumn("dz", dz_expr(pred, z))
              .withColumn("abs_err", F.abs(F.col(pred) - F.col(z)))
              .withColumn("outlier", F.abs(F.col("dz")) > F.lit(threshold)))


def hard_flag(models=MODELS, threshold: float = OUTLIER_THRESHOLD):
    """Row-wise hard flag on a wide table (one row per object): every model is an outlier."""
    cond = None
    for m in models:
        c = F.abs(dz_expr(f"pred_{m}")) > F.lit(threshold)
        cond = c if cond is None else cond & c
    return cond


def hard_set_ids(oof: DataFrame, models=MODELS, threshold: float = OUTLIER_THRESHOLD) -> DataFrame:
    """Objects that every model gets wrong, from a wide table with one row per object."""
    return oof.where(hard_flag(models, threshold)).select("objid")


def hard_set(oof: DataFrame, models=MODELS, threshold: float = OUTLIER_THRESHOLD) -> DataFrame:
    """The hard objects with their mean error and its sign pattern."""
    dzs = [dz_expr(f"pred_{m}") for m in models]
    mean_dz = dzs[0]
    for d in dzs[1:]:
        mean_dz = mean_dz + d
    all_pos = dzs[0] > 0
    all_neg = dzs[0] < 0
    for d in dzs[1:]:
        all_pos = all_pos & (d > 0)
        all_neg = all_neg & (d < 0)
    return (oof.where(hard_flag(models, threshold))
               .select("objid", "redshift",
                       (mean_dz / F.lit(float(len(models)))).alias("mean_dz"),
                       F.when(all_pos, "high").when(all_neg, "low").otherwise("mixed").alias("sign")))


def with_segments(df: DataFrame, flag: str = "hard") -> DataFrame:
    """Duplicate each row into segment 'all' and its own 'hard' or 'normal' segment."""
    own = F.when(F.col(flag), F.lit("hard")).otherwise(F.lit("normal"))
    return df.withColumn("segment", F.explode(F.array(F.lit("all"), own)))


def photoz_metrics(df: DataFrame, by=(), threshold: float = OUTLIER_THRESHOLD,
                   pred: str = "pred", z: str = "redshift") -> DataFrame:
    """n, mae, sigma_mad, bias, n_outliers, outlier_rate per group of ``by``.

    Two exact medians per group: ``median(dz)``, then the median absolute
    deviation around it.  The per-group medians are joined back to the rows;
    that side holds one row per group.
    """
    by = list(by)
    rows = df.select(*by, dz_expr(pred, z).alias("_dz"), F.abs(F.col(pred) - F.col(z)).alias("_ae"))
    if not by:
        rows = rows.withColumn("_all", F.lit(0))
        keys = ["_all"]
    else:
        keys = by
    base = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("_ae").alias("mae"),
        F.count_if(F.abs(F.col("_dz")) > F.lit(threshold)).alias("n_outliers"))
    med = exact_median(rows, keys, "_dz", "bias").checkpoint()
    dev = join_groups(rows, med, keys).withColumn("_ad", F.abs(F.col("_dz") - F.col("bias")))
    mad = exact_median(dev, keys, "_ad", "_mad")
    out = (base.join(med, keys, "left").join(mad, keys, "left")
               .select(*keys, "n", "mae", (F.lit(MAD_SCALE) * F.col("_mad")).alias("sigma_mad"),
                       "bias", "n_outliers",
                       (F.col("n_outliers") / F.col("n")).alias("outlier_rate")))
    return out.drop("_all") if not by else out


def tail_profile(df: DataFrame, by=(), low: float = -0.05, high: float = 0.05) -> DataFrame:
    """Median dz and the shares of errors below ``low`` and above ``high``."""
    by = list(by)
    rows = df.select(*by, dz_expr().alias("_dz"))
    base = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                                 F.avg((F.col("_dz") < low).cast("double")).alias("share_low"),
                                 F.avg((F.col("_dz") > high).cast("double")).alias("share_high"))
    med = exact_median(rows, by, "_dz", "median_dz")
    return base.join(med, by, "left").select(*by, "n", "median_dz", "share_low", "share_high")


def outlier_jaccard(oof: DataFrame, models=MODELS, threshold: float = OUTLIER_THRESHOLD) -> DataFrame:
    """Intersection over union of each unordered pair of models' outlier sets, in one pass."""
    flags = {m: F.abs(dz_expr(f"pred_{m}")) > F.lit(threshold) for m in models}
    pairs = sorted({tuple(sorted((a, b))) for a in models for b in models if a != b})
    aggs = []
    for a, b in pairs:
        aggs.append(F.count_if(flags[a] & flags[b]).alias(f"both_{a}_{b}"))
        aggs.append(F.count_if(flags[a] | flags[b]).alias(f"either_{a}_{b}"))
    wide = oof.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(a).alias("model_a"), F.lit(b).alias("model_b"),
                              F.col(f"both_{a}_{b}").alias("n_both"),
                              F.col(f"either_{a}_{b}").alias("n_either")) for a, b in pairs])
    return (wide.select(F.inline(rows))
                .withColumn("jaccard", F.when(F.col("n_either") > 0,
                                              F.col("n_both") / F.col("n_either"))))


def compare_runs(base: DataFrame, variant: DataFrame, keys=("model",),
                 metrics=("mae", "sigma_mad", "bias", "outlier_rate")) -> DataFrame:
    """Per key: each metric of ``base`` and ``variant``, their difference and ``base / variant``."""
    keys = list(keys)
    b = base.select(*keys, *[F.col(m).alias(f"{m}_base") for m in metrics])
    v = variant.select(*keys, *[F.col(m).alias(f"{m}_variant") for m in metrics])
    out = b.join(v, keys, "full")
    for m in metrics:
        out = out.withColumn(f"{m}_delta", F.col(f"{m}_variant") - F.col(f"{m}_base"))
        out = out.withColumn(f"{m}_ratio", F.when(F.col(f"{m}_variant") != 0,
                                                  F.col(f"{m}_base") / F.col(f"{m}_variant")))
    return out
