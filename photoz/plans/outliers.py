"""The outlier study over stored out-of-fold predictions.

Which models fail where, how often all of them fail together (the hard set),
and how the stored hard list compares with a rebuilt one.  The wide
prediction table holds one row per object, so row-level facts such as "every
model is an outlier here" need no shuffle; only the metrics, which need exact
medians, group rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics as M
from ..operators.analysis import histogram
from ..session import checkpoint_root, scratch_path
from ..sources import sinks
from .common import table


def _oof(spark, data_dir):
    return table(spark, data_dir, "oof_predictions")


def _long_with_flag(flagged: DataFrame) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(m).alias("model"), F.col(f"pred_{m}").alias("pred"))
                      for m in M.MODELS])
    long = flagged.select("objid", "redshift", "fold", "hard", F.inline(pairs))
    return M.with_segments(long)


def oof_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (object, model) from the wide prediction table."""
    return M.oof_long(_oof(spark, data_dir))


def oof_residuals(spark: SparkSession, data_dir: str, threshold: float = M.OUTLIER_THRESHOLD) -> DataFrame:
    """Normalised error, absolute error and outlier flag per (object, model)."""
    return (M.residuals(M.oof_long(_oof(spark, data_dir)), threshold)
              .select("objid", "model", "dz", "abs_err", "outlier"))


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled photo-z metrics per model."""
    return M.photoz_metrics(M.oof_long(_oof(spark, data_dir)), ["model"])


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics per model on all rows, on normal objects and on the hard set."""
    return M.photoz_metrics(_long_with_flag(_oof(spark, data_dir).withColumn("hard", M.hard_flag())),
                            ["model", "segment"])


def metrics_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics per (model, fold) plus a per-model mean over folds (fold = -1)."""
    per_fold = M.photoz_metrics(M.oof_long(_oof(spark, data_dir)), ["model", "fold"])
    summary = per_fold.groupBy("model").agg(
        F.lit(-1).alias("fold"),
        F.avg("n").alias("n"), F.avg("mae").alias("mae"), F.avg("sigma_mad").alias("sigma_mad"),
        F.avg("bias").alias("bias"), F.avg("n_outliers").alias("n_outliers"),
        F.avg("outlier_rate").alias("outlier_rate"),
        F.stddev_samp("sigma_mad").alias("sigma_mad_sd"))
    cols = ["model", "fold", "n", "mae", "sigma_mad", "bias", "n_outliers", "outlier_rate", "sigma_mad_sd"]
    per_fold = per_fold.withColumn("sigma_mad_sd", F.lit(None).cast("double"))
    summary = (summary.withColumn("n", F.round("n").cast("long"))
                      .withColumn("n_outliers", F.round("n_outliers").cast("long")))
    return per_fold.select(*cols).unionByName(summary.select(*cols))


def best_model_per_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model with the lowest value of each metric; ties go to the first model."""
    met = model_metrics(spark, data_dir).withColumn("abs_bias", F.abs("bias"))
    order = F.array_position(F.array(*[F.lit(m) for m in M.MODELS]), F.col("model"))
    long = met.select("model", order.alias("pos"), F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in ("mae", "sigma_mad", "outlier_rate", "abs_bias")])))
    best = long.groupBy("metric").agg(F.min_by(F.struct("model", "value"),
                                               F.struct("value", "pos")).alias("b"))
    return best.select("metric", "b.model", "b.value")


def dz_tail_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median error and the shares of large negative and positive errors per model and segment."""
    return M.tail_profile(_long_with_flag(_oof(spark, data_dir).withColumn("hard", M.hard_flag())),
                          ["model", "segment"])


def hard_id_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored hard list as distinct ids with how often each is listed."""
    return (table(spark, data_dir, "hard_ids").where(F.col("objid").isNotNull())
            .groupBy("objid").agg(F.count(F.lit(1)).alias("n_listed")))


def outlier_hard_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each model's outliers are on the stored hard list."""
    listed = table(spark, data_dir, "hard_ids").select("objid").distinct()
    res = M.residuals(M.oof_long(_oof(spark, data_dir)))
    flagged = res.join(listed.withColumn("_listed", F.lit(True)), "objid", "left")
    out = flagged.groupBy("model").agg(
        F.count_if("outlier").alias("n_outliers"),
        F.count_if(F.col("outlier") & F.col("_listed").isNotNull()).alias("n_in_hard"))
    return out.withColumn("pct_in_hard", F.when(F.col("n_outliers") > 0,
                                                F.lit(100.0) * F.col("n_in_hard") / F.col("n_outliers")))


def hard_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects that every model gets badly wrong, with the sign of their errors."""
    return M.hard_set(_oof(spark, data_dir))


def hard_set_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids in exactly one of the rebuilt hard set and the stored list."""
    oof = _oof(spark, data_dir)
    rebuilt = M.hard_set_ids(oof).withColumn("_r", F.lit(True))
    stored = table(spark, data_dir, "hard_ids").select("objid").distinct().withColumn("_s", F.lit(True))
    both = rebuilt.join(stored, "objid", "full_outer").where(F.col("_r").isNull() | F.col("_s").isNull())
    present = oof.select("objid").withColumn("in_oof", F.lit(True))
    return (both.join(present, "objid", "left")
                .select("objid",
                        F.when(F.col("_r").isNotNull(), "rebuilt_only").otherwise("stored_only").alias("side"),
                        F.coalesce("in_oof", F.lit(False)).alias("in_oof")))


def outlier_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of the models' outlier sets, pair by pair."""
    return M.outlier_jaccard(_oof(spark, data_dir))


def dz_histogram(spark: SparkSession, data_dir: str, bins: int = 60,
                 lo: float = -0.3, hi: float = 0.3) -> DataFrame:
    """Histogram of normalised errors per model, every bin present."""
    res = M.residuals(M.oof_long(_oof(spark, data_dir)))
    return histogram(res, "dz", bins, lo, hi, by=["model"])


def record_run_metrics(spark: SparkSession, data_dir: str, run_id: str = "oof-metrics",
                       params: dict | None = None, history_path: str | None = None) -> DataFrame:
    """Append this run's per-model metrics and parameters to the run history.

    The history is partitioned by run id and written with dynamic partition
    overwrite, so recording the same run id again replaces its rows.
    """
    params = params if params is not None else {"threshold": str(M.OUTLIER_THRESHOLD),
                                                "predictions": "oof_predictions"}
    history_path = history_path or f"{checkpoint_root(spark).rstrip('/')}/photoz/run_history"
    rows = sinks.metrics_rows(model_metrics(spark, data_dir), run_id, params)
    sinks.append_run(rows, history_path)
    return sinks.read_runs(spark, history_path).where(F.col("run_id") == run_id)


def outlier_study_report(spark: SparkSession, data_dir: str, run_id: str = "outlier-study",
                         out_path: str | None = None) -> DataFrame:
    """The whole study as one recorded run.

    Writes the hard set, the per-object residuals, the diff against the stored
    hard list and the segment metrics under ``out_path``, appends the metrics
    to the run history, and returns the segment metrics with each model's mean
    Jaccard overlap and the hard-set size.
    """
    out_path = out_path or scratch_path(spark, "outlier_study")
    oof = _oof(spark, data_dir)
    M.hard_set(oof).write.mode("overwrite").parquet(f"{out_path}/hard_set")
    M.residuals(M.oof_long(oof)).write.mode("overwrite").parquet(f"{out_path}/residuals")
    hard_set_diff(spark, data_dir).write.mode("overwrite").parquet(f"{out_path}/hard_set_diff")
    hard = spark.read.parquet(f"{out_path}/hard_set")
    hard_size = hard.count()
    seg = metrics_by_segment(spark, data_dir)
    jac = M.outlier_jaccard(oof)
    per_model = (jac.select(F.col("model_a").alias("model"), "jaccard")
                    .unionByName(jac.select(F.col("model_b").alias("model"), "jaccard"))
                    .groupBy("model").agg(F.avg("jaccard").alias("jaccard_mean")))
    report = (seg.join(per_model, "model", "left")
                 .withColumn("hard_size", F.lit(hard_size).cast("long")))
    report.write.mode("overwrite").parquet(f"{out_path}/segment_metrics")
    report = spark.read.parquet(f"{out_path}/segment_metrics")
    history = f"{checkpoint_root(spark).rstrip('/')}/photoz/run_history"
    long = report.select(F.concat_ws("/", "model", "segment").alias("model"), "n", "mae", "sigma_mad",
                         "bias", "n_outliers", "outlier_rate")
    sinks.append_run(sinks.metrics_rows(long, run_id, {"hard_size": str(hard_size)}), history)
    return report


def worst_predictions(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` galaxies with the largest |dz| per model (ties by objid), ranked from 1.

    Each model's list is a bounded top-k (per-partition selection, then a
    merge of at most ``k`` rows per partition), never a sort of all rows.
    """
    from pyspark.sql.window import Window
    res = M.residuals(M.oof_long(_oof(spark, data_dir)))
    parts = []
    for m in M.MODELS:
        top = (res.where(F.col("model") == m)
                  .orderBy(F.abs("dz").desc(), F.col("objid").asc()).limit(k))
        w = Window.orderBy(F.abs("dz").desc(), F.col("objid").asc())
        parts.append(top.select("model", F.row_number().over(w).cast("int").alias("rank"),
                                "objid", "redshift", "pred", "dz"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hard_set_stability(spark: SparkSession, data_dir: str, thresholds=(0.05, 0.10, 0.15)) -> DataFrame:
    """How many objects every model gets wrong at each outlier threshold, and in which direction.

    One pass over the predictions.  ``retained`` compares with the first threshold.
    """
    dz = [(F.col(f"pred_{m}") - F.col("redshift")) / (1 + F.col("redshift")) for m in M.MODELS]
    smallest, low, high = F.least(*map(F.abs, dz)), F.greatest(*dz) < 0, F.least(*dz) > 0
    wide = _oof(spark, data_dir).agg(F.count("*").alias("n"), *[
        F.count_if((smallest > t) & side).alias(f"{name}_{i}") for i, t in enumerate(thresholds)
        for name, side in (("hard", F.lit(True)), ("high", high), ("low", low))])
    return wide.select("n", F.col("hard_0").alias("first"), F.inline(F.array(*[
        F.struct(F.lit(t).alias("threshold"), *[F.col(f"{name}_{i}").alias(f"n_{name}") for name in ("hard", "high", "low")])
        for i, t in enumerate(thresholds)]))).select(
        "threshold", "n_hard", F.try_divide("n_hard", "n").alias("share"), F.try_divide("n_hard", "first").alias("retained"),
        "n_high", "n_low")


def compare_runs(spark: SparkSession, data_dir: str, base: int | None = None, variant: int | None = None) -> DataFrame:
    """Each training run against the run it builds on, per model and metric, by the values of their last steps.

    ``base`` and ``variant`` name two runs to compare instead.
    """
    last = (table(spark, data_dir, "run_metrics").where("value is not null").groupBy("run_id", "model", "metric")
            .agg(F.max(F.struct("step", "value"))["value"].alias("value")))
    if base is None:
        pairs = table(spark, data_dir, "training_runs").where("base_run_id is not null").select("run_id", "base_run_id").distinct()
    else:
        pairs = spark.createDataFrame([(variant, base)], "run_id long, base_run_id long")
    own = pairs.join(last, "run_id").select("run_id", "base_run_id", "model", "metric", "value", F.lit(None).cast("double").alias("base_value"))
    other = pairs.join(last.withColumnRenamed("run_id", "base_run_id"), "base_run_id").select(
        "run_id", "base_run_id", "model", "metric", F.lit(None).cast("double").alias("value"), F.col("value").alias("base_value"))
    return (own.union(other).groupBy("run_id", "base_run_id", "model", "metric")
            .agg(F.max("base_value").alias("base_value"), F.max("value").alias("value"))
            .withColumn("delta", F.col("value") - F.col("base_value"))
            .withColumn("ratio", F.try_divide("base_value", "value")))
