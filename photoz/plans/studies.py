"""Studies of what accuracy depends on: training size, missing measurements, and the route of a request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import mixtures as MX
from ..functions.columns import COLOURS, FEATURES, RAW_FIELDS
from ..operators import metrics as M
from ..operators.features import fit_medians
from ..operators.ranking import split
from ..session import scratch_path
from ..sources.tables import union_chunks
from .catalog import frozen_catalog
from .common import table
from .features import training_table
from .models import fitter
from .requests import _requests, parsed_requests, validated

METRICS = ("mae", "sigma_mad", "bias", "outlier_rate")


def computed_from(field: str) -> tuple[str, ...]:
    """The model features that need a request field."""
    colours = [name for name, bands in COLOURS.items() if field in [f"dered_{b}" for b in bands]]
    ratio = ["conc_r"] if field in ("petroR50_r", "petroR90_r") else []
    return tuple(f for f in FEATURES if f in (field, f"log_{field}", *colours, *ratio))


def held_out_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training features with a seeded 70/30 split and the galaxy's random rank in the catalog."""
    path = scratch_path(spark, "study_rows")
    perm = frozen_catalog(spark, data_dir).select("objid", "perm")
    split(training_table(spark, data_dir), "objid", (0.7, 0.3), ("train", "test"), 42).join(perm, "objid").write.parquet(path)
    return spark.read.parquet(path)


def learning_curve(spark: SparkSession, data_dir: str, fractions=(0.01, 0.1, 1.0), trees: int = 100, least: int = 30) -> DataFrame:
    """How much accuracy more training galaxies buy: forests trained on nested shares of the catalog, on one test set.

    Shares with fewer than ``least`` training galaxies give no row.
    """
    rows = held_out_rows(spark, data_dir)
    size = frozen_catalog(spark, data_dir).count()
    test = rows.where("split = 'test'")
    parts = []
    for fraction in fractions:
        train = rows.where("split = 'train'").where(F.col("perm") < fraction * size)
        n_train = train.count()
        if n_train >= least:
            scored = fitter("RF", FEATURES, trees)(train).predict(test).select(F.lit(float(fraction)).alias("fraction"), "redshift", "pred")
            parts.append(M.photoz_metrics(scored, by=["fraction"]).select(
                "fraction", F.lit(n_train).cast("long").alias("n_train"), F.col("n").alias("n_test"), *METRICS))
    if not parts:
        return spark.createDataFrame([], "fraction double, n_train long, n_test long, mae double, sigma_mad double, bias double, outlier_rate double")
    return union_chunks(parts)


def routing_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many measurements may a request lack before the image-only model serves it better?

    Replays the routing of all requests that have the output of both models, once for each limit from 0 to all fields.
    """
    known = F.coalesce((F.col("redshift") > -1) & (F.col("redshift") < float("inf")), F.lit(False))
    served = table(spark, data_dir, "mixture_outputs").dropDuplicates(["request_id", "head"]).where(known).select(
        "request_id", "head", F.struct(MX.point("raw")["z"].alias("pred"), "redshift").alias("answer"))
    both = served.groupBy("request_id").pivot("head", ["fusion", "image"]).agg(F.first("answer")).where("fusion is not null and image is not null")
    sound = validated(_requests(spark, data_dir)).where("error is null").select("request_id")
    fields = parsed_requests(spark, data_dir).select("request_id", "status", "n_absent")
    limits = [(i,) for i in range(len(RAW_FIELDS) + 1)]
    fused = (F.col("status") == "ok") & (F.col("n_absent") <= F.col("max_absent"))
    rows = (both.join(sound, "request_id").join(fields, "request_id")
            .withColumn("max_absent", F.explode(F.array(*[F.lit(i) for i, in limits])))
            .withColumn("fused", fused).withColumn("answer", F.when(F.col("fused"), F.col("fusion")).otherwise(F.col("image")))
            .select("max_absent", "fused", "answer.*"))
    path = scratch_path(spark, "routing")
    rows.write.parquet(path)
    rows = spark.read.parquet(path)
    counts = rows.groupBy("max_absent").agg(F.count_if("fused").alias("n_fusion"))
    every = spark.createDataFrame(limits, "max_absent int").join(M.photoz_metrics(rows, by=["max_absent"]), "max_absent", "left").join(
        counts, "max_absent", "left")
    return every.select("max_absent", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n", "n_fusion")], *METRICS)


def missing_field_impact(spark: SparkSession, data_dir: str, trees: int = 100) -> DataFrame:
    """How much accuracy a prediction loses for each measurement that is left out and filled with a median.

    One forest predicts the same test galaxies complete ('none'), without each request field, and without all of them ('all').
    """
    rows = held_out_rows(spark, data_dir)
    train, test = (rows.where(F.col("split") == name) for name in ("train", "test"))
    if train.isEmpty() or test.isEmpty():
        return spark.createDataFrame([], "field string, n_filled int, n_test long, mae double, sigma_mad double, bias double, "
                                         "outlier_rate double, loss double")
    medians = {r["feature"]: r["median"] for r in fit_medians(train).collect()}
    left_out = {"none": (), **{f: computed_from(f) for f in RAW_FIELDS}, "all": FEATURES}
    cases = F.explode(F.array(*[F.struct(F.lit(name).alias("field"), *[F.lit(medians[f] if f in gone else None).cast("double").alias(f"_{f}")
                                                                       for f in FEATURES]) for name, gone in left_out.items()]))
    filled = test.withColumn("case", cases).select("redshift", "case.field", *[F.coalesce(f"case._{f}", f).alias(f) for f in FEATURES])
    metrics = M.photoz_metrics(fitter("RF", FEATURES, trees)(train).predict(filled).select("field", "redshift", "pred"), by=["field"])
    path = scratch_path(spark, "missing_fields")
    metrics.write.parquet(path)
    metrics = spark.read.parquet(path)
    whole = metrics.where("field = 'none'").first()["sigma_mad"]
    n_filled = F.create_map(*[F.lit(x) for name, gone in left_out.items() for x in (name, len(gone))])
    return metrics.select("field", n_filled[F.col("field")].alias("n_filled"), F.col("n").alias("n_test"), *METRICS,
                          (F.col("sigma_mad") - whole).alias("loss"))
