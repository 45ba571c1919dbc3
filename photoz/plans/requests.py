"""Scoring-request jobs: field parsing, stamp decoding, validation and routing,
image preprocessing, display rendering and saliency maps.

Requests are de-duplicated on ``request_id`` first (a retry repeats the whole
row).  Stamps are decoded once per job in Arrow batches; the rest is Spark
column work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import mixtures as MX
from ..functions.columns import FEATURES, RAW_FIELDS
from ..operators import images as IM
from ..operators.distributions import two_sample_distance
from ..operators.features import build_features
from ..operators.metrics import residuals
from ..operators.quantiles import exact_median
from ..operators.sky import nearest_on_sky
from ..session import scratch_path, table_path
from ..sources.requests import decode_stamps, explode_images, parse_tabular, route
from .catalog import frozen_catalog
from .common import table
from .features import training_table


def _requests(spark, data_dir):
    return table(spark, data_dir, "requests").dropDuplicates(["request_id"])


def parsed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_tabular(_requests(spark, data_dir).select("request_id", "tabular"))


def parse_request_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 11 optional numeric fields of each request with a parse status."""
    return parsed_requests(spark, data_dir).select("request_id", "status", "n_absent", *RAW_FIELDS)


def decode_request_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, type, pixel sum and decoding error of each request's stamp."""
    req = _requests(spark, data_dir).select("request_id", "content")
    return decode_stamps(req, with_pixels=False).select(
        "request_id", "n_images", "height", "width", "bands", "dtype", "pixel_sum", "error")


def validated(requests: DataFrame, keep=()) -> DataFrame:
    """Stamp check, field parse, error and route for de-duplicated requests, with the columns ``keep``."""
    dec = decode_stamps(requests.select("request_id", "received_at", "content", "tabular", *keep), with_pixels=False)
    parsed = parse_tabular(dec)
    err = F.coalesce(F.col("error"),
                     F.when(F.col("status").isin("invalid_json", "invalid_field"), F.col("status")))
    return parsed.select(
        "request_id", "received_at",
        F.when(err.isNull(), F.col("n_images")).alias("n_images"),
        "n_absent",
        F.when(err.isNull(), route(F.col("n_absent"), F.col("status"))).alias("route"),
        err.alias("error"), *keep)


def validate_requests(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Route good requests, quarantine bad ones with their reason.

    Accepted and quarantined requests are written as two tables under
    ``out_path``; the result is both, read back.
    """
    out_path = out_path or scratch_path(spark, "validated_requests")
    v = validated(_requests(spark, data_dir)).cache()
    v.where(F.col("error").isNull()).write.mode("overwrite").parquet(f"{out_path}/accepted")
    v.where(F.col("error").isNotNull()).write.mode("overwrite").parquet(f"{out_path}/quarantine")
    v.unpersist()
    return (spark.read.parquet(f"{out_path}/accepted")
            .unionByName(spark.read.parquet(f"{out_path}/quarantine")))


VALIDATED_SCHEMA = ("request_id long, received_at timestamp, n_images int, n_absent int, "
                    "route string, error string")


def request_stream_validation(spark: SparkSession, data_dir: str, out_path: str | None = None,
                              checkpoint: str | None = None, source: str | None = None) -> DataFrame:
    """Validate and route requests read as a stream, then return everything the stream wrote.

    Runs until all available input is processed (``availableNow``); calling
    again with the same ``out_path`` and ``checkpoint`` processes only new
    input.  ``source`` defaults to the requests table of ``data_dir``.
    """
    from pyspark.sql.types import _parse_datatype_string

    from ..streaming import requests as SR
    out_path = out_path or scratch_path(spark, "request_stream")
    checkpoint = checkpoint or f"{out_path}/_checkpoint"
    source = source or table_path(data_dir, "requests")
    schema = spark.read.parquet(source).schema
    stream = SR.request_stream(spark, source, schema)
    SR.start_validation(stream, out_path, checkpoint, validated).awaitTermination()
    return SR.read_split(spark, out_path, _parse_datatype_string(VALIDATED_SCHEMA))


def request_traffic(requests: DataFrame) -> DataFrame:
    """Requests per hour of sending and outcome, with their largest delay; ``requests`` holds each request once."""
    rows = validated(requests, keep=("sent_at",))
    delay = (F.unix_micros("received_at") - F.unix_micros("sent_at")) / 1e6
    return rows.groupBy(F.date_trunc("hour", "sent_at").alias("hour"), F.coalesce("route", "error").alias("outcome")).agg(
        F.count("*").alias("n"), F.max(delay).alias("max_delay_s"))


def request_traffic_stream(spark: SparkSession, data_dir: str, out_path: str | None = None,
                           checkpoint: str | None = None, source: str | None = None) -> DataFrame:
    """Watch the service: requests per hour and outcome, counted as they arrive.

    Every request counts once in the hour when it was sent, however late it comes and
    however often it is retried.  The sink under ``out_path`` always holds the current
    counts; calling again with the same folders continues where the last run stopped.
    """
    from ..streaming import requests as SR
    out_path = out_path or scratch_path(spark, "request_traffic")
    source = source or table_path(data_dir, "requests")
    stream = SR.request_stream(spark, source, spark.read.parquet(source).schema)
    counts = request_traffic(SR.distinct_arrivals(stream))
    SR.keep_current(counts, out_path, checkpoint or f"{out_path}/_checkpoint").awaitTermination()
    return SR.read_current(spark, out_path, counts.schema)


def stamp_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per image of every valid request stamp, uncropped."""
    req = _requests(spark, data_dir).select("request_id", "content")
    return explode_images(decode_stamps(req)).select("request_id", "image", "height", "width", "bands", "pixels")


def cropped_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return IM.center_crop(stamp_images(spark, data_dir))


def preprocess_request_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """24x24 centre crop and per-band normalisation of every valid request image."""
    return IM.normalize_bands(cropped_images(spark, data_dir)).select("request_id", "image", "pixels", "band_mean")


def asinh_standardize_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """arcsinh, then per-image, per-band standardisation, uncropped."""
    return IM.asinh_standardize(stamp_images(spark, data_dir)).select("request_id", "image", "height", "width", "pixels")


def stamp_band_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cropped image's per-band display percentile."""
    return IM.stamp_percentiles(cropped_images(spark, data_dir)).select(
        "request_id", "image", *[f"p_{b}" for b in IM.BAND_NAMES])


def render_thumbnails(spark: SparkSession, data_dir: str) -> DataFrame:
    """A colour thumbnail per valid request image."""
    return IM.render_thumbnails(IM.stamp_percentiles(cropped_images(spark, data_dir))).select(
        "request_id", "image", "rgb")


def band_p99(spark: SparkSession, data_dir: str, p: float = 0.99, accuracy: int = 100000) -> DataFrame:
    """Per-band 99th percentile over all cropped request pixels.

    Uses Spark's mergeable quantile sketch, whose rank error is at most
    ``n / accuracy``; pixel counts are exact.
    """
    px = cropped_images(spark, data_dir).select(F.posexplode("pixels").alias("e", "v"))
    px = px.select((F.col("e") % 5).alias("b"), F.col("v").cast("double").alias("v"))
    out = px.groupBy("b").agg(F.percentile_approx("v", p, accuracy).alias("p99"),
                              F.count(F.lit(1)).alias("n_pixels"))
    name = F.element_at(F.array(*[F.lit(b) for b in IM.BAND_NAMES]), (F.col("b") + 1).cast("int"))
    return out.select(name.alias("band"), "p99", "n_pixels")


def _heads(spark, data_dir):
    return table(spark, data_dir, "mixture_outputs").dropDuplicates(["request_id", "head"])


def request_redshift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: the fusion head's point redshift if present, else the image head's."""
    mx = _heads(spark, data_dir).withColumn("z", MX.point("raw")["z"])
    return mx.groupBy("request_id").agg(
        F.coalesce(F.max(F.when(F.col("head") == "fusion", F.col("z"))),
                   F.max(F.when(F.col("head") == "image", F.col("z")))).alias("redshift"))


def saliency_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 24x24 gradient-weighted heat map per request, with its reported redshift."""
    acts = table(spark, data_dir, "activations")
    maps = acts.select("request_id", IM.cam_udf("activation", "gradient", "height", "width", "channels")
                       .alias("heatmap"))
    return maps.join(request_redshift(spark, data_dir), "request_id", "left").select(
        "request_id", "redshift", "heatmap")


def population_saliency(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pooled heat map per route."""
    routes = validated(_requests(spark, data_dir)).where(F.col("route").isNotNull()).select(
        "request_id", F.col("route").alias("group"))
    acts = table(spark, data_dir, "activations").join(routes, "request_id")
    return IM.population_saliency(acts, "group")


def render_saliency_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's heat map blended over its first thumbnail."""
    thumbs = render_thumbnails(spark, data_dir).where(F.col("image") == 0).select("request_id", "rgb")
    maps = saliency_maps(spark, data_dir).select("request_id", "heatmap")
    both = thumbs.join(maps, "request_id")
    return both.select("request_id", IM.overlay_udf("rgb", "heatmap").alias("rgb"))


def manifest_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The demo manifest flattened: fields as stored, absent count and route."""
    man = table(spark, data_dir, "sample_manifest")
    n_absent = sum(F.col(f"tabular.{f}").isNull().cast("int") for f in RAW_FIELDS)
    out = man.select("id", "name", "npy", "ra", "dec", *[F.col(f"tabular.{f}").alias(f) for f in RAW_FIELDS],
                     n_absent.cast("int").alias("n_absent"))
    return out.withColumn("route", F.when(F.col("n_absent") > 3, "image_only").otherwise("fusion"))


def audit_served_redshifts(spark: SparkSession, data_dir: str, radius_arcsec: float = 8.0) -> DataFrame:
    """How far served redshifts are off, for requests that show a known galaxy.

    A request shows the catalog galaxy nearest to its position, if one lies within the radius.
    """
    asked = _requests(spark, data_dir).select("request_id", "ra", "dec")
    known = frozen_catalog(spark, data_dir).select(F.col("objid").alias("id"), "ra", "dec")
    shown = asked.join(nearest_on_sky(asked, known, radius_arcsec), ["ra", "dec"]).select(
        "request_id", F.col("id").alias("objid"), "sep_arcsec")
    shown = shown.join(frozen_catalog(spark, data_dir).select("objid", "redshift"), "objid")
    served = _heads(spark, data_dir).select("request_id", "head", MX.point("raw")["z"].alias("z"))
    rows = residuals(served.join(shown, "request_id"), pred="z")
    return rows.select("request_id", "head", "objid", "sep_arcsec", "redshift", "z", "dz", "outlier")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do the galaxies that users send still look like the training galaxies?  One row per model feature.

    ``ks`` is the largest difference between the two distributions of the feature; rank 1 drifted most.
    """
    asked = build_features(parsed_requests(spark, data_dir).where("status = 'ok'"), "serve", keep=("request_id",))
    pairs = F.inline(F.array(*[F.struct(F.lit(f).alias("key"), F.col(f).cast("double").alias("value")) for f in FEATURES]))
    path = scratch_path(spark, "feature_drift")
    asked.select(F.lit(True).alias("first"), pairs).unionByName(
        training_table(spark, data_dir).select(F.lit(False).alias("first"), pairs)).write.parquet(path)
    rows = spark.read.parquet(path)
    medians = exact_median(rows, ["key", "first"], "value").groupBy("key").agg(
        F.max(F.when(F.col("first"), F.col("median"))).alias("median_requests"),
        F.max(F.when(~F.col("first"), F.col("median"))).alias("median_training"))
    sent = rows.groupBy("key").agg(F.count_if("first").alias("sent"))
    names = spark.createDataFrame([(f,) for f in FEATURES], "key string")
    every = names.join(sent, "key", "left").join(two_sample_distance(rows), "key", "left").join(medians, "key", "left")
    n = F.coalesce("n_first", F.lit(0))
    order = Window.orderBy(F.col("ks").desc_nulls_last(), "key")  # one row per feature
    return every.select(F.col("key").alias("feature"), n.alias("n_requests"), (1 - F.try_divide(n, "sent")).alias("share_missing"),
                        "median_requests", "median_training", "ks", F.row_number().over(order).alias("rank"))
