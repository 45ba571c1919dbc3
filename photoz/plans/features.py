"""Feature jobs over the catalog and over scoring requests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import BANDS, FEATURES, RAW_FIELDS, present
from ..operators import features as FE
from .catalog import frozen_catalog
from ..session import scratch_path
from .common import input_version, table

_TRAINING: dict = {}


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 training features of catalog galaxies, complete rows only.

    Most model and analysis jobs start from this table, so it is computed
    once per session and data folder and written beside the frozen catalog.
    Reading it back also gives later plans a short lineage: the optimizer
    does not re-derive constraints through the 16 feature expressions for
    every job that uses them.
    """
    key = (spark.sparkContext.applicationId, input_version(spark, data_dir, "photo_obj", "spec_obj"))
    path = _TRAINING.get(key)
    if path is None:
        path = scratch_path(spark, "training")
        FE.build_features(frozen_catalog(spark, data_dir), "train").write.parquet(path)
        _TRAINING[key] = path
    return spark.read.parquet(path)


def mask_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct photometric rows with sentinels and non-finite values as NULL."""
    photo = table(spark, data_dir, "photo_obj").dropDuplicates(["objid"])
    return FE.mask_sentinels(photo)


def drop_incomplete(spark: SparkSession, data_dir: str, cols=RAW_FIELDS) -> DataFrame:
    """Catalog rows missing none of ``cols``."""
    cat = frozen_catalog(spark, data_dir)
    return FE.drop_incomplete(cat, cols).select("idx", "objid", *cols)


def candidate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide candidate table for feature screening."""
    return FE.candidate_features(frozen_catalog(spark, data_dir))


def colour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clipped, unclipped and model-magnitude colours of every catalog galaxy."""
    return FE.colour_table(frozen_catalog(spark, data_dir))


def star_galaxy_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """psfMag_r - modelMag_r for every distinct photometric object."""
    photo = table(spark, data_dir, "photo_obj").dropDuplicates(["objid"])
    return photo.select("objid", (present("psfMag_r") - present("modelMag_r")).alias("psf_model_r"))


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 ordered training features; incomplete rows dropped."""
    return training_table(spark, data_dir)


def training_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact per-feature medians of the training rows."""
    return FE.fit_medians(training_table(spark, data_dir))


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training features centred and scaled by their own mean and population std."""
    train = training_table(spark, data_dir)
    return FE.standardize(train, train, FEATURES).select("objid", *FEATURES)


def error_aware_table(spark: SparkSession, data_dir: str) -> DataFrame:
    errs = [f"modelMagErr_{b}" for b in BANDS]
    cat = frozen_catalog(spark, data_dir).select("objid", *errs)
    joined = training_table(spark, data_dir).join(cat, "objid")
    return FE.drop_incomplete(joined, errs).select("objid", "redshift", *FEATURES, *errs)


def error_aware_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 features plus the five model-magnitude errors, complete rows only."""
    return error_aware_table(spark, data_dir)


def inverse_variance_weights(spark: SparkSession, data_dir: str, err_col: str = "modelMagErr_r") -> DataFrame:
    """Training weight ``1 / err^2`` per row (NULL when the error is 0)."""
    df = error_aware_table(spark, data_dir)
    err = F.col(err_col)
    return df.select("objid", err.alias("err"), F.when(err != 0, F.lit(1.0) / (err * err)).alias("weight"))


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request fields to the 16 serving features, a presence mask and median-filled values."""
    from .requests import parsed_requests
    parsed = parsed_requests(spark, data_dir).where(F.col("status") == "ok")
    feats = FE.build_features(parsed, "serve", keep=("request_id",))
    masked = feats.withColumn("mask", FE.presence_mask())
    filled = FE.impute(masked, FE.fit_medians(training_table(spark, data_dir)))
    n_present = F.aggregate("mask", F.lit(0.0), lambda acc, x: acc + x).cast("int")
    return filled.select("request_id", n_present.alias("n_present"), "mask", *FEATURES)


def assign_folds(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Seeded, shuffled K-fold label per training galaxy; fold sizes differ by at most one."""
    from ..operators.ranking import assign_folds as folds
    return folds(training_table(spark, data_dir).select("objid"), "objid", k, seed)


def holdout_split(spark: SparkSession, data_dir: str, fractions=(0.7, 0.3),
                  names=("train", "test"), seed: int = 42) -> DataFrame:
    """Seeded train/test split of the training galaxies by fixed fractions."""
    from ..operators.ranking import split
    return split(training_table(spark, data_dir).select("objid"), "objid", fractions, names, seed)
