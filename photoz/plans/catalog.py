"""Catalog jobs: matching, selection, the frozen catalog and views of it.

Most jobs read "the catalog": the frozen, uncapped catalog of a data folder.
It is built once per session and data folder, written as a table under the
session's checkpoint folder, and later jobs read that table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import RAW_FIELDS, is_missing
from ..operators import catalog as C
from ..operators.metrics import hard_set_ids
from ..operators.quantiles import exact_median
from ..operators.ranking import sample_n
from ..session import scratch_path
from ..sources import sinks
from .common import input_version, table

_FROZEN: dict = {}


def _photo(spark, data_dir):
    return table(spark, data_dir, "photo_obj")


def _spec(spark, data_dir):
    return table(spark, data_dir, "spec_obj")


def frozen_catalog(spark: SparkSession, data_dir: str, n_max: int = 0, seed: int = 42) -> DataFrame:
    """The frozen catalog of ``data_dir``, built on first use in this session."""
    key = (spark.sparkContext.applicationId, input_version(spark, data_dir, "photo_obj", "spec_obj"), n_max, seed)
    path = _FROZEN.get(key)
    if path is None:
        path = scratch_path(spark, "catalog")
        C.freeze_catalog(_photo(spark, data_dir), _spec(spark, data_dir), path, n_max, seed)
        _FROZEN[key] = path
    return spark.read.parquet(path).select(*C.CATALOG_COLUMNS)


def freeze_catalog(spark: SparkSession, data_dir: str, n_max: int = 600000, seed: int = 42,
                   path: str | None = None) -> DataFrame:
    """Build, write and return the frozen catalog (capped at ``n_max`` galaxies)."""
    path = path or scratch_path(spark, "catalog")
    out = C.freeze_catalog(_photo(spark, data_dir), _spec(spark, data_dir), path, n_max, seed)
    return out


def galaxy_spectra_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every photometric object paired with each of its spectra."""
    pairs = C.match_spectra(_photo(spark, data_dir), _spec(spark, data_dir))
    return pairs.select("objid", "specObjID", "ra", "dec", "run", "camcol", "field", "clean",
                        "z", "zWarning", "class")


def select_galaxies(spark: SparkSession, data_dir: str, z_min: float = C.Z_MIN,
                    z_max: float = C.Z_MAX) -> DataFrame:
    """Matched pairs that are clean galaxies with good redshifts in range."""
    pairs = C.match_spectra(_photo(spark, data_dir), _spec(spark, data_dir))
    return C.select_galaxies(pairs, z_min, z_max).select("objid", "specObjID", "redshift",
                                                         "run", "camcol", "field")


def dedupe_spectra(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per selected galaxy with its lowest spectrum id and its spectrum count."""
    best = C.best_spectra(_spec(spark, data_dir))
    clean = C.clean_photo(_photo(spark, data_dir)).select(F.col("objid").alias("bestObjID"))
    return (best.join(clean, "bestObjID", "left_semi")
                .select(F.col("bestObjID").alias("objid"), "specObjID", "redshift", "n_spectra"))


def enrich_catalog(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Catalog rows with ten extra photometric columns, written and returned in idx order."""
    fields = [f"{kind}_{b}" for kind in ("cModelMag", "psfMag") for b in C.BANDS]
    cat = frozen_catalog(spark, data_dir).select("idx", "objid", "redshift")
    out = C.enrich(cat, _photo(spark, data_dir), fields)
    n_missing = sum((F.col(f).isNull() | F.isnan(f)).cast("int") for f in fields)
    out = out.select("idx", "objid", "redshift", *fields, n_missing.alias("n_missing"))
    path = path or scratch_path(spark, "enriched_catalog")
    sinks.write_catalog(out, path)
    return spark.read.parquet(path).orderBy("idx")


def catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, distinct fields, band frames to fetch and the redshift range."""
    cat = frozen_catalog(spark, data_dir)
    base = cat.agg(F.count(F.lit(1)).alias("n_rows"),
                   F.count_distinct(*C.FRAME_KEY).alias("n_fields"),
                   F.min("redshift").alias("z_min"), F.max("redshift").alias("z_max"))
    med = exact_median(cat, [], "redshift", "z_median")
    return (base.withColumn("_k", F.lit(1)).join(med.withColumn("_k", F.lit(1)), "_k")
                .select("n_rows", "n_fields", (F.col("n_fields") * 5).alias("n_band_frames"),
                        "z_min", "z_median", "z_max"))


def zwarning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct spectra per (class, zWarning), with the objects they point at."""
    spec = _spec(spark, data_dir).dropDuplicates(["specObjID"])
    return spec.groupBy("class", "zWarning").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.when(F.col("bestObjID") != 0, F.col("bestObjID"))).alias("n_objects"))


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per raw feature column and rows missing any, in one pass."""
    cat = frozen_catalog(spark, data_dir)
    any_missing = None
    for c in RAW_FIELDS:
        any_missing = is_missing(c) if any_missing is None else any_missing | is_missing(c)
    wide = cat.agg(*[F.count_if(is_missing(c)).alias(c) for c in RAW_FIELDS],
                   F.count(F.lit(1)).alias("_n"), F.count_if(any_missing).alias("_any"))
    arr = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("n_missing")) for c in RAW_FIELDS])
    return wide.select(F.inline(arr), F.col("_n").alias("n_rows"), F.col("_any").alias("n_rows_any"))


def nested_subset(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """Catalog rows with ``perm < n``."""
    return C.nested_subset(frozen_catalog(spark, data_dir), n).select("idx", "objid", "perm", "redshift")


def sample_galaxies(spark: SparkSession, data_dir: str, n: int = 100000, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, N)`` catalog galaxies drawn without replacement for ``seed``.

    The catalog's ``perm`` is already the seeded shuffle for its own seed, so
    that case is a pushed-down filter; another seed re-ranks.
    """
    cat = frozen_catalog(spark, data_dir)
    if seed == 42:
        picked = cat.where(F.col("perm") < n)
    else:
        picked = sample_n(cat, n, "objid", seed)
    return picked.select("objid", "redshift", "dered_r")


def head_and_tail_rows(spark: SparkSession, data_dir: str, order: str = "redshift", n: int = 5) -> DataFrame:
    """First and last ``n`` catalog rows by ``order`` (ties by objid)."""
    cat = frozen_catalog(spark, data_dir)
    return C.head_and_tail(cat, order, "objid", n, ["objid", order]).select(
        "end", F.col("rank").cast("int"), "objid", order)


def shard_assignment(spark: SparkSession, data_dir: str, k: int = 64) -> DataFrame:
    """Contiguous idx shards for image building, with their output names."""
    cat = frozen_catalog(spark, data_dir)
    n_rows = cat.count()
    sharded = C.assign_shards(cat, k, n_rows)
    out = sharded.groupBy("shard").agg(
        F.min("idx").alias("start_idx"), (F.max("idx") + 1).alias("end_idx"),
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(*C.FRAME_KEY).alias("n_fields"))
    return out.withColumn("name", F.format_string("images_%07d_%07d", "start_idx", "end_idx"))


def hard_set_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows of the stored hard objects."""
    cat = frozen_catalog(spark, data_dir)
    ids = table(spark, data_dir, "hard_ids").where(F.col("objid").isNotNull())
    return C.restrict_to(cat, ids).select("idx", "objid", "redshift", "dered_r", "modelMagErr_r")


def flag_hard_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog row with its hard-set flag and whether it has stored predictions."""
    cat = frozen_catalog(spark, data_dir).select("idx", "objid")
    oof = table(spark, data_dir, "oof_predictions")
    flagged = C.flag_members(cat, hard_set_ids(oof), "hard")
    return C.flag_members(flagged, oof.select("objid"), "in_oof").select("idx", "objid", "hard", "in_oof")
