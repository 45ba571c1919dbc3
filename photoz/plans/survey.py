"""Jobs over the whole survey, galaxies without a spectrum included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import FEATURES, RAW_FIELDS, present
from ..operators import distances as DO
from ..operators import features as FE
from ..operators.catalog import clean_photo
from ..session import scratch_path
from ..sources.tables import union_chunks
from .catalog import frozen_catalog
from .common import table
from .features import training_table
from .models import fitter, folded_features

EXTENDED = 0.145  # stars have a smaller difference between psf and model magnitude
FOLDS = 3


def survey_galaxies(spark: SparkSession, data_dir: str) -> DataFrame:
    """All catalog galaxies, and clean extended objects without any spectrum (``z_spec`` is NULL there)."""
    columns = ["objid", "ra", "dec", *RAW_FIELDS]
    known = frozen_catalog(spark, data_dir).select(*columns, F.col("redshift").alias("z_spec"))
    observed = table(spark, data_dir, "spec_obj").select(F.col("bestObjID").alias("objid")).distinct()
    extended = present("psfMag_r") - present("modelMag_r") > EXTENDED
    rest = clean_photo(table(spark, data_dir, "photo_obj").where(extended)).join(observed, "objid", "left_anti")
    return known.unionByName(rest.select(*columns, F.lit(None).cast("double").alias("z_spec")))


def redshift_catalog(spark: SparkSession, data_dir: str, trees: int = 60) -> DataFrame:
    """A redshift and a place in space for every galaxy: measured where there is a spectrum, else predicted.

    Every galaxy also gets a predicted redshift.  Training galaxies are dealt to folds,
    and one forest per fold learns from the other folds; it predicts the training
    galaxies of its fold and an equal share of all others, so no galaxy is predicted by a
    model that learned from it.
    """
    rows = FE.build_features(survey_galaxies(spark, data_dir), "serve", keep=("objid", "ra", "dec", "z_spec"))
    filled = FE.impute(rows, FE.fit_medians(training_table(spark, data_dir)))
    folded = folded_features(spark, data_dir, FOLDS)
    dealt = filled.join(folded.select("objid", "fold"), "objid", "left").withColumn(
        "fold", F.coalesce("fold", F.pmod(F.xxhash64("objid"), F.lit(FOLDS)).cast("int")))
    root = scratch_path(spark, "redshift_catalog")
    dealt.write.partitionBy("fold").parquet(f"{root}/features")
    parts = []
    for fold in range(FOLDS):
        model = fitter("RF", FEATURES, trees)(folded.where(F.col("fold") != fold))
        parts.append(model.predict(spark.read.parquet(f"{root}/features").where(F.col("fold") == fold), "z_phot")
                     .select("objid", "ra", "dec", "z_spec", "z_phot"))
    union_chunks(parts).write.parquet(f"{root}/predicted")
    known = F.col("z_spec").isNotNull()
    out = spark.read.parquet(f"{root}/predicted").withColumns(
        {"source": F.when(known, "spec").otherwise("phot"), "z": F.coalesce("z_spec", "z_phot")})
    return DO.add_positions(out, z="z").select("objid", "z_spec", "z_phot", "source", "z", "distance_gly", "x", "y", "z_pos")
