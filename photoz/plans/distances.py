"""Distance jobs: redshift to distance, 3-D position, a scaled point cloud and groups of close galaxies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import distances as DO
from ..operators.groups import linked_groups
from .catalog import frozen_catalog


def redshift_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comoving, light-travel and luminosity distance of every catalog galaxy."""
    cat = frozen_catalog(spark, data_dir).select("objid", "redshift")
    return DO.add_distances(cat)


def galaxy_positions(spark: SparkSession, data_dir: str, mode: str = "comoving") -> DataFrame:
    """Every catalog galaxy placed in 3-D space (Gly), y towards the pole."""
    cat = frozen_catalog(spark, data_dir).select("objid", "ra", "dec", "redshift")
    return DO.add_positions(cat, mode).select("objid", "distance_gly", "x", "y", "z_pos")


def scaled_positions(spark: SparkSession, data_dir: str, radius: float = 16.0,
                     mode: str = "comoving") -> DataFrame:
    """Galaxy positions scaled so the farthest one sits at ``radius``."""
    pos = galaxy_positions(spark, data_dir, mode)
    return DO.scale_positions(pos, radius).select("objid", "sx", "sy", "sz")


def galaxy_groups(spark: SparkSession, data_dir: str, link: float = 0.003) -> DataFrame:
    """Groups of catalog galaxies connected by links of at most ``link`` billion light years in comoving space."""
    points = galaxy_positions(spark, data_dir).select(F.col("objid").alias("id"), "x", "y", F.col("z_pos").alias("z"))
    return linked_groups(points, link).withColumnRenamed("id", "objid")
