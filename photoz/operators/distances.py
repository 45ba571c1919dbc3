"""Distance and 3-D position operators over any table with a redshift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import distances as D


def add_distances(df: DataFrame, z: str = "redshift") -> DataFrame:
    """Add comoving, light-travel and luminosity distances in Gly."""
    return df.withColumns({"comoving_gly": D.comoving_gly(z),
                           "light_travel_gly": D.light_travel_gly(z),
                           "luminosity_gly": D.luminosity_gly(z)})


def add_positions(df: DataFrame, mode: str = "comoving", z: str = "redshift",
                  ra: str = "ra", dec: str = "dec") -> DataFrame:
    """Add ``distance_gly`` (by ``mode``) and the Cartesian position x, y, z_pos."""
    out = df.withColumn("distance_gly", D.distance_gly(z, mode))
    return out.withColumns(D.cartesian(F.col("distance_gly"), ra, dec))


def scale_positions(df: DataFrame, radius: float = 16.0, floor: float = 1e-6) -> DataFrame:
    """Scale positions so the farthest point lies at ``radius``.

    The largest distance is one global aggregate (partial maxima per
    partition, one number to the driver); the scaling is then a plain
    projection with that factor as a literal.
    """
    far = df.agg(F.max("distance_gly")).first()[0]
    factor = F.lit(radius / max(far if far is not None else 0.0, floor))
    return df.withColumns({"sx": F.col("x") * factor, "sy": F.col("y") * factor, "sz": F.col("z_pos") * factor})
