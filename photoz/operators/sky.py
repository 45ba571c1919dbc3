"""Match points on the sky to their nearest neighbour in another table.

Directions become unit vectors, and space is cut in cubes a few radii wide.  A
point looks only in the cubes that a ball of one radius around it touches, so the
match is an equi-join on cubes.  Unit vectors have no seam at right ascension 0 and
no poles, so neither needs special care.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import angular_sep_deg

AXES = ("vx", "vy", "vz")


def direction(ra: Column, dec: Column) -> dict[str, Column]:
    """Unit vector of a position in degrees."""
    a, d = F.radians(ra), F.radians(dec)
    return dict(zip(AXES, (F.cos(d) * F.cos(a), F.cos(d) * F.sin(a), F.sin(d))))


def nearest_on_sky(points: DataFrame, targets: DataFrame, radius_arcsec: float, width: float = 8.0) -> DataFrame:
    """The nearest of ``targets`` (``id, ra, dec``) to each distinct position of ``points`` (``ra, dec``).

    Returns ``ra, dec, id, sep_arcsec`` for positions with a target within the radius,
    inclusive; ties go to the smallest id.  Positions that are null or not finite match nothing.
    ``width`` is the side of a cube in radii: wider cubes copy fewer points but hold more candidates.
    """
    reach = 2 * math.sin(math.radians(radius_arcsec / 3600) / 2) * (1 + 1e-6) + 1e-12
    side = width * reach
    finite = (F.abs("ra") < float("inf")) & (F.abs("dec") < float("inf"))
    cubes = [F.explode(F.sequence(F.floor((F.col(c) - reach) / side), F.floor((F.col(c) + reach) / side))).alias(f"c{c}") for c in AXES]
    spread = points.where(finite).select("ra", "dec").distinct().select("*", *[v.alias(c) for c, v in direction(F.col("ra"), F.col("dec")).items()])
    for cube in cubes:
        spread = spread.select("*", cube)
    placed = targets.where(finite).select("id", F.col("ra").alias("_ra"), F.col("dec").alias("_dec"),
                                          *[F.floor(v / side).alias(f"c{c}") for c, v in direction(F.col("ra"), F.col("dec")).items()])
    away = angular_sep_deg(F.pmod("ra", F.lit(360.0)), F.col("dec"), F.pmod("_ra", F.lit(360.0)), F.col("_dec")) * 3600
    near = spread.join(placed, [f"c{c}" for c in AXES]).select("ra", "dec", F.struct(away.alias("sep_arcsec"), "id").alias("best"))
    best = near.where(F.col("best.sep_arcsec") <= radius_arcsec).groupBy("ra", "dec").agg(F.min("best").alias("best"))
    return best.select("ra", "dec", "best.id", "best.sep_arcsec")
