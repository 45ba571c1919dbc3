import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from photoz.operators import distances as DO
from photoz.plans import distances


def test_distance_plan_has_no_python(spark):
    df = spark.createDataFrame([(1, 0.1)], "id long, redshift double")
    plan = DO.add_distances(df)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_positions_put_y_on_the_pole(spark):
    df = spark.createDataFrame([(1, 0.0, 90.0, 0.1), (2, 90.0, 0.0, 0.1), (3, 0.0, 0.0, 0.1)],
                               "objid long, ra double, dec double, redshift double")
    out = {r["objid"]: r for r in DO.add_positions(df).collect()}
    d = out[1]["distance_gly"]
    assert out[1]["y"] == pytest.approx(d) and abs(out[1]["x"]) < 1e-12
    assert out[2]["z_pos"] == pytest.approx(d) and abs(out[2]["y"]) < 1e-12
    assert out[3]["x"] == pytest.approx(d)


def test_farthest_galaxy_sits_on_the_sphere(spark, sf01):
    out = distances.scaled_positions(spark, sf01, radius=16.0)
    far = out.agg(F.max(F.sqrt(F.col("sx") ** 2 + F.col("sy") ** 2 + F.col("sz") ** 2))).first()[0]
    assert math.isclose(far, 16.0, rel_tol=1e-12)
