"""Nearest neighbours on the sky against comparing all pairs."""

import math

import numpy as np
import pytest

from photoz.operators.sky import nearest_on_sky
from photoz.plans import requests


def separation(ra1, dec1, ra2, dec2):
    """Angle in arcseconds from the chord between two unit vectors."""
    def unit(ra, dec):
        a, d = math.radians(ra), math.radians(dec)
        return np.array([math.cos(d) * math.cos(a), math.cos(d) * math.sin(a), math.sin(d)])

    return math.degrees(2 * math.asin(min(1.0, np.linalg.norm(unit(ra1, dec1) - unit(ra2, dec2)) / 2))) * 3600


def test_matches_all_pairs_at_the_seam_and_poles(spark):
    draw = np.random.default_rng(8)
    places = [(0.0, 0.0), (359.9999, 30.0), (10.0, 90.0), (200.0, -89.9995), (120.0, 45.0)]
    targets = [(i, (ra + draw.normal(0, 0.003)) % 360, float(np.clip(dec + draw.normal(0, 0.003), -90, 90)))
               for i, (ra, dec) in enumerate(places * 30)]
    points = [((ra + draw.normal(0, 0.003)) % 360, float(np.clip(dec + draw.normal(0, 0.003), -90, 90))) for ra, dec in places * 20]
    points += [(None, 1.0), (float("nan"), 2.0), (float("inf"), 3.0), (50.0, 50.0)]
    df = spark.createDataFrame(points + points[:3], "ra double, dec double")
    got = {(r["ra"], r["dec"]): r for r in nearest_on_sky(df, spark.createDataFrame(targets, "id long, ra double, dec double"), 8.0).collect()}
    want = {}
    for p in points[:100]:
        best = min((separation(*p, *t[1:]), t[0]) for t in targets)
        if best[0] <= 8:
            want[p] = best
    assert len(want) > 30 and set(got) == set(want)
    for p, (sep, i) in want.items():
        assert got[p]["id"] == i and got[p]["sep_arcsec"] == pytest.approx(sep, abs=1e-6)


def test_ties_and_wrap(spark):
    targets = spark.createDataFrame([(5, 359.999, 0.0), (3, 0.001, 0.0), (4, 0.001, 0.0)], "id long, ra double, dec double")
    points = spark.createDataFrame([(0.001, 0.0), (360.001, 0.0), (-0.001, 0.0), (0.1, 0.0)], "ra double, dec double")
    got = {r["ra"]: r["id"] for r in nearest_on_sky(points, targets, 8.0).collect()}
    assert got == {0.001: 3, 360.001: 3, -0.001: 5}


def test_audit_of_served_redshifts(spark, sf001):
    rows = requests.audit_served_redshifts(spark, sf001).toPandas()
    asked = {r["request_id"]: r for r in requests._requests(spark, sf001).collect()}
    galaxies = requests.frozen_catalog(spark, sf001).select("objid", "ra", "dec", "redshift").collect()
    served = requests.table(spark, sf001, "mixture_outputs").select("request_id", "head").distinct().toPandas()
    want = {}
    for i, r in asked.items():
        if r["ra"] is not None and r["dec"] is not None:
            sep, objid, z = min((separation(r["ra"], r["dec"], g["ra"], g["dec"]), g["objid"], g["redshift"]) for g in galaxies)
            if sep <= 8:
                want[i] = (objid, z)
    assert set(map(tuple, rows[["request_id", "head"]].to_numpy())) == {(i, h) for i, h in served.to_numpy() if i in want}
    assert all(want[r["request_id"]] == (r["objid"], r["redshift"]) for r in rows.to_dict("records"))
    assert np.allclose(rows["dz"], (rows["z"] - rows["redshift"]) / (1 + rows["redshift"]))
