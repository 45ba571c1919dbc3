"""Redshifts for the whole survey: which galaxies are in, and that no model predicts what it learned from."""

import numpy as np
import pytest

from photoz.plans import features, survey
from photoz.plans.common import table

from .oracle import duckdb_frame

GALAXIES = """
WITH photo AS (SELECT DISTINCT ON (objid) * FROM photo_obj WHERE clean = 1)
SELECT objid FROM photo
WHERE objid NOT IN (SELECT bestObjID FROM spec_obj)
  AND isfinite(psfMag_r) AND isfinite(modelMag_r) AND psfMag_r > -100 AND modelMag_r > -100
  AND psfMag_r - modelMag_r > 0.145"""


@pytest.fixture(scope="module")
def rows(spark, sf01):
    return survey.redshift_catalog(spark, sf01, trees=30).toPandas()


def test_every_galaxy_once(spark, sf01, rows):
    known = {r["objid"]: r["redshift"] for r in survey.frozen_catalog(spark, sf01).collect()}
    assert rows["objid"].is_unique and set(rows["objid"]) == set(known) | set(duckdb_frame(sf01, GALAXIES)["objid"])
    spec = rows[rows["source"] == "spec"]
    assert dict(zip(spec["objid"], spec["z"])) == known
    phot = rows[rows["source"] == "phot"]
    assert phot["z_spec"].isna().all() and (phot["z"] == phot["z_phot"]).all() and rows["z_phot"].notna().all()


def test_predictions_are_accurate(spark, sf01, rows):
    train = features.training_table(spark, sf01).select("objid", "redshift").toPandas().merge(rows, on="objid")
    dz = (train["z_phot"] - train["redshift"]) / (1 + train["redshift"])
    assert 1.4826 * np.median(np.abs(dz - np.median(dz))) <= 0.03


def test_no_model_predicts_what_it_learned(spark, sf01, monkeypatch):
    """Stand-in models that give 1 for a galaxy they learned from and 0 otherwise."""
    class Remember:
        def __init__(self, train):
            self.seen = {tuple(r) for r in train.select(*features.FEATURES).collect()}

        def predict(self, df, out):
            found = [(r["objid"], float(tuple(r[f] for f in features.FEATURES) in self.seen)) for r in df.collect()]
            return df.join(spark.createDataFrame(found, f"objid long, {out} double"), "objid")

    monkeypatch.setattr(survey, "fitter", lambda *_: Remember)
    predicted = survey.redshift_catalog(spark, sf01).select("objid", "z_phot").toPandas()
    assert len(predicted) > 0 and (predicted["z_phot"] == 0).all()
    assert table(spark, sf01, "photo_obj").count() >= len(predicted)
