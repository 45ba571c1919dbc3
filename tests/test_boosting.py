"""Boosted trees: planted signals, and few steps however many trees there are."""

import numpy as np
import pytest

from photoz.operators.boosting import fit_boosted
from photoz.operators.training import feature_importances


@pytest.fixture(scope="module")
def rows(spark):
    draw = np.random.default_rng(7)
    x = draw.normal(size=(4000, 3))
    y = np.where(x[:, 1] > 0.3, 0.2, 0.0) + 0.1 * x[:, 0] + 0.001 * draw.normal(size=4000)
    return spark.createDataFrame([(i, *map(float, r), float(t)) for i, (r, t) in enumerate(zip(x, y))],
                                 "objid long, a double, b double, c double, redshift double").persist()


@pytest.mark.parametrize("block_rows", [10**6, 1000])
def test_boosting_learns_a_planted_signal(rows, block_rows):
    model = fit_boosted(rows, ("a", "b", "c"), block_rows=block_rows)
    error = model.predict(rows).selectExpr("avg(pow(pred - redshift, 2)) / var_pop(redshift) as e").first()["e"]
    importance = dict(feature_importances(model))
    assert error < 0.05 and importance["c"] < min(importance["a"], importance["b"])


def test_boosted_trees_do_not_depend_on_how_rows_are_dealt(rows):
    steps = rows.selectExpr("objid", "pmod(objid, 7) as a", "pmod(hash(objid), 10) as b", "redshift + pmod(objid, 7) as redshift")
    one, many = (fit_boosted(steps.repartition(n), ("a", "b"), block_rows=1000) for n in (1, 7))
    assert (one.feature == many.feature).all()
    np.testing.assert_allclose(one.value, many.value, atol=1e-6)


def test_boosting_takes_few_jobs(spark, rows):
    spark.sparkContext.setJobGroup("boosting", "boosting")
    fit_boosted(rows, ("a", "b", "c"))
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("boosting")
    spark.sparkContext.setJobGroup("others", "others")
    assert 0 < len(jobs) <= 10
