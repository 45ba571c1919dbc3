import math

import numpy as np
import pytest

from photoz.plans import analysis
from photoz.plans.common import reference_sql

from .oracle import assert_same


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_smd_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(analysis.hard_set_smd(spark, data_dir), data_dir, reference_sql("hard_set_smd"), ["column"],
                rel=1e-7, abs_tol=1e-9)


def test_pair_density_matches_numpy_and_takes_constant_columns(spark, sf001, monkeypatch):
    train = analysis.training_table(spark, sf001).select(*analysis.PAIR_COLUMNS).toPandas()
    got = analysis.pair_density(spark, sf001).toPandas()
    pair = got[(got.col_a == "dered_r") & (got.col_b == "g_r")]
    want = np.histogram2d(train.dered_r, train.g_r, bins=20)[0]
    assert pair["count"].sum() == len(train) == want.sum()
    assert {(r.bin_a, r.bin_b): r.count for r in pair.rename(columns={"count": "n"}).itertuples()}.keys() == set(zip(*map(list, want.nonzero())))
    x, h = train.redshift, train.redshift.std() * len(train) ** -0.2
    centre = x.min() + 7.5 * (x.max() - x.min()) / 20
    density = got[(got.col_a == "redshift") & got.col_b.isna() & (got.bin_a == 7)].density.iloc[0]
    assert density == pytest.approx(np.mean(np.exp(-((centre - x) / h) ** 2 / 2)) / (h * math.sqrt(2 * math.pi)))

    constant = spark.createDataFrame([(1.0, 0.1 * i, 0.5, 18.0, 0.2) for i in range(5)], "g_r double, u_g double, r_i double, dered_r double, redshift double")
    monkeypatch.setattr(analysis, "training_table", lambda *_: constant)
    flat = analysis.pair_density(spark, sf001).where("col_a = 'dered_r' and col_b = 'g_r'").collect()
    assert [(r["bin_a"], r["bin_b"], r["count"]) for r in flat] == [(0, 0, 5)]
    assert [r["count"] for r in analysis.colour_redshift_hexbin(spark, sf001).collect()] == [5]
