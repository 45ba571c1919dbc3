import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from photoz.functions.columns import FEATURES
from photoz.operators import mlp as MLP
from photoz.operators import training as TR
from photoz.plans import models


def _planted(spark, n=600, seed=3):
    """Made-up rows with a known linear signal plus a nearly collinear pair of columns."""
    rng = np.random.default_rng(seed)
    a = rng.normal(size=n)
    b = rng.normal(size=n)
    c = a + 1e-6 * rng.normal(size=n)
    y = 0.1 + 0.03 * a - 0.02 * b + 0.001 * rng.normal(size=n)
    rows = [(i, float(a[i]), float(b[i]), float(c[i]), float(y[i]), i % 3) for i in range(n)]
    return spark.createDataFrame(rows, "objid long, a double, b double, c double, redshift double, fold int")


def test_linear_matches_exact_least_squares(spark):
    df = _planted(spark)
    model = TR.fit_linear(df, ["a", "b", "c"])
    pdf = df.toPandas()
    x = pdf[["a", "b", "c"]].to_numpy()
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    sol, *_ = np.linalg.lstsq(np.column_stack([np.ones(len(x)), x]), pdf["redshift"].to_numpy(), rcond=None)
    got = model.predict(df).orderBy("objid").toPandas()["pred"].to_numpy()
    want = np.column_stack([np.ones(len(x)), x]) @ sol
    np.testing.assert_allclose(got, want, rtol=1e-6, atol=1e-9)


def test_linear_is_independent_of_partitioning(spark):
    df = _planted(spark)
    one = TR.fit_linear(df.coalesce(1), ["a", "b"])
    many = TR.fit_linear(df.repartition(7), ["a", "b"])
    np.testing.assert_allclose(one.coef, many.coef, rtol=1e-9)
    assert one.intercept == pytest.approx(many.intercept, rel=1e-9)


def test_out_of_fold_never_sees_its_fold(spark):
    df = _planted(spark)

    class FoldSpy:
        """Predicts the largest fold label it was trained on."""

        def __init__(self, train):
            self.seen = train.agg(F.collect_set("fold")).first()[0]

        def predict(self, d, out="pred"):
            return d.withColumn(out, F.lit(float(max(self.seen))))

    out = TR.cross_val_predict(df, FoldSpy, "spy", ["a"]).toPandas()
    assert out["objid"].is_unique and len(out) == 600
    for fold, pred in zip(out["fold"], out["pred"]):
        assert pred == max(f for f in (0, 1, 2) if f != fold)


def test_folds_are_fitted_at_the_same_time(spark):
    together = threading.Barrier(3)

    class Waiting:
        """Can be fitted only while the other folds are being fitted."""

        def __init__(self, train):
            together.wait(timeout=60)

        def predict(self, d, out="pred"):
            return d.withColumn(out, F.lit(0.0))

    assert TR.cross_val_predict(_planted(spark), Waiting, "waiting", ["a"]).count() == 600


def test_mlp_learns_planted_signal(spark):
    df = _planted(spark, n=3000)
    model = MLP.fit_mlp(df, ["a", "b"], layers=(16, 8), max_epochs=60, batch=128)
    pdf = model.predict(df).toPandas()
    resid = pdf["pred"] - pdf["redshift"]
    assert np.sqrt((resid ** 2).mean()) < 0.5 * pdf["redshift"].std()


def test_mlp_learns_in_single_precision(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(MLP.averaging, "train", lambda rows, start, *rest, **options: (
        seen.append(rows.schema["x"].dataType.simpleString()), MLP.averaging.Fitted(start, 0, 0.0))[1])
    MLP.fit_mlp(_planted(spark, n=50), ["a", "b"], layers=(4,))
    assert seen == ["array<float>"]
    params = [p.astype(np.float32) for p in MLP.init_params([2, 4, 15], 1)]
    found = MLP.gradients(params, np.ones((3, 2), np.float32), np.ones(3, np.float32), 1e-4, "mdn", 5)
    assert {g.dtype for g in found} == {np.dtype(np.float32)}


def test_mixture_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    params = MLP.init_params([4, 6, 15], 1)
    x = rng.normal(size=(7, 4))
    y = rng.normal(size=7)
    grads = MLP.gradients(params, x, y, 0.0, "mdn", 5)

    def loss(p):
        return MLP.output_loss(MLP.forward(p, x)[-1], y, "mdn", 5)[0].mean()

    for j, i in ((0, (1, 3)), (2, (2, 12)), (3, (7,))):
        up = [q.copy() for q in params]
        dn = [q.copy() for q in params]
        up[j][i] += 1e-6
        dn[j][i] -= 1e-6
        assert grads[j][i] == pytest.approx((loss(up) - loss(dn)) / 2e-6, rel=1e-5, abs=1e-9)


def test_shortlist_walk_is_greedy_and_bounded():
    corr = {("a", "b"): 0.97, ("a", "c"): 0.2, ("b", "c"): 0.1, ("c", "d"): -0.96, ("a", "d"): 0.0}
    assert models.shortlist(["a", "b", "c", "d", "e"], corr, top=15, max_corr=0.95) == ["a", "c", "e"]
    assert models.shortlist(["a", "b", "c", "d", "e"], corr, top=2) == ["a", "c"]


def _smad(pdf):
    dz = (pdf["pred"] - pdf["redshift"]) / (1 + pdf["redshift"])
    return 1.4826 * np.median(np.abs(dz - np.median(dz)))


def test_linear_baseline_on_catalog(spark, sf01):
    out = models.linear_baseline(spark, sf01).toPandas()
    n = models.folded_features(spark, sf01).count()
    assert out["objid"].is_unique and len(out) == n and set(out["model"]) == {"LR"}
    assert _smad(out) <= 0.04


def test_holdout_and_importance(spark, sf01):
    hold = models.holdout_baseline(spark, sf01).toPandas()
    assert (hold["pred"] - hold["redshift"]).abs().mean() <= 0.03
    imp = models.forest_importance(spark, sf01, trees=30).toPandas()
    assert imp["importance"].sum() == pytest.approx(1.0)
    assert (imp["importance"] >= 0).all()
    assert set(imp.nsmallest(5, "rank")["feature"]) & {"g_r", "dered_r", "u_g"}
    assert sorted(imp["rank"]) == list(range(1, len(imp) + 1))
    assert len(FEATURES) == 16


def test_shortlist_keeps_no_correlated_pair(spark, sf01):
    out = models.feature_shortlist(spark, sf01).toPandas()
    assert 0 < len(out) <= 15 and list(out["position"]) == list(range(1, len(out) + 1))
    cands = models._candidates(spark, sf01).toPandas()
    corr = cands[list(out["feature"])].corr().abs().to_numpy()
    np.fill_diagonal(corr, 0.0)
    assert (np.nan_to_num(corr) < 0.95).all()


def test_correlation_matrix_matches_pandas(spark, sf01):
    cands = models._candidates(spark, sf01)
    feats = [c for c in cands.columns if c not in ("objid", "redshift")][:8]
    got = models.correlation_matrix(cands, feats)
    want = cands.select(*feats).toPandas().corr()
    for (a, b), r in got.items():
        assert r == pytest.approx(want.loc[a, b], abs=1e-9) or np.isnan(want.loc[a, b])


def test_linear_two_level_merge_equals_one_level(spark):
    df = _planted(spark).repartition(12)
    flat = TR.fit_linear(df, ["a", "b"])
    merged = TR.fit_linear(df, ["a", "b"], merge_width=3)
    np.testing.assert_allclose(flat.coef, merged.coef, rtol=1e-9)
