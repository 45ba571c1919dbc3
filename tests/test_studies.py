"""Structural laws of the model studies, on the smallest tables (model quality is tested elsewhere)."""

from pyspark.sql import functions as F

from photoz.operators import metrics as M
from photoz.plans import models
from photoz.plans.common import table


def _n_hard_in_training(spark, data_dir):
    hard = M.hard_set_ids(table(spark, data_dir, "oof_predictions")).select("objid")
    return models.folded_features(spark, data_dir).join(hard, "objid", "left_semi").count()


def test_exclusion_regimes_score_the_right_rows(spark, sf001):
    out = {(r["regime"], r["model"]): r for r in models.exclusion_study(spark, sf001).collect()}
    n = models.folded_features(spark, sf001).count()
    n_hard = _n_hard_in_training(spark, sf001)
    for m in models.BASES:
        assert out[("keep", m)]["n_scored"] == n and out[("keep", m)]["ratio"] == 1.0
        assert out[("drop_train", m)]["n_scored"] == n
        assert out[("drop_all", m)]["n_scored"] == n - n_hard


def test_stack_predicts_every_row_once_from_other_folds(spark, sf001):
    stack = models.stacked_ensemble(spark, sf001).toPandas()
    folded = models.folded_features(spark, sf001).toPandas()
    assert stack["objid"].is_unique and set(stack["model"]) == {"STACK"}
    merged = stack.merge(folded[["objid", "fold"]], on="objid", suffixes=("", "_own"))
    assert len(merged) == len(folded) and (merged["fold"] == merged["fold_own"]).all()


def test_clean_stack_segments_add_up(spark, sf001):
    out = models.clean_stack_study(spark, sf001).toPandas()
    n = models.folded_features(spark, sf001).count()
    assert set(out["model"]) == {"RF", "HGB", "MLP", "STACK"}
    for m, g in out.groupby("model"):
        seg = dict(zip(g["segment"], g["n"]))
        assert seg["all"] == n and seg["normal"] + seg.get("hard", 0) == n


def test_ablation_shares_rows_and_folds(spark, sf001):
    out = models.feature_ablation(spark, sf001, trees=20).toPandas()
    f16 = out[out["feature_set"] == "f16"].set_index("segment")
    f21 = out[out["feature_set"] == "f21"].set_index("segment")
    assert (f16["delta"] == 0).all()
    assert (f16["n"] == f21.loc[f16.index, "n"]).all()
    assert ((f21["sigma_mad"] - f16.loc[f21.index, "sigma_mad"] - f21["delta"]).abs() < 1e-12).all()


def test_cross_val_records_metrics(spark, sf001):
    oof = models.cross_val_predictions(spark, sf001, run_id="cv-test", models=("LR",))
    assert oof.groupBy("objid").count().where(F.col("count") != 1).count() == 0
