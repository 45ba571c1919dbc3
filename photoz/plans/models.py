"""Model jobs: out-of-fold regressors, exclusion, stacking, ablation and feature screening.

All jobs share one folded training table per session and data folder
(seeded 3-fold labels on the 16 training features), written beside the
catalog so every model sees the same folds.  Out-of-fold tables are written
as they are produced and read back, which both persists them and keeps later
plans short.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.columns import BANDS, FEATURES, concentration, present
from ..operators import metrics as M
from ..operators import mlp as MLP
from ..operators import training as TR
from ..operators.features import candidate_features as candidate_table
from ..operators.ranking import assign_folds, split
from ..session import checkpoint_root, scratch_path
from ..sources import sinks
from ..sources.tables import union_chunks
from .catalog import frozen_catalog
from .common import input_version, table
from .features import error_aware_table, training_table

BASES = ("RF", "HGB", "MLP")
ALL_MODELS = ("LR", "RF", "HGB", "MLP")
_FOLDED: dict = {}


def fitter(name: str, features, trees: int = 150):
    """The training function of a named model over ``features``."""
    features = tuple(features)
    if name == "LR":
        return lambda df: TR.fit_linear(df, features)
    if name == "RF":
        return lambda df: TR.fit_forest(df, features, trees=trees)
    if name == "HGB":
        return lambda df: TR.fit_boosted(df, features)
    if name == "MLP":
        return lambda df: MLP.fit_mlp(df, features)
    raise ValueError(f"unknown model {name!r}")


def folded_features(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Training features with seeded fold labels, persisted once per session and folder."""
    key = (spark.sparkContext.applicationId, input_version(spark, data_dir, "photo_obj", "spec_obj"), k, seed)
    path = _FOLDED.get(key)
    if path is None:
        path = scratch_path(spark, "folded")
        assign_folds(training_table(spark, data_dir), "objid", k, seed).write.parquet(path)
        _FOLDED[key] = path
    return spark.read.parquet(path)


def _persist(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return spark.read.parquet(_persist_path(spark, df, name))


def _persist_path(spark: SparkSession, df: DataFrame, name: str) -> str:
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return path


_OOF: dict = {}


def out_of_fold(spark: SparkSession, folded: DataFrame, models, features=FEATURES, train_filter=None,
                score_filter=None, trees: int = 150, name: str = "oof", reuse=None) -> DataFrame:
    """Long OOF table (objid, model, fold, redshift, pred) for ``models``, persisted.

    ``reuse`` names the input and regime (e.g. ``(data_dir, "keep")``); each
    model's persisted table is then kept for the session and reused by any
    later job asking for the same model, features and regime on the same
    input, instead of being fitted again.
    """
    def predicted(m: str) -> DataFrame:
        key = None
        if reuse is not None:
            key = (spark.sparkContext.applicationId, *reuse, m, tuple(features), trees)
        if key is not None and key in _OOF:
            return spark.read.parquet(_OOF[key])
        oof = TR.cross_val_predict(folded, fitter(m, features, trees), m, list(features),
                                   train_filter=train_filter, score_filter=score_filter)
        path = _persist_path(spark, oof, f"{name}_{m}")
        if key is not None:
            _OOF[key] = path
        return spark.read.parquet(path)

    return union_chunks(TR.side_by_side(spark, [partial(predicted, m) for m in models]))


def record_metrics(spark: SparkSession, metrics: DataFrame, run_id: str, params: dict) -> None:
    history = f"{checkpoint_root(spark).rstrip('/')}/photoz/run_history"
    sinks.append_run(sinks.metrics_rows(metrics, run_id, params), history)


def _shared(spark: SparkSession, data_dir: str, regime: str = "keep") -> tuple:
    """Reuse key of out-of-fold tables on the session's folded training table of ``data_dir``.

    Regimes other than ``keep`` leave out hard galaxies, which come from the stored predictions.
    """
    tables = ("photo_obj", "spec_obj") if regime == "keep" else ("photo_obj", "spec_obj", "oof_predictions")
    return (input_version(spark, data_dir, *tables), "folded", regime)


def linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold least squares on standardised features (model 'LR')."""
    return out_of_fold(spark, folded_features(spark, data_dir), ["LR"], reuse=_shared(spark, data_dir))


def forest_regressor(spark: SparkSession, data_dir: str, trees: int = 150) -> DataFrame:
    """Out-of-fold random forest, every feature tried at each split (model 'RF')."""
    return out_of_fold(spark, folded_features(spark, data_dir), ["RF"], trees=trees, reuse=_shared(spark, data_dir))


def boosted_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold gradient-boosted trees with early stopping (model 'HGB')."""
    return out_of_fold(spark, folded_features(spark, data_dir), ["HGB"], reuse=_shared(spark, data_dir))


def mlp_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold multilayer perceptron, 128-64-32 hidden units (model 'MLP')."""
    return out_of_fold(spark, folded_features(spark, data_dir), ["MLP"], reuse=_shared(spark, data_dir))


def cross_val_predictions(spark: SparkSession, data_dir: str, run_id: str = "cross-val",
                          models=ALL_MODELS) -> DataFrame:
    """Out-of-fold predictions of every model on shared folds, recorded in the run history."""
    oof = _persist(spark, out_of_fold(spark, folded_features(spark, data_dir), models, name="oof_all",
                                      reuse=_shared(spark, data_dir)), "oof_all")
    record_metrics(spark, M.photoz_metrics(oof, by=["model"]), run_id, {"k": "3", "seed": "42"})
    return oof


def _hard_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.hard_set_ids(table(spark, data_dir, "oof_predictions")).select("objid")


def _with_hard(df: DataFrame, hard: DataFrame) -> DataFrame:
    flag = hard.select("objid", F.lit(True).alias("hard"))
    return df.join(flag, "objid", "left").withColumn("hard", F.coalesce("hard", F.lit(False)))


def exclusion_study(spark: SparkSession, data_dir: str, models=BASES) -> DataFrame:
    """Does leaving hard galaxies out of training help?  Three regimes on the same folds.

    ``keep`` trains and scores every row; ``drop_all`` removes hard rows
    before folding, so they are neither trained on nor scored; ``drop_train``
    removes them from training folds but still scores them.
    """
    folded = _with_hard(folded_features(spark, data_dir), _hard_ids(spark, data_dir))
    folded = _persist(spark, folded, "folded_hard")
    regimes = {"keep": (None, None), "drop_all": (~F.col("hard"), ~F.col("hard")),
               "drop_train": (~F.col("hard"), None)}

    def measured(regime: str) -> DataFrame:
        tr, sc = regimes[regime]
        oof = out_of_fold(spark, folded, models, train_filter=tr, score_filter=sc, name=f"oof_{regime}",
                          reuse=_shared(spark, data_dir, regime))
        m = M.photoz_metrics(oof, by=["model"])
        return m.select(F.lit(regime).alias("regime"), "model", F.col("n").alias("n_scored"), "sigma_mad", "outlier_rate")

    parts = TR.side_by_side(spark, [partial(measured, regime) for regime in regimes])
    out = union_chunks(parts)
    keep = out.where(F.col("regime") == "keep").select("model", F.col("sigma_mad").alias("_keep"))
    return (out.join(keep, "model")
               .withColumn("ratio", F.when(F.col("regime") == "keep", F.lit(1.0))
                           .otherwise(F.col("_keep") / F.col("sigma_mad")))
               .select("regime", "model", "n_scored", "sigma_mad", "outlier_rate", "ratio"))


def _wide(oof: DataFrame, models) -> DataFrame:
    return (oof.groupBy("objid", "fold", "redshift").pivot("model", list(models)).agg(F.first("pred"))
               .select("objid", "fold", "redshift", *[F.col(m).alias(f"pred_{m}") for m in models]))


def stack_out_of_fold(spark: SparkSession, folded: DataFrame, bases=BASES, train_filter=None,
                      inner_k: int = 3, seed: int = 42) -> DataFrame:
    """Outer-fold predictions of each base and of their linear blend ('STACK').

    Per outer fold: inner ``inner_k``-fold predictions of the bases on the
    outer training part train a least-squares blend; the bases are refitted
    on the whole outer training part, predict the outer test fold, and the
    blend combines them.  ``train_filter`` removes rows from every training
    part (outer and inner); test folds are never filtered.
    """
    folds = sorted(r[0] for r in folded.select("fold").distinct().collect())
    pred_cols = [f"pred_{b}" for b in bases]

    def stacked(f) -> DataFrame:
        outer_train = folded.where(F.col("fold") != f)
        if train_filter is not None:
            outer_train = outer_train.where(train_filter)
        outer_test = folded.where(F.col("fold") == f)
        inner = _persist(spark, assign_folds(outer_train.drop("fold"), "objid", inner_k, seed), "inner_rows")
        inner_oof, *models = TR.side_by_side(spark, [partial(out_of_fold, spark, inner, bases, name="inner_oof"),
                                                     *[partial(fitter(b, FEATURES), outer_train) for b in bases]])
        blend = TR.fit_linear(_wide(inner_oof, bases), pred_cols, standardise=False)
        refit = []
        for b, model in zip(bases, models):
            refit.append(model.predict(outer_test.select("objid", "fold", "redshift", *FEATURES))
                         .select("objid", F.lit(b).alias("model"), F.col("fold").cast("int").alias("fold"),
                                 "redshift", "pred"))
        base_oof = _persist(spark, union_chunks(refit), "outer_oof")
        blended = blend.predict(_wide(base_oof, bases)).select(
            "objid", F.lit("STACK").alias("model"), "fold", "redshift", "pred")
        return _persist(spark, base_oof.unionByName(blended), "stack_fold")

    return _persist(spark, union_chunks(TR.side_by_side(spark, [partial(stacked, f) for f in folds])), "stack_oof")


def stacked_ensemble(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Out-of-fold predictions of the stacked blend of RF, HGB and MLP (model 'STACK').

    Also writes, under ``out_path``, how many of the stack's outliers are in
    the hard set, as a count and a percentage.
    """
    oof = stack_out_of_fold(spark, folded_features(spark, data_dir))
    stack = oof.where(F.col("model") == "STACK").select("objid", "model", "fold", "redshift", "pred")
    res = M.residuals(stack)
    hard = _hard_ids(spark, data_dir).select("objid", F.lit(True).alias("in_hard"))
    report = (res.where("outlier").join(hard, "objid", "left")
                 .agg(F.count(F.lit(1)).alias("n_outliers"), F.count_if(F.col("in_hard").isNotNull()).alias("n_in_hard"))
                 .withColumn("pct_in_hard", F.when(F.col("n_outliers") > 0,
                                                   100.0 * F.col("n_in_hard") / F.col("n_outliers"))))
    report.write.mode("overwrite").parquet(out_path or scratch_path(spark, "stack_report"))
    return stack


def clean_stack_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stack and its bases trained without hard galaxies, scored on untouched test folds, by segment."""
    folded = _persist(spark, _with_hard(folded_features(spark, data_dir), _hard_ids(spark, data_dir)),
                      "folded_hard")
    oof = stack_out_of_fold(spark, folded, train_filter=~F.col("hard"))
    flagged = _with_hard(oof, _hard_ids(spark, data_dir))
    seg = M.with_segments(flagged, "hard")
    return M.photoz_metrics(seg, by=["model", "segment"]).select(
        "model", "segment", "n", "mae", "sigma_mad", "bias", "outlier_rate")


def feature_ablation(spark: SparkSession, data_dir: str, trees: int = 100) -> DataFrame:
    """16 against 21 features (adding magnitude errors), same rows and folds, forest of ``trees``."""
    errs = [f"modelMagErr_{b}" for b in BANDS]
    rows = assign_folds(error_aware_table(spark, data_dir), "objid", 3, 42)
    rows = _persist(spark, _with_hard(rows, _hard_ids(spark, data_dir)), "ablation_rows")
    sets = {"f16": list(FEATURES), "f21": list(FEATURES) + errs}

    def measured(name: str) -> DataFrame:
        oof = out_of_fold(spark, rows, ["RF"], features=sets[name], trees=trees, name=f"ablation_{name}")
        seg = M.with_segments(_with_hard(oof, _hard_ids(spark, data_dir)), "hard")
        m = M.photoz_metrics(seg, by=["segment"])
        return m.select(F.lit(name).alias("feature_set"), "segment", "n", "sigma_mad", "outlier_rate")

    out = union_chunks(TR.side_by_side(spark, [partial(measured, name) for name in sets]))
    base = out.where(F.col("feature_set") == "f16").select("segment", F.col("sigma_mad").alias("_base"))
    return out.join(base, "segment").withColumn("delta", F.col("sigma_mad") - F.col("_base")).drop("_base")


HOLDOUT_FEATURES = ("u_g", "g_r", "r_i", "i_z", "conc_r", "psf_model_r")


def holdout_features(catalog: DataFrame) -> DataFrame:
    """Model-magnitude colours, concentration and the psf-minus-model index; incomplete rows dropped."""
    m = {b: present(f"modelMag_{b}") for b in BANDS}
    cols = {"u_g": m["u"] - m["g"], "g_r": m["g"] - m["r"], "r_i": m["r"] - m["i"], "i_z": m["i"] - m["z"],
            "conc_r": concentration(present("petroR90_r"), present("petroR50_r")),
            "psf_model_r": present("psfMag_r") - m["r"]}
    return catalog.select("objid", "redshift", *[v.alias(k) for k, v in cols.items()]).dropna()


def holdout_baseline(spark: SparkSession, data_dir: str, trees: int = 100) -> DataFrame:
    """Forest on a seeded 70% of galaxies; predictions for the other 30%."""
    rows = split(holdout_features(frozen_catalog(spark, data_dir)), "objid", (0.7, 0.3), ("train", "test"), 42)
    rows = _persist(spark, rows, "holdout_rows")
    model = TR.fit_forest(rows.where(F.col("split") == "train"), HOLDOUT_FEATURES, trees=trees)
    return model.predict(rows.where(F.col("split") == "test")).select("objid", "redshift", "pred")


def _candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _persist(spark, candidate_table(frozen_catalog(spark, data_dir)), "candidates")


def _ranked(spark: SparkSession, pairs) -> DataFrame:
    df = spark.createDataFrame([(f, float(v)) for f, v in pairs], "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def forest_importance(spark: SparkSession, data_dir: str, trees: int = 200, depth: int = 10) -> DataFrame:
    """Candidate features ranked by forest impurity importance (sums to 1).

    The ranking window runs over one row per feature, never over galaxies.
    """
    cands = _candidates(spark, data_dir)
    feats = [c for c in cands.columns if c not in ("objid", "redshift")]
    model = TR.fit_forest(cands, feats, trees=trees, max_depth=depth, min_leaf=1)
    return _ranked(spark, TR.feature_importances(model))


def shortlist(ranking, corr: dict, top: int = 15, max_corr: float = 0.95) -> list:
    """Walk features by rank; keep one if its |r| with every kept feature is below ``max_corr``."""
    kept = []
    for f in ranking:
        if all(abs(corr.get((f, k), corr.get((k, f), 0.0)) or 0.0) < max_corr for k in kept):
            kept.append(f)
    return kept[:top]


def correlation_matrix(df: DataFrame, feats) -> dict:
    """Pearson r of every feature pair, from one distributed Gram-matrix pass.

    MLlib's correlation aggregates per-partition sums in a tree, so only the
    p x p matrix reaches the driver.  A constant column gives NaN, read as 0.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation
    vec = VectorAssembler(inputCols=list(feats), outputCol="_v").transform(df.select(*feats)).select("_v")
    mat = Correlation.corr(vec, "_v").first()[0].toArray()
    return {(a, b): (0.0 if mat[i, j] != mat[i, j] else float(mat[i, j]))
            for i, a in enumerate(feats) for j, b in enumerate(feats) if i < j}


def feature_shortlist(spark: SparkSession, data_dir: str, top: int = 15, max_corr: float = 0.95) -> DataFrame:
    """Up to ``top`` features by importance, none correlated at ``max_corr`` or more with another.

    Both inputs are computed on Spark; the greedy walk reads only the ranking
    (one row per feature) and the feature-by-feature correlations.
    """
    cands = _candidates(spark, data_dir)
    feats = [c for c in cands.columns if c not in ("objid", "redshift")]
    ranking = [r["feature"] for r in forest_importance(spark, data_dir).orderBy("rank").collect()]
    kept = shortlist(ranking, correlation_matrix(cands, feats), top, max_corr)
    return spark.createDataFrame([(f, i + 1) for i, f in enumerate(kept)], "feature string, position int")

