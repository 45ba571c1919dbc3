import numpy as np
import pytest

from photoz.plans import outliers

CASES = [
    ("oof_long", ["objid", "model"]),
    ("oof_residuals", ["objid", "model"]),
    ("model_metrics", ["model"]),
    ("metrics_by_segment", ["model", "segment"]),
    ("metrics_by_fold", ["model", "fold"]),
    ("best_model_per_metric", ["metric"]),
    ("dz_tail_profile", ["model", "segment"]),
    ("outlier_hard_overlap", ["model"]),
    ("hard_set", ["objid"]),
    ("hard_id_set", ["objid"]),
    ("hard_set_diff", ["objid"]),
    ("outlier_jaccard", ["model_a", "model_b"]),
    ("dz_histogram", ["model", "bin"]),
    ("worst_predictions", ["model", "rank"]),
]


def test_metrics_by_segment_has_nine_rows(spark, sf01):
    rows = outliers.metrics_by_segment(spark, sf01).collect()
    assert len(rows) == 9


def test_exact_median_large_path_matches_direct(spark):
    from pyspark.sql import functions as F

    from photoz.operators.quantiles import exact_percentiles
    df = spark.range(0, 5001).select((F.col("id") % 3).alias("g"), ((F.col("id") * 7919) % 1009).cast("double").alias("v"))
    direct = sorted(exact_percentiles(df, ["g"], "v", (0.5, 0.01, 0.99)).collect())
    ranked = sorted(exact_percentiles(df, ["g"], "v", (0.5, 0.01, 0.99), gather=10).collect())
    assert direct == ranked


def test_percentiles_by_narrowing_ranges(spark):
    """Skewed, repeated and infinite values, and a constant group, in ranges that shrink to three values."""
    from photoz.operators.quantiles import exact_percentiles
    draw = np.random.default_rng(7)
    groups = {"a": np.exp(draw.normal(0, 4, 999)), "b": draw.integers(0, 4, 500).astype(float), "c": np.full(300, 2.5),
              None: np.r_[draw.normal(size=400), [np.inf] * 3, [-np.inf] * 3, [-1.7e308, 1.7e308]], "d": np.array([1.0, 2.0])}
    df = spark.createDataFrame([(k, float(v)) for k, vs in groups.items() for v in vs] + [("a", None), ("a", float("nan")), ("e", None)],
                               "k string, v double")
    probs = (0.5, 0.01, 0.99, 0.25)
    got = {r["k"]: tuple(r)[1:] for r in exact_percentiles(df, ["k"], "v", probs, gather=3).collect()}
    assert set(got) == set(groups)
    for k, vs in groups.items():
        assert got[k] == pytest.approx(tuple(np.quantile(vs, probs)), rel=1e-12)
