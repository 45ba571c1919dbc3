import pytest
from pyspark.sql import functions as F

from photoz.functions.columns import FEATURES, RAW_FIELDS
from photoz.operators import features as FE

SCHEMA = "id int, " + ", ".join(f"{c} double" for c in RAW_FIELDS)
GOLDEN = (19.0, 18.0, 17.5, 17.2, 17.0, 1.2, 1.1, 2.0, 1.5, 3.5, 0.8)


def _rows(spark, rows, mode="serve"):
    df = spark.createDataFrame(rows, SCHEMA)
    out = FE.build_features(df, mode, keep=("id",)).withColumn("mask", FE.presence_mask())
    return {r["id"]: r for r in out.collect()}


def test_golden_row_and_sentinel(spark):
    sentinel = list(GOLDEN)
    sentinel[RAW_FIELDS.index("petroR50_r")] = -9999.0
    out = _rows(spark, [(1, *GOLDEN), (2, *sentinel)])
    g = out[1]
    assert g["g_r"] == pytest.approx(0.5) and g["conc_r"] == pytest.approx(3.5 / 1.5)
    assert sum(g["mask"]) == 16
    s = out[2]
    assert s["conc_r"] is None and s["log_petroR50_r"] is None and sum(s["mask"]) == 14


def test_boundaries(spark):
    def with_(**kw):
        row = dict(zip(RAW_FIELDS, GOLDEN))
        row.update(kw)
        return [row[c] for c in RAW_FIELDS]

    rows = [(1, *with_(dered_u=-100.0)), (2, *with_(dered_u=-99.9)),
            (3, *with_(dered_g=23.0, dered_r=18.0)), (4, *with_(dered_g=16.0, dered_r=18.0)),
            (5, *with_(dered_i=None)), (6, *with_(expRad_r=-1.0)), (7, *with_(petroR50_r=0.0)),
            (8, *with_(dered_z=float("nan"))), (9, *with_(deVRad_r=float("inf")))]
    out = _rows(spark, rows)
    assert out[1]["dered_u"] is None and out[1]["u_g"] is None
    assert out[2]["dered_u"] == -99.9
    assert out[3]["g_r"] == 4.0 and out[4]["g_r"] == -1.0
    assert out[5]["r_i"] is None and out[5]["i_z"] is None
    assert out[6]["log_expRad_r"] is None
    assert out[7]["conc_r"] is None and out[7]["log_petroR50_r"] == 0.0
    assert out[8]["dered_z"] is None and out[9]["log_deVRad_r"] is None
    train = _rows(spark, [(6, *with_(expRad_r=-1.0))], mode="train")
    assert train[6]["log_expRad_r"] == 0.0


def test_training_mode_drops_incomplete_rows(spark):
    bad = list(GOLDEN)
    bad[0] = None
    out = _rows(spark, [(1, *GOLDEN), (2, *bad)], mode="train")
    assert set(out) == {1}


def test_impute_fills_only_missing(spark):
    df = spark.createDataFrame([(1, *GOLDEN), (2, *([None] * 11))], SCHEMA)
    feats = FE.build_features(df, "serve", keep=("id",))
    medians = spark.createDataFrame([(f, i, float(i)) for i, f in enumerate(FEATURES)],
                                    "feature string, position int, median double")
    out = {r["id"]: r for r in FE.impute(feats, medians).collect()}
    assert out[2]["conc_r"] == float(FEATURES.index("conc_r"))
    assert out[1]["g_r"] == pytest.approx(0.5)
    assert FE.impute(feats, medians).where(F.col("dered_u").isNull()).count() == 0


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_candidates_match_reference_sql(spark, request, folder):
    from photoz.plans import features
    from photoz.plans.common import reference_sql

    from .oracle import assert_same
    data_dir = request.getfixturevalue(folder)
    assert_same(features.candidate_features(spark, data_dir), data_dir, reference_sql("candidate_features"),
                ["objid"], rel=1e-12, abs_tol=1e-12)
