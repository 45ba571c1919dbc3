import pytest
from pyspark.sql import functions as F

from photoz.functions.columns import decode_target, encode_target
from photoz.operators.analysis import value_counts
from photoz.operators.metrics import compare_runs
from photoz.sources.tables import union_chunks


def test_target_round_trip(spark):
    df = spark.createDataFrame([(0.0,), (0.1,), (0.35,), (None,)], "z double")
    out = df.select("z", decode_target(encode_target("z")).alias("back")).collect()
    for r in out:
        assert (r["z"] is None and r["back"] is None) or r["back"] == pytest.approx(r["z"], abs=1e-15)


def test_union_chunks_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "objid long, c string")
    b = spark.createDataFrame([("y", 2)], "c string, objid long")
    assert sorted(union_chunks([a, b]).select("objid").toPandas()["objid"]) == [1, 2]
    with pytest.raises(ValueError):
        union_chunks([])


def test_value_counts_with_nulls(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "k string")
    out = {r["k"]: (r["n"], r["share"]) for r in value_counts(df, "k").collect()}
    assert out == {"a": (2, 0.5), None: (1, 0.25), "b": (1, 0.25)}


def test_compare_runs(spark):
    base = spark.createDataFrame([("RF", 0.1, 0.02, 0.0, 0.03)], "model string, mae double, sigma_mad double, "
                                 "bias double, outlier_rate double")
    var = spark.createDataFrame([("RF", 0.1, 0.01, 0.0, 0.01)], base.schema)
    r = compare_runs(base, var).first()
    assert r["sigma_mad_ratio"] == pytest.approx(2.0) and r["sigma_mad_delta"] == pytest.approx(-0.01)
    assert r["bias_ratio"] is None
    assert compare_runs(base, var).where(F.col("model") == "RF").count() == 1
