"""Comparing runs and thresholds, streamed requests in any order, request text that is not one object, and constant columns."""

import pytest
from pyspark.sql import functions as F

from .oracle import assert_same
from photoz.operators.analysis import histogram
from photoz.operators.quantiles import exact_percentiles
from photoz.plans import catalog, outliers, requests
from photoz.plans.common import reference_sql
from photoz.sources.requests import explode_images, parse_tabular


@pytest.mark.parametrize("name", ["hard_set_stability", "compare_runs"])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(outliers, name)(spark, data_dir), data_dir, reference_sql(name))


def test_a_run_compared_with_itself(spark, sf01):
    run = spark.read.parquet(f"{sf01}/run_metrics.parquet").first()["run_id"]
    rows = outliers.compare_runs(spark, sf01, run, run).where("not isnan(value)").collect()
    assert rows and all(r["delta"] == 0 for r in rows)


def test_request_text_must_be_one_object(spark):
    texts = {'{"dered_u":1} x': "invalid_json", '{"dered_u":1}{"dered_u":2}': "invalid_json", '{"dered_u":1},{"a":2}': "invalid_json",
             '{"other":{"a":1,"a":2},"dered_u":1}': "ok", ' {"dered_u":1} ': "ok", '{"dered_u":"n/a"}': "invalid_field",
             "[]": "invalid_json", "": "invalid_json", '{"dered_u":1': "invalid_json"}
    df = spark.createDataFrame(list(texts.items()), "tabular string, want string")
    assert parse_tabular(df).where("status <> want").select("tabular", "status").collect() == []


def test_stack_without_images(spark):
    df = spark.createDataFrame([(0, 24, 24, 5, None, []), (1, 1, 1, 1, None, [2.0])],
                               "n_images int, height int, width int, bands int, error string, pixels array<float>")
    assert [r["pixels"] for r in explode_images(df).collect()] == [[2.0]]


def test_equal_bounds_fill_the_first_bin(spark):
    rows = histogram(spark.createDataFrame([(3.0,), (3.0,)], "x double"), "x", 4, 3.0, 3.0).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [2, 0, 0, 0]


def test_large_groups_keep_null_keys(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", 5.0)], "k string, v double")
    for limit in (1, 100):
        assert {r["k"]: r["p0"] for r in exact_percentiles(df, ["k"], "v", gather=limit).collect()} == {None: 2.0, "a": 5.0}


def test_stream_returns_requests_of_any_age(spark, sf001, tmp_path):
    raw = spark.read.parquet(f"{sf001}/requests.parquet").coalesce(1)
    middle = raw.approxQuantile("request_id", [0.5], 0)[0]
    source = str(tmp_path / "requests")
    raw.where(F.col("request_id") > middle).write.parquet(source)
    run = dict(out_path=str(tmp_path / "out"), checkpoint=str(tmp_path / "checkpoint"), source=source)
    requests.request_stream_validation(spark, sf001, **run).count()
    raw.where(F.col("request_id") <= middle).write.mode("append").parquet(source)
    streamed = requests.request_stream_validation(spark, sf001, **run)
    want = requests.validate_requests(spark, sf001).select(*streamed.columns)
    assert sorted(map(str, streamed.collect())) == sorted(map(str, want.collect()))


def test_catalog_follows_its_input(spark, sf001, tmp_path):
    for name in ("photo_obj", "spec_obj"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    before = catalog.frozen_catalog(spark, str(tmp_path)).count()
    spark.read.parquet(f"{sf001}/photo_obj.parquet").where("objid % 2 = 0").write.mode("overwrite").parquet(str(tmp_path / "photo_obj.parquet"))
    assert catalog.frozen_catalog(spark, str(tmp_path)).count() < before
