"""Nearest-neighbour information on known distributions, and the studies of what accuracy depends on."""

import math

import numpy as np
import pytest

from photoz.functions.columns import FEATURES, RAW_FIELDS
from photoz.operators.information import nearest_neighbour_information
from photoz.plans import analysis, requests, studies


def test_information_of_gaussian_pairs(spark):
    draw = np.random.default_rng(3)
    y = draw.normal(size=6000)
    columns = {"none": draw.normal(size=6000), "half": 0.5 * y + math.sqrt(0.75) * draw.normal(size=6000),
               "most": 0.9 * y + math.sqrt(0.19) * draw.normal(size=6000), "bent": y**2 + 0.1 * draw.normal(size=6000), "flat": np.ones(6000)}
    rows = spark.createDataFrame([(i, float(z), *(float(c[i]) for c in columns.values())) for i, z in enumerate(y)],
                                 "id long, y double, " + ", ".join(f"{c} double" for c in columns))
    got = {r["feature"]: r["mi"] for r in nearest_neighbour_information(rows, list(columns), "y", "id").collect()}
    assert got["half"] == pytest.approx(-math.log(0.75) / 2, abs=0.04)
    assert got["most"] == pytest.approx(-math.log(0.19) / 2, abs=0.04)
    assert got["none"] < 0.03 and got["flat"] < 0.03 and got["bent"] > 0.8


def test_information_ranks_all_features(spark, sf001):
    rows = analysis.mutual_information(spark, sf001).collect()
    assert {r["feature"] for r in rows} == set(FEATURES) and all(r["mi"] >= 0 for r in rows)


def test_learning_curve(spark, sf01):
    rows = studies.learning_curve(spark, sf01, trees=20).orderBy("fraction").collect()
    held = studies.held_out_rows(spark, sf01).toPandas()
    size = studies.frozen_catalog(spark, sf01).count()
    train = held[held["split"] == "train"]
    want = {f: int((train["perm"] < f * size).sum()) for f in (0.01, 0.1, 1.0)}
    assert {r["fraction"]: r["n_train"] for r in rows} == {f: n for f, n in want.items() if n >= 30}
    assert all(r["n_test"] == len(held) - len(train) for r in rows) and rows[-1]["sigma_mad"] <= 0.03


def test_missing_fields(spark, sf01):
    rows = {r["field"]: r for r in studies.missing_field_impact(spark, sf01, trees=20).collect()}
    assert set(rows) == {"none", "all", *RAW_FIELDS}
    assert {f: rows[f]["n_filled"] for f in ("none", "dered_u", "dered_g", "petroR50_r", "expRad_r", "fracDeV_r", "all")} == {
        "none": 0, "dered_u": 2, "dered_g": 3, "petroR50_r": 2, "expRad_r": 1, "fracDeV_r": 1, "all": 16}
    assert rows["none"]["loss"] == 0 and rows["none"]["sigma_mad"] < rows["all"]["sigma_mad"]


def test_routing_replay(spark, sf01):
    rows = {r["max_absent"]: r for r in studies.routing_study(spark, sf01).collect()}
    sound = {r["request_id"] for r in requests.validate_requests(spark, sf01).collect() if r["error"] is None}
    absent = {r["request_id"]: r["n_absent"] for r in requests.parsed_requests(spark, sf01).where("status = 'ok'").collect()}
    heads: dict = {}
    for r in studies.table(spark, sf01, "mixture_outputs").collect():
        if r["redshift"] is not None and math.isfinite(r["redshift"]) and r["redshift"] > -1:
            pi, mu = np.asarray(r["raw"], float).reshape(3, 5)[:2]
            heads.setdefault(r["request_id"], {})[r["head"]] = (math.expm1(mu[pi.argmax()]), r["redshift"])
    both = {i: h for i, h in heads.items() if len(h) == 2 and i in sound}
    assert set(rows) == set(range(12))
    for limit, row in rows.items():
        fused = {i for i in both if absent.get(i, 99) <= limit}
        errors = [abs(p - z) for p, z in (h["fusion" if i in fused else "image"] for i, h in both.items())]
        assert (row["n"], row["n_fusion"]) == (len(both), len(fused)) and row["mae"] == pytest.approx(np.mean(errors))
