"""Distances between distributions, the normal distribution function, and the jobs that use them."""

import math

import numpy as np
import pytest

from photoz.functions.columns import FEATURES
from photoz.plans import features, requests


def shares(values, at):
    return sum(v <= at for v in values) / len(values)


def test_feature_drift(spark, sf001):
    got = {r["feature"]: r for r in requests.feature_drift(spark, sf001).collect()}
    parsed = requests.parsed_requests(spark, sf001).where("status = 'ok'")
    sent = features.FE.build_features(parsed, "serve", keep=("request_id",)).toPandas()
    train = features.training_table(spark, sf001).toPandas()
    assert set(got) == set(FEATURES)
    for f in FEATURES:
        one, two = sent[f].dropna().astype(float).tolist(), train[f].tolist()
        r = got[f]
        assert (r["n_requests"], r["median_requests"], r["median_training"]) == (len(one), pytest.approx(np.median(one)), pytest.approx(np.median(two)))
        assert r["share_missing"] == pytest.approx(1 - len(one) / len(sent))
        assert r["ks"] == pytest.approx(max(abs(shares(one, v) - shares(two, v)) for v in one + two), abs=1e-12)
    assert [r["rank"] for r in sorted(got.values(), key=lambda r: (-r["ks"], r["feature"]))] == list(range(1, 17))
