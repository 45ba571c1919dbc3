"""Forests grown by nodes: the same trees however rows are dealt, on planted signals."""

import numpy as np
import pytest

from photoz.operators.forest import Splitter, fit_forest
from photoz.operators.training import feature_importances


@pytest.fixture(scope="module")
def rows(spark):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(3000, 3))
    y = np.where(x[:, 1] > 0.3, 2.0, 0.0) + x[:, 0] + 0.01 * draw.normal(size=3000)
    return spark.createDataFrame([(i, *map(float, r), float(t)) for i, (r, t) in enumerate(zip(x, y))],
                                 "objid long, a double, b double, c double, redshift double")


def test_nodes_split_over_tasks_give_the_same_trees(rows):
    one, many = (fit_forest(rows, ("a", "b", "c"), trees=6, max_depth=7, node_rows=most) for most in (10**6, 400))
    assert (one.feature == many.feature).all() and (one.cut == many.cut).all()
    np.testing.assert_allclose(one.value, many.value, atol=1e-9)
    np.testing.assert_allclose(one.importance, many.importance, atol=1e-6)


def test_wide_nodes_end_at_full_depth(rows):
    one, many = (fit_forest(rows, ("a", "b", "c"), trees=3, max_depth=3, node_rows=most) for most in (10**6, 1))
    assert (one.feature == many.feature).all()
    np.testing.assert_allclose(one.value, many.value, atol=1e-9)


@pytest.mark.parametrize("subset", ["all", "onethird"])
def test_learns_a_planted_signal(rows, subset):
    model = fit_forest(rows, ("a", "b", "c"), trees=20, subset=subset)
    importance = dict(feature_importances(model))
    assert sum(importance.values()) == pytest.approx(1) and importance["c"] < min(importance["a"], importance["b"])
    error = model.predict(rows).selectExpr("avg(pow(pred - redshift, 2)) / var_pop(redshift) as e").first()["e"]
    assert error < (0.01 if subset == "all" else 0.1)


def test_leaves_keep_their_least_rows_and_missing_values_go_right(spark):
    data = spark.createDataFrame([(i, float(i % 2) if i % 2 else None, 1.0 if i % 2 else 3.0) for i in range(40)],
                                 "objid long, a double, redshift double")
    pred = {r["a"]: r["pred"] for r in fit_forest(data, ("a",), trees=30).predict(data).collect()}
    assert pred[1.0] == pytest.approx(1) and pred[None] == pytest.approx(3)
    model = fit_forest(data, ("a",), trees=5, min_leaf=1000)
    assert (model.feature == -1).all() and 1 < model.value[0, 0] < 3


def test_only_the_smaller_side_of_a_split_is_added_up(monkeypatch):
    counted = []
    add_up = Splitter.add_up
    monkeypatch.setattr(Splitter, "add_up", lambda self, sums, x, *rest: (counted.append(x.shape[1]), add_up(self, sums, x, *rest)))
    draw = np.random.default_rng(3)
    x = draw.integers(0, 32, (4, 2000)).astype(np.uint8)
    y = x[0] + 0.5 * x[1] + draw.normal(size=2000)
    splits, leaves = Splitter(4, 32, 6, 2, 4, 1).grow(x, y, np.ones(2000), 1, 0)
    assert counted[0] == 2000 and len(counted) == 6 and max(counted[1:]) <= 1000
    nodes, by, cut, _ = splits
    at = np.ones(2000, int)
    for node, f, c in sorted(zip(nodes.tolist(), by.tolist(), cut.tolist())):
        at[at == node] = 2 * node + (x[f, at == node] > c)
    for node in np.unique(at):
        end = node << (7 - int(node).bit_length())
        assert leaves[1][leaves[0] == end] == pytest.approx(y[at == node].mean())
