"""Connected groups of points against linking all pairs one by one."""

import numpy as np
import pytest

from photoz.operators import groups
from photoz.operators.groups import connected_components, linked_groups
from photoz.plans import distances


def all_pairs(ids, xyz, link):
    label = np.array(ids)
    near = np.sqrt(((xyz[:, None] - xyz[None]) ** 2).sum(axis=2)) <= link
    while True:
        new = np.array([label[row].min() for row in near])
        if (new == label).all():
            return {i: (int(g), int((label == g).sum())) for i, g in zip(ids, label)}
        label = new


@pytest.mark.parametrize("chunk", [500, 3])
def test_groups_match_all_pairs(spark, chunk, monkeypatch):
    """Clumps, a long chain, repeated points and loners; small chunks compare dense cubes in parts."""
    monkeypatch.setattr(groups, "CHUNK", chunk)
    draw = np.random.default_rng(4)
    clumps = np.concatenate([draw.normal(c, 0.6, (40, 3)) for c in draw.uniform(-8, 8, (6, 3))])
    chain = np.stack([np.arange(60) * 0.99, np.full(60, 20.0), np.zeros(60)], axis=1)
    xyz = np.concatenate([clumps, chain, np.tile([[3.0, -30, 1]], (20, 1)), draw.uniform(-20, 20, (60, 3))])
    ids = draw.permutation(len(xyz)).tolist()
    points = spark.createDataFrame([(i, *map(float, p)) for i, p in zip(ids, xyz)], "id long, x double, y double, z double")
    odd = spark.createDataFrame([(9001, None, 1.0, 1.0), (9002, float("nan"), 0.0, 0.0)], points.schema)
    got = {r["id"]: (r["group_id"], r["n_members"]) for r in linked_groups(points.union(odd), 1.0).collect()}
    assert got == {**all_pairs(ids, xyz, 1.0), 9001: (9001, 1), 9002: (9002, 1)}


def test_components_of_a_shuffled_chain(spark):
    order = np.random.default_rng(1).permutation(200).tolist()
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(500, 501), (502, 501), (7, 7)], "a long, b long")
    got = {r["node"]: r["label"] for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(200), 0), 500: 500, 501: 500, 502: 500}


def test_groups_are_joined_on_the_executors(spark):
    """Many points at few places make small files, which must not pass for small tables."""
    points = spark.range(20_000).selectExpr("id", "double(id % 3) x", "0D y", "0D z")
    found = linked_groups(points, 0.5)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert {(r["group_id"], r["n_members"]) for r in found.distinct().collect()} == {(0, 6667), (1, 6667), (2, 6666)}


def test_no_points(spark):
    assert linked_groups(spark.createDataFrame([], "id long, x double, y double, z double"), 1.0).count() == 0


def test_galaxy_groups(spark, sf01):
    pos = distances.galaxy_positions(spark, sf01).toPandas()
    want = all_pairs(pos["objid"].tolist(), pos[["x", "y", "z_pos"]].to_numpy(), 0.003)
    got = {r["objid"]: (r["group_id"], r["n_members"]) for r in distances.galaxy_groups(spark, sf01).collect()}
    assert got == want
