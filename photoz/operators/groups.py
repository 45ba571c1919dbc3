"""Groups of points that are connected by short links in 3-D space.

Space is cut in cubes whose diagonal is just under the link length, so all points
of a cube are linked and the work is to find which neighbouring cubes touch.  Two
cubes touch when any two of their points are within the link length; their points
are compared in chunks of about ``CHUNK``, first one chunk each, which settles nearly
all dense cubes, then the rest of those still apart.  Groups are the connected
components of the cubes, named by the smallest id inside.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path

CHUNK = 500
CUBE = ["cx", "cy", "cz"]
# half of the cubes that can hold a point within the link length, so that each pair of cubes comes up once
AROUND = [step for step in product(range(-2, 3), repeat=3) if step > (0, 0, 0)]


def _saved(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table and read it back, which cuts lineage and survives lost executors."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _join(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """A join that keeps both sides on the executors.

    Files of points compress so well that Spark would take large tables for small ones and send them through its driver.
    """
    return left.join(right.hint("merge"), on, how)


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (``a``, ``b``) with the smallest node that it can reach: ``node, label``.

    In each step a node takes the smallest label next to it, hands it to the node that
    its own label names, and jumps to the label of its new label.
    """
    links = links.where("a <> b")
    both = _saved(links.union(links.select("b", "a")).toDF("node", "other").distinct(), "links")
    labels = both.groupBy("node").agg(F.least("node", F.min("other")).alias("label"))
    before = None
    while True:
        labels = _saved(labels, "labels")
        total = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return labels
        before = total
        near = _join(both, labels.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("label").alias("near"))
        known = _join(labels, near, "node")
        handed = known.groupBy("label").agg(F.min("near").alias("handed")).withColumnRenamed("label", "node")
        hooked = _join(known, handed, "node", "left").select("node", F.least("label", "near", "handed").alias("label"))
        hooked = _saved(hooked, "hooked")
        labels = _join(hooked, hooked.toDF("label", "next"), "label").select("node", F.col("next").alias("label"))


def _touch(a: str, b: str, link: float) -> Column:
    """Whether any point of one list is within ``link`` of any of another."""
    def near(p: Column, q: Column) -> Column:
        return F.sqrt(sum((p[c] - q[c]) * (p[c] - q[c]) for c in ("x", "y", "z"))) <= link

    return F.exists(a, lambda p: F.exists(b, lambda q: near(p, q)))


def linked_groups(points: DataFrame, link: float) -> DataFrame:
    """The group of each point (``id, x, y, z``): ``id, group_id, n_members``.

    Points at most ``link`` apart are linked, and a group holds all points connected
    by links, however long the chain.  Its name is the smallest id in it.  Points
    with a null or non-finite coordinate are groups of their own.
    """
    if not link > 0:
        raise ValueError("the link length must be above 0")
    side = link / 1.7321  # a little over the square root of 3
    placed = F.lit(True)
    for c in ("x", "y", "z"):
        placed &= F.coalesce(F.abs(c) < float("inf"), F.lit(False))
    cubes = [F.floor(F.col(c) / side).alias(name) for c, name in zip(("x", "y", "z"), CUBE)]
    inside = _saved(points.where(placed).select("id", F.struct("x", "y", "z").alias("point"), *cubes), "points")
    cells = _saved(inside.groupBy(*CUBE).agg(F.min("id").alias("node"), F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks")), "cubes")
    chunks = _saved(_join(inside, cells, CUBE).groupBy("node", F.pmod(F.xxhash64("id"), "chunks").alias("chunk"), "chunks")
                    .agg(F.collect_list("point").alias("points")), "chunks")

    steps = F.explode(F.array(*[F.struct(*[F.lit(s).alias(c) for s, c in zip(step, CUBE)]) for step in AROUND]))
    around = cells.withColumn("step", steps).select(F.col("node").alias("a"), *[(F.col(c) + F.col(f"step.{c}")).alias(c) for c in CUBE])
    near = _join(around, cells.select(F.col("node").alias("b"), *CUBE), CUBE).select("a", "b")
    left, right = (chunks.select(*[F.col(c).alias(f"{side}{c}" if c != "node" else side) for c in chunks.columns]) for side in ("a", "b"))
    firsts = _join(_join(near, left.where("achunk = 0"), "a", "left"), right.where("bchunk = 0"), "b", "left")
    tried = _saved(firsts.select("a", "b", F.coalesce(_touch("apoints", "bpoints", link), F.lit(False)).alias("touch"),
                                 (F.coalesce("achunks", F.lit(2)) + F.coalesce("bchunks", F.lit(2)) > 2).alias("more")), "tried")
    rest = _join(_join(tried.where("not touch and more").select("a", "b"), left, "a"), right, "b").where(_touch("apoints", "bpoints", link))
    links = tried.where("touch").select("a", "b").union(rest.select("a", "b").distinct())

    named = _join(cells, connected_components(links), "node", "left").select(*CUBE, F.coalesce("label", "node").alias("group_id"))
    grouped = _join(inside, named, CUBE).select("id", "group_id").union(points.where(~placed).select("id", F.col("id")))
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("n_members"))
    return _join(grouped, sizes, "group_id").select("id", "group_id", "n_members")
