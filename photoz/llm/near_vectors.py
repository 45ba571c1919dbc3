"""Near-duplicate embeddings through an inverted multi-index.

Each half of a vector has a codebook of its own, and the two codes name a cell
of a grid.  A vector is compared with the residents of the nearest cells, taken
in order of distance until the target recall is reached.  Cosines confirm every
link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photoz.llm.components import connected_components
from photoz.llm.storage import Tables
from photoz.session import ship_package

BLOCK = 4096


def fit_codebook(points: np.ndarray, codes: int, rounds: int = 12) -> np.ndarray:
    """Centres by k-means from a seeded start; fewer distinct points give fewer centres."""
    distinct = np.unique(points, axis=0)
    centres = np.random.default_rng(7).permutation(distinct)[:codes]
    for _ in range(rounds):
        nearest = (-2 * points @ centres.T + (centres ** 2).sum(axis=1)).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return np.unique(centres, axis=0)


def cell_bounds(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centre, and the least squared distance from it to any point of each centre's cell."""
    squared = ((points[:, None] - centres) ** 2).sum(axis=2)
    nearest = squared.argmin(axis=1)
    apart = np.sqrt(((centres[:, None] - centres) ** 2).sum(axis=2))
    beyond = (squared - squared.min(axis=1, keepdims=True)) / np.maximum(2 * apart[nearest], 1e-12)
    return nearest, beyond ** 2


def nearest_cells(first: np.ndarray, second: np.ndarray, limit: float) -> np.ndarray:
    """Multi-sequence traversal: cells of the grid in order of summed distance, up to ``limit``.

    ``first`` and ``second`` hold one vector's distances to the cells of each half.
    """
    order, other = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    reach = np.searchsorted(second[other], limit - first[order], "right")
    rows, columns = np.repeat(order, reach), np.concatenate([other[:n] for n in reach.tolist()])
    return (rows * len(second) + columns)[np.argsort(first[rows] + second[columns], kind="stable")]


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Rows of length one in double precision; all vectors of the column have the same size."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return values / np.sqrt((values ** 2).sum(axis=1, keepdims=True))


def _forest(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Visitors and residents of a block that keep it connected as all its links do: about one link for each."""
    visitors, residents = [], []
    open_rows, open_columns = linked.any(axis=1), linked.any(axis=0)
    while open_rows.any():
        rows = np.array([open_rows.argmax()])
        open_rows[rows] = False
        while len(rows):
            new = linked[rows] & open_columns
            columns = np.flatnonzero(new.any(axis=0))
            visitors.append(rows[new[:, columns].argmax(axis=0)])
            residents.append(columns)
            open_columns[columns] = False
            new = linked[:, columns] & open_rows[:, None]
            rows = np.flatnonzero(new.any(axis=1))
            visitors.append(rows)
            residents.append(columns[new[rows].argmax(axis=1)] if len(columns) else columns)
            open_rows[rows] = False
    return np.concatenate([*visitors, []]).astype(int), np.concatenate([*residents, []]).astype(int)


def _compare(least: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        resident = table["resident"].to_numpy()
        ids, vectors = table["vec_id"].to_numpy(), unit_vectors(table["embedding"].combine_chunks())
        copies = table["copies"].to_numpy()
        own, held = ids[~resident], ids[resident]
        linked = (vectors[~resident] @ vectors[resident].T >= least) & (own[:, None] != held)
        a, b = _forest(linked.copy())
        counts = np.concatenate([linked @ copies[resident].astype(np.float64),
                                 copies[~resident].astype(np.float64) @ (linked & ~_returned(table, resident))])
        ids, some = np.concatenate([own, held]), counts > 0
        return pa.table({"vec_id": np.concatenate([ids[some], own[a]]),
                         "n_links": np.concatenate([counts[some].astype(np.int64), np.zeros(len(a), np.int64)]),
                         "linked": pa.array([None] * int(some.sum()) + held[b].tolist(), pa.int64())})
    return run


def _returned(table: pa.Table, resident: np.ndarray) -> np.ndarray:
    """Whether each resident (column) visits the cell of each visitor (row), and so counts that link itself."""
    homes, home = np.unique(table["own"].to_numpy()[~resident], return_inverse=True)
    cells = table["cells"].combine_chunks().filter(pa.array(resident))
    visited = cells.flatten().to_numpy()
    at = np.searchsorted(homes, visited).clip(max=max(len(homes) - 1, 0))
    known = homes[at] == visited if len(homes) else np.zeros(len(visited), bool)
    visits = np.zeros((len(cells), len(homes)), bool)
    visits[np.repeat(np.arange(len(cells)), np.diff(cells.offsets.to_numpy()))[known], at[known]] = True
    return visits[:, home].T


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93, codes: int = 8, recall: float = 0.9999,
                           sample_rows: int = 20_000) -> DataFrame:
    """Link vectors (``vec_id, embedding, label``) of the same label whose cosine is ``least`` or more.

    Returns one row per row with an id: ``vec_id, n_links`` (other rows linked
    directly), ``component_id`` (the smallest id reachable over links) and
    ``kept`` (true for that one).  Vectors that are null, empty or zero, hold
    null or non-finite numbers, or have no label link with nothing, and vectors
    of different sizes are not compared.

    ``recall`` is the expected share of links found among pairs right at the
    threshold whose difference has no preferred direction; closer pairs are
    missed less.  At 1, cells are visited as long as they can hold a partner.

    Equal vectors are compared once and counted in full.  Codebooks are fitted
    on at most ``sample_rows`` vectors, but every vector is indexed and searched.
    Cells with many residents or visitors are cut in blocks of ``BLOCK``, and
    links are counted inside the tasks; only a spanning forest leaves them.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    tables = Tables(spark, "near_vectors")
    everything = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding").where("vec_id is not null")
    sound = everything.where(
        F.col("label").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)).withColumn("size", F.size("embedding"))
    distinct = tables.save(sound.groupBy("label", "size", "embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct")

    sample = distinct.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("size", "embedding").toArrow()
    books = {}
    for size in set(sample["size"].to_pylist()):
        points = unit_vectors(sample.filter(pa.compute.equal(sample["size"], size))["embedding"].combine_chunks())
        books[size] = tuple(fit_codebook(half, codes) for half in (points[:, :size // 2], points[:, size // 2:]))
    apart = 2 - 2 * least + 1e-9

    def limit(size: int) -> float:
        """Squared distance to the cells to visit: that of a random difference along two directions, at the quantile ``recall``."""
        return apart * min(1.0, -2 * np.log(1 - recall) / size if recall < 1 else 1.0)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A vector's own cell, and the cells that it visits; a size that the sample lacks has one cell."""
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                rows = batch.filter(pa.array(sizes == size))
                own, cells = np.zeros(rows.num_rows, np.int64), [[0]] * rows.num_rows
                if size in books:
                    points = unit_vectors(rows.column("embedding"))
                    (a, first), (b, second) = (cell_bounds(p, book) for p, book in zip(
                        (points[:, :size // 2], points[:, size // 2:]), books[size]))
                    own = a * second.shape[1] + b
                    cells = [nearest_cells(x, y, limit(size)) for x, y in zip(first, second)]
                yield pa.RecordBatch.from_arrays([rows.column("vec_id"), pa.array(own), pa.array(cells, pa.list_(pa.int64()))],
                                                 names=["vec_id", "own", "cells"])

    visits = tables.save(distinct.select("vec_id", "size", "embedding").mapInArrow(
        visit, "vec_id long, own long, cells array<long>").join(distinct, "vec_id"), "visits")
    place = ["label", "size", "cell"]
    held = visits.groupBy("label", "size", F.col("own").alias("cell")).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("held_blocks"))
    came = (visits.select("label", "size", F.explode("cells").alias("cell")).groupBy(*place)
            .agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("came_blocks")))
    blocks = held.join(came, place)

    def block(count: str) -> F.Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int")

    def every(count: str) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    row = [*place, "vec_id", "embedding", "copies", "own"]
    residents = (visits.withColumn("cell", F.col("own")).join(blocks, place)
                 .select(*row, "cells", F.lit(True).alias("resident"), block("held_blocks").alias("held"), every("came_blocks").alias("came")))
    visitors = (visits.withColumn("cell", F.explode("cells")).join(blocks, place)
                .select(*row, F.lit(None).cast("array<long>").alias("cells"), F.lit(False).alias("resident"), every("held_blocks").alias("held"), block("came_blocks").alias("came")))
    found = tables.save(residents.unionByName(visitors).groupBy(*place, "held", "came").applyInArrow(
        _compare(least), "vec_id long, n_links long, linked long"), "found")

    groups = connected_components(found.where("linked is not null").select("vec_id", "linked"), tables, "groups")
    counted = found.groupBy("vec_id").agg(F.sum("n_links").alias("others"))
    labelled = (distinct.join(counted, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
                .select("label", "embedding", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component", "vec_id").alias("component_id")))
    return (everything.join(labelled, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
