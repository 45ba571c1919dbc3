"""Near-duplicate documents by MinHash signatures, confirmed on whole shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photoz.llm.components import connected_components
from photoz.llm.storage import Tables
from photoz.llm.words import mix, odd_numbers, shingle_sets, text_slices
from photoz.session import ship_package

MINIMA = 256
#: Share of pairs right at the threshold that may meet in no band.
MISSED = 1e-4
CELL_SHINGLES = 2_000_000
_CHUNK = 1 << 15


def rows_per_band(percent: int) -> int:
    """The most minima in a band for which almost all pairs at the threshold share a band."""
    return max(rows for rows in range(1, 33) if (1 - (percent / 100) ** rows) ** (MINIMA // rows) < MISSED)


def signatures(sets: list[np.ndarray], count: int = MINIMA) -> np.ndarray:
    """Minima of ``count`` universal hash functions over each non-empty set, as 32-bit numbers."""
    factors, terms = odd_numbers(count, seed=11), odd_numbers(count, seed=12)
    out = np.empty((len(sets), count), np.uint32)
    sizes = np.cumsum([len(s) for s in sets])
    start = 0
    while start < len(sets):
        end = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + _CHUNK, "right")))
        members = np.concatenate(sets[start:end]) >> np.uint64(32)
        begins = np.concatenate([[0], np.cumsum([len(s) for s in sets[start:end - 1]])]).astype(np.int64)
        held = np.empty_like(members)
        for k in range(count):
            np.multiply(members, factors[k], out=held)
            held += terms[k]
            out[start:end, k] = np.minimum.reduceat(held, begins) >> np.uint64(32)
        start = end
    return out


def band_keys(minima: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` minima; equal bands at different places differ."""
    bands = minima.shape[1] // rows
    grouped = minima[:, :bands * rows].reshape(len(minima), bands, rows).astype(np.uint64)
    keys = (grouped * odd_numbers(rows, seed=13)).sum(axis=2, dtype=np.uint64)
    return mix(keys + odd_numbers(grouped.shape[1], seed=14)).view(np.int64)


def _sign(rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch.column("text"))
            full = [i for i, s in enumerate(sets) if len(s)]
            minima = signatures([sets[i] for i in full])
            keys, sketches = band_keys(minima, rows), minima.astype(np.uint8)
            bands: list = [None] * len(sets)
            sketch: list = [None] * len(sets)
            for row, i in enumerate(full):
                bands[i], sketch[i] = keys[row], sketches[row].tobytes()
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array(bands, pa.list_(pa.int64())), pa.array(sketch, pa.binary())],
                names=["doc_id", "n_shingles", "digest", "bands", "sketch"])
    return run


def linked_roots(sets: list[np.ndarray], sketches: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the first set that it is connected with by links inside this list.

    Sets link when ``100 * intersection >= percent * union``.  Walks outwards
    from one set at a time and compares only with sets not yet reached, so a
    group of near copies takes about one pass.  A signature that agrees too
    little (five standard deviations below the threshold) rules a pair out
    before its sets are compared.
    """
    share = percent / 100
    least = (share - 5 * np.sqrt(share * (1 - share) / sketches.shape[1])) * sketches.shape[1]
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    begins = np.concatenate([[0], np.cumsum(sizes)])
    member = np.zeros(len(codes), bool)
    roots = np.arange(len(sets))
    rest = held = np.arange(1, len(sets))
    flat, starts = codes[sizes[0]:], begins[1:-1] - sizes[0]
    root, open_ = 0, [0]
    while len(rest):
        if not open_:
            root, rest = int(rest[0]), rest[1:]
            open_ = [root]
            continue
        i = open_.pop()
        near = rest[(sketches[rest] == sketches[i]).sum(axis=1) >= least]
        if not len(near):
            continue
        if len(rest) < len(held) // 2:
            held = rest
            flat = np.concatenate([codes[begins[j]:begins[j + 1]] for j in held])
            starts = np.concatenate([[0], np.cumsum(sizes[held])[:-1]])
        own = codes[begins[i]:begins[i + 1]]
        member[own] = True
        common = np.add.reduceat(member[flat], starts, dtype=np.int64)
        member[own] = False
        linked = np.intersect1d(near, held[100 * common >= percent * (sizes[held] + sizes[i] - common)],
                                assume_unique=True)
        roots[linked] = root
        open_.extend(linked.tolist())
        rest = np.setdiff1d(rest, linked, assume_unique=True)
    return roots


def _confirm(percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("family", "ascending"), ("doc_id", "ascending")])
        ids, family = table["doc_id"].to_numpy(), table["family"].to_numpy()
        sets = shingle_sets(table["text"].combine_chunks())
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(len(ids), -1)
        cuts = [0, *(np.flatnonzero(np.diff(family)) + 1).tolist(), len(ids)]
        roots = np.concatenate([ids[a:b][linked_roots(sets[a:b], sketches[a:b], percent)]
                                for a, b in zip(cuts, cuts[1:])])
        apart = roots != ids
        return pa.table({"node": ids[apart], "root": roots[apart]})
    return run


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose sets of five-word shingles overlap by ``percent`` or more.

    Returns one row per row of ``docs`` with an id: ``doc_id, n_shingles,
    component_id`` (the smallest id reachable over links) and ``kept`` (true for
    that document).  Null, empty and blank texts link with nothing.  Rows that
    repeat an id are one document.  Other columns are not read.

    1. Signatures of 256 minima, cut in bands; equal sets collapse to one.
    2. Documents that share a band form families (connected components).
    3. Inside each family, signatures and then whole sets confirm the links.  A
       family too large for one task is cut in blocks, and each pair of blocks
       is a task of its own.
    4. Components of the confirmed links.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tables = Tables(spark, "near_duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text")).where("doc_id is not null")
    signed = tables.save(docs.mapInArrow(
        _sign(rows_per_band(percent)), "doc_id long, n_shingles long, digest binary, bands array<long>, sketch binary"), "signed")
    first = tables.save(signed.where("n_shingles > 0").groupBy("digest")
                        .agg(F.min("doc_id").alias("first_id")), "first")
    distinct = signed.join(first, (signed.digest == first.digest) & (signed.doc_id == first.first_id), "left_semi")

    banded = distinct.select("doc_id", F.explode("bands").alias("band"))
    star = (banded.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
            .where("high > low").select("band", "low"))
    edges = banded.join(star, "band").where("doc_id > low").select("doc_id", "low")
    families = connected_components(edges, tables, "families").toDF("doc_id", "family")

    members = distinct.select("doc_id", "n_shingles", "sketch").dropDuplicates(["doc_id"]).join(families, "doc_id")
    members = tables.save(members, "members")
    weights = members.groupBy("family").agg(
        F.ceil(F.sum("n_shingles") / F.lit(CELL_SHINGLES)).cast("int").alias("blocks"))
    total = members.agg(F.sum("n_shingles")).first()[0] or 0
    cells = 1 + 4 * total // CELL_SHINGLES
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    placed = (members.join(weights, "family")
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("cell", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("family"), F.lit(cells)))
                          .otherwise(F.xxhash64("family", F.least(block, "other"), F.greatest(block, "other"))))
              .select("doc_id", "sketch", "family", "cell"))
    confirmed = (docs.join(placed, "doc_id").groupBy("cell")
                 .applyInArrow(_confirm(percent), "node long, root long"))
    groups = connected_components(confirmed, tables, "groups").toDF("first_id", "component_id")

    labelled = first.join(groups, "first_id", "left").select(
        "digest", F.coalesce("component_id", "first_id").alias("component_id"))
    return (signed.select("doc_id", "n_shingles", "digest").join(labelled, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
