"""SimHash fingerprints of documents, and the pairs of fingerprints within a Hamming radius."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photoz.llm.words import hash_words, mix, odd_numbers, split_words, text_slices
from photoz.session import ship_package

BITS = 128


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of ``BITS / 8`` bytes per text; null and blank texts give zeros.

    The terms are pairs of neighbouring words (or the only word), hashed and
    weighted by their damped count: single words are common to unrelated texts
    of a language.  Each term votes for or against every bit.
    """
    words = split_words(texts)
    hashes = hash_words(words.distinct)[words.codes]
    pairs = mix(hashes[:-1] * odd_numbers(1, seed=31) + hashes[1:])
    seeds = odd_numbers(BITS // 64, seed=32)
    out = np.zeros((len(texts), BITS // 8), np.uint8)
    for i, (a, b) in enumerate(zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist())):
        if a == b:
            continue
        terms, counts = np.unique(pairs[a:b - 1] if b - a > 1 else hashes[a:b], return_counts=True)
        bits = np.unpackbits(mix(terms[:, None] * seeds).view(np.uint8), axis=1)
        weights = (1 + np.log(counts)).astype(np.float32)
        out[i] = np.packbits(weights @ bits.astype(np.float32) * 2 > weights.sum())
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of equal bits of fingerprints, row by row."""
    return 1 - np.bitwise_count(a ^ b).sum(axis=1) / (8 * a.shape[1])


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (hexadecimal) of every document; equal texts have equal fingerprints."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            prints = [x.tobytes().hex() for x in fingerprints(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.string())],
                                             names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, fingerprint string")


def near_fingerprints(prints: DataFrame, radius: int = 6, spare: int = 2) -> DataFrame:
    """Pairs of distinct fingerprints that differ in at most ``radius`` bits: ``low, high, distance``.

    A fingerprint is cut in ``radius + spare`` blocks.  Two within the radius
    agree in at least ``spare`` of them, so each choice of ``spare`` blocks gives
    one table, keyed by those blocks, and a close pair meets in at least one.
    Equal fingerprints are one node; join back by fingerprint for the documents.
    """
    width = BITS // 4
    edges = [round(i * width / (radius + spare)) for i in range(radius + spare + 1)]
    blocks = [F.substring("fingerprint", a + 1, b - a) for a, b in zip(edges, edges[1:])]
    keys = [F.concat(F.lit(f"{n}:"), *(blocks[i] for i in chosen))
            for n, chosen in enumerate(combinations(range(len(blocks)), spare))]
    keyed = prints.where("fingerprint is not null").select("fingerprint").distinct().select(
        "fingerprint", F.explode(F.array(*keys)).alias("key"))
    other = keyed.select("key", F.col("fingerprint").alias("high"))
    apart = sum((F.bit_count(F.conv(F.substring("low", i + 1, 8), 16, 10).cast("long").bitwiseXOR(
        F.conv(F.substring("high", i + 1, 8), 16, 10).cast("long"))) for i in range(0, width, 8)), F.lit(0))
    return (keyed.withColumnRenamed("fingerprint", "low").join(other, "key").where("low < high")
            .withColumn("distance", apart).where(F.col("distance") <= radius).select("low", "high", "distance").distinct())
