"""Text quality by logistic regression on hashed word n-grams, trained with follow-the-regularised-leader."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from photoz.llm.words import hash_words, mix, odd_numbers, split_words, spread, text_slices
from photoz.session import ship_package

BITS = 18
_PARTS = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff]+")


class Features(NamedTuple):
    """Sparse rows: the slots and values of row ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    slots: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


def features(texts: pa.Array, bits: int = BITS) -> Features:
    """Hashed unigrams and bigrams of each text's words and punctuation runs, case kept.

    All bigrams of a word with itself share one slot: repetition tells of quality, whatever the word.
    Damped counts, scaled to length one per text, so long and short texts weigh
    alike.  A text without words has only the constant term.
    """
    words = split_words(texts, lower=False)
    parts = [_PARTS.findall(w) for w in words.distinct]
    starts = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
    hashes, offsets = spread(words, hash_words([x for p in parts for x in p]), starts)
    factor, shift = odd_numbers(1, seed=21), np.uint64(64 - bits)
    pairs = mix(np.where(hashes[:-1] == hashes[1:], factor, hashes[:-1] * factor + hashes[1:])) >> shift
    single = mix(hashes) >> shift
    slots, values = [], []
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        slot, count = np.unique(np.concatenate([single[a:b], pairs[a:max(a, b - 1)]]), return_counts=True)
        value = 1 + np.log(count)
        slots += [slot, [1 << bits]]
        values += [value / max(np.sqrt(value @ value), 1e-9), [0.2]]
    ends = np.cumsum([0] + [len(slots[i]) + 1 for i in range(0, len(slots), 2)])
    return Features(np.concatenate([*slots, []]).astype(np.int32), np.concatenate([*values, []]).astype(np.float32), ends)


def fit_ftrl(parts: list[Features], labels: np.ndarray, bits: int = BITS, epochs: int = 2, alpha: float = 3.0,
             beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights after ``epochs`` passes of per-coordinate FTRL-proximal updates, in a seeded order."""
    z, n = np.zeros((1 << bits) + 1), np.zeros((1 << bits) + 1)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0.0)

    rows = [(part, i) for part in parts for i in range(len(part.offsets) - 1)]
    order = np.random.default_rng(5)
    for _ in range(epochs):
        for k in order.permutation(len(labels)).tolist():
            part, i = rows[k]
            at = slice(part.offsets[i], part.offsets[i + 1])
            slot, value = part.slots[at], part.values[at]
            w = weights(z[slot], n[slot])
            gradient = (1 / (1 + np.exp(-(w @ value))) - labels[k]) * value
            before = n[slot]
            n[slot] = before + gradient ** 2
            z[slot] += gradient - (np.sqrt(n[slot]) - np.sqrt(before)) / alpha * w
    return weights(z, n)


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, label: str = "quality") -> np.ndarray:
    """Learn the weights from labelled documents (``doc_id``, and 0 or 1 in ``label``).

    One task fits the model, so it sees at most ``max_rows`` labelled documents,
    chosen by a hash of their id.  Rows with a null id, text or label teach
    nothing; without any labelled document every score is one half.
    """
    spark = docs.sparkSession
    ship_package(spark)
    chosen = (labels.where(f"{label} in (0, 1) and doc_id is not null")
              .select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    taught = (docs.where("text is not null and doc_id is not null")
              .select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id"))

    def fit(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("doc_id")
        parts = [features(batch.column("text")) for batch in text_slices(table.to_batches())]
        weights = fit_ftrl(parts, table["label"].to_numpy())
        return pa.table({"weights": pa.array([weights.astype(np.float32).tobytes()], pa.binary())})

    row = taught.withColumn("model", F.lit(1)).groupBy("model").applyInArrow(fit, "weights binary").first()
    return np.frombuffer(row[0], np.float32) if row else np.zeros((1 << BITS) + 1, np.float32)


def quality_score(spark: SparkSession, weights: np.ndarray) -> Callable[[Column | str], Column]:
    """A column function that tells how likely a text is good (0 to 1).

    Only the texts travel to Python, and one number for each comes back.  A null
    text counts as empty; an empty text gets the score of the constant term.
    """
    ship_package(spark)
    model = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        sums = [np.zeros(0)]
        for batch in text_slices([pa.RecordBatch.from_arrays([texts], ["text"])]):
            rows = features(batch.column("text"))
            sums.append(np.add.reduceat(model.value[rows.slots] * rows.values, rows.offsets[:-1], dtype=np.float64))
        return pa.array(1 / (1 + np.exp(-np.concatenate(sums))))

    return lambda text: score(F.col(text).cast("string") if isinstance(text, str) else text)
