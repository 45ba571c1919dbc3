"""Log probability of documents from a lattice of subword pieces.

A word can be cut into pieces of an existing vocabulary in many ways.  The
forward recursion adds up the probabilities of all of them.  Piece weights start
from the vocabulary's own order and are fitted to the corpus by expectation
maximisation over its word counts.  A word seen in training is one more path:
the whole word, weighted by its count.  All paths through pieces together weigh
as much as there are distinct words in training (Witten-Bell smoothing).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photoz.llm.piece_model import BYTE, NORMAL, read_model
from photoz.llm.storage import Tables
from photoz.llm.words import hash_words, odd_numbers, split_words, text_slices
from photoz.session import ship_package

FREQUENT_WORDS = 200_000
_CELLS = 4_000_000


class Lattice:
    """All ways to cut words into pieces.  A word begins with a blank, as the pieces that begin words do."""

    def __init__(self, pieces: list[bytes]):
        self.pieces = pieces
        self.longest = max(map(len, pieces))
        self.factor = odd_numbers(1, seed=41)[0]
        hashes = np.zeros(len(pieces), np.uint64)
        for i, piece in enumerate(pieces):
            row = np.frombuffer(piece, np.uint8)[None]
            for k in range(len(piece)):
                hashes[i:i + 1] = hashes[i:i + 1] * self.factor + row[:, k] + np.uint64(1)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]

    def _groups(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows and bytes of words of equal length, in bounded numbers."""
        sizes = np.array([len(w) for w in words], np.int64)
        order = np.argsort(sizes, kind="stable")
        for size in np.unique(sizes).tolist():
            rows = order[np.searchsorted(sizes[order], size):np.searchsorted(sizes[order], size, "right")]
            step = max(1, _CELLS // ((size + 1) * self.longest))
            for start in range(0, len(rows), step):
                part = rows[start:start + step]
                yield part, np.frombuffer(b"".join(b" " + words[i] for i in part), np.uint8).reshape(len(part), size + 1)

    def _arcs(self, text: np.ndarray) -> list[np.ndarray]:
        """For each piece length, the piece at each place of each word (the number of pieces: none)."""
        hashes, arcs = np.zeros(text.shape, np.uint64), []
        for size in range(1, min(self.longest, text.shape[1]) + 1):
            hashes = hashes[:, :text.shape[1] - size + 1] * self.factor + text[:, size - 1:] + np.uint64(1)
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            arcs.append(np.where(self.hashes[at] == hashes, self.order[at], len(self.pieces)))
        return arcs

    @staticmethod
    def _forward(weights: list[np.ndarray], size: int) -> np.ndarray:
        """Log probability of each beginning of each word."""
        alpha = np.zeros((size + 1, len(weights[0])))
        for end in range(1, size + 1):
            paths = np.stack([alpha[end - k] + weights[k - 1][:, end - k] for k in range(1, min(len(weights), end) + 1)])
            most = paths.max(axis=0)
            alpha[end] = most + np.log(np.exp(paths - most).sum(axis=0))
        return alpha

    def log_probabilities(self, words: list[bytes], scores: np.ndarray) -> np.ndarray:
        """Natural log of each word's probability, over all ways to cut it."""
        scores, out = np.append(scores, -np.inf), np.zeros(len(words))
        for rows, text in self._groups(words):
            out[rows] = self._forward([scores[a] for a in self._arcs(text)], text.shape[1])[-1]
        return out

    def expected_counts(self, words: list[bytes], counts: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """How often each piece is expected in words that occur ``counts`` times."""
        scores, out = np.append(scores, -np.inf), np.zeros(len(self.pieces) + 1)
        for rows, text in self._groups(words):
            arcs, size = self._arcs(text), text.shape[1]
            weights = [scores[a] for a in arcs]
            alpha = self._forward(weights, size)
            beta = self._forward([w[:, ::-1] for w in weights], size)[::-1]
            for k, (arc, weight) in enumerate(zip(arcs, weights), 1):
                share = np.exp(alpha[:size - k + 1].T + weight + beta[k:].T - alpha[-1][:, None])
                out += np.bincount(arc.ravel(), (share * counts[rows][:, None]).ravel(), len(out))
        return out[:-1]


def vocabulary_pieces(path: str) -> tuple[list[bytes], np.ndarray]:
    """Distinct pieces that can lie inside a word, every single byte, and first scores that follow the file's order."""
    model = read_model(path)
    pieces = {bytes([i]): len(model.pieces) + i for i in range(256)}
    for i, (piece, kind) in enumerate(zip(model.pieces, model.kinds)):
        data = piece.replace("▁", " ").encode()
        if kind == BYTE:
            data = bytes([int(piece[3:5], 16)])
        if kind in (NORMAL, BYTE) and data and b" " not in data[1:]:
            pieces[data] = min(i, pieces.get(data, i))
    share = 1 / (np.array(list(pieces.values())) + 10.0)
    return list(pieces), np.log(share / share.sum())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words = split_words(batch.column("text"))
        taught = np.repeat(~batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool), np.diff(words.offsets))
        yield pa.RecordBatch.from_arrays([
            pa.array(words.distinct, pa.binary()),
            pa.array(np.bincount(words.codes[taught], minlength=len(words.distinct)))], names=["word", "count"])


def fit_pieces(words: DataFrame, lattice: Lattice, scores: np.ndarray, n_ends: int, rounds: int = 3) -> np.ndarray:
    """Log probabilities of the pieces after ``rounds`` of expectation maximisation over ``word, count``.

    Only one number per piece of the vocabulary comes back from the cluster.
    """
    for _ in range(rounds):
        def expect(batches: Iterator[pa.RecordBatch], scores: np.ndarray = scores) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(scores))
            for batch in batches:
                total += lattice.expected_counts(batch.column("word").to_pylist(), batch.column("count").to_numpy(), scores)
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["piece", "expected"])

        found = (words.where("count > 0").mapInArrow(expect, "piece long, expected double")
                 .groupBy("piece").agg(F.sum("expected").alias("expected")).toPandas())
        expected = np.full(len(scores), 0.01)
        expected[found["piece"].to_numpy(np.int64)] += found["expected"].to_numpy(float)
        scores = np.log(expected / (expected.sum() + n_ends))
    return scores


def _frequent_from(weighed: DataFrame) -> float:
    """The lowest ``base`` from which on there are no more than ``FREQUENT_WORDS`` words, in steps of a fiftieth."""
    steps = weighed.groupBy(F.floor(F.col("base") * 50).alias("step")).agg(F.count("*").alias("n")).orderBy(F.desc("step")).collect()
    least, total = float("inf"), 0
    for step, n in steps:
        total += n
        if total > FREQUENT_WORDS:
            break
        least = step / 50
    return least


def score_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text`` and the boolean ``held_out``), learning from those not held out.

    Tokens are the words in lower case (A-Z) and one end per document.  Returns
    ``doc_id, held_out, n_tokens, n_known, train_tokens``; ``base_score``, the
    log10 probability by smoothed token counts; ``score``, that of the lattice;
    and ``pieces_score``, that of its pieces alone.  A null text counts as
    empty: only its end is scored.  A null ``held_out`` counts as true.

    Words are counted and scored once each.  The most frequent words are sent
    to every task, in a bounded number; the others are joined by their hash.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tables = Tables(spark, "likelihood")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("held_out", F.lit(True)).alias("held_out"),
                       F.col("text").cast("string").alias("text"))
    words = tables.save(docs.select("held_out", "text").mapInArrow(_count_words, "word binary, count long")
                        .groupBy("word").agg(F.sum("count").alias("count")), "words")
    n_ends = docs.where("not held_out").count()
    row = words.agg(F.sum("count"), F.count_if(F.col("count") > 0)).first()
    n_train, n_distinct = (row[0] or 0) + n_ends, row[1] + (n_ends > 0)

    pieces, scores = vocabulary_pieces(vocabulary)
    lattice = Lattice(pieces)
    scores = fit_pieces(words, lattice, scores, n_ends)
    end = np.log10(max(n_ends, 0.5) / max(n_train + n_distinct, 1)), np.log10(max(n_ends, 0.5) / max(n_train, 1))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, count = batch.column("word").to_pylist(), batch.column("count").to_numpy()
            inside = lattice.log_probabilities(own, scores)
            whole = np.logaddexp(np.log(np.maximum(count, 1e-300)), np.log(max(n_distinct, 1)) + inside) - np.log(max(n_train + n_distinct, 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(hash_words(own).view(np.int64)), pa.array((count > 0).astype(np.int64)), pa.array(np.log10(count + 0.5)),
                 pa.array(whole / np.log(10)), pa.array(inside / np.log(10))], names=names)

    names = ["key", "known", "base", "score", "inside"]
    kinds = "key long, known long, base double, score double, inside double"
    weighed = tables.save(words.mapInArrow(weigh, kinds), "weighed")
    top = weighed.where(F.col("base") >= _frequent_from(weighed)).toPandas().sort_values("key")
    frequent = spark.sparkContext.broadcast((top["key"].to_numpy(np.int64), top[names[1:]].to_numpy(float)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums over each document's frequent words, and the keys of the others."""
        keys, values = frequent.value
        for batch in text_slices(batches):
            words = split_words(batch.column("text"))
            own = hash_words(words.distinct).view(np.int64)
            at = np.minimum(np.searchsorted(keys, own), max(len(keys) - 1, 0))
            held = keys[at] == own if len(keys) else np.zeros(len(own), bool)
            weights = np.where(held[:, None], values[at] if len(keys) else 0.0, 0.0)
            sums = np.stack([np.diff(np.concatenate([[0], np.cumsum(w[words.codes])])[words.offsets]) for w in weights.T])
            rare = ~held[words.codes]
            ends = np.concatenate([[0], np.cumsum(rare)])[words.offsets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(np.diff(words.offsets) + 1),
                 *map(pa.array, sums), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(own[words.codes[rare]]))],
                names=["doc_id", "held_out", "n_tokens", *names[1:], "rare"])

    partial = tables.save(docs.mapInArrow(
        add, "doc_id long, held_out boolean, n_tokens long, known double, base double, score double, inside double, "
             "rare array<long>").withColumn("row", F.monotonically_increasing_id()), "partial")
    rest = (partial.select("row", F.explode("rare").alias("key")).groupBy("row", "key").agg(F.count("*").alias("times"))
            .join(weighed, "key").groupBy("row").agg(*(F.sum(F.col(c) * F.col("times")).alias(f"rare_{c}") for c in names[1:])))
    known, base, score, inside = (F.col(c) + F.coalesce(f"rare_{c}", F.lit(0.0)) for c in names[1:])
    return partial.join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.round(known) + int(n_ends > 0)).cast("long").alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (base + float(np.log10(n_ends + 0.5)) - F.col("n_tokens") * float(np.log10(max(n_train + 0.5 * (n_distinct + 1), 0.5)))).alias("base_score"),
        (score + float(end[0])).alias("score"), (inside + float(end[1])).alias("pieces_score"))
