"""Draw the documents that look most like a target collection, by hashed importance weights.

A feature is a run of one to three consecutive words; its CRC-32 picks one of
``BUCKETS`` buckets.  A bucket gains by how much commoner it is in the target
than in the documents, a document weighs the sum of its features' gains, and
documents are drawn without replacement by adding seeded Gumbel noise to the
weights and taking the highest.

Corpora repeat lines (licenses, menus, headers), so texts are cut at line breaks:
Spark counts the distinct lines, each is hashed once, and its features count as
often as the line occurs.  Runs of words that cross a line break are added
separately.  Only one row per bucket ever reaches the driver.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photoz.llm.storage import Tables
from photoz.llm.words import Words, code_words, split_words, spread, text_slices
from photoz.operators.ranking import global_rank
from photoz.session import ship_package

BUCKETS = 10_000
LONGEST_RUN = 3

_PLAIN = np.arange(256, dtype=np.uint8)  # bytes of words stay, A-Z in lower case; other ASCII becomes a blank
_PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = ord(" ")
_PLAIN[ord("A"):ord("Z") + 1] += 32


def plain_words(texts: pa.StringArray) -> Words:
    """Words of ASCII letters, digits and any other characters beyond ASCII, with A-Z in lower case."""
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    plain = _PLAIN[np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]]]
    return split_words(pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends - ends[0]), pa.py_buffer(plain)), lower=False)


@lru_cache(4096)
def _appended(length: int) -> np.ndarray:
    """How ``length`` more bytes change a CRC-32, as a table for each of its four bytes.

    The change is linear in the bits of the checksum, so 32 of them give all.
    """
    zeros = bytes(length)
    none = zlib.crc32(zeros)
    bits = np.array([zlib.crc32(zeros, 1 << bit) ^ none for bit in range(32)], np.uint32).reshape(4, 8, 1)
    chosen = (np.arange(256) >> np.arange(8)[:, None] & 1).astype(np.uint32)
    return np.bitwise_xor.reduce(bits * chosen, axis=1)


class RunHashes:
    """CRC-32 of runs of words joined by blanks, put together from the checksums of the ``distinct`` words."""

    def __init__(self, distinct: list[bytes]):
        self.alone = np.array(list(map(zlib.crc32, distinct)), np.uint32)
        lengths, self.table = np.unique(np.array(list(map(len, distinct)), np.int64), return_inverse=True)
        after = np.stack([_appended(n) for n in (lengths + 1).tolist()]) if len(lengths) else np.zeros((0, 4, 256), np.uint32)
        self.tables = after.ravel()
        blank = np.array([zlib.crc32(b" " + bytes(n)) ^ zlib.crc32(bytes(n)) for n in lengths.tolist()], np.uint32)
        self.after_blank = self.alone ^ blank[self.table]

    def buckets(self, codes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        """The bucket of the run of ``length`` words at each of ``starts`` in a row of words."""
        total = self.alone[codes[starts]]
        for k in range(1, length):
            word = codes[starts + k]
            at = self.table[word] * 1024
            longer = self.after_blank[word]
            for byte in range(4):
                longer = longer ^ self.tables[at + byte * 256 + (total >> np.uint32(8 * byte) & np.uint32(255))]
            total = longer
        return total % BUCKETS


def _within(words: Words, hashes: RunHashes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all runs inside each text of ``words``, with the number of that text."""
    text = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    for length in range(1, LONGEST_RUN + 1):
        starts = np.flatnonzero(text[:max(len(text) - length + 1, 0)] == text[length - 1:])
        yield hashes.buckets(words.codes, starts, length), text[starts]


class Lines:
    """The distinct lines of some texts, split into words once."""

    def __init__(self, texts: pa.Array):
        self.lines = code_words(pc.split_pattern(pc.fill_null(texts.cast(pa.string()), ""), "\n"))
        self.words = plain_words(pa.array(self.lines.distinct, pa.binary()).cast(pa.string()))
        self.hashes = RunHashes(self.words.distinct)

    def crossing(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Buckets of all runs that cross a line break, with the number of their text."""
        codes, offsets = spread(self.lines, self.words.codes, self.words.offsets)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        line = np.repeat(np.arange(len(self.lines.codes)), np.diff(self.words.offsets)[self.lines.codes])
        for length in range(2, LONGEST_RUN + 1):
            first, last = slice(0, max(len(text) - length + 1, 0)), slice(length - 1, None)
            starts = np.flatnonzero((text[first] == text[last]) & (line[first] != line[last]))
            yield self.hashes.buckets(codes, starts, length), text[starts]

    def sums(self, gains: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words, features and summed gains of each text."""
        texts, distinct = len(self.lines.offsets) - 1, len(self.lines.distinct)
        found, worth = np.zeros(distinct), np.zeros(distinct)
        for bucket, line in _within(self.words, self.hashes):
            found += np.bincount(line, minlength=distinct)
            worth += np.bincount(line, gains[bucket], distinct)
        text = np.repeat(np.arange(texts), np.diff(self.lines.offsets))
        words, features, weight = (np.bincount(text, values[self.lines.codes], texts)
                                   for values in (np.diff(self.words.offsets), found, worth))
        for bucket, text in self.crossing():
            features += np.bincount(text, minlength=texts)
            weight += np.bincount(text, gains[bucket], texts)
        return words.astype(np.int64), features.astype(np.int64), weight.astype(np.int64)


def _counted(total: np.ndarray) -> pa.RecordBatch:
    bucket = np.flatnonzero(total)
    return pa.RecordBatch.from_arrays([pa.array(bucket, pa.int64()), pa.array(total[bucket], pa.int64())], ["bucket", "n"])


def _count_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in text_slices(batches, "line"):
        times = batch.column("times").to_numpy()
        words = plain_words(batch.column("line"))
        for bucket, line in _within(words, RunHashes(words.distinct)):
            np.add.at(total, bucket, times[line])
    yield _counted(total)


def _count_crossing(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in text_slices(batches):
        for bucket, _ in Lines(batch.column("text")).crossing():
            total += np.bincount(bucket, minlength=BUCKETS)
    yield _counted(total)


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many features of all texts fall in each bucket."""
    texts = docs.select(F.col("text").cast("string").alias("text")).where("text is not null")
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").agg(F.count("*").alias("times"))
    counted = lines.mapInArrow(_count_lines, "bucket long, n long").union(texts.mapInArrow(_count_crossing, "bucket long, n long"))
    total = np.zeros(BUCKETS, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed share in ``target`` to that in ``docs``, rounded down."""
    own, wanted = bucket_counts(docs), bucket_counts(target)
    own_total, wanted_total = int(own.sum()) + BUCKETS, int(wanted.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * own_total / ((s + 1) * wanted_total)))
                     for s, t in zip(own.tolist(), wanted.tolist())], np.int64)


def draw_by_importance(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, those most like the texts of ``target``.

    Returns ``doc_id, n_words, n_features, weight, score, rank`` for every row of
    ``docs``.  ``rank`` counts from 1 along falling scores, ties by the smaller
    id, and is null for documents that are not drawn.  A null or empty text has
    no words and weight 0; an id given twice is drawn, or not, row by row.
    """
    ship_package(docs.sparkSession)
    gains = bucket_gains(docs, target)

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sums = Lines(batch.column("text")).sums(gains)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, sums)],
                                             ["doc_id", "n_words", "n_features", "weight"])

    weighed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")
    chance = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8),
                    16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((chance + 0.5) / 4294967296.0)))
    scored = weighed.withColumn("score", F.col("weight") + noise).withColumn("_short", F.col("n_words") < least_words)
    scored = Tables(docs.sparkSession, "importance").save(scored, "scored")
    ranked = global_rank(scored, [F.col("_short"), F.col("score").desc(), F.col("doc_id"), F.col("weight")], "_rank")
    drawn = ranked.where("not _short").count() * percent // 100
    return ranked.select("doc_id", "n_words", "n_features", "weight", "score",
                         F.when(F.col("_rank") < drawn, F.col("_rank") + 1).alias("rank"))


def drawn_documents(docs: DataFrame, draw: DataFrame) -> DataFrame:
    """The documents that ``draw_by_importance`` drew, with all their columns."""
    ids = draw.where("rank is not null").select(F.col("doc_id").alias("_drawn")).distinct()
    return docs.join(ids, docs["doc_id"] == F.col("_drawn"), "left_semi")
