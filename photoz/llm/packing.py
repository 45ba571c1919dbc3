"""Pack tokenised documents into sequences of fixed length by best-fit decreasing."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photoz.llm.storage import Tables
from photoz.llm.tokens import file_encoder
from photoz.llm.words import text_slices
from photoz.session import ship_package

PIECES_PER_TASK = 100_000


class OpenBins:
    """Bins by remaining capacity, with a segment tree that finds the tightest fit in logarithmic time."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.held = [0] * (2 * self.leaves)  # open bins below each node of the tree
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.held[node] += change
            node >>= 1

    def add(self, number: int, room: int) -> None:
        self.bins[room].append(number)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room that holds ``length``, and its room."""
        node = length + self.leaves
        while not self.held[node]:
            while node & 1:  # up, until the next subtree to the right begins
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.held[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.bins[room].pop(), room


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each length, placed from the longest to the shortest."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_bins, made = OpenBins(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        number, room = open_bins.take(length) or (made, capacity)
        made += number == made
        bins[i], offsets[i] = number, capacity - room
        if room > length:
            open_bins.add(number, room - length)
    return bins, offsets


def tokenised_pieces(docs: DataFrame, tokenizer: str, length: int, end_id: int = 0) -> DataFrame:
    """Cut each document's ids, closed by ``end_id``, into pieces of at most ``length``.

    ``tokenizer`` is the path of a ``tokenizers`` file, readable on every
    executor.  Returns ``doc_id, piece, start, length, ids``.  A null or empty
    text is one piece that holds only ``end_id``.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = file_encoder(tokenizer)
        for batch in text_slices(batches):
            ids, offsets = encode(batch.column("text"))
            ends = offsets[1:] + np.arange(1, len(offsets))  # each document's end token follows its ids
            closed = np.full(ends[-1], end_id, np.uint32)
            closed[np.setdiff1d(np.arange(ends[-1]), ends - 1, assume_unique=True)] = ids
            sizes = np.diff(ends, prepend=0)
            pieces = -(-sizes // length)
            row = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * length
            begin = (ends - sizes)[row] + start
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                pa.array(np.minimum(sizes[row] - start, length), pa.int64()),
                pa.ListArray.from_arrays(pa.array(np.append(begin, ends[-1]), pa.int32()), pa.array(closed.view(np.int32)))],
                names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids array<int>")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """``ids_crc32`` (of the ids as little-endian 32-bit numbers) in place of ``ids``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            data, bounds = memoryview(ids.values.to_numpy().astype("<u4", copy=False)).cast("B"), ids.offsets.to_pylist()
            sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sums, pa.int64())],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return pieces.select("doc_id", "piece", "start", "length", "ids").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, capacity: int, tables: Tables) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of at most ``capacity``.

    Pieces are dealt at random to tasks of about ``PIECES_PER_TASK``, and each
    task packs its own, knowing only their lengths.  So many pieces fill their
    sequences almost completely, and the work grows with the number of machines.
    Sequences are gapless.
    """
    pieces = tables.save(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    tasks = 1 + pieces.count() // PIECES_PER_TASK

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        table = pa.Table.from_batches(batches, pa.schema([("_row", pa.int64()), ("length", pa.int64())]))
        bins, offsets = best_fit(table["length"].to_numpy(), capacity)
        bins += TaskContext.get().partitionId() << 40
        yield from pa.table([table["_row"], bins, offsets], names=["_row", "sequence_id", "offset"]).to_batches(65_536)

    placed = pieces.select("_row", "length").repartition(tasks, F.xxhash64("_row")).mapInArrow(
        run, "_row long, sequence_id long, offset long")
    return pieces.join(placed, "_row").drop("_row")
