"""Remove lines that an earlier document already has, by aligning pairs of overlapping documents."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from photoz.llm.storage import Tables
from photoz.llm.words import text_slices
from photoz.session import ship_package

#: Characters of scripts that put no blanks between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def _chain(anchors: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of anchors that rises in both documents; anchors come in the order of the first."""
    ends, last, before = [], [], []
    for k, (_, j) in enumerate(anchors):
        at = bisect_left(ends, j)
        ends[at:at + 1], last[at:at + 1] = [j], [k]
        before.append(last[at - 1] if at else -1)
    chain, k = [], last[-1] if last else -1
    while k >= 0:
        chain.append(anchors[k])
        k = before[k]
    return chain[::-1]


def aligned_lines(later: list[int], earlier: list[int], words: list[int], least: int) -> list[int]:
    """Positions in ``later`` of the blocks that it has in common with ``earlier``, by patience diff.

    Lines that occur once in both documents anchor the alignment: first the longest
    chain of them in the same order, then those that moved.  Each anchor grows over equal
    neighbours to a block.  Lines that repeat anchor nothing, so a last walk follows what is
    left of them through the earlier document.  Blocks of fewer than ``least`` words stay.
    """
    here, there = Counter(later), Counter(earlier)
    place = {line: j for j, line in reversed(list(enumerate(earlier)))}
    follow = {pair: j for j, pair in reversed(list(enumerate(zip(earlier, earlier[1:]))))}
    open_ = [line in place for line in later]
    found: list[int] = []

    def close(start: int, end: int) -> None:
        open_[start:end] = [False] * (end - start)
        if sum(words[start:end]) >= least:
            found.extend(range(start, end))

    anchors = [(i, place[line]) for i, line in enumerate(later) if words[i] and here[line] == there[line] == 1]
    for i, j in _chain(anchors) + anchors:
        if not open_[i]:
            continue
        start, end = i, i + 1
        while start and open_[start - 1] and j - (i - start) > 0 and later[start - 1] == earlier[j - (i - start) - 1]:
            start -= 1
        while end < len(later) and open_[end] and j + end - i < len(earlier) and later[end] == earlier[j + end - i]:
            end += 1
        close(start, end)

    i = 0
    while i < len(later):
        end = i + 1
        if open_[i] and words[i]:
            j = follow.get((later[i], later[end]) if end < len(later) else None, place[later[i]])
            while end < len(later) and open_[end] and j + end - i < len(earlier) and later[end] == earlier[j + end - i]:
                end += 1
            close(i, end)
        i = end
    return sorted(found)


def line_size(line: bytes, least: int) -> int:
    """Words in a line; if they are fewer than ``least``, its characters count too.

    Two characters of a script without blanks, or twelve of any, are at least one word.
    """
    words = len(line.split())
    if not 0 < words < least:
        return words
    text = line.decode(errors="replace").strip()
    return max(words, len(text) // 12, 0 if line.isascii() else len(_UNSPACED.findall(text)) // 2)


def short_runs(lines: np.ndarray, sizes: np.ndarray, least: int) -> list[int]:
    """Hashes of the runs of neighbouring lines that are shorter than ``least`` and just reach it together, one per last line.

    Blank lines do not count.
    """
    lines, sizes = lines[sizes > 0], sizes[sizes > 0].tolist()
    found = []
    for end, size in enumerate(sizes):
        start = end
        while size < least and start and sizes[start - 1] < least:
            start -= 1
            size += sizes[start]
        if start < end and size >= least:
            found.append(xxhash.xxh3_64_intdigest(lines[start:end + 1].tobytes()))
    return np.array(found, np.uint64).view(np.int64).tolist()


def _hash_lines(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            split = [text.split(b"\n") for text in batch.column("text").cast(pa.binary()).to_pylist()]
            hashes = [np.fromiter((xxhash.xxh3_64_intdigest(line.strip()) for line in lines), np.uint64).view(np.int64)
                      for lines in split]
            words = [np.fromiter((line_size(line, least) for line in lines), np.int32) for lines in split]
            runs = [short_runs(h, w, least) for h, w in zip(hashes, words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("digest"), pa.array(hashes, pa.list_(pa.int64())),
                 pa.array(words, pa.list_(pa.int32())), pa.array(runs, pa.list_(pa.int64()))],
                names=["doc_id", "digest", "lines", "words", "runs"])
    return run


def repeated_lines(docs: DataFrame, least_words: int = 5) -> DataFrame:
    """``doc_id, digest`` (a hash of the text) and ``removed``: the lines to remove, for documents that have any.

    Documents overlap when they share a line of ``least_words`` words or more, or
    neighbouring shorter lines that have as many together (see ``line_size``).
    Each such line or run links its later documents with the earliest one that has it
    (by ``doc_id``), so a line in very many documents gives one pair for each.
    Pairs are aligned on line hashes; white space around a line does not count.
    """
    ship_package(docs.sparkSession)
    tables = Tables(docs.sparkSession, "repeated_lines")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed = [aligned_lines(a.as_py(), b.as_py(), w.as_py(), least_words)
                       for a, b, w in zip(batch.column("lines"), batch.column("first_lines"), batch.column("words"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("digest"), pa.array(removed, pa.list_(pa.int32()))],
                names=["doc_id", "digest", "found"])

    texts = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("digest"), F.col("text").cast("string").alias("text"))
    hashed = tables.save(texts.mapInArrow(
        _hash_lines(least_words), "doc_id long, digest long, lines array<long>, words array<int>, runs array<long>"), "hashed")
    long = F.transform(F.filter(F.arrays_zip("lines", "words"), lambda x: x["words"] >= least_words), lambda x: x["lines"])
    lines = hashed.select("doc_id", F.explode(F.concat(long, "runs")).alias("line"))
    shared = lines.groupBy("line").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    pairs = lines.join(shared, "line").where("doc_id > first").select("doc_id", "first").distinct()
    both = pairs.join(hashed.select(F.col("doc_id").alias("first"), F.col("lines").alias("first_lines")), "first").join(hashed.drop("runs"), "doc_id")
    return (both.select("doc_id", "digest", "lines", "words", "first_lines")
            .mapInArrow(align, "doc_id long, digest long, found array<int>")
            .select("doc_id", "digest", F.explode("found").alias("line"))
            .groupBy("doc_id", "digest").agg(F.array_sort(F.collect_set("line")).alias("removed")))


@F.pandas_udf(StringType())
def _without(texts: pd.Series, removed: pd.Series) -> pd.Series:
    def left(text: str, gone: np.ndarray) -> str:
        lines, dropped = text.split("\n"), set(gone.tolist())
        return "\n".join(line for i, line in enumerate(lines) if i not in dropped)

    return pd.Series([t if gone is None else left(t, gone) for t, gone in zip(texts, removed)], dtype=object)


def remove_repeated_lines(docs: DataFrame, least_words: int = 5, count: str | None = None) -> DataFrame:
    """``docs`` with what is left of each ``text``; a column named ``count`` tells how many lines went, if asked for.

    The earliest document that has a block of lines keeps it.  A document whose
    lines all go is left with an empty text.  Rows without an id or text stay as
    they are.
    """
    found = repeated_lines(docs, least_words).select(
        F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"), F.col("removed").alias("_removed"))
    joined = docs.join(found, (docs["doc_id"].cast("long") == found["_id"]) & (F.xxhash64(docs["text"]) == found["_digest"]), "left")
    gone = found["_removed"]
    text = F.when(gone.isNull(), docs["text"]).otherwise(_without(docs["text"], gone)).alias("text")
    counts = [F.when(gone.isNull(), 0).otherwise(F.size(gone)).cast("long").alias(count)] if count else []
    return joined.select(*(text if c == "text" else docs[c] for c in docs.columns), *counts)
