"""Words of many texts at once, as codes into a table of distinct words.

Costly work on a word (hashing it, cutting it into tokens) is done once per
distinct word of a batch and spread to the texts by array indexing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20


class Words(NamedTuple):
    """Word ``codes`` of all texts in a row, the ``offsets`` of each text in them, and the ``distinct`` words."""

    codes: np.ndarray
    offsets: np.ndarray
    distinct: list[bytes]


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about ``SLICE_BYTES`` of text, and at least one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """Split at runs of ASCII white space, with A-Z in lower case if asked; a null text has no words."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    words = code_words(pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts))
    if b"" in words.distinct:  # white space at the edge of a text leaves an empty word there
        real = words.codes != words.distinct.index(b"")
        return Words(words.codes[real], np.concatenate([[0], np.cumsum(real)])[words.offsets], words.distinct)
    return words


def code_words(lists: pa.ListArray) -> Words:
    """Lists of words, one for each text, as codes into their distinct words."""
    encoded = lists.flatten().dictionary_encode()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return Words(encoded.indices.to_numpy(zero_copy_only=False), offsets - offsets[0],
                 encoded.dictionary.cast(pa.binary()).to_pylist())


def hash_words(distinct: list[bytes]) -> np.ndarray:
    """64-bit hashes of words."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, so that sums of hashes are hashes again."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def odd_numbers(count: int, seed: int) -> np.ndarray:
    """Random odd 64-bit multipliers."""
    return np.random.default_rng(seed).integers(0, 2**63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def spread(words: Words, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace each word by its run of values: distinct word ``i`` has ``values[starts[i]:starts[i + 1]]``.

    Returns the values of all texts in a row and the offsets of each text.
    """
    lengths = np.diff(starts)[words.codes]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    at = np.repeat(starts[:-1][words.codes] - ends[:-1], lengths) + np.arange(ends[-1])
    return values[at], ends[words.offsets]


def shingle_sets(texts: pa.Array, size: int = 5) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``size`` words.

    A text with fewer words has its whole word sequence as the only member, and
    a text without words an empty set.
    """
    words = split_words(texts)
    hashes = hash_words(words.distinct)[words.codes]
    factors = odd_numbers(size + 1, seed=size)
    total = len(hashes)
    runs = np.zeros(max(total - size + 1, 0), np.uint64)
    for k in range(size):
        runs += hashes[k:k + len(runs)] * factors[k]
    runs = mix(runs)
    sets = []
    for start, end in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        if end - start >= size:
            sets.append(np.unique(runs[start:end - size + 1]))
        elif end > start:
            whole = (hashes[start:end] * factors[:end - start]).sum(dtype=np.uint64, keepdims=True)
            sets.append(mix(whole + factors[size:] * np.uint64(end - start)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
