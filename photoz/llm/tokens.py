"""Token ids of many texts, with each distinct word encoded once per worker."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa

from photoz.llm.words import Words, hash_words, split_words, spread

MAX_KNOWN = 1_000_000


class WordEncoder:
    """Remembers the token ids of words by their hash, and encodes unknown words in batches.

    ``encode`` takes words and returns all their ids in a row and the number of
    ids of each.  At ``max_known`` words the memory starts anew.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], max_known: int = MAX_KNOWN):
        self.encode, self.max_known = encode, max_known
        self._clear()

    def _clear(self) -> None:
        self.keys, self.rows = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.ids, self.starts = None, np.zeros(1, np.int64)

    def _learn(self, keys: np.ndarray, words: list[bytes]) -> None:
        ids, counts = self.encode(words)
        rows = np.arange(len(self.keys), len(self.keys) + len(words), dtype=np.int32)
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])
        self.ids = ids if self.ids is None else np.concatenate([self.ids, ids])
        keys, rows = np.concatenate([self.keys, keys]), np.concatenate([self.rows, rows])
        order = np.argsort(keys)
        self.keys, self.rows = keys[order], rows[order]

    def __call__(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the offsets of each text."""
        keys = hash_words(words.distinct)
        if len(self.keys) + len(keys) > self.max_known:
            self._clear()
        at = np.searchsorted(self.keys, keys)
        known = np.append(self.keys, 0)[at] == keys if len(self.keys) else np.zeros(len(keys), bool)
        if self.ids is None or not known.all():
            self._learn(keys[~known], [words.distinct[i] for i in np.flatnonzero(~known)])
            at = np.searchsorted(self.keys, keys)
        rows = self.rows[at]
        lengths = self.starts[rows + 1] - self.starts[rows]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        table = self.ids[np.repeat(self.starts[rows] - ends[:-1], lengths) + np.arange(ends[-1])]
        return spread(words, table, ends)


@lru_cache(maxsize=1)
def file_encoder(path: str) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """An encoder of texts for a ``tokenizers`` file whose tokens never reach over white space.

    Gives the ids of ``encode(text, add_special_tokens=False)``, for all texts in
    a row, and the offsets of each text.  A worker keeps it from task to task.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    narrow = np.uint16 if tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
    suffix = json.loads(tokenizer.to_str())["model"].get("end_of_word_suffix") or "\0"
    last = np.zeros(tokenizer.get_vocab_size(), bool)
    last[[i for token, i in tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def each(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = tokenizer.encode(texts, is_pretokenized=True, add_special_tokens=False)
        counts = np.bincount(np.array(found.word_ids, np.int64), minlength=len(texts))
        return np.array(found.ids, narrow), counts

    def together(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Faster: encode words of letters as running text, and tell them apart by their last tokens."""
        lines = [" ".join(texts[i:i + 50]) for i in range(0, len(texts), 50)]
        ids = np.array([i for x in tokenizer.encode_batch_fast(lines, add_special_tokens=False) for i in x.ids], narrow)
        ends = np.flatnonzero(last[ids])
        return (ids, np.diff(ends, prepend=-1)) if len(ends) == len(texts) else each(texts)

    def encode(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """A stop or comma that ends a word of letters is a token of its own, so the rest is encoded once."""
        texts = [w.decode("utf-8", "replace") for w in words]
        cores = [t[:-1] if t[-1:] in (".", ",") and t[:-1].isalpha() else t for t in texts]
        rows = {core: i for i, core in enumerate(sorted(set(cores) | {".", ","}, key=str.isalpha))}
        split = next((i for core, i in rows.items() if core.isalpha()), len(rows))
        parts = list(rows)
        (other, n_other), (plain, n_plain) = each(parts[:split]), together(parts[split:]) if split < len(parts) else each([])
        starts = np.concatenate([[0], np.cumsum(np.concatenate([n_other, n_plain]).astype(np.int64))])
        sequence = [[rows[core]] if core is text else [rows[core], rows[text[-1]]] for core, text in zip(cores, texts)]
        flat = np.array([x for s in sequence for x in s], np.int64)
        bounds = np.concatenate([[0], np.cumsum([len(s) for s in sequence])])
        ids, ends = spread(Words(flat, bounds, []), np.concatenate([other, plain]), starts)
        return ids, np.diff(ends)

    encoder = WordEncoder(encode)
    return lambda texts: encoder(split_words(texts))
