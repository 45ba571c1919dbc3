"""Encode and decode text with SentencePiece models on the ``tokenizers`` library."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photoz.llm.piece_model import BPE, BYTE, UNKNOWN, USER_DEFINED, PieceModel, read_model
from photoz.llm.tokens import WordEncoder
from photoz.llm.words import code_words, text_slices
from photoz.session import ship_package

MARK = "▁"
SLICE_IDS = 1_000_000


def _merges(model: PieceModel) -> list[tuple[str, str]]:
    """Pairs that join into a piece, best score first: what byte-pair encoding applies in this order."""
    scores = dict(zip(model.pieces, model.scores))
    ids = {piece: i for i, piece in enumerate(model.pieces)}
    pairs = [(-score, ids[piece[:cut]], ids[piece[cut:]], piece, cut)
             for piece, score in scores.items() for cut in range(1, len(piece))
             if piece[:cut] in ids and piece[cut:] in ids]
    return [(piece[:cut], piece[cut:]) for _, _, _, piece, cut in sorted(pairs)]


def build_tokenizer(model: PieceModel):
    """A ``tokenizers.Tokenizer`` that gives the same ids as the SentencePiece library does for ``model``."""
    from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers

    unknown = model.kinds.index(UNKNOWN)
    if model.model_type == BPE:
        core = models.BPE({p: i for i, p in enumerate(model.pieces)}, _merges(model), unk_token=model.pieces[unknown],
                          fuse_unk=True, byte_fallback=model.byte_fallback)
    else:
        core = models.Unigram(list(zip(model.pieces, model.scores)), unknown, model.byte_fallback)
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.remove_extra_whitespaces:
        steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    if model.add_dummy_prefix:
        steps.append(normalizers.Prepend(" "))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    undo = [decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()]
    tokenizer.decoder = decoders.Sequence([*undo, decoders.Strip(" ", 1, 0)] if model.add_dummy_prefix else undo)
    own = [AddedToken(p, normalized=False) for p, kind in zip(model.pieces, model.kinds) if kind == USER_DEFINED]
    if own:
        tokenizer.add_tokens(own)
    return tokenizer


class PieceEncoder:
    """Encodes batches of texts and verifies them against the SentencePiece library.

    Where no piece of the model reaches over a blank, the ids of a text are those
    of its blank-separated parts in a row.  Each distinct part is then encoded,
    verified and decoded once.  Other models, and texts that are empty or have
    blanks at an edge or in a row, are handled whole.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = read_model(path)
        os.environ["TOKENIZERS_PARALLELISM"] = "true"  # a batch is encoded on all threads that the worker may use
        self.tokenizer, self.library = build_tokenizer(model), SentencePieceProcessor(model_file=path)
        self.by_part = (model.add_dummy_prefix and not model.remove_extra_whitespaces and not model.charsmap
                        and USER_DEFINED not in model.kinds and not any(MARK in p.lstrip(MARK) for p in model.pieces))
        self.failed: set[bytes] = set()
        self.parts = WordEncoder(self._encode)

    def _encode(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        texts = [p.decode("utf-8", "replace") for p in parts]
        ids = [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        wanted, back = self.library.encode(texts), self.tokenizer.decode_batch(ids, skip_special_tokens=False)
        self.failed.update(p for p, i, w, text, b in zip(parts, ids, wanted, texts, back)
                           if i != w or b != text.replace(MARK, " "))
        return np.array([x for i in ids for x in i], np.uint32), np.array([len(i) for i in ids], np.int64)

    def __call__(self, texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        """The ids of each text, and whether the library gives the same ids and they decode to the text."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        whole = pc.match_substring_regex(texts, "^ |  | $|^$") if self.by_part else pc.is_valid(texts)
        lists = pc.if_else(whole, pa.scalar([], pa.list_(pa.string())), pc.split_pattern(texts, " "))
        words = code_words(lists)
        ids, offsets = self.parts(words)
        out = np.split(ids, offsets[1:-1])
        sound = np.ones(len(texts), bool)
        if self.failed:
            wrong = np.fromiter((w in self.failed for w in words.distinct), bool, len(words.distinct))[words.codes]
            sound = np.diff(np.concatenate([[0], np.cumsum(wrong)])[words.offsets]) == 0
        rest = pc.indices_nonzero(whole).to_pylist()
        if rest:
            known, self.failed = self.failed, set()
            data = texts.filter(whole).cast(pa.binary()).to_pylist()
            ids, counts = self._encode(data)
            for i, text, own in zip(rest, data, np.split(ids, np.cumsum(counts)[:-1])):
                out[i], sound[i] = own, text not in self.failed
            self.failed = known
        return out, sound


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder for a model file, which a worker keeps from task to task."""
    return PieceEncoder(path)


class PieceDecoder:
    """Decodes many texts at once, by joining the bytes of their pieces."""

    def __init__(self, path: str):
        model = read_model(path)
        self.model, self.prefix = model, model.add_dummy_prefix
        self.pieces = pa.array([bytes([int(p[3:5], 16)]) if kind == BYTE else p.replace(MARK, " ").encode()
                                for p, kind in zip(model.pieces, model.kinds)], pa.binary())

    def __call__(self, ids: pa.ListArray) -> pa.Array:
        bounds = ids.offsets.to_numpy()
        pieces = self.pieces.take(ids.values.slice(bounds[0], bounds[-1] - bounds[0]))
        parts = pa.ListArray.from_arrays(pa.array(bounds - bounds[0], pa.int32()), pieces)
        texts = pc.binary_join(parts, b"")
        if self.prefix:
            texts = pc.if_else(pc.starts_with(texts, b" "), pc.binary_replace_slice(texts, 0, 1, b""), texts)
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:  # ids that were cut inside a character
            tokenizer = build_tokenizer(self.model)
            return pa.array(tokenizer.decode_batch([i or [] for i in ids.to_pylist()], skip_special_tokens=False), pa.string())


@lru_cache(maxsize=1)
def piece_decoder(path: str) -> PieceDecoder:
    """The decoder for a model file, which a worker keeps from task to task."""
    return PieceDecoder(path)


def encoded(batches: Iterable[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    """``doc_id, ids, verified, text_crc32`` for batches of ``doc_id, text``."""
    encode = piece_encoder(model)
    for batch in text_slices(batches):
        ids, sound = encode(batch.column("text"))
        ends = np.cumsum([0, *map(len, ids)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids).astype(np.int32))),
             pa.array(sound), _checksums(batch.column("text"))], names=["doc_id", "ids", "verified", "text_crc32"])


def decoded(batches: Iterable[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    """Batches with ``ids``, cut to slices that have a ``text`` too."""
    decode = piece_decoder(model)
    for batch in batches:
        slices = batch.column("ids").offsets.to_numpy()[:-1] // SLICE_IDS
        cuts = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), batch.num_rows] if batch.num_rows else []
        for start, end in zip(cuts, cuts[1:]):
            part = batch.slice(start, end - start)
            yield pa.RecordBatch.from_arrays([*part.columns, decode(part.column("ids"))], names=[*part.schema.names, "text"])


def digested(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and checksums in place of ids and decoded texts, which must have the checksum of the original."""
    for batch in batches:
        ids, text = batch.column("ids"), batch.column("text")
        data, bounds = memoryview(ids.values.to_numpy().astype("<u4", copy=False)).cast("B"), ids.offsets.to_pylist()
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(bounds), pa.int64()),
             pa.array([zlib.crc32(data[4 * a:4 * b]) for a, b in zip(bounds, bounds[1:])], pa.int64()),
             pc.and_(batch.column("verified"), pc.equal(_checksums(text), batch.column("text_crc32"))),
             pc.utf8_length(text).cast(pa.int64())], names=["doc_id", "n_tokens", "ids_crc32", "verified", "n_chars"])


def _checksums(texts: pa.Array) -> pa.Array:
    return pa.array([zlib.crc32(t or b"") for t in texts.cast(pa.binary()).to_pylist()], pa.int64())


def _texts(docs: DataFrame) -> DataFrame:
    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, the token ``ids`` of every document, ``verified``, and ``text_crc32``, of the text in UTF-8.

    ``model`` is the path of a SentencePiece model that every executor can read.
    ``verified`` tells whether the SentencePiece library gives the same ids and
    they decode to the text again.  Null and empty texts have no ids.
    """
    return _texts(docs).mapInArrow(lambda batches: encoded(batches, model), "doc_id long, ids array<int>, verified boolean, text_crc32 long")


def decode_documents(tokens: DataFrame, model: str) -> DataFrame:
    """Add the ``text`` that the ``ids`` of every row stand for; null or no ids give an empty text."""
    ship_package(tokens.sparkSession)
    return tokens.mapInArrow(lambda batches: decoded(batches, model), tokens.drop("text").schema.add("text", "string"))


def round_trip(docs: DataFrame, model: str) -> DataFrame:
    """Encode every document and decode it again: ``doc_id, n_tokens, ids_crc32, verified, n_chars``.

    ``ids_crc32`` is that of the ids as little-endian 32-bit numbers, ``n_chars`` the length of the decoded text, and
    ``verified`` also needs that text to be the original.  One worker does it all, so ids and texts never leave it.
    """
    return _texts(docs).mapInArrow(lambda batches: digested(decoded(encoded(batches, model), model)),
                                   "doc_id long, n_tokens long, ids_crc32 long, verified boolean, n_chars long")
