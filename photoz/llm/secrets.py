"""Secrets in text: known patterns, and encoded keys and tokens confirmed by their structure."""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from photoz.llm.words import text_slices
from photoz.session import ship_package


class Span(NamedTuple):
    """A secret at code points ``start`` to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


KINDS = ("assign", "access", "hex", "private_key", "signed_token")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: A line break, real or escaped as in JSON strings, and the indentation after it.
_BREAK = r"(?:\r?\n|(?:\\+r)?\\+n)[ \t]*"
_GAP = re.compile(_BREAK)
_ENCODED = re.compile(rf"[A-Za-z0-9+/_-]{{32,}}(?:{_BREAK}[A-Za-z0-9+/]+)*")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]*")
#: Holds for every text in which one of the patterns above can match.
_MAY_HOLD = r"(?i:passw|secret|token|api_?key)|AKIA|eyJ|[A-Za-z0-9+/_-]{32}"
_OPENSSH = b"openssh-key-v1\0"
#: Where a key may begin: OpenSSH's mark, or a DER sequence that begins with a number or a sequence.
_KEY_START = re.compile(rb"(?=openssh-key-v1\0|\x30(?:[\0-\x7f]|\x81.|\x82..|\x83...|\x84....)[\x02\x30])", re.DOTALL)


def _element(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the content of the DER element at ``at``; None if it does not fit before ``end``."""
    if at + 2 > end:
        return None
    size, start = data[at + 1], at + 2
    if size & 0x80:
        count = size & 0x7F
        size, start = int.from_bytes(data[start:start + count], "big"), start + count
        if not 1 <= count <= 4:
            return None
    return (data[at], start, start + size) if start + size <= end else None


def _tags(data: bytes, start: int, end: int) -> bytes | None:
    """The tags of the elements that fill ``start`` to ``end`` exactly; None if they do not, or are more than any key has."""
    tags = bytearray()
    while start < end:
        element = _element(data, start, end)
        if element is None or len(tags) == 9:
            return None
        tags.append(element[0])
        start = element[2]
    return bytes(tags)


def private_key_size(data: bytes, start: int = 0) -> int | None:
    """Bytes taken by the private key that begins at ``start``, or None if none begins there.

    Knows RSA, DSA, elliptic-curve and PKCS #8 keys (plain or encrypted) in DER,
    and OpenSSH's format.  All nested lengths must agree.
    """
    if data.startswith(_OPENSSH, start):
        at = start + len(_OPENSSH)
        for part in range(6):  # cipher, key derivation, its options, number of keys, public key, private key
            size = int.from_bytes(data[at:at + 4], "big")
            at += 4 if part == 3 else 4 + size
            if at > len(data):
                return None
        return at - start
    outer = _element(data, start, len(data))
    if outer is None or outer[0] != 0x30:
        return None
    tags = _tags(data, outer[1], outer[2])
    if not tags or tags[0] == 2 and data[outer[1] + 1] != 1:  # the version takes one byte
        return None
    if tags in (b"\x02" * 9, b"\x02" * 6) or re.fullmatch(rb"\x02\x04\xa0?\xa1?", tags):
        return outer[2] - start
    if re.fullmatch(rb"\x02?\x30\x04[\xa0\xa1\x81]*", tags):
        first = _element(data, outer[1], outer[2])
        algorithm = _element(data, first[2], outer[2]) if tags[0] == 2 else first
        named = _tags(data, algorithm[1], algorithm[2]) or b""
        # encryption always has parameters; a digest, which is built alike, has none
        if named.startswith(b"\x06") and (tags[0] == 2 or named == b"\x06\x30"):
            return outer[2] - start
    return None


def _keys_in(data: bytes) -> Iterator[tuple[int, int]]:
    """Start and end of the private keys in ``data``, none inside another."""
    end = 0
    for found in _KEY_START.finditer(data):
        if found.start() >= end and (size := private_key_size(data, found.start())):
            end = found.start() + size
            yield found.start(), end


def _encoded_keys(text: str) -> Iterator[Span]:
    """Private keys in base64 (also broken into lines) or hexadecimal."""
    for found in _ENCODED.finditer(text):
        places: list[int] = []
        at = found.start()
        for gap in _GAP.finditer(text, *found.span()):
            places.extend(range(at, gap.start()))
            at = gap.end()
        places.extend(range(at, found.end()))
        joined = "".join(map(text.__getitem__, places)).replace("-", "+").replace("_", "/")
        keys = []
        # bytes begin at every fourth character, so each of the four alignments is decoded once
        for skip in {m.start() % 4 for m in re.finditer("(?=M[A-P]|b3BlbnNz)", joined)}:
            body = joined[skip:len(joined) - ((len(joined) - skip) % 4 == 1)]
            data = base64.b64decode(body + "=" * (-len(body) % 4))
            keys += [(skip + a * 4 // 3, skip - (-b * 4 // 3)) for a, b in _keys_in(data)]
        for digits in re.finditer("[0-9a-fA-F]{32,}", joined):
            for skip in (0, 1):
                body = digits[0][skip:]
                data = bytes.fromhex(body[:len(body) // 2 * 2])
                keys += [(digits.start() + skip + 2 * a, digits.start() + skip + 2 * b) for a, b in _keys_in(data)]
        done = 0
        for start, end in sorted(keys):
            if start >= done:
                done = end
                last = places[end - 1] + 1
                yield Span("private_key", places[start], last + len(re.match("={0,2}", text[last:last + 2])[0]))


def _signed_tokens(text: str) -> Iterator[Span]:
    """Tokens of three parts whose header and claims decode to JSON objects, the header naming an algorithm."""
    for found in _TOKEN.finditer(text):
        try:
            header, claims = (json.loads(base64.urlsafe_b64decode(found[i] + "=" * (-len(found[i]) % 4))) for i in (1, 2))
        except (ValueError, RecursionError):
            continue
        if isinstance(header, dict) and isinstance(claims, dict) and isinstance(header.get("alg"), str):
            yield Span("signed_token", *found.span())


def find_secrets(text: str) -> list[Span]:
    """All secrets of a text, by start and then in the order of ``KINDS``.  Spans of different kinds may overlap."""
    spans = [Span("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [Span("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [Span("hex", *m.span()) for m in _HEX.finditer(text)]
    spans += [*_encoded_keys(text), *_signed_tokens(text)]
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def scan_secrets(docs: DataFrame, keep: list[Column | str]) -> DataFrame:
    """The columns ``keep`` of every document, and ``secrets``: its spans as ``kind, start, end``.

    A null text counts as empty, and an empty text holds no secrets.
    """
    ship_package(docs.sparkSession)
    schema = docs.select(*keep).schema.add("secrets", ArrayType(StructType().add("kind", "string").add("start", "long").add("end", "long")))
    names = schema.names

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in text_slices(batches, "_scanned_text"):
            texts = batch.column("_scanned_text").cast(pa.string())
            may = pc.fill_null(pc.match_substring_regex(texts, _MAY_HOLD), False)
            found: list = [[] for _ in range(batch.num_rows)]
            for i, text in zip(pc.indices_nonzero(may).to_pylist(), texts.filter(may).to_pylist()):
                found[i] = [s._asdict() for s in find_secrets(text)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, kind)],
                                             names=names)

    return (docs.select(*keep, F.col("text").cast("string").alias("_scanned_text"))
            .mapInArrow(scan, schema))


def mask_spans(text: Column, spans: Column, mark: str = "<secret>") -> Column:
    """``text`` with each stretch that spans cover replaced by ``mark``; overlapping spans become one stretch.

    ``spans`` must be ordered by start.
    """
    step = F.aggregate(
        spans, F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at")),
        lambda done, s: F.struct(
            F.when(s["start"] >= done["at"],
                   F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int")), F.lit(mark)))
            .otherwise(done["out"]).alias("out"),
            F.greatest(done["at"], s["end"]).alias("at")))
    return F.when(F.size(spans) > 0, F.concat(step["out"], F.substring(text, (step["at"] + 1).cast("int"), F.length(text)))).otherwise(text)
