"""Corpus operators against brute-force versions, round trips and held-out labels, on small rows made up for the tests."""

import base64
import json
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from photoz.llm import (fingerprints, jobs, likelihood, lines, near_duplicates, near_vectors, neighbours, packing, quality, secrets,
                        sentencepiece, threads, tokens)
from photoz.llm.storage import Tables

DOCS = "doc_id long, text string, extra string, component_id long"
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def made_up(words: int, seed: int, vocabulary: int = 400) -> list[str]:
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(words)]


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, unrelated and odd texts."""
    base = made_up(200, 1)
    near = [base[:k] + ["changed"] + base[k + 1:] for k in range(0, 200, 9)]
    far = [made_up(120, seed) for seed in range(2, 12)]
    half = [base[:100] + made_up(100, seed) for seed in range(20, 24)]
    rows = [" ".join(w) for w in [base, base, *near, *far, *half]]
    return [*rows, None, "", "  \n ", "one", "one", "one two three", "ONE  two\tthree", "é " * 30_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i * 3, t, None, 7) for i, t in enumerate(texts)] + [(None, "no id", None, None)], DOCS)


def components(n: int, linked) -> list[int]:
    label = list(range(n))
    for _ in range(n):
        before = list(label)
        for a in range(n):
            for b in range(n):
                if linked(a, b):
                    label[a] = label[b] = min(label[a], label[b])
        if label == before:
            return label
    return label


@pytest.mark.parametrize("percent, cell", [(85, 2_000_000), (85, 900), (80, 2_000_000)])
def test_near_duplicates_match_all_pairs(docs, texts, percent, cell, monkeypatch):
    """A small cell size cuts families in blocks, which must not change the result."""
    monkeypatch.setattr(near_duplicates, "CELL_SHINGLES", cell)
    words = [(t or "").lower().split() for t in texts]
    sets = [{tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set() for w in words]
    want = components(len(texts), lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]))
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs, percent).collect()}
    assert [got[i * 3]["component_id"] // 3 for i in range(len(texts))] == want
    assert [got[i * 3]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got.values()) and None not in got


def test_near_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 16))
    points = np.concatenate([centres + draw.normal(scale=s, size=centres.shape) for s in (0.05, 0.1, 0.2, 0.3)] + [centres[:3]] * 2)
    rows = [(i, p.tolist(), i % 12 % 3) for i, p in enumerate(points)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, rows[0][1], None), (905, [1.0, 2.0], 0)]
    got = {r["vec_id"]: r for r in near_vectors.near_duplicate_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"), 0.93).collect()}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.arange(len(rows))[:, None] != np.arange(len(rows)))
    linked &= np.equal.outer([r[2] for r in rows], [r[2] for r in rows])
    assert [got[i]["n_links"] for i in range(len(rows))] == linked.sum(axis=1).tolist()
    assert [got[i]["component_id"] for i in range(len(rows))] == components(len(rows), lambda a, b: linked[a, b])
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i, _, _ in odd)


def test_near_vectors_count_links_on_both_sides(spark):
    """Pairs that differ along few directions, which only one of the two may find by visiting the other's cell."""
    draw = np.random.default_rng(9)
    first = draw.normal(size=(1500, 32))
    second = first.copy()
    second[:, :3] += draw.normal(scale=1.1, size=(1500, 3))
    points = np.concatenate([first, second])
    got = near_vectors.near_duplicate_vectors(spark.createDataFrame(
        [(i, p.tolist(), 1) for i, p in enumerate(points)], "vec_id long, embedding array<double>, label int"), 0.93)
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    assert [r["n_links"] for r in got.orderBy("vec_id").collect()] == linked.tolist()


def test_quality_learns_labels(spark):
    texts = [" ".join(made_up(60, i)) if i % 2 else " ".join(f"{w}!!" for w in made_up(60, i)) for i in range(300)]
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)] + [(900, None, None, 1), (901, "", None, 1)], DOCS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (5000, None)], "doc_id long, quality int")
    score = quality.quality_score(spark, quality.fit_quality(docs, labels))
    scores = {r["doc_id"]: r["score"] for r in docs.select("doc_id", score("text").alias("score")).collect()}
    assert docs.limit(0).where(score("text") >= 0).count() == 0
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(200, 300))
    assert scores[900] == scores[901] and 0 <= scores[900] <= 1
    assert not quality.fit_quality(docs, labels.limit(0)).any()


def test_lattice_adds_up_all_segmentations():
    pieces = [b" ", b"a", b"b", b" a", b"ab", b" ab", b"ba"]
    scores = np.log(np.array([0.1, 0.2, 0.1, 0.2, 0.1, 0.2, 0.1]))
    table = dict(zip(pieces, np.exp(scores)))

    def total(text: bytes) -> float:
        return 1.0 if not text else sum(table[text[:k]] * total(text[k:]) for k in range(1, len(text) + 1) if text[:k] in table)

    words = [b"a", b"ab", b"abba", b"bbabab", b"ba"]
    lattice = likelihood.Lattice(pieces)
    assert np.exp(lattice.log_probabilities(words, scores)) == pytest.approx([total(b" " + w) for w in words])
    counts = lattice.expected_counts(words, np.arange(1.0, 6.0), scores)
    assert counts @ [len(p) for p in pieces] == pytest.approx(sum(n * (len(w) + 1) for n, w in enumerate(words, 1)))


def test_likelihood_of_odd_documents(spark, docs):
    scored = likelihood.score_documents(docs.selectExpr("*", "doc_id % 5 = 1 as held_out"), f"{TOKENIZERS}/piece_bpe_32k.model").toPandas()
    assert len(scored) == docs.count() and np.isfinite(scored[["base_score", "score"]]).all(axis=None) and (scored["score"] < 0).all()
    empty = likelihood.score_documents(docs.limit(0).selectExpr("*", "true as held_out"), f"{TOKENIZERS}/piece_bpe_32k.model")
    assert empty.count() == 0


def _der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


def test_secrets_are_confirmed_by_structure():
    """The key and the token are made up and open nothing."""
    key = _der(0x30, _der(2, b"\0"), *(_der(2, bytes([n]) * 40) for n in range(1, 9)))
    coded = base64.b64encode(key).decode()
    wrapped = "\n".join(coded[i:i + 64] for i in range(0, len(coded), 64))
    part = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    token = f"{part({'alg': 'HS256'})}.{part({'sub': 'x'})}.c2ln"
    for secret, kind in ((coded, "private_key"), (wrapped, "private_key"), (key.hex(), "private_key"), (token, "signed_token")):
        found = [s for s in secrets.find_secrets(f"é begin {secret}\nand more") if s.kind == kind]
        assert [(s.start, s.end) for s in found] == [(8, 8 + len(secret))]
    assert secrets.find_secrets("A" * 200 + " eyJhbGci.eyJhbGci.x MII" + "B" * 90) == []
    assert [s.kind for s in secrets.find_secrets("PassWord = 'abcdefgh' token: short AKIA" + "Z" * 12 + " " + "0f" * 16)] == ["assign", "access", "hex"]
    assert secrets.find_secrets("token: secret: abcdefghij") == []


def test_keys_are_found_however_they_are_written():
    """The keys are made up and open nothing."""
    curve = _der(0x30, _der(6, b"\x2a\x86\x48\xce\x3d\x02\x01"), _der(6, b"\x2a\x86\x48\xce\x3d\x03\x01\x07"))
    short = _der(0x30, _der(2, b"\0"), curve, _der(4, _der(0x30, _der(2, b"\1"), _der(4, b"\7" * 32))))
    long = _der(0x30, _der(2, b"\0"), *(_der(2, bytes([n]) * 40) for n in range(1, 9)))
    coded = [base64.b64encode(k).decode() for k in (short, long)]
    assert coded[0].startswith("MEEC")
    for key in coded:
        for gap in ("\n", "\\n", "\\r\\n", "\n    ", "\r\n\t"):
            wrapped = gap.join(key[i:i + 64] for i in range(0, len(key), 64))
            text = f"-----BEGIN PRIVATE KEY-----{gap}{wrapped}{gap}-----END PRIVATE KEY-----"
            at = text.index(wrapped)
            assert [tuple(s) for s in secrets.find_secrets(text)] == [("private_key", at, at + len(wrapped))]
    both = base64.b64encode(long).decode().rstrip("=")
    found = secrets.find_secrets(f"{both}\n{both}\n{coded[0]}")
    assert [(s.start, s.end) for s in found] == [(0, len(both)), (len(both) + 1, 2 * len(both) + 1), (2 * len(both) + 2, 2 * len(both) + 2 + len(coded[0]))]
    digest = _der(0x30, _der(0x30, _der(6, b"\x60\x86\x48\x01\x65\x03\x04\x02\x01"), _der(5)), _der(4, b"\7" * 32))
    assert secrets.find_secrets(base64.b64encode(digest).decode()) == []


def test_masked_secrets(spark):
    docs = spark.createDataFrame([(1, "é password=abcdefgh0123 end", None, 1), (2, None, None, 1), (3, "clean", None, 1)], DOCS)
    found = secrets.scan_secrets(docs, ["doc_id", "text"])
    masked = found.select("doc_id", secrets.mask_spans(found["text"], found["secrets"]).alias("t")).orderBy("doc_id").collect()
    assert [r["t"] for r in masked] == ["é <secret> end", None, "clean"]


def test_quotations_rebuild_conversations(spark):
    rows = [(1, "Same start"), (2, "> Same start\n\nfirst answer"), (3, "Same start"), (4, "> same   START\nsecond answer"),
            (5, "> > Same start\n> first answer\nthird"), (6, None), (7, "> nobody said this\nx"), (8, ""), (None, "y")]
    for block in (4096, 2):
        linked = threads.link_quotations(spark.createDataFrame(rows, "message_id long, text string"), block).collect()
        assert {r["message_id"]: r["parent_id"] for r in linked} == {1: None, 2: 1, 3: None, 4: 3, 5: 2, 6: None, 7: None, 8: None}
    built = threads.build_conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert [(r["conversation_id"], r["message_id"]) for r in built] == [(1, 1), (1, 2), (1, 5), (3, 3), (3, 4), (6, 6), (7, 7), (8, 8)]
    assert built[2]["text"] == "third"


def test_quoted_parts_name_their_message(spark):
    """The messages are made up for the test."""
    rows = [(1, "The first point stands here. It has a\nsecond sentence.\n\nThe last paragraph ends it."), (2, "Something else. Entirely."),
            (3, "> The last paragraph ends it.\nyes"), (4, "The first point stands here."), (5, "Well.\nThe last paragraph ends it."),
            (6, "> The first point stands here. It\n> has a second sentence.\nagreed\n> The last paragraph ends it.\nno"),
            (7, "> It has a second sentence.\nIt has."), (8, "> Something else.\n> A long remark that nobody in this exchange has ever made before.\nx")]
    for block in (4096, 2):
        linked = threads.link_quotations(spark.createDataFrame(rows, "message_id long, text string"), block).collect()
        assert {r["message_id"]: r["parent_id"] for r in linked} == {1: None, 2: None, 3: 1, 4: None, 5: None, 6: 1, 7: 1, 8: None}


def test_best_fit_takes_the_tightest_bin():
    draw = np.random.default_rng(1)
    lengths = draw.integers(1, 65, 500)
    bins, offsets = packing.best_fit(lengths, 64)
    rooms: list[int] = []
    for i in np.argsort(-lengths, kind="stable"):
        fits = [r for r in rooms if r >= lengths[i]]
        room = min(fits) if fits else 64
        assert offsets[i] == 64 - room
        if fits:
            rooms.remove(room)
        rooms.append(room - lengths[i])
    assert len(set(bins)) == len(rooms)


def test_packed_sequences_hold_all_tokens(spark, docs, texts):
    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/word_bpe_49k.json"
    rows = packing.pack(packing.tokenised_pieces(docs, path, 512), 512, Tables(spark, "test")).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r["doc_id"] == i * 3), key=lambda r: r["piece"])
        assert [x for r in own for x in r["ids"]] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(r["length"] == len(r["ids"]) for r in own)
    bins: dict = {}
    for r in rows:
        bins.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for placed in bins.values():
        ends = np.cumsum([0] + [n for _, n in sorted(placed)])
        assert [at for at, _ in sorted(placed)] == ends[:-1].tolist() and ends[-1] <= 512


def test_word_encoder_forgets_and_still_agrees():
    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/word_bpe_49k.json"
    odd = ["It's 10,000 İstanbul ǅ...", "a.b,c ..,", "x́é É\x1cq r s", "<|endoftext|> hi", "日本語, テスト. 😀", ""]
    encode, plain = tokens.file_encoder.__wrapped__(path), Tokenizer.from_file(path)
    for text in odd:
        assert encode(pa.array([text, text]))[0].tolist() == 2 * plain.encode(text, add_special_tokens=False).ids


def test_long_quotations_name_the_message_that_covers_most(spark):
    """Made-up messages: one quotes much of the first and less of the second, both far beyond a few thousand characters."""
    long, short = (" ".join(made_up(n, n)) for n in (5000, 2200))
    rows = [(1, f"{long}\nown end"), (2, f"{short}\nanother end"), (3, f"> {long}\nyes\n> {short}\nno")]
    linked = threads.link_quotations(spark.createDataFrame(rows, "message_id long, text string"))
    assert {r["message_id"]: r["parent_id"] for r in linked.collect()} == {1: None, 2: None, 3: 1}


def test_alignment_anchors_on_unique_lines():
    words = [5] * 20
    assert lines.aligned_lines([1, 2, 3, 9], [7, 1, 2, 3], words, 5) == [0, 1, 2]
    assert lines.aligned_lines([4, 5, 8, 1, 2], [1, 2, 0, 4, 5], words, 10) == [0, 1, 3, 4]  # moved blocks
    assert lines.aligned_lines([6, 6, 9, 6], [6, 0], words, 5) == [0, 1, 3]  # repeats
    assert lines.aligned_lines([6, 1, 6, 2], [6, 1, 0, 6, 2], [2] * 4, 4) == [0, 1, 2, 3]  # the copy of 6 before 2 is the second
    assert lines.aligned_lines([1, 9, 2], [1, 2], [2] * 3, 4) == []
    assert len(lines.aligned_lines([1] * 50_000, [1] * 3, [5] * 50_000, 5)) == 50_000


def test_repeated_lines_go_from_later_documents(spark):
    a, b, c = (" ".join(made_up(60, n)) for n in (1, 2, 3))
    rows = [(1, f"{a}\n{b}\nown line of the first document"), (2, f"{b}\nsomething that only this document says\n{a}"),
            (3, f"{c}\n\n{c}"), (4, a), (5, None), (6, ""), (7, f"  {b}  \nShort.\nleft"), (8, "Short.\nleft")]
    out = lines.remove_repeated_lines(spark.createDataFrame([(*r, None, 1) for r in rows], DOCS), count="gone")
    got = {r["doc_id"]: (r["text"], r["gone"]) for r in out.collect()}
    assert got == {1: (rows[0][1], 0), 2: ("something that only this document says", 2), 3: (rows[2][1], 0), 4: ("", 1),
                   5: (None, 0), 6: ("", 0), 7: ("Short.\nleft", 1), 8: ("Short.\nleft", 0)}


def test_repeated_short_lines_and_text_without_blanks(spark):
    verse = "\n".join(" ".join(made_up(3, n)) for n in range(20))
    paragraph = "昔々ある所にお爺さんとお婆さんが住んでいました。"
    rows = [(1, f"{verse}\nend"), (2, f"own\n{verse}\nlast"), (3, f"一つ目\n{paragraph}"), (4, f"{paragraph}\n二つ目"), (5, "end\nlast"), (6, "end\nlast")]
    out = lines.remove_repeated_lines(spark.createDataFrame([(*r, None, 1) for r in rows], DOCS))
    assert {r["doc_id"]: r["text"] for r in out.collect()} == dict(rows) | {2: "own\nlast", 4: "二つ目"}


def test_fingerprints_within_the_radius(spark, docs, texts):
    rows = fingerprints.fingerprint_documents(docs).where("doc_id is not null").collect()
    prints = {r["fingerprint"] for r in rows}
    want = {(a, b) for a in prints for b in prints if a < b and (int(a, 16) ^ int(b, 16)).bit_count() <= 12}
    near = fingerprints.near_fingerprints(spark.createDataFrame(rows), radius=12).collect()
    assert want and {(r["low"], r["high"]) for r in near} == want
    assert all(r["distance"] == (int(r["low"], 16) ^ int(r["high"], 16)).bit_count() for r in near)
    by_text = {}
    for r in rows:
        assert by_text.setdefault(texts[r["doc_id"] // 3], r["fingerprint"]) == r["fingerprint"]


def test_fingerprints_are_compared_with_the_next_document(spark, tmp_path):
    """Many ranges of ids in few tasks: one task holds ranges that do not follow each other."""
    rows = [(i, " ".join(made_up(30, i)), None, 1) for i in range(160)]
    spark.createDataFrame(rows, DOCS).repartition(32).write.parquet(f"{tmp_path}/documents.parquet")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        got = {r["doc_id"]: r["near_next"] for r in jobs.document_fingerprints(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    prints = fingerprints.fingerprints(pa.array([r[1] for r in rows]))
    assert [got[i] for i in range(160)] == fingerprints.likeness(prints, np.roll(prints, -1, axis=0)).tolist()


@pytest.mark.parametrize("blocks", [1, 2, 7])
def test_every_document_meets_the_next(spark, blocks):
    rows = [(i * i, f"t{i}") for i in range(23)]
    out = neighbours.map_with_next(
        spark.createDataFrame(rows[::-1], "doc_id long, text string").repartition(3),
        lambda ids, own, after: pa.RecordBatch.from_arrays([ids, own, after], names=["doc_id", "own", "after"]),
        "doc_id long, own string, after string", blocks)
    assert sorted(map(tuple, out.collect())) == [(i, t, rows[(k + 1) % 23][1]) for k, (i, t) in enumerate(rows)]


def test_sentencepiece_job_decodes_every_document(spark, docs, texts, tmp_path):
    docs.where("doc_id is not null").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in jobs.sentencepiece_tokens(spark, str(tmp_path)).collect()}
    assert all(rows[i * 3]["verified"] and rows[i * 3]["n_chars"] == len(t or "") for i, t in enumerate(texts))

    model = f"{TOKENIZERS}/piece_bpe_32k.model"
    batch = next(sentencepiece.encoded([pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": ["some words", ""]})], model))
    short = batch.set_column(1, "ids", pa.array([ids[1:] for ids in batch.column("ids").to_pylist()], pa.list_(pa.int32())))
    assert next(sentencepiece.digested(sentencepiece.decoded([short], model))).column("verified").to_pylist() == [False, True]


def test_sentencepiece_decodes_ids_cut_inside_a_character(spark):
    path = f"{TOKENIZERS}/piece_bpe_32k.model"
    text = spark.createDataFrame([(1, "plain \U0001f9ff")], "doc_id long, text string")
    cut = sentencepiece.encode_documents(text, path).withColumn("ids", F.expr("slice(ids, 1, size(ids) - 1)"))
    assert sentencepiece.decode_documents(cut, path).first()["text"].startswith("plain \ufffd")


def test_sentencepiece_round_trip(spark, docs, texts):
    path = f"{TOKENIZERS}/piece_bpe_32k.model"
    odd = spark.createDataFrame([(1000 + i, t, None, 1) for i, t in enumerate(
        ["  two  blanks ", "日本語 😀\n\ttab", "<s> plain </s>", "a\x00b", "é́ x"])], DOCS)
    encoded = sentencepiece.encode_documents(docs.union(odd), path).where("doc_id is not null")
    assert encoded.where("not verified").count() == 0
    from sentencepiece import SentencePieceProcessor

    library, ids = SentencePieceProcessor(model_file=path), {r["doc_id"]: r["ids"] for r in encoded.collect()}
    assert all(ids[i * 3] == library.encode(t or "") for i, t in enumerate(texts))
    back = {r["doc_id"]: r["text"] for r in sentencepiece.decode_documents(encoded, path).collect()}
    assert all(back[i * 3] == (t or "") for i, t in enumerate(texts)) and back[1000] == "  two  blanks "
