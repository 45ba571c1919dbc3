"""Mixing, hard negatives and importance draws against plain single-machine versions, on rows made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from photoz.llm import curriculum, hard_negatives, resampling
from photoz.llm.jobs import hard_negative_pairs, mixed_documents, resampled_documents

TEXTS = ["Hello, World\nagain and AGAIN\n\nHello, World\nx", "", None, "one", "é" * 5_000 + " b\nc d", "a\nb\nc\nd e f",
         "a license line that many share\nown words here", "a license line that many share\nother words there"]


def draw_of(rows, target, percent, least_words):
    """The importance draw, step by step over every single feature."""
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    found = {i: features(t) for i, t in rows}
    s, t = Counter(), Counter()
    for _, f in found.values():
        s.update(f)
    for text in target:
        t.update(features(text)[1])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
    scores = {}
    for i, (n, f) in found.items():
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        scores[i] = (n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    fit = sorted((i for i in scores if scores[i][0] >= least_words), key=lambda i: (-scores[i][3], i))
    rank = {i: k + 1 for k, i in enumerate(fit[:len(fit) * percent // 100])}
    return {i: (*scores[i], rank.get(i)) for i in scores}


def test_draw_matches_single_features(spark):
    words = random.Random(1)
    rows = list(enumerate([*TEXTS, *(" ".join(f"w{words.randrange(60)}" + "\n" * (words.random() < .3) for _ in range(n)) for n in range(5, 60))]))
    target = ["w1 w2 w3 hello world", None, "w4\nw5 w6"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, weight int").repartition(5)
    got = resampling.draw_by_importance(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, least_words=10)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == draw_of(rows, target, 30, 10)
    drawn = resampling.drawn_documents(docs, got).collect()
    assert {r["doc_id"] for r in drawn} == {r["doc_id"] for r in got.collect() if r["rank"]}
    assert all(r["text"] == dict(rows)[r["doc_id"]] for r in drawn)


def test_draw_from_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.draw_by_importance(empty, empty).count() == 0


def test_draw_over_tables(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    target = [r[0] for r in spark.read.parquet(f"{sf001}/benchmark.parquet").select("text").collect()]
    want = draw_of(docs, target, 5, 20)
    got = {r[0]: tuple(r[1:]) for r in resampled_documents(spark, sf001).collect()}
    assert got == {i: w[1:] for i, w in want.items()}


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 70), (40, 35, 129), (0, 64, 5)])
@pytest.mark.parametrize("size", [300, 2**31])
def test_strassen_is_exact(shape, size):
    """Large components make sums wrap on the way, as plain 64-bit products do."""
    rows, inner, columns = shape
    draw = np.random.default_rng(3)
    a, b = draw.integers(-size, size, (rows, inner)), draw.integers(-size, size, (inner, columns))
    assert (hard_negatives.strassen(a, b, leaf=8) == a @ b).all()


def negatives_of(rows, positives=5, negatives=5):
    out = []
    for a, label, vector in rows:
        if a % 100 == 0:
            ranked = sorted(((-sum(x * y for x, y in zip(vector, v)), i, l) for i, l, v in rows if i != a and len(v) == len(vector)))
            for p, i, _ in [r for r in ranked if r[2] == label][:positives]:
                fit = [r for r in ranked if r[2] != label and 80 * -p <= 100 * -r[0] <= 100 * -p][:negatives]
                out += [(a, i, k + 1, n, -p, -s) for k, (s, n, _) in enumerate(fit)]
    return sorted(out)


@pytest.mark.parametrize("part", [2_000_000, 12])
def test_hard_negatives_match_all_pairs(spark, part, monkeypatch):
    """Few distinct vectors give many ties; a small part size makes several passes."""
    monkeypatch.setattr(hard_negatives, "PART_VALUES", part)
    monkeypatch.setattr(hard_negatives, "TILE_CANDIDATES", 16)
    draw = random.Random(5)
    rows = [(i * 10, draw.randrange(3), [draw.randrange(-2, 4) for _ in range(4 + (i % 11 == 0))]) for i in range(120)]
    odd = [(7, None, [1] * 4), (None, 1, [1] * 4), (100_000, 1, None), (200_000, 1, []), (300_000, 1, [1, None, 1, 1])]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, vector array<long>, score string").repartition(4)
    got = hard_negatives.mine_hard_negatives(df, "vec_id % 100 = 0")
    assert sorted(map(tuple, got.collect())) == negatives_of(rows)
    assert hard_negatives.mine_hard_negatives(df.where("vec_id < 0"), "vec_id % 100 = 0").count() == 0


def test_hard_negatives_over_tables(spark, odd):
    rows = []
    for i, vector, label in spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "embedding", "label").collect():
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            rows.append((i, (label + 1) % 10 if i % 7 == 0 else label, [math.floor(256 * x) for x in vector]))
    assert sorted(map(tuple, hard_negative_pairs(spark, odd).collect())) == negatives_of(rows)


@pytest.mark.parametrize("schedule", [[(0, 6), (1, 4)], [(0, 0), (.5, 2), (1, 0)], [(0, 1), (.2, 1), (.3, 0), (1, 0)]])
def test_demand_is_inverted(schedule):
    demand = curriculum.Demand(schedule)
    share = np.linspace(0, 1, 50)
    fine = np.linspace(0, 1, 200_001)
    height = np.interp(fine, *np.array(schedule, float).T)
    area = np.concatenate([[0], np.cumsum((height[1:] + height[:-1]) / 2)])
    assert np.allclose(np.interp(demand.when(share), fine, area / area[-1]), share, atol=1e-4)


def test_targets_stop_at_their_limits():
    assert curriculum.share_out(120, [5, 2, 1], [20, 200, 200]) == pytest.approx([20, 200 / 3, 100 / 3])
    assert curriculum.share_out(90, [1, 1, 1], [10, 20, 500]) == pytest.approx([10, 20, 60])
    assert curriculum.share_out(10, [0, 1], [5, 5]) == [0, 5]


@pytest.mark.parametrize("bucket", [10_000, 7])
def test_mix_follows_the_schedules(spark, bucket, monkeypatch):
    monkeypatch.setattr(curriculum, "BUCKET_ROWS", bucket)
    draw = random.Random(2)
    rows = [(i, "ab"[i % 2], draw.randrange(1, 50)) for i in range(4_000)] + [(9_001, None, 300), (9_002, None, None), (9_003, "c", 0)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    schedules = {"a": [(0, 2), (1, 0)], "b": [(0, 0), (1, 2)], None: [(0, 1), (1, 1)], "c": [(0, 1), (1, 1)]}
    placed = [r.asDict() for r in curriculum.place_in_training(sized.repartition(3), schedules, share=1.2).collect()]
    for source in ("a", "b", None, "c"):
        own = [r for r in placed if r["source"] == source]
        assert sum(r["taken"] for r in own) == math.floor(own[0]["target"])
        assert own[0]["source_size"] == sum(s or 0 for _, o, s in rows if o == source)
    assert all(0 <= r["taken"] <= r["size"] for r in placed) and {r["doc_id"] for r in placed} == {r[0] for r in rows}
    early = Counter()
    for r in placed:
        early[r["source"]] += r["taken"] * (r["position"] is not None and r["position"] < 0.5)
    total = Counter()
    for r in placed:
        total[r["source"]] += r["taken"]
    assert early["a"] / total["a"] == pytest.approx(0.75, abs=0.02)
    assert early["b"] / total["b"] == pytest.approx(0.25, abs=0.02)


def test_mix_in_training_order(spark):
    docs = spark.createDataFrame([(i, "s", f"t{i}", "kept") for i in range(30)], "doc_id long, source string, text string, taken string")
    placed = curriculum.place_in_training(docs.select("doc_id", "source", "doc_id").toDF("doc_id", "source", "size"), {"s": [(0, 1), (1, 1)]})
    rows = curriculum.mixed_texts(docs, placed).collect()
    assert [r["position"] for r in rows] == sorted(r["position"] for r in rows)
    assert sum(r["taken"] for r in rows) == math.floor(1.5 * sum(range(30)))
    places = sorted(r["place"] for r in curriculum.training_order(placed).collect() if r["place"] is not None)
    assert places == list(range(len(rows)))


def test_mixed_documents(spark, odd):
    rows = mixed_documents(spark, odd).collect()
    again = mixed_documents(spark, odd).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    texts = {r["doc_id"]: (r["source"], len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")))
             for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    assert len(rows) == len(texts) and all(r["size"] == texts[r["doc_id"]][1] and r["taken"] <= 2 * r["size"] for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[texts[r["doc_id"]][0]] += r["taken"]
        target[texts[r["doc_id"]][0]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(n for _, n in texts.values()))
