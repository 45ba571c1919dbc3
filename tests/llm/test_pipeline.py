"""The corpus pipeline on rows with repeated ids and texts, made up for the tests."""

import os
import random
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def made_up(seed: int) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(400)}" for _ in range(60))


def test_one_row_of_each_group_stays(spark):
    a, b, c = map(made_up, range(3))
    rows = [(1, a), (1, a), (2, b), (3, a + " more"), (3, c), (4, None), (None, b), (5, b), (5, b)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (2, b), (3, c), (4, None)], key=str)
    stages = dict(corpus_pipeline.STAGES)
    packed = docs
    for name in ("line_dedup", "near_duplicates", "secrets", "packing"):
        packed = stages[name](spark, packed, "")
    assert sorted(r["doc_id"] for r in packed.where("length > 1").collect()) == [1, 2, 3]
