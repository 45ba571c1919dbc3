import pytest
from pyspark.sql import functions as F

from photoz.operators import catalog as C
from photoz.plans import catalog
from photoz.plans.common import table

CASES = [
    ("freeze_catalog", ["objid"]),
    ("galaxy_spectra_match", ["objid", "specObjID"]),
    ("select_galaxies", ["objid", "specObjID"]),
    ("dedupe_spectra", ["objid"]),
    ("enrich_catalog", ["idx"]),
    ("catalog_summary", None),
    ("zwarning_counts", ["class", "zWarning"]),
    ("missing_report", ["column"]),
    ("nested_subset", ["objid"]),
    ("sample_galaxies", ["objid"]),
    ("head_and_tail_rows", ["end", "rank"]),
    ("shard_assignment", ["shard"]),
    ("hard_set_rows", ["idx"]),
    ("flag_hard_members", ["idx"]),
]


def test_idx_and_perm_are_permutations(spark, sf01):
    cat = catalog.frozen_catalog(spark, sf01)
    n = cat.count()
    stats = cat.agg(F.min("idx"), F.max("idx"), F.count_distinct("idx"),
                    F.min("perm"), F.max("perm"), F.count_distinct("perm")).first()
    assert tuple(stats) == (0, n - 1, n, 0, n - 1, n)


def test_catalog_independent_of_partitioning(spark, sf001, tmp_path):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = catalog.freeze_catalog(spark, sf001, path=str(tmp_path / "a"))
        a_rows = sorted(a.select("objid", "idx", "perm").collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = catalog.freeze_catalog(spark, sf001, path=str(tmp_path / "b"))
    assert a_rows == sorted(b.select("objid", "idx", "perm").collect())


def test_cap_keeps_exactly_n_and_reranks(spark, sf001, tmp_path):
    capped = catalog.freeze_catalog(spark, sf001, n_max=30, path=str(tmp_path / "c"))
    rows = capped.select("idx", "perm").collect()
    assert len(rows) == 30
    assert sorted(r.idx for r in rows) == list(range(30))
    assert sorted(r.perm for r in rows) == list(range(30))
    again = catalog.freeze_catalog(spark, sf001, n_max=30, path=str(tmp_path / "d"))
    assert sorted(capped.collect()) == sorted(again.collect())


def test_nested_subsets_nest(spark, sf01):
    small = {r.objid for r in catalog.nested_subset(spark, sf01, 50).collect()}
    large = {r.objid for r in catalog.nested_subset(spark, sf01, 200).collect()}
    assert len(small) == 50 and len(large) == 200 and small <= large


def test_sample_other_seed_is_exact(spark, sf01):
    rows = catalog.sample_galaxies(spark, sf01, n=123, seed=7).collect()
    assert len(rows) == 123 and len({r.objid for r in rows}) == 123


def test_only_ids_are_ranked_for_the_random_order(spark, sf001, tmp_path, monkeypatch):
    ranked = []
    seeded_rank = C.seeded_rank
    monkeypatch.setattr(C, "seeded_rank", lambda df, *rest: (ranked.append(df.columns), seeded_rank(df, *rest))[1])
    catalog.freeze_catalog(spark, sf001, path=str(tmp_path / "e"))
    assert ranked == [["objid"]]


def test_wide_rows_are_compiled(spark, sf001):
    setting = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(setting)
    try:
        for given, kept in ("65535", "8000"), ("4000", "4000"):
            spark.conf.set(setting, given)
            table(spark, sf001, "photo_obj")
            assert spark.conf.get(setting) == kept
    finally:
        spark.conf.set(setting, before)
