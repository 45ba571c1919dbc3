"""Building the analysis catalog from the survey tables.

Photometry and spectra meet in one equi-join on the object id.  Spectra are
reduced to the best one per object before it, and copies of photometric rows
are dropped after it, in the same partitions, so neither adds a shuffle.  Spectra that name no object (``bestObjID = 0``) are removed before
any shuffle: at survey scale they would all land in one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .ranking import global_rank, seeded_rank

BANDS = ("u", "g", "r", "i", "z")

PHOTO_COLUMNS = (
    ["objid", "ra", "dec", "run", "rerun", "camcol", "field"]
    + [f"modelMag_{b}" for b in BANDS] + [f"modelMagErr_{b}" for b in BANDS]
    + [f"cModelMag_{b}" for b in BANDS] + [f"psfMag_{b}" for b in BANDS]
    + [f"dered_{b}" for b in BANDS] + [f"extinction_{b}" for b in BANDS]
    + ["petroMag_r", "petroRad_r", "petroR50_r", "petroR90_r", "fracDeV_r", "deVRad_r", "expRad_r"])

SPEC_COLUMNS = ["specObjID", "redshift", "zErr", "zWarning", "class", "subClass", "plate", "mjd", "fiberID"]

CATALOG_COLUMNS = ["idx"] + PHOTO_COLUMNS + SPEC_COLUMNS + ["perm"]

FRAME_KEY = ["run", "camcol", "field"]
BUILD_ORDER = ["run", "camcol", "field", "objid"]

Z_MIN, Z_MAX = 0.02, 0.35


def with_spectra(spec: DataFrame) -> DataFrame:
    """Spectra that point at a photometric object."""
    return spec.where(F.col("bestObjID") != 0)


def match_spectra(photo: DataFrame, spec: DataFrame) -> DataFrame:
    """Every distinct photometric row paired with each distinct spectrum of it."""
    p = photo.dropDuplicates(["objid"])
    s = with_spectra(spec).dropDuplicates(["specObjID"])
    return p.join(s, p["objid"] == s["bestObjID"], "inner")


def galaxy_condition(z_min: float = Z_MIN, z_max: float = Z_MAX, z: str = "z"):
    """Clean-galaxy spectrum condition on the spectrum columns."""
    return ((F.col("class") == "GALAXY") & (F.col("zWarning") == 0)
            & F.col(z).between(F.lit(z_min), F.lit(z_max)))


def select_galaxies(pairs: DataFrame, z_min: float = Z_MIN, z_max: float = Z_MAX) -> DataFrame:
    """Keep clean galaxies with a good redshift in range; ``z`` becomes ``redshift``."""
    return (pairs.where(galaxy_condition(z_min, z_max) & (F.col("clean") == 1))
                 .withColumnRenamed("z", "redshift"))


def best_spectra(spec: DataFrame, z_min: float = Z_MIN, z_max: float = Z_MAX) -> DataFrame:
    """Per object, the selected spectrum with the lowest ``specObjID``.

    Copies of a spectrum cannot change a minimum, so no separate de-duplication
    is needed; ``n_spectra`` counts distinct selected spectra.
    """
    keep = [c for c in ["specObjID", "z", "zErr", "zWarning", "class", "subClass", "plate", "mjd", "fiberID"]]
    sel = with_spectra(spec).where(galaxy_condition(z_min, z_max))
    return (sel.groupBy("bestObjID")
               .agg(F.min_by(F.struct(*keep), F.col("specObjID")).alias("s"),
                    F.count_distinct("specObjID").alias("n_spectra"))
               .select("bestObjID", "s.*", "n_spectra")
               .withColumnRenamed("z", "redshift"))


def drop_copies(df: DataFrame, key: str) -> DataFrame:
    """One of the equal rows of each ``key``.

    Rows are numbered instead of aggregated, which takes much longer with dozens of columns.
    """
    number = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return df.withColumn("_copy", number).where(F.col("_copy") == 1).drop("_copy")


def clean_photo(photo: DataFrame) -> DataFrame:
    """Distinct photometric objects with clean photometry."""
    return drop_copies(photo.where(F.col("clean") == 1), "objid")


def selected_galaxies(photo: DataFrame, spec: DataFrame, z_min: float = Z_MIN,
                      z_max: float = Z_MAX) -> DataFrame:
    """One row per selected galaxy: photometry (without ``clean``) and its best spectrum.

    Copies are dropped after the join, which leaves far fewer of the wide rows to compare.
    """
    p = photo.where(F.col("clean") == 1).select(*PHOTO_COLUMNS)
    s = best_spectra(spec, z_min, z_max)
    return (p.join(s, p["objid"] == s["bestObjID"], "inner")
             .select(*PHOTO_COLUMNS, *SPEC_COLUMNS).transform(drop_copies, "objid"))


def freeze_catalog(photo: DataFrame, spec: DataFrame, path: str, n_max: int = 600000,
                   seed: int = 42, z_min: float = Z_MIN, z_max: float = Z_MAX) -> DataFrame:
    """Build and write the catalog; returns it read back from ``path``.

    ``perm`` ranks the ids of all selected galaxies by a seeded hash; with more
    than ``n_max`` of them the first ``n_max`` are kept, a uniform sample
    (``n_max = 0`` keeps all).  Only then do whole rows move: they are sorted once
    by (run, camcol, field, objid), which gives ``idx``, and written in that order.
    """
    galaxies = selected_galaxies(photo, spec, z_min, z_max)
    ranked = seeded_rank(galaxies.select("objid"), "objid", seed, "perm")
    if n_max:
        ranked = ranked.where(F.col("perm") < n_max)
    catalog = global_rank(galaxies.join(ranked, "objid"), BUILD_ORDER, "idx")
    catalog.select(*CATALOG_COLUMNS).write.mode("overwrite").parquet(path)
    return catalog.sparkSession.read.parquet(path).select(*CATALOG_COLUMNS)


def enrich(catalog: DataFrame, extra: DataFrame, fields) -> DataFrame:
    """Left-join de-duplicated extra fields on objid; exactly the catalog's rows."""
    fields = list(fields)
    ex = extra.select("objid", *fields).dropDuplicates(["objid"])
    return catalog.join(ex, "objid", "left")


def restrict_to(df: DataFrame, ids: DataFrame, key: str = "objid") -> DataFrame:
    """Rows whose key is in ``ids`` (a repeated id keeps one row)."""
    return df.join(ids.select(key), key, "left_semi")


def exclude(df: DataFrame, ids: DataFrame, key: str = "objid") -> DataFrame:
    """Rows whose key is not in ``ids``."""
    return df.join(ids.select(key), key, "left_anti")


def flag_members(df: DataFrame, ids: DataFrame, name: str = "hard", key: str = "objid") -> DataFrame:
    """Add a boolean membership flag without changing the row count."""
    marks = ids.select(key).distinct().withColumn("_member", F.lit(True))
    return (df.join(marks, key, "left")
              .withColumn(name, F.coalesce(F.col("_member"), F.lit(False))).drop("_member"))


def nested_subset(catalog: DataFrame, n: int) -> DataFrame:
    """``perm < n``: smaller subsets lie inside larger ones; ``n = 0`` keeps all."""
    return catalog if n == 0 else catalog.where(F.col("perm") < n)


def assign_shards(catalog: DataFrame, k: int, n_rows: int) -> DataFrame:
    """Contiguous idx blocks of ``ceil(N/k)`` rows."""
    size = max(1, -(-n_rows // k))
    return catalog.withColumn("shard", (F.col("idx") / F.lit(size)).cast("long").cast("int"))


def head_and_tail(df: DataFrame, order: str, key: str, n: int, cols) -> DataFrame:
    """First and last ``n`` rows in ``(order, key)`` order, numbered from each end.

    Each end is a top-n (bounded by ``n`` per partition) rather than a full sort.
    """
    cols = list(cols)
    head = df.orderBy(F.col(order).asc(), F.col(key).asc()).limit(n).select(*cols)
    tail = df.orderBy(F.col(order).desc(), F.col(key).desc()).limit(n).select(*cols)
    w_h = Window.orderBy(F.col(order).asc(), F.col(key).asc())
    w_t = Window.orderBy(F.col(order).desc(), F.col(key).desc())
    h = head.select(F.lit("head").alias("end"), F.row_number().over(w_h).alias("rank"), *cols)
    t = tail.select(F.lit("tail").alias("end"), F.row_number().over(w_t).alias("rank"), *cols)
    return h.unionByName(t)
