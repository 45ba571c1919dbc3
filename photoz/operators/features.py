"""Feature tables: sentinel masking, the 16 model features, presence masks,
median filling and standardisation.  All of it is column expressions inside
one projection, so it stays in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import (BANDS, FEATURES, RAW_FIELDS, SENTINEL_LIMIT, colour, concentration,
                                 feature_columns, is_missing, present)
from .quantiles import exact_median


def mask_sentinels(df: DataFrame, limit: float = SENTINEL_LIMIT) -> DataFrame:
    """In every double column, a value ``<= limit``, NaN or +-inf becomes NULL."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(present(f.name, limit).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def drop_incomplete(df: DataFrame, cols, limit: float = SENTINEL_LIMIT) -> DataFrame:
    """Rows where none of ``cols`` is missing (NULL, NaN, +-inf or a sentinel)."""
    cond = None
    for c in cols:
        ok = ~is_missing(c, limit)
        cond = ok if cond is None else cond & ok
    return df.where(cond) if cond is not None else df


def build_features(df: DataFrame, mode: str = "train", keep=("objid", "redshift"),
                   limit: float = SENTINEL_LIMIT) -> DataFrame:
    """``keep`` columns plus the 16 ordered features.

    ``mode='train'`` drops rows missing any feature and turns a negative
    radius into log 0; ``mode='serve'`` keeps every row and treats a negative
    radius as missing.
    """
    feats = feature_columns({c: F.col(c) for c in RAW_FIELDS}, "train" if mode == "train" else "serve",
                            limit)
    out = df.select(*keep, *[v.alias(k) for k, v in feats.items()])
    if mode == "train":
        out = out.dropna(subset=list(FEATURES))
    return out


def presence_mask(features=FEATURES):
    """Array of 16 floats: 1 where the feature is present, else 0."""
    return F.array(*[F.col(f).isNotNull().cast("float") for f in features])


def fit_medians(train: DataFrame, features=FEATURES) -> DataFrame:
    """Exact per-feature medians: rows (feature, position, median)."""
    arr = F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(i).alias("position"),
                             F.col(f).cast("double").alias("value")) for i, f in enumerate(features)])
    long = train.select(F.inline(arr))
    med = exact_median(long, ["feature", "position"], "value", "median")
    return med.select("feature", F.col("position").cast("int"), "median")


def impute(df: DataFrame, medians: DataFrame, features=FEATURES) -> DataFrame:
    """Replace missing features with the fitted medians.

    The medians are pivoted to a single row and joined on a constant key, so
    the join side has exactly one row.
    """
    one = medians.groupBy().pivot("feature", list(features)).agg(F.first("median"))
    one = one.select(*[F.col(f).alias(f"_m_{f}") for f in features]).withColumn("_k", F.lit(1))
    joined = df.withColumn("_k", F.lit(1)).join(F.broadcast(one), "_k")
    others = [c for c in df.columns if c not in features]
    return joined.select(*others, *[F.coalesce(F.col(f), F.col(f"_m_{f}")).alias(f) for f in features])


def standardize(train: DataFrame, df: DataFrame, cols) -> DataFrame:
    """Centre and scale by the training rows' mean and population std (0 when std is 0)."""
    cols = list(cols)
    stats = train.agg(*[F.avg(c).alias(f"_mu_{c}") for c in cols],
                      *[F.stddev_pop(c).alias(f"_sd_{c}") for c in cols]).withColumn("_k", F.lit(1))
    joined = df.withColumn("_k", F.lit(1)).join(F.broadcast(stats), "_k")
    others = [c for c in df.columns if c not in cols]
    scaled = [F.when(F.col(f"_sd_{c}") > 0, (F.col(c) - F.col(f"_mu_{c}")) / F.col(f"_sd_{c}"))
               .otherwise(F.lit(0.0)).alias(c) for c in cols]
    return joined.select(*others, *scaled)


def fit_scaler(train: DataFrame, cols):
    """Mean and population std of ``cols`` over the training rows (one small row to the driver).

    A zero (or undefined) std becomes 1, so a constant column scales to 0.
    """
    import numpy as np
    cols = list(cols)
    row = train.agg(*[F.avg(c) for c in cols], *[F.stddev_pop(c) for c in cols]).first()
    means = np.array([row[i] if row[i] is not None else 0.0 for i in range(len(cols))], dtype=np.float64)
    sds = np.array([row[len(cols) + i] or 0.0 for i in range(len(cols))], dtype=np.float64)
    return means, np.where(sds > 0, sds, 1.0)


def apply_scaler(df: DataFrame, cols, means, scales) -> DataFrame:
    """``(x - mean) / scale`` for each of ``cols``, other columns unchanged."""
    return df.withColumns({c: (F.col(c) - F.lit(float(m))) / F.lit(float(s))
                           for c, m, s in zip(cols, means, scales)})


def standardize_columns(df: DataFrame, cols):
    """Standardise ``cols`` by their own mean and population std; returns (df, means, scales)."""
    means, scales = fit_scaler(df, cols)
    return apply_scaler(df, cols, means, scales), means, scales


def colour_table(df: DataFrame, keep=("objid",)) -> DataFrame:
    """Dust-corrected colours clipped and unclipped, and unclipped model colours."""
    d = {b: present(f"dered_{b}") for b in BANDS}
    m = {b: present(f"modelMag_{b}") for b in BANDS}
    pairs = [("u", "g"), ("g", "r"), ("r", "i"), ("i", "z")]
    clipped = [colour(d[a], d[b]).alias(f"{a}_{b}") for a, b in pairs]
    raw = [colour(d[a], d[b], None).alias(f"{a}_{b}_raw") for a, b in pairs]
    model = [colour(m[a], m[b], None).alias(f"m{a}_{b}") for a, b in pairs]
    return df.select(*keep, *clipped, *raw, *model)


CANDIDATE_EXCLUDE = ("idx", "perm", "objid", "ra", "dec", "run", "rerun", "camcol", "field", "specObjID",
                     "redshift", "zErr", "zWarning", "plate", "mjd", "fiberID", "clean")


def candidate_features(catalog: DataFrame, limit: float = SENTINEL_LIMIT) -> DataFrame:
    """Wide screening table: numeric non-id, non-error columns plus colours and concentration.

    Columns are found from the schema.  Sentinels and non-finite values become
    missing; rows missing anything are dropped.
    """
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
    cands = [f.name for f in catalog.schema.fields
             if isinstance(f.dataType, numeric) and f.name not in CANDIDATE_EXCLUDE and "Err" not in f.name]
    cleaned = {c: present(F.col(c).cast("double"), limit) for c in cands}
    d = {b: present(f"dered_{b}", limit) for b in BANDS}
    extra = {f"{a}_{b}": colour(d[a], d[b], None) for a, b in (("u", "g"), ("g", "r"), ("r", "i"), ("i", "z"))}
    extra["conc_r"] = concentration(present("petroR90_r", limit), present("petroR50_r", limit))
    out = catalog.select("objid", "redshift", *[v.alias(k) for k, v in cleaned.items()],
                         *[v.alias(k) for k, v in extra.items()])
    return out.dropna()
