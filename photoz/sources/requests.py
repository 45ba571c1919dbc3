"""Decoding scoring requests: the optional JSON fields and the uploaded stamp.

JSON is parsed JVM-side into Spark's VARIANT type, which keeps each value's
JSON type, so a string in a numeric field is told apart from a missing field
without any Python.  Stamp files are NumPy ``.npy`` payloads; they are decoded
by a vectorised (Arrow-batched) pandas UDF calling ``numpy.load`` with
pickles disabled.
"""

from __future__ import annotations

import io

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import RAW_FIELDS
from ..session import bound_batches, ship_package

_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def parse_tabular(df: DataFrame, json_col: str = "tabular", fields=RAW_FIELDS) -> DataFrame:
    """Add ``status``, ``n_absent`` and one double column per field.

    status: 'absent' (NULL text), 'invalid_json' (not one JSON object),
    'invalid_field' (a listed field holds a string, boolean, array or object)
    or 'ok'.  A missing key or JSON null is an absent field; unknown keys are
    ignored; keys match case-sensitively.  Fields are filled only when 'ok'.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col(json_col)
    v = F.expr(f"try_parse_json(`{json_col}`)")
    kinds = {f: F.schema_of_variant(F.variant_get(v, f"$.{f}", "variant")) for f in fields}
    absent = {f: kinds[f].isNull() | (kinds[f] == "VOID") for f in fields}
    numeric = {f: kinds[f].isin(*_NUMERIC_TYPES) | kinds[f].startswith("DECIMAL") for f in fields}
    bad_field = None
    for f in fields:
        b = ~absent[f] & ~numeric[f]
        bad_field = b if bad_field is None else bad_field | b
    # The parser stops after the first value, so the text must also be the only element of a list and one field's value.
    listed = F.schema_of_variant(F.expr(f"variant_get(try_parse_json('[' || `{json_col}` || ']'), '$[1]', 'variant')"))
    alone = F.expr(f"try_parse_json('[' || `{json_col}` || ']') is not null and "
                   f"try_parse_json('{{\"v\":' || `{json_col}` || '}}') is not null") & listed.isNull()
    is_object = F.schema_of_variant(v).startswith("OBJECT") & alone
    status = (F.when(text.isNull(), "absent")
               .when(v.isNull() | ~is_object, "invalid_json")
               .when(bad_field, "invalid_field")
               .otherwise("ok"))
    n_absent = sum(absent[f].cast("int") for f in fields)
    out = df.withColumn("status", status)
    ok = F.col("status") == "ok"
    values = [F.when(ok, F.try_variant_get(v, f"$.{f}", "double")).alias(f) for f in fields]
    return out.select(*df.columns, "status",
                      F.when(ok, n_absent).when(F.col("status") == "absent", F.lit(len(fields)))
                       .cast("int").alias("n_absent"),
                      *values)


DECODE_SCHEMA = T.StructType([
    T.StructField("n_images", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("bands", T.IntegerType()),
    T.StructField("dtype", T.StringType()),
    T.StructField("pixel_sum", T.DoubleType()),
    T.StructField("error", T.StringType()),
    T.StructField("pixels", T.ArrayType(T.FloatType())),
])


def float_name(dtype: np.dtype) -> str | None:
    """'float16', 'float32' or 'float64' in either byte order; None for other types."""
    return f"float{8 * dtype.itemsize}" if dtype.kind == "f" and dtype.itemsize in (2, 4, 8) else None


def decode_npy(payload, crop: int = 24, bands: int = 5):
    """Decode one ``.npy`` payload into the fields of :data:`DECODE_SCHEMA`.

    Error order: 'unreadable' (NULL, empty, undecodable, or not a float16/32/64
    array), 'bad_shape' (rank not 3 or 4, or band count not ``bands``),
    'too_small' (a side below ``crop``).  Pixels are returned only for valid
    stamps, flattened as (N, H, W, C).
    """
    if payload is None or len(payload) == 0:
        return (None, None, None, None, None, None, "unreadable", None)
    try:
        arr = np.load(io.BytesIO(bytes(payload)), allow_pickle=False)
    except Exception:
        return (None, None, None, None, None, None, "unreadable", None)
    if not isinstance(arr, np.ndarray) or not float_name(arr.dtype):
        return (None, None, None, None, None, None, "unreadable", None)
    dtype = float_name(arr.dtype)
    shape = arr.shape
    if arr.ndim == 3:
        n, h, w, c = 1, *shape
    elif arr.ndim == 4:
        n, h, w, c = shape
    else:
        return (None, None, None, None, dtype, float(np.sum(arr, dtype=np.float64)), "bad_shape", None)
    total = float(np.sum(arr, dtype=np.float64))
    if c != bands:
        return (n, h, w, c, dtype, total, "bad_shape", None)
    if h < crop or w < crop:
        return (n, h, w, c, dtype, total, "too_small", None)
    return (n, h, w, c, dtype, total, None, arr.astype(np.float32, copy=False).ravel())


def _decode_series(content: pd.Series) -> pd.DataFrame:
    rows = [decode_npy(x) for x in content]
    cols = list(zip(*rows)) if rows else [[] for _ in DECODE_SCHEMA.fieldNames()]
    return pd.DataFrame({name: pd.Series(list(col), dtype=object)
                         for name, col in zip(DECODE_SCHEMA.fieldNames(), cols)})


HEADER_SCHEMA = T.StructType([f for f in DECODE_SCHEMA.fields if f.name != "pixels"])


def _header_series(content: pd.Series) -> pd.DataFrame:
    full = _decode_series(content)
    return full.drop(columns=["pixels"])


decode_udf = F.pandas_udf(_decode_series, DECODE_SCHEMA)
header_udf = F.pandas_udf(_header_series, HEADER_SCHEMA)


def decode_stamps(df: DataFrame, content_col: str = "content", with_pixels: bool = True) -> DataFrame:
    """Add the decoded stamp fields (shape, dtype, pixel sum, error and, optionally, pixels).

    Without pixels only the shape summary crosses back from Python.
    """
    ship_package(df.sparkSession)
    bound_batches(df.sparkSession)
    udf = decode_udf if with_pixels else header_udf
    dec = udf(F.col(content_col)).alias("_dec")
    return df.select("*", dec).select(*df.columns, "_dec.*")


def explode_images(df: DataFrame) -> DataFrame:
    """One row per image of a valid stamp stack, none for a stack without images: ``image`` and its own ``pixels``."""
    size = F.col("height") * F.col("width") * F.col("bands")
    valid = df.where(F.col("error").isNull() & (F.col("n_images") > 0))
    return (valid.select("*", F.posexplode(F.sequence(F.lit(0), F.col("n_images") - 1)).alias("_p", "image"))
                 .withColumn("pixels", F.slice("pixels", F.col("image") * size + 1, size))
                 .drop("_p"))


def route(n_absent: Column, status: Column, max_absent: int = 3) -> Column:
    """'image_only' without usable fields or with more than ``max_absent`` absent, else 'fusion'."""
    return F.when((status == "absent") | (n_absent > max_absent), "image_only").otherwise("fusion")
