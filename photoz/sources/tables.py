"""Readers for the survey, prediction and request tables.

Every reader returns a lazy DataFrame over Parquet, so filters and column
selections made later reach the scan.  Tables that may hold identical repeated
rows get a ``distinct_*`` helper that collapses copies by their key: copies are
equal on every column, so de-duplicating on the key alone gives the same rows
with a narrower shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_path

BANDS = ("u", "g", "r", "i", "z")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Load ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))


def read_catalog(spark: SparkSession, path: str, columns=None) -> DataFrame:
    """Load a frozen catalog written by :func:`photoz.sources.sinks.write_catalog`."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def distinct_photo(photo: DataFrame) -> DataFrame:
    """One row per photometric object (repeated rows are identical copies)."""
    return photo.dropDuplicates(["objid"])


def distinct_spec(spec: DataFrame) -> DataFrame:
    """One row per spectrum (repeated rows are identical copies)."""
    return spec.dropDuplicates(["specObjID"])


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id; retries repeat the whole row."""
    return requests.dropDuplicates(["request_id"])


def read_id_set(spark: SparkSession, path: str, column: str = "objid") -> DataFrame:
    """Distinct ids from a one-column CSV with a header, read as 64-bit integers."""
    df = spark.read.csv(path, header=True, schema=f"{column} long")
    return df.where(F.col(column).isNotNull()).distinct()


def union_chunks(parts) -> DataFrame:
    """Union extracts pulled in chunks (by name, so column order may differ).

    Chunks of one extract may overlap at their edges; callers de-duplicate
    on the key afterwards, as the table readers above do.
    """
    parts = list(parts)
    if not parts:
        raise ValueError("no chunks to union")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out
