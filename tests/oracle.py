"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, (str, bytes))):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if hasattr(v, "__float__") and not isinstance(v, (bool, int, str)):
        return float(v)
    return v


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same(spark_df, data_dir, sql, keys=None, rel=1e-9, abs_tol=1e-12):
    got = spark_df.toPandas()
    want = duckdb_frame(data_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    cols = list(got.columns)
    keys = keys or cols

    def rows(df):
        out = [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]
        idx = [cols.index(k) for k in keys]
        return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x))
                                               for x in (r[i] for i in idx)))

    for g, w in zip(rows(got), rows(want)):
        assert all(_close(a, b, rel, abs_tol) for a, b in zip(g, w)), (g, w)
