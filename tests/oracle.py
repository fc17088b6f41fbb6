"""Runs reference SQL in DuckDB over a capture folder and compares results."""

import glob
import json
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        return _norm_value(v.item())
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is None:
            v = v.tz_localize("UTC")
        return int(v.value // 1000)
    if hasattr(v, "isoformat") and hasattr(v, "year"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is None:
            ts = ts.tz_localize("UTC")
        return int(ts.value // 1000)
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm_value(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def rows(df: pd.DataFrame, columns, json_cols=()):
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        vals = []
        for c, v in zip(columns, rec):
            if c in json_cols and v is not None:
                prefix = ""
                if isinstance(v, str) and v.startswith("[LATE] "):
                    prefix, v = "[LATE] ", v[len("[LATE] "):]
                vals.append(prefix + json.dumps(json.loads(v), sort_keys=False))
            else:
                vals.append(_norm_value(v))
        out.append(tuple(vals))
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def assert_same(spark_df, expected: pd.DataFrame, json_cols=()):
    columns = list(spark_df.columns)
    got = pd.DataFrame([tuple(r) for r in spark_df.collect()], columns=columns, dtype=object)
    assert sorted(columns) == sorted(expected.columns), (columns, list(expected.columns))
    g, e = rows(got, columns, json_cols), rows(expected, columns, json_cols)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for a, b in zip(g, e):
        assert a == b, (a, b)
