"""Row-set comparison of a Spark DataFrame with DuckDB reference SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

VIEWS = ("persona_rows", "vivienda_rows", "geo_dictionary", "landed_files", "period_catalog", "file_ledger")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for v in VIEWS:
        con.execute(f"CREATE VIEW {v} AS SELECT * FROM read_parquet('{os.path.join(data_dir, v + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is None else v.tz_convert("UTC").tz_localize(None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
    if hasattr(v, "to_integral_value"):
        return int(v)
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=lambda t: tuple((x is None, str(x)) for x in t))


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def compare(spark_df, con, sql: str, tol: float = 1e-9) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when equal)."""
    cols = spark_df.columns
    got = _rows(spark_df.toPandas().astype(object).where(lambda d: d.notna(), None).itertuples(index=False))
    exp_df = con.execute(sql).df()
    problems = []
    if list(exp_df.columns) != cols:
        problems.append(f"columns differ: {cols} vs {list(exp_df.columns)}")
        exp_df = exp_df[[c for c in cols if c in exp_df.columns]]
    exp = _rows(exp_df.astype(object).where(lambda d: d.notna(), None).itertuples(index=False))
    if len(got) != len(exp):
        problems.append(f"row count {len(got)} vs {len(exp)}")
    for g, e in zip(got, exp):
        if len(g) != len(e) or not all(_close(x, y, tol) for x, y in zip(g, e)):
            problems.append(f"row differs: {g} vs {e}")
            if len(problems) > 5:
                break
    return problems
