"""Compare a Spark DataFrame with a DuckDB query over the same Parquet folder."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_rows(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item())
    if type(v).__name__ == "Decimal":
        return float(v)
    if v is pd.NaT:
        return None
    return v


def _rows(frame: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in frame[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(v, (list, dict)) and pd.isna(v)) else v) for v in rec))
    return out


def _key(row: tuple) -> tuple:
    return tuple((0, "") if v is None else (1, f"{v:.6e}" if isinstance(v, float) else str(v)) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def differences(spark_df, expected: pd.DataFrame, cols: list[str] | None = None, limit: int = 5) -> list[str]:
    """Rows that differ between the two results, as multisets; empty when they agree."""
    cols = cols or list(expected.columns)
    got = spark_df.select(*cols).toPandas()
    a = sorted(_rows(got, cols), key=_key)
    b = sorted(_rows(expected, cols), key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    for x, y in zip(a, b):
        if not all(_close(p, q) for p, q in zip(x, y)):
            problems.append(f"spark {x} != duckdb {y}")
            if len(problems) >= limit:
                break
    return problems
