"""Helpers to compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = ("insurance_claims", "claim_agents", "service_vendors", "card_payments", "fund_settlements")


def duck_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, np.bool_):
        return bool(v)
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm_value(v) for v in row) for row in df.itertuples(index=False, name=None)]


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, float(f"{v:.6g}")))
        elif v is None:
            out.append((0, 0))
        else:
            out.append((2, str(v)))
    return out


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if isinstance(a, float) and isinstance(b, float) and math.isinf(a) and math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if hasattr(a, "date") and hasattr(b, "date") and not isinstance(a, str):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def mismatches(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, limit: int = 5) -> list[str]:
    """Differences between two results compared as multisets of rows."""
    problems = []
    if list(spark_pdf.columns) != list(duck_pdf.columns):
        problems.append(f"columns differ: {list(spark_pdf.columns)} vs {list(duck_pdf.columns)}")
        common = [c for c in spark_pdf.columns if c in duck_pdf.columns]
        spark_pdf, duck_pdf = spark_pdf[common], duck_pdf[common]
    if len(spark_pdf) != len(duck_pdf):
        problems.append(f"row counts differ: {len(spark_pdf)} vs {len(duck_pdf)}")
        return problems
    a = sorted(_rows(spark_pdf), key=_key)
    b = sorted(_rows(duck_pdf), key=_key)
    for ra, rb in zip(a, b):
        if not all(_same(x, y) for x, y in zip(ra, rb)):
            problems.append(f"row differs:\n  spark {ra}\n  duck  {rb}")
            if len(problems) >= limit:
                break
    return problems
