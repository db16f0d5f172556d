"""Compare a job's result with its reference SQL run on DuckDB."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

from shelfwise.plans import sql as reference_sql
from shelfwise.sources.tables import SCHEMAS

PROJECT_TABLES = sorted(SCHEMAS)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in PROJECT_TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(tables_dir: str, name: str) -> pd.DataFrame:
    return duck(tables_dir).execute(reference_sql.load(name)).df()


def _norm(v):
    """One representation per value: NULL as None, numbers as float, midnight timestamps as dates."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.date() if v.time() == datetime.time(0) else v
    if isinstance(v, datetime.date):
        return v
    if isinstance(v, (bool, str, bytes)):
        return v
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        v = float(v)
        return None if math.isnan(v) else v
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if hasattr(a, "date") and hasattr(b, "date") and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10]
    return a == b


def diff(spark_df: pd.DataFrame, sql_df: pd.DataFrame, rel: float = 1e-6, show: int = 5) -> list[str]:
    """Differences between the two results; empty when they agree."""
    problems = []
    if list(spark_df.columns) != list(sql_df.columns):
        problems.append(f"columns differ: {list(spark_df.columns)} vs {list(sql_df.columns)}")
        return problems
    cols = list(spark_df.columns)
    a = sorted(_rows(spark_df, cols), key=_key)
    b = sorted(_rows(sql_df, cols), key=_key)
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
    bad = 0
    for x, y in zip(a, b):
        if not all(_close(u, v, rel) for u, v in zip(x, y)):
            bad += 1
            if bad <= show:
                problems.append(f"row differs:\n  spark {x}\n  sql   {y}")
    if bad:
        problems.append(f"{bad} rows differ")
    return problems
