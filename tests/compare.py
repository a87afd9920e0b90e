"""Compare a Spark result with a DuckDB result as multisets of rows, floats within tolerance."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = ["laser_jobs", "bending_jobs", "welding_jobs", "nest_lines", "routing_bom",
          "material_bom", "std_times", "hardware_prices", "sheet_prices", "wage_weeks",
          "meter_usage", "parent_aliases", "product_costs", "workers"]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if v is pd.NaT:
        return None
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row: tuple):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, bool):
            key.append((1, str(v)))
        elif isinstance(v, int):
            key.append((2, v))
        elif isinstance(v, float):
            key.append((2, int(v) if v.is_integer() else float(f"{v:.6g}")))
        else:
            key.append((3, str(v)))
    return key


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    return a == b


def diff(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-9,
         columns: list[str] | None = None) -> str | None:
    """None when equal; otherwise a short description of the first difference."""
    cols = columns or list(spark_pdf.columns)
    if sorted(spark_pdf.columns) != sorted(duck_pdf.columns) and columns is None:
        return f"columns differ: {list(spark_pdf.columns)} vs {list(duck_pdf.columns)}"
    a = sorted(_rows(spark_pdf[cols]), key=_sort_key)
    b = sorted(_rows(duck_pdf[cols]), key=_sort_key)
    if len(a) != len(b):
        return f"row count {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        if not all(_close(x, y, rel) for x, y in zip(ra, rb)):
            return f"first differing row: spark={ra} duckdb={rb}"
    return None
