"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["country_codes", "region_countries", "cities", "populations", "observations",
          "poll_dumps", "roster_files", "observation_files", "baseline_files"]


def data_dir(scale: str) -> str:
    """The folder of one scale's tables, from TEST_DATA_DIR (no default)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_result(table_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(table_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def _key(row):
    return tuple((0, "") if x is None else
                 (1, f"{x:.6e}" if isinstance(x, (float, int)) and not isinstance(x, bool) else repr(x))
                 for x in row)


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=_key)


def same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-9) -> tuple[bool, str]:
    cols = list(spark_pdf.columns)
    if list(duck_pdf.columns) != cols:
        return False, f"columns differ: {cols} vs {list(duck_pdf.columns)}"
    a, b = rows_of(spark_pdf, cols), rows_of(duck_pdf, cols)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, (float, int)) and isinstance(y, (float, int)) \
                    and not isinstance(x, bool) and not isinstance(y, bool):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                    return False, f"value differs: {ra} vs {rb}"
            elif x != y:
                return False, f"value differs: {ra} vs {rb}"
    return True, f"{len(a)} rows equal"
