"""Comparison of a Spark result with the result of a SQL statement run in DuckDB."""

import datetime as dt
import glob
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["sensor_records", "sensor_samples", "alert_records", "alert_rules"]


def duck_connection(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_frame(sql: str, tables: str) -> pd.DataFrame:
    con = duck_connection(tables)
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def spark_frame(df) -> pd.DataFrame:
    return df.toPandas()


def _column(col: pd.Series, float_digits: int) -> list:
    col = col.reset_index(drop=True)
    if pd.api.types.is_datetime64_any_dtype(col):
        if getattr(col.dt, "tz", None) is not None:
            col = col.dt.tz_convert("UTC").dt.tz_localize(None)
        micros = col.astype("datetime64[us]")
        return [None if pd.isna(v) else int(v.value // 1000) for v in micros]
    if pd.api.types.is_float_dtype(col):
        # whole numbers stay exact: pandas holds integers with NULLs among them as floats
        return [None if pd.isna(v) else v if v.is_integer() else float(f"{v:.{float_digits}g}") for v in map(float, col)]
    return [_scalar(v) for v in col]


def _normal(frame: pd.DataFrame, float_digits: int) -> list:
    cols = [_column(frame[name], float_digits) for name in frame.columns]
    return list(zip(*cols)) if cols else []


def _scalar(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and np.isnan(v)):
        return None
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.value // 1000
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, dt.date):
        return round(dt.datetime(v.year, v.month, v.day, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    return v


def _rows(rows: list) -> list:
    return sorted(rows, key=lambda r: tuple((x is None, repr(x)) for x in r))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, float_digits: int = 9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = _rows(_normal(actual, float_digits))
    e = _rows(_normal(expected, float_digits))
    assert len(a) == len(e), f"{len(a)} rows against {len(e)} expected"
    for x, y in zip(a, e):
        assert x == y, f"first difference: {x} against {y}"
