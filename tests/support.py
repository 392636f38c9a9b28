"""Helpers to compare a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import contextlib
import io
import math
import os

import duckdb
import pandas as pd

TABLES = ["ad_messages", "event_log", "alert_archive", "detector_settings"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _rows(records, cols):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c]) for c in cols))
    return out


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "tzinfo") and hasattr(b, "tzinfo"):
        a = a.replace(tzinfo=None) if a.tzinfo is None else a.astimezone(tz=None).replace(tzinfo=None)
        b = b.replace(tzinfo=None) if b.tzinfo is None else b.astimezone(tz=None).replace(tzinfo=None)
    return a == b


def spark_rows(df, cols=None):
    cols = cols or df.columns
    return _rows([r.asDict() for r in df.select(*cols).collect()], cols)


def duck_rows(con, sql, cols):
    res = con.execute(sql).fetch_df()
    res = res.astype(object).where(pd.notna(res), None)
    return _rows(res.to_dict("records"), cols)


def assert_same_rows(got, want, rel=1e-9, abs_=1e-12, label=""):
    assert len(got) == len(want), f"{label}: {len(got)} rows, expected {len(want)}"
    g = sorted(got, key=_sort_key)
    w = sorted(want, key=_sort_key)
    for i, (a, b) in enumerate(zip(g, w)):
        ok = len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
        assert ok, f"{label}: row {i} differs: {a} != {b}"


def compare_with_sql(df, con, sql, rel=1e-9, abs_=1e-12, label=""):
    cols = df.columns
    got = spark_rows(df, cols)
    want = duck_rows(con, sql, cols)
    assert_same_rows(got, want, rel, abs_, label)
    return len(got)


def explained(df):
    """The text of the plan that Spark shows for a DataFrame."""
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()
