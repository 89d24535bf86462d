"""Helpers that compare a Spark result with a DuckDB statement of the expected rows."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = [
    "access_lines", "text_lines", "weather_lines", "comment_lines", "grade_lines",
    "user_lines", "payment_lines", "number_lines", "watch_keys",
]


def duckdb_rows(tables_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(f"SELECT * FROM ({statement})")
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    out = []
    for r in rows:
        out.append(tuple(_norm(v) for v in r))
    return names, out


def _norm(v):
    if hasattr(v, "timestamp"):
        if v.tzinfo is None:
            import datetime as _dt

            v = v.replace(tzinfo=_dt.timezone.utc)
        return int(round(v.timestamp() * 1_000_000))
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    rows = [tuple(r) for r in df.select(*cols).collect()]
    return [f.name for f in df.schema.fields], rows


def _key(row):
    return tuple((v is None, _sortable(v)) for v in row)


def _sortable(v):
    if v is None:
        return ""
    if isinstance(v, float):
        return round(v, 6)
    return v


def same_value(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(got: tuple[list[str], list[tuple]], want: tuple[list[str], list[tuple]]) -> None:
    gnames, grows = got
    wnames, wrows = want
    assert gnames == wnames, f"columns differ: {gnames} vs {wnames}"
    assert len(grows) == len(wrows), f"row counts differ: {len(grows)} vs {len(wrows)}"
    gs, ws = sorted(grows, key=_key), sorted(wrows, key=_key)
    for g, w in zip(gs, ws):
        assert all(same_value(a, b) for a, b in zip(g, w)), f"row differs: {g} vs {w}"
