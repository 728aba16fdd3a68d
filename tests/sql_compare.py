"""Compare a Spark result with the same question asked in SQL (DuckDB).

Values are normalised before comparison: rows are sorted, floats compared
to a relative tolerance, timestamps as naive UTC, arrays as tuples and maps
as sorted pairs.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["ticket_stream", "archive_objects", "ticket_items", "ticket_warehouse", "verdicts",
          "scenarios", "failure_log", "model_calls", "alert_outbox", "documents"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _coarse(x):
    if isinstance(x, float):
        return f"{x:.6g}"
    if isinstance(x, tuple):
        return tuple(_coarse(y) for y in x)
    return x


def _key(row):
    return tuple((x is None, str(type(x)), str(_coarse(x))) for x in row)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def sql_rows(con, sql):
    rows = con.execute(sql).fetchall()
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def diff(df, con, sql, limit=5):
    """Return a description of differences, or '' when equal."""
    a = spark_rows(df)
    b = sql_rows(con, sql)
    if len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b)):
        return ""
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return (f"spark {len(a)} rows, sql {len(b)} rows\n only spark: {only_a}\n only sql: {only_b}")
