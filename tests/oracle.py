"""Compare a Spark result with DuckDB reference SQL over the same Parquet logs."""

from __future__ import annotations

import datetime as dt
import json

import duckdb
import pandas as pd

LOG_TABLES = ["product_views", "product_changes", "shoppers", "book_texts", "raw_records"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in LOG_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float) and pd.isna(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, str) and v[:1] in "{[":
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    if hasattr(v, "asDict"):
        return _cell(v.asDict())
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return json.dumps([_cell(x) for x in v], sort_keys=True, default=str)
    if isinstance(v, dict):
        return json.dumps({k: _cell(x) for k, x in v.items()}, sort_keys=True, default=str)
    if hasattr(v, "asDict"):
        return _cell(v.asDict())
    if isinstance(v, bool):
        return v
    if isinstance(v, int) or (hasattr(v, "dtype") and "int" in str(getattr(v, "dtype", ""))):
        return int(v)
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_cell(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = [tuple(_cell(v) for v in r) for r in df.collect()]
    return df.columns, sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(folder)
    rel = con.sql(sql)
    cols = rel.columns
    rows = [tuple(_cell(v) for v in r) for r in rel.fetchall()]
    return cols, sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def diff(df, folder: str, sql: str) -> str | None:
    """None when the Spark result equals the SQL result as a multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(folder, sql)
    if s_cols != d_cols:
        return f"columns differ: {s_cols} vs {d_cols}"
    if s_rows != d_rows:
        s_set, d_set = set(s_rows), set(d_rows)
        only_s = [r for r in s_rows if r not in d_set][:3]
        only_d = [r for r in d_rows if r not in s_set][:3]
        return (f"rows differ: spark {len(s_rows)} vs sql {len(d_rows)}; "
                f"only spark {only_s}; only sql {only_d}")
    return None
