"""Shared helpers: build small frames and compare Spark results with DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLE_NAMES = ("pod_observations", "run_requests", "pods", "pod_deletions", "pod_records_raw", "pod_lifetimes")


def _norm(v):
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def duckdb_rows(sql: str, base: str, columns):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = Path(base) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute("SELECT " + ", ".join(f'"{c}"' for c in columns) + f" FROM ({sql}\n) q")
    return Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())


def assert_same_rows(df, sql: str, base: str, columns=None):
    columns = columns or df.columns
    got = spark_rows(df, columns)
    want = duckdb_rows(sql, base, columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {repr(list(missing)[:2])[:400]}, extra e.g. {repr(list(extra)[:2])[:400]}"
    )


def sql_file(module, name: str) -> str:
    return (Path(module.__file__).parent / f"{name}.sql").read_text()


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
