"""Result comparison helpers: Spark rows against reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("farm_messages", "site_registry", "archive_files", "kpi_store", "field_inspections", "documents", "benchmark")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def norm(v, digits: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(records, columns) -> Counter:
    return Counter(tuple(norm(r[c]) for c in columns) for r in records)


def _split(row):
    key = tuple(v for v in row if not isinstance(v, float))
    floats = tuple(v for v in row if isinstance(v, float))
    return key, floats


def close_multisets(got: list[tuple], want: list[tuple], rel: float = 1e-9, tol: float = 1e-6) -> bool:
    """Rows equal on non-float values and close on floats (matched after sorting)."""
    if len(got) != len(want):
        return False
    groups: dict = {}
    for side, rows in ((0, got), (1, want)):
        for r in rows:
            k, f = _split(r)
            groups.setdefault(k, ([], []))[side].append(f)
    for a, b in groups.values():
        if len(a) != len(b):
            return False
        for x, y in zip(sorted(a, key=repr), sorted(b, key=repr)):
            if not all(math.isclose(u, v, rel_tol=rel, abs_tol=tol) for u, v in zip(x, y)):
                return False
    return True


def compare(spark_df, con, sql: str, digits: int = 6) -> tuple[bool, str]:
    """Multiset comparison on the Spark columns; floats compared with a tolerance."""
    cols = spark_df.columns
    got_rows = [tuple(norm(v, 12) for v in row) for row in spark_df.select(*cols).collect()]
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in cols if c not in names]
    if missing:
        return False, f"reference lacks columns {missing}"
    idx = [names.index(c) for c in cols]
    want_rows = [tuple(norm(row[i], 12) for i in idx) for row in rel.fetchall()]
    if close_multisets(got_rows, want_rows):
        return True, f"{len(got_rows)} rows equal"
    got = Counter(tuple(norm(v, digits) for v in r) for r in got_rows)
    want = Counter(tuple(norm(v, digits) for v in r) for r in want_rows)
    extra = list((got - want).elements())[:3]
    lack = list((want - got).elements())[:3]
    return False, f"spark {sum(got.values())} vs reference {sum(want.values())}; spark-only {extra}; reference-only {lack}"


def diff_report(got: list[tuple], want: list[tuple], n: int = 3) -> str:
    g, w = Counter(got), Counter(want)
    return f"{len(got)} vs {len(want)}; only got {list((g - w).elements())[:n]}; only want {list((w - g).elements())[:n]}"
