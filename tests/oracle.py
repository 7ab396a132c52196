"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "linkrank" / "plans" / "sql"
TABLES = ["web_pages", "page_links", "web_hosts", "prior_ranks", "adjacency_text", "lineitem", "part"]


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for x in row:
        if x is None:
            out.append((0, ""))
        elif isinstance(x, float):
            out.append((1, round(x, 9)))
        elif isinstance(x, tuple):
            out.append((1, str(x)))
        else:
            out.append((1, x))
    return tuple(out)


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-15)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_matches(df, con, sql, rel=1e-9):
    """Rows of ``df`` equal the rows of ``sql`` (any order; doubles within ``rel``)."""
    rel_result = con.sql(sql)
    assert df.columns == rel_result.columns
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    want = sorted((tuple(_norm(x) for x in r) for r in rel_result.fetchall()), key=_key)
    assert len(got) == len(want)
    bad = [(a, b) for a, b in zip(got, want) if not _close(a, b, rel)]
    assert not bad, bad[:3]
