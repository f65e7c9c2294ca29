"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ("tickets", "users", "user_emails", "roster", "report_requests")


def duckdb_rows(folder: Path, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder / (name + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    """Sort key: exact values, floats coarsened so near-equal floats sort together."""
    return tuple(
        (1, "") if v is None else (0, round(v, 3)) if isinstance(v, float) else (0, repr(v)) for v in row
    )


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(spark_df, folder: Path, sql: str) -> None:
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), f"{len(s_rows)} rows on Spark, {len(d_rows)} in DuckDB"
    s = sorted((tuple(_norm(v) for v in r) for r in s_rows), key=_key)
    d = sorted((tuple(_norm(v) for v in r) for r in d_rows), key=_key)
    bad = [(a, b) for a, b in zip(s, d) if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b))]
    assert not bad, f"first differences (spark, duckdb): {bad[:3]}"
