"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb

from lendwise.sources.tables import table_path

LENDING_TABLES = ["members", "holdings", "loans", "repayments", "member_changes",
                  "checkouts", "loan_returns",
                  "memberships", "categories"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return f"{v:.2f}"
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat() if v.tzinfo is None else \
            v.astimezone(dt.timezone.utc).replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LENDING_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')")
    return con.execute(sql).fetchall()


def assert_same(spark_df, tables_dir: str, sql: str):
    got = normalized([tuple(r) for r in spark_df.collect()])
    want = normalized(duckdb_rows(tables_dir, sql))
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for a, b in zip(got, want):
        assert a == b, f"Spark {a} != SQL {b}"
