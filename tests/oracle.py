"""Run DuckDB SQL over a folder of tables and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = (
    "statement_files", "ingest_ledger", "card_transactions", "card_payments",
    "card_installments", "merchant_dim", "merchant_dim_earlier", "merchant_additions", "account_statements",
)


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm_value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    return v


def norm_rows(rows):
    return [tuple(norm_value(v) for v in r) for r in rows]


def sql_rows(folder: str, sql: str, columns: list[str]):
    con = duck(folder)
    rel = con.sql(sql)
    cols = ", ".join(f'"{c}"' for c in columns)
    return norm_rows(con.sql(f"SELECT {cols} FROM ({sql})").fetchall()) if rel is not None else []


def spark_rows(df):
    return norm_rows([tuple(r) for r in df.collect()])


def assert_same_rows(got, expected, ordered: bool = False):
    if ordered:
        assert got == expected
        return
    g, e = Counter(got), Counter(expected)
    missing, extra = e - g, g - e
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
